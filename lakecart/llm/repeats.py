"""Removal of passages that repeat earlier text, located by automata of the recurring phrases."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakecart.llm.exchange import BLOCK, Exchange, in_blocks
from lakecart.llm.words import Words, find_words, ngrams, spare_name, sums


def _first_windows(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the distinct windows of a block and the word where each first starts, in text order."""
    keys, at = ngrams(words.hashes(), words.first, window)
    _, first = np.unique(keys, return_index=True)
    first.sort()
    return keys[first], at[first]


def locate(words: Words, runs: list[tuple[int, int]], window: int) -> np.ndarray:
    """The words covered by a window that repeats one inside ``runs`` elsewhere in the block.

    ``runs`` are ranges of words. Half-window phrases that tile them go into an Aho-Corasick automaton over
    word numbers, which reads every text once. A window that repeats one of a run has a whole tile of it, so
    comparing up to half a window on both sides of each hit finds all of them.
    """
    import ahocorasick

    covered = np.zeros(len(words.starts) + 1, np.int64)
    tile = max(window // 2, 1)
    _, numbers = np.unique(words.hashes(), return_inverse=True)
    listed = numbers.tolist()
    places: dict[tuple[int, ...], list[tuple[int, int, int]]] = {}
    for begin, end in runs:
        for at in range(begin, end - tile + 1, tile):
            places.setdefault(tuple(listed[at:at + tile]), []).append((at, begin, end))
    if not places:
        return covered[:-1] > 0
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for phrase, own in places.items():
        automaton.add_word(phrase, own)
    automaton.make_automaton()
    for first, last in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if last - first < window:
            continue
        hits = [(first + end - tile + 1, *place) for end, own in automaton.iter(tuple(listed[first:last]))
                for place in own if place[0] != first + end - tile + 1]
        if not hits:
            continue
        here, there, begin, end = np.array(hits).T
        reach = []
        for step, start, room in ((-1, -1, np.minimum(here - first, there - begin)),
                                  (1, tile, np.minimum(last - here, end - there) - tile)):
            length, same = np.zeros(len(here), np.int64), np.ones(len(here), bool)
            for k in range(window - tile):
                same &= k < room
                a, b = here[same] + start + step * k, there[same] + start + step * k
                same[same] = numbers[a] == numbers[b]
                length += same
            reach.append(length)
        left, right = reach
        full = left + right + tile >= window
        np.add.at(covered, here[full] - left[full], 1)
        np.add.at(covered, here[full] + tile + right[full], -1)
    return np.cumsum(covered[:-1]) > 0


def _kept_texts(words: Words, removed: np.ndarray) -> pa.Array:
    """The words that stay, joined by single spaces."""
    kept = np.flatnonzero(~removed)
    text = words.text_of_word()[kept]
    # The byte after a word is white space if the text has another word: it becomes the one space.
    spaced = np.append(text[1:] == text[:-1], False)[:len(kept)]
    change = np.zeros(len(words.data) + 2, np.int8)
    change[words.starts[kept]] += 1
    change[words.ends[kept] + spaced] -= 1
    stays = np.cumsum(change, dtype=np.int8)[:len(words.data)] > 0
    data = words.data.copy()
    data[words.ends[kept][spaced]] = 0x20
    offsets = np.concatenate([[0], np.cumsum(sums(stays, words.offsets))]).astype(np.int32)
    return pa.StringArray.from_buffers(len(words.offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data[stays].tobytes()))


def remove_repeats(documents: DataFrame, window: int = 20, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every word covered by a run of ``window`` words that also starts earlier in the corpus.

    Earlier means in a document with a smaller integer ``key``, or before it in the same document; runs are
    judged on the texts as given. Adds ``n_words``, ``n_removed`` and ``kept``, the words that stay joined by
    single spaces; a null text has no words. Columns of these names are replaced.

    Blocks of documents learn from each other which of their runs start earlier elsewhere. The passages made
    of such runs, and of runs that the block itself repeats, are then located in all texts of the block.
    """
    # The blocks have a column of their own.
    aside = spare_name(documents, BLOCK)
    documents = documents.withColumnRenamed(BLOCK, aside)
    names = [c for c in documents.columns if c not in ("n_words", "n_removed", "kept")]
    blocks, n_blocks = in_blocks(documents.select(*names), key, text)
    last = np.iinfo(np.int64).max

    def question(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        block = block.sort_by(key)
        words = find_words(block[text])
        keys, at = _first_windows(words, window)
        order = block[key].fill_null(last).to_numpy()
        return keys, order[words.text_of_word()[at]]

    exchange = Exchange(question, np.minimum, lambda own, first: own > first, n_blocks // 4 + 1, np.int64, np.bool_)

    def finish(block: pa.Table, answers: pa.Table) -> pa.Table:
        block = block.sort_by(key)
        words = find_words(block[text])
        keys, at = ngrams(words.hashes(), words.first, window)
        _, first, counts = np.unique(keys, return_index=True, return_counts=True)
        order = np.argsort(first)
        first, again = first[order], counts[order] > 1
        earlier = exchange.read(keys[first], answers)
        covered = np.zeros(len(words.starts) + 1, np.int64)
        covered[at[first[earlier]]] += 1
        np.subtract.at(covered, at[first[earlier]] + window, 1)
        removed = np.cumsum(covered[:-1]) > 0
        recurring = at[first[again]]
        if len(recurring):
            cut = np.flatnonzero(np.append(True, np.diff(recurring) > 1))
            runs = zip(recurring[cut], recurring[np.append(cut[1:], len(recurring)) - 1] + window)
            removed |= locate(words, [(int(a), int(b)) for a, b in runs], window)
        out = block.drop([BLOCK])
        return (out.append_column("n_words", pa.array(words.counts.astype(np.int64)))
                .append_column("n_removed", pa.array(sums(removed, words.first)))
                .append_column("kept", _kept_texts(words, removed)))

    schema = T.StructType([*documents.select(*names).schema.fields, T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType()), T.StructField("kept", T.StringType())])
    answers = exchange.answers(blocks)
    return blocks.groupBy(BLOCK).cogroup(answers.groupBy(BLOCK)).applyInArrow(finish, schema).withColumnRenamed(aside, BLOCK)


def without_repeats(documents: DataFrame, window: int = 20, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with repeated passages cut out of their texts, without those that have no words left.

    Texts that repeat nothing stay as they are.
    """
    found = remove_repeats(documents.withColumnsRenamed({"n_words": "_own_words", "n_removed": "_own_removed", "kept": "_own_kept"}),
                           window, key, text)
    found = found.filter("n_removed < n_words").withColumn(text, F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col(text)))
    return (found.drop("n_words", "n_removed", "kept")
            .withColumnsRenamed({"_own_words": "n_words", "_own_removed": "n_removed", "_own_kept": "kept"})
            .select(*documents.columns))
