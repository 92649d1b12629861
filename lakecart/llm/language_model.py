"""Scores of texts by an n-gram language model with stupid backoff, counted over the corpus itself."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecart.llm.exchange import BLOCK, Exchange, Question, in_blocks
from lakecart.llm.words import Words, find_words, mix, ngrams

# Large blocks share more of their runs, so fewer are asked for.
BLOCK_BYTES = 8 << 20


def count_exchange(question: Question, parts: int) -> Exchange:
    """Tells every block how often its runs occur in all blocks."""
    return Exchange(question, np.add, lambda own, total: total, parts, np.int64, np.int64, packed=True)


def backoff_scores(documents: DataFrame, order: int = 3, min_count: int = 2, backoff: float = 0.4,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log-probability of every text by counts of its words and word runs in all texts.

    A word scores count(run) / count(run without the word) for the longest run of at most ``order`` words that
    ends in it and occurs ``min_count`` times in the corpus; each shorter run than the longest possible one
    costs the factor ``backoff``. A word alone scores its share of all words. Words are lower-cased.

    The counts lie in tables cut by the hash of the run, which every block of documents asks for its own runs:
    first for words and pairs, then for each greater length. A run can't occur more often than the runs within
    it, so a longer one is asked for only if both runs that are one word shorter occur ``min_count`` times.
    Returns the key, ``n_words``, ``log_score`` (base 10, summed) and ``word_score``, the mean, null without words.
    """
    blocks, n_blocks = in_blocks(documents.select(F.col(key).alias("key"), F.col(text).alias("text")), "key", "text", BLOCK_BYTES)
    rounds = [list(range(1, min(order, 2) + 1)), *([n] for n in range(3, order + 1))]

    def runs(words: Words, hashes: np.ndarray, starting: np.ndarray, lengths: list[int]) -> tuple[np.ndarray, list[np.ndarray]]:
        """Hashes of the runs to ask for, one length after the other, and for each length the first words of its runs."""
        keys, first_words = [], []
        for n in lengths:
            found, at = (mix(hashes + np.uint64(1)), np.arange(len(hashes))) if n == 1 else ngrams(hashes, words.first, n)
            if n > 2:
                common = starting[n - 2] >= min_count
                asked = common[at] & common[at + 1]
                found, at = found[asked], at[asked]
            keys.append(found)
            first_words.append(at)
        return np.concatenate(keys), first_words

    def look_up(block: pa.Table, answers: pa.Table | None, done: int) -> tuple[Words, np.ndarray, np.ndarray, int]:
        """The words of a block, their hashes, the count of the run of each length that starts at a word, and of all words.

        Takes the answers of the first ``done`` rounds. The count is 0 where no run was asked for.
        """
        words = find_words(block["text"])
        hashes = words.hashes(lower=True)
        starting, every = np.zeros((order, len(hashes)), np.int64), 1
        for number, lengths in enumerate(rounds[:done]):
            keys, first_words = runs(words, hashes, starting, lengths)
            keys, inverse = np.unique(keys, return_inverse=True)
            own = answers.filter(pc.equal(answers["round"], number))
            counts = exchanges[number].read(np.append(keys, np.uint64(0)), own)
            every = max(int(counts[-1]), 1) if number == 0 else every
            ends = np.cumsum([len(at) for at in first_words])
            for n, at, end in zip(lengths, first_words, ends):
                starting[n - 1, at] = counts[inverse[end - len(at):end]]
        return words, hashes, starting, every

    def question(number: int) -> Question:
        def ask(block: pa.Table, answers: pa.Table | None = None) -> tuple[np.ndarray, np.ndarray]:
            words, hashes, starting, _ = look_up(block, answers, number)
            keys, counts = np.unique(runs(words, hashes, starting, rounds[number])[0], return_counts=True)
            # Key 0 counts all words.
            return np.append(keys, np.uint64(0)), np.append(counts, len(hashes))

        return ask

    exchanges = [count_exchange(question(number), n_blocks) for number in range(len(rounds))]

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        words, _, starting, every = look_up(block, answers, len(rounds))
        place = np.arange(len(words.starts)) - words.first[:-1][words.text_of_word()]
        result = np.log10(np.maximum(starting[0], 1) / every) + np.minimum(place, order - 1) * np.log10(backoff)
        for n in range(1, order):
            at = np.flatnonzero(place >= n)
            whole, before = starting[n, at - n], starting[n - 1, at - n]
            seen = whole >= min_count
            at = at[seen]
            shorter = np.minimum(place[at], order - 1) - n
            result[at] = np.log10(whole[seen] / before[seen]) + shorter * np.log10(backoff)
        total = np.zeros(len(result) + 1)
        np.cumsum(result, out=total[1:])
        total = np.diff(total[words.first])
        mean = np.divide(total, words.counts, out=np.zeros(len(total)), where=words.counts > 0)
        return pa.table({"key": block["key"], "n_words": pa.array(words.counts.astype(np.int64)), "log_score": pa.array(total),
                         "word_score": pa.array(mean, mask=words.counts == 0)})

    answers = None
    for number, exchange in enumerate(exchanges):
        more = exchange.answers(blocks, answers).withColumn("round", F.lit(number))
        answers = more if answers is None else answers.union(more)
    kind = documents.select(F.col(key)).schema[0].dataType.simpleString()
    return (blocks.groupBy(BLOCK).cogroup(answers.groupBy(BLOCK))
            .applyInArrow(score, f"key {kind}, n_words long, log_score double, word_score double")
            .withColumnRenamed("key", key))
