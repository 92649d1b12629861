"""How the tokens of two tokenizers correspond over a corpus.

Both tokenizers read the same bytes. Where tokens of both end at the same byte, the text is cut into groups; two
tokens whose bytes overlap are linked. How many documents hold a link says which token of the second
vocabulary stands for one of the first, for instance to carry embeddings over from one model to another.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecart.llm.tokens import LONGEST_SPACE, by_ranks
from lakecart.llm.words import in_small_batches, sums
from lakecart.session import scratch_dir

# Pieces of text that a task remembers; beyond this it starts afresh, so memory stays bounded.
_REMEMBERED = 400_000

# Neither tokenizer joins bytes over a space that follows another kind of character.
_CUT = re.compile(r"(?<=\S)(?= )")

# Documents that look up their links together.
_BLOCK = 1000


# Marks of a link, above the two ids (a in bits 32 to 59, b in bits 0 to 31): the first one of its first or second
# token, and the last one of its group.
_FIRST_A, _FIRST_B, _LAST = 1 << 60, 1 << 61, 1 << 62
_IDS = _FIRST_A - 1


def align(size_a: np.ndarray, size_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Compare two token sequences over the same bytes, given the size in bytes of every token.

    Returns the links as indexes of both sequences, in order, and for the tokens of both whether they end a group.
    """
    end_a, end_b = np.cumsum(size_a), np.cumsum(size_b)
    first, last = np.searchsorted(end_b, end_a - size_a, side="right"), np.searchsorted(end_b, end_a)
    many = last - first + 1
    token_a = np.repeat(np.arange(len(size_a)), many)
    token_b = np.arange(len(token_a)) + np.repeat(first - np.cumsum(many) + many, many)
    closes_a = end_b[last] == end_a
    closes_b = np.zeros(len(size_b), bool)
    closes_b[last[closes_a]] = True
    return token_a, token_b, closes_a, closes_b


class Aligner:
    """Aligns texts by a byte-level ``.json`` file of ``tokenizers`` and a ``.model`` file of ``sentencepiece``."""

    def __init__(self, byte_level: str, pieces: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        spec = json.loads(byte_level)
        special = {x["content"] for x in spec.get("added_tokens") or []}
        vocabulary = spec["model"]["vocab"]
        self._fast = by_ranks(vocabulary, special)
        self._a = Tokenizer.from_str(byte_level)
        self._a.no_truncation()
        self._a.no_padding()
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_proto=pieces)
        self.bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for data in self._fast.token_byte_values():
            self.bytes_a[self._fast.encode_single_token(data)] = data
        self.bytes_b = [bytes([int(x[3:5], 16)]) if self._b.is_byte(i) else x.replace("\u2581", " ").encode()
                        for i, x in enumerate(map(self._b.id_to_piece, range(self._b.get_piece_size())))]
        self._size_a, self._size_b = (np.array([*map(len, x)], np.int64) for x in (self.bytes_a, self.bytes_b))
        self._space = self._b.piece_to_id("\u2581")
        # For each id of the first vocabulary the one of the second with the same bytes, or -1.
        ids = {x: i for i, x in enumerate(self.bytes_b) if not self._b.is_byte(i) and not self._b.is_control(i)}
        self.same = np.array([ids.get(x, -1) if x else -1 for x in self.bytes_a], np.int64)
        # How an id is written before a token of its own kind (,), at the end of its side (|), group (;) or text.
        self._written = [f"{i}{mark}" for ids, marks in ((self.bytes_a, ",|"), (self.bytes_b, ",;\n")) for mark in marks for i in range(len(ids))]
        self._known: dict[str, tuple[str, bytes]] = {}
        self._changed: set[str] = set()

    def _learn(self, pieces: list[str]) -> None:
        """Align pieces of text that each begin with a space, or note that a tokenizer changes their bytes."""
        first = [self._fast.encode_ordinary(x) if len(x) < LONGEST_SPACE else self._a.encode(x, add_special_tokens=False).ids for x in pieces]
        # The second tokenizer adds the space itself, but makes nothing of an empty text.
        second = [x or [self._space] for x in self._b.encode([x[1:] for x in pieces], num_threads=1)]
        for i in reversed(range(len(pieces))):
            data = pieces[i].encode()
            if b"".join([self.bytes_a[x] for x in first[i]]) != data or b"".join([self.bytes_b[x] for x in second[i]]) != data:
                self._changed.add(pieces[i])
                self._known[pieces[i]] = "", b""
                del pieces[i], first[i], second[i]
        if not pieces:
            return
        # All pieces are aligned as one sequence: both tokenizers end a token at the end of each.
        a, b = (np.fromiter(chain.from_iterable(x), np.int64) for x in (first, second))
        end_a, end_b = (np.cumsum([*map(len, x)]) for x in (first, second))
        token_a, token_b, closes_a, closes_b = align(self._size_a[a], self._size_b[b])
        new_a, new_b = (np.diff(x, prepend=-1) > 0 for x in (token_a, token_b))
        last = np.append(new_a[1:], True) & closes_a[token_a]
        links = (a[token_a] << 32 | b[token_b] | new_a * _FIRST_A | new_b * _FIRST_B | last * _LAST).tobytes()
        at = [0, *(8 * np.searchsorted(token_a, end_a)).tolist()]

        mark_b = closes_b.astype(np.int64)
        mark_b[end_b - 1] = 2
        written = np.append(a + closes_a * len(self.bytes_a), b + 2 * len(self.bytes_a) + mark_b * len(self.bytes_b))
        group_a, group_b = (np.cumsum(x) - x for x in (closes_a, closes_b))
        order = np.argsort(np.append(2 * group_a, 2 * group_b + 1), kind="stable")
        groups = "".join(map(self._written.__getitem__, written[order].tolist())).split("\n")
        self._known.update(zip(pieces, zip(groups, [links[i:j] for i, j in zip(at, at[1:])])))

    def texts(self, texts: list[str | None]) -> Iterator[tuple[str, bytes]]:
        """The groups and links of each text; both are empty where a tokenizer changes its bytes."""
        if len(self._known) > _REMEMBERED:
            self._known.clear()
            self._changed.clear()
        cut = [_CUT.split(" " + text) if text else [] for text in texts]
        new = iter(set().union(*cut).difference(self._known))
        while some := list(islice(new, 20_000)):
            self._learn(some)
        for pieces in cut:
            found = [*map(self._known.__getitem__, pieces)] if not self._changed or self._changed.isdisjoint(pieces) else []
            yield ";".join([x for x, _ in found]), b"".join([x for _, x in found])


@lru_cache(maxsize=2)
def _aligner(byte_level: str, pieces: bytes) -> Aligner:
    return Aligner(byte_level, pieces)


def _lists(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(values, kind))


def _aligned(aligner: Aligner, texts: list[str | None]) -> pa.StructArray:
    groups, raw = zip(*aligner.texts(texts))
    links, size = np.frombuffer(b"".join(raw), np.int64), np.array([len(x) // 8 for x in raw])
    row, offsets = np.repeat(np.arange(len(texts)), size), np.append(0, np.cumsum(size))
    counts = [sums((links & mark) > 0, offsets) for mark in (_FIRST_A, _FIRST_B, _LAST)]
    # The distinct links of each text, with the number of times that it has them.
    a, b, ids = (links & _IDS) >> 32, links & 0xFFFFFFFF, len(aligner.bytes_b)
    found, times = np.unique((row * len(aligner.bytes_a) + a) * ids + b, return_counts=True)
    (row, a), b = np.divmod(found // ids, len(aligner.bytes_a)), found % ids
    same = aligner.same[a] == b
    split = [np.bincount(row[x], minlength=len(texts)) for x in (same, ~same)]
    return pa.StructArray.from_arrays(
        [pa.array(groups), *[pa.array(x, pa.int64()) for x in (*counts, size)],
         _lists(a[same], split[0], pa.int32()), _lists(times[same], split[0], pa.int32()),
         _lists((a << 32 | b)[~same], split[1], pa.int64()), _lists(times[~same], split[1], pa.int32())],
        ["groups", "n_a", "n_b", "n_groups", "n_links", "same", "same_times", "other", "other_times"])


def align_texts(documents: DataFrame, byte_level_file: str, piece_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The tokens of every whole text by two tokenizers, cut into groups, and the links between them.

    Both read a space and the text; special tokens in it are plain text. Returns the key; ``groups``, such as ``5,6|9;7|8,3``:
    the ids of the first tokenizer and those of the second, group by group; the numbers of tokens, groups and links; and
    the distinct links with the times that the text has them. Most link a token to the one with the same bytes: those are
    listed as ``same`` by the first id alone, all others as ``other`` with the first id in the upper 32 bits.

    Null and empty texts have no tokens, nor do texts whose bytes a tokenizer changes. Repeated and null keys are rows
    like others. The driver reads the files, see :class:`Aligner`.
    """
    with open(byte_level_file, encoding="utf-8") as file:
        byte_level = file.read()
    with open(piece_file, "rb") as file:
        pieces = file.read()

    def aligned(texts: pa.Array) -> pa.Array:
        some = [_aligned(_aligner(byte_level, pieces), texts.slice(i, 250).to_pylist()) for i in range(0, len(texts), 250)]
        return pa.concat_arrays(some) if some else _aligned(_aligner(byte_level, pieces), [None]).slice(1)

    kind = ("groups string, n_a long, n_b long, n_groups long, n_links long, same array<int>, same_times array<int>, "
            "other array<long>, other_times array<int>")
    return in_small_batches(documents).select(F.col(key), F.arrow_udf(aligned, kind)(F.col(text)).alias("_aligned")).select(key, "_aligned.*")


def _count_same(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        found = np.bincount(batch["same"].flatten())
        total = np.pad(total, (0, max(0, len(found) - len(total))))
        total[:len(found)] += found
    ids = np.flatnonzero(total)
    yield pa.record_batch({"a": pa.array(ids, pa.int32()), "documents": pa.array(total[ids], pa.int64())})


def rate_links(aligned: DataFrame) -> DataFrame:
    """Rate the links of every text by how many texts of the corpus hold them.

    Adds ``n_best``, the links that no other link of the same first id exceeds, and ``count_sum``, the sum over all links.
    Links between tokens of the same bytes are counted in one vector for each task, as long as the vocabulary. Only the others are
    shuffled, once for each block of texts that has them, so a link that every text has is no larger than others.
    """
    spark = aligned.sparkSession
    path = scratch_dir(spark, "alignment")
    (aligned.withColumn("_block", F.floor(F.monotonically_increasing_id() / _BLOCK)).write.parquet(f"{path}/texts"))
    texts = spark.read.parquet(f"{path}/texts")
    (texts.select(F.explode("other").alias("link")).groupBy("link").agg(F.count("*").alias("documents")).write.parquet(f"{path}/other"))
    other = spark.read.parquet(f"{path}/other")
    same = texts.select("same").mapInArrow(_count_same, "a int, documents long").groupBy("a").agg(F.sum("documents").alias("same"))
    most = other.groupBy(F.shiftright("link", 32).cast("int").alias("a")).agg(F.max("documents").alias("other"))
    # At most one row for each id of the first vocabulary.
    found = same.join(most, "a", "full").toArrow()
    ids = found["a"].to_numpy()
    counts, best = (np.zeros(ids.max(initial=-1) + 1, np.int64) for _ in range(2))
    counts[ids] = found["same"].fill_null(0).to_numpy()
    best[ids] = np.maximum(counts[ids], found["other"].fill_null(0).to_numpy())

    def rate(block: pa.Table, links: pa.Table) -> pa.Table:
        block, links = block.combine_chunks(), links.sort_by("link")
        known, documents = links["link"].to_numpy(), links["documents"].to_numpy()
        n_best, total = np.zeros(len(block), np.int64), np.zeros(len(block), np.int64)
        for column in ("same", "other"):
            values, times = (block[x].combine_chunks().flatten().to_numpy() for x in (column, f"{column}_times"))
            count = counts[values] if column == "same" else documents[np.searchsorted(known, values)]
            first = values if column == "same" else values >> 32
            offsets = np.append(0, np.cumsum(block[column].combine_chunks().value_lengths().to_numpy()))
            n_best += sums(times * (count == best[first]), offsets)
            total += sums(times * count, offsets)
        return block.select(kept).append_column("n_best", pa.array(n_best)).append_column("count_sum", pa.array(total))

    kept = [x for x in aligned.columns if x not in ("same", "same_times", "other", "other_times")]
    schema = aligned.select(*kept).schema.add("n_best", "long").add("count_sum", "long")
    asked = texts.select(F.col("_block").alias("_asks"), F.explode("other").alias("link")).distinct().join(other, "link")
    return texts.groupBy("_block").cogroup(asked.groupBy("_asks")).applyInArrow(rate, schema)
