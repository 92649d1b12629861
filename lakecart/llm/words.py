"""Words, lines and n-grams of a batch of texts, as NumPy arrays over the batch's UTF-8 bytes.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed and carriage return.
Words, lines and n-grams are compared through 64-bit hashes that depend on their bytes alone, so equal
ones get equal hashes in every task and every run.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def _keep_memory() -> None:
    """Let a task reuse its memory from batch to batch.

    The arrays here live for a moment. Getting fresh or huge pages from the system for each of them can take
    longer than all work on them, so what is freed stays with the process (M_TRIM_THRESHOLD, M_MMAP_THRESHOLD).
    """
    np._core.multiarray._set_madvise_hugepage(False)
    pa.set_memory_pool(pa.system_memory_pool())
    mallopt = getattr(ctypes.CDLL(None), "mallopt", None)
    if mallopt:
        mallopt(-1, 1 << 30)
        mallopt(-3, 32 << 20)


_keep_memory()

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_MULTIPLIER = np.uint64(0xD1342543DE82EF95)
_INVERSE = np.uint64(pow(0xD1342543DE82EF95, -1, 1 << 64))
_STEP = np.uint64(0x9E3779B97F4A7C15)

# Bytes hashed at a time: keeps the 8-byte intermediates of a slice small.
_SLICE = 1 << 18


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a fixed bijection)."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_codes(skip: bytes, lower: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _STEP) | np.uint64(1)
    if lower:
        codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    codes[list(skip)] = 0
    return codes


_WORD_CODES = {lower: _byte_codes(b"\x20\x09\x0a\x0b\x0c\x0d", lower) for lower in (False, True)}
_LINE_CODES = _byte_codes(b"\n", False)


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_MULTIPLIER, _INVERSE):
        powers = np.full(length, base, np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


def _hash_runs(data: np.ndarray, starts: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Hash the bytes from each start up to the next one; bytes of code 0 don't count."""
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + _SLICE)))
        begin, end = int(starts[first]), int(starts[last]) if last < len(starts) else len(data)
        length = max(_SLICE * 2, 1 << (end - begin).bit_length())
        powers, inverses = _powers(length)
        values = codes[data[begin:end]]
        values *= powers[:end - begin]
        own = starts[first:last] - begin
        hashes[first:last] = np.add.reduceat(values, own) * inverses[own]
        first = last
    return mix(hashes)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array and where each text begins (one more offset than texts)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.empty(0, np.uint8)
    return raw, at - at[0]


@dataclass
class Words:
    """The words of a batch: byte ranges, and per text the index of its first word (one more than texts)."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """One 64-bit hash a word; ``lower`` takes A-Z for a-z."""
        return _hash_runs(self.data, self.starts, _WORD_CODES[lower])


def find_words(texts: pa.Array) -> Words:
    data, offsets = text_bytes(texts)
    inside = ~SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def ngrams(hashes: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words inside one text, and the index of each run's first word."""
    total = len(hashes)
    if total < n:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    # Runs of 1, 2, 4, ... words are joined to runs of n.
    out, done, power, size = None, 0, hashes, 1
    with np.errstate(over="ignore"):
        while True:
            if n & size:
                if out is None:
                    out = power[:total - n + 1].copy() if size == n else power
                else:
                    keep = total - done - size + 1
                    out = out[:keep] * np.uint64(pow(int(_STEP), size, 1 << 64)) + power[done:done + keep]
                done += size
            if done == n:
                break
            keep = len(power) - size
            power = power[:keep] * np.uint64(pow(int(_STEP), size, 1 << 64)) + power[size:size + keep]
            size *= 2
    # A run that starts within the last n - 1 words of its text would reach into the next one.
    inside = np.ones(total, bool)
    for back in range(1, n):
        at = first[1:] - back
        inside[at[at >= first[:-1]]] = False
    at = np.flatnonzero(inside[:total - n + 1])
    return mix(out[:total - n + 1][at]), at


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the values between consecutive offsets."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return np.diff(total[offsets])


def repeated(keys: np.ndarray) -> np.ndarray:
    """True for each key that occurs more than once."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = ordered[1:] == ordered[:-1]
    out = np.empty(len(keys), bool)
    out[order] = same[1:] | same[:-1]
    return out


def line_hashes(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text index of every line that holds a word; lines end at newlines and keep all other bytes."""
    data, offsets = words.data, words.offsets
    newline = data == 0x0A
    begins = ~newline
    begins[1:] &= newline[:-1]
    edges = offsets[offsets < len(data)]
    begins[edges] = ~newline[edges]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    hashes = _hash_runs(data, starts, _LINE_CODES)
    full = np.diff(np.append(np.searchsorted(words.starts, starts), len(words.starts))) > 0
    return hashes[full], np.searchsorted(offsets, starts[full], side="right") - 1


def spare_name(documents: DataFrame, name: str) -> str:
    """``name``, made longer until no column has it."""
    taken = {column.lower() for column in documents.columns}
    while name.lower() in taken:
        name += "_"
    return name


def in_small_batches(documents: DataFrame) -> DataFrame:
    """Let the session hand texts to Python by the thousand: they are long, and tasks should stay small."""
    documents.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1000)
    return documents


def by_slices(function: Callable[[pa.Array], pa.Array], texts: pa.Array, size: int = 1 << 20) -> pa.Array:
    """Apply a function of texts to slices of about ``size`` bytes, so that its arrays stay small."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    out, start = [], 0
    while start < len(texts) or not out:
        done = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, done + size, side="right")))
        out.append(function(texts.slice(start, end - start)))
        start = end
    return pa.concat_arrays(out)
