"""Corpus-wide facts about the n-grams of documents, without a row for each n-gram.

Documents are dealt into blocks of a few megabytes. Each block lists the distinct 64-bit keys of its
n-grams once; the lists are cut by key into parts, and each part brings the equal keys of all blocks
together and answers every block about its keys, in the order asked. However common a key is, a block asks
about it once, so no part is larger than the others for it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecart.llm.words import in_small_batches

BLOCK = "_block"

# For a block of documents, and earlier answers to it if there are any: keys, and a value for each.
Question = Callable[..., tuple[np.ndarray, np.ndarray]]


def in_blocks(documents: DataFrame, key: str, text: str, block_bytes: int = 2 << 20) -> tuple[DataFrame, int]:
    """Add the block of each document, by its key, and return the number of blocks too."""
    size = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = size // block_bytes + 1
    return in_small_batches(documents).withColumn(BLOCK, F.pmod(F.xxhash64(key), F.lit(blocks))), blocks


def pack(values: np.ndarray) -> bytes:
    """64-bit values in few bytes if they are small: first bytes, second bytes, ... of all values, compressed."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T
    return len(values).to_bytes(8, "little") + pa.Codec("zstd").compress(planes.tobytes(), asbytes=True)


def unpack(raw: bytes, kind: type) -> np.ndarray:
    size = int.from_bytes(raw[:8], "little")
    planes = pa.Codec("zstd").decompress(raw[8:], size * 8, asbytes=True) if size else b""
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, size).T).view(kind)[:, 0]


@dataclass
class Exchange:
    """How blocks ask about keys.

    ``reduce`` combines the values of equal keys over all blocks, and ``answer`` makes the answers from the
    values asked with and the combined ones. ``width`` is the number of bytes of a key that are compared,
    besides those that choose its part. ``packed`` exchanges send whole keys, as the gaps between sorted ones,
    and need 64-bit values and answers; they take less disk and more time.
    """

    question: Question
    reduce: np.ufunc
    answer: Callable[[np.ndarray, np.ndarray], np.ndarray]
    parts: int
    value_type: type
    answer_type: type
    width: int = 8
    packed: bool = False

    def _by_part(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The order of keys by part, the parts that have any, and where each begins (one more than parts)."""
        part = (keys % np.uint64(self.parts)).astype(np.int32)
        order = np.argsort(part, kind="stable")
        full, at = np.unique(part[order], return_index=True)
        return order, full, np.append(at, len(keys))

    def _write_keys(self, keys: np.ndarray) -> bytes:
        if self.packed:
            return pack(np.diff(keys // np.uint64(self.parts), prepend=np.uint64(0)))
        return np.ascontiguousarray(keys).view(np.uint8).reshape(-1, 8)[:, :self.width].tobytes()

    def _read_keys(self, lists: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The keys of all lists, equal where the written ones are, and where each list ends."""
        if self.packed:
            found = [np.cumsum(unpack(x, np.uint64), dtype=np.uint64) for x in lists]
            return np.concatenate(found), np.cumsum([len(x) for x in found])
        raw = np.frombuffer(b"".join(lists), np.uint8).reshape(-1, self.width)
        keys = np.zeros((len(raw), 8), np.uint8)
        keys[:, :self.width] = raw
        return keys.view(np.uint64)[:, 0], np.cumsum([len(x) // self.width for x in lists])

    def _write(self, values: np.ndarray) -> bytes:
        return pack(values) if self.packed else values.tobytes()

    def _read(self, lists: list[bytes], kind: type) -> np.ndarray:
        if self.packed:
            return np.concatenate([np.empty(0, kind), *(unpack(x, kind) for x in lists)])
        return np.frombuffer(b"".join(lists), kind)

    def answers(self, blocks: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
        """The answers for each block and part: to be grouped with the blocks again.

        With ``earlier`` answers, the question gets those to its block too.
        """

        def ask(block: pa.Table) -> pa.Table:
            return write(block, *self.question(block))

        def ask_again(block: pa.Table, known: pa.Table) -> pa.Table:
            return write(block, *self.question(block, known))

        def write(block: pa.Table, keys: np.ndarray, values: np.ndarray) -> pa.Table:
            order, full, at = self._by_part(keys)
            keys, values = keys[order], values[order].astype(self.value_type)
            return pa.table({
                "part": pa.array(full, pa.int32()), BLOCK: pa.array([block[BLOCK][0].as_py()] * len(full), pa.int64()),
                "keys": pa.array([self._write_keys(keys[a:b]) for a, b in zip(at, at[1:])], pa.binary()),
                "asked": pa.array([self._write(values[a:b]) for a, b in zip(at, at[1:])], pa.binary())})

        def reply(part: pa.Table) -> pa.Table:
            keys, ends = self._read_keys(part["keys"].to_pylist())
            values = self._read(part["asked"].to_pylist(), self.value_type)
            order = np.argsort(keys, kind="stable")
            keys = keys[order]
            starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            total = np.empty_like(values)
            total[order] = np.repeat(self.reduce.reduceat(values[order], starts), np.diff(np.append(starts, len(keys))))
            answers = self.answer(values, total).astype(self.answer_type)
            return pa.table({BLOCK: part[BLOCK], "part": part["part"], "answers": pa.array(
                [self._write(answers[a:b]) for a, b in zip([0, *ends[:-1]], ends)], pa.binary())})

        columns = f"part int, {BLOCK} long, keys binary, asked binary"
        asked = (blocks.groupBy(BLOCK).applyInArrow(ask, columns) if earlier is None else
                 blocks.groupBy(BLOCK).cogroup(earlier.groupBy(BLOCK)).applyInArrow(ask_again, columns))
        return asked.groupBy("part").applyInArrow(reply, f"{BLOCK} long, part int, answers binary")

    def read(self, keys: np.ndarray, answers: pa.Table) -> np.ndarray:
        """The answers for a block's keys, in their order."""
        by_part = dict(zip(answers["part"].to_pylist(), answers["answers"].to_pylist()))
        order, *_ = self._by_part(keys)
        out = np.empty(len(keys), self.answer_type)
        out[order] = self._read([by_part[p] for p in sorted(by_part)], self.answer_type)
        return out
