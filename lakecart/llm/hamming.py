"""Exact search of the nearest binary codes with an incremental multi-index."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BITS = 64

# Codes are searched in at least so many slices, of about so many codes, for so many queries at a time.
MIN_SLICES = 16
SLICE_CODES = 1 << 20
GROUP_QUERIES = 1 << 18


@lru_cache(maxsize=8)
def _projections(length: int) -> np.ndarray:
    return np.random.default_rng(length).normal(size=(BITS, length))


def binary_code(embedding: Column) -> Column:
    """A 64-bit code of an embedding: the signs of its values, of 64 fixed projections if it has not 64.

    Null for an embedding that is null, empty or has a null in it.
    """
    def encode(vectors: pa.Array) -> pa.Array:
        codes: list[int | None] = []
        for vector in vectors.to_pylist():
            if not vector or None in vector:
                codes.append(None)
                continue
            values = np.array(vector)
            if len(values) != BITS:
                values = _projections(len(values)) @ values
            codes.append(int(np.packbits(values > 0).view(">i8")[0]))
        return pa.array(codes, pa.int64())

    return F.arrow_udf(encode, "long")(embedding)


class MultiIndex:
    """Codes by the values of their segments.

    Two codes that differ in fewer than m * r + i + 1 bits differ in at most r bits in one of the first i + 1 of m
    segments, or in fewer than r bits in one of the others. So a search looks up the values that differ in r bits
    from its own, for r = 0, 1, ... and one segment after the other, until nothing nearer can be left.
    """

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        segments = min(max(round(BITS / math.log2(max(len(codes), 2))), 3), 16)
        edges = [BITS * i // segments for i in range(segments + 1)]
        self.shifts, self.widths = edges[:-1], [b - a for a, b in zip(edges, edges[1:])]
        self.order, self.starts = [], []
        for segment, width in enumerate(self.widths):
            values = self._values(codes, segment)
            self.order.append(np.argsort(values, kind="stable").astype(np.int32))
            self.starts.append(np.append(0, np.cumsum(np.bincount(values, minlength=1 << width))).astype(np.int32))

    def _values(self, codes: np.ndarray, segment: int) -> np.ndarray:
        return ((codes >> np.uint64(self.shifts[segment])) & np.uint64((1 << self.widths[segment]) - 1)).astype(np.int64)

    def search(self, asked: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places in ``asked`` and in the codes, and distances, of the ``k`` codes nearest to each; ties by place."""
        wanted = min(k, len(self.codes))
        active, found, done = np.arange(len(asked)), np.empty(0, np.int64), []
        # The distance of the last of k codes found so far: what is farther is of no use.
        bound = np.full(len(asked), BITS)
        for radius in range(max(self.widths) + 1):
            for segment in range(len(self.widths)):
                if not len(active) or not wanted:
                    break
                found = _nearest(np.concatenate([found, *self._look_up(asked, active, segment, radius, bound, wanted)]), wanted)
                query, distance = found >> _QUERY, found >> _DISTANCE & 127
                ends = np.searchsorted(query, active, side="right")
                full = ends - np.searchsorted(query, active) == wanted
                bound[active[full]] = distance[ends[full] - 1]
                ready = np.zeros(len(asked), bool)
                ready[active[full]] = bound[active[full]] <= len(self.widths) * radius + segment
                done.append(found[ready[query]])
                found, active = found[~ready[query]], active[~ready[active]]
        found = np.concatenate([found, *done])
        return found >> _QUERY, found & (1 << _DISTANCE) - 1, found >> _DISTANCE & 127

    def _look_up(self, asked: np.ndarray, active: np.ndarray, segment: int, radius: int, bound: np.ndarray, k: int) -> Iterator[np.ndarray]:
        """Codes within the bounds whose segment differs in ``radius`` bits, for as many queries at a time as fit in memory."""
        masks = _masks(self.widths[segment], radius)
        halves = active[:len(active) // 2], active[len(active) // 2:]
        if len(active) > 1 and len(active) * len(masks) > _AT_ONCE:
            for half in halves:
                yield from self._look_up(asked, half, segment, radius, bound, k)
            return
        values = (self._values(asked[active], segment)[:, None] ^ masks).ravel()
        begins = self.starts[segment][values].astype(np.int64)
        sizes = self.starts[segment][values + 1] - begins
        total = int(sizes.sum())
        if len(active) > 1 and total > _AT_ONCE:
            for half in halves:
                yield from self._look_up(asked, half, segment, radius, bound, k)
            return
        hit = np.flatnonzero(sizes)
        begins, sizes = begins[hit], sizes[hit]
        at = self.order[segment][np.arange(total) + np.repeat(begins - np.cumsum(sizes) + sizes, sizes)]
        query = np.repeat(active[hit // max(len(masks), 1)], sizes)
        distance = np.bitwise_count(asked[query] ^ self.codes[at])
        near = np.flatnonzero(distance <= bound[query])
        yield _nearest(query[near] << _QUERY | distance[near].astype(np.int64) << _DISTANCE | at[near], k)


# A found code is one number: the query's place, 7 bits of distance and 32 bits of the code's place.
_DISTANCE, _QUERY = 32, 39

# Lookups, and codes found by them, that are held in memory at a time.
_AT_ONCE = 1 << 20


@lru_cache(maxsize=64)
def _masks(width: int, radius: int) -> np.ndarray:
    return np.array([sum(1 << b for b in bits) for bits in combinations(range(width), radius)], np.int64)


def _nearest(found: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` smallest distinct numbers of each query, in order."""
    found = np.unique(found)
    query = found >> _QUERY
    return found[np.arange(len(found)) - np.searchsorted(query, query) < k]


def nearest_codes(rows: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows nearest to each query by Hamming distance, ties by smaller id.

    Both tables have ``id`` and a 64-bit ``code``; rows without a code are never found and queries without one
    find nothing. An id that ``rows`` repeats counts once, with its smallest code. Returns ``query_id``, ``id``, ``distance`` and ``rank`` from 1.

    Codes are dealt into slices, each with a multi-index of its own. Every query is looked up in all slices, and the
    nearest of what they find are the result. Equal codes are kept with their k smallest ids.
    """
    slices = max(MIN_SLICES, rows.count() // SLICE_CODES + 1)
    groups = queries.count() // GROUP_QUERIES + 1
    by_code = Window.partitionBy("code").orderBy("id")
    codes = (rows.filter("code IS NOT NULL AND id IS NOT NULL").groupBy("id").agg(F.min("code").alias("code"))
             .withColumn("_place", F.row_number().over(by_code)).filter(F.col("_place") <= k)
             .select("id", "code", F.pmod(F.xxhash64("code"), F.lit(slices)).alias("slice"),
                     F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group")))
    asked = (queries.filter("code IS NOT NULL").select(F.col("code").alias("query")).distinct()
             .select("query", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))).alias("slice"),
                     F.pmod(F.xxhash64("query"), F.lit(groups)).cast("int").alias("group")))

    def search(own: pa.Table, wanted: pa.Table) -> pa.Table:
        own = own.sort_by("id")
        query = wanted["query"].to_numpy()
        place, at, distance = MultiIndex(own["code"].to_numpy().view(np.uint64)).search(query.view(np.uint64), k)
        return pa.table({"query": query[place], "distance": distance.astype(np.int32), "id": own["id"].take(pa.array(at))})

    kind = rows.schema["id"].dataType.simpleString()
    nearest = Window.partitionBy("query").orderBy("distance", "id")
    best = (codes.groupBy("slice", "group").cogroup(asked.groupBy("slice", "group"))
            .applyInArrow(search, f"query long, distance int, id {kind}")
            .withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= k))
    return (queries.select(F.col("id").alias("query_id"), F.col("code").alias("query")).join(best, "query")
            .select("query_id", "id", "distance", "rank"))
