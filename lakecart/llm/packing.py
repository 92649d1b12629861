"""Packing of pieces of text into sequences of bounded size by vector best-fit."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakecart.session import scratch_dir


def best_fit(lengths: np.ndarray, capacities: tuple[float, float, float], weights: tuple[float, float, float],
             rule: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """Place pieces, longest first, into the open bin that they fit best; returns each piece's bin and offset.

    A piece of n tokens takes n tokens, one document and n * n of attention cost, and a bin holds up to
    ``capacities`` of these. Of the bins with room in all three, ``norm`` takes the one with the smallest
    weighted norm of what would be left, ``dot`` the one with the largest weighted dot-product of the piece
    and what is left, both in shares of the capacities. A piece that fits nowhere opens a bin; one that
    exceeds a capacity by itself gets a bin of its own.
    """
    n = len(lengths)
    bins, offsets = np.empty(n, np.int64), np.zeros(n, np.int64)
    tokens, documents, attention = capacities
    room = np.empty((3, n))
    ids = np.empty(n, np.int64)
    opened = used = 0
    smallest = lengths.min(initial=0)
    shares = np.array(weights)[:, None]
    for at in np.argsort(-lengths, kind="stable"):
        length = float(lengths[at])
        need = np.array([[length / tokens], [1 / documents], [length * length / attention]])
        left = room[:, :used] - need
        fits = left.min(axis=0) >= -1e-9
        if fits.any():
            cost = (shares * left * left).sum(axis=0) if rule == "norm" else -(shares * need * room[:, :used]).sum(axis=0)
            best = int(np.argmin(np.where(fits, cost, np.inf)))
            bins[at], offsets[at] = ids[best], round((1 - room[0, best]) * tokens)
            room[:, best] = left[:, best]
        else:
            best = used
            bins[at], ids[used] = opened, opened
            room[:, used] = 1 - need[:, 0]
            opened, used = opened + 1, used + 1
        if room[0, best] * tokens < max(smallest, 1) - 0.5 or room[1, best] * documents < 0.5:
            # Nothing fits any more: the last open bin takes its place.
            used -= 1
            room[:, best], ids[best] = room[:, used], ids[used]
    return bins, offsets


def pack(pieces: DataFrame, capacity: int, max_documents: int | None = None, max_attention: int | None = None,
         weights: tuple[float, float, float] = (1.0, 1.0, 1.0), rule: str = "norm",
         group_pieces: int = 20_000) -> DataFrame:
    """Put pieces into sequences of at most ``capacity`` tokens; adds ``sequence_id`` and ``offset``.

    ``pieces`` has a column ``length``; its other columns are carried along. ``max_documents`` and
    ``max_attention`` (the sum of squared lengths) bound a sequence too; by default they allow whatever
    ``capacity`` allows. ``weights`` are those of tokens, documents and attention cost in :func:`best_fit`.

    The pieces are dealt at random into groups of about ``group_pieces``, which are packed on their own, so
    no task needs more than a group, and each group leaves at most a few sequences less than full.
    """
    spark = pieces.sparkSession
    path = scratch_dir(spark, "pieces")
    pieces.write.parquet(path)
    pieces = spark.read.parquet(path)
    groups = max(1, math.ceil(pieces.count() / group_pieces))
    capacities = (capacity, max_documents or capacity, max_attention or capacity * capacity)
    # Two runs of a task read the same rows of the same file, so they draw the same groups.
    dealt = pieces.withColumn("_group", F.floor(F.rand(7) * groups).cast("long"))

    def place(group: pa.Table) -> pa.Table:
        bins, offsets = best_fit(group["length"].to_numpy(), capacities, weights, rule)
        first = group["_group"][0].as_py() << 32
        return (group.drop(["_group"]).append_column("sequence_id", pa.array(bins + first))
                .append_column("offset", pa.array(offsets)))

    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])
    return dealt.groupBy("_group").applyInArrow(place, schema)
