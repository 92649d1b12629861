"""Keep one row per key, chosen by an ordering.

Implemented as a grouped ``max``/``min`` of a struct rather than a
``row_number`` window: the aggregate is combined map-side before the shuffle,
so a key that holds a large share of the rows (a retried message, a hot
account) is reduced inside each task instead of landing whole in one task.
Struct comparison puts NULL fields first, so with ``max`` a NULL ordering
value counts as the oldest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[Column], latest: bool) -> DataFrame:
    payload = [c for c in df.columns if c not in keys]
    ordering = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    # Remaining columns break ties deterministically. Without an order they decide alone, and the row is sent as it is.
    row = F.struct(*[F.col(c) for c in payload])
    candidate = F.struct(*ordering, row.alias("_row")) if ordering else row
    agg = F.max(candidate) if latest else F.min(candidate)
    picked = df.groupBy(*keys).agg(agg.alias("_pick"))
    return picked.select(*keys, "_pick._row.*" if ordering else "_pick.*")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the greatest by ``order`` (NULL ordering values lowest)."""
    return _pick(df, keys, order, latest=True)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the least by ``order`` (NULL ordering values first)."""
    return _pick(df, keys, order, latest=False)
