"""Top-k rows per group without sending a whole group to one task.

Rows are first ranked inside (group, salt) slices, where the salt is a hash of
the row's own sort key; only each slice's best ``k`` survive, so the final
per-group ranking sees at most ``k * salts`` rows per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SALTS = 16


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
                    salts: int = DEFAULT_SALTS, rank_col: str = "_rank") -> DataFrame:
    """Keep the best ``k`` rows of each group by ``order``; adds ``rank_col`` (1..k).

    ``order`` must be a total order within a group (add a tie-breaker) so the
    result is deterministic.
    """
    salt = F.pmod(F.xxhash64(*[c for c in df.columns if c not in group_cols]), F.lit(salts))
    sliced = df.withColumn("_salt", salt)
    local = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    pruned = sliced.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k).drop("_r", "_salt")
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return pruned.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)
