"""Stable surrogate keys for dimension and fact tables.

Existing rows keep their key.  New natural keys are numbered above the
current maximum without a global sort: rows are hashed into buckets, numbered
inside each bucket, and each bucket is offset by the sizes of the buckets
before it (a table of ``buckets`` rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 1024


def assign_surrogate_keys(current: DataFrame, natural_key: str, key_col: str,
                          previous: DataFrame | None = None,
                          buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``key_col`` to ``current`` (one row per ``natural_key``).

    Natural keys present in ``previous`` (which carries ``natural_key`` and
    ``key_col``) keep their key; others get keys greater than every key in
    ``previous``, dense from ``max + 1``.
    """
    if previous is None:
        known = None
        base = 0
        fresh = current
    else:
        known = previous.select(natural_key, key_col)
        fresh = current.join(known, natural_key, "left_anti")
        # One scalar reaches the driver: the largest key handed out so far.
        base = known.agg(F.max(key_col)).first()[0] or 0

    bucket = F.pmod(F.xxhash64(F.col(natural_key)), F.lit(buckets)).cast("int")
    numbered = (fresh.withColumn("_bucket", bucket)
                .withColumn("_rn", F.row_number().over(
                    Window.partitionBy("_bucket").orderBy(F.col(natural_key)))))
    # Bucket sizes come from a separate count, combined map-side, so only
    # ``buckets`` rows per task are shuffled for it, not the numbered rows.
    sizes = fresh.select(bucket.alias("_bucket")).groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_bucket",
        (F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"))
    # ``offsets`` has at most ``buckets`` rows: broadcasting it is bounded.
    new_rows = (numbered.join(F.broadcast(offsets), "_bucket")
                .withColumn(key_col, (F.lit(int(base)).cast("bigint")
                                      + F.coalesce(F.col("_off"), F.lit(0)) + F.col("_rn")).cast("bigint"))
                .drop("_bucket", "_rn", "_off"))
    if known is None:
        return new_rows
    old_rows = current.join(known, natural_key, "inner")
    return old_rows.unionByName(new_rows)
