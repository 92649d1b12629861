"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecart.session import scratch_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches, from links with columns ``a`` and ``b``.

    Every round hangs the larger neighbours of a node, and the node itself, under the smallest one, which
    halves distances; it ends when no link changes. Returns ``node`` and ``component``.
    """
    spark = links.sparkSession
    path = scratch_dir(spark, "components")
    links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct().write.parquet(f"{path}/0")
    state, rounds = None, 0
    while True:
        current = spark.read.parquet(f"{path}/{rounds}")
        now = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                current.select("b", "b").distinct())
        state, rounds = now, rounds + 1
        # Larger neighbours go under the smallest neighbour (or the node, if it is smaller) ...
        both = current.union(current.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        hung = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        # ... then smaller ones, with the node.
        low = hung.groupBy("a").agg(F.min("b").alias("least"))
        lower = hung.join(low, "a")
        (lower.select(F.col("b").alias("a"), F.col("least").alias("b")).union(lower.select("a", "least"))
         .filter("a != b").distinct().write.parquet(f"{path}/{rounds}"))
