"""Mixing of sources to target sizes by dependent rounding of the copies of each document."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecart.session import scratch_dir

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_copies: int = 3) -> DataFrame:
    """How much each source should give, from one row a source with ``source`` and ``source_size``.

    Sources take the ``weights`` in turn, in order of their names, null last, and share the total size by
    them. A source gives at most ``max_copies`` times its size; what it can't give is shared by the others.
    """
    spark = sizes.sparkSession
    path = scratch_dir(spark, "sources")
    names = [c for c in sizes.columns if c != "weight"]
    ordered = sizes.select(*names).orderBy(F.col("source").isNull(), "source")
    numbered = ordered.rdd.zipWithIndex().map(lambda x: (*x[0], float(weights[x[1] % len(weights)])))
    schema = ordered.schema.add("weight", "double")
    spark.createDataFrame(numbered, schema).write.parquet(path)
    sources = spark.read.parquet(path)
    most = max_copies * F.col("source_size")
    total = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    level, full = (total[0] or 0) / (total[1] or 1), -1
    while True:
        # What a unit of weight gets, once the sources that can't give their share are full.
        is_full = most <= F.lit(level) * F.col("weight")
        row = sources.agg(F.count_if(is_full), F.sum(F.when(is_full, most)), F.sum(F.when(~is_full, F.col("weight")))).first()
        if row[0] == full or not row[2]:
            break
        full, level = row[0], (total[0] - (row[1] or 0)) / row[2]
    return sources.withColumn("target", F.least(most.cast("double"), F.lit(float(level)) * F.col("weight"))).drop("weight")


def pivotal_rounding(sizes: np.ndarray, shares: np.ndarray, random: np.random.Generator) -> tuple[np.ndarray, int]:
    """Round shares between 0 and 1 to 0 or 1, keeping the sum of size times share.

    Two unrounded items at a time, from the largest down, one gives the other of its mass, at random which
    one, until one of them is whole. Each item's chance to become 1 is its share. Returns the shares and
    the position of the one item that may be left between 0 and 1, or -1.
    """
    shares = shares.copy()
    left = -1
    draws = random.random(len(sizes))
    for at in np.argsort(-sizes, kind="stable"):
        if not 0 < shares[at] < 1:
            continue
        if left < 0:
            left = at
            continue
        a, b, u, v = sizes[left], sizes[at], shares[left], shares[at]
        down, up = min(a * u, b * (1 - v)), min(a * (1 - u), b * v)
        if draws[at] * (down + up) < up:
            whole_left, whole_at = a * u <= b * (1 - v), a * u >= b * (1 - v)
            shares[left] = 0 if whole_left else u - down / a
            shares[at] = 1 if whole_at else v + down / b
        else:
            whole_left, whole_at = a * (1 - u) <= b * v, a * (1 - u) >= b * v
            shares[left] = 1 if whole_left else u + up / a
            shares[at] = 0 if whole_at else v - up / b
        left = -1 if whole_left and whole_at else at if whole_left else left
    return shares, left


def mix_copies(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_copies: int = 3, seed: int = 1,
               key: str = "doc_id", text: str = "text", source: str = "source", group_documents: int = 20_000) -> DataFrame:
    """How often the mix takes each document, so that every source gives its target of words.

    A document's size is its number of words, 0 for a null text. Sources get targets by
    :func:`source_targets`; null is a source of its own. A source's documents are then taken a whole number
    of times, target / size on average, at most ``max_copies`` times. What is left of the fractions of a
    group of documents is one document; these go on to the next round in groups of their own until a source
    has one, which takes the nearer number. So a source misses its target by less than one document.

    Returns the key, ``size``, ``source_size``, ``target`` and ``copies``. The same rows and ``seed`` give the
    same copies.
    """
    spark = documents.sparkSession
    path = scratch_dir(spark, "mix")
    (documents.select(F.col(key).alias("key"), F.col(source).alias("source"),
                      F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
     .write.parquet(f"{path}/sizes"))
    sized = spark.read.parquet(f"{path}/sizes")
    groups = F.ceil(F.count("*") / group_documents)
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"), groups.alias("groups")),
                             weights, max_copies)
    most = sources.agg(F.max("groups")).first()[0] or 1
    per_copy = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    own = sources.withColumnRenamed("source", "_source")
    left = (sized.join(own, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
            .withColumn("copies", F.floor(per_copy).cast("long"))
            .withColumn("share", F.when(F.col("size") > 0, per_copy - F.col("copies")).otherwise(0.0))
            .withColumn("part", F.pmod(F.xxhash64("key", F.lit(seed)), "groups")).drop("groups"))
    schema, rounds = left.schema, []
    while True:
        last = most <= 1
        left.groupBy("source", "part").applyInArrow(_rounding(seed + len(rounds), last), schema).write.parquet(f"{path}/{len(rounds)}")
        rounds.append(spark.read.parquet(f"{path}/{len(rounds)}"))
        if last:
            break
        most = -(-most // group_documents)
        left = rounds[-1].filter("share > 0").withColumn("part", F.pmod("part", F.lit(most)))
    settled = rounds[0].filter("share = 0")
    for more in rounds[1:]:
        settled = settled.union(more.filter("share = 0"))
    return settled.select(F.col("key").alias(key), "size", "source_size", "target", "copies")


def _rounding(seed: int, last: bool):
    def settle(group: pa.Table) -> pa.Table:
        group = group.sort_by([("size", "descending"), ("key", "ascending")])
        random = np.random.default_rng([seed, group["part"][0].as_py(), group["source_size"][0].as_py()])
        shares, left = pivotal_rounding(group["size"].to_numpy().astype(float), group["share"].to_numpy(), random)
        if left >= 0 and last:
            shares[left] = round(shares[left])
        rest = np.where((shares > 0) & (shares < 1), shares, 0.0)
        copies = group["copies"].to_numpy() + (shares >= 1)
        names = group.column_names
        return (group.set_column(names.index("copies"), "copies", pa.array(copies))
                .set_column(names.index("share"), "share", pa.array(rest)))
    return settle


def mix(documents: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The mixed documents: each row as often as :func:`mix_copies` takes it, with its columns.

    Rows that share a key are taken equally often, by the decision for one of them.
    """
    copies = mix_copies(documents, key=key, **options).groupBy(F.col(key).alias("_key")).agg(F.max("copies").alias("_copies"))
    return (documents.join(copies.filter("_copies > 0"), F.col(key).eqNullSafe(F.col("_key")))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*documents.columns))
