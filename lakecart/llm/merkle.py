"""Merkle trees over the rows of a dataset: one root for a release, and a short proof for every row.

The rows of each part of a dataset (a language, a shard) are the leaves of a tree of their own, and the roots of
these trees are the leaves of the tree above them. Whoever holds the root can check a row with the digests of
its siblings on the way up, without the rest of the data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakecart.session import scratch_dir


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value with its length in bytes before it, so that no two rows read alike.

    A null is a lone ``-``, which no value can be.
    """
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to with the siblings of a proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def siblings_digest(proof: Column) -> Column:
    """One digest for all siblings of a proof, from the leaf to the root."""
    return F.sha2(F.concat_ws("", F.transform(proof, lambda step: F.concat(step["left"], step["right"]))), 256)


@dataclass
class Manifest:
    """The root of a dataset (None without rows) and ``proofs`` of its rows.

    ``proofs`` has the columns kept of each row, its ``leaf``, the ``subroot`` of its part, and ``proof``, an
    array of (left, right): the joined digests of the siblings before and after the node, from the leaf up.
    """

    root: str | None
    proofs: DataFrame


def _numbered(rows: DataFrame, order: list[str], path: str) -> DataFrame:
    """Rows with their ``number`` in the given order, from 0, without bringing them all to one task.

    Sorted ranges are numbered each on their own and then moved up by the rows of the ranges before them.
    """
    (rows.repartitionByRange(*[F.col(x) for x in order]).sortWithinPartitions(*order)
     .withColumn("at", F.monotonically_increasing_id()).write.parquet(path))
    rows = rows.sparkSession.read.parquet(path).withColumn("range", F.shiftright("at", 33))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy("range").agg(F.min("at").alias("first_at"), F.count("*").alias("rows")).select(
        "range", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first_at")).alias("shift"))
    # One row for each task that wrote the ranges.
    return rows.join(F.broadcast(ranges), "range").withColumn("number", F.col("at") + F.col("shift")).drop("at", "range", "shift")


def _climb(nodes: DataFrame, level: int, size: int, fanout: int, path: str) -> tuple[list[DataFrame], list[DataFrame]]:
    """Join nodes to parents until every tree has one node left.

    A node is known by its ``level`` and the number of its ``first`` leaf. ``place`` is where it stands among the
    ``size`` nodes of its tree on that level. Returns the runs of siblings of every level, and the roots.
    """
    runs, roots = [], []
    while size > 1:
        roots.append(nodes.filter("size = 1"))
        (nodes.filter("size > 1").groupBy("tree", F.floor(F.col("place") / fanout).alias("place"))
         .agg(F.array_sort(F.collect_list(F.struct("first", "level", "digest", "kept"))).alias("members"), F.first("size").alias("size"))
         .write.parquet(f"{path}/{level}"))
        runs.append(nodes.sparkSession.read.parquet(f"{path}/{level}").withColumn("up_level", F.lit(level + 1)))
        level, size = level + 1, -(-size // fanout)
        nodes = runs[-1].select(
            "tree", "place", F.ceil(F.col("size") / fanout).alias("size"), F.col("up_level").alias("level"),
            F.col("members")[0]["first"].alias("first"), F.sha2(F.concat_ws("", "members.digest"), 256).alias("digest"),
            F.lit(None).cast("string").alias("kept"))
    return runs, [*roots, nodes]


def _steps(runs: DataFrame, top: bool) -> DataFrame:
    """For every node of the runs: its siblings, and its parent as the node to go on from."""
    joined = F.array_join("members.digest", "")
    return (runs.select("up_level", F.col("members")[0]["first"].alias("up_first"), joined.alias("all"), F.posexplode("members").alias("at", "own"))
            .select("own.level", "own.first", "up_level", "up_first", F.col("own.digest").alias("digest"), F.col("own.kept").alias("kept"),
                    F.array(F.struct(F.expr("substring(all, 1, at * 64)").alias("left"), F.expr("substring(all, at * 64 + 65)").alias("right"),
                                     F.lit(top).alias("top"))).alias("proof")))


def manifest(rows: DataFrame, leaf: Column, part: Column, order: Column, keep: list[Column], fanout: int = 8) -> Manifest:
    """Build the trees of a dataset and the proof of every row.

    ``leaf`` is the digest of a row. Rows of equal ``part`` (null is a part too) form a tree in ascending
    ``order``, nulls first; rows equal in both stand in the order of their digests, so repeated rows are leaves side by side
    and the root doesn't depend on how the table was read. On every level ``fanout`` neighbours get one
    parent, which is the digest of their digests joined; the last ones may be fewer. A tree of one row is its leaf.

    Proofs grow by pointer jumping. A node first knows its siblings and its parent; each round it takes over what
    the node that it points to knows, and points where that one points. So the way to the root doubles with
    every round. Leaves with the same parent share the way above it, so they join last.
    """
    spark = rows.sparkSession
    path = scratch_dir(spark, "merkle")
    # Digests are taken once: sorting by ranges reads its input twice.
    rows.select(part.alias("part"), order.alias("order"), leaf.alias("digest"), F.struct(*keep).alias("kept")).write.parquet(f"{path}/rows")
    leaves = _numbered(spark.read.parquet(f"{path}/rows"), ["part", "order", "digest"], f"{path}/leaves")
    trees = leaves.groupBy("part").agg(F.min("number").alias("tree"), F.count("*").alias("size"))
    largest = trees.agg(F.max("size")).first()[0]
    if largest is None:
        proof = F.lit(None).cast("array<struct<left: string, right: string>>")
        none = F.lit(None).cast("string")
        return Manifest(None, leaves.select("kept.*", none.alias("leaf"), none.alias("subroot"), proof.alias("proof")))

    leaves = leaves.join(trees.withColumnRenamed("part", "own"), F.col("part").eqNullSafe(F.col("own"))).select(
        "tree", (F.col("number") - F.col("tree")).alias("place"), "size", F.lit(0).alias("level"), F.col("number").alias("first"), "digest", "kept")
    lower, roots = _climb(leaves, 0, largest, fanout, f"{path}/lower")
    bare = [x.select("first", "level", "digest") for x in roots]
    subroots = bare[0]
    for more in bare[1:]:
        subroots = subroots.union(more)
    subroots = _numbered(subroots, ["first"], f"{path}/subroots")
    parts = subroots.count()
    upper, roots = _climb(subroots.select(F.lit(0).alias("tree"), F.col("number").alias("place"), F.lit(parts).alias("size"), "level", "first",
                                          "digest", F.lit(None).cast("string").alias("kept")),
                          len(lower), parts, fanout, f"{path}/upper")
    root = roots[-1].first()["digest"]
    return Manifest(root, _proofs(leaves, lower, upper, path))


def _proofs(leaves: DataFrame, lower: list[DataFrame], upper: list[DataFrame], path: str) -> DataFrame:
    spark = leaves.sparkSession
    inner = [_steps(x, False) for x in lower[1:]] + [_steps(x, True) for x in upper]
    own = ["level", "first", "up_level", "up_first", "proof"]
    below = _steps(lower[0], False) if lower else None
    alone = leaves.filter("size = 1").select("level", "first", "digest", "kept")
    nodes = spark.createDataFrame([], "level int, first long, up_level int, up_first long, "
                                      "proof array<struct<left: string, right: string, top: boolean>>")
    for steps in inner:
        nodes = nodes.union(steps.select(*own))
    nodes.write.parquet(f"{path}/ways/0")
    reach, rounds = 1, 0
    while reach < len(inner):
        ways = spark.read.parquet(f"{path}/ways/{rounds}")
        ahead = ways.select(F.col("level").alias("up_level"), F.col("first").alias("up_first"), F.col("up_level").alias("next_level"),
                            F.col("up_first").alias("next_first"), F.col("proof").alias("more"))
        reach, rounds = 2 * reach, rounds + 1
        (ways.join(ahead, ["up_level", "up_first"], "left")
         .select("level", "first", F.coalesce("next_level", "up_level").alias("up_level"), F.coalesce("next_first", "up_first").alias("up_first"),
                 F.concat("proof", F.coalesce("more", F.array())).alias("proof"))
         .write.parquet(f"{path}/ways/{rounds}"))
    ways = spark.read.parquet(f"{path}/ways/{rounds}")
    # A leaf that is a whole tree starts on the way of its tree; the others start below their parents.
    found = alone.join(ways.select("level", "first", "proof"), ["level", "first"], "left").select(
        "digest", "kept", F.coalesce("proof", F.array()).alias("proof"))
    if below is not None:
        above = ways.select(F.col("level").alias("up_level"), F.col("first").alias("up_first"), F.col("proof").alias("more"))
        found = found.union(below.join(above, ["up_level", "up_first"], "left").select(
            "digest", "kept", F.concat("proof", F.coalesce("more", F.array())).alias("proof")))
    return found.select("kept.*", F.col("digest").alias("leaf"), fold(F.col("digest"), F.filter("proof", lambda x: ~x["top"])).alias("subroot"),
                        F.transform("proof", lambda x: F.struct(x["left"].alias("left"), x["right"].alias("right"))).alias("proof"))


def compare_copies(documents: DataFrame, received: Column, key: str = "doc_id", part: str = "lang",
                   columns: tuple[str, ...] = ("source", "lang", "n_chars", "text"), text: str = "text") -> DataFrame:
    """Publish a manifest of ``documents`` and check the texts that someone received against its root.

    ``received`` is the copy of ``text`` to check. Returns the key, ``leaf``, ``subroot``, ``root`` and ``proof_sha256`` as
    published, ``folded_root``, to which the received row leads, and ``verified``, whether that is the root.
    Null and repeated keys are rows like others. An empty table gives no rows.
    """
    own = [F.col(key), *[F.col(x) for x in columns]]
    copy = [F.col(key), *[received if x == text else F.col(x) for x in columns]]
    made = manifest(documents, row_digest(*own), F.col(part), F.col(key), [F.col(key).alias("key"), row_digest(*copy).alias("received")])
    return made.proofs.select(
        F.col("key").alias(key), "leaf", "subroot", F.lit(made.root).alias("root"), siblings_digest(F.col("proof")).alias("proof_sha256"),
        fold(F.col("received"), F.col("proof")).alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
