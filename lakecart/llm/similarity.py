"""Exact Jaccard similarity join of documents on their word shingles, as a join in a metric space.

The Jaccard distance of sets is a metric. Documents gather in regions around pivots; a document that is
close to its pivot is linked through it, and by the triangle inequality the rest needs to be compared only
with documents whose distance to the pivot is about the same.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecart.functions.components import connected_components
from lakecart.llm.exchange import BLOCK, Exchange, in_blocks
from lakecart.llm.words import find_words, mix, ngrams
from lakecart.session import scratch_dir


def shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of ``n`` lower-cased words of each text, ascending, and where each text's begin.

    A text with fewer words is one shingle as a whole, one without words has none.
    """
    words = find_words(texts)
    hashes = words.hashes(lower=True)
    keys, at = ngrams(hashes, words.first, n)
    text = words.text_of_word()[at]
    for size in range(1, n):
        short = np.flatnonzero(words.counts == size)
        whole = np.zeros(len(short), np.uint64)
        for k in range(size):
            whole = mix(whole + hashes[words.first[short] + k] + np.uint64(size))
        keys, text = np.concatenate([keys, whole]), np.concatenate([text, short])
    order = np.lexsort((keys, text))
    keys, text = keys[order], text[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
    return keys[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def _may_miss(size, percent: int):
    """How many shingles of a set may be absent from another that is similar enough."""
    return size - (percent * size + 99) // 100


def _described(keys: np.ndarray, first: np.ndarray, common: np.ndarray, percent: int) -> list[dict | None]:
    """What the join needs of each set, or None for sets that can't be similar to another.

    ``common`` tells in how many documents each shingle is, as far as it matters. Similar sets share one of
    their rarest shingles: those that a set may miss and one more. A set with more shingles of its own than it
    may miss is similar to none.
    """
    out: list[dict | None] = []
    for begin, end in zip(first[:-1].tolist(), first[1:].tolist()):
        own, count = keys[begin:end], common[begin:end]
        alone = int((count == 1).sum())
        miss = _may_miss(end - begin, percent)
        if begin == end or alone > miss:
            out.append(None)
            continue
        rare = np.lexsort((own, count))[alone:miss + 1]
        digest = mix(own + np.uint64(1)).sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(own ^ np.uint64(end - begin)))
        out.append({"digest": np.array(digest).tobytes(), "alone": alone, "rare": own[rare].view(np.int64).tolist(),
                    "shared": own[count > 1].tobytes()})
    return out


def _set(shared: bytes) -> np.ndarray:
    return np.frombuffer(shared, np.uint64)


def _links_across(group: pa.Table, percent: int) -> list[tuple[int, int]]:
    """Links from the asking sets of a group to its other sets, one for each component that they reach."""
    rows = group.to_pydict()
    asking = [i for i, x in enumerate(rows["asks"]) if x]
    others = np.array([i for i, x in enumerate(rows["asks"]) if not x], np.int64)
    if not asking or not len(others):
        return []
    sets = [_set(rows["shared"][i]) for i in others]
    size, component = np.array(rows["size"])[others], np.array(rows["component"])[others]
    keys, inverse = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(inverse, kind="stable")
    holder = np.repeat(np.arange(len(sets)), [len(x) for x in sets])[order]
    start = np.searchsorted(inverse[order], np.arange(len(keys) + 1))
    links = []
    for i in asking:
        own = _set(rows["shared"][i])
        at = np.searchsorted(keys, own)
        at = at[at < len(keys)][keys[at[at < len(keys)]] == own[at < len(keys)]]
        if not len(at):
            continue
        both = np.bincount(np.concatenate([holder[start[k]:start[k + 1]] for k in at]), minlength=len(sets))
        near = np.flatnonzero((100 * both >= percent * (size + rows["size"][i] - both)) & (component != rows["component"][i]))
        links += [(rows["doc"][i], rows["doc"][others[near[k]]]) for k in np.unique(component[near], return_index=True)[1]]
    return links


def jaccard_components(documents: DataFrame, n: int = 5, percent: int = 75, key: str = "doc_id",
                       text: str = "text", region_rows: int = 400) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` of their shingle sets.

    Returns the integer key, ``n_shingles`` and ``component_id``, the smallest key that is reached over links,
    which is a document's own if it has none. Documents without words are linked with nothing.

    1. Blocks of documents learn which shingles occur elsewhere, which leaves out documents that can't be
       similar to any, and equal sets are joined to one.
    2. Each rare shingle that documents share has a pivot, the document with the least text of its own. The
       documents around a pivot are its region, and those that are similar to it are linked to it.
    3. The others of a region are cut into rings by their distance to the pivot, and each ring is joined with
       the documents of the region that the triangle inequality leaves, in bounded pieces.
    """
    spark = documents.sparkSession
    path = scratch_dir(spark, "jaccard")
    blocks, n_blocks = in_blocks(documents.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text")), "doc", "text")

    def question(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        keys, _ = shingle_sets(block.sort_by("doc")["text"], n)
        distinct, counts = np.unique(keys, return_counts=True)
        return distinct, np.minimum(counts, 65535)

    exchange = Exchange(question, np.add, lambda own, total: np.minimum(total, 65535), n_blocks // 4 + 1, np.uint32, np.uint16, width=6)

    def describe(block: pa.Table, answers: pa.Table) -> pa.Table:
        block = block.sort_by("doc")
        keys, first = shingle_sets(block["text"], n)
        distinct, inverse = np.unique(keys, return_inverse=True)
        found = _described(keys, first, exchange.read(distinct, answers)[inverse], percent)
        seen = set()
        for x in found:
            # One copy of a set a block is enough to compare it.
            if x and x["digest"] in seen:
                x["rare"] = x["shared"] = None
            elif x:
                seen.add(x["digest"])
        columns = {"doc": block["doc"], "size": pa.array(np.diff(first))}
        kinds = {"digest": pa.binary(), "alone": pa.int32(), "rare": pa.list_(pa.int64()), "shared": pa.binary()}
        return pa.table(columns | {c: pa.array([x and x[c] for x in found], kind) for c, kind in kinds.items()})

    (blocks.groupBy(BLOCK).cogroup(exchange.answers(blocks).groupBy(BLOCK))
     .applyInArrow(describe, "doc long, size long, digest binary, alone int, rare array<long>, shared binary")
     .write.parquet(f"{path}/sets"))
    sets = spark.read.parquet(f"{path}/sets")

    # One document stands for all with an equal set.
    classes = sets.filter("digest IS NOT NULL").groupBy("digest").agg(F.min("doc").alias("first"))
    classes.write.parquet(f"{path}/classes")
    classes = spark.read.parquet(f"{path}/classes")
    single = sets.filter("shared IS NOT NULL").join(classes.select(F.col("first").alias("doc")), "doc", "left_semi")

    near = F.struct((F.col("alone") / F.col("size")).alias("own"), "doc")
    rare = single.select("doc", near.alias("near"), F.explode("rare").alias("shingle"))
    pivots = rare.groupBy("shingle").agg(F.min("near").alias("pivot"), F.count("*").alias("n")).filter("n > 1")
    (rare.join(pivots.select("shingle", F.col("pivot.doc").alias("pivot")), "shingle").select("pivot", "doc")
     .filter("pivot != doc").distinct().write.parquet(f"{path}/regions"))
    regions = spark.read.parquet(f"{path}/regions")

    kept = single.select("doc", "size", "shared")
    around = kept.select(F.col("doc").alias("pivot"), F.col("size").alias("pivot_size"), F.col("shared").alias("pivot_shared"))

    def measure(batches):
        for batch in batches:
            pairs = zip(batch["shared"].to_pylist(), batch["pivot_shared"].to_pylist())
            both = pa.array([len(np.intersect1d(_set(x), _set(y), assume_unique=True)) for x, y in pairs], pa.int64())
            total = pc.subtract(pc.add(batch["size"], batch["pivot_size"]), both)
            yield pa.RecordBatch.from_arrays([batch["pivot"], batch["doc"], both, total], ["pivot", "doc", "both", "total"])

    (regions.join(kept, "doc").join(around, "pivot")
     .mapInArrow(measure, "pivot long, doc long, both long, total long").write.parquet(f"{path}/distances"))
    distances = spark.read.parquet(f"{path}/distances").withColumn("near", F.expr(f"100 * both >= {percent} * total"))
    links = distances.filter("near").select(F.col("doc").alias("a"), F.col("pivot").alias("b"))
    found = connected_components(links)

    # A ring is as wide as the largest distance of a link, so links stay within a ring and the next ones.
    members = (distances.select("pivot", "doc", "near", F.expr(f"(total - both) * 100 div (total * {max(100 - percent, 1)})").alias("ring"))
               .union(distances.select("pivot", F.col("pivot").alias("doc"), F.lit(True), F.lit(0).cast("long")).distinct())
               .join(found.withColumnRenamed("node", "doc"), "doc", "left")
               .withColumn("component", F.coalesce("component", "doc")))
    # Regions that are one component already have nothing more to find.
    mixed = (members.groupBy("pivot").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                          F.ceil(F.count("*") / region_rows).alias("pieces"))
             .filter("low != high").select("pivot", "pieces"))
    members = members.join(mixed, "pivot").withColumn("piece", F.pmod(F.xxhash64("doc"), "pieces"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1))
    far = members.filter("NOT near")
    asking = far.select("pivot", "ring", "piece", every.alias("slice"), "doc", "component", F.lit(True).alias("asks"))
    asked = (members.withColumn("ring", F.explode(F.expr("sequence(ring - 1, ring + 1)")))
             .join(far.select("pivot", "ring").distinct(), ["pivot", "ring"], "left_semi")
             .select("pivot", "ring", every.alias("piece"), F.col("piece").alias("slice"), "doc", "component", F.lit(False).alias("asks")))

    def join_ring(group: pa.Table) -> pa.Table:
        found = _links_across(group, percent)
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    (asking.union(asked).join(kept, "doc").groupBy("pivot", "ring", "piece", "slice")
     .applyInArrow(join_ring, "a long, b long").write.parquet(f"{path}/more"))
    more = spark.read.parquet(f"{path}/more")
    final = connected_components(links.union(more)) if more.take(1) else found

    reached = classes.join(final.withColumnRenamed("node", "first"), "first", "left").select(
        "digest", F.coalesce("component", "first").alias("component"))
    return (sets.select("doc", "size", "digest").join(reached, "digest", "left")
            .select(F.col("doc").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component", "doc").alias("component_id")))


def keep_one_of_each(documents: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The documents without those that are linked, also over others, to one with a smaller key."""
    path = scratch_dir(documents.sparkSession, "linked")
    # Written, so that Spark knows the size of this list when it picks the join.
    (jaccard_components(documents, key=key, **options).filter(F.col(key) != F.col("component_id")).select(key)
     .write.parquet(path))
    linked = documents.sparkSession.read.parquet(path)
    return documents.join(linked, key, "left_anti").select(*documents.columns)
