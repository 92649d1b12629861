"""Quality rules for documents, and for the hosts that they come from.

Each text is measured in one pass. Failures of the rules are then counted for each host, its failure
rates are shrunk towards the rate of all hosts, and a host that fails too often loses all its documents.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecart.llm.words import by_slices, find_words, in_small_batches, line_hashes, mix, ngrams, repeated, spare_name, sums
from lakecart.session import scratch_dir

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _measure(texts: pa.Array) -> pa.Array:
    words = find_words(texts)
    offsets, first = words.offsets, words.first
    in_word = np.zeros(len(words.data) + 1, np.int8)
    in_word[words.starts] = 1
    in_word[words.ends] -= 1
    in_word = np.cumsum(in_word[:-1], dtype=np.int8).view(bool)
    characters = in_word & ((words.data & 0xC0) != 0x80)

    by_text = mix(np.arange(1, len(texts) + 1, dtype=np.uint64))
    lines, line_text = line_hashes(words)
    n_lines = np.bincount(line_text, minlength=len(texts))
    _, once = np.unique(lines ^ by_text[line_text], return_index=True)
    n_distinct = np.bincount(line_text[once], minlength=len(texts))

    hashes, at = ngrams(words.hashes(), first, 3)
    again = at[repeated(hashes ^ by_text[words.text_of_word()[at]])]
    covered = np.zeros(len(words.starts) + 2, bool)
    for k in range(3):
        covered[again + k] = True
    columns = (words.counts, sums(characters, offsets), sums(_SYMBOL[words.data], offsets),
               n_lines - n_distinct, sums(covered[:len(words.starts)], first))
    return pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in columns], names=list(MEASURES))


def measures(text: Column) -> Column:
    """Counts over a text as a struct: words, characters in words, symbols of ``#*$%&|<>``, lines equal to
    an earlier line of the text, and words inside a run of three words that the text repeats.

    A null text counts as an empty one.
    """
    return F.arrow_udf(lambda texts: by_slices(_measure, texts), ", ".join(f"{name} long" for name in MEASURES))(text)


def fails_base(n_words: Column, n_repeat_words: Column, min_words: int = 50, max_repeat_percent: int = 50) -> Column:
    """True for texts that are too short or mostly repeat themselves."""
    return (n_words < min_words) | (100 * n_repeat_words > max_repeat_percent * n_words)


RULES = ("short", "repetitive", "symbols", "repeated_lines")


def _failures(measured: str) -> list[Column]:
    """The rules that hosts are judged by, over a struct of measures."""
    n_words = F.col(f"{measured}.n_words")
    return [(n_words < 50).alias("short"),
            (2 * F.col(f"{measured}.n_repeat_words") > n_words).alias("repetitive"),
            (F.col(f"{measured}.n_symbols") > n_words).alias("symbols"),
            (20 * F.col(f"{measured}.n_dup_lines") > n_words).alias("repeated_lines")]


def failure_rates(failures: DataFrame, host: str, rules: tuple[str, ...] = RULES) -> DataFrame:
    """Failure rates of hosts, from one row a document with a boolean column for each rule.

    A host's rate is shrunk with a beta prior fitted to the rates of all hosts by their mean and variance,
    so a host with few documents needs more than a few failures to stand out. Documents without a host
    count for no host. Returns the host, ``n_documents`` and a rate for each rule.
    """
    hosts = (failures.filter(F.col(host).isNotNull()).groupBy(host)
             .agg(F.count("*").alias("n_documents"), *[F.sum(F.col(r).cast("long")).alias(r) for r in rules]))
    n = F.col("n_documents")
    # A single row of sums over all hosts.
    over_all = hosts.agg(
        F.sum(n).alias("documents"), (F.count("*") / F.sum(n)).alias("noise"),
        *[F.sum(r).alias(f"{r}_failed") for r in rules],
        *[F.sum(F.col(r) * F.col(r) / n).alias(f"{r}_squares") for r in rules]).first()
    rates = []
    for r in rules:
        mean = (over_all[f"{r}_failed"] or 0) / (over_all["documents"] or 1)
        spread = mean * (1 - mean)
        # How much the rates of hosts vary beyond the noise of counting a few documents.
        between = (over_all[f"{r}_squares"] or 0) / (over_all["documents"] or 1) - mean * mean
        between -= spread * (over_all["noise"] or 0)
        strength = min(max(spread / between - 1, 1.0), 1000.0) if between > 0 else 1000.0
        rates.append(((F.col(r) + strength * mean) / (n + strength)).alias(r))
    return hosts.select(host, n, *rates)


def _rejected_hosts(measured: DataFrame, path: str, max_rate: float) -> DataFrame:
    rates = failure_rates(measured.select("_host", *_failures("_measures")), "_host")
    rejected = reduce(Column.__or__, [F.col(r) > max_rate for r in RULES])
    # Written, so that Spark knows the size of this table when it picks the join.
    rates.filter(rejected).select("_host").write.parquet(path)
    return measured.sparkSession.read.parquet(path)


def assess(documents: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source",
           max_rate: float = 0.5) -> DataFrame:
    """Judge every document by its own text and by its host.

    Returns the key, the measures, ``base_failed`` and ``kept``. A document fails by itself with under 50
    words or with over half of its words in repeated runs; a null text is an empty one. ``kept`` is false
    for those and for all documents of a host whose shrunk rate of short, repetitive, symbol-laden or
    line-repeating texts exceeds ``max_rate``. Documents without a host are judged by their text alone.
    """
    path = scratch_dir(documents.sparkSession, "quality")
    (in_small_batches(documents).select(F.col(key), F.col(host).alias("_host"), measures(F.col(text)).alias("_measures"))
     .write.parquet(path))
    measured = documents.sparkSession.read.parquet(path)
    hosts = _rejected_hosts(measured, f"{path}-hosts", max_rate).withColumn("_rejected", F.lit(True))
    failed = fails_base(F.col("_measures.n_words"), F.col("_measures.n_repeat_words"))
    return (measured.join(hosts, "_host", "left")
            .select(key, "_measures.*", failed.alias("base_failed"),
                    (~failed & F.col("_rejected").isNull()).alias("kept")))


def keep_good(documents: DataFrame, text: str = "text", host: str = "source", max_rate: float = 0.5) -> DataFrame:
    """The documents that :func:`assess` keeps, with all their columns.

    Texts are measured twice, once for the hosts and once for the documents, which costs less than moving
    all texts to where their measures are.
    """
    path = scratch_dir(documents.sparkSession, "quality")
    in_small_batches(documents).select(F.col(host).alias("_host"), measures(F.col(text)).alias("_measures")).write.parquet(path)
    hosts = _rejected_hosts(documents.sparkSession.read.parquet(path), f"{path}-hosts", max_rate)
    own = spare_name(documents, "_measures")
    judged = documents.withColumn(own, measures(F.col(text)))
    good = judged.filter(~fails_base(F.col(own)["n_words"], F.col(own)["n_repeat_words"]))
    return good.join(hosts, good[host] == hosts["_host"], "left_anti").select(*documents.columns)
