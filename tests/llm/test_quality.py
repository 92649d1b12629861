"""Quality measures against a plain count over each text, and host verdicts on built hosts."""

import re
from collections import Counter

from pyspark.sql import functions as F

from lakecart.llm import quality

# Made up for the tests: empty and spaced texts, unusual white space, repeated lines, long words.
ODD = [None, "", " ", "\n\n\n", "a", "a\n\na\n", "a b c a b c", "one two\r\none two\r\n one two",
       " x  　 \x0b\x0cy\x1cz", "é#ü$ <|> *** && %%\tß", "w" * 5000 + " " + "w" * 5000,
       " ".join(["to be or not"] * 30), "\n".join(["same line here"] * 9), "x y z\nx y z \nx y z",
       "a a a a", "a a a", "end\n", "\nstart", "tail "]


def plain(text):
    """The measures, counted word by word."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = Counter(zip(words, words[1:], words[2:]))
    inside = set()
    for i, run in enumerate(zip(words, words[1:], words[2:])):
        if runs[run] > 1:
            inside |= {i, i + 1, i + 2}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(inside))


def test_measures_of_odd_texts(spark):
    rows = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string").coalesce(1)
    got = {r.doc_id: tuple(r.m) for r in rows.select("doc_id", quality.measures(F.col("text")).alias("m")).collect()}
    assert got == {i: plain(x) for i, x in enumerate(ODD)}


def test_measures_of_all_documents(spark, sf001, odd):
    for folder in (sf001, odd):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        text = {r.doc_id: r.text for r in docs.collect()}
        for r in quality.assess(docs).collect():
            assert tuple(r)[1:6] == plain(text[r.doc_id]), r.doc_id
            assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
            assert not (r.kept and r.base_failed)


def test_hosts_with_mostly_bad_texts_lose_their_good_ones(spark):
    def good(i):
        return " ".join(f"w{i}x{k}" for k in range(60))

    rows = [(i, good(i), "fine") for i in range(200)]
    rows += [(1000 + i, "too short" if i % 10 else good(i), "bad") for i in range(200)]
    rows += [(2000, good(1), None), (2001, "short", None), (2002, "short", "new"), (2003, good(2), "new")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("n_words", F.lit("own"))
    kept = {r.doc_id for r in quality.assess(docs).filter("kept").collect()}
    assert kept == {*range(200), 2000, 2003}
    whole = quality.keep_good(docs)
    assert whole.columns == docs.columns
    assert {r.doc_id for r in whole.collect()} == kept


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert quality.assess(docs).collect() == []
    assert quality.keep_good(docs).collect() == []


def test_bad_hosts_stand_out_among_many_hosts_of_one_document(spark):
    # Made up for the test: 10,000 hosts of one document, a large clean host and 20 hosts that always fail.
    host = F.expr("CASE WHEN id < 10000 THEN id WHEN id < 15000 THEN -1 ELSE -2 - id % 20 END")
    failures = spark.range(17000).select(host.alias("host"), F.expr("id < 200 OR id >= 15000").alias("short"))
    rates = {r.host: r.short for r in quality.failure_rates(failures, "host", ("short",)).filter("n_documents > 1").collect()}
    assert len(rates) == 21 and rates.pop(-1) < 0.01
    assert min(rates.values()) > 0.9


def test_a_column_named_like_the_measures_is_kept(spark):
    rows = spark.createDataFrame([(1, " ".join(f"w{i}" for i in range(80)), "a", "own"), (2, "short", "a", "gone")],
                                 "doc_id long, text string, source string, _measures string")
    assert [(r.doc_id, r["_measures"]) for r in quality.keep_good(rows, max_rate=1.0).collect()] == [(1, "own")]
