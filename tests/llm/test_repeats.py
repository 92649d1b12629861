"""Removed passages against a table of all windows of all texts."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from lakecart.llm import queries, repeats


def plain(texts, window):
    """Kept words of each document, with every window looked up."""
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", x or "") for i, x in texts.items()}
    first, kept = set(), {}
    for i in sorted(words):
        own, gone = words[i], set()
        for at in range(len(own) - window + 1):
            run = tuple(own[at:at + window])
            if run in first:
                gone |= set(range(at, at + window))
            first.add(run)
        kept[i] = [x for at, x in enumerate(own) if at not in gone]
    return words, kept


def test_all_documents(spark, sf001, odd):
    for folder in (sf001, odd):
        texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
        words, kept = plain(texts, 20)
        assert {tuple(r) for r in queries.repeated_passages(spark, folder).collect()} == {
            (i, len(words[i]), len(words[i]) - len(k), hashlib.sha256(" ".join(k).encode()).hexdigest())
            for i, k in kept.items()}


def test_small_alphabets_in_many_blocks(spark, monkeypatch):
    # Texts of few words repeat each other and themselves in every way.
    draw = random.Random(5)
    texts = {i: draw.choice([" ", "\n ", "\t"]).join(draw.choices("ab" if i % 3 else "abcdé", k=draw.randint(0, 60)))
             for i in range(150)}
    texts |= {200: None, 201: "", 202: "x" * 5000, 203: "a " * 300, 204: "a b " * 200}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("n_words", F.lit("own"))
    in_blocks = repeats.in_blocks
    for size in (300, 1 << 20):
        monkeypatch.setattr(repeats, "in_blocks", lambda *a: in_blocks(*a, block_bytes=size))
        for window in (2, 5, 6):
            _, kept = plain(texts, window)
            got = {r.doc_id: r.kept for r in repeats.remove_repeats(docs, window).collect()}
            assert got == {i: " ".join(k) for i, k in kept.items()}, (size, window)


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_columns_named_like_working_columns(spark):
    said = " ".join(f"w{i}" for i in range(60))
    rows = spark.createDataFrame([(1, said, "x", 7), (2, said, "y", 8), (3, None, None, None)], "doc_id long, text string, _block string, _block_ int")
    found = {r.doc_id: r for r in repeats.remove_repeats(rows).collect()}
    assert {k: (r["_block"], r["_block_"], r.n_removed) for k, r in found.items()} == {1: ("x", 7, 0), 2: ("y", 8, 60), 3: (None, None, 0)}
