"""Groups of similar documents against comparing all pairs."""

import random
import re

from lakecart.llm import queries, similarity


def plain(texts, n=5, percent=75):
    sets = {}
    for i, x in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), x or ""))
        sets[i] = {tuple(words[k:k + n]) for k in range(max(len(words) - n, 0) + 1)} if words else set()
    group = {i: i for i in texts}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    ids, holders = sorted(texts), {}
    for i in ids:
        near = set()
        for x in sets[i]:
            near.update(holders.setdefault(x, []))
            holders[x].append(i)
        for k in near:
            both = len(sets[i] & sets[k])
            if 100 * both >= percent * (len(sets[i]) + len(sets[k]) - both):
                a, b = sorted((top(i), top(k)))
                group[b] = a
    return {(i, len(sets[i]), top(i)) for i in ids}


def test_all_documents(spark, sf001, odd):
    for folder in (sf001, odd):
        texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
        assert {tuple(r) for r in queries.near_duplicates(spark, folder).collect()} == plain(texts)


def test_chains_and_large_regions(spark):
    # Each text changes the one before a little, so links form chains and many texts are close to a pivot.
    draw = random.Random(2)
    texts, base = {}, []
    for i in range(400):
        if i % 80 == 0:
            base = [f"w{draw.randint(0, 60)}" for _ in range(draw.choice([12, 40, 90]))]
        elif i % 5:
            base = list(base)
            base[draw.randrange(len(base))] = draw.choice(["X", "y", f"w{i}"])
        texts[1000 - i] = " ".join(base if i % 7 else base[: len(base) // 2])
    texts |= {1: None, 2: "", 3: "one two", 4: "One  two", 5: "two one", 6: "one", 7: "a b c d e", 8: "a b c d e f"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for n, percent in ((5, 75), (2, 60), (1, 80)):
        expected = plain(texts, n, percent)
        for rows in (10, 400):
            got = similarity.jaccard_components(docs, n, percent, region_rows=rows)
            assert {tuple(r) for r in got.collect()} == expected, (n, percent, rows)
    kept = {r.doc_id for r in similarity.keep_one_of_each(docs).collect()}
    assert kept == {i for i, _, first in plain(texts) if i == first}


def test_empty_table(spark):
    assert similarity.jaccard_components(spark.createDataFrame([], "doc_id long, text string")).collect() == []
