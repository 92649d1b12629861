"""Targets against resharing by hand, and how close the mix comes to them."""

from collections import defaultdict

import numpy as np
import pytest

from lakecart.llm import mixing, queries


def reshared(sizes, weights=(5, 2, 1)):
    """Targets by source: what exceeds three times a source's size goes to the others, by weight."""
    names = sorted(sizes, key=lambda x: (x is None, (x or "").encode()))
    weight = {x: weights[i % 3] for i, x in enumerate(names)}
    full, total = set(), sum(sizes.values())
    while True:
        rest = total - sum(3 * sizes[x] for x in full)
        open_ = sum(w for x, w in weight.items() if x not in full)
        more = {x for x in names if x not in full and rest * weight[x] / open_ > 3 * sizes[x]}
        if not more:
            return {x: 3 * sizes[x] if x in full else rest * weight[x] / open_ for x in names}
        full |= more


def check(rows, sources):
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in rows:
        s = sources[r.doc_id]
        sizes[s] += r.size
        taken[s] += r.taken
        largest[s] = max(largest[s], r.size)
        assert 0 <= r.taken <= 3 * r.size and (not r.size or r.taken % r.size == 0)
    targets = reshared(sizes)
    for r in rows:
        assert r.source_size == sizes[sources[r.doc_id]]
        assert r.target == pytest.approx(targets[sources[r.doc_id]])
    for s, target in targets.items():
        assert abs(taken[s] - target) <= largest[s] / 2 + 1e-6


def test_mix_of_all_documents(spark, sf001, odd):
    for folder in (sf001, odd):
        sources = {r.doc_id: r.source for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
        rows = queries.source_mix(spark, folder).collect()
        assert len(rows) == len(sources)
        check(rows, sources)
        assert sorted(rows) == sorted(queries.source_mix(spark, folder).collect())


def test_many_groups_and_odd_sources(spark):
    random = np.random.default_rng(1)
    rows = [(i, " ".join(["w"] * int(random.integers(0, 40))), "a" if i % 3 else f"s{i % 40}") for i in range(900)]
    rows += [(1000, None, None), (1001, "x y", None), (1002, "", "empty"), (1003, None, "zz")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    copies = mixing.mix_copies(docs, group_documents=7)
    check(copies.selectExpr("*", "copies * size AS taken").collect(), {i: s for i, _, s in rows})
    times = {r.doc_id: r.copies for r in copies.collect()}
    mixed = mixing.mix(docs, group_documents=7)
    found = defaultdict(int)
    for r in mixed.collect():
        found[r.doc_id] += 1
    assert mixed.columns == docs.columns and found == {k: n for k, n in times.items() if n}


def test_chance_of_a_copy_is_its_share():
    sizes, shares = np.array([5.0, 3, 8, 1, 4]), np.array([0.3, 0.5, 0.9, 0.2, 0.6])
    total = np.zeros(5)
    for seed in range(4000):
        got, left = mixing.pivotal_rounding(sizes, shares, np.random.default_rng(seed))
        assert got @ sizes == pytest.approx(shares @ sizes)
        assert all(x in (0, 1) for i, x in enumerate(got) if i != left)
        total += got
    assert np.allclose(total / 4000, shares, atol=0.03)


def test_empty_table(spark):
    assert mixing.mix(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []
