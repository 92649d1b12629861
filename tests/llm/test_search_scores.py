"""Code search and language model scores against plain counts, toxicity against held-out labels, linked tool calls."""

import json
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from lakecart.llm import hamming, language_model, queries, tool_calls, toxicity
from lakecart.llm.exchange import BLOCK


def nearest(codes, query, k):
    ranked = sorted(((query ^ c) & (2**64 - 1)).bit_count() * 10**9 + i for i, c in codes.items() if c is not None)
    return [(x % 10**9, x // 10**9) for x in ranked[:k]]


def test_nearest_codes(spark, odd):
    draw = random.Random(4)
    # Groups of near codes, many equal ones and a few far from all.
    base = [draw.getrandbits(64) for _ in range(6)]
    codes = {i: (base[i % 6] ^ sum(1 << draw.randrange(64) for _ in range(i % 9))) % 2**64 for i in range(300)}
    codes |= {i: base[0] for i in range(300, 400)} | {400: None, 401: 0, 402: 2**64 - 1}
    signed = [(i, None if c is None else c - 2**64 * (c >= 2**63)) for i, c in codes.items()]
    rows = spark.createDataFrame(signed, "id long, code long")
    for k in (3, 10):
        got = {}
        for r in hamming.nearest_codes(rows, rows.filter("id % 7 = 0 OR id > 395"), k).collect():
            got.setdefault(r.query_id, {})[r["rank"]] = (r.id, r.distance)
        assert got == {i: dict(enumerate(nearest(codes, c, k), 1)) for i, c in codes.items()
                       if (i % 7 == 0 or i > 395) and c is not None}
    assert hamming.nearest_codes(rows.limit(0), rows).collect() == []
    assert queries.nearest_embeddings(spark, odd).count() > 0


def test_multi_index_finds_the_nearest(monkeypatch):
    draw = np.random.default_rng(6)
    codes = draw.integers(0, 2**64, 2000, dtype=np.uint64)
    codes[:300] = codes[0] ^ draw.integers(0, 4, 300, dtype=np.uint64)
    asked = np.append(codes[::50], ~codes[0])
    for at_once in (hamming._AT_ONCE, 100):
        monkeypatch.setattr(hamming, "_AT_ONCE", at_once)
        for k in (1, 10):
            found = zip(*[x.tolist() for x in hamming.MultiIndex(codes).search(asked, k)])
            every = [sorted((int(d), at) for at, d in enumerate(np.bitwise_count(codes ^ query)))[:k] for query in asked]
            assert sorted(found) == sorted((query, at, d) for query, own in enumerate(every) for d, at in own)


def test_far_codes_take_no_more_jobs(spark, monkeypatch):
    rows = spark.createDataFrame([(i, i) for i in range(200)], "id long, code long")

    def jobs(name, code):
        spark.sparkContext.setJobGroup(name, name)
        found = hamming.nearest_codes(rows, spark.createDataFrame([(0, code)], "id long, code long"), 3).collect()
        spark.sparkContext.setJobGroup("other", "other")
        assert len(found) == 3
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))

    assert jobs("far", -1) == jobs("near", 0)
    # Any number of slices and groups of queries gives the same.
    asked = rows.filter("id % 9 = 0")
    whole = sorted(hamming.nearest_codes(rows, asked, 3).collect())
    monkeypatch.setattr(hamming, "SLICE_CODES", 9)
    monkeypatch.setattr(hamming, "GROUP_QUERIES", 10)
    assert sorted(hamming.nearest_codes(rows, asked, 3).collect()) == whole


def test_backoff_scores(spark):
    draw = random.Random(3)
    texts = {i: " ".join(draw.choices(["a", "B", "c", "d"] + [f"x{i}"], k=draw.randint(0, 15))) for i in range(60)} | {99: None}
    words = {i: (x or "").lower().split() for i, x in texts.items()}
    count = Counter(tuple(w[a:a + n]) for w in words.values() for n in (1, 2, 3) for a in range(len(w) - n + 1))
    every = sum(map(len, words.values()))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for order in (1, 2, 3):
        for r in language_model.backoff_scores(docs, order).collect():
            total = 0.0
            for at, word in enumerate(words[r.doc_id]):
                factor = 1.0
                for n in range(min(at, order - 1), -1, -1):
                    run = tuple(words[r.doc_id][at - n:at + 1])
                    if n == 0 or count[run] >= 2:
                        total += math.log10(factor * count[run] / (count[run[:-1]] if n else every))
                        break
                    factor *= 0.4
            assert r.n_words == len(words[r.doc_id]) and r.log_score == pytest.approx(total)
            assert (r.word_score is None) == (r.n_words == 0)
    assert language_model.backoff_scores(docs.limit(0)).collect() == []


def test_counts_beyond_32_bits(spark):
    # Made up for the test: each of three blocks says that it holds two runs billions of times.
    def question(block):
        return np.array([0, 7], np.uint64), np.array([3_000_000_000, 2_000_000_000])

    exchange = language_model.count_exchange(question, 2)
    answers = exchange.answers(spark.range(3).withColumnRenamed("id", BLOCK)).toArrow()
    for block in range(3):
        own = answers.filter(pc.equal(answers[BLOCK], block))
        assert exchange.read(np.array([0, 7], np.uint64), own).tolist() == [9_000_000_000, 6_000_000_000]


def test_whole_keys_in_few_bytes(spark):
    # Made up for the test: three blocks ask for the same runs, one of them for a run that differs in the highest bits only.
    keys = np.sort(np.random.default_rng(5).integers(1, 2**63, 100_000, dtype=np.uint64))

    def question(block):
        own = keys.copy()
        own[0] ^= np.uint64((block[BLOCK][0].as_py() == 2) << 63)
        return own, np.ones(len(own), np.int64)

    exchange = language_model.count_exchange(question, 4)
    answers = exchange.answers(spark.range(3).withColumnRenamed("id", BLOCK)).toArrow()
    for block, first in ((0, 2), (1, 2), (2, 1)):
        own = answers.filter(pc.equal(answers[BLOCK], block))
        asked = question(own)[0]
        assert exchange.read(asked, own).tolist() == [first] + [3] * (len(keys) - 1)
    assert answers["answers"].nbytes < 3 * len(keys)


def test_backoff_scores_over_blocks(spark, monkeypatch):
    draw = random.Random(8)
    texts = [(i, " ".join(draw.choices("abcdefgh", k=40))) for i in range(50)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    whole = {r.doc_id: r.log_score for r in language_model.backoff_scores(docs, 4).collect()}
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 500)
    assert {r.doc_id: r.log_score for r in language_model.backoff_scores(docs, 4).collect()} == pytest.approx(whole)


def test_toxicity_of_held_out_documents(spark, sf001):
    rows = queries.toxicity_scores(spark, sf001).collect()
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    assert len(rows) == spark.read.parquet(f"{sf001}/documents.parquet").count()
    judged = [(r.predicted, labels[r.doc_id]) for r in rows if r.held_out and labels.get(r.doc_id) is not None]
    assert np.mean([a == b for a, b in judged]) > 0.95
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)


def test_naming_a_group_is_not_toxic():
    # Made up: insults are toxic, and most insulting texts happen to name one group.
    draw = random.Random(1)
    texts, labels = [], []
    for i in range(600):
        toxic = i % 3 == 0
        group = "women" if draw.random() < (0.8 if toxic else 0.1) else "men"
        texts.append(" ".join(draw.choices("we went there and came back".split(), k=8) + [group] + ["idiot"] * (toxic and i % 2)))
        labels.append(float(toxic))
    neutral = pa.array(["we saw women there", "we saw men there", None, ""])

    def gap(penalty):
        scores = toxicity.fit(texts, np.array(labels), swap_penalty=penalty).score(neutral).to_pylist()
        return abs(scores[0] - scores[1])

    assert gap(1000.0) < 0.2 * gap(0.0)


def test_linked_tool_calls(spark):
    # Calls made up for the test, with every fault.
    schemas = {"f": {"properties": {"x": {"type": "integer"}, "y": {"type": "string"}}, "required": ["x"]}}
    calls = [(1, 0, "a", "f", '{"y": "é", "x": 1}'), (1, 1, "b", "f", '{"x": {"$result": "a"}}'), (1, 2, "c", "f", '{"x": {"$result": "b"}}'),
             (1, 3, "d", "f", '{"x": {"$result": "e"}}'), (1, 4, "e", "f", '{"x": {"$result": "d"}}'), (1, 5, "g", "f", '{"x": true}'),
             (1, 6, "h", "f", "{"), (1, 7, "i", "z", "{}"), (1, 8, "j", "f", '{"y": "only"}'), (1, 9, "k", "f", '{"x": 2}'),
             (2, 0, "a", "f", None), (None, 0, "a", "f", "{}"), (1, 9, "a", "f", '{"x": 5}')]
    results = [(1, c, f'said "{c}"') for c in "abcdeghij"] + [(2, "a", None), (1, "a", "zzz")]
    found = tool_calls.link_tool_calls(spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string"),
                                       spark.createDataFrame(results, "conv_id long, call_id string, content string"), schemas).collect()
    got = {(r.conv_id, r.call_id): (r.step, r.error) for r in found}
    assert got == {(1, "a"): (0, None), (1, "b"): (1, None), (1, "c"): (2, None), (1, "d"): (None, "unresolved reference"),
                   (1, "e"): (None, "unresolved reference"), (1, "g"): (0, "x is not of type integer"), (1, "h"): (0, "not JSON"),
                   (1, "i"): (0, "unknown tool"), (1, "j"): (0, "x is missing"), (1, "k"): (0, "no result"), (2, "a"): (0, "not JSON")}
    message = {r.call_id: r.message for r in found if r.conv_id == 1}
    assert message["a"] == '{"arguments":{"x":1,"y":"é"},"id":"a","name":"f","result":"said \\"a\\""}'
    assert all(json.loads(x)["id"] == c for c, x in message.items())


def test_results_without_a_call_are_kept(spark):
    # Made up for the test: one linked result, one for a call that isn't there, two that name no call.
    calls = spark.createDataFrame([(1, 0, "a", "f", "{}"), (1, 1, "b", "f", '{"x": {"$result": "lost"}}')],
                                  "conv_id long, turn long, call_id string, name string, arguments string")
    results = spark.createDataFrame([(1, "a", "1"), (1, "b", "2"), (1, "lost", "3"), (1, None, "4"), (1, None, "5")],
                                    "conv_id long, call_id string, content string")
    found = tool_calls.link_tool_calls(calls, results, {"f": {"properties": {"x": {"type": "integer"}}}}).collect()
    assert {json.loads(r.message)["result"]: (r.call_id, r.turn, r.step, r.error) for r in found} == {
        "1": ("a", 0, 0, None), "2": ("b", 1, None, "unresolved reference"), "3": ("lost", None, None, "no call"),
        "4": (None, None, None, "no call"), "5": (None, None, None, "no call")}


def test_repeated_ids_and_more_neighbours_than_ids(spark):
    codes = [(i, (i * 0x9E3779B97F4A7C15) % 2 ** 64 - 2 ** 63) for i in range(7)]
    rows = spark.createDataFrame([*codes, *codes, (3, 2 ** 62)], "id long, code long")
    for k in (3, 14):
        found = hamming.nearest_codes(rows, spark.createDataFrame(codes[:1], "id long, code long"), k).collect()
        kept = dict(codes) | {3: min(codes[3][1], 2 ** 62)}
        ranked = sorted(((codes[0][1] ^ code) % 2 ** 64).bit_count() * 100 + i for i, code in kept.items())[:k]
        assert [r.distance * 100 + r.id for r in sorted(found, key=lambda r: r["rank"])] == ranked


def test_nothing_is_toxic_without_labels(spark):
    documents = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None)], "doc_id long, toxic int")
    found = toxicity.toxicity_scores(documents, labels, F.lit(False)).collect()
    assert sorted((r.doc_id, r.score, r.predicted) for r in found) == [(1, 0.0, 0), (2, 0.0, 0)]
