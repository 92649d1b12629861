"""Token counts and ids against the tokenizer itself, and packed sequences against their limits."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakecart.llm import packing, queries, tokens

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

# Made up for the tests: every kind of white space beside words, added tokens in texts, joined characters.
SPACES = ["\t", "\n", "\x0b", "\r", "\x1c", "\x1f", "\x85", "\xa0", " ", "᠎", " ", " ", "​",
          " ", " ", " ", " ", "　", "﻿"]
ODD = [None, "", " ", "   ", "a", "it's  we'll\n\n  so ", "x <|endoftext|> y", "<|endoftext|>", "<|endoftext|",
       "é ́a 👩‍👩‍👧 12 345", "\x00\x00 b", *[f"a{x}b{x}{x}c {x} d{x}" for x in SPACES],
       *[f"'s{x} 'll{a}{x}'re" for x in SPACES for a in SPACES]]


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(FILE)


def test_counts_and_ids_of_odd_texts(spark, tokenizer):
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    expected = {i: tokenizer.encode(x or "", add_special_tokens=False).ids for i, x in enumerate(ODD)}
    got = tokens.token_counts(docs, FILE, limit=5).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in got} == {
        i: (len((ODD[i] or "").encode()), len(x), len(x) > 5) for i, x in expected.items()}
    ids = defaultdict(list)
    for r in sorted(tokens.token_pieces(docs, FILE, 4, end_id=9).collect()):
        assert r.start == len(ids[r.doc_id]) and r.length <= 4 and (r.length == 4 or not r.piece)
        ids[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert ids == {i: [*x, 9] for i, x in expected.items()}


def test_other_tokenizers_are_used_whole(spark):
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    got = {r.doc_id: r.n_tokens for r in tokens.token_counts(docs, file).collect()}
    assert got == {i: len(library.encode(x or "", add_special_tokens=False).ids) for i, x in enumerate(ODD)}


def test_packed_sequences_of_all_documents(spark, odd, tokenizer):
    text = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    ids = {i: [*tokenizer.encode(x or "", add_special_tokens=False).ids, 0] for i, x in text.items()}
    rows = queries.packed_sequences(spark, odd).collect()
    sequences, starts = defaultdict(list), defaultdict(int)
    for r in sorted(rows):
        part = np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4")
        assert r.start == starts[r.doc_id] and len(part) == r.length and r.ids_crc32 == zlib.crc32(part.tobytes())
        starts[r.doc_id] += r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    assert starts == {i: len(x) for i, x in ids.items()}
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(sequences) <= 1.01 * sum(map(len, ids.values())) / 2048 + 1
    counts = {r.doc_id: r.n_tokens for r in queries.document_token_counts(spark, odd).collect()}
    assert counts == {i: len(x) - 1 for i, x in ids.items()}


@pytest.mark.parametrize("rule, weights", [("norm", (1, 0, 0)), ("norm", (1, 1, 1)), ("dot", (1, 0.5, 0.5))])
def test_every_capacity_holds(rule, weights):
    lengths = np.random.default_rng(3).integers(1, 60, 500)
    bins, offsets = packing.best_fit(lengths, (100, 5, 3000), weights, rule)
    for b in set(bins):
        own = np.flatnonzero(bins == b)
        own = own[np.argsort(offsets[own])]
        assert list(offsets[own]) == [0, *np.cumsum(lengths[own])[:-1]]
        assert len(own) == 1 or (lengths[own].sum() <= 100 and len(own) <= 5 and (lengths[own] ** 2).sum() <= 3000)


def test_packing_weighs_and_bounds_documents_and_attention(spark):
    def packed(lengths, capacity, **limits):
        sequences = defaultdict(list)
        for r in packing.pack(spark.createDataFrame([(x,) for x in lengths], "length long"), capacity, **limits).collect():
            sequences[r.sequence_id].append(r.length)
        return sorted(sorted(x) for x in sequences.values())

    # By tokens alone the last piece would go to the fuller sequence of 36 and 35, which has more attention to spare.
    assert packed([70, 36, 35, 10], 100) == [[10, 70], [35, 36]]
    lengths = [1 + i * 7 % 59 for i in range(300)]
    sequences = packed(lengths, 100, max_documents=5, max_attention=3000)
    assert sorted(x for s in sequences for x in s) == sorted(lengths)
    assert all(len(s) == 1 or (sum(s) <= 100 and len(s) <= 5 and sum(x * x for x in s) <= 3000) for s in sequences)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(tokens.token_pieces(docs, FILE, 8), 8).collect() == []
    assert tokens.token_counts(docs, FILE).collect() == []


def test_long_white_space(spark, tokenizer):
    texts = [" " * 2_000_000 + "end", "a" + "\n" * 1_000_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = {i: len(tokenizer.encode(x, add_special_tokens=False).ids) for i, x in enumerate(texts)}
    assert {r.doc_id: r.n_tokens for r in tokens.token_counts(docs, FILE).collect()} == want
    pieces = tokens.token_pieces(docs, FILE, 2048).groupBy("doc_id").agg(F.sum("length").alias("n")).collect()
    assert {r.doc_id: r.n - 1 for r in pieces} == want
