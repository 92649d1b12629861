"""Word-level encoding against the tokenizers library, and its merges against a plain search."""

import hashlib
import os
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lakecart.llm import bpe, queries

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def library():
    tokenizer = Tokenizer.from_file(FILE)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def expected(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return len(ids), " ".join(map(str, ids)), tokenizer.decode(ids, skip_special_tokens=False)


def plain_merges(symbols, merges):
    while True:
        found = [(merges[a << 32 | b], i) for i, (a, b) in enumerate(zip(symbols, symbols[1:])) if a << 32 | b in merges]
        if not found:
            return symbols
        merge, at = min(found)
        joined = merge % 2 ** 32
        symbols = [*symbols[:at], joined, *symbols[at + 2:]]


def test_merges_equal_a_plain_search():
    draw = random.Random(3)
    for _ in range(300):
        pairs = list({(draw.randint(0, 12), draw.randint(0, 12)) for _ in range(30)})
        draw.shuffle(pairs)
        merges = {a << 32 | b: rank << 32 | 3 + rank % 10 for rank, (a, b) in enumerate(pairs)}
        symbols = [draw.randint(0, 3) for _ in range(draw.randint(1, 40))]
        assert bpe.merge_symbols(list(symbols), merges) == plain_merges(symbols, merges)


def test_all_documents(spark, sf001, odd):
    tokenizer = library()
    for folder in (sf001, odd):
        texts = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
        rows = []
        for doc_id, text in texts:
            n, ids, decoded = expected(tokenizer, text)
            rows.append((doc_id, n, hashlib.sha256(ids.encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()))
        found = queries.encoded_words(spark, folder, os.path.dirname(FILE)).collect()
        assert sorted(map(tuple, found), key=str) == sorted(rows, key=str)


def test_odd_texts(spark):
    texts = [None, "", " \n　", "ΟΔΟΣ ΣΑΣ. İstanbul DŽ ß", "éÉ ẛ̣", "it's 'SAY'LL 12345 x_y",
             "a<|endoftext|>B <|startoftext|><|ENDOFTEXT|>", "Ᲊ ꟋꟋ \U00010d50x ՘a", "नमस्ते 你好🎉‍🎉", "\x00\x85a\x1fb",
             "x" * 300_000, " " * 2_000_000 + "end", "ab ab " * 50_000]
    rows = [(i // 2 if i else None, text, 5, "own") for i, text in enumerate(texts)]
    tokenizer = library()
    found = bpe.encode_and_decode(spark.createDataFrame(rows, "doc_id long, text string, n_tokens int, ids string"), FILE).collect()
    assert sorted(map(tuple, found), key=str) == sorted(((key, *expected(tokenizer, text)) for key, text, *_ in rows), key=str)
    assert bpe.encode_and_decode(spark.createDataFrame([], "doc_id long, text string"), FILE).collect() == []


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=40))
def test_any_text(text):
    encoder, tokenizer = bpe._encoder(open(FILE, encoding="utf-8").read()), test_any_text.__dict__.setdefault("library", library())
    assert encoder.encode(text) == expected(tokenizer, text)[1:]
