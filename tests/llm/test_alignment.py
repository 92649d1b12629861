"""Aligned tokens against a comparison of every pair of byte ranges."""

import hashlib
import os
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lakecart.llm import alignment, queries

FOLDER = os.environ.get("TOKENIZER_DIR", "")
FILES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


def expected(texts):
    """For each text: tokens, groups, links, best links, sum of counts, and the groups as written."""
    first, second = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}

    def second_bytes(i):
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()

    def ranges(ids, as_bytes):
        out, at = [], 0
        for i in ids:
            out.append((i, at, at + len(as_bytes(i))))
            at = out[-1][2]
        return out

    rows = []
    for text in texts:
        a = ranges(first.encode(" " + text, add_special_tokens=False).ids, lambda i: bytes(byte[c] for c in first.id_to_token(i))) if text else []
        b = ranges(second.encode(text), second_bytes) if text else []
        data = (" " + (text or "")).encode()
        if b"".join(bytes(byte[c] for c in first.id_to_token(i)) for i, *_ in a) != data or b"".join(second_bytes(i) for i, *_ in b) != data:
            a = b = []
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e] if len(a) < 400 else None
        if links is None:
            # The same comparison, only near each token.
            links = [(i, j) for i, s, e in a for j, t, f in b[max(0, s // 16 - 5):] if s < f and t < e]
        groups, x, y = [], [], []
        for end in sorted({e for *_, e in a} & {e for *_, e in b}):
            x, y = ([str(i) for i, s, e in side if last < e <= end] for side, last in ((a, groups[-1][2] if groups else 0), (b, groups[-1][2] if groups else 0)))
            groups.append((x, y, end))
        rows.append((a, b, groups, links))
    counts = Counter(link for *_, links in rows for link in set(links))
    best = {}
    for (i, _), n in counts.items():
        best[i] = max(n, best.get(i, 0))
    return [(len(a), len(b), len(groups), len(links), ";".join(f"{','.join(x)}|{','.join(y)}" for x, y, _ in groups),
             sum(counts[link] == best[link[0]] for link in links), sum(counts[link] for link in links)) for a, b, groups, links in rows]


def test_odd_texts(spark, monkeypatch):
    monkeypatch.setattr(alignment, "_BLOCK", 3)
    texts = [None, "", " ", "  ", "\n", "a ", "  two  spaces \n here\t  x ", "a▁b", "<|endoftext|> </s><s> <0x41> <unk>", "ünïcödé straße ñandú",
             "你好 世界 🎉‍🎉 नमस्ते", "don't we'll  the the The THE", "\x00 a\x01b", "aaa aa aaaa" * 5, "the the The THE", "internationalization of tokenizers",
             "internationalization of tokenizers", "x" * 120 + " ;\r\n ;\r"]
    rows = [(i // 2 if i else None, text, 1, "own") for i, text in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, n_best int, other string").repartition(3)
    found = alignment.rate_links(alignment.align_texts(table, *FILES))
    assert found.columns == ["doc_id", "groups", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    got = [(r.doc_id, r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum) for r in found.collect()]
    assert sorted(got, key=str) == sorted([(row[0], *x) for row, x in zip(rows, expected(texts))], key=str)


def test_long_white_space_and_empty_table(spark):
    text = "a" + " " * 2_000_000 + "b " * 50_000
    found = alignment.align_texts(spark.createDataFrame([(1, text)], "doc_id long, text string"), *FILES).first()
    written = [side.split(",") for group in found["groups"].split(";") for side in group.split("|")]
    first, second = ([int(i) for ids in written[k::2] for i in ids] for k in (0, 1))
    library = Tokenizer.from_file(FILES[0])
    assert first == library.encode(" " + text, add_special_tokens=False).ids
    assert second == SentencePieceProcessor(model_file=FILES[1]).encode(text)
    empty = alignment.align_texts(spark.createDataFrame([], "doc_id long, text string"), *FILES)
    assert alignment.rate_links(empty).collect() == []


def test_documents(spark, odd, tmp_path):
    # Short and long texts of a table, against the comparison of byte ranges.
    table = spark.read.parquet(f"{odd}/documents.parquet").filter("coalesce(length(text), 0) < 600")
    table.write.parquet(str(tmp_path / "documents.parquet"))
    rows = table.select("doc_id", "text").collect()
    found = queries.aligned_vocabularies(spark, str(tmp_path), FOLDER).collect()
    want = [(doc_id, a, b, groups, links, best, total, hashlib.sha256(text.encode()).hexdigest() if a else "")
            for (doc_id, _), (a, b, groups, links, text, best, total) in zip(rows, expected([x for _, x in rows]))]
    got = [(r.doc_id, r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in found]
    assert len(got) > 100 and sorted(got, key=str) == sorted(want, key=str)
