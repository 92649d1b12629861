"""Manifests against trees built row by row."""

import hashlib

import pytest
from pyspark.sql import functions as F

from lakecart.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, digest string, kept int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row[:5]))


def climb(digests):
    """The root over digests, and for each of them its siblings as (left, right)."""
    proofs, owners = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        above, groups = [], []
        for i in range(0, len(digests), 8):
            run = digests[i:i + 8]
            above.append(sha("".join(run)))
            groups.append([x for own in owners[i:i + 8] for x in own])
            for at, own in enumerate(owners[i:i + 8]):
                for x in own:
                    proofs[x].append(("".join(run[:at]), "".join(run[at + 1:])))
        digests, owners = above, groups
    return digests[0], proofs


def expected(rows, received):
    """Everything that compare_copies returns, by key; ``received`` gives the text that arrived."""
    parts = {}
    for row in rows:
        parts.setdefault(row[2], []).append(row)
    ordered = sorted(parts, key=lambda x: (x is not None, (x or "").encode()))
    trees = [climb([leaf(r) for r in sorted(parts[x], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))]) for x in ordered]
    root, above = climb([tree[0] for tree in trees])
    out = []
    for part, (subroot, proofs), top in zip(ordered, trees, above):
        for row, proof in zip(sorted(parts[part], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))), proofs):
            steps, node = proof + top, leaf((*row[:4], received(row[4])))
            for left, right in steps:
                node = sha(left + node + right)
            out.append((row[0], leaf(row), subroot, root, sha("".join(a + b for a, b in steps)), node, node == root))
    return out


def lowered(text):
    return text if text is None else "".join(x.lower() if "A" <= x <= "Z" else x for x in text)


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 9}, {"en": 8, None: 1}, {"en": 150, "": 3, None: 65, "zß": 1, "de": 64},
                                   {f"l{i:03}": 1 + i % 3 for i in range(80)}])
def test_manifest_equals_trees_built_row_by_row(spark, sizes):
    rows = []
    for lang, size in sizes.items():
        for i in range(size):
            text = [None, "", "Été A", "plain", "X" * 5000][i % 5]
            rows.append((len(rows) * 7 % 1000, None if i % 4 == 0 else f"s{i}", lang, i if i % 3 else None, text, "clash", 1))
    found = merkle.compare_copies(spark.createDataFrame(rows, SCHEMA), F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    assert sorted(map(tuple, found.collect())) == sorted(expected(rows, lowered))


def test_repeated_rows_and_null_keys_are_leaves_of_their_own(spark):
    rows = [(None, "s", "en", 1, "A", "", 0)] * 3 + [(5, "s", "en", 1, "b", "", 0)] * 10 + [(5, "s", "en", 1, "c", "", 0)]
    found = merkle.compare_copies(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("text")).collect()
    assert len(found) == 14 and all(x["verified"] for x in found)
    assert {x["root"] for x in found} == {expected(rows, lambda x: x)[0][3]}


def test_empty_table(spark):
    assert merkle.compare_copies(spark.createDataFrame([], SCHEMA), F.col("text")).collect() == []
