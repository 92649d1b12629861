"""Companions of products against a count of every pair."""

import random
from collections import Counter
from itertools import permutations

import pytest

from lakecart.operators.baskets import products_bought_together


@pytest.mark.parametrize("at_once", [2, 500])
def test_large_orders_and_a_best_seller(spark, at_once):
    draw = random.Random(8)
    orders = {f"o{i}": {"p0"} | {f"p{draw.randint(0, 40)}" for _ in range(draw.choice([0, 1, 3, 30]))} for i in range(60)}
    lines = [(o, p) for o, items in orders.items() for p in [*items, "p0", "gone"]] + [("open", "p1"), ("open", "p2"), (None, "p1"), ("o1", None)]
    found = products_bought_together(
        spark.createDataFrame([(o, "completed") for o in orders] + [("open", "pending")], "order_id string, status string"),
        spark.createDataFrame(lines, "order_id string, product_id string"),
        spark.createDataFrame([(f"p{i}",) for i in range(41)], "product_id string"), 4, at_once)
    pairs = Counter(pair for items in orders.values() for pair in permutations(items, 2))
    bought = Counter(p for items in orders.values() for p in items)
    expected = set()
    for product in bought:
        ranked = sorted((-n, b) for (a, b), n in pairs.items() if a == product)[:4]
        expected |= {(product, i, b, -n, -n / bought[product]) for i, (n, b) in enumerate(ranked, 1)}
    assert {tuple(r) for r in found.collect()} == expected
