"""Scores of customers: better than order counts on the period they don't know, and blind to it."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakecart.operators.repeat_purchases import repeat_purchase_scores
from lakecart.plans import tables
from lakecart.sources.landing import Landing
from tests.conftest import data_root

CUTOFF = dt.date(2025, 10, 3)


def _ranked_right(rows, value) -> float:
    """Share of pairs of a returning and another customer in which the first has the greater value; ties count half."""
    again, others = [value(r) for r in rows if r.ordered_again], [value(r) for r in rows if not r.ordered_again]
    return sum((a > b) + (a == b) / 2 for a in again for b in others) / (len(again) * len(others))


def test_scores_tell_more_than_order_counts(spark):
    rows = tables.repeat_purchase_scores(spark, f"{data_root()}/sf0.1").collect()
    assert len(rows) == len({r.user_id for r in rows}) >= 1000 and all(0 <= r.score <= 1 for r in rows)
    assert _ranked_right(rows, lambda r: r.score) > _ranked_right(rows, lambda r: r.orders_before) + 0.05


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_scores_use_nothing_landed_later(spark, folder, request):
    landing = Landing(spark, request.getfixturevalue(folder))
    orders, users = landing.orders(), landing.users()
    found = {r.user_id: r for r in repeat_purchase_scores(orders, users, CUTOFF).collect()}
    before = repeat_purchase_scores(*[t.where(F.col("batch_date") < F.lit(CUTOFF)) for t in (orders, users)], CUTOFF).collect()
    assert {r.user_id: (r.orders_before, round(r.score, 6)) for r in before} == {
        k: (r.orders_before, round(r.score, 6)) for k, r in found.items()}
    assert any(r.ordered_again for r in found.values())


def test_nothing_to_learn_from(spark, sf001):
    landing = Landing(spark, sf001)
    assert repeat_purchase_scores(landing.orders().limit(0), landing.users(), CUTOFF).count() == 0
    first = landing.orders().agg(F.min("batch_date")).first()[0]
    assert {r.score for r in repeat_purchase_scores(landing.orders(), landing.users(), first + dt.timedelta(days=30)).collect()} == {0.5}


def test_scores_need_no_model_in_tasks(spark, sf001):
    landing = Landing(spark, sf001)
    scores = repeat_purchase_scores(landing.orders(), landing.users(), CUTOFF)
    assert "UDF" not in scores._jdf.queryExecution().optimizedPlan().toString()
    assert scores.select("score").distinct().count() > 1
