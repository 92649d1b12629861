"""Days published past a failed quality gate."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakecart.operators import quarantine
from lakecart.operators.quality import Check
from lakecart.plans import jobs, tables
from lakecart.plans.layers import Layers
from lakecart.sources import lake


def test_failing_rows_of_every_kind_of_check(spark):
    rows = [("a", 5, "x"), ("b", -1, "y"), ("c", None, "x"), ("d", 0, None), ("e", 7, None)]
    df = spark.createDataFrame(rows, "id string, n int, word string")
    checks = [Check("rows", "not_empty"), Check("id_once", "unique", "id"), Check("word_once", "unique", "word"), Check("n_given", "not_null", "n"),
              Check("n_positive", "positive", "n"), Check("word_known", "accepted_values", "word", values=("x",)), Check("gone", "not_null", "absent")]
    found = {tuple(r) for r in quarantine.failing_rows(df, "things", "id", checks).collect()}
    assert found == {("things", *x) for x in [
        ("a", "word_once", "x"), ("c", "word_once", "x"), ("d", "word_once", None), ("e", "word_once", None), ("c", "n_given", None),
        ("b", "n_positive", "-1"), ("d", "n_positive", "0"), ("b", "word_known", "y"), ("d", "word_known", None), ("e", "word_known", None)]}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_the_rest_passes_all_checks(spark, folder, request):
    layers = Layers(spark, request.getfixturevalue(folder))
    found = tables.quality_quarantine(spark, request.getfixturevalue(folder))
    layers.__dict__["silver_orders"] = quarantine.without(layers.silver_orders, "orders", "order_id", found)
    layers.__dict__["silver_users"] = quarantine.without(layers.silver_users, "users", "user_id", found)
    assert all(r.passed for r in tables.all_quality_checks(layers).collect())


def test_a_failed_day_is_published_without_the_failing_rows(spark, sf001, tmp_path):
    root, day = str(tmp_path / "lake"), jobs.DEFAULT_RUN_DAY
    first = jobs.publish_without_failing_rows(spark, sf001, root, day)
    counts = {r.dataset: r.rows for r in first.datasets.collect()}
    assert first.ok and list(counts) == list(jobs.GATED_DATASETS) and all(counts.values())

    state = jobs.Lake(spark, root)
    layers = Layers(spark, sf001, upto=day)
    silver = state.current("silver_orders")
    assert silver.count() == layers.silver_orders.count()
    bad = {r.order_id for r in layers.silver_orders.where("net_amount <= 0 OR order_date > '2026-01-01'").collect()}
    emails = Counter(r.email for r in layers.silver_users.collect())
    shared = {r.user_id for r in layers.silver_users.collect() if emails[r.email] > 1}
    aside = state.spark.read.parquet(lake.current_version(spark, state.table_root("quarantine")))
    assert bad and shared
    assert {r.record_id for r in aside.where("entity = 'orders'").collect()} == bad
    assert {r.record_id for r in aside.where("entity = 'users'").collect()} == shared
    assert counts["fact_orders"] == silver.count() - len(bad)
    assert counts["dim_users"] == sum(n == 1 for n in emails.values())
    # Orders of a user set aside stay, as orders of an unknown user.
    facts = state.current("fact_orders").join(silver.select("order_id", "user_id"), "order_id")
    assert facts.where(F.col("user_id").isin(*shared)).where("user_key IS NOT NULL").count() == 0

    versions = {r["dataset"]: r["version"] for r in state.record(day)}
    again = jobs.publish_without_failing_rows(spark, sf001, root, day)
    assert {r.dataset: r.rows for r in again.datasets.collect()} == counts
    assert {r["dataset"]: r["version"] for r in jobs.Lake(spark, root).record(day)} == versions
