"""Physical-plan checks: filters reach the scan, no row-at-a-time Python, no
cartesian products, map-side combining for deduplication."""

import pytest

from lakecart.plans import tables
from lakecart.plans.layers import Layers

CORE = ["silver_orders", "gold_daily_revenue", "gold_product_metrics", "view_customer_ltv", "view_top_products",
        "mart_customer_ltv", "mart_product_performance", "report_wow_growth", "session_summary",
        "funnel_metrics", "stream_backlog", "malformed_message_audit", "orders_quality_checks",
        "cleaning_row_audit", "order_event_attribution"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CORE)
def test_core_plans_stay_in_the_jvm(spark, sf001, name):
    plan = _plan(getattr(tables, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_search_terms_use_arrow_batches_only(spark, sf001):
    plan = _plan(tables.search_terms_daily(spark, sf001))
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan


def test_landing_day_filter_is_pushed_to_the_scan(spark, sf001):
    plan = _plan(Layers(spark, sf001, upto="2025-06-30").silver_orders)
    assert "LessThanOrEqual(batch_date,2025-06-30)" in plan


def test_deduplication_combines_before_the_shuffle(spark, sf001):
    plan = _plan(tables.silver_orders(spark, sf001))
    # A partial aggregate runs before the exchange on order_id, then the final one.
    assert plan.count("SortAggregate") + plan.count("HashAggregate") >= 2
    assert "Window" not in plan


def test_partitioned_write_splits_a_hot_partition(spark, tmp_path):
    from pyspark.sql import functions as F

    from lakecart.sources import lake

    # Nine rows in ten fall on one day.
    day = F.when(F.col("id") % 10 < 9, F.lit("2025-01-01")).otherwise(F.lit("2025-01-02"))
    rows = spark.range(0, 400_000).select(day.alias("d"), "id", F.sha2(F.col("id").cast("string"), 256).alias("pad"))
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(1024 * 1024))
    try:
        assert lake.write_partitioned(rows, str(tmp_path / "t"), ["d"]) == 400_000
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    hot = [p for p in (tmp_path / "t" / "d=2025-01-01").iterdir() if p.name.endswith(".parquet")]
    assert len(hot) > 1
    assert spark.read.parquet(str(tmp_path / "t")).count() == 400_000
