"""Silver tables made from landed JSON files."""

import logging
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakecart.plans import jobs, tables
from lakecart.plans.tables import Source
from lakecart.sources.landing import PRODUCT_FILE_SCHEMA, read_inferred_files


def rows(df, drop=("_processed_at",)):
    return sorted(map(tuple, df.drop(*drop).collect()), key=str)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_orders_keep_their_values(spark, folder, request, tmp_path, caplog):
    root = request.getfixturevalue(folder)
    source = Source(spark, root)
    zone = str(tmp_path / "zone")
    landed = jobs.land_all_orders(source, zone)
    with caplog.at_level(logging.INFO, logger="lakecart.plans.jobs"):
        whole = jobs.silver_orders_from_files(spark, zone, str(tmp_path / "whole"))
    assert f"{landed} rows read, {whole.count()} kept" in caplog.text
    # The newest version of an order must name a user of the source and have a time; silver orders is the rest of the rule.
    users = source.users.select("user_id")
    geo = source.users.select("user_id", F.col("country").alias("user_country"), F.col("city").alias("user_city"))
    newest = source.orders.join(users, "user_id", "left_semi").select("order_id")
    expected = (tables.silver_orders(spark, root).join(newest, "order_id", "left_semi").where("order_date IS NOT NULL")
                .drop("user_country", "user_city").join(geo, "user_id").select(*whole.columns))
    assert rows(whole) == rows(expected) and whole.dtypes == tables.silver_orders(spark, root).dtypes


def test_orders_day_by_day_equal_all_at_once(spark, sf001, tmp_path):
    zone = str(tmp_path / "zone")
    recent = Source(spark, sf001)
    recent.__dict__["orders"] = recent.orders.where("created_at >= '2025-12-27'")
    jobs.land_all_orders(recent, zone)
    whole = jobs.silver_orders_from_files(spark, zone, str(tmp_path / "whole"))
    for day in range(27, 32):
        stepped = jobs.silver_orders_from_files(spark, zone, str(tmp_path / "stepped"), [f"2025-12-{day}"])
    assert whole.count() > 5 and rows(stepped) == rows(whole)
    one = jobs.extract_ops.extract_orders(recent.orders, recent.users, "2025-12-30")
    assert one.count() == spark.read.json(f"{zone}/year=2025/month=12/day=30").count()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_products_keep_their_values(spark, folder, request):
    root = request.getfixturevalue(folder)
    found = jobs.silver_products_from_landing(spark, root)
    sellable = Source(spark, root).products.where("price > 0").select("product_id")
    expected = tables.silver_products(spark, root).join(sellable, "product_id", "left_semi").select(*found.columns)
    assert rows(found) == rows(expected) and found.dtypes == tables.silver_products(spark, root).dtypes


def test_columns_that_only_some_files_have(spark, tmp_path):
    # Made-up product files of three days.
    for day, line in (("01", '{"product_id": "a", "price": 5}'), ("02", '{"product_id": "b", "price": 0.1, "cost": 12345678.99, "extra": {"x": 1}}'),
                      ("03", '{"product_id": "c", "price": "7.25", "stock_qty": "many", "name": " é "}')):
        folder = tmp_path / f"year=2025/month=03/day={day}"
        folder.mkdir(parents=True)
        (folder / "part.json").write_text(line + "\n", encoding="utf-8")
    found = {r.product_id: r for r in read_inferred_files(spark, str(tmp_path), PRODUCT_FILE_SCHEMA).collect()}
    assert [found[x].price for x in "abc"] == [Decimal("5.00"), Decimal("0.10"), Decimal("7.25")]
    assert found["b"].cost == Decimal("12345678.99") and found["a"].cost is None
    assert found["c"].name == " é " and found["c"].stock_qty is None and found["c"].sku is None
    assert str(found["b"].batch_date) == "2025-03-02"


def test_no_rows_land(spark, sf001, tmp_path):
    source = Source(spark, sf001)
    source.__dict__["products"] = source.products.limit(0)
    assert jobs.land_all_products(source, str(tmp_path / "zone")) == 0
    assert jobs.silver_products_from_files(spark, str(tmp_path / "zone"), str(tmp_path / "silver")).count() == 0
