"""Star schema: calendar, type-1 dimensions with stable surrogate keys, and
the order fact.

Dimensions overwrite attributes but never change a key; rows that vanish from
the source stay in the dimension.  New keys are numbered above every existing
key (see :mod:`lakecart.functions.keys`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecart.functions.keys import assign_surrogate_keys
from lakecart.functions.timeparse import parse_extract_ts
from lakecart.operators.clean import strip_spaces

CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2026, 12, 31)

DIM_USER_COLUMNS = ["user_key", "user_id", "email", "full_name", "country", "city", "signup_date",
                    "cohort_month", "days_since_signup", "is_active", "_loaded_at"]
DIM_PRODUCT_COLUMNS = ["product_key", "product_id", "sku", "name", "category", "subcategory", "price",
                       "cost", "margin_pct", "is_active", "_loaded_at"]
FACT_ORDER_COLUMNS = ["order_key", "order_id", "user_key", "date_key", "status", "total_amount",
                      "discount_amount", "shipping_cost", "net_amount", "payment_method",
                      "shipping_country", "is_high_value", "created_at", "_loaded_at"]


def _stamp(run_ts):
    return F.current_timestamp() if run_ts is None else F.lit(run_ts).cast("timestamp")


def date_key(c) -> F.Column:
    """Calendar key: the date as a yyyyMMdd integer."""
    c = F.col(c) if isinstance(c, str) else c
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def dim_date(spark: SparkSession, start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive.

    ``day_of_week`` counts from Sunday = 0; ``week`` is the ISO week number;
    month and day names are unpadded.  Its size is fixed by the range (about
    2,600 rows for the default seven years), so joins may broadcast it.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("full_date"))
    return days.select(
        date_key("full_date").alias("date_key"),
        "full_date",
        F.year("full_date").cast("smallint").alias("year"),
        F.quarter("full_date").cast("smallint").alias("quarter"),
        F.month("full_date").cast("smallint").alias("month"),
        F.date_format("full_date", "MMMM").alias("month_name"),
        F.weekofyear("full_date").cast("smallint").alias("week"),
        F.dayofmonth("full_date").cast("smallint").alias("day_of_month"),
        (F.dayofweek("full_date") - 1).cast("smallint").alias("day_of_week"),
        F.date_format("full_date", "EEEE").alias("day_name"),
        F.dayofweek("full_date").isin(1, 7).alias("is_weekend"),
        F.lit(False).alias("is_holiday"),
    )


def _type1_dimension(current: DataFrame, natural_key: str, key_col: str, columns: list[str],
                     previous: DataFrame | None, run_ts, given: DataFrame | None) -> DataFrame:
    keyed = assign_surrogate_keys(current, natural_key, key_col, previous if given is None else given)
    fresh = keyed.withColumn("_loaded_at", _stamp(run_ts)).select(*columns)
    if previous is None:
        return fresh
    # Rows gone from the source stay, with their last known attributes.
    kept = previous.join(current.select(natural_key), natural_key, "left_anti").select(*columns)
    return fresh.unionByName(kept)


def dim_users(stg_users: DataFrame, previous: DataFrame | None = None, run_ts=None, given: DataFrame | None = None) -> DataFrame:
    """Type-1 user dimension keyed by ``user_key``.

    ``given`` may hold every key ever given, where that is more than the previous dimension has.
    """
    current = stg_users.select(*[c for c in DIM_USER_COLUMNS if c not in ("user_key", "_loaded_at")])
    return _type1_dimension(current, "user_id", "user_key", DIM_USER_COLUMNS, previous, run_ts, given)


def dim_users_history(landed_users: DataFrame) -> DataFrame:
    """User dimension with history: one row per period in which a user's attributes stayed the same.

    A landed version takes effect when the user was updated, or else created. Versions are first reduced to one per user and
    instant, so repeated landings and their order don't matter; then only those that change an attribute start a
    period. It lasts until the next one, without gap or overlap. Versions without a user id, an email or a
    time are left out.
    """
    attributes = ["email", "full_name", "country", "city", "is_active"]
    versions = landed_users.select(
        "user_id", F.lower(strip_spaces(F.col("email"))).alias("email"), F.initcap(strip_spaces(F.col("full_name"))).alias("full_name"),
        F.upper(strip_spaces(F.col("country"))).alias("country"), "city", "is_active", "batch_date",
        F.coalesce(parse_extract_ts("updated_at"), parse_extract_ts("created_at")).alias("valid_from"))
    versions = versions.where("user_id IS NOT NULL AND email IS NOT NULL AND valid_from IS NOT NULL")
    # NULL counts as the lowest value here.
    at_once = versions.groupBy("user_id", "valid_from").agg(F.max(F.struct("batch_date", *attributes)).alias("row"))
    by_time = Window.partitionBy("user_id").orderBy("valid_from")
    row = at_once.select("user_id", "valid_from", F.struct(*[F.col(f"row.{x}") for x in attributes]).alias("row"))
    changed = row.withColumn("before", F.lag("row").over(by_time)).where(~F.col("row").eqNullSafe(F.col("before")))
    return changed.select(
        "user_id", F.row_number().over(by_time).alias("version"), "row.*", "valid_from", F.lead("valid_from").over(by_time).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def dim_products(stg_products: DataFrame, previous: DataFrame | None = None, run_ts=None, given: DataFrame | None = None) -> DataFrame:
    """Type-1 product dimension keyed by ``product_key`` (no stock level)."""
    current = stg_products.select(*[c for c in DIM_PRODUCT_COLUMNS if c not in ("product_key", "_loaded_at")])
    return _type1_dimension(current, "product_id", "product_key", DIM_PRODUCT_COLUMNS, previous, run_ts, given)


def order_facts(stg_orders: DataFrame, users: DataFrame) -> DataFrame:
    """Orders with the key of their user (``user_id`` and ``user_key`` of ``users``) and of their day in the calendar."""
    return (stg_orders.join(users.select("user_id", "user_key"), "user_id", "left")
            .withColumn("date_key", date_key("order_date"))
            .select("order_id", "user_key", "date_key", "status", "total_amount", "discount_amount",
                    "shipping_cost", "net_amount", "payment_method", "shipping_country",
                    "is_high_value", "created_at"))


def fact_orders(stg_orders: DataFrame, dim_users_df: DataFrame, previous: DataFrame | None = None,
                run_ts=None, given: DataFrame | None = None) -> DataFrame:
    """Order fact: one row per order with order, user and calendar keys.

    A changed order replaces its earlier fact row but keeps its ``order_key``;
    orders absent from this batch stay as they were.
    """
    keyed = assign_surrogate_keys(order_facts(stg_orders, dim_users_df), "order_id", "order_key", previous if given is None else given)
    fresh = keyed.withColumn("_loaded_at", _stamp(run_ts)).select(*FACT_ORDER_COLUMNS)
    if previous is None:
        return fresh
    kept = previous.join(stg_orders.select("order_id"), "order_id", "left_anti").select(*FACT_ORDER_COLUMNS)
    return fresh.unionByName(kept)
