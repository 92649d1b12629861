"""Typed staging models and the untyped (all text) warehouse staging form.

The staging models narrow silver to the warehouse's columns with strict
casts: a value that does not fit its type fails the job instead of turning
into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakecart.functions.timeparse import ts_text

STG_ORDER_COLUMNS = [
    ("order_id", "string"), ("user_id", "string"), ("status", "string"),
    ("total_amount", "decimal(12,2)"), ("discount_amount", "decimal(10,2)"),
    ("shipping_cost", "decimal(8,2)"), ("net_amount", "decimal(12,2)"),
    ("payment_method", "string"), ("shipping_country", "string"), ("order_date", "date"),
    ("order_year", "smallint"), ("order_month", "smallint"), ("is_high_value", "boolean"),
    ("created_at", "timestamp"),
]
STG_USER_COLUMNS = [
    ("user_id", "string"), ("email", "string"), ("full_name", "string"), ("country", "string"),
    ("city", "string"), ("signup_date", "date"), ("cohort_month", "string"),
    ("days_since_signup", "int"), ("is_active", "boolean"),
]
STG_PRODUCT_COLUMNS = [
    ("product_id", "string"), ("sku", "string"), ("name", "string"), ("category", "string"),
    ("subcategory", "string"), ("price", "decimal(10,2)"), ("cost", "decimal(10,2)"),
    ("margin_pct", "decimal(6,2)"), ("stock_qty", "int"), ("is_active", "boolean"),
]


def _strict_select(df: DataFrame, columns) -> DataFrame:
    return df.select(*[F.col(name).cast(kind).alias(name) for name, kind in columns])


def stg_orders(silver: DataFrame) -> DataFrame:
    """Warehouse order model: 14 typed columns, rows with order and user id."""
    kept = silver.where(F.col("order_id").isNotNull() & F.col("user_id").isNotNull())
    return _strict_select(kept, STG_ORDER_COLUMNS)


def stg_users(silver: DataFrame) -> DataFrame:
    """Warehouse user model: nine columns, rows with user id and email."""
    kept = silver.where(F.col("user_id").isNotNull() & F.col("email").isNotNull())
    return _strict_select(kept, STG_USER_COLUMNS)


def stg_products(silver: DataFrame) -> DataFrame:
    """Warehouse product model: ten columns, identified products priced above 0."""
    typed = _strict_select(silver, STG_PRODUCT_COLUMNS)
    return typed.where(F.col("product_id").isNotNull() & (F.col("price") > 0))


def text_value(c: Column, kind: T.DataType) -> Column:
    """Render one value as warehouse text; NULL stays NULL.

    Decimals keep their scale ('12.50'), booleans are 'true'/'false', dates
    'yyyy-MM-dd' and timestamps the extractor's UTC text form.
    """
    if isinstance(kind, T.TimestampType):
        return ts_text(c)
    if isinstance(kind, T.StringType):
        return c
    return c.cast("string")


def to_staging_text(df: DataFrame) -> DataFrame:
    """Every column as text, names unchanged, NULLs kept."""
    return df.select(*[text_value(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields])


def staging_text_rows(silver: DataFrame, run_ts=None) -> DataFrame:
    """Silver orders as the untyped staging table, with the load time as text."""
    stamp = F.current_timestamp() if run_ts is None else F.lit(run_ts).cast("timestamp")
    return to_staging_text(stg_orders(silver).withColumn("_processed_at", stamp))
