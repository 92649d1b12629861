"""Analytics views over the star schema (completed orders only).

The calendar is small and bounded by its date range, so it is broadcast;
per-user aggregates are computed before they meet the user dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakecart.functions.rounding import round_ratio_half_up
from lakecart.operators.gold import COMPLETED, decimal_sum, exact_mean


def _completed(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("status") == COMPLETED)


def _with_calendar(fact: DataFrame, dim_date: DataFrame, *cols: str) -> DataFrame:
    cal = dim_date.select("date_key", *cols)
    return _completed(fact).join(F.broadcast(cal), "date_key")


def view_revenue_daily(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Completed revenue per calendar day and shipping country."""
    joined = _with_calendar(fact, dim_date, F.col("full_date").alias("date"), "year", "month",
                            "month_name", "quarter", "is_weekend")
    return (joined.groupBy("date", "year", "month", "month_name", "quarter", "is_weekend",
                           F.col("shipping_country").alias("country"))
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 decimal_sum("net_amount").alias("gross_revenue"),
                 decimal_sum("discount_amount").alias("total_discounts"),
                 exact_mean("net_amount").alias("avg_order_value"),
                 F.count_distinct("user_key").alias("unique_customers"),
                 F.count_if(F.col("is_high_value")).alias("high_value_orders")))


def view_revenue_weekly(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Completed revenue per calendar year and ISO week number.

    The year is the calendar year, not the ISO year, so the first and last
    days of a year can share a group; ``week_start`` is the group's earliest
    day with an order.
    """
    joined = _with_calendar(fact, dim_date, "full_date", "year", "week")
    return (joined.groupBy("year", "week")
            .agg(F.min("full_date").alias("week_start"),
                 F.count(F.lit(1)).alias("total_orders"),
                 decimal_sum("net_amount").alias("gross_revenue"),
                 exact_mean("net_amount").alias("avg_order_value"),
                 F.count_distinct("user_key").alias("unique_customers")))


SEGMENT_VIP = 1000
SEGMENT_HIGH = 500
SEGMENT_MEDIUM = 100


def view_customer_ltv(fact: DataFrame, dim_date: DataFrame, dim_users: DataFrame) -> DataFrame:
    """Lifetime value per user with a completed order, with a revenue segment."""
    joined = _with_calendar(fact, dim_date, "full_date")
    per_user = (joined.groupBy("user_key")
                .agg(F.count(F.lit(1)).alias("total_orders"),
                     decimal_sum("net_amount").alias("_revenue"),
                     F.count("net_amount").alias("_n"),
                     F.min("full_date").alias("first_order_date"),
                     F.max("full_date").alias("last_order_date")))
    users = dim_users.select("user_key", "user_id", "email", "country", "cohort_month")
    revenue = F.col("total_revenue")
    return (per_user.join(users, "user_key")
            .withColumn("total_revenue", F.round(F.col("_revenue"), 2).cast("decimal(38,2)"))
            .withColumn("avg_order_value", round_ratio_half_up(F.col("_revenue"), F.col("_n"), 2, 2))
            .withColumn("days_active", F.datediff("last_order_date", "first_order_date"))
            .withColumn("is_repeat_customer", F.col("total_orders") > 1)
            .withColumn("customer_segment",
                        F.when(revenue > SEGMENT_VIP, "VIP").when(revenue > SEGMENT_HIGH, "High")
                        .when(revenue > SEGMENT_MEDIUM, "Medium").otherwise("Low"))
            .select("user_id", "email", "country", "cohort_month", "total_orders", "total_revenue",
                    "avg_order_value", "first_order_date", "last_order_date", "days_active",
                    "is_repeat_customer", "customer_segment"))


def view_cohort_retention(fact: DataFrame, dim_date: DataFrame, dim_users: DataFrame) -> DataFrame:
    """Distinct active buyers per signup cohort and whole months since signup."""
    # One row for each month in which a user ordered, before the users are joined: few even for an account with very many orders.
    joined = _with_calendar(fact, dim_date, "year", "month").select("user_key", "year", "month").distinct()
    users = dim_users.select("user_key", "cohort_month")
    cohort_year = F.split_part(F.col("cohort_month"), F.lit("-"), F.lit(1)).cast("int")
    cohort_mon = F.split_part(F.col("cohort_month"), F.lit("-"), F.lit(2)).cast("int")
    months = (F.col("year").cast("int") * 12 + F.col("month").cast("int")) - (cohort_year * 12 + cohort_mon)
    return (joined.join(users, "user_key")
            .groupBy("cohort_month", months.alias("months_since_signup"))
            .agg(F.count_distinct("user_key").alias("active_users")))


def view_top_products(fact: DataFrame, order_lines: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Products by line revenue of completed orders, highest first."""
    orders = _completed(fact).select("order_id", "user_key")
    lines = order_lines.select("order_id", "product_id", "total_price")
    products = dim_products.select("product_id", "name", "category", "subcategory", "price", "margin_pct")
    per_product = (lines.join(orders, "order_id")
                   .groupBy("product_id")
                   .agg(F.count_distinct("order_id").alias("total_orders"),
                        F.count_distinct("user_key").alias("unique_buyers"),
                        decimal_sum("total_price").alias("total_revenue")))
    return (per_product.join(products, "product_id")
            .select("product_id", "name", "category", "subcategory", "price", "margin_pct",
                    "total_orders", "unique_buyers", "total_revenue")
            .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("product_id")))


def view_payment_breakdown(fact: DataFrame) -> DataFrame:
    """Completed orders and revenue per payment method with share of orders.

    The share's denominator is a window over the grouped rows, one per
    payment method, so the single-partition window only sees a handful of rows.
    """
    per_method = (_completed(fact).groupBy("payment_method")
                  .agg(F.count(F.lit(1)).alias("order_count"),
                       decimal_sum("net_amount").alias("total_revenue")))
    total = F.sum("order_count").over(Window.partitionBy())
    return (per_method
            .withColumn("pct_of_orders",
                        round_ratio_half_up(F.col("order_count") * 100, total, 0, 2).cast("decimal(5,2)"))
            .orderBy(F.col("order_count").desc(), F.col("payment_method")))
