"""Silver to gold: the daily business aggregates.

Only completed orders count.  Sums stay exact decimals and are never rounded
here; means are computed from the exact sum divided by the count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMPLETED = "completed"


def exact_mean(c) -> Column:
    """Mean of the non-NULL values as double: exact decimal sum, one division."""
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(c).cast("double") / F.count(c).cast("double")


def decimal_sum(c, scale: int = 2) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(c).cast(f"decimal(38,{scale})")


def _stamp(run_ts) -> Column:
    return F.current_timestamp() if run_ts is None else F.lit(run_ts).cast("timestamp")


def completed(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("status") == COMPLETED)


def gold_daily_revenue(silver_orders: DataFrame, run_ts=None) -> DataFrame:
    """Completed-order revenue per order day and shipping country."""
    return (completed(silver_orders)
            .groupBy("order_date", "shipping_country")
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 decimal_sum("net_amount").alias("gross_revenue"),
                 decimal_sum("discount_amount").alias("total_discounts"),
                 decimal_sum("shipping_cost").alias("total_shipping"),
                 exact_mean("net_amount").alias("avg_order_value"),
                 F.count_distinct("user_id").alias("unique_customers"),
                 F.count_if(F.col("is_high_value")).alias("high_value_orders"))
            .withColumn("revenue_per_customer",
                        F.col("gross_revenue").cast("double") / F.col("unique_customers").cast("double"))
            .withColumn("_processed_at", _stamp(run_ts)))


def gold_product_metrics(silver_orders: DataFrame, silver_lines: DataFrame,
                         silver_products: DataFrame, run_ts=None) -> DataFrame:
    """Per order day and product: units, line revenue, orders, buyers, profit.

    Lines join completed orders (inner) and then products (left, so unknown
    products keep their sales).  ``cost`` is carried through the grouping as
    a per-product attribute so gross profit can use it.
    """
    orders = completed(silver_orders).select("order_id", "order_date", "user_id")
    products = silver_products.select("product_id", "name", "category", "subcategory", "cost")
    lines = silver_lines.select("order_id", "product_id", "quantity", "unit_price", "total_price")
    joined = lines.join(orders, "order_id").join(products, "product_id", "left")
    agg = (joined.groupBy("order_date", "product_id", "name", "category", "subcategory")
           .agg(F.sum("quantity").cast("bigint").alias("units_sold"),
                decimal_sum("total_price").alias("revenue"),
                F.count_distinct("order_id").alias("order_count"),
                F.count_distinct("user_id").alias("unique_buyers"),
                exact_mean("unit_price").alias("avg_selling_price"),
                F.max("cost").alias("_cost")))
    return (agg.withColumn("gross_profit",
                           (F.col("revenue") - F.col("units_sold") * F.col("_cost")).cast("decimal(38,2)"))
            .drop("_cost")
            .withColumn("_processed_at", _stamp(run_ts)))


def gold_user_order_summary(silver_orders: DataFrame, run_ts=None) -> DataFrame:
    """Per buying user: completed order count, revenue, span and repeat flag."""
    return (completed(silver_orders)
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 decimal_sum("net_amount").alias("total_revenue"),
                 exact_mean("net_amount").alias("avg_order_value"),
                 F.min("order_date").alias("first_order_date"),
                 F.max("order_date").alias("last_order_date"),
                 F.count_distinct("payment_method").alias("payment_methods_used"))
            .withColumn("days_as_customer", F.datediff("last_order_date", "first_order_date"))
            .withColumn("is_repeat_customer", F.col("total_orders") > 1)
            .withColumn("_processed_at", _stamp(run_ts)))
