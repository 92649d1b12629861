"""Finance, marketing and product marts built on the staging models.

Unlike the star views, the revenue mart counts orders of every status and
the customer mart keeps every user, buyers or not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakecart.functions.rounding import round_ratio_half_up
from lakecart.operators.gold import COMPLETED, decimal_sum

FCT_ORDER_EXTRA = ["user_country", "cohort_month", "order_week", "discount_rate_pct"]


def week_label(d) -> Column:
    """'yyyy-Www': calendar year with the two-digit ISO week ('2021-W53')."""
    d = F.col(d) if isinstance(d, str) else d
    return F.when(d.isNotNull(), F.format_string("%d-W%02d", F.year(d), F.weekofyear(d)))


def mart_fct_orders(stg_orders: DataFrame, stg_users: DataFrame) -> DataFrame:
    """Every typed order with buyer country, cohort, week label and discount rate."""
    users = stg_users.select("user_id", F.col("country").alias("user_country"), "cohort_month")
    # discount / total * 100 = (discount * 10000) / (total in cents), both whole numbers.
    rate = round_ratio_half_up(F.col("discount_amount") * 10000,
                               (F.col("total_amount") * 100).cast("decimal(38,0)"), 0, 2)
    return (stg_orders.join(users, "user_id", "left")
            .withColumn("order_week", week_label("order_date"))
            .withColumn("discount_rate_pct",
                        F.when(F.col("total_amount") > 0, rate)
                        .otherwise(F.lit(0)).cast("decimal(10,2)"))
            .select(*stg_orders.columns, *FCT_ORDER_EXTRA))


def mart_revenue_daily(fct: DataFrame) -> DataFrame:
    """Daily revenue per shipping country over orders of every status."""
    return (fct.groupBy("order_date", "order_year", "order_month",
                        F.col("shipping_country").alias("country"))
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.count_distinct("user_id").alias("unique_customers"),
                 decimal_sum("net_amount").alias("gross_revenue"),
                 decimal_sum("discount_amount").alias("total_discounts"),
                 decimal_sum("shipping_cost").alias("total_shipping"),
                 F.sum("net_amount").alias("_net"),
                 F.count("net_amount").alias("_n"),
                 F.max("net_amount").cast("decimal(38,2)").alias("max_order_value"),
                 F.count_if(F.col("is_high_value")).alias("high_value_orders"),
                 F.count_if(F.col("status") == "cancelled").alias("cancelled_orders"))
            .withColumn("avg_order_value", round_ratio_half_up(F.col("_net"), F.col("_n"), 2, 2))
            .withColumn("cancellation_rate_pct",
                        round_ratio_half_up(F.col("cancelled_orders") * 100, F.col("total_orders"), 0, 2)
                        .cast("decimal(5,2)"))
            .select("order_date", "order_year", "order_month", "country", "total_orders",
                    "unique_customers", "gross_revenue", "total_discounts", "total_shipping",
                    "avg_order_value", "max_order_value", "high_value_orders", "cancelled_orders",
                    "cancellation_rate_pct"))


def customer_segment_label(revenue: Column) -> Column:
    return (F.when(revenue > 1000, "VIP").when(revenue > 500, "High Value")
            .when(revenue > 100, "Mid Value").otherwise("Low Value"))


def mart_customer_ltv(fct: DataFrame, stg_users: DataFrame) -> DataFrame:
    """Every user with completed-order value, segment and predicted annual value."""
    per_user = (fct.where(F.col("status") == COMPLETED).groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("total_orders"),
                     F.sum("net_amount").alias("_revenue"),
                     F.count("net_amount").alias("_n"),
                     F.min("order_date").alias("first_order_date"),
                     F.max("order_date").alias("last_order_date"),
                     F.count_distinct("payment_method").alias("payment_methods_used")))
    users = stg_users.select("user_id", "email", "full_name", "country", "cohort_month",
                             "signup_date", "days_since_signup")
    aov = F.col("avg_order_value")
    days = F.col("days_active")
    orders = F.col("total_orders")
    # aov * max(orders * 365 / days, 1), rounded once, exactly.
    scaled = round_ratio_half_up(aov * orders * 365, days, 2, 2)
    clv = (F.when(orders.isNull(), F.lit(None))
           .when(days.isNull() | (days <= 0) | (orders * 365 <= days), aov)
           .otherwise(scaled))
    return (users.join(per_user, "user_id", "left")
            .withColumn("total_revenue", F.col("_revenue").cast("decimal(38,2)"))
            .withColumn("avg_order_value", round_ratio_half_up(F.col("_revenue"), F.col("_n"), 2, 2))
            .withColumn("days_active", F.datediff("last_order_date", "first_order_date"))
            .withColumn("is_repeat_customer", F.col("total_orders") > 1)
            .withColumn("customer_segment", customer_segment_label(F.col("total_revenue")))
            .withColumn("predicted_annual_clv", clv.cast("decimal(38,2)"))
            .select("user_id", "email", "full_name", "country", "cohort_month", "signup_date",
                    "days_since_signup", "total_orders", "total_revenue", "avg_order_value",
                    "first_order_date", "last_order_date", "days_active", "is_repeat_customer",
                    "payment_methods_used", "customer_segment", "predicted_annual_clv"))


def performance_tier(revenue: Column) -> Column:
    return (F.when(revenue == 0, "No Sales").when(revenue > 10000, "Top Seller")
            .when(revenue > 1000, "Good Seller").otherwise("Slow Mover"))


def mart_product_performance(stg_products: DataFrame, product_metrics: DataFrame) -> DataFrame:
    """Every catalogue product with lifetime sales from the daily metrics."""
    lifetime = (product_metrics.where(F.col("product_id").isNotNull())
                .groupBy("product_id")
                .agg(F.sum("units_sold").alias("total_units_sold"),
                     F.sum("revenue").alias("total_revenue"),
                     F.sum("order_count").alias("total_orders"),
                     F.sum("unique_buyers").alias("total_unique_buyers"),
                     F.sum("gross_profit").alias("total_gross_profit"),
                     # Daily means fixed to 10 places and summed as decimals, so
                     # their mean rounds the same however the sum is ordered.
                     F.sum(F.col("avg_selling_price").cast("decimal(38,10)")).alias("_asp_sum"),
                     F.count("avg_selling_price").alias("_asp_n")))
    zero = F.lit(0)
    return (stg_products.withColumnRenamed("price", "list_price")
            .join(lifetime, "product_id", "left")
            .withColumn("total_units_sold", F.coalesce("total_units_sold", zero).cast("bigint"))
            .withColumn("total_revenue", F.coalesce("total_revenue", zero).cast("decimal(38,2)"))
            .withColumn("total_orders", F.coalesce("total_orders", zero).cast("bigint"))
            .withColumn("total_unique_buyers", F.coalesce("total_unique_buyers", zero).cast("bigint"))
            .withColumn("total_gross_profit", F.coalesce("total_gross_profit", zero).cast("decimal(38,2)"))
            .withColumn("avg_selling_price",
                        round_ratio_half_up(F.col("_asp_sum"), F.col("_asp_n"), 10, 2).cast("decimal(38,2)"))
            .withColumn("performance_tier", performance_tier(F.col("total_revenue")))
            .select("product_id", "sku", "name", "category", "subcategory", "list_price", "cost",
                    "margin_pct", "stock_qty", "is_active", "total_units_sold", "total_revenue",
                    "total_orders", "total_unique_buyers", "avg_selling_price", "total_gross_profit",
                    "performance_tier"))


def mart_cohort_value(fct_orders: DataFrame, stg_users: DataFrame, as_of) -> DataFrame:
    """What each signup cohort has spent by month since signup, up to the month of the day before ``as_of``.

    Every cohort has a row for each month, with or without orders. Orders are first summed per cohort and month, so what
    follows handles a few thousand rows however many orders there are.
    """
    last = F.trunc(F.date_sub(F.lit(as_of).cast("date"), 1), "month")
    start = F.try_to_date(F.concat("cohort_month", F.lit("-01")), "yyyy-MM-dd")
    months = F.months_between(F.trunc("order_date", "month"), start).cast("int")
    spent = (fct_orders.where((F.col("status") == COMPLETED) & (F.col("order_date") < F.lit(as_of).cast("date")))
             .select("cohort_month", months.alias("months_since_signup"), "net_amount")
             .groupBy("cohort_month", "months_since_signup")
             .agg(F.count(F.lit(1)).alias("orders"), decimal_sum("net_amount").alias("revenue")))
    cohorts = stg_users.where("cohort_month IS NOT NULL").groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_users")).where(start <= last)
    grid = cohorts.withColumn("months_since_signup", F.explode(F.sequence(F.lit(0), F.months_between(last, start).cast("int"))))
    so_far = Window.partitionBy("cohort_month").orderBy("months_since_signup").rowsBetween(Window.unboundedPreceding, 0)
    none = F.lit(0).cast("decimal(38,2)")
    return (grid.join(spent, ["cohort_month", "months_since_signup"], "left")
            .withColumn("orders", F.coalesce("orders", F.lit(0).cast("long")))
            .withColumn("revenue", F.coalesce("revenue", none))
            .withColumn("cumulative_revenue", F.sum("revenue").over(so_far).cast("decimal(38,2)"))
            .select("cohort_month", "months_since_signup", "cohort_users", "orders", "revenue", "cumulative_revenue",
                    (F.col("cumulative_revenue").cast("double") / F.col("cohort_users")).alias("cumulative_revenue_per_user")))
