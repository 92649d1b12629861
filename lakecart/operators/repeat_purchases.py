"""How likely customers are to order again."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecart.operators import clean

RECENT_DAYS = (30, 90, 365)
FEATURES = ["all_orders", *[f"orders_{n}d" for n in RECENT_DAYS], "since_last", "since_first", "since_signup", "spent"]


def customers_at(landed_orders: DataFrame, landed_users: DataFrame, day: dt.date) -> DataFrame:
    """What was known of each customer with an order when ``day`` began: one row per ``user_id`` with ``orders_before`` and the features.

    Only rows landed before ``day`` are read. Counts, amounts and days enter as logarithms, so that a weighted sum of them can tell
    how often a customer orders. Without a readable order or signup date, the customer counts as new.
    """
    start = F.lit(day).cast("timestamp")
    orders = clean.silver_orders(landed_orders.where(F.col("batch_date") < F.lit(day)))
    signups = clean.silver_users(landed_users.where(F.col("batch_date") < F.lit(day)), day).select("user_id", "signup_date")
    recent = [F.count_if(F.col("created_at") >= start - F.expr(f"INTERVAL {n} DAY")).alias(f"orders_{n}d") for n in RECENT_DAYS]
    known = (orders.groupBy("user_id")
             .agg(F.count(F.lit(1)).alias("orders_before"), *recent, F.min("order_date").alias("first"), F.max("order_date").alias("last"),
                  F.sum("net_amount").cast("double").alias("spent"))
             .join(signups, "user_id", "left"))

    def log(amount):
        return F.log1p(F.greatest(F.coalesce(amount, F.lit(0)), F.lit(0)).cast("double"))

    def days_since(column: str):
        return log(F.datediff(F.lit(day), F.coalesce(column, "first")))

    return known.select("user_id", "orders_before", log(F.col("orders_before")).alias("all_orders"),
                        *[log(F.col(f"orders_{n}d")).alias(f"orders_{n}d") for n in RECENT_DAYS], days_since("last").alias("since_last"),
                        days_since("first").alias("since_first"), days_since("signup_date").alias("since_signup"), log(F.col("spent")).alias("spent"))


def buyers_between(landed_orders: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Users with an order made from ``start`` up to but not including ``end``."""
    return (clean.silver_orders(landed_orders).where((F.col("order_date") >= F.lit(start)) & (F.col("order_date") < F.lit(end)))
            .select("user_id").distinct().withColumn("bought", F.lit(True)))


def repeat_purchase_scores(landed_orders: DataFrame, landed_users: DataFrame, cutoff: dt.date, days: int = 90) -> DataFrame:
    """Score each customer known at ``cutoff`` by the chance of another order within ``days``, and tell whether it came.

    A logistic regression learns from the ``days`` before the cutoff: who was a customer when they began, and who ordered in them.
    It reads nothing that landed later. Without any earlier customer to learn from, every score is 0.5.
    """
    earlier, end = cutoff - dt.timedelta(days=days), cutoff + dt.timedelta(days=days)
    landed_before = landed_orders.where(F.col("batch_date") < F.lit(cutoff))
    bought = F.coalesce("bought", F.lit(False))
    vector = VectorAssembler(inputCols=FEATURES, outputCol="features")
    lessons = vector.transform(customers_at(landed_orders, landed_users, earlier)
                               .join(buyers_between(landed_before, earlier, cutoff), "user_id", "left")
                               .select(*FEATURES, bought.cast("double").alias("label")))
    customers = customers_at(landed_orders, landed_users, cutoff).join(buyers_between(landed_orders, cutoff, end), "user_id", "left")
    if lessons.isEmpty():
        score = F.lit(0.5)
    else:
        model = LogisticRegression(regParam=0.001).fit(lessons)
        # The fitted weights go into a plain expression: tasks then need neither the model nor the summary of its training, which
        # can't always be sent to them.
        weighted = sum((F.col(name) * F.lit(float(weight)) for name, weight in zip(FEATURES, model.coefficients)), F.lit(float(model.intercept)))
        score = 1 / (1 + F.exp(-weighted))
    return customers.select("user_id", "orders_before", score.alias("score"), bought.alias("ordered_again"))
