"""How published revenue changed with later landings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakecart.functions.dedup import latest_per_key
from lakecart.functions.timeparse import parse_extract_ts
from lakecart.operators.clean import order_net_amount, order_status, version_order
from lakecart.operators.gold import COMPLETED


def revenue_restatements(landed_orders: DataFrame) -> DataFrame:
    """Completed revenue per order day before and after each landing day that changed it.

    No day is computed anew. An order's newest version so far is a running maximum over its landing days; where it
    changes, the old version's figures leave their order day and the new one's join theirs. These differences are
    summed per order day and landing day, and added up from the first landing on.
    """
    valid = landed_orders.where("order_id IS NOT NULL AND user_id IS NOT NULL")
    daily = latest_per_key(valid, ["order_id", "batch_date"], version_order())
    others = [F.col(x) for x in landed_orders.columns if x not in ("order_id", "batch_date")]
    version = F.struct(*[x.alias(f"by_{i}") for i, x in enumerate(version_order())], *others)
    by_landing = Window.partitionBy("order_id").orderBy("batch_date")
    states = daily.select("order_id", "batch_date", F.max(version).over(by_landing).alias("now")).withColumn(
        "before", F.lag("now").over(by_landing))

    def figures(row: str, sign: int) -> Column:
        done = order_status(F.col(f"{row}.status")) == COMPLETED
        net = F.coalesce(order_net_amount(F.col(f"{row}.total_amount"), F.col(f"{row}.discount_amount")), F.lit(0).cast("decimal(13,2)"))
        return F.when(done, F.struct(F.to_date(parse_extract_ts(F.col(f"{row}.created_at"))).alias("order_date"), F.lit(sign).alias("orders"),
                                     (net * sign).cast("decimal(14,2)").alias("revenue")))

    moved = states.select("batch_date", F.explode(F.array_compact(F.array(figures("before", -1), figures("now", 1)))).alias("moved"))
    changes = (moved.where("moved.order_date IS NOT NULL").groupBy("moved.order_date", "batch_date")
               .agg(F.sum("moved.orders").alias("orders"), F.sum("moved.revenue").cast("decimal(38,2)").alias("revenue"))
               .where("orders != 0 OR revenue != 0"))
    # At most one row for each landing day is left of an order day.
    so_far = Window.partitionBy("order_date").orderBy("batch_date").rowsBetween(Window.unboundedPreceding, 0)
    orders, revenue = F.sum("orders").over(so_far), F.sum("revenue").over(so_far).cast("decimal(38,2)")
    return changes.select("order_date", "batch_date", (orders - F.col("orders")).alias("orders_before"), orders.alias("orders_after"),
                          (revenue - F.col("revenue")).cast("decimal(38,2)").alias("revenue_before"), revenue.alias("revenue_after"))
