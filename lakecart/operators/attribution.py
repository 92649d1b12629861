"""Revenue shared among the traffic sources that led buyers to the store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS_A_DAY = 86_400_000_000


def channel_attribution(silver_orders: DataFrame, sessions: DataFrame, days: int = 30) -> DataFrame:
    """Per traffic source: visits that led to an order, orders they led to, and their equal shares of these orders' revenue.

    An order's visits are the buyer's sessions that began at most ``days`` days before it. They are counted without pairing orders
    with visits: along a buyer's time line, a visit adds one to its source's count when it begins and takes it away when it is too old.
    The time line is cut into periods of ``days`` days, and a visit also counts from the start of the next period on, so a buyer with a
    large share of all orders is spread over as many tasks as there are periods.
    """
    span = days * MICROS_A_DAY

    def period(at: Column) -> Column:
        return F.floor(at / F.lit(span)).cast("long")

    def rows(kind: str, key: str, at: Column, net: Column, source: Column, *periods: Column) -> Column:
        """A row for each period of the time line that an order or a visit counts in."""
        # As inline() makes the item, Spark doesn't see that both tables are dealt out by it, which would put a part of each into one task.
        return F.inline(F.array(*[F.struct(
            period.alias("period"), F.lit(kind).alias("kind"), F.col(key).alias("item"), at.alias("at"), net.alias("net"),
            source.alias("channel")) for period in periods]))

    def point(time: Column, turn: int, change: int) -> Column:
        """A point of a time line: the time, the order among equal times and what is added to the count."""
        return F.struct(time.alias("time"), F.lit(turn).alias("turn"), F.lit(change).alias("change"))

    placed, began, at = F.unix_micros("created_at"), F.unix_micros("first_event_ts"), F.col("at")
    revenue = F.coalesce("net_amount", F.lit(0)).cast("decimal(38,2)").cast("double")
    orders = (silver_orders.where((F.col("status") == "completed") & F.col("created_at").isNotNull() & F.col("user_id").isNotNull())
              .select("user_id", rows("order", "order_id", placed, revenue, F.lit(None).cast("struct<source: string>"), period(placed))))
    # A source may be NULL, which a set of bare values would leave out.
    visits = (sessions.where(F.col("user_id").isNotNull())
              .select("user_id", rows("visit", "session_id", began, F.lit(None).cast("double"), F.struct("source"), period(began), period(began) + 1)))
    stretch = Window.partitionBy("user_id", "period")
    known = F.collect_set("channel").over(stretch)
    # Points are made where the rows of a period have come together, so a visit is sent once for each period and not for each point.
    points = (F.when(F.col("kind") == "order", F.array(point(at, 1, 0)))
              .when(F.col("period") == period(at), F.array(point(at, 0, 1)))
              .otherwise(F.array(point(at, 0, 1), point(at + span, 2, -1))))
    lines = (orders.unionByName(visits).withColumn("known", known)
             .withColumn("channel", F.explode(F.when(F.col("kind") == "order", F.col("known")).otherwise(F.array("channel")))).drop("known")
             .select("*", F.inline(points)))
    of_source = Window.partitionBy("user_id", "period", "channel")
    so_far = of_source.orderBy("time", "turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    from_here = of_source.orderBy(F.desc("time"), F.desc("turn")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = (lines.withColumn("visits", F.sum("change").over(so_far))
               .withColumn("next_order", F.min(F.when(F.col("kind") == "order", F.col("time"))).over(from_here)))
    item = Window.partitionBy("kind", "item")
    order_shares = F.when(F.col("kind") == "order", F.col("visits"))
    used = (counted.where(F.when(F.col("kind") == "order", F.col("visits") > 0)
                          .otherwise((F.col("change") == 1) & (F.col("next_order") <= F.col("at") + span)))
            .withColumn("all_visits", F.sum(order_shares).over(item))
            # A visit may lead to orders in its own period and in the next; it counts once.
            .withColumn("copy", F.row_number().over(item.orderBy("period"))))
    return (used.groupBy(F.col("channel.source").alias("source"))
            .agg(F.count_if((F.col("kind") == "visit") & (F.col("copy") == 1)).alias("visits"),
                 F.count_if(F.col("kind") == "order").alias("orders"),
                 F.sum(F.col("net") * order_shares / F.col("all_visits")).alias("revenue")))
