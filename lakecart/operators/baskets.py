"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecart.functions.topk import top_k_per_group
from lakecart.operators.gold import completed

# Products of an order that one task pairs with all its others.
PRODUCTS_AT_ONCE = 500


def products_bought_together(silver_orders: DataFrame, silver_lines: DataFrame, silver_products: DataFrame, k: int = 10,
                             at_once: int = PRODUCTS_AT_ONCE) -> DataFrame:
    """For every product the ``k`` products most often found in the same completed order.

    Each pair of an order is counted once, in one direction, and turned round afterwards. The pairs of an order with very many
    products are made in slices by different tasks. Pairs are counted before they are shuffled, and the best are
    picked from slices of a product's companions first, so a best-seller is spread as well.
    """
    orders = completed(silver_orders).select("order_id")
    known = silver_products.select("product_id")
    items = silver_lines.select("order_id", "product_id").distinct().join(orders, "order_id", "left_semi").join(known, "product_id", "left_semi")
    sizes = items.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / at_once).cast("int").alias("slices"))
    sized = items.join(sizes, "order_id")
    first = sized.select("order_id", F.col("product_id").alias("a"), F.pmod(F.xxhash64("product_id"), F.col("slices")).cast("int").alias("slice"))
    second = sized.select("order_id", F.col("product_id").alias("b"), F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"))
    pairs = first.join(second, ["order_id", "slice"]).where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders_together"))
    both = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("other_product_id")),
                                          F.struct(F.col("b").alias("product_id"), F.col("a").alias("other_product_id")))).alias("pair"),
                        "orders_together").select("pair.*", "orders_together")
    best = top_k_per_group(both, ["product_id"], [F.col("orders_together").desc(), F.col("other_product_id")], k, rank_col="rank")
    bought = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    return best.join(bought, "product_id").select("product_id", "rank", "other_product_id", "orders_together",
                                                  (F.col("orders_together") / F.col("orders")).alias("share_of_orders"))
