"""Bronze to silver: type, normalise and deduplicate the landed extracts.

Each source row may land several times (updates, identical re-extracts, late
extracts).  Silver keeps one row per key: the latest ``updated_at`` (NULL
counts as oldest), then the latest ``created_at``, then the latest landing day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecart.functions.dedup import latest_per_key
from lakecart.functions.timeparse import parse_extract_ts

VALID_STATUSES = ("completed", "shipped", "processing", "cancelled", "refunded")
UNKNOWN = "unknown"
ORDERS_SOURCE = "postgres/orders"
DEFAULT_AS_OF = dt.date(2026, 1, 1)

SILVER_ORDER_COLUMNS = [
    "order_id", "user_id", "status", "total_amount", "discount_amount", "shipping_cost",
    "payment_method", "shipping_country", "user_country", "user_city", "created_at", "updated_at",
    "order_date", "order_year", "order_month", "order_week", "net_amount", "is_high_value",
    "_processed_at", "_source",
]
SILVER_USER_COLUMNS = [
    "user_id", "email", "full_name", "country", "city", "signup_date", "is_active", "created_at",
    "updated_at", "days_since_signup", "cohort_month", "_processed_at",
]
SILVER_PRODUCT_COLUMNS = [
    "product_id", "sku", "name", "category", "subcategory", "price", "cost", "margin_pct",
    "stock_qty", "is_active", "created_at", "updated_at", "_processed_at",
]
SILVER_LINE_COLUMNS = [
    "item_id", "order_id", "product_id", "quantity", "unit_price", "total_price", "created_at",
]


def version_order(updated: str = "updated_at", created: str = "created_at",
                  landed: str = "batch_date") -> list[Column]:
    """Ordering that picks the newest landed version of a source row."""
    return [parse_extract_ts(updated), parse_extract_ts(created), F.col(landed)]


def strip_spaces(c: Column) -> Column:
    """Remove leading and trailing spaces only (tabs are kept)."""
    return F.btrim(c, F.lit(" "))


def run_time(run_ts=None) -> Column:
    return F.current_timestamp() if run_ts is None else F.lit(run_ts).cast("timestamp")


def latest_orders(landed: DataFrame) -> DataFrame:
    """The newest landed version of each identified order, still as landed."""
    valid = landed.where(F.col("order_id").isNotNull() & F.col("user_id").isNotNull())
    return latest_per_key(valid, ["order_id"], version_order())


def silver_orders(landed: DataFrame, run_ts=None) -> DataFrame:
    """Clean landed orders into one typed row per order."""
    return type_orders(latest_orders(landed), run_ts)


def order_status(landed: Column) -> Column:
    """The status in lower case, or 'unknown' for any that is not a known one."""
    status = F.lower(landed)
    return F.when(status.isin(*VALID_STATUSES), status).otherwise(F.lit(UNKNOWN))


def order_net_amount(total: Column, discount: Column) -> Column:
    return (total - F.coalesce(discount, F.lit(0).cast("decimal(10,2)"))).cast("decimal(13,2)")


def type_orders(latest: DataFrame, run_ts=None) -> DataFrame:
    """Type and normalise the newest landed version of each order."""
    created = parse_extract_ts("created_at")
    return (latest
            .withColumn("status", order_status(F.col("status")))
            .withColumn("discount_amount", F.coalesce("discount_amount", F.lit(0).cast("decimal(10,2)")))
            .withColumn("shipping_cost", F.coalesce("shipping_cost", F.lit(0).cast("decimal(8,2)")))
            .withColumn("payment_method", F.coalesce("payment_method", F.lit(UNKNOWN)))
            .withColumn("shipping_country", F.coalesce("shipping_country", F.lit(UNKNOWN)))
            .withColumn("updated_at", parse_extract_ts("updated_at"))
            .withColumn("created_at", created)
            .withColumn("order_date", F.to_date("created_at"))
            .withColumn("order_year", F.year("order_date"))
            .withColumn("order_month", F.month("order_date"))
            .withColumn("order_week", F.weekofyear("order_date"))
            .withColumn("net_amount", order_net_amount(F.col("total_amount"), F.col("discount_amount")))
            .withColumn("is_high_value", F.col("net_amount") > F.lit(200))
            .withColumn("_processed_at", run_time(run_ts))
            .withColumn("_source", F.lit(ORDERS_SOURCE))
            .select(*SILVER_ORDER_COLUMNS))


def latest_users(landed: DataFrame) -> DataFrame:
    """The newest landed version of each user with an email, email normalised."""
    cleaned = (landed
               .withColumn("email", F.lower(strip_spaces(F.col("email"))))
               .where(F.col("user_id").isNotNull() & F.col("email").isNotNull()))
    return latest_per_key(cleaned, ["user_id"], version_order())


def silver_users(landed: DataFrame, as_of=DEFAULT_AS_OF, run_ts=None) -> DataFrame:
    """Clean landed users into one row per user with normalised contact fields."""
    return type_users(latest_users(landed), as_of, run_ts)


def type_users(latest: DataFrame, as_of=DEFAULT_AS_OF, run_ts=None) -> DataFrame:
    """Type and normalise the newest landed version of each user."""
    signup = F.try_to_date(F.substring(F.col("signup_date"), 1, 10), "yyyy-MM-dd")
    return (latest
            .withColumn("country", F.upper(strip_spaces(F.col("country"))))
            .withColumn("full_name", F.initcap(strip_spaces(F.col("full_name"))))
            .withColumn("signup_date", signup)
            .withColumn("created_at", parse_extract_ts("created_at"))
            .withColumn("updated_at", parse_extract_ts("updated_at"))
            .withColumn("days_since_signup", F.datediff(F.lit(as_of).cast("date"), F.col("signup_date")))
            .withColumn("cohort_month", F.date_format("signup_date", "yyyy-MM"))
            .withColumn("_processed_at", run_time(run_ts))
            .select(*SILVER_USER_COLUMNS))


def latest_products(landed: DataFrame) -> DataFrame:
    """The newest landed version of each sellable product, prices typed."""
    price = F.col("price").try_cast("decimal(10,2)")
    sellable = (landed.withColumn("price", price)
                .withColumn("cost", F.col("cost").try_cast("decimal(10,2)"))
                .where(F.col("product_id").isNotNull() & (F.col("price") > 0)))
    return latest_per_key(sellable, ["product_id"], version_order())


def silver_products(landed: DataFrame, run_ts=None) -> DataFrame:
    """Clean landed products into one row per sellable product."""
    return type_products(latest_products(landed), run_ts)


def type_products(latest: DataFrame, run_ts=None) -> DataFrame:
    """Type the newest landed version of each product and derive its margin."""
    margin = F.round((F.col("price") - F.col("cost")) / F.col("price") * F.lit(100), 2)
    return (latest
            .withColumn("category", strip_spaces(F.col("category")))
            .withColumn("subcategory", strip_spaces(F.col("subcategory")))
            .withColumn("margin_pct", margin.try_cast("decimal(6,2)"))
            .withColumn("created_at", parse_extract_ts("created_at"))
            .withColumn("updated_at", parse_extract_ts("updated_at"))
            .withColumn("_processed_at", run_time(run_ts))
            .select(*SILVER_PRODUCT_COLUMNS))


def latest_order_lines(landed: DataFrame) -> DataFrame:
    """The last landed copy of each order line that names its order."""
    valid = landed.where(F.col("item_id").isNotNull() & F.col("order_id").isNotNull())
    return latest_per_key(valid, ["item_id"], [F.col("batch_date")])


def silver_order_lines(landed: DataFrame) -> DataFrame:
    """Clean landed order lines into one row per line item."""
    return type_order_lines(latest_order_lines(landed))


def type_order_lines(latest: DataFrame) -> DataFrame:
    """Recompute line totals and type the newest copy of each line."""
    return (latest
            .withColumn("total_price", (F.col("quantity") * F.col("unit_price")).cast("decimal(12,2)"))
            .withColumn("created_at", parse_extract_ts("created_at"))
            .select(*SILVER_LINE_COLUMNS))


# The newest-version pick of each entity, by landed table.  Each pick is a
# maximum over a struct, so it merges: the pick over yesterday's picked rows
# plus today's landed rows equals the pick over every landed row.
LATEST_PICKS = {
    "orders": latest_orders,
    "users": latest_users,
    "products": latest_products,
    "order_lines": latest_order_lines,
}


def cleanable_rows(orders: DataFrame, users: DataFrame, products: DataFrame, order_lines: DataFrame) -> DataFrame:
    """How many rows cleaning has to keep of each entity and landing day, from the landed columns alone.

    Stated apart from the cleaning rules, so that :func:`cleaning_row_audit` can be held against it: distinct keys of rows
    that name what they must (an order its user, a user an email, a line its order), and products with a price.
    """
    needs = {"orders": (orders, "order_id", "order_id IS NOT NULL AND user_id IS NOT NULL"),
             "users": (users, "user_id", "user_id IS NOT NULL AND email IS NOT NULL"),
             "products": (products, "product_id", "product_id IS NOT NULL AND price > 0"),
             "order_lines": (order_lines, "item_id", "item_id IS NOT NULL AND order_id IS NOT NULL")}
    out = None
    for entity, (landed, key, condition) in needs.items():
        kept = landed.groupBy("batch_date").agg(F.expr(f"count(DISTINCT {key}) FILTER (WHERE {condition})").alias("kept_rows"))
        part = kept.select(F.lit(entity).alias("entity"), "batch_date", "kept_rows")
        out = part if out is None else out.unionByName(part)
    return out


def cleaning_row_audit(orders: DataFrame, users: DataFrame, products: DataFrame,
                       order_lines: DataFrame) -> DataFrame:
    """Raw, kept and dropped row counts per entity and landing day.

    A day's kept rows are the distinct keys that survive the entity's row
    filters within that day, which is exactly what cleaning that day alone
    yields; one aggregation per table, no deduplication pass needed.
    """
    specs = [
        ("orders", orders, "order_id", F.col("order_id").isNotNull() & F.col("user_id").isNotNull()),
        ("users", users, "user_id",
         F.col("user_id").isNotNull() & F.lower(strip_spaces(F.col("email"))).isNotNull()),
        ("products", products, "product_id",
         F.col("product_id").isNotNull() & (F.col("price").try_cast("decimal(10,2)") > 0)),
        ("order_lines", order_lines, "item_id", F.col("item_id").isNotNull() & F.col("order_id").isNotNull()),
    ]
    parts = []
    for entity, df, key, keep in specs:
        parts.append(df.groupBy("batch_date").agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.count_distinct(F.when(keep, F.col(key))).alias("kept_rows"))
            .select(F.lit(entity).alias("entity"), "batch_date", "raw_rows", "kept_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("dropped_rows", F.col("raw_rows") - F.col("kept_rows"))
