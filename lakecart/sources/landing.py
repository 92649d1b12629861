"""The landed (bronze) inputs: daily extracts of the source tables and the raw
clickstream topic, each a Parquet table below a landing root.

Money columns are decimals, keys are UUID text and the extract timestamps are
kept as the text the extractor wrote; cleaning types them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecart.session import prepare
from lakecart.sources.lake import path_exists

LANDED_USERS = "shop_users"
LANDED_PRODUCTS = "shop_products"
LANDED_ORDERS = "shop_orders"
LANDED_ORDER_LINES = "order_lines"
EVENT_MESSAGES = "event_messages"
CONSUMER_COMMITS = "consumer_commits"

# Declared schemas of the landed tables (what the extractor writes).
LANDED_SCHEMAS = {
    LANDED_USERS: ("user_id string, email string, full_name string, country string, city string, "
                   "signup_date string, is_active boolean, created_at string, updated_at string, "
                   "batch_date date"),
    LANDED_PRODUCTS: ("product_id string, sku string, name string, category string, subcategory string, "
                      "price decimal(10,2), cost decimal(10,2), stock_qty int, is_active boolean, "
                      "created_at string, updated_at string, batch_date date"),
    LANDED_ORDERS: ("order_id string, user_id string, status string, total_amount decimal(12,2), "
                    "discount_amount decimal(10,2), shipping_cost decimal(8,2), payment_method string, "
                    "shipping_country string, user_country string, user_city string, created_at string, "
                    "updated_at string, batch_date date"),
    LANDED_ORDER_LINES: ("item_id string, order_id string, product_id string, quantity int, "
                         "unit_price decimal(10,2), total_price decimal(12,2), created_at string, "
                         "order_date string, batch_date date"),
    EVENT_MESSAGES: ("topic string, partition int, offset bigint, msg_time timestamp, msg_key string, "
                     "msg_value string"),
    CONSUMER_COMMITS: ("group_id string, topic string, partition int, committed_offset bigint, "
                       "commit_time timestamp"),
}


# The fields of a landed order file; a file's other fields are not read.
ORDER_FILE_SCHEMA = LANDED_SCHEMAS[LANDED_ORDERS].removesuffix(", batch_date date")
PRODUCT_FILE_SCHEMA = LANDED_SCHEMAS[LANDED_PRODUCTS].removesuffix(", batch_date date")


def _landing_day() -> Column:
    return F.make_date("year", "month", "day").alias("batch_date")


def read_typed_files(spark: SparkSession, zone: str, schema: str) -> DataFrame:
    """Landed JSON Lines by a declared schema, with the day of their folder as ``batch_date``.

    Numbers are read as decimals straight from their text, so money stays exact. A field that a file lacks is NULL.
    """
    files = spark.read.schema(f"{schema}, year int, month int, day int").json(zone)
    return files.select(*[x for x in files.columns if x not in ("year", "month", "day")], _landing_day())


def read_inferred_files(spark: SparkSession, zone: str, schema: str) -> DataFrame:
    """Landed JSON Lines whose types are inferred from all files, brought to the columns and types of ``schema``.

    Fractions are inferred as decimals, never as floating-point numbers. A column that only some files have is kept, one that none has is
    NULL, and so is a value that doesn't fit its type. Without any file there are no rows.
    """
    wanted = spark.createDataFrame([], schema).schema
    try:
        files = spark.read.option("prefersDecimal", True).json(zone)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return read_typed_files(spark, zone, schema)
    return files.select(*[(F.col(f.name).try_cast(f.dataType) if f.name in files.columns else F.lit(None).cast(f.dataType)).alias(f.name)
                          for f in wanted], _landing_day())


class Landing:
    """Access to the landed tables below one root folder.

    ``upto`` restricts the batch tables to extracts landed on or before a day,
    which is what a daily run for that day may see (pushed down to the scan).
    """

    def __init__(self, spark: SparkSession, root: str, upto: dt.date | str | None = None):
        self.spark = prepare(spark)
        self.root = root.rstrip("/")
        self.upto = dt.date.fromisoformat(str(upto)) if upto is not None else None

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        df = self.spark.read.parquet(self.path(name))
        if self.upto is not None and "batch_date" in df.columns:
            df = df.where(F.col("batch_date") <= F.lit(self.upto))
        return df

    def users(self) -> DataFrame:
        return self.table(LANDED_USERS)

    def products(self) -> DataFrame:
        return self.table(LANDED_PRODUCTS)

    def orders(self) -> DataFrame:
        return self.table(LANDED_ORDERS)

    def has(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def order_lines(self) -> DataFrame:
        """The landed order lines; no rows where the source has no such table."""
        return self.table(LANDED_ORDER_LINES) if self.has(LANDED_ORDER_LINES) else self.spark.createDataFrame([], LANDED_SCHEMAS[LANDED_ORDER_LINES])

    def event_messages(self) -> DataFrame:
        return self.table(EVENT_MESSAGES)

    def consumer_commits(self) -> DataFrame:
        return self.table(CONSUMER_COMMITS)
