"""Rows that keep a table from passing its quality checks, and the table without them.

A failed gate says how many rows break a check. To publish the rest of a day, the rows themselves are needed: each
with the check that it breaks and the value that breaks it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecart.operators.quality import Check, orders_checks, users_checks

QUARANTINE_COLUMNS = ["entity", "record_id", "check_name", "failed_value"]


def failing_rows(df: DataFrame, entity: str, key: str, checks: list[Check]) -> DataFrame:
    """One row for each record and check that it breaks, with the offending value as text.

    ``df`` has one row per ``key``. Checks of single rows share one scan. Where a value must be unique, all records that share it are
    listed, since none of them is the right one. Checks of a whole table (not empty, share of NULLs) and the
    uniqueness of ``key`` itself have no single offenders and are passed over.
    """
    own = [x for x in checks if x.column in df.columns]
    single = [F.when(x.fails(), F.struct(F.lit(x.name).alias("check_name"), F.col(x.column).cast("string").alias("failed_value")))
              for x in own if x.fails() is not None]
    parts = []
    if single:
        broken = df.select(F.col(key).alias("record_id"), F.explode(F.array_compact(F.array(*single))).alias("broken"))
        parts.append(broken.select("record_id", "broken.*"))
    for check in own:
        if check.kind == "unique" and check.column != key:
            # Counted before the join, so a value that many records share is combined in each task first.
            shared = df.groupBy(F.col(check.column).alias("shared")).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
            parts.append(df.join(shared, F.col(check.column).eqNullSafe(F.col("shared")), "left_semi").select(
                F.col(key).alias("record_id"), F.lit(check.name).alias("check_name"), F.col(check.column).cast("string").alias("failed_value")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(F.lit(entity).alias("entity"), "record_id", "check_name", "failed_value")


def quality_quarantine(silver_orders: DataFrame, silver_users: DataFrame, as_of) -> DataFrame:
    """The orders and users that make the quality gate fail."""
    return (failing_rows(silver_orders, "orders", "order_id", orders_checks(as_of))
            .unionByName(failing_rows(silver_users, "users", "user_id", users_checks())))


def without(df: DataFrame, entity: str, key: str, quarantine: DataFrame) -> DataFrame:
    """``df`` without the records of ``entity`` that are in quarantine."""
    set_aside = quarantine.where(F.col("entity") == entity).select(F.col("record_id").alias("set_aside")).distinct()
    return df.join(set_aside, F.col(key) == F.col("set_aside"), "left_anti")
