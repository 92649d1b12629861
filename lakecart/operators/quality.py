"""Data-quality checks and the publishing gate.

A table's checks compile into one aggregate over the table (a single scan),
whose one row is unpivoted into ``(entity, check_order, check_name, passed,
observed)``.  Only these small result rows reach the driver.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_AS_OF = dt.date(2026, 1, 1)
ACCEPTED_STATUSES = ("completed", "shipped", "processing", "cancelled", "refunded", "unknown")
NULL_RATE_LIMIT_PCT = 5.0

RESULT_COLUMNS = ["entity", "check_order", "check_name", "passed", "observed"]


@dataclass(frozen=True)
class Check:
    """One named check: an observed value and the rule it must satisfy.

    ``kind`` is one of ``not_empty`` (row count > 0), ``unique`` (surplus rows
    over distinct values, NULL counting as a value), ``not_null``,
    ``positive`` (values <= 0; NULL passes), ``accepted_values`` (values
    outside ``values``; NULL fails), ``null_rate`` (percent NULL strictly
    below ``limit``) and ``not_future`` (dates after ``as_of``; NULL passes).
    """

    name: str
    kind: str
    column: str | None = None
    values: tuple = field(default_factory=tuple)
    limit: float = NULL_RATE_LIMIT_PCT
    as_of: dt.date | None = None
    pass_when_missing: bool = False

    def observed(self) -> Column:
        c = F.col(self.column) if self.column else None
        rows = F.count(F.lit(1))
        if self.kind == "not_empty":
            return rows.cast("double")
        if self.kind == "unique":
            return (rows - F.count_distinct(F.struct(c))).cast("double")
        if self.kind == "null_rate":
            return F.count_if(c.isNull()).cast("double") / F.greatest(rows, F.lit(1)).cast("double") * 100.0
        fails = self.fails()
        if fails is None:
            raise ValueError(f"unknown check kind {self.kind!r}")
        return F.count_if(fails).cast("double")

    def fails(self) -> Column | None:
        """Whether a single row breaks the check; None when only the whole table can."""
        c = F.col(self.column) if self.column else None
        if self.kind == "not_null":
            return c.isNull()
        if self.kind == "positive":
            return c.try_cast("double") <= 0
        if self.kind == "accepted_values":
            return ~F.coalesce(c.isin(*self.values), F.lit(False))
        if self.kind == "not_future":
            return F.to_date(c) > F.lit(self.as_of).cast("date")
        return None

    def passed(self, observed: Column) -> Column:
        if self.kind == "not_empty":
            return observed > 0
        if self.kind == "null_rate":
            return observed < self.limit
        return observed == 0


def orders_checks(as_of=DEFAULT_AS_OF) -> list[Check]:
    """The seven checks on silver orders, in report order."""
    return [
        Check("orders_not_empty", "not_empty"),
        Check("order_id_unique", "unique", "order_id", pass_when_missing=True),
        Check("order_id_not_null", "not_null", "order_id", pass_when_missing=True),
        Check("net_amount_positive", "positive", "net_amount"),
        Check("status_valid_values", "accepted_values", "status", values=ACCEPTED_STATUSES),
        Check("user_id_null_rate_under_5pct", "null_rate", "user_id"),
        Check("order_date_not_future", "not_future", "order_date", as_of=dt.date.fromisoformat(str(as_of))),
    ]


def users_checks() -> list[Check]:
    """The four checks on silver users, in report order."""
    return [
        Check("users_not_empty", "not_empty"),
        Check("user_id_unique", "unique", "user_id"),
        Check("email_not_null", "not_null", "email"),
        Check("email_unique", "unique", "email"),
    ]


def run_checks(df: DataFrame, entity: str, checks: list[Check]) -> DataFrame:
    """Evaluate ``checks`` on ``df`` in one aggregate and unpivot the results.

    A check whose column is missing is skipped, unless it is marked to pass
    when missing (then it reports observed 0 and passes).
    """
    present = set(df.columns)
    aggs, rows = [], []
    for order, check in enumerate(checks, start=1):
        if check.column and check.column not in present:
            if check.pass_when_missing:
                rows.append(F.struct(F.lit(entity).alias("entity"), F.lit(order).alias("check_order"),
                                     F.lit(check.name).alias("check_name"), F.lit(True).alias("passed"),
                                     F.lit(0.0).alias("observed")))
            continue
        alias = f"_c{order}"
        aggs.append(check.observed().alias(alias))
        obs = F.col(alias)
        rows.append(F.struct(F.lit(entity).alias("entity"), F.lit(order).alias("check_order"),
                             F.lit(check.name).alias("check_name"),
                             F.coalesce(check.passed(obs), F.lit(False)).alias("passed"),
                             obs.alias("observed")))
    one_row = df.agg(*aggs) if aggs else df.sparkSession.range(1).drop("id")
    return one_row.select(F.inline(F.array(*rows))).select(*RESULT_COLUMNS)


def orders_quality_checks(silver_orders: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    return run_checks(silver_orders, "orders", orders_checks(as_of))


def users_quality_checks(silver_users: DataFrame) -> DataFrame:
    return run_checks(silver_users, "users", users_checks())


def quality_gate(check_results: DataFrame) -> DataFrame:
    """One row: may the run publish?  True only when every check passed."""
    return check_results.agg(
        F.coalesce(F.bool_and("passed"), F.lit(False)).alias("passed"),
        F.count(F.lit(1)).cast("int").alias("checks_run"),
        F.count_if(~F.col("passed")).cast("int").alias("checks_failed"),
    ).withColumn("passed", F.col("checks_failed") == 0)


def signup_not_future_check(silver_users: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """No cleaned user may have signed up after the run date."""
    observed = F.count_if(F.col("signup_date") > F.lit(as_of).cast("date"))
    return silver_users.agg(observed.alias("observed")).select(
        F.lit("users").alias("entity"), F.lit("signup_date_not_future").alias("check_name"),
        (F.col("observed") == 0).alias("passed"), F.col("observed").cast("bigint").alias("observed"))


def orphan_count(child: DataFrame, key: str, parent: DataFrame, parent_key: str | None = None) -> DataFrame:
    """Child rows whose non-NULL ``key`` matches no parent key (one row)."""
    parent_keys = parent.select(F.col(parent_key or key).alias(key)).where(F.col(key).isNotNull())
    orphans = child.select(key).where(F.col(key).isNotNull()).join(parent_keys, key, "left_anti")
    return orphans.agg(F.count(F.lit(1)).alias("orphans"))


def order_total_mismatches(silver_orders: DataFrame, silver_lines: DataFrame) -> DataFrame:
    """Orders whose total isn't the sum of their lines, with the difference.

    An order without a total is always listed, one without lines unless its total is 0. Lines are summed before the join.
    """
    lines = silver_lines.groupBy("order_id").agg(
        F.sum("total_price").alias("_sum"), F.count(F.lit(1)).alias("lines"), F.count_if(F.col("total_price").isNull()).alias("unpriced_lines"))
    none = F.lit(0).cast("bigint")
    total = F.coalesce("_sum", F.lit(0)).cast("decimal(38,2)")
    return (silver_orders.select("order_id", "status", "order_date", "total_amount").join(lines, "order_id", "left")
            .where(F.col("total_amount").isNull() | (F.col("total_amount") != total))
            .select("order_id", "status", "order_date", "total_amount", total.alias("lines_total"),
                    (F.col("total_amount") - total).cast("decimal(38,2)").alias("difference"),
                    F.coalesce("lines", none).alias("lines"), F.coalesce("unpriced_lines", none).alias("unpriced_lines")))


def reference_integrity_checks(orders: DataFrame, users: DataFrame, order_lines: DataFrame,
                               products: DataFrame) -> DataFrame:
    """Orphaned foreign keys: orders to users, order lines to orders and products."""
    specs = [("orders", "user_id", "users", orders, users),
             ("order_lines", "order_id", "orders", order_lines, orders),
             ("order_lines", "product_id", "products", order_lines, products)]
    out = None
    for child_name, key, parent_name, child, parent in specs:
        part = orphan_count(child, key, parent).select(
            F.lit(child_name).alias("child"), F.lit(key).alias("column_name"),
            F.lit(parent_name).alias("parent"), F.col("orphans").cast("bigint").alias("orphans"))
        out = part if out is None else out.unionByName(part)
    return out.withColumn("passed", F.col("orphans") == 0)


def _unique_failures(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-NULL values that occur more than once."""
    dupes = df.where(F.col(column).isNotNull()).groupBy(column).count().where(F.col("count") > 1)
    return dupes.agg(F.count(F.lit(1)).alias("failures"))


def model_test_results(stg_orders: DataFrame, stg_users: DataFrame, stg_products: DataFrame) -> DataFrame:
    """The staging models' declared tests: unique, not-null, accepted values.

    Not-null and accepted-values tests of one model share one aggregate; each
    uniqueness test is a grouped count of its column.
    """
    models = {"stg_orders": stg_orders, "stg_users": stg_users, "stg_products": stg_products}
    unique = [("stg_orders", "order_id"), ("stg_users", "user_id"), ("stg_users", "email"),
              ("stg_products", "product_id"), ("stg_products", "sku")]
    not_null = [("stg_orders", "order_id"), ("stg_orders", "user_id"), ("stg_orders", "net_amount"),
                ("stg_users", "user_id"), ("stg_users", "email"), ("stg_products", "product_id"),
                ("stg_products", "sku")]
    accepted = [("stg_orders", "status", ACCEPTED_STATUSES)]

    def tag(df, model, column, test):
        return df.select(F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                         F.lit(test).alias("test"), F.col("failures").cast("bigint").alias("failures"))

    parts = [tag(_unique_failures(models[m], c), m, c, "unique") for m, c in unique]
    for model, df in models.items():
        cols = [c for m, c in not_null if m == model]
        acc = [(c, vals) for m, c, vals in accepted if m == model]
        aggs = [F.count_if(F.col(c).isNull()).alias(f"nn_{c}") for c in cols]
        aggs += [F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(*vals)).alias(f"av_{c}") for c, vals in acc]
        one = df.agg(*aggs)
        rows = [F.struct(F.lit(model).alias("model"), F.lit(c).alias("column_name"),
                         F.lit("not_null").alias("test"), F.col(f"nn_{c}").alias("failures")) for c in cols]
        rows += [F.struct(F.lit(model).alias("model"), F.lit(c).alias("column_name"),
                          F.lit("accepted_values").alias("test"), F.col(f"av_{c}").alias("failures"))
                 for c, _ in acc]
        parts.append(one.select(F.inline(F.array(*rows))).withColumn("failures", F.col("failures").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)
