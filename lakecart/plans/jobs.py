"""The platform's scheduled jobs as ordinary Spark jobs.

* :func:`daily_extract` lands one day's changes of the source as JSON Lines.
* :func:`daily_batch` runs one day end to end: extract, clean, quality gate,
  gold, star schema, marts, model tests and reports, keeping a run record.
* :func:`publish_without_failing_rows` publishes a day whose gate failed, with
  the offending rows set aside.
* :func:`backfill` runs the daily batch over a range of days in order and
  resumes at the first day without a run record.
* :func:`warehouse_staging_load` and :func:`load_table` replace warehouse
  tables (all-text staging tables) as whole new versions.
* :func:`analytics_reports` exports the five reports as files.

State lives in a lake folder.  Every table a run publishes is a new version
(see :mod:`lakecart.sources.lake`); the run record of a day names the
versions that day produced, and readers use the versions named by the latest
completed day.  A day's result equals computing from every landed row with
``batch_date <= day``: each run keeps the newest landed version of every key
(the pick tables) and the next run merges only the days landed since into
them, so a day reads one pick table per entity instead of the whole landed
history.  Surrogate keys are noted in a ledger that all days share, so a key
once given never changes or serves twice, in whatever order days are run.  Only counts and check
results reach the driver.
"""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecart.operators import extract as extract_ops
from lakecart.operators import clean, merge, quality, quarantine, reports, staging
from lakecart.operators.clean import (SILVER_LINE_COLUMNS, SILVER_ORDER_COLUMNS,
                                      SILVER_PRODUCT_COLUMNS, SILVER_USER_COLUMNS)
from lakecart.plans.layers import Layers
from lakecart.plans.tables import Source, all_quality_checks
from lakecart.session import scratch_dir
from lakecart.sources import lake
from lakecart.sources.landing import (LANDED_ORDER_LINES, LANDED_ORDERS, LANDED_PRODUCTS, LANDED_USERS, ORDER_FILE_SCHEMA,
                                      PRODUCT_FILE_SCHEMA, Landing, read_inferred_files, read_typed_files)

log = logging.getLogger(__name__)

EXTRACT_TABLES = ("orders", "order_items", "users", "products")

SILVER_DATASETS = ("silver_orders", "silver_users", "silver_products", "silver_order_lines")
GATED_DATASETS = ("gold_daily_revenue", "gold_product_metrics", "gold_user_order_summary",
                  "dim_users", "dim_products", "fact_orders", "mart_fct_orders",
                  "mart_revenue_daily", "mart_customer_ltv", "mart_product_performance")
# Partition columns of the tables written partitioned.
PARTITIONS = {
    "silver_orders": ["order_year", "order_month", "order_date"],
    "gold_daily_revenue": ["order_date"],
    "gold_product_metrics": ["order_date"],
}
# Distribution of the tables written in buckets.
BUCKETS = {"mart_fct_orders": lake.Buckets(by=("user_id",), sort=("order_date",))}
# Natural and surrogate key of the tables that have one.
KEYED = {"dim_users": ("user_id", "user_key"), "dim_products": ("product_id", "product_key"), "fact_orders": ("order_id", "order_key")}
# The newest landed version per key of each entity, kept by every run so the
# next day merges its new landing rows into it: dataset -> (entity, landed table).
PICK_STATE = {
    "latest_orders": ("orders", LANDED_ORDERS),
    "latest_users": ("users", LANDED_USERS),
    "latest_products": ("products", LANDED_PRODUCTS),
    "latest_order_lines": ("order_lines", LANDED_ORDER_LINES),
}
# What a source without order lines does not have.
LINE_DATASETS = {"latest_order_lines", "silver_order_lines", "gold_product_metrics"}
SELECTED = {"silver_orders": SILVER_ORDER_COLUMNS, "silver_users": SILVER_USER_COLUMNS,
            "silver_products": SILVER_PRODUCT_COLUMNS, "silver_order_lines": SILVER_LINE_COLUMNS}

# A day's run notes the landed files that it sees.  Of pick tables without such a note, files changed up to this long before
# they were written count as not yet seen, which covers long runs and clocks that differ.
LATE_MARGIN = dt.timedelta(hours=12)

RECORD_SCHEMA = "dataset string, written boolean, rows bigint, version string"
DATASET_RESULT = "dataset string, written boolean, rows bigint"


class RunFailed(RuntimeError):
    """A job step failed; the run ended without publishing what followed."""


def _date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


# ---- lake state ---------------------------------------------------------

class Lake:
    """The state folder of the platform: versioned tables and run records."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Records by version: a committed version never changes.
        self._records: dict[str, list[dict]] = {}

    def table_root(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def record_root(self, day) -> str:
        return f"{self.root}/runs/day={_date(day).isoformat()}"

    def completed_days(self) -> list[dt.date]:
        days = []
        for name in lake.list_names(self.spark, f"{self.root}/runs"):
            if name.startswith("day=") and lake.current_version(self.spark, f"{self.root}/runs/{name}"):
                days.append(dt.date.fromisoformat(name[4:]))
        return sorted(days)

    def record(self, day) -> list[dict]:
        """The run record of ``day`` (empty when the day never completed)."""
        version = lake.current_version(self.spark, self.record_root(day))
        if version is None:
            return []
        if version not in self._records:
            self._records[version] = [r.asDict() for r in self.spark.read.parquet(version).collect()]
        return self._records[version]

    def written_before(self, dataset: str, day) -> tuple[dt.date, str] | None:
        """The latest completed day before ``day`` that wrote ``dataset``, and
        the version it wrote."""
        for earlier in reversed([d for d in self.completed_days() if d < _date(day)]):
            for row in self.record(earlier):
                if row["dataset"] == dataset and row["written"]:
                    return earlier, row["version"]
        return None

    def version_before(self, dataset: str, day) -> str | None:
        """The version of ``dataset`` written by the latest completed day before ``day``."""
        found = self.written_before(dataset, day)
        return found[1] if found else None

    def current(self, dataset: str) -> DataFrame | None:
        """What readers see: the version named by the latest completed day."""
        days = self.completed_days()
        if not days:
            return None
        version = self.version_before(dataset, days[-1] + dt.timedelta(days=1))
        return lake.read_version(self.spark, version) if version else None


# ---- extraction ---------------------------------------------------------

EXTRACTS = {
    "orders": lambda source, day: extract_ops.extract_orders(source.orders, source.users, day),
    "order_items": lambda source, day: extract_ops.extract_order_items(source.order_lines, source.orders, day),
    "users": lambda source, day: extract_ops.extract_users(source.users, day),
    "products": lambda source, day: extract_ops.extract_products(source.products, day),
}


def _at_once(spark: SparkSession, work, items) -> list:
    """``work`` of each item, as Spark jobs that run side by side; results in the order of ``items``."""
    with ThreadPoolExecutor(4) as pool:
        # Wrapped for each item: every thread needs local properties of its own.
        running = [pool.submit(inheritable_thread_target(spark)(work), item) for item in items]
        return [job.result() for job in running]


def daily_extract(spark: SparkSession, source: Source, landing_zone: str, day,
                  tables=EXTRACT_TABLES) -> DataFrame:
    """Land ``day``'s extract of each table as JSON Lines; rows per table.

    Tables are extracted independently: a failure reports -1 for that table
    and the others still run.  Rerunning a day replaces that day's folder.
    """
    def land(table: str) -> tuple[str, int]:
        try:
            frame = EXTRACTS[table](source, day)
            return table, lake.write_json_lines_by_day(frame, f"{landing_zone.rstrip('/')}/{table}", day)
        except Exception:
            log.exception("extract of %s for %s failed", table, day)
            return table, -1

    rows = _at_once(spark, land, tables)
    return spark.createDataFrame(rows, "table_name string, rows_extracted bigint")



EXTRACTS_BY_DAY = {
    "orders": lambda source: extract_ops.extract_orders_by_day(source.orders, source.users),
    "order_items": lambda source: extract_ops.extract_order_items_by_day(source.order_lines, source.orders),
    "users": lambda source: extract_ops.extract_users_by_day(source.users),
    "products": lambda source: extract_ops.extract_products_by_day(source.products),
}


def extract_days(spark: SparkSession, source: Source, landing_zone: str, start, end, tables=EXTRACT_TABLES) -> None:
    """Land the extracts of all days from ``start`` to ``end`` as :func:`daily_extract` does day by day, each table in one pass."""
    def land(table: str) -> None:
        rows = EXTRACTS_BY_DAY[table](source).where(F.col("extract_day").between(F.lit(_date(start)), F.lit(_date(end))))
        lake.write_json_lines_of_days(rows, f"{landing_zone.rstrip('/')}/{table}", "extract_day")

    _at_once(spark, land, tables)


def land_all_orders(source: Source, zone: str) -> int:
    """Land the order extract of every day as JSON Lines; rows landed."""
    return lake.write_json_lines_of_days(EXTRACTS_BY_DAY["orders"](source), zone, "extract_day")


def land_all_products(source: Source, zone: str) -> int:
    """Land the product extract of every day as JSON Lines; rows landed."""
    return lake.write_json_lines_of_days(EXTRACTS_BY_DAY["products"](source), zone, "extract_day")


def silver_orders_from_files(spark: SparkSession, zone: str, target: str, days=None, run_ts=None) -> DataFrame:
    """Clean landed order files, of all ``days`` or some, into the silver table at ``target``.

    Only the order dates that the files hold are replaced, so cleaning day after day and all at once give the same table.
    """
    landed = read_typed_files(spark, zone, ORDER_FILE_SCHEMA)
    if days is not None:
        landed = landed.where(F.col("batch_date").isin([_date(day) for day in days]))
    landed, read = lake.counted(landed, "landed_orders")
    with lake.spread_partitions(spark):
        kept = lake.write_partitioned(clean.silver_orders(landed, run_ts), target, PARTITIONS["silver_orders"])
    raw = lake.observed_rows(read)
    log.info("silver orders: %d rows read, %d kept, %d dropped", raw, kept, raw - kept)
    return spark.read.parquet(target).select(*SILVER_ORDER_COLUMNS)


def silver_products_from_files(spark: SparkSession, zone: str, table_root: str, run_ts=None) -> DataFrame:
    """Clean all landed product files into a new snapshot of the silver table."""
    landed = read_inferred_files(spark, zone, PRODUCT_FILE_SCHEMA)
    version, _ = lake.publish_version(clean.silver_products(landed, run_ts), table_root)
    return spark.read.parquet(version)


# ---- the daily batch ----------------------------------------------------

@dataclass
class RunResult:
    day: dt.date
    ok: bool
    gate_passed: bool
    datasets: DataFrame
    checks: DataFrame
    message: str = ""


def _previous_state(state: Lake, day) -> dict[str, DataFrame]:
    """The keyed tables that a run of ``day`` builds on: those of its own earlier
    run, so that a rerun keeps every key, or else of the latest day before."""
    previous = {}
    for name in ("dim_users", "dim_products", "fact_orders"):
        version = state.version_before(name, day + dt.timedelta(days=1))
        if version:
            previous[name] = state.spark.read.parquet(version)
    return previous


def _given_keys(state: Lake) -> dict[str, DataFrame]:
    """Every surrogate key that any run of any day has given, by keyed table."""
    found = {name: lake.read_all_versions(state.spark, state.table_root(f"keys_of_{name}")) for name in KEYED}
    return {name: keys for name, keys in found.items() if keys is not None}


def _note_keys(state: Lake, name: str, version: str, given: DataFrame | None, label: str) -> None:
    """Add the keys that a table gives for the first time to the ledger of its keys."""
    keys = state.spark.read.parquet(version).select(*KEYED[name])
    new = keys if given is None else keys.join(given, KEYED[name][0], "left_anti")
    lake.publish_addition(new, state.table_root(f"keys_of_{name}"), label)


def _left_out(layers: Layers) -> set[str]:
    """Datasets that a run skips because what they are made from has not landed."""
    return set() if layers.landing.has(LANDED_ORDER_LINES) else LINE_DATASETS


def _merge_previous_picks(spark: SparkSession, state: Lake, layers: Layers, day, files: dict[str, set[str]]) -> DataFrame | None:
    """Point the layers' newest-version picks at the picks of the latest
    earlier run merged with the rows landed since that run's day.

    The pick is a maximum per key, so this equals picking over every landed
    row with ``batch_date <= day`` while reading one pick table plus the new
    landing days instead of the whole landed history.  Rows that landed late,
    under a day that was already run, are found by their files: of the landed
    ``files`` by pick table, those that the earlier run did not see.  Without an
    earlier run the layers keep picking over the whole landing.  Returns the
    order versions that may have changed since: those picked then and those
    landed since, of every order landed since.
    """
    found = {name: state.written_before(name, day) for name in PICK_STATE if name not in _left_out(layers)}
    if not all(found.values()):
        return None
    changed = None
    for name, (since, version) in found.items():
        entity, table = PICK_STATE[name]
        landed = layers.landing.table(table)
        newer = landed.where(F.col("batch_date") > F.lit(since))
        seen = lake.noted_sources(spark, version)
        unseen = (F.col("_metadata.file_modification_time") > F.lit(lake.version_time(version) - LATE_MARGIN) if seen is None
                  else lake.file_label().isin(sorted(files[name] - seen)))
        late = landed.where((F.col("batch_date") <= F.lit(since)) & unseen)
        previous = spark.read.schema(landed.schema).parquet(version)
        layers.__dict__[name] = clean.LATEST_PICKS[entity](previous.unionByName(newer).unionByName(late))
        if name == "latest_orders":
            landed_since = newer.unionByName(late)
            changed = landed_since.unionByName(previous.join(landed_since.select("order_id").distinct(), "order_id", "left_semi"))
    return changed


def _publish_silver_orders(state: Lake, layers: Layers, day, changed: DataFrame | None) -> str:
    """Write silver orders; with the versions that may have ``changed`` since the run before, only their order dates."""
    columns, root, orders = PARTITIONS["silver_orders"], state.table_root("silver_orders"), layers.silver_orders.select(*SILVER_ORDER_COLUMNS)
    if changed is None:
        return lake.publish_partitions(orders, root, columns, day.isoformat())
    # No more than one row for each day on which orders were made.
    dates = [tuple(r) for r in clean.type_orders(changed).select(*columns).distinct().collect()]
    touched = F.coalesce(F.col("order_date").isin([d for *_, d in dates if d is not None]), F.lit(any(d is None for *_, d in dates)))
    return lake.publish_partitions(orders.where(touched), root, columns, day.isoformat(), state.version_before("silver_orders", day), dates)


def daily_batch(spark: SparkSession, landing_root: str, lake_root: str, day,
                run_extract: bool = True, export_reports: bool = True, run_ts=None,
                incremental: bool = True, register: bool = True, state: Lake | None = None,
                source: Source | None = None) -> RunResult:
    """Run one day end to end over the landed rows with ``batch_date <= day``.

    With ``incremental`` (the default) the newest landed version of every
    key is merged from the latest earlier run's pick tables and the days
    landed since; ``incremental=False`` picks over the whole landing again.
    Both give the same tables.  Silver is always published.  Gold, the star schema and the marts are
    published only when every quality check passes; otherwise the run ends
    as failed with those datasets unwritten.  The run record (datasets,
    versions, counts) and the check results are written last, which is what
    makes the day complete.  With ``register`` the tables can then be read by
    name, unless a later day is complete: names show the latest day.
    """
    day = _date(day)
    as_of = day + dt.timedelta(days=1)
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    state = state or Lake(spark, lake_root)
    label = day.isoformat()

    layers = Layers(spark, landing_root, upto=day, as_of=as_of, run_ts=run_ts,
                    previous=_previous_state(state, day), given_keys=_given_keys(state))
    left_out = _left_out(layers)

    if run_extract:
        source = source or Source(spark, landing_root)
        tables = [name for name in EXTRACT_TABLES if name != "order_items" or not left_out]
        extracted = daily_extract(spark, source, f"{state.root}/landing", day, tables).collect()
        failed = [r.table_name for r in extracted if r.rows_extracted < 0]
        if failed:
            raise RunFailed(f"extract failed for {failed} on {day}")

    # Listed before anything is read: a file that lands in between is read again by the next day, which a maximum doesn't mind.
    files = {name: lake.landed_files(layers.landing.table(table)) for name, (_, table) in PICK_STATE.items() if name not in left_out}
    changed = _merge_previous_picks(spark, state, layers, day, files) if incremental else None

    def publish(name: str) -> tuple[str, bool, int, str]:
        table = getattr(layers, name)
        table = table.select(*SELECTED.get(name, table.columns))
        if name == "silver_orders":
            version = _publish_silver_orders(state, layers, day, changed)
            n = next(rows for pick, _, rows, _ in record if pick == "latest_orders")
        else:
            version, n = lake.publish_version(table, state.table_root(name), PARTITIONS.get(name), label)
        if name in files:
            lake.note_sources(spark, version, files[name])
        # Later steps read what was published instead of computing it again.
        layers.__dict__[name] = lake.read_version(spark, version).select(*table.columns)
        return name, True, n, version

    with lake.spread_partitions(spark):
        record = [(name, False, None, None) for name in (*PICK_STATE, *SILVER_DATASETS) if name in left_out]
        record += _at_once(spark, publish, [name for name in PICK_STATE if name not in left_out])
        record += _at_once(spark, publish, [name for name in SILVER_DATASETS if name not in left_out])

    checks = all_quality_checks(layers)
    check_rows = checks.collect()
    gate_passed = all(r.passed for r in check_rows)
    message = ""
    ok = gate_passed
    if gate_passed:
        record += _publish_gated(state, layers, label)
        tests = quality.model_test_results(layers.stg_orders, layers.stg_users, layers.stg_products)
        failed_tests = [f"{r.model}.{r.column_name}:{r.test}" for r in tests.collect() if not r.passed]
        if failed_tests:
            ok = False
            message = f"model tests failed: {failed_tests}"
        if export_reports:
            analytics_reports(spark, layers, f"{state.root}/reports/day={label}", as_of)
    else:
        failed_checks = [r.check_name for r in check_rows if not r.passed]
        message = f"quality gate failed: {failed_checks}"
        record.extend((name, False, None, None) for name in GATED_DATASETS)

    check_df = spark.createDataFrame([r.asDict() for r in check_rows], checks.schema)
    lake.publish_version(check_df, f"{state.record_root(day)}/checks", label=label)
    lake.publish_version(spark.createDataFrame(record, RECORD_SCHEMA), state.record_root(day), label=label)
    if register:
        _register(state, day)
    datasets = spark.createDataFrame([(n, w, r) for n, w, r, _ in record if n not in PICK_STATE],
                                     DATASET_RESULT)
    if message:
        log.warning("daily run %s: %s", day, message)
    return RunResult(day, ok, gate_passed, datasets, check_df, message)


def _publish_gated(state: Lake, layers: Layers, label: str) -> list[tuple[str, bool, int, str]]:
    """Write gold, the star schema and the marts; their rows of the run record."""
    record = []
    for name in GATED_DATASETS:
        if name in _left_out(layers):
            log.warning("%s is skipped: no order lines have landed", name)
            record.append((name, False, None, None))
            continue
        table, root = getattr(layers, name), state.table_root(name)
        with lake.spread_partitions(state.spark):
            if name in BUCKETS:
                version, n = lake.publish_buckets(table, root, BUCKETS[name], label)
            else:
                version, n = lake.publish_version(table, root, PARTITIONS.get(name), label)
        record.append((name, True, n, version))
        if name in KEYED:
            _note_keys(state, name, version, layers.given_keys.get(name), label)
        if name not in PARTITIONS:
            # Later tables read what was published; for a folder of many days, listing it would take longer.
            layers.__dict__[name] = state.spark.read.parquet(version).select(*getattr(layers, name).columns)
    return record


def publish_without_failing_rows(spark: SparkSession, landing_root: str, lake_root: str, day, run_ts=None,
                                 state: Lake | None = None) -> RunResult:
    """Get a day published whose quality gate failed.

    The orders and users that break a check are written to the lake's ``quarantine`` table with their reasons, and the rest of
    silver to ``cleared_orders`` and ``cleared_users``. The checks run again on the rest; only when all pass are gold, the
    star schema and the marts built from it. The silver tables stay as they were. A day
    that was never run is run first. A day whose gated datasets are already written is left as it is.
    """
    day = _date(day)
    label, as_of = day.isoformat(), day + dt.timedelta(days=1)
    state = state or Lake(spark, lake_root)
    if not state.record(day):
        daily_batch(spark, landing_root, lake_root, day, run_extract=False, export_reports=False, run_ts=run_ts, state=state)
    record = {row["dataset"]: row for row in state.record(day)}
    checks = lake.read_current(spark, f"{state.record_root(day)}/checks")
    layers = Layers(spark, landing_root, upto=day, as_of=as_of, run_ts=run_ts, given_keys=_given_keys(state))
    left_out = _left_out(layers)
    if not all(record[name]["written"] for name in GATED_DATASETS if name not in left_out):
        for name in [name for name in SILVER_DATASETS if name not in left_out]:
            layers.__dict__[name] = lake.read_version(spark, record[name]["version"]).select(*SELECTED[name])
        found = quarantine.quality_quarantine(layers.silver_orders, layers.silver_users, as_of)
        version, n = lake.publish_version(found, state.table_root("quarantine"), label=label)
        record["quarantine"] = {"dataset": "quarantine", "written": True, "rows": n, "version": version}
        found = spark.read.parquet(version)
        for name, silver, entity, key in (("cleared_orders", "silver_orders", "orders", "order_id"),
                                          ("cleared_users", "silver_users", "users", "user_id")):
            rest = quarantine.without(getattr(layers, silver), entity, key, found)
            version, n = lake.publish_version(rest, state.table_root(name), label=label)
            record[name] = {"dataset": name, "written": True, "rows": n, "version": version}
            layers.__dict__[silver] = spark.read.parquet(version)
        results = all_quality_checks(layers)
        checks = spark.createDataFrame([r.asDict() for r in results.collect()], results.schema)
        if checks.where("NOT passed").isEmpty():
            for name, written, n, version in _publish_gated(state, layers, label):
                record[name] = {"dataset": name, "written": written, "rows": n, "version": version}
        lake.publish_version(checks, f"{state.record_root(day)}/checks", label=label)
        lake.publish_version(spark.createDataFrame(list(record.values()), RECORD_SCHEMA), state.record_root(day), label=label)
        _register(state, day)
    passed = all(record[name]["written"] for name in GATED_DATASETS if name not in left_out)
    datasets = spark.createDataFrame([(name, record[name]["written"], record[name]["rows"]) for name in GATED_DATASETS], DATASET_RESULT)
    return RunResult(day, passed, passed, datasets, checks)


def _register(state: Lake, day) -> None:
    """Expose what ``day`` wrote by table name in the session catalog, if it is the latest completed day."""
    if state.completed_days()[-1:] != [day]:
        return
    for row in state.record(day):
        name = row["dataset"]
        if row["written"] and name not in PICK_STATE:
            lake.register_table(state.spark, name, row["version"], partitioned=name in PARTITIONS)


def backfill(spark: SparkSession, landing_root: str, lake_root: str, start, end,
             run_extract: bool = True) -> DataFrame:
    """Run the daily batch for each day from ``start`` to ``end`` in order.

    Days that already have a run record are not run again, so a stopped
    backfill resumes at the first day not completed.  A day whose gate fails
    is recorded as such and the backfill goes on with the next day.  The extracts
    of all days still to run land first, and the tables are registered by name
    once, after the last day.
    """
    start, end = _date(start), _date(end)
    state = Lake(spark, lake_root)
    done = set(state.completed_days())
    days = [start + dt.timedelta(days=n) for n in range((end - start).days + 1)]
    left = [day for day in days if day not in done]
    if run_extract and left:
        source = Source(spark, landing_root).written(scratch_dir(spark, "source"))
        extract_days(spark, source, f"{state.root}/landing", left[0], left[-1])
    for day in left:
        daily_batch(spark, landing_root, lake_root, day, run_extract=False, export_reports=False, register=False, state=state)
    _register(state, end)
    rows = []
    day = start
    while day <= end:
        counts = {r["dataset"]: r["rows"] for r in state.record(day)}
        checks = lake.read_current(spark, f"{state.record_root(day)}/checks")
        gate = bool(checks.agg(F.bool_and("passed")).first()[0]) if checks is not None else None
        rows.append((day, counts.get("silver_orders"), counts.get("silver_users"), gate))
        day += dt.timedelta(days=1)
    return spark.createDataFrame(rows, "day date, silver_orders_rows bigint, silver_users_rows bigint, "
                                       "gate_passed boolean")


# ---- warehouse loads ----------------------------------------------------

STAGING_TABLES = ("stg_orders", "stg_users", "stg_products", "stg_daily_revenue",
                  "stg_product_metrics", "stg_user_order_summary")


def staging_sources(layers: Layers) -> dict[str, DataFrame]:
    """What each warehouse staging table is loaded from (whole tables)."""
    return {
        "stg_orders": layers.stg_orders,
        "stg_users": layers.stg_users,
        "stg_products": layers.stg_products,
        "stg_daily_revenue": layers.gold_daily_revenue,
        "stg_product_metrics": layers.gold_product_metrics,
        "stg_user_order_summary": layers.gold_user_order_summary,
    }


def load_table(spark: SparkSession, rows: DataFrame, target_root: str) -> int:
    """Replace the warehouse table at ``target_root`` with ``rows``.

    The new content is a new version committed in one step (truncate and
    insert as one unit).  An empty batch leaves the table as it was.
    """
    return lake.publish_version(rows, target_root, allow_empty=False)[1]


def upsert_table(spark: SparkSession, rows: DataFrame, target_root: str, keys) -> tuple[int, int]:
    """Merge ``rows`` into the warehouse table at ``target_root`` by key; rows deleted and inserted.

    Table rows whose key is among the new ones go, and all new rows are added. Both become visible at once, as one new version.
    """
    current = lake.read_current(spark, target_root)
    # A table's own rows are counted from its files' footers.
    before, inserted = current.count(), rows.count()
    _, after = lake.publish_version(merge.upsert_by_key(current, rows, keys), target_root)
    deleted = before + inserted - after
    log.info("merged into %s: %d rows deleted, %d inserted", target_root, deleted, inserted)
    return deleted, inserted


def schema_mismatches(source: DataFrame, target: DataFrame | None) -> list[str]:
    """Columns whose presence or type differs between a load and its target."""
    if target is None:
        return []
    src = {f.name: f.dataType.simpleString() for f in source.schema.fields}
    dst = {f.name: f.dataType.simpleString() for f in target.schema.fields}
    problems = [f"missing in target: {c}" for c in src if c not in dst]
    problems += [f"missing in source: {c}" for c in dst if c not in src]
    problems += [f"type of {c}: {src[c]} vs {dst[c]}" for c in src if c in dst and src[c] != dst[c]]
    return problems


def warehouse_staging_load(spark: SparkSession, layers: Layers, warehouse_root: str) -> DataFrame:
    """Load the six staging tables as text and reconcile each load.

    Per table: the schema is compared with the current target before the
    load, and the rows loaded are compared with the source count after it.
    """
    rows = []
    for name, source in staging_sources(layers).items():
        text = staging.to_staging_text(source)
        target_root = f"{warehouse_root.rstrip('/')}/{name}"
        current = lake.read_current(spark, target_root)
        problems = schema_mismatches(text, current)
        if problems:
            raise RunFailed(f"schema of {name} does not match its target: {problems}")
        loaded = load_table(spark, text, target_root)
        after = lake.read_current(spark, target_root)
        landed = after.count() if after is not None else 0
        if loaded and landed != loaded:
            raise RunFailed(f"{name}: loaded {loaded} rows but the target holds {landed}")
        log.info("loaded %s: %d rows, target holds %d", name, loaded, landed)
        rows.append((name, loaded))
    return spark.createDataFrame(rows, "table_name string, rows_loaded bigint")


def load_reconcile(spark: SparkSession, layers: Layers, warehouse_root: str) -> DataFrame:
    """Per staging table: schema check before the load, row counts after it."""
    out = []
    for name, source in staging_sources(layers).items():
        text = staging.to_staging_text(source)
        target_root = f"{warehouse_root.rstrip('/')}/{name}"
        before = lake.read_current(spark, target_root)
        problems = schema_mismatches(text, before)
        # The load's own row counter is the source count: no second pass.
        loaded = 0 if problems else load_table(spark, text, target_root)
        after = lake.read_current(spark, target_root)
        target_rows = after.count() if after is not None else 0
        reconciled = (not problems) and (loaded == 0 or target_rows == loaded)
        out.append((name, not problems, "; ".join(problems) or None, int(loaded), int(target_rows),
                    reconciled))
    return spark.createDataFrame(out, "table_name string, schema_matched boolean, schema_problems string, "
                                      "rows_loaded bigint, target_rows bigint, reconciled boolean")


# ---- reports ------------------------------------------------------------

REPORTS = ("revenue_30d", "daily_trend", "top_countries", "customer_segments", "wow_growth")


def report_frames(layers: Layers, as_of) -> dict[str, DataFrame]:
    """The five reports, all read from the star views."""
    return {
        "revenue_30d": reports.report_revenue_30d(layers.view_revenue_daily, as_of),
        "daily_trend": reports.report_daily_trend(layers.view_revenue_daily, as_of),
        "top_countries": reports.report_top_countries(layers.view_revenue_daily, as_of),
        "customer_segments": reports.report_customer_segments(layers.view_customer_ltv),
        "wow_growth": reports.report_wow_growth(layers.view_revenue_weekly),
    }


def analytics_reports(spark: SparkSession, layers: Layers, out_root: str, as_of,
                      fmt: str = "csv") -> DataFrame:
    """Export each report as a file; rows written per report, -1 on failure.

    A failing report is logged and reported; the others still run.
    """
    rows = []
    for name, df in report_frames(layers, as_of).items():
        try:
            n = lake.export_report(df, f"{out_root.rstrip('/')}/{name}", fmt)
        except Exception:
            log.exception("report %s failed", name)
            n = -1
        rows.append((name, n))
    return spark.createDataFrame(rows, "report string, rows_written bigint")


# ---- the jobs as queries over a landing root ----------------------------
# Each runs its job against a fresh lake folder below the session's shared
# checkpoint location and returns the job's report.

DEFAULT_RUN_DAY = dt.date(2025, 12, 31)
DEFAULT_EXTRACT_DAY = dt.date(2025, 6, 30)
DEFAULT_AS_OF = dt.date(2026, 1, 1)


def daily_extract_run(spark: SparkSession, root: str, day=DEFAULT_EXTRACT_DAY,
                      tables=EXTRACT_TABLES) -> DataFrame:
    """Land one day's extract of each table; rows per table (-1 on failure)."""
    out = scratch_dir(spark, "extract")
    return daily_extract(spark, Source(spark, root), f"{out}/landing", day, tables)


def silver_orders_from_landing(spark: SparkSession, root: str) -> DataFrame:
    """Silver orders made from the landed JSON files of every day alone."""
    out = scratch_dir(spark, "orders")
    land_all_orders(Source(spark, root), f"{out}/landing")
    return silver_orders_from_files(spark, f"{out}/landing", f"{out}/silver")


def silver_products_from_landing(spark: SparkSession, root: str) -> DataFrame:
    """Silver products made from the landed JSON files of every day alone, with inferred types."""
    out = scratch_dir(spark, "products")
    land_all_products(Source(spark, root), f"{out}/landing")
    return silver_products_from_files(spark, f"{out}/landing", f"{out}/silver")


def daily_batch_run(spark: SparkSession, root: str, day=DEFAULT_RUN_DAY) -> DataFrame:
    """One day end to end; rows per dataset, gated datasets unwritten when the
    quality gate fails."""
    return daily_batch(spark, root, scratch_dir(spark, "daily"), day).datasets


def quarantine_publish_run(spark: SparkSession, root: str, day=DEFAULT_RUN_DAY) -> DataFrame:
    """One day published without the rows that fail its quality gate; rows per gated dataset."""
    return publish_without_failing_rows(spark, root, scratch_dir(spark, "quarantine"), day).datasets


def days_backfill(spark: SparkSession, root: str, start=dt.date(2025, 12, 1),
                  end=dt.date(2025, 12, 31)) -> DataFrame:
    """The daily batch over a range of days, in order, on one lake."""
    return backfill(spark, root, scratch_dir(spark, "backfill"), start, end)


def warehouse_staging_run(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Load the six warehouse staging tables from silver and gold."""
    layers = Layers(spark, root, as_of=as_of)
    return warehouse_staging_load(spark, layers, f"{scratch_dir(spark, 'warehouse')}/staging")


def warehouse_table_run(spark: SparkSession, root: str, day=DEFAULT_EXTRACT_DAY) -> DataFrame:
    """Replace a staging table holding every order with the orders of ``day``.

    The result is the table as readers see it after the load: the day's rows,
    or the unchanged table when the day has none.
    """
    text = staging.staging_text_rows(Layers(spark, root).silver_orders)
    target = f"{scratch_dir(spark, 'warehouse')}/stg_orders"
    lake.publish_version(text, target)
    current = lake.read_current(spark, target)
    load_table(spark, current.where(F.col("order_date") == _date(day).isoformat()), target)
    return lake.read_current(spark, target)


def users_upsert_run(spark: SparkSession, root: str, day=DEFAULT_EXTRACT_DAY) -> DataFrame:
    """Merge the users landed on ``day`` into a table of all users landed before; the table as readers then see it."""
    users, target = Landing(spark, root).users(), f"{scratch_dir(spark, 'warehouse')}/users"
    lake.publish_version(users.where(F.col("batch_date") < F.lit(_date(day))), target)
    upsert_table(spark, users.where(F.col("batch_date") == F.lit(_date(day))), target, ["user_id"])
    return lake.read_current(spark, target)


def load_reconcile_run(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Schema check before and row-count check after each staging load."""
    layers = Layers(spark, root, as_of=as_of)
    return load_reconcile(spark, layers, f"{scratch_dir(spark, 'warehouse')}/staging")


def analytics_reports_run(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                          fmt: str = "csv") -> DataFrame:
    """Export the five reports; rows written per report."""
    layers = Layers(spark, root, as_of=as_of)
    return analytics_reports(spark, layers, f"{scratch_dir(spark, 'reports')}", as_of, fmt)
