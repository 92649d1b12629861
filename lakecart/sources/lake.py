"""Writing and reading the lake's tables.

Every published table is a folder of Parquet files.  Tables that a run
replaces as a whole (dimensions, facts, marts, warehouse tables) are written
as *versions*: each write goes to a new folder and becomes visible only when
its commit marker is created, so readers switch from the old content to the
new one at once and never see a half-written table.  Old versions are left
in place for readers that still hold them.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_DIR = "_commits"
FILES = "files"
MANIFEST = "partitions.json"
# Beside a version with buckets: a file of this suffix, since Parquet folders hold nothing else.
LAYOUT = ".buckets.json"
# Beside a version that notes the landed files it was made from.
SOURCES = ".sources.json"
# The folder name of a partition without a value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@lru_cache(maxsize=4)
def _hadoop(context: SparkContext) -> tuple:
    """The class of paths and the configuration: looking them up anew takes longer than a file operation."""
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()


def _fs(spark: SparkSession, path: str):
    path_class, configuration = _hadoop(spark.sparkContext)
    hpath = path_class(path)
    return hpath.getFileSystem(configuration), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly below ``folder`` (empty when absent)."""
    fs, hpath = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file; the creation is atomic on every Hadoop file system."""
    fs, hpath = _fs(spark, path)
    fs.create(hpath, True).close()


def counted(df: DataFrame, name: str = "rows") -> tuple[DataFrame, Observation]:
    """Attach a row counter that is filled in by the action that writes ``df``,
    so the count costs no second pass over the data."""
    obs = Observation(f"{name}_{uuid.uuid4().hex[:8]}")
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def observed_rows(obs: Observation) -> int:
    return int(obs.get.get("rows", 0) or 0)


def clustered(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Cluster rows by their output partition before a partitioned write.

    A rebalance by the partition columns sends each value's rows to the same
    tasks, so a value gets few files instead of one per input task.  Adaptive
    execution then sizes the write tasks from the shuffled bytes: small
    values are packed together, and a value holding a large share of the
    rows (one hot day) is split over several tasks instead of one.
    """
    return df.hint("rebalance", *partition_cols)


@contextmanager
def spread_partitions(spark: SparkSession) -> Iterator[None]:
    """Let partitioned writes inside the block use all cores however few bytes they write.

    A write by day costs a file for each day, whatever its size, but adaptive execution packs tasks by
    bytes alone: a small table of many days would be written by one task, file after file.
    """
    name = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "1k")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str]) -> int:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the
    partitions present in ``df``; returns the rows written."""
    out, obs = counted(clustered(df, partition_cols))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))
    return observed_rows(obs)


def write_snapshot(df: DataFrame, path: str) -> int:
    """Replace an unpartitioned table at a path not being read by ``df``."""
    out, obs = counted(df)
    out.write.mode("overwrite").parquet(path)
    return observed_rows(obs)


def new_version_name(label: str = "") -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    tag = f"-{label}" if label else ""
    # The time stamp comes first so that name order is commit order.
    return f"v-{stamp}{tag}-{uuid.uuid4().hex[:8]}"


def version_time(version: str) -> dt.datetime:
    """When writing of a version began, from its folder's name."""
    stamp = version.rsplit("/", 1)[-1].split("-")[1]
    return dt.datetime.strptime(stamp, "%Y%m%dT%H%M%S%f").replace(tzinfo=dt.timezone.utc)


def publish_version(df: DataFrame, table_root: str, partition_cols: list[str] | None = None,
                    label: str = "", allow_empty: bool = True) -> tuple[str, int]:
    """Write ``df`` as a new version of the table and commit it.

    Returns the version's folder and its row count.  Until the commit marker
    exists the version is invisible to :func:`current_version`; without ``allow_empty``, a version without rows gets none.
    """
    root = table_root.rstrip("/")
    version = new_version_name(label)
    target = f"{root}/{version}"
    if partition_cols:
        out, obs = counted(clustered(df, partition_cols))
        out.write.mode("errorifexists").partitionBy(*partition_cols).parquet(target)
    else:
        out, obs = counted(df)
        out.write.mode("errorifexists").parquet(target)
    rows = observed_rows(obs)
    if rows or allow_empty:
        touch(df.sparkSession, f"{root}/{COMMIT_DIR}/{version}")
    return target, rows


@dataclass(frozen=True)
class Buckets:
    """A table distributed by the hash of some columns, each of its files sorted by others."""

    by: tuple[str, ...]
    sort: tuple[str, ...]


def publish_buckets(df: DataFrame, table_root: str, buckets: Buckets, label: str = "") -> tuple[str, int]:
    """Write ``df`` as a new version with the given distribution and commit it; its folder and row count.

    Read by name (:func:`register_table`), the table joins and groups by ``buckets.by`` without a shuffle of its own. There are as
    many buckets as the session has shuffle partitions, so that the other side of a join meets them in one shuffle. A
    bucket that holds a large share of the rows is written by several tasks, as several files.
    """
    spark, root, version = df.sparkSession, table_root.rstrip("/"), new_version_name(label)
    target, count = f"{root}/{version}", int(spark.conf.get("spark.sql.shuffle.partitions"))
    layout = {"schema": df.schema.jsonValue(), "by": buckets.by, "sort": buckets.sort, "count": count}
    name = f"writing_{version.replace('-', '_')}"
    _create_bucketed(spark, name, target, layout)
    try:
        out, obs = counted(df.hint("rebalance", count, *buckets.by))
        out.write.insertInto(name)
    finally:
        # The table's files stay: it only names them.
        spark.sql(f"DROP TABLE {name}")
    _write_text(spark, f"{target}{LAYOUT}", json.dumps(layout))
    touch(spark, f"{root}/{COMMIT_DIR}/{version}")
    return target, observed_rows(obs)


def _columns_ddl(schema: dict) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in T.StructType.fromJson(schema))


def _create_bucketed(spark: SparkSession, name: str, path: str, layout: dict) -> None:
    spark.sql(f"CREATE TABLE {name} ({_columns_ddl(layout['schema'])}) USING parquet CLUSTERED BY ({', '.join(layout['by'])}) "
              f"SORTED BY ({', '.join(layout['sort'])}) INTO {layout['count']} BUCKETS LOCATION '{path}'")


def _read_json(spark: SparkSession, path: str) -> dict | None:
    """A small file that describes a version, or None when there is none."""
    return json.loads("".join(r.value for r in spark.read.text(path, wholetext=True).collect())) if path_exists(spark, path) else None


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, True)
    out.write(bytearray(text.encode()))
    out.close()


def landed_files(landed: DataFrame) -> set[str]:
    """The files that a landed table is read from, each with the time of its last change (see :func:`file_label`)."""
    return {r[0] for r in landed.select(file_label()).distinct().collect()}


def file_label() -> Column:
    """The file that a row is read from, with the time of its last change."""
    return F.concat_ws("@", "_metadata.file_path", F.unix_micros("_metadata.file_modification_time").cast("string"))


def note_sources(spark: SparkSession, version: str, files: set[str]) -> None:
    """Note beside a version which landed files it was made from."""
    _write_text(spark, f"{version}{SOURCES}", json.dumps(sorted(files)))


def noted_sources(spark: SparkSession, version: str) -> set[str] | None:
    """The landed files that a version was made from, or None when they were not noted."""
    files = _read_json(spark, f"{version}{SOURCES}")
    return None if files is None else set(files)


def _partitions(spark: SparkSession, version: str) -> dict | None:
    """The manifest of a version written by :func:`publish_partitions`, or None for one that holds its own files."""
    return _read_json(spark, f"{version}/{MANIFEST}")


def publish_partitions(df: DataFrame, table_root: str, partition_cols: list[str], label: str = "", base: str | None = None,
                       replaced: list[tuple] | None = None) -> str:
    """Commit a new version of a partitioned table that writes only the partitions that changed; returns the version.

    ``df`` holds all rows of the partitions ``replaced`` (tuples of their values), or of the whole table without a ``base``. A
    manifest maps each partition to the folder that has its files: the new one for those replaced, that of ``base``
    for all others, and lists what is stale in these folders. A folder that no manifest in use names can be removed.
    """
    spark, root, version = df.sparkSession, table_root.rstrip("/"), new_version_name(label)
    folder = f"{root}/{FILES}/written={version}"
    clustered(df, partition_cols).write.mode("errorifexists").partitionBy(*partition_cols).parquet(folder)
    fs, pattern = _fs(spark, folder + "/*" * len(partition_cols))
    start = len(partition_cols)
    written = ["/".join(str(x.getPath()).split("/")[-start:]) for x in fs.globStatus(pattern) if x.isDirectory()]
    before = _partitions(spark, base) if base else {"partitions": {}, "stale": []}
    kept = before["partitions"]
    gone = {"/".join(f"{c}={NULL_PARTITION if v is None else v}" for c, v in zip(partition_cols, values)) for values in replaced or []}
    partitions = {x: where for x, where in kept.items() if x not in gone} | dict.fromkeys(written, version)
    used = set(partitions.values())
    stale = [x for x in [*before["stale"], *(f"{kept[x]}/{x}" for x in gone if x in kept)] if x.split("/", 1)[0] in used]
    _write_text(spark, f"{root}/{version}/{MANIFEST}", json.dumps(
        {"schema": df.schema.jsonValue(), "by": partition_cols, "partitions": partitions, "stale": stale}))
    touch(spark, f"{root}/{COMMIT_DIR}/{version}")
    return f"{root}/{version}"


def read_version(spark: SparkSession, version: str) -> DataFrame:
    """Read a version of a table, whether it holds its own files or a manifest of partitions."""
    manifest = _partitions(spark, version)
    if manifest is None:
        return spark.read.parquet(version)
    schema, files = T.StructType.fromJson(manifest["schema"]), f"{version.rsplit('/', 1)[0]}/{FILES}"
    folders = [f"{files}/written={where}" for where in sorted(set(manifest["partitions"].values()))]
    if not folders:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema.add("written", "string")).option("basePath", files).parquet(*folders)
    if manifest["stale"]:
        # A condition on partition columns alone: stale folders are not read.
        values = [F.concat(F.lit(f"{x}="), F.coalesce(F.col(x).cast("string"), F.lit(NULL_PARTITION))) for x in manifest["by"]]
        rows = rows.where(~F.concat_ws("/", "written", *values).isin(manifest["stale"]))
    return rows.drop("written")


def current_version(spark: SparkSession, table_root: str) -> str | None:
    """Folder of the newest committed version, or None when there is none."""
    root = table_root.rstrip("/")
    committed = [n for n in list_names(spark, f"{root}/{COMMIT_DIR}") if n.startswith("v-")]
    return f"{root}/{committed[-1]}" if committed else None


def publish_addition(df: DataFrame, table_root: str, label: str = "") -> int:
    """Add rows to a table whose content is that of all its committed versions; returns the rows added."""
    return publish_version(df, table_root, label=label)[1]


def read_all_versions(spark: SparkSession, table_root: str) -> DataFrame | None:
    """Everything ever added to a table by :func:`publish_addition`, or None when there is nothing."""
    root = table_root.rstrip("/")
    committed = [f"{root}/{n}" for n in list_names(spark, f"{root}/{COMMIT_DIR}") if n.startswith("v-")]
    return spark.read.parquet(*committed) if committed else None


def read_current(spark: SparkSession, table_root: str) -> DataFrame | None:
    version = current_version(spark, table_root)
    return read_version(spark, version) if version else None


def _dated_text(df: DataFrame, day: Column) -> DataFrame:
    """Rows as they land: timestamps as text, and the zero-padded parts of their day's folder."""
    columns = [F.col(f.name).cast("string").alias(f.name) if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)) else F.col(f.name)
               for f in df.schema.fields]
    return df.select(*columns, *[F.date_format(day, form).alias(name) for name, form in (("year", "yyyy"), ("month", "MM"), ("day", "dd"))])


def write_json_lines_of_days(df: DataFrame, root: str, day_column: str) -> int:
    """Land rows of many days at once, each under the folder of its ``day_column``; returns the rows written.

    Equals :func:`write_json_lines_by_day` for each day that has rows.
    """
    dated = _dated_text(df, F.col(day_column)).drop(day_column)
    out, obs = counted(clustered(dated, ["year", "month", "day"]))
    with spread_partitions(df.sparkSession):
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year", "month", "day").json(root))
    return observed_rows(obs)


def write_json_lines_by_day(df: DataFrame, root: str, day) -> int:
    """Land rows as JSON Lines under ``year=YYYY/month=MM/day=DD`` (zero padded),
    replacing only that day's folder; no rows, no file (an empty one where an earlier run left rows).  Timestamps are
    written as text.  Returns the rows written."""
    day = dt.date.fromisoformat(str(day))
    out, obs = counted(_dated_text(df, F.lit(day)))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year", "month", "day").json(root))
    n = observed_rows(obs)
    folder = f"{root}/year={day.year:04d}/month={day.month:02d}/day={day.day:02d}"
    if n == 0 and list_names(df.sparkSession, folder):
        # A dynamic overwrite leaves partitions without new rows alone, so the earlier run's rows are replaced here.
        df.limit(0).write.mode("overwrite").json(folder)
    return n


def export_report(df: DataFrame, path: str, fmt: str = "csv") -> int:
    """Write a report as one CSV file with a header row (or as JSON Lines).

    Reports are aggregates with a bounded number of rows, so they are written
    by a single task into one file; an empty report still gets its header.
    The rows are moved to that task by a shuffle (not ``coalesce``), so the
    work that produces the report keeps all of its tasks.
    """
    out, obs = counted(df.repartition(1))
    writer = out.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).csv(path)
    elif fmt == "json":
        writer.json(path)
    else:
        raise ValueError(f"unsupported report format {fmt!r}")
    return observed_rows(obs)


def register_table(spark: SparkSession, name: str, path: str, partitioned: bool = False) -> None:
    """Make a version of a table queryable by name, with its partitions or buckets."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    manifest = _partitions(spark, path)
    if manifest is not None:
        files, by = f"{path.rsplit('/', 1)[0]}/{FILES}", ", ".join(manifest["by"])
        spark.sql(f"CREATE TABLE {name} ({_columns_ddl(manifest['schema'])}) USING parquet PARTITIONED BY ({by}) LOCATION '{files}'")
        added = []
        for partition, where in manifest["partitions"].items():
            values = [x.split("=", 1) for x in partition.split("/")]
            spec = ", ".join(f"{c} = {'NULL' if v == NULL_PARTITION else repr(v)}" for c, v in values)
            added.append(f"PARTITION ({spec}) LOCATION '{files}/written={where}/{partition}'")
        if added:
            spark.sql(f"ALTER TABLE {name} ADD {' '.join(added)}")
        return
    layout = _read_json(spark, f"{path}{LAYOUT}")
    if layout is not None:
        _create_bucketed(spark, name, path, layout)
        return
    spark.catalog.createTable(name, path=path, source="parquet")
    if partitioned:
        spark.catalog.recoverPartitions(name)
