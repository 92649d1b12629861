"""Jobs on the landed clickstream: hourly compaction, streaming hourly
metrics and republishing.

* :func:`hourly_events_job` checks the consumer backlog for an hour, then
  compacts the raw events that landed in that hour (all types together) into
  the compacted event table, replacing that hour's earlier output.
* :func:`start_hourly_metrics` keeps the per event-hour metrics table up to
  date from a message stream.  Each micro-batch is stored under its batch id
  (so a replayed batch overwrites itself), then only the hours it touches are
  recomputed from the stored events and merged into the metrics table by
  key.  A restart from the checkpoint yields the same final rows.
* :func:`start_silver_events` keeps the silver event table current from a
  stream in the same way: each micro-batch is merged by event id into the
  event days it touches, in whatever order messages arrive.
* :func:`start_abandoned_carts` keeps the list of carts left behind current: a
  micro-batch replaces the entries of the sessions that it touches.
* :func:`publish_events` writes events to a topic keyed by session id.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakecart.functions.timeparse import parse_event_ts
from lakecart.operators import events
from lakecart.sources import lake
from lakecart.session import scratch_dir
from lakecart.sources.landing import EVENT_MESSAGES, LANDED_SCHEMAS, Landing
from lakecart.streaming.ingest import (hour_filter, landed_topic, read_landed_events, replay_stream,
                                      start_ingest)

log = logging.getLogger(__name__)

COMPACTED_COLUMNS = [c for c in events.INGEST_COLUMNS if c != "raw_value"]
COMPACTED_SCHEMA = (
    "partition int, offset bigint, event_id string, event_type string, session_id string, "
    "user_id string, timestamp_text string, device string, source string, page string, "
    "product_id string, price decimal(12,2), order_id string, revenue decimal(12,2), query string")


def _hour(value) -> dt.datetime:
    h = value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(str(value))
    return h.replace(minute=0, second=0, microsecond=0, tzinfo=None)


def backlog_for_hour(messages: DataFrame, commits: DataFrame, hour, limit: int = 10_000) -> DataFrame:
    """The consumer backlog rows of one hour (one per consumer group)."""
    return (events.stream_backlog(messages, commits, limit)
            .where(F.col("hour_start") == F.lit(_hour(hour)).cast("timestamp")))


def compact_hour(spark: SparkSession, bronze_path: str, compacted_root: str, hour) -> DataFrame:
    """Compact the events landed in ``hour`` into ``compacted_root``.

    The landed JSON is read with its partitions pruned to the hour; bad
    lines are skipped (they do not match the schema and are dropped by the
    reader's mode), retries are kept.  The hour's output replaces any earlier
    output of the same hour.  Returns the compacted rows of the hour, empty
    when nothing landed.
    """
    h = _hour(hour)
    label = h.strftime("%Y-%m-%dT%H")
    if not lake.path_exists(spark, bronze_path):
        return spark.createDataFrame([], COMPACTED_SCHEMA)
    landed = (read_landed_events(spark, bronze_path).where(hour_filter(h))
              .where(F.col("partition").isNotNull() & F.col("offset").isNotNull())
              .select(*COMPACTED_COLUMNS))
    lake.write_partitioned(landed.withColumn("landed_hour", F.lit(label)), compacted_root, ["landed_hour"])
    out = f"{compacted_root.rstrip('/')}/landed_hour={label}"
    if not lake.path_exists(spark, out):
        return spark.createDataFrame([], COMPACTED_SCHEMA)
    return spark.read.schema(COMPACTED_SCHEMA).parquet(out)


def hourly_events_job(spark: SparkSession, bronze_path: str, messages: DataFrame, commits: DataFrame,
                      compacted_root: str, hour, limit: int = 10_000) -> DataFrame:
    """Check the backlog of ``hour`` (logged; an alert does not stop the job),
    then compact the hour."""
    for row in backlog_for_hour(messages, commits, hour, limit).collect():
        level = logging.WARNING if row.over_limit else logging.INFO
        log.log(level, "backlog %s at %s: %s messages over %s partitions", row.group_id,
                row.hour_start, row.total_lag, row.partitions)
    return compact_hour(spark, bronze_path, compacted_root, hour)


# ---- streaming hourly metrics -------------------------------------------

METRIC_KEYS = ["hour_start", "event_type"]


def _store_batch(batch: DataFrame, batch_id: int, state_root: str) -> tuple[DataFrame, DataFrame | None]:
    """Store a micro-batch's valid events; all events stored so far and the event ids of the batch.

    Instead of the ids there is None when no other batch is stored: then every event is one of the batch.
    """
    spark = batch.sparkSession
    decoded = (events.valid_events(batch).where(F.col("event_id").isNotNull())
               .select("event_id", "msg_time", "partition", "offset", "event_type", "session_id",
                       "user_id", "timestamp_text", "device", "source", "page", "product_id",
                       "price", "order_id", "revenue", "query"))
    # Overwriting the batch's own folder makes a replayed batch idempotent.
    folder = f"{state_root.rstrip('/')}/batch_id={batch_id}"
    lake.write_snapshot(decoded, folder)
    stored = spark.read.parquet(state_root).drop("batch_id")
    if lake.list_names(spark, state_root) == [f"batch_id={batch_id}"]:
        return stored, None
    return stored, spark.read.parquet(folder).select("event_id").distinct()


def _recompute_hours(stored: DataFrame, touched_ids: DataFrame, allowed_lateness: str) -> tuple[DataFrame, DataFrame]:
    """Metrics of every hour that the events in ``touched_ids`` can affect.

    An event belongs to the hour of its first copy.  The hours touched are
    those of any copy of the touched events; the metrics of those hours are
    recomputed from every stored event that has a copy in them.
    """
    hour = F.date_trunc("hour", events.parse_event_ts("timestamp_text"))
    copies = stored.join(touched_ids, "event_id", "left_semi")
    hours = copies.select(hour.alias("hour_start")).where(F.col("hour_start").isNotNull()).distinct()
    in_hours = (stored.withColumn("hour_start", hour)
                .join(hours, "hour_start", "left_semi").select("event_id").distinct())
    relevant = stored.join(in_hours, "event_id", "left_semi")
    silver = events.silver_events(relevant)
    metrics = (events.stream_hourly_metrics(silver, allowed_lateness)
               .join(hours, "hour_start", "left_semi"))
    return metrics, hours


def start_hourly_metrics(messages: DataFrame, state_root: str, metrics_root: str, checkpoint: str,
                         allowed_lateness: str = "2 hours", available_now: bool = False) -> StreamingQuery:
    """Keep the hourly metrics table at ``metrics_root`` current from a stream."""

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stored, touched = _store_batch(batch, batch_id, state_root)
        if touched is None:
            merged = events.stream_hourly_metrics(events.silver_events(stored), allowed_lateness)
        else:
            merged, hours = _recompute_hours(stored, touched, allowed_lateness)
            current = lake.read_current(spark, metrics_root)
            if current is not None:
                merged = current.join(hours, "hour_start", "left_anti").unionByName(merged)
        lake.publish_version(merged, metrics_root, label=f"batch{batch_id}")

    writer = (messages.writeStream.foreachBatch(merge_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# ---- streaming silver events ---------------------------------------------

NO_DAY = "__HIVE_DEFAULT_PARTITION__"       # the folder of events without a readable time


def _recompute_days(stored: DataFrame, touched_ids: DataFrame) -> tuple[DataFrame, list[str]]:
    """Silver events of every event day that a copy of the events in ``touched_ids`` lies in, and those days.

    Copies of an event can name different days; it belongs to the day of its
    first copy.  So all copies of the events in those days are compared.
    """
    day = F.coalesce(F.to_date(parse_event_ts("timestamp_text")).cast("string"), F.lit(NO_DAY))
    days = [r[0] for r in stored.join(touched_ids, "event_id", "left_semi").select(day).distinct().collect()]
    in_days = stored.where(day.isin(days)).select("event_id").distinct()
    silver = events.silver_events(stored.join(in_days, "event_id", "left_semi"))
    return silver.where(F.coalesce(F.col("event_date").cast("string"), F.lit(NO_DAY)).isin(days)), days


def start_silver_events(messages: DataFrame, state_root: str, silver_path: str, checkpoint: str,
                        available_now: bool = False) -> StreamingQuery:
    """Keep the silver events at ``silver_path`` (Parquet, partitioned by event day) current from a stream.

    After each micro-batch the table equals the batch table over all messages
    so far: one row per event id, its first arrival, however late or out of
    order the copies come.  The days are computed from the events stored below
    ``state_root``, never from the table itself, so a batch that is replayed
    after a failure mends whatever the failed one left.
    """

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stored, touched = _store_batch(batch, batch_id, state_root)
        silver, days = (events.silver_events(stored), []) if touched is None else _recompute_days(stored, touched)
        with lake.spread_partitions(spark):
            lake.write_partitioned(silver, silver_path, ["event_date"])
        if not days:
            return
        # A day whose only events turned out to belong to another day gets no rows above, so it keeps its old ones.
        filled = {r[0] for r in silver.select(F.coalesce(F.col("event_date").cast("string"), F.lit(NO_DAY))).distinct().collect()}
        for day in sorted(set(days) - filled):
            folder = f"{silver_path.rstrip('/')}/event_date={day}"
            if lake.path_exists(spark, folder):
                lake.write_snapshot(silver.drop("event_date").limit(0), folder)

    writer = (messages.writeStream.foreachBatch(merge_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# ---- carts left behind ----------------------------------------------------

def start_abandoned_carts(messages: DataFrame, state_root: str, carts_root: str, checkpoint: str,
                          available_now: bool = False) -> StreamingQuery:
    """Keep the list of abandoned carts at ``carts_root`` current from a stream.

    Every session that an event of the micro-batch, or a copy of it, belongs to is judged anew over all its events
    stored so far. So a cart leaves the list when its order or a removal arrives later, the order of arrival
    doesn't matter, and a batch replayed after a failure changes nothing.
    """

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        stored, touched = _store_batch(batch, batch_id, state_root)
        if touched is None:
            lake.publish_version(events.abandoned_carts(events.silver_events(stored)), carts_root, label=f"batch{batch_id}")
            return
        sessions = stored.join(touched, "event_id", "left_semi").where("session_id IS NOT NULL").select("session_id").distinct()
        # An event belongs to the session of its first copy, so all copies of the sessions' events are compared.
        own = stored.join(sessions, "session_id", "left_semi").select("event_id").distinct()
        carts = events.abandoned_carts(events.silver_events(stored.join(own, "event_id", "left_semi"))).join(sessions, "session_id", "left_semi")
        current = lake.read_current(batch.sparkSession, carts_root)
        if current is not None:
            carts = current.join(sessions, "session_id", "left_anti").unionByName(carts)
        lake.publish_version(carts, carts_root, label=f"batch{batch_id}")

    writer = messages.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# ---- republishing -------------------------------------------------------

def topic_partition(key_col: str, partitions: int):
    """The topic partition of a message: a hash of its key, so one session
    always lands in one partition (NULL keys in partition 0)."""
    return F.when(F.col(key_col).isNull(), F.lit(0)).otherwise(
        F.pmod(F.xxhash64(F.col(key_col)), F.lit(partitions))).cast("int")


def publish_events(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Write ``(key, value)`` messages to a Kafka topic; the producer hashes
    the key, so one session stays in one partition."""
    (messages.select("key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save())


def publish_events_to_files(messages: DataFrame, topic_root: str, partitions: int = 8) -> int:
    """The file form of a topic: messages partitioned by a hash of the key."""
    keyed = messages.withColumn("topic_partition", topic_partition("key", partitions))
    return lake.write_partitioned(keyed, topic_root, ["topic_partition"])


# ---- the streams as queries over a landing root -------------------------
# Each replays the landed topic through its stream into a fresh folder below
# the session's shared checkpoint location, runs until the topic is drained,
# and returns what the sink holds.  All files that wait are one batch.

def event_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Land every valid message of the topic; the landed events."""
    out = scratch_dir(spark, "ingest")
    query = start_ingest(replay_stream(spark, landed_topic(root), None), f"{out}/bronze", f"{out}/checkpoint",
                         available_now=True)
    query.awaitTermination()
    return read_landed_events(spark, f"{out}/bronze").select(*events.INGEST_COLUMNS)


def stream_hourly_metrics(spark: SparkSession, root: str, allowed_lateness: str = "2 hours") -> DataFrame:
    """Hourly event metrics maintained by the stream, after the topic is drained."""
    out = scratch_dir(spark, "hourly-metrics")
    query = start_hourly_metrics(replay_stream(spark, landed_topic(root), None), f"{out}/state", f"{out}/metrics",
                                 f"{out}/checkpoint", allowed_lateness, available_now=True)
    query.awaitTermination()
    current = lake.read_current(spark, f"{out}/metrics")
    if current is None:
        return spark.createDataFrame([], "hour_start timestamp, event_type string, events bigint, "
                                         "revenue decimal(38,2)")
    return current


def silver_events_stream(spark: SparkSession, root: str) -> DataFrame:
    """Silver events kept by the stream after the topic is drained."""
    out = scratch_dir(spark, "silver-events")
    query = start_silver_events(replay_stream(spark, landed_topic(root), None), f"{out}/state", f"{out}/silver",
                                f"{out}/checkpoint", available_now=True)
    query.awaitTermination()
    no_messages = spark.createDataFrame([], LANDED_SCHEMAS[EVENT_MESSAGES])
    empty = events.silver_events(events.valid_events(no_messages))
    if not lake.path_exists(spark, f"{out}/silver"):
        return empty
    return spark.read.schema(empty.schema).parquet(f"{out}/silver").select(*events.SILVER_EVENT_COLUMNS)


def abandoned_carts(spark: SparkSession, root: str) -> DataFrame:
    """The list of abandoned carts kept by the stream after the topic is drained."""
    out = scratch_dir(spark, "carts")
    query = start_abandoned_carts(replay_stream(spark, landed_topic(root), None), f"{out}/state", f"{out}/carts", f"{out}/checkpoint",
                                  available_now=True)
    query.awaitTermination()
    current = lake.read_current(spark, f"{out}/carts")
    if current is None:
        return events.abandoned_carts(events.silver_events(events.valid_events(spark.createDataFrame([], LANDED_SCHEMAS[EVENT_MESSAGES]))))
    return current


def events_republish(spark: SparkSession, root: str, partitions: int = 8) -> DataFrame:
    """Republish the ingested events to a topic keyed by session id."""
    ingested = events.ingest_rows(Landing(spark, root).event_messages())
    out = f"{scratch_dir(spark, 'republish')}/topic"
    publish_events_to_files(events.republish_messages(ingested), out, partitions)
    return spark.read.parquet(out).select("source_partition", "source_offset", "key", "value")
