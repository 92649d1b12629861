"""Clickstream ingestion with Structured Streaming.

The topic is read as a stream of ``(topic, partition, offset, msg_time,
msg_key, msg_value)`` rows: from the message broker in production, or from a
folder of landed topic files when replaying.  Each micro-batch is decoded,
malformed messages are counted (reported in the query's progress as the
``ingest`` observed metrics) and dropped, and the valid events are appended as
JSON Lines partitioned by UTC flush year, month, day and hour, then event
type.  The file sink and the checkpoint make the landing exactly once: a
restart resumes after the last committed batch and never writes a batch
twice.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from lakecart.operators import events
from lakecart.sources.landing import EVENT_MESSAGES, LANDED_SCHEMAS

log = logging.getLogger(__name__)

# Flush sizing of the consumer: 500 messages or 30 seconds, whichever first.
FLUSH_MESSAGES = 500
FLUSH_SECONDS = 30
LANDING_PARTITIONS = ["year", "month", "day", "hour", "event_type"]
# A type is a folder name up to this length, longer ones share a folder: file systems refuse names over 255 bytes.
LONGEST_TYPE_FOLDER = 60
LONG_TYPES = "other"
LANDED_EVENT_SCHEMA = (
    "partition int, offset bigint, event_id string, event_type string, session_id string, "
    "user_id string, timestamp_text string, device string, source string, page string, "
    "product_id string, price decimal(12,2), order_id string, revenue decimal(12,2), query string, "
    "raw_value string, msg_time timestamp, type_text string")


def topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                 starting_offsets: str = "latest") -> DataFrame:
    """The live topic through the Kafka source, shaped like the landed topic.

    A new consumer starts at the latest offsets.  A batch is started once 500
    messages are waiting, or after 30 seconds with fewer.
    """
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .option("minOffsetsPerTrigger", FLUSH_MESSAGES)
           .option("maxTriggerDelay", f"{FLUSH_SECONDS}s")
           .option("failOnDataLoss", "false")
           .load())
    return raw.select("topic", "partition", "offset", F.col("timestamp").alias("msg_time"),
                      F.col("key").cast("string").alias("msg_key"),
                      F.col("value").cast("string").alias("msg_value"))


def landed_topic(root: str) -> str:
    """Stream path of the landed topic table below a landing root.

    The table may be one Parquet file; the file source watches folders or
    glob patterns, so the name is given as a pattern matching just itself.
    """
    name = f"{EVENT_MESSAGES}.parquet"
    return f"{root.rstrip('/')}/{name[:-1]}[{name[-1]}]"


def replay_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Landed topic files (Parquet) read as a stream, a few files per batch.

    Without a limit (None), a batch takes every file that waits. That is how to catch up with a long topic: the files are
    read side by side, and a stream that compares each batch with all earlier events does so once.
    """
    reader = spark.readStream.schema(LANDED_SCHEMAS[EVENT_MESSAGES])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def decoded_for_landing(messages: DataFrame, flush_time: Column | None = None) -> DataFrame:
    """Valid decoded events with their landing partition columns.

    ``flush_time`` defaults to the micro-batch time (a live consumer); a
    replay of a recorded topic passes ``msg_time`` so every message lands in
    the hour it arrived.  Malformed messages are counted before they are
    dropped.  ``type_text`` keeps the type as sent inside the row, since a folder
    name can't hold an empty or a very long one.
    """
    decoded = events.decode_messages(messages).observe(
        "ingest", F.count(F.lit(1)).alias("messages"),
        F.count_if(~F.col("is_valid")).alias("malformed"))
    flush = F.current_timestamp() if flush_time is None else flush_time
    return (decoded.where(F.col("is_valid"))
            .withColumn("_flush", flush)
            .withColumn("type_text", F.col("event_type"))
            .withColumn("event_type", F.when(F.length("type_text") > LONGEST_TYPE_FOLDER, LONG_TYPES).otherwise(F.col("type_text")))
            .select(*events.INGEST_COLUMNS, "msg_time", "type_text",
                    F.date_format("_flush", "yyyy").alias("year"),
                    F.date_format("_flush", "MM").alias("month"),
                    F.date_format("_flush", "dd").alias("day"),
                    F.date_format("_flush", "HH").alias("hour")))


class IngestLogger(StreamingQueryListener):
    """Logs how many messages each micro-batch of one ingest stream had and how many were malformed, until the stream ends."""

    def __init__(self, spark: SparkSession, stream_name: str):
        self.spark, self.stream_name, self.run = spark, stream_name, None

    def onQueryStarted(self, event):
        if event.name == self.stream_name:
            self.run = event.runId

    def onQueryProgress(self, event):
        metrics = event.progress.observedMetrics.get("ingest")
        if event.progress.name == self.stream_name and metrics is not None:
            log.info("ingest batch %s: %s messages, %s malformed", event.progress.batchId,
                     metrics["messages"], metrics["malformed"])

    def onQueryIdle(self, event):
        pass

    def onQueryTerminated(self, event):
        if event.runId == self.run:
            self.spark.streams.removeListener(self)


def start_ingest(messages: DataFrame, bronze_path: str, checkpoint: str, available_now: bool = False,
                 flush_time: Column | None = None) -> StreamingQuery:
    """Start landing ``messages`` into ``bronze_path`` as JSON Lines.

    ``available_now`` processes what is waiting and stops (a catch-up run);
    otherwise new messages are looked for every second, and the topic decides
    when enough are waiting or have waited long enough for a batch.  The messages
    and malformed messages of every batch are logged.
    """
    name = f"ingest-{uuid.uuid4().hex[:12]}"
    messages.sparkSession.streams.addListener(IngestLogger(messages.sparkSession, name))
    writer = (decoded_for_landing(messages, flush_time).writeStream
              .queryName(name)
              .format("json")
              .option("path", bronze_path)
              .option("checkpointLocation", checkpoint)
              .partitionBy(*LANDING_PARTITIONS)
              .outputMode("append"))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime="1 second"))
    return writer.start()


def stop_draining(query: StreamingQuery) -> None:
    """Stop after everything read so far has been written and committed."""
    query.processAllAvailable()
    query.stop()


def read_landed_events(spark: SparkSession, bronze_path: str) -> DataFrame:
    """The landed raw events (JSON Lines) with their partition columns and the type as sent.

    Partition values are read as text so '05' stays '05'.
    """
    schema = LANDED_EVENT_SCHEMA + ", year string, month string, day string, hour string"
    # Rows without a type of their own have it in their folder's name.
    return (spark.read.schema(schema).json(bronze_path)
            .withColumn("event_type", F.coalesce("type_text", "event_type")).drop("type_text"))


def hour_filter(hour_start: dt.datetime) -> Column:
    """Partition filter of one landed hour (pruned at the scan)."""
    return ((F.col("year") == f"{hour_start.year:04d}") & (F.col("month") == f"{hour_start.month:02d}")
            & (F.col("day") == f"{hour_start.day:02d}") & (F.col("hour") == f"{hour_start.hour:02d}"))
