"""Clickstream: decoding raw topic messages and the event analytics on top.

A message is valid when its value is a JSON object.  Fields are read through
Spark's Variant type so a text field is taken only from a JSON string and a
money field only from a JSON number; anything else is NULL rather than coerced.
The raw text is kept so unknown keys survive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakecart.functions.dedup import first_per_key
from lakecart.functions.timeparse import parse_event_ts, seconds_between

# The event types the producer emits.
EVENT_TYPES = ("page_view", "add_to_cart", "remove_from_cart", "checkout_start", "order_placed", "search")
UNKNOWN_TYPE = "unknown"
# Conversion funnel steps, in order.
FUNNEL_STEPS = ("page_view", "add_to_cart", "checkout_start", "order_placed")

TEXT_FIELDS = {
    "event_id": "$.event_id", "session_id": "$.session_id", "user_id": "$.user_id",
    "timestamp_text": "$.timestamp", "device": "$.device", "source": "$.source", "page": "$.page",
    "product_id": "$.properties.product_id", "order_id": "$.properties.order_id",
    "query": "$.properties.query",
}
MONEY_FIELDS = {"price": "$.properties.price", "revenue": "$.properties.revenue"}

INGEST_COLUMNS = ["partition", "offset", "event_id", "event_type", "session_id", "user_id",
                  "timestamp_text", "device", "source", "page", "product_id", "price", "order_id",
                  "revenue", "query", "raw_value"]
SILVER_EVENT_COLUMNS = ["event_id", "event_type", "session_id", "user_id", "event_ts", "event_date",
                        "device", "source", "page", "product_id", "price", "order_id", "revenue", "query",
                        "first_msg_time"]
NUMERIC_VARIANT = r"^(DECIMAL|BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT)"


# A number that no message has by chance.
END_MARK = 7302918465520137449


def _json_text(v: Column, path: str) -> Column:
    node = F.try_variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(node) == "STRING", F.try_variant_get(v, path, "string"))


def _json_money(v: Column, path: str) -> Column:
    node = F.try_variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(node).rlike(NUMERIC_VARIANT),
                  F.try_variant_get(v, path, "decimal(12,2)"))


def parsed_in_list(text: Column) -> Column:
    """A text parsed as the first value of a JSON array, as a variant; what :func:`json_object` takes the object from."""
    # The parser stops after the first value, so the message is put into an
    # array before an end mark: the mark comes second only when the message is
    # one value with nothing after it.
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f",{END_MARK}]")))


def json_object(text: Column, listed: Column | None = None) -> Column:
    """The JSON object that a text is, as a variant; NULL unless the text is one object with nothing after it.

    ``listed`` is a column with the text's :func:`parsed_in_list`, where there is one already.
    """
    listed = parsed_in_list(text) if listed is None else listed
    trimmed = F.btrim(text, F.lit(" \t\n\r"))
    return F.when((F.try_variant_get(listed, "$[1]", "long") == END_MARK) & trimmed.startswith("{") & trimmed.endswith("}"),
                  F.try_variant_get(listed, "$[0]", "variant"))


def decode_messages(messages: DataFrame, value_col: str = "msg_value") -> DataFrame:
    """Decode every message; adds ``is_valid``, ``type_sent`` and the fields.

    ``event_type`` is the text sent, or 'unknown' when the key is missing or
    null; ``type_sent`` says whether a non-null type was present.
    """
    raw = F.col(value_col)
    type_node = F.try_variant_get(F.col("_doc"), "$.event_type", "variant")
    type_sent = type_node.isNotNull() & ~F.coalesce(F.is_variant_null(type_node), F.lit(False))
    fields = {name: _json_text(F.col("_doc"), path) for name, path in TEXT_FIELDS.items()}
    fields.update({name: _json_money(F.col("_doc"), path) for name, path in MONEY_FIELDS.items()})
    # Spark copies an expression into each filter that uses its column, so a message would be parsed again for every use. The column
    # that explode() makes is not copied: each message is parsed once.
    parsed = (messages.withColumn("_listed", parsed_in_list(raw))
              .select("*", F.explode(F.array(json_object(raw, F.col("_listed")))).alias("_doc")))
    return (parsed.withColumn("is_valid", F.col("_doc").isNotNull())
            .withColumn("type_sent", F.col("is_valid") & type_sent)
            .withColumn("event_type",
                        F.when(F.col("type_sent"), F.try_variant_get(F.col("_doc"), "$.event_type", "string"))
                        .otherwise(F.lit(UNKNOWN_TYPE)))
            .withColumns(fields)
            .withColumn("raw_value", raw)
            .drop("_doc", "_listed"))


def valid_events(messages: DataFrame) -> DataFrame:
    """Valid messages only, with the decoded columns and ``msg_time``.

    Producer retries are kept: the same event at a new offset is a new row.
    """
    return decode_messages(messages).where(F.col("is_valid"))


def ingest_rows(messages: DataFrame) -> DataFrame:
    """What the ingestion stream lands: one row per valid message."""
    return valid_events(messages).select(*INGEST_COLUMNS)


def silver_events(events: DataFrame) -> DataFrame:
    """One row per event id: the first arrival (``msg_time``, partition, offset).

    ``events`` are decoded valid messages carrying ``msg_time``.  Events are
    kept however late they arrived.
    """
    # Rows are compared column by column, so the columns of the arrival come first and needn't be sent again as an order of their own.
    with_id = events.where(F.col("event_id").isNotNull()).select(
        "event_id", "msg_time", "partition", "offset", "event_type", "session_id", "user_id",
        "timestamp_text", "device", "source", "page", "product_id", "price", "order_id", "revenue", "query")
    first = first_per_key(with_id, ["event_id"], [])
    return (first.withColumn("event_ts", parse_event_ts("timestamp_text"))
            .withColumn("event_date", F.to_date("event_ts"))
            .withColumnRenamed("msg_time", "first_msg_time")
            .select(*SILVER_EVENT_COLUMNS))


def abandoned_carts(silver: DataFrame) -> DataFrame:
    """Sessions without an order that still hold products, with their shopper and the value of the cart.

    The last time that a product was put in or taken out decides whether it is in the cart, and at what price. Every step is an aggregate
    that is combined in each task first, so a session with a large share of all events is reduced before it is shuffled.
    """
    ev = silver.where(F.col("session_id").isNotNull() & F.col("event_ts").isNotNull())
    last = (ev.where(F.col("event_type").isin("add_to_cart", "remove_from_cart") & F.col("product_id").isNotNull())
            .groupBy("session_id", "product_id").agg(F.max(F.struct("event_ts", "event_id", "event_type", "price")).alias("last")))
    carts = (last.where(F.col("last.event_type") == "add_to_cart").groupBy("session_id")
             .agg(F.count(F.lit(1)).alias("products"),
                  F.coalesce(F.sum("last.price"), F.lit(0)).cast("decimal(38,2)").alias("cart_value"),
                  F.max("last.event_ts").alias("last_cart_ts")))
    named = F.when(F.col("user_id").isNotNull(), F.struct("event_ts", "event_id"))
    shoppers = ev.groupBy("session_id").agg(F.min_by(F.col("user_id"), named).alias("user_id"),
                                            F.bool_or(F.coalesce(F.col("event_type") == "order_placed", F.lit(False))).alias("ordered"))
    return carts.join(shoppers.where("NOT ordered"), "session_id").select("session_id", "user_id", "products", "cart_value", "last_cart_ts")


def session_summary(silver: DataFrame) -> DataFrame:
    """One row per browsing session.

    All measures are aggregates with map-side combining, so a crawler session
    holding a large share of events is reduced within each task.
    """
    ev = silver.where(F.col("session_id").isNotNull() & F.col("event_ts").isNotNull())
    # The order of events is kept once in each, with what is wanted of the first event behind it.
    first = F.min(F.struct("event_ts", "event_id", "device", "source"))
    first_user = F.min(F.when(F.col("user_id").isNotNull(), F.struct("event_ts", "event_id", "user_id")))
    return (ev.groupBy("session_id")
            .agg(first.alias("_first"), first_user.alias("_first_user"),
                 F.max("event_ts").alias("last_event_ts"),
                 F.count(F.lit(1)).alias("events"),
                 F.count_if(F.col("event_type") == "page_view").alias("page_views"),
                 F.bool_or(F.col("event_type") == "add_to_cart").alias("added_to_cart"),
                 F.bool_or(F.col("event_type") == "order_placed").alias("placed_order"))
            .select("session_id", F.col("_first_user.user_id").alias("user_id"),
                    F.col("_first.event_ts").alias("first_event_ts"), "last_event_ts",
                    seconds_between(F.col("last_event_ts"), F.col("_first.event_ts")).alias("duration_seconds"),
                    "events", "page_views", "added_to_cart", "placed_order",
                    F.col("_first.device").alias("device"), F.col("_first.source").alias("source")))


def order_event_attribution(silver: DataFrame, silver_orders: DataFrame) -> DataFrame:
    """Orders attributed to the source and device of the event that placed them."""
    placed = silver.where((F.col("event_type") == "order_placed") & F.col("order_id").isNotNull())
    per_group = placed.groupBy("source", "device").agg(F.count(F.lit(1)).alias("order_events"))
    first_event = F.min_by(F.struct("source", "device"),
                           F.struct(F.col("event_ts").isNull(), F.col("event_ts"), F.col("event_id")))
    attributed = placed.groupBy("order_id").agg(first_event.alias("_g")).select(
        "order_id", F.col("_g.source").alias("source"), F.col("_g.device").alias("device"))
    orders = silver_orders.select("order_id", "net_amount", F.lit(True).alias("_known"))
    matched = (attributed.join(orders, "order_id", "left")
               .groupBy("source", "device")
               .agg(F.count_if(F.col("_known")).alias("matched_orders"),
                    F.sum(F.when(F.col("_known"), F.col("net_amount"))).alias("_rev"),
                    F.count_if(F.col("_known").isNull()).alias("unmatched_orders")))
    on = [per_group["source"].eqNullSafe(matched["source"]), per_group["device"].eqNullSafe(matched["device"])]
    return (per_group.join(matched, on, "left")
            .select(per_group["source"], per_group["device"], "order_events",
                    F.coalesce("matched_orders", F.lit(0)).cast("bigint").alias("matched_orders"),
                    F.coalesce("_rev", F.lit(0)).cast("decimal(38,2)").alias("matched_net_revenue"),
                    F.coalesce("unmatched_orders", F.lit(0)).cast("bigint").alias("unmatched_orders")))


def product_engagement(silver: DataFrame, silver_products: DataFrame) -> DataFrame:
    """Per product: sessions that viewed, carted and ordered it.

    Events are first reduced to one row per (product, session), then counted
    per product: two combinable aggregations instead of three distinct counts.
    """
    ev = silver.where(F.col("product_id").isNotNull() & F.col("session_id").isNotNull())
    per_session = ev.groupBy("product_id", "session_id").agg(
        F.bool_or(F.col("event_type") == "page_view").alias("v"),
        F.bool_or(F.col("event_type") == "add_to_cart").alias("c"),
        F.bool_or(F.col("event_type") == "order_placed").alias("o"))
    per_product = per_session.groupBy("product_id").agg(
        F.count_if("v").alias("view_sessions"), F.count_if("c").alias("cart_sessions"),
        F.count_if("o").alias("order_sessions"))
    names = silver_products.select("product_id", "name", "category")
    return (per_product.join(names, "product_id", "left")
            .withColumn("view_to_cart_rate",
                        F.when(F.col("view_sessions") > 0,
                               F.col("cart_sessions").cast("double") / F.col("view_sessions").cast("double")))
            .select("product_id", "name", "category", "view_sessions", "cart_sessions", "order_sessions",
                    "view_to_cart_rate"))


def cart_abandonment_daily(silver: DataFrame) -> DataFrame:
    """Per day: sessions that carted, and those that carted without ordering."""
    ev = silver.where(F.col("session_id").isNotNull() & F.col("event_date").isNotNull())
    per_session = ev.groupBy("event_date", "session_id").agg(
        F.bool_or(F.col("event_type") == "add_to_cart").alias("carted"),
        F.bool_or(F.col("event_type") == "order_placed").alias("ordered"))
    return (per_session.groupBy("event_date")
            .agg(F.count_if("carted").alias("carting_sessions"),
                 F.count_if(F.col("carted") & ~F.col("ordered")).alias("abandoned_sessions"))
            .where(F.col("carting_sessions") > 0)
            .withColumn("abandonment_rate",
                        F.col("abandoned_sessions").cast("double") / F.col("carting_sessions").cast("double")))


APPROX_RSD = 0.01


def approx_daily_visitors(silver: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """HyperLogLog estimates of distinct sessions and known users per day."""
    return (silver.where(F.col("event_date").isNotNull()).groupBy("event_date")
            .agg(F.approx_count_distinct("session_id", rsd).cast("double").alias("approx_sessions"),
                 F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_users")))


def approx_product_viewers(silver: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """HyperLogLog estimate of distinct viewing sessions per product."""
    views = silver.where((F.col("event_type") == "page_view") & F.col("product_id").isNotNull()
                         & F.col("session_id").isNotNull())
    return views.groupBy("product_id").agg(
        F.approx_count_distinct("session_id", rsd).cast("double").alias("approx_view_sessions"))


def funnel_metrics(silver: DataFrame, steps=FUNNEL_STEPS) -> DataFrame:
    """Daily funnel: sessions that reached each step and every earlier one."""
    ev = silver.where(F.col("session_id").isNotNull() & F.col("event_date").isNotNull())
    flags = [F.bool_or(F.col("event_type") == s).alias(f"s{i}") for i, s in enumerate(steps, 1)]
    per_session = ev.groupBy("event_date", "session_id").agg(*flags)
    reached = []
    cond = F.lit(True)
    for i in range(1, len(steps) + 1):
        cond = cond & F.col(f"s{i}")
        reached.append(F.count_if(cond).alias(f"n{i}"))
    any_step = F.lit(False)
    for i in range(1, len(steps) + 1):
        any_step = any_step | F.col(f"s{i}")
    per_day = (per_session.groupBy("event_date")
               .agg(*reached, F.count_if(any_step).alias("_any"))
               .where(F.col("_any") > 0))
    rows = []
    for i, s in enumerate(steps, 1):
        rate = (F.lit(None).cast("double") if i == 1 else
                F.when(F.col(f"n{i - 1}") > 0, F.col(f"n{i}").cast("double") / F.col(f"n{i - 1}").cast("double")))
        rows.append(F.struct(F.lit(i).alias("step_order"), F.lit(s).alias("step"),
                             F.col(f"n{i}").alias("sessions"), rate.alias("rate_from_previous")))
    return per_day.select("event_date", F.inline(F.array(*rows)))


def stream_hourly_metrics(silver: DataFrame, allowed_lateness: str = "2 hours") -> DataFrame:
    """Event count and revenue per event hour and type, late arrivals excluded.

    An event counts when it first arrived no later than ``allowed_lateness``
    after the end of its hour.
    """
    hour = F.date_trunc("hour", F.col("event_ts"))
    deadline = hour + F.expr("INTERVAL 1 HOUR") + F.expr(f"INTERVAL {allowed_lateness}")
    counted = (silver.where(F.col("event_ts").isNotNull())
               .withColumn("hour_start", hour)
               .where(F.col("first_msg_time") <= deadline))
    return (counted.groupBy("hour_start", "event_type")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue")))


def malformed_message_audit(messages: DataFrame) -> DataFrame:
    """Per arrival day: malformed, untyped, unknown-type, retried and badly
    timed messages.

    A retry is a valid message whose event id arrived before.  Per day,
    retries = messages carrying an id that day - ids first seen that day, so
    no join back to the first copy is needed.
    """
    decoded = decode_messages(messages).withColumn("arrival_date", F.to_date("msg_time"))
    valid = F.col("is_valid")
    per_day = decoded.groupBy("arrival_date").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(~valid).alias("malformed"),
        F.count_if(valid & ~F.col("type_sent")).alias("missing_type"),
        F.count_if(valid & F.col("type_sent") & ~F.col("event_type").isin(*EVENT_TYPES)).alias("unknown_type"),
        F.count_if(valid & F.col("event_id").isNotNull()).alias("_with_id"),
        F.count_if(valid & parse_event_ts("timestamp_text").isNull()).alias("bad_timestamp"))
    firsts = (decoded.where(valid & F.col("event_id").isNotNull())
              .groupBy("event_id").agg(F.min(F.struct("msg_time", "partition", "offset")).alias("_f"))
              .groupBy(F.to_date(F.col("_f.msg_time")).alias("arrival_date"))
              .agg(F.count(F.lit(1)).alias("_first_ids")))
    return (per_day.join(firsts, "arrival_date", "left")
            .withColumn("retries", (F.col("_with_id") - F.coalesce("_first_ids", F.lit(0))).cast("bigint"))
            .select("arrival_date", "messages", "malformed", "missing_type", "unknown_type", "retries",
                    "bad_timestamp"))


def late_event_audit(silver: DataFrame, late_after_seconds: float = 3600.0) -> DataFrame:
    """Per event day: events that arrived late or early, and the worst delay."""
    delay = seconds_between(F.col("first_msg_time"), F.col("event_ts"))
    return (silver.where(F.col("event_ts").isNotNull()).withColumn("_delay", delay)
            .groupBy("event_date")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_if(F.col("_delay") > late_after_seconds).alias("late_events"),
                 F.count_if(F.col("_delay") < 0).alias("early_events"),
                 F.max("_delay").alias("max_delay_seconds"))
            .withColumn("late_share", F.col("late_events").cast("double") / F.col("events").cast("double")))


def republish_messages(ingested: DataFrame) -> DataFrame:
    """Parsed events as topic messages: key = session id, value = event JSON.

    Keys with NULL values are omitted from the JSON; unknown raw keys are not
    carried.
    """
    props = F.struct("product_id", "price", "order_id", "revenue", "query")
    value = F.to_json(F.struct("event_id", "event_type", "session_id", "user_id",
                               F.col("timestamp_text").alias("timestamp"), "device", "source", "page",
                               props.alias("properties")))
    return ingested.select(F.col("partition").alias("source_partition"),
                           F.col("offset").alias("source_offset"),
                           F.col("session_id").alias("key"), value.alias("value"))


def stream_backlog(messages: DataFrame, commits: DataFrame, limit: int = 10_000) -> DataFrame:
    """Unconsumed messages per consumer group and hour, flagged above ``limit``.

    For each hour H and partition with messages before T = H + 1 hour: end is
    one past the greatest offset before T; committed is the group's latest
    commit before T, else the partition's smallest offset.  The hourly grid is
    generated per partition and filled forward with windows over each
    (group, partition) history, so no range join is needed.
    """
    msgs = messages.select("topic", "partition", "offset",
                           F.date_trunc("hour", F.col("msg_time")).alias("hour"))
    hourly = msgs.groupBy("topic", "partition", "hour").agg(F.max("offset").alias("_hmax"))
    span = msgs.groupBy("topic", "partition").agg(F.min("offset").alias("_min_offset"),
                                                  F.min("hour").alias("_first_hour"))
    topic_end = msgs.groupBy("topic").agg(F.max("hour").alias("_last_hour"))
    grid = (span.join(topic_end, "topic")
            .select("topic", "partition", "_min_offset", "_first_hour",
                    F.explode(F.sequence("_first_hour", "_last_hour", F.expr("INTERVAL 1 HOUR"))).alias("hour")))
    by_partition = Window.partitionBy("topic", "partition").orderBy("hour").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ends = (grid.join(hourly, ["topic", "partition", "hour"], "left")
            .withColumn("end_offset", F.max("_hmax").over(by_partition) + 1)
            .drop("_hmax"))
    groups = commits.select("group_id", "topic").distinct()
    commit_hour = F.date_trunc("hour", F.col("commit_time"))
    per_commit_hour = (commits.join(span.select("topic", "partition", "_first_hour"), ["topic", "partition"])
                       .withColumn("hour", F.greatest(commit_hour, F.col("_first_hour")))
                       .groupBy("group_id", "topic", "partition", "hour")
                       .agg(F.max_by("committed_offset", F.struct("commit_time", "committed_offset"))
                            .alias("_commit")))
    by_group = Window.partitionBy("group_id", "topic", "partition").orderBy("hour").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    lagged = (ends.join(groups, "topic")
              .join(per_commit_hour, ["group_id", "topic", "partition", "hour"], "left")
              .withColumn("committed", F.coalesce(F.last("_commit", ignorenulls=True).over(by_group),
                                                  F.col("_min_offset")))
              .withColumn("lag", F.greatest(F.col("end_offset") - F.col("committed"), F.lit(0))))
    return (lagged.groupBy("group_id", F.col("hour").alias("hour_start"))
            .agg(F.count(F.lit(1)).cast("int").alias("partitions"),
                 F.sum("lag").cast("bigint").alias("total_lag"))
            .withColumn("over_limit", F.col("total_lag") > limit))


def search_terms_daily(silver: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most searched normalised terms per day, with distinct sessions."""
    from lakecart.functions.text import normalize_term
    from lakecart.functions.topk import top_k_per_group

    searches = silver.where((F.col("event_type") == "search") & F.col("event_date").isNotNull())
    # Repeated searches of one session and day are counted map-side first, so
    # the Python normalisation sees each (day, query, session) once.
    repeats = searches.groupBy("event_date", "query", "session_id").agg(F.count(F.lit(1)).alias("n"))
    terms = (repeats.withColumn("term", normalize_term(F.col("query")))
             .where(F.col("term").isNotNull() & (F.col("term") != "")))
    counts = terms.groupBy("event_date", "term").agg(
        F.sum("n").alias("searches"), F.count_distinct("session_id").alias("sessions"))
    ranked = top_k_per_group(counts, ["event_date"], [F.col("searches").desc(), F.col("term").asc()], k)
    return ranked.select("event_date", F.col("_rank").alias("rank"), "term", "searches", "sessions")
