"""Linking of tool calls with their results in conversations, in an order that respects their references."""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecart.session import scratch_dir

_KINDS = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "object": dict, "array": list}


def _references(value) -> list[str]:
    """Identifiers of calls whose results an argument uses, written as ``{"$result": id}``."""
    if isinstance(value, dict):
        own = [value["$result"]] if isinstance(value.get("$result"), str) else []
        return own + [x for v in value.values() for x in _references(v)]
    return [x for v in value for x in _references(v)] if isinstance(value, list) else []


def check_arguments(text: str | None, schema: dict | None) -> tuple[str | None, str | None, list[str]]:
    """Canonical JSON of a call's arguments, what is wrong with them, and the calls that they refer to.

    ``schema`` is an object schema with ``properties``, each with a ``type``, and ``required``.
    """
    try:
        value = json.loads(text or "")
    except ValueError:
        return None, "not JSON", []
    if not isinstance(value, dict):
        return None, "not an object", []
    canonical = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    refers = sorted(set(_references(value)))
    if schema is None:
        return canonical, "unknown tool", refers
    known = schema.get("properties", {})
    for name in sorted({*schema.get("required", []), *value}):
        if name not in value:
            return canonical, f"{name} is missing", refers
        if name not in known:
            return canonical, f"{name} is unknown", refers
        given = value[name]
        kind = known[name].get("type")
        fits = isinstance(given, _KINDS.get(kind, object)) and (kind == "boolean" or not isinstance(given, bool) or kind is None)
        if not fits and not (isinstance(given, dict) and "$result" in given):
            return canonical, f"{name} is not of type {kind}", refers
    return canonical, None, refers


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row for each call, with its result, its place in the order and one canonical JSON message, and one for
    each result without a call.

    ``calls`` has ``conv_id``, ``turn``, ``call_id``, ``name`` and ``arguments``; ``results`` has ``conv_id``,
    ``call_id`` and ``content``. Calls and results meet by conversation and identifier; of repeated calls
    the first turn counts, of repeated results the smallest text. ``step`` is 0 for calls that use no other
    result, else one more than the largest step of those that they use. ``error`` says why a call can't be
    used: faulty arguments, no result, or a reference that leads nowhere or in a circle (no ``step`` then).
    Results without a call have the error "no call", and neither ``turn``, ``name`` nor ``step``.
    """
    spark = calls.sparkSession
    path = scratch_dir(spark, "calls")

    def check(names: pa.Array, texts: pa.Array) -> pa.Array:
        found = [check_arguments(text, schemas.get(name)) for name, text in zip(names.to_pylist(), texts.to_pylist())]
        return pa.StructArray.from_arrays(
            [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.string()),
             pa.array([x[2] for x in found], pa.list_(pa.string()))], names=["canonical", "fault", "uses"])

    checked = F.arrow_udf(check, "canonical string, fault string, uses array<string>")
    link = ["conv_id", "call_id"]
    named = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    asked = calls.filter(named).select(*link, F.struct("turn", "name", "arguments").alias("call"))
    answers = results.select(*link, "content", F.lit(True).alias("answered"))
    # Results that name no call have nothing in common, so each text stays a row of its own.
    (asked.unionByName(answers, allowMissingColumns=True).groupBy(*link, F.when(~named, F.col("content")).alias("_unnamed"))
     .agg(F.min("call").alias("call"), F.min("content").alias("content"), F.max("answered").alias("answered"))
     .select(*link, "call.*", "content", "answered", F.col("call").isNotNull().alias("called"))
     .withColumn("checked", checked("name", "arguments"))
     .select(*link, "turn", "name", "content", "checked.*", "answered", "called").write.parquet(f"{path}/calls"))
    linked = spark.read.parquet(f"{path}/calls")

    # Calls whose references all have a step get the next one, until no more do.
    uses = linked.select(*link, F.explode("uses").alias("used"))
    steps = linked.filter("called AND size(uses) = 0").select(*link)
    steps.withColumn("step", F.lit(0)).write.parquet(f"{path}/steps/level=0")
    level = 0
    while True:
        placed = spark.read.parquet(f"{path}/steps").select(*link, "step")
        waiting = uses.join(placed, link, "left_anti")
        ready = (waiting.join(placed.withColumnRenamed("call_id", "used"), ["conv_id", "used"], "left").groupBy(*link)
                 .agg(F.max("step").alias("step"), F.count_if(F.col("step").isNull()).alias("open"))
                 .filter("open = 0").select(*link, (F.col("step") + 1).alias("step")))
        level += 1
        ready.write.parquet(f"{path}/steps/level={level}")
        if spark.read.parquet(f"{path}/steps/level={level}").isEmpty():
            break
    placed = spark.read.parquet(f"{path}/steps").select(*link, "step")
    error = F.coalesce(F.when(~F.col("called"), "no call"), "fault", F.when(F.col("answered").isNull(), "no result"),
                       F.when(F.col("step").isNull(), "unresolved reference"))
    message = F.concat(F.lit('{"arguments":'), F.coalesce("canonical", F.lit("null")), F.lit(',"id":'), _quoted("call_id"),
                       F.lit(',"name":'), _quoted("name"), F.lit(',"result":'), _quoted("content"), F.lit("}"))
    return (linked.join(placed, link, "left")
            .select(*link, "turn", "step", "name", error.alias("error"), message.alias("message")))


def _quoted(name: str) -> Column:
    """A column of text as a JSON string, or null."""
    inner = F.to_json(F.struct(F.col(name).alias("x")), {"ignoreNullFields": "false"})
    return F.substring(inner, F.lit(6), F.length(inner) - 6)
