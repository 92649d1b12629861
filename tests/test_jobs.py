"""Laws of the jobs: reruns change nothing, keys survive, backfills resume,
empty loads leave targets alone, streams neither lose nor repeat rows."""

import datetime as dt
import json
import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakecart.plans import jobs, tables
from lakecart.plans.layers import Layers
from lakecart.plans.tables import Source
from lakecart.sources import lake
from lakecart.sources.landing import LANDED_SCHEMAS
from lakecart.streaming import ingest
from lakecart.streaming import jobs as stream_jobs
from lakecart.operators import events

D1, D2, D3 = dt.date(2025, 3, 1), dt.date(2025, 3, 2), dt.date(2025, 3, 3)


def _ts(d, h=10):
    return f"{d.isoformat()} {h:02d}:00:00+00:00"


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    """A small, clean landing zone (made-up store data) whose checks all pass."""
    root = str(tmp_path_factory.mktemp("landing"))
    users = [(f"u{i}", f"user{i}@shop.test", f"user {i}", "de", "Berlin", "2024-01-01T00:00:00.000", True,
              _ts(D1 if i < 3 else D2), _ts(D1 if i < 3 else D2), D1 if i < 3 else D2) for i in range(5)]
    products = [(f"p{i}", f"sku{i}", f"product {i}", "Home", "Kitchen", Decimal("10.00") + i, Decimal("4.00"),
                 5, True, _ts(D1), _ts(D1), D1) for i in range(3)]
    orders, lines = [], []
    for n, (day, user) in enumerate([(D1, "u0"), (D1, "u1"), (D2, "u3"), (D2, "u0"), (D3, "u4"), (D3, "u2")]):
        oid = f"o{n}"
        orders.append((oid, user, "completed", Decimal("30.00"), Decimal("1.00"), Decimal("2.00"), "card", "DE",
                       "DE", "Berlin", _ts(day), _ts(day), day))
        lines.append((f"i{n}", oid, f"p{n % 3}", 3, Decimal("10.00"), Decimal("30.00"), _ts(day),
                      day.isoformat(), day))
    # The first order changes status on the third day.
    orders.append(("o0", "u0", "refunded", Decimal("30.00"), Decimal("1.00"), Decimal("2.00"), "card", "DE", "DE",
                   "Berlin", _ts(D1), _ts(D3, 12), D3))
    tables = {"shop_users": users, "shop_products": products, "shop_orders": orders, "order_lines": lines}
    for name, rows in tables.items():
        spark.createDataFrame(rows, LANDED_SCHEMAS[name]).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    base = dt.datetime(2025, 3, 1, 9)
    msgs = []
    for k in range(30):
        ev = {"event_id": f"e{k}", "event_type": ["page_view", "add_to_cart", "order_placed"][k % 3],
              "session_id": f"s{k % 4}", "user_id": None, "timestamp": (base + dt.timedelta(minutes=20 * k))
              .strftime("%Y-%m-%dT%H:%M:%S.000000Z"), "properties": {"revenue": 5.5}}
        arrival = base + dt.timedelta(minutes=20 * k, seconds=5 if k % 7 else 4 * 3600)
        msgs.append(("clicks", k % 2, k, arrival, f"s{k % 4}", json.dumps(ev)))
    msgs.append(("clicks", 0, 100, base, None, "{broken"))
    msgs.append(("clicks", 1, 101, base + dt.timedelta(hours=2), "s1", msgs[3][5]))  # a producer retry
    spark.createDataFrame(msgs, LANDED_SCHEMAS["event_messages"]).coalesce(1).write.parquet(
        f"{root}/event_messages.parquet")
    spark.createDataFrame([("g", "clicks", 0, 3, base + dt.timedelta(hours=1))],
                          LANDED_SCHEMAS["consumer_commits"]).write.parquet(f"{root}/consumer_commits.parquet")
    return root


def _rows(df, drop=("_processed_at", "_loaded_at")):
    cols = [c for c in df.columns if c not in drop]
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _version(state, dataset, day):
    return {r["dataset"]: r for r in state.record(day)}[dataset]["version"]


def test_daily_batch_rerun_and_keys(spark, landing, tmp_path):
    root = str(tmp_path / "lake")
    first = jobs.daily_batch(spark, landing, root, D1, export_reports=False)
    assert first.ok and first.gate_passed
    state = jobs.Lake(spark, root)
    keys_d1 = {r.user_id: r.user_key for r in spark.read.parquet(_version(state, "dim_users", D1)).collect()}
    before = _rows(lake.read_version(spark, _version(state, "silver_orders", D1)))
    jobs.daily_batch(spark, landing, root, D1, export_reports=False)
    assert _rows(lake.read_version(spark, _version(state, "silver_orders", D1))) == before
    second = jobs.daily_batch(spark, landing, root, D2)
    assert second.ok
    keys_d2 = {r.user_id: r.user_key for r in spark.read.parquet(_version(state, "dim_users", D2)).collect()}
    assert all(keys_d2[u] == k for u, k in keys_d1.items())
    assert min(k for u, k in keys_d2.items() if u not in keys_d1) > max(keys_d1.values())
    counts = {r.dataset: r.rows for r in second.datasets.collect()}
    assert counts["silver_orders"] == 4 and counts["dim_users"] == 5 and counts["fact_orders"] == 4
    assert state.current("fact_orders").count() == 4
    assert spark.table("fact_orders").count() == 4
    assert spark.table("silver_orders").count() == 4
    # Running the first day again keeps its keys, and names still show the second day.
    jobs.daily_batch(spark, landing, root, D1, export_reports=False)
    again = {r.user_id: r.user_key for r in spark.read.parquet(_version(state, "dim_users", D1)).collect()}
    assert again == keys_d1
    assert spark.table("fact_orders").count() == 4


def test_state_after_days_equals_one_run(spark, landing, tmp_path):
    stepped = str(tmp_path / "stepped")
    for day in (D1, D2, D3):
        jobs.daily_batch(spark, landing, stepped, day, export_reports=False)
    single = str(tmp_path / "single")
    jobs.daily_batch(spark, landing, single, D3, export_reports=False)
    a, b = jobs.Lake(spark, stepped), jobs.Lake(spark, single)
    for name in ("silver_orders", "gold_daily_revenue", "mart_customer_ltv", "mart_product_performance"):
        assert _rows(a.current(name)) == _rows(b.current(name)), name
    refunded = a.current("silver_orders").where(F.col("order_id") == "o0").first()
    assert refunded.status == "refunded"
    drop = ("_processed_at", "_loaded_at", "user_key", "order_key", "product_key")
    assert _rows(a.current("fact_orders"), drop) == _rows(b.current("fact_orders"), drop)


def test_merged_picks_equal_full_pick(spark, landing, tmp_path):
    stepped = str(tmp_path / "stepped")
    for day in (D1, D2, D3):
        jobs.daily_batch(spark, landing, stepped, day, export_reports=False)
    full = str(tmp_path / "full")
    jobs.daily_batch(spark, landing, full, D3, export_reports=False, incremental=False)
    a, b = jobs.Lake(spark, stepped), jobs.Lake(spark, full)
    for name in (*jobs.PICK_STATE, *jobs.SILVER_DATASETS):
        assert _rows(a.current(name)) == _rows(b.current(name)), name
    # The merged pick of the third day saw the status change landed that day.
    picked = a.current("latest_orders").where(F.col("order_id") == "o0").first()
    assert picked.status == "refunded" and picked.batch_date == D3
    # The pick tables are kept in the run record but not reported as datasets.
    assert {r["dataset"] for r in a.record(D3)} >= set(jobs.PICK_STATE)


def test_backfill_resumes(spark, landing, tmp_path):
    root = str(tmp_path / "lake")
    jobs.daily_batch(spark, landing, root, D1, export_reports=False)
    state = jobs.Lake(spark, root)
    v1 = _version(state, "silver_orders", D1)
    report = {r.day: r for r in jobs.backfill(spark, landing, root, D1, D3).collect()}
    assert _version(state, "silver_orders", D1) == v1        # the completed day was not run again
    assert [report[d].silver_orders_rows for d in (D1, D2, D3)] == [2, 4, 6]
    assert all(report[d].gate_passed for d in (D1, D2, D3))


def test_load_table_keeps_target_on_empty_batch(spark, tmp_path):
    target = str(tmp_path / "wh")
    rows = spark.createDataFrame([("a", "1")], "k string, v string")
    assert jobs.load_table(spark, rows, target) == 1
    assert jobs.load_table(spark, rows.limit(0), target) == 0
    assert lake.read_current(spark, target).count() == 1


def test_empty_report_keeps_its_header(spark, tmp_path):
    out = str(tmp_path / "report")
    lake.export_report(spark.createDataFrame([], "country string, orders bigint"), out)
    text = "".join(p.read_text() for p in (tmp_path / "report").glob("*.csv"))
    assert text.strip() == "country,orders"


def test_reports_run(spark, landing, tmp_path):
    written = {r.report: r.rows_written for r in
               jobs.analytics_reports(spark, Layers(spark, landing), str(tmp_path / "r"), D3).collect()}
    assert written == {"revenue_30d": 1, "daily_trend": 3, "top_countries": 1, "customer_segments": 1,
                       "wow_growth": 2}


def test_ingest_restart_adds_nothing(spark, landing, tmp_path):
    bronze, ckpt = str(tmp_path / "bronze"), str(tmp_path / "ckpt")
    for _ in range(2):
        q = ingest.start_ingest(ingest.replay_stream(spark, ingest.landed_topic(landing)), bronze, ckpt,
                                available_now=True, flush_time=F.col("msg_time"))
        q.awaitTermination()
    landed = ingest.read_landed_events(spark, bronze)
    assert landed.count() == 31                                # 32 messages, one malformed, retry kept
    assert landed.select("partition", "offset").distinct().count() == 31


def test_streaming_metrics_equal_batch(spark, landing, tmp_path):
    topic = str(tmp_path / "topic")
    # Split the topic into several files so the stream sees several batches.
    (spark.read.parquet(f"{landing}/event_messages.parquet")
     .withColumn("f", F.col("offset") % 3).write.partitionBy("f").parquet(topic))
    messages = spark.read.parquet(topic).drop("f")
    stream = ingest.replay_stream(spark, f"{topic}/*")
    q = stream_jobs.start_hourly_metrics(stream, str(tmp_path / "state"), str(tmp_path / "metrics"),
                                         str(tmp_path / "ckpt"), available_now=True)
    q.awaitTermination()
    streamed = lake.read_current(spark, str(tmp_path / "metrics"))
    batch = events.stream_hourly_metrics(events.silver_events(events.valid_events(messages)))
    assert _rows(streamed) == _rows(batch)
    assert len(lake.list_names(spark, str(tmp_path / "state"))) >= 3


def test_hourly_job_compacts_one_hour(spark, landing, tmp_path):
    bronze = str(tmp_path / "bronze")
    q = ingest.start_ingest(ingest.replay_stream(spark, ingest.landed_topic(landing)), bronze,
                            str(tmp_path / "ckpt"), available_now=True, flush_time=F.col("msg_time"))
    q.awaitTermination()
    msgs = spark.read.parquet(f"{landing}/event_messages.parquet")
    commits = spark.read.parquet(f"{landing}/consumer_commits.parquet")
    hour = dt.datetime(2025, 3, 1, 10)
    first = stream_jobs.hourly_events_job(spark, bronze, msgs, commits, str(tmp_path / "c"), hour).count()
    # A rerun replaces the hour's output instead of adding to it.
    again = stream_jobs.hourly_events_job(spark, bronze, msgs, commits, str(tmp_path / "c"), hour).count()
    landed_in_hour = [r for r in msgs.collect() if r.msg_time.replace(minute=0, second=0, microsecond=0) == hour
                      and r.msg_value and r.msg_value.startswith("{\"")]
    assert first == again == len(landed_in_hour) > 0
    empty = stream_jobs.hourly_events_job(spark, bronze, msgs, commits, str(tmp_path / "c"),
                                          dt.datetime(2024, 1, 1, 0))
    assert empty.count() == 0


def _message(offset, arrival, event_id, session="s1", page="/home"):
    # Made-up clickstream message for the test.
    ev = {"event_id": event_id, "event_type": "page_view", "session_id": session, "user_id": None,
          "timestamp": arrival.strftime("%Y-%m-%dT%H:%M:%S.000000Z"), "page": page}
    return ("clicks", 0, offset, arrival, session, json.dumps(ev) if event_id is not None else
            json.dumps({k: v for k, v in ev.items() if k != "event_id"}))


@pytest.mark.parametrize("backwards", [False, True])
def test_streaming_silver_events_equal_the_batch_table(spark, tmp_path, backwards):
    base = dt.datetime(2025, 3, 1, 9)
    hour = dt.timedelta(hours=1)
    batches = [
        [_message(0, base, "a", page="/first"), _message(1, base + 0.1 * hour, "b"),
         ("clicks", 0, 2, base, None, "{broken"), _message(3, base, None)],
        # A retry of "a" (a different page, so the kept copy shows) and a new event.
        [_message(4, base + 2 * hour, "a", page="/retry"), _message(5, base + 2 * hour, "c")],
        [_message(6, base + 50 * hour, "d")],
        [_message(7, base + 50 * hour, "e")],
        # A retry of "b" two days later, with the time of its sending: the only event of its day if it comes first.
        [_message(8, base + 75 * hour, "b", page="/again")],
    ]
    if backwards:
        batches.reverse()
    topic = str(tmp_path / "topic")
    for n, rows in enumerate(batches):
        spark.createDataFrame(rows, LANDED_SCHEMAS["event_messages"]).coalesce(1).write.parquet(f"{topic}/f{n}")
    state, silver, ckpt = (str(tmp_path / x) for x in ("state", "silver", "ckpt"))
    for _ in range(2):                                          # the restart adds nothing
        q = stream_jobs.start_silver_events(ingest.replay_stream(spark, f"{topic}/*"), state, silver, ckpt, available_now=True)
        q.awaitTermination()
    got = spark.read.parquet(silver)
    pages = sorted((r.event_id, r.page) for r in got.collect())
    assert pages == [("a", "/first"), ("b", "/home"), ("c", "/home"), ("d", "/home"), ("e", "/home")]
    assert set(got.columns) == set(events.SILVER_EVENT_COLUMNS)

    batch = events.silver_events(events.valid_events(spark.read.parquet(f"{topic}/*")))
    cols = events.SILVER_EVENT_COLUMNS
    assert _rows(got.select(*cols)) == _rows(batch.select(*cols))


def test_rows_landed_late_reach_the_next_day(spark, landing, tmp_path):
    root = str(tmp_path / "landing")
    for name in ("shop_users", "shop_products", "shop_orders", "order_lines"):
        spark.read.parquet(f"{landing}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    stepped = str(tmp_path / "stepped")
    jobs.daily_batch(spark, root, stepped, D1, run_extract=False, export_reports=False)
    # An order of the first day (made up) lands only after that day was run.
    late = (spark.read.parquet(f"{landing}/shop_orders.parquet").where(F.col("order_id") == "o1")
            .withColumn("order_id", F.lit("late")))
    late.write.mode("append").parquet(f"{root}/shop_orders.parquet")
    jobs.daily_batch(spark, root, stepped, D2, run_extract=False, export_reports=False)
    full = str(tmp_path / "full")
    jobs.daily_batch(spark, root, full, D2, run_extract=False, export_reports=False, incremental=False)
    rows = _rows(jobs.Lake(spark, stepped).current("silver_orders"))
    assert len(rows) == 5 and rows == _rows(jobs.Lake(spark, full).current("silver_orders"))


def test_extract_isolates_failures_and_replaces_its_day(spark, landing, tmp_path):
    root, zone = str(tmp_path / "landing"), str(tmp_path / "zone")
    for name in ("shop_users", "shop_products", "shop_orders"):
        spark.read.parquet(f"{landing}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    found = {r.table_name: r.rows_extracted for r in jobs.daily_extract(spark, Source(spark, root), zone, D1).collect()}
    assert found == {"orders": 2, "order_items": -1, "users": 3, "products": 3}
    # A rerun that finds no rows leaves none of the earlier ones.
    assert lake.write_json_lines_by_day(spark.read.parquet(f"{root}/shop_users.parquet").limit(0), f"{zone}/users", D1) == 0
    assert spark.read.text(f"{zone}/users/year=2025/month=03/day=01").count() == 0


def test_days_rewrite_only_the_order_dates_they_touch(spark, landing, tmp_path, monkeypatch):
    # All files of this test are new; without this, each day would read them all again as landed late.
    monkeypatch.setattr(jobs, "LATE_MARGIN", dt.timedelta(days=-1))
    root = str(tmp_path / "landing")
    for name in ("shop_users", "shop_products", "shop_orders", "order_lines"):
        spark.read.parquet(f"{landing}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    # On the third day (made up) an order moves to another date, and one without a time lands.
    moved = spark.read.parquet(f"{landing}/shop_orders.parquet").where("order_id IN ('o1', 'o2')").withColumn("batch_date", F.lit(D3))
    moved.withColumns({"updated_at": F.lit(_ts(D3, 13)), "created_at": F.when(F.col("order_id") == "o1", _ts(D2))}).write.mode("append").parquet(
        f"{root}/shop_orders.parquet")
    stepped = str(tmp_path / "stepped")
    for day in (D1, D2, D3):
        jobs.daily_batch(spark, root, stepped, day, run_extract=False, export_reports=False)
    state = jobs.Lake(spark, stepped)
    full = str(tmp_path / "full")
    jobs.daily_batch(spark, root, full, D3, run_extract=False, export_reports=False, incremental=False)
    got, expected = state.current("silver_orders"), jobs.Lake(spark, full).current("silver_orders")
    assert got.dtypes == expected.dtypes
    assert sorted(map(str, (r for r in got.drop("_processed_at").collect()))) == sorted(map(str, expected.drop("_processed_at").collect()))
    assert spark.table("silver_orders").where("order_date IS NULL").count() == 1
    second = lake.list_names(spark, f"{state.table_root('silver_orders')}/{lake.FILES}")[1]
    dates = spark.read.parquet(f"{state.table_root('silver_orders')}/{lake.FILES}/{second}").select("order_date").distinct().collect()
    assert [r.order_date for r in dates] == [D2]
    # The first day is as it was.
    assert {str(r.order_date) for r in lake.read_version(spark, _version(state, "silver_orders", D1)).collect()} == {str(D1)}


def test_keys_hold_when_an_old_day_is_rerun_with_a_late_user(spark, landing, tmp_path):
    root = str(tmp_path / "landing")
    for name in ("shop_users", "shop_products", "shop_orders", "order_lines"):
        spark.read.parquet(f"{landing}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    lake_root = str(tmp_path / "lake")

    def keys(day):
        jobs.daily_batch(spark, root, lake_root, day, run_extract=False, export_reports=False)
        return {r.user_id: r.user_key for r in spark.read.parquet(_version(jobs.Lake(spark, lake_root), "dim_users", day)).collect()}

    first, second = keys(D1), keys(D2)
    # A user of the first day (made up) lands only now.
    late = spark.read.parquet(f"{landing}/shop_users.parquet").where("user_id = 'u0'").withColumns({"user_id": F.lit("late"), "email": F.lit("late@shop.test")})
    late.write.mode("append").parquet(f"{root}/shop_users.parquet")
    again, third = keys(D1), keys(D3)
    assert again == first | {"late": again["late"]} and again["late"] not in second.values()
    assert third == second | {"late": again["late"]}


@pytest.mark.parametrize("backwards", [False, True])
def test_abandoned_carts_in_any_order_of_arrival(spark, tmp_path, backwards):
    # Made-up clickstream: minute, session, type, product, user; "e3" is sent again at the end.
    sent = [(0, "s1", "add_to_cart", "p1", None), (1, "s1", "add_to_cart", "p2", "u1"), (2, "s2", "add_to_cart", "p1", None),
            (3, "s3", "add_to_cart", "p1", "u3"), (4, "s1", "remove_from_cart", "p1", "u2"), (5, "s2", "order_placed", None, None),
            (6, "s3", "remove_from_cart", "p1", None), (7, "s4", "add_to_cart", "p9", None), (3, "s3", "add_to_cart", "p1", "u3")]
    rows = []
    for n, (minute, session, kind, product, user) in enumerate(sent):
        at = dt.datetime(2025, 3, 1, 9, minute)
        event = {"event_id": f"e{minute}", "event_type": kind, "session_id": session, "user_id": user,
                 "timestamp": at.strftime("%Y-%m-%dT%H:%M:%SZ"), "properties": {"product_id": product, "price": 2.5}}
        rows.append(("clicks", 0, n, at + dt.timedelta(hours=n), session, json.dumps(event)))
    files = [rows[:4], rows[4:6], rows[6:]]
    topic = str(tmp_path / "topic")
    for n, part in enumerate(reversed(files) if backwards else files):
        spark.createDataFrame(part, LANDED_SCHEMAS["event_messages"]).coalesce(1).write.parquet(f"{topic}/f{n}")
    for _ in range(2):                                          # the restart adds nothing
        stream_jobs.start_abandoned_carts(ingest.replay_stream(spark, f"{topic}/*"), str(tmp_path / "state"), str(tmp_path / "carts"),
                                          str(tmp_path / "ckpt"), available_now=True).awaitTermination()
    got = lake.read_current(spark, str(tmp_path / "carts"))
    assert [(r.session_id, r.user_id, r.products, r.cart_value, r.last_cart_ts.minute) for r in got.orderBy("session_id").collect()] == [
        ("s1", "u1", 1, Decimal("2.50"), 1), ("s4", None, 1, Decimal("2.50"), 7)]


def test_joins_by_user_need_no_shuffle_of_the_order_mart(spark, landing, tmp_path):
    root = str(tmp_path / "lake")
    assert jobs.daily_batch(spark, landing, root, D3, export_reports=False).ok
    mart = spark.table("mart_fct_orders")
    assert _rows(mart) == _rows(Layers(spark, landing, upto=D3, as_of=D3 + dt.timedelta(days=1)).mart_fct_orders)
    per_user = mart.groupBy("user_id").agg(F.sum("net_amount"))
    assert "Exchange" not in per_user._jdf.queryExecution().executedPlan().toString()
    joined = mart.hint("merge").join(spark.table("dim_users"), "user_id")
    assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert joined.count() == 6


def test_upsert_is_published_at_once_with_its_counts(spark, tmp_path):
    target = str(tmp_path / "table")
    lake.publish_version(spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "k string, v int"), target)
    new = spark.createDataFrame([("a", 5), ("c", 6), ("c", 6), (None, 7)], "k string, v int")
    assert jobs.upsert_table(spark, new, target, ["k"]) == (2, 4)
    assert sorted(map(str, (tuple(r) for r in lake.read_current(spark, target).collect()))) == sorted(
        map(str, [("a", 5), ("b", 3), ("c", 6), ("c", 6), (None, 4), (None, 7)]))
    assert len(lake.list_names(spark, f"{target}/{lake.COMMIT_DIR}")) == 2


def test_ingest_keeps_odd_types_and_logs_malformed_messages(spark, tmp_path, caplog):
    """Made-up messages whose type can't be a folder name."""
    types = ["", "search", "x" * 400, "a/b=c %", "other", " Search"]
    rows = [("clicks", 0, i, dt.datetime(2025, 3, 1), None, json.dumps({"event_type": t})) for i, t in enumerate(types)]
    rows.append(("clicks", 0, 99, dt.datetime(2025, 3, 1), None, "{broken"))
    topic, bronze = str(tmp_path / "topic"), str(tmp_path / "bronze")
    spark.createDataFrame(rows, LANDED_SCHEMAS["event_messages"]).coalesce(1).write.parquet(topic)
    with caplog.at_level("INFO", logger="lakecart.streaming.ingest"):
        query = ingest.start_ingest(ingest.replay_stream(spark, topic), bronze, str(tmp_path / "ckpt"))
        ingest.stop_draining(query)
        for _ in range(50):
            if caplog.messages:
                break
            time.sleep(0.2)
    landed = {r.offset: r.event_type for r in ingest.read_landed_events(spark, bronze).collect()}
    assert landed == dict(enumerate(types))
    assert sum("7 messages, 1 malformed" in m for m in caplog.messages) == 1


def test_product_metrics_are_skipped_without_order_lines(spark, landing, tmp_path):
    other = tmp_path / "landing"
    other.mkdir()
    for name in ("shop_users", "shop_products", "shop_orders"):
        (other / f"{name}.parquet").symlink_to(f"{landing}/{name}.parquet")
    for day in (D1, D2):
        run = jobs.daily_batch(spark, str(other), str(tmp_path / "lake"), day, export_reports=False)
        assert run.ok
        assert {r.dataset for r in run.datasets.collect() if not r.written} == {"silver_order_lines", "gold_product_metrics"}
    assert spark.table("mart_product_performance").count() == 3
    assert jobs.publish_without_failing_rows(spark, str(other), str(tmp_path / "lake"), D2).ok


def test_warehouse_tables_hold_what_was_loaded(spark, landing, tmp_path):
    layers, warehouse = Layers(spark, landing), str(tmp_path / "warehouse")
    sources = jobs.staging_sources(layers)
    counts = {name: rows.count() for name, rows in sources.items()}
    assert counts["stg_orders"] == 6 and counts["stg_users"] == 5
    assert {r.table_name: r.rows_loaded for r in jobs.warehouse_staging_load(spark, layers, warehouse).collect()} == counts
    orders = lake.read_current(spark, f"{warehouse}/stg_orders")
    assert {kind for _, kind in orders.dtypes} == {"string"}
    assert {(r.order_id, r.total_amount) for r in orders.collect()} == {(f"o{i}", "30.00") for i in range(6)}
    # A target whose columns differ is reported and left as it was.
    lake.publish_version(orders.withColumnRenamed("status", "state"), f"{warehouse}/stg_orders")
    again = {r.table_name: r for r in jobs.load_reconcile(spark, layers, warehouse).collect()}
    assert {name for name, r in again.items() if r.reconciled} == set(counts) - {"stg_orders"}
    assert all(r.rows_loaded == r.target_rows == counts[name] for name, r in again.items() if name != "stg_orders")
    assert "state" in lake.read_current(spark, f"{warehouse}/stg_orders").columns


def test_republished_events_carry_the_fields_of_the_messages(spark, landing):
    messages = spark.read.parquet(f"{landing}/event_messages.parquet").collect()
    sent = {(m.partition, m.offset): json.loads(m.msg_value) for m in messages if m.offset != 100}
    found = tables.events_republish_rows(spark, landing).collect()
    assert len(found) == len(sent)
    for row in found:
        event = sent[row.source_partition, row.source_offset]
        assert row.key == event["session_id"]
        assert json.loads(row.value) == {k: v for k, v in event.items() if v is not None}


DRAINED = {
    "silver_events_stream": lambda messages: events.silver_events(events.valid_events(messages)),
    "abandoned_carts": lambda messages: events.abandoned_carts(events.silver_events(events.valid_events(messages))),
    "stream_hourly_metrics": lambda messages: events.stream_hourly_metrics(events.silver_events(events.valid_events(messages))),
    "event_stream_ingest": events.ingest_rows,
}


@pytest.mark.parametrize("job", DRAINED)
def test_all_files_that_wait_are_one_batch(spark, landing, tmp_path, monkeypatch, job):
    topic, out = f"{tmp_path}/event_messages.parquet", str(tmp_path / "out")
    spark.read.parquet(f"{landing}/event_messages.parquet").repartition(3).write.parquet(topic)
    monkeypatch.setattr(stream_jobs, "scratch_dir", lambda *_: out)
    got = getattr(stream_jobs, job)(spark, str(tmp_path))
    expected = DRAINED[job](spark.read.parquet(topic)).select(*got.columns)
    assert _rows(got) == _rows(expected)
    assert [name for name in lake.list_names(spark, f"{out}/checkpoint/commits") if name.isdigit()] == ["0"]


def test_a_day_leaves_out_files_that_an_earlier_day_read(spark, landing, tmp_path):
    root = str(tmp_path / "lake")
    for day in (D1, D2):
        jobs.daily_batch(spark, landing, root, day, run_extract=False, export_reports=False, register=False)
    files = f"{jobs.Lake(spark, root).table_root('silver_orders')}/{lake.FILES}"
    second = spark.read.parquet(f"{files}/{lake.list_names(spark, files)[1]}")
    assert [r.order_date for r in second.select("order_date").distinct().collect()] == [D2]
