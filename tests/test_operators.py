"""Hand-built cases for thresholds, NULL rules and the choices the tables
cannot exercise; brute-force checks for the operators without SQL."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakecart.functions.dedup import latest_per_key
from lakecart.functions.keys import assign_surrogate_keys
from lakecart.functions.rounding import round_ratio_half_up
from lakecart.functions.text import normalize_text
from lakecart.functions.topk import top_k_per_group
from lakecart.operators import clean, events, merge, quality, staging, star
from lakecart.operators.marts import customer_segment_label, performance_tier, week_label
from lakecart.plans import tables

ORDER_SCHEMA = ("order_id string, user_id string, status string, total_amount decimal(12,2), "
                "discount_amount decimal(10,2), shipping_cost decimal(8,2), payment_method string, "
                "shipping_country string, user_country string, user_city string, created_at string, "
                "updated_at string, batch_date date")
D = dt.date(2025, 6, 1)


def _order(oid, status="completed", total="250.00", disc="50.00", created="2025-06-01 10:00:00+00:00",
           updated="2025-06-01 10:00:00+00:00", batch=D, user="u1"):
    return (oid, user, status, Decimal(total) if total is not None else None,
            Decimal(disc) if disc is not None else None, Decimal("5.00"), "card", "DE", "DE", "Berlin",
            created, updated, batch)


def test_half_up_rounding(spark):
    rows = [(Decimal("0.125"), 1), (Decimal("-0.125"), 1), (Decimal("2.675"), 1), (Decimal("1.00"), 3),
            (Decimal("2.00"), 3), (Decimal("5.00"), 0)]
    df = spark.createDataFrame(rows, "n decimal(10,3), d int")
    got = [r[0] for r in df.select(round_ratio_half_up(F.col("n"), F.col("d"), 3, 2)).collect()]
    assert got == [Decimal("0.13"), Decimal("-0.13"), Decimal("2.68"), Decimal("0.33"), Decimal("0.67"), None]


def test_silver_orders_rules(spark):
    rows = [
        _order("o1", status=" Completed", total="200.00", disc=None),        # padded: unknown; net 200 not high
        _order("o2", status="PENDING"),                                       # pending becomes unknown
        _order("o3", status="shipped", updated="2025-06-01 11:00:00+00:00"),
        _order("o3", status="completed", updated="2025-06-02 11:00:00+00:00", batch=dt.date(2025, 6, 2)),
        _order("o4", status="completed", updated="NaT"),                      # NULL updated is oldest
        _order("o4", status="refunded", updated="2025-06-03 00:00:00+00:00"),
        _order("o5", user=None),                                              # dropped: no user
        _order("o6", created="not a time", total=None),                       # NULL dates, NULL net
    ]
    landed = spark.createDataFrame(rows, ORDER_SCHEMA)
    got = {r.order_id: r for r in clean.silver_orders(landed).collect()}
    assert set(got) == {"o1", "o2", "o3", "o4", "o6"}
    assert got["o1"].status == "unknown" and got["o1"].discount_amount == Decimal("0.00")
    assert got["o1"].net_amount == Decimal("200.00") and got["o1"].is_high_value is False
    assert got["o2"].status == "unknown"
    assert got["o3"].status == "completed"
    assert got["o4"].status == "refunded"
    assert got["o6"].order_date is None and got["o6"].net_amount is None and got["o6"].is_high_value is None
    assert got["o1"].order_week == 22 and got["o1"]._source == "postgres/orders"


def test_silver_users_normalisation(spark):
    # Made-up user rows for the test.
    schema = ("user_id string, email string, full_name string, country string, city string, "
              "signup_date string, is_active boolean, created_at string, updated_at string, batch_date date")
    rows = [("u1", "  MARY@Example.COM ", " mary-jane o'neil", " de ", None, "2026-02-01T00:00:00.000", True,
             "2024-01-01 00:00:00+00:00", "NaT", D),
            ("u2", None, "x", "fr", "Paris", "2024-07-26T00:00:00.000", True, None, None, D),
            ("u3", "\tTab@x.com", "a\tb", None, None, "2024-07-26T00:00:00.000", False, None, None, D)]
    got = {r.user_id: r for r in clean.silver_users(spark.createDataFrame(rows, schema),
                                                     dt.date(2026, 1, 1)).collect()}
    assert set(got) == {"u1", "u3"}
    assert got["u1"].email == "mary@example.com" and got["u1"].country == "DE"
    assert got["u1"].full_name == "Mary-jane O'neil"
    assert got["u1"].days_since_signup == -31 and got["u1"].cohort_month == "2026-02"
    assert got["u3"].email == "\ttab@x.com"


def test_latest_per_key_handles_a_hot_key(spark):
    rows = [("k", i, f"v{i}") for i in range(5000)] + [("j", 1, "a")]
    df = spark.createDataFrame(rows, "k string, o int, v string")
    got = {r.k: r.v for r in latest_per_key(df, ["k"], [F.col("o")]).collect()}
    assert got == {"k": "v4999", "j": "a"}


def test_quality_checks_pass_and_fail(spark):
    good = spark.createDataFrame([("o1", "u1", Decimal("10.00"), "completed", D)],
                                 "order_id string, user_id string, net_amount decimal(13,2), status string, "
                                 "order_date date")
    bad = spark.createDataFrame([("o1", None, Decimal("-1.00"), None, dt.date(2027, 1, 1)),
                                 ("o1", "u2", Decimal("0.00"), "lost", None),
                                 (None, "u3", None, "completed", None),
                                 (None, "u4", None, "completed", None)],
                                "order_id string, user_id string, net_amount decimal(13,2), status string, "
                                "order_date date")
    ok = {r.check_name: r for r in quality.orders_quality_checks(good).collect()}
    assert all(r.passed for r in ok.values()) and len(ok) == 7
    res = {r.check_name: r for r in quality.orders_quality_checks(bad).collect()}
    assert res["order_id_unique"].observed == 2.0      # four rows, two values (NULL counts as one)
    assert res["order_id_not_null"].observed == 2.0
    assert res["net_amount_positive"].observed == 2.0  # NULL passes
    assert res["status_valid_values"].observed == 2.0  # NULL fails
    assert res["user_id_null_rate_under_5pct"].observed == 25.0
    assert res["order_date_not_future"].observed == 1.0
    empty = spark.createDataFrame([], "user_id string, email string")
    users = {r.check_name: r for r in quality.users_quality_checks(empty).collect()}
    assert users["users_not_empty"].passed is False
    gate = quality.quality_gate(quality.orders_quality_checks(good)
                                .unionByName(quality.users_quality_checks(empty))).first()
    assert (gate.passed, gate.checks_run, gate.checks_failed) == (False, 11, 1)


def test_missing_order_id_column_passes_its_checks(spark):
    df = spark.createDataFrame([("u1", Decimal("1.00"), "completed", D)],
                               "user_id string, net_amount decimal(13,2), status string, order_date date")
    res = {r.check_name: r.passed for r in quality.orders_quality_checks(df).collect()}
    assert res["order_id_unique"] and res["order_id_not_null"] and len(res) == 7


def test_segments_and_tiers(spark):
    df = spark.createDataFrame([(Decimal(x),) for x in ("1000.01", "1000.00", "500.00", "100.01", "0")],
                               "r decimal(12,2)")
    assert [r[0] for r in df.select(customer_segment_label(F.col("r"))).collect()] == [
        "VIP", "High Value", "Mid Value", "Mid Value", "Low Value"]
    assert [r[0] for r in df.select(performance_tier(F.col("r"))).collect()] == [
        "Good Seller", "Slow Mover", "Slow Mover", "Slow Mover", "No Sales"]


def test_week_label_uses_calendar_year_with_iso_week(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 1),), (dt.date(2024, 12, 30),), (None,)], "d date")
    assert [r[0] for r in df.select(week_label("d")).collect()] == ["2021-W53", "2024-W01", None]


def test_calendar(spark):
    cal = {r.full_date: r for r in star.dim_date(spark, dt.date(2024, 1, 6), dt.date(2024, 1, 8)).collect()}
    sat, sun, mon = cal[dt.date(2024, 1, 6)], cal[dt.date(2024, 1, 7)], cal[dt.date(2024, 1, 8)]
    assert (sat.day_of_week, sun.day_of_week, mon.day_of_week) == (6, 0, 1)
    assert sat.is_weekend and sun.is_weekend and not mon.is_weekend
    assert sat.date_key == 20240106 and sat.day_name == "Saturday" and sat.month_name == "January"


def test_surrogate_keys_are_stable_and_dense(spark):
    first = spark.createDataFrame([(f"u{i}",) for i in range(50)], "user_id string")
    keyed = assign_surrogate_keys(first, "user_id", "user_key")
    keys = sorted(r.user_key for r in keyed.collect())
    assert keys == list(range(1, 51))
    second = spark.createDataFrame([(f"u{i}",) for i in range(40, 70)], "user_id string")
    again = {r.user_id: r.user_key for r in assign_surrogate_keys(second, "user_id", "user_key", keyed).collect()}
    before = {r.user_id: r.user_key for r in keyed.collect()}
    assert all(again[u] == before[u] for u in again if u in before)
    assert sorted(k for u, k in again.items() if u not in before) == list(range(51, 71))


def test_upsert_and_insert_ignore(spark):
    target = spark.createDataFrame([("a", 1), ("b", 1), (None, 1)], "k string, v int")
    staging_rows = spark.createDataFrame([("b", 2), ("b", 3), (None, 9), ("c", 2)], "k string, v int")
    out = sorted(merge.upsert_by_key(target, staging_rows, ["k"]).collect(), key=lambda r: (str(r.k), r.v))
    assert [(r.k, r.v) for r in out] == [(None, 1), (None, 9), ("a", 1), ("b", 2), ("b", 3), ("c", 2)]
    once = merge.insert_ignore(target, staging_rows, ["k"])
    twice = merge.insert_ignore(once, staging_rows, ["k"])
    assert sorted((str(r.k), r.v) for r in once.collect()) == [("None", 1), ("a", 1), ("b", 1), ("c", 2)]
    assert once.count() == twice.count()


def test_staging_text(spark):
    df = spark.createDataFrame(
        [(Decimal("12.50"), True, dt.date(2024, 1, 2), dt.datetime(2024, 1, 2, 3, 4, 5), 7),
         (None, None, None, dt.datetime(2024, 1, 2, 3, 4, 5, 120000), None)],
        "a decimal(12,2), b boolean, c date, d timestamp, e smallint")
    rows = staging.to_staging_text(df).collect()
    assert tuple(rows[0]) == ("12.50", "true", "2024-01-02", "2024-01-02 03:04:05", "7")
    assert tuple(rows[1]) == (None, None, None, "2024-01-02 03:04:05.120000", None)


def test_message_decoding(spark):
    # Made-up clickstream payloads, deliberately broken in the ways the topic is.
    values = ['{"event_id": "e1", "event_type": "page_view", "properties": {"price": 9.99}}',
              '{"event_id": "e2", "event_type": null, "properties": {"price": "9.99"}}',
              '{"event_id": "e3"}', '{"event_id": "e4", "event_type": "PAGE_VIEW"', '[1, 2]', '', None,
              '"text"', '{"event_id": 5, "event_type": "search", "properties": {"query": "  Hi  There "}}']
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "offset bigint, msg_value string")
    got = {r.offset: r for r in events.decode_messages(df).collect()}
    assert [got[i].is_valid for i in range(len(values))] == [True, True, True, False, False, False, False,
                                                             False, True]
    assert got[0].price == Decimal("9.99") and got[1].price is None
    assert got[1].event_type == "unknown" and got[2].event_type == "unknown"
    assert got[8].event_id is None and got[8].query == "  Hi  There "
    assert normalize_text(got[8].query) == "hi there"


def test_messages_are_parsed_once(spark):
    from lakecart.streaming.ingest import decoded_for_landing

    # Message values made up for the test: one sent twice, one without an id, a broken one and none at all.
    values = ['{"event_id": "e1", "device": "web"}', '{"event_id": "e1", "device": "web"}', '{"device": "app"}', '{"event_id": ', None]
    messages = spark.createDataFrame([(0, i, dt.datetime(2025, 1, 1), v) for i, v in enumerate(values)],
                                     "partition int, offset bigint, msg_time timestamp, msg_value string")
    valid, landed = events.valid_events(messages), decoded_for_landing(messages)
    silver = events.silver_events(valid)
    for df in (valid, landed, silver):
        assert df._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1
    assert sorted(r.offset for r in valid.collect()) == sorted(r.offset for r in landed.collect()) == [0, 1, 2]
    assert [(r.event_id, r.device) for r in silver.collect()] == [("e1", "web")]


def test_first_copies_of_events_make_the_sessions(spark):
    # Events made up for the test. Many are sent again, some with the same arrival but other contents, and any column may be NULL.
    draw, start = random.Random(11), dt.datetime(2025, 1, 1)
    rows = [(draw.choice(["e1", "e2", "e3", "e4", "e5", "e6", "e7", "e8", None]), draw.choice([start, start + dt.timedelta(hours=1), None]),
             draw.choice([0, None]), draw.choice([1, 2, None]), draw.choice(["page_view", "add_to_cart", "order_placed"]),
             draw.choice(["s1", "s2", None]), draw.choice(["u1", "u2", None, None]),
             draw.choice(["2025-01-01T10:00:00Z", "2025-01-01T10:00:00.5Z", "2025-01-01T11:00:00+00:00", "soon", None]),
             draw.choice(["web", "app", None]), draw.choice(["ads", None]), draw.choice(["/a", None]), None, None, None, None, None)
            for _ in range(120)]
    sent = spark.createDataFrame(rows, "event_id string, msg_time timestamp, partition int, offset bigint, event_type string, session_id string, "
                                       "user_id string, timestamp_text string, device string, source string, page string, product_id string, "
                                       "price decimal(12,2), order_id string, revenue decimal(12,2), query string")
    silver = events.silver_events(sent)
    # Each row has its arrival once, not again as an order.
    assert silver._jdf.queryExecution().optimizedPlan().toString().partition("min(struct(")[2].partition(" AS ")[0].count("msg_time#") == 1

    def nulls_first(row):
        return tuple((x is not None, x) if x is not None else (False,) for x in row)

    first = {e: min((r for r in rows if r[0] == e), key=nulls_first) for e in {r[0] for r in rows} - {None}}
    assert {r.event_id: (r.first_msg_time, r.event_type, r.session_id, r.user_id, r.device, r.source, r.page) for r in silver.collect()} == {
        e: (r[1], *r[4:7], *r[8:11]) for e, r in first.items()}
    seconds = {"2025-01-01T10:00:00Z": 0.0, "2025-01-01T10:00:00.5Z": 0.5, "2025-01-01T11:00:00+00:00": 3600.0}
    expected = {}
    for session in {r[5] for r in first.values()} - {None}:
        own = sorted((seconds[r[7]], e, r) for e, r in first.items() if r[5] == session and r[7] in seconds)
        if own:
            kinds = [r[4] for _, _, r in own]
            expected[session] = (next((r[6] for _, _, r in own if r[6]), None), own[-1][0] - own[0][0], len(own), kinds.count("page_view"),
                                 "add_to_cart" in kinds, "order_placed" in kinds, own[0][2][8], own[0][2][9])
    found = events.session_summary(silver).collect()
    assert expected and {r.session_id: (r.user_id, r.duration_seconds, r.events, r.page_views, r.added_to_cart, r.placed_order, r.device, r.source)
                         for r in found} == expected
    assert all((r.last_event_ts - r.first_event_ts).total_seconds() == r.duration_seconds for r in found)


def test_funnel_needs_every_earlier_step(spark):
    rows = [("s1", "page_view"), ("s1", "add_to_cart"), ("s1", "checkout_start"),
            ("s2", "add_to_cart"), ("s2", "checkout_start"), ("s2", "order_placed"),
            ("s3", "page_view")]
    df = spark.createDataFrame([(s, t, D) for s, t in rows], "session_id string, event_type string, event_date date")
    got = {r.step_order: (r.sessions, r.rate_from_previous) for r in events.funnel_metrics(df).collect()}
    assert got == {1: (2, None), 2: (1, 0.5), 3: (1, 1.0), 4: (0, 0.0)}


def test_top_k_per_group_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = [(g, f"t{rnd.randrange(60)}", rnd.randrange(5)) for g in range(4) for _ in range(300)]
    df = (spark.createDataFrame(rows, "g int, term string, w int").groupBy("g", "term")
          .agg(F.sum("w").alias("n")))
    got = {(r.g, r._rank): (r.term, r.n) for r in
           top_k_per_group(df, ["g"], [F.col("n").desc(), F.col("term")], 5).collect()}
    counts = {}
    for g, t, w in rows:
        counts[(g, t)] = counts.get((g, t), 0) + w
    for g in range(4):
        best = sorted(((-n, t) for (gg, t), n in counts.items() if gg == g))[:5]
        assert [got[(g, i + 1)] for i in range(5)] == [(t, -n) for n, t in best]


def test_stream_backlog_matches_brute_force(spark):
    base = dt.datetime(2025, 1, 1)
    msgs = [("t", p, o, base + dt.timedelta(minutes=37 * o + 11 * p)) for p in range(2) for o in range(10)]
    commits = [("g", "t", 0, 4, base + dt.timedelta(hours=2, minutes=5)),
               ("g", "t", 1, 9, base + dt.timedelta(hours=5)),
               ("g", "t", 0, 7, base + dt.timedelta(hours=4, minutes=59))]
    m = spark.createDataFrame(msgs, "topic string, partition int, offset bigint, msg_time timestamp")
    c = spark.createDataFrame(commits, "group_id string, topic string, partition int, committed_offset bigint, "
                                       "commit_time timestamp")
    got = {r.hour_start: (r.partitions, r.total_lag) for r in events.stream_backlog(m, c, 5).collect()}
    first_hour = min(t for *_, t in msgs).replace(minute=0)
    last_hour = max(t for *_, t in msgs).replace(minute=0)
    h = first_hour
    while h <= last_hour:
        end_t = h + dt.timedelta(hours=1)
        parts, lag = 0, 0
        for p in range(2):
            seen = [o for _, pp, o, t in msgs if pp == p and t < end_t]
            if not seen:
                continue
            done = [(t, o) for _, _, pp, o, t in commits if pp == p and t < end_t]
            committed = max(done)[1] if done else min(o for _, pp, o, _ in msgs if pp == p)
            parts += 1
            lag += max(max(seen) + 1 - committed, 0)
        assert got[h] == (parts, lag), h
        h += dt.timedelta(hours=1)
    assert len(got) == int((last_hour - first_hour).total_seconds() // 3600) + 1


def test_approximate_counts_are_close_to_exact(spark, sf001):
    from lakecart.plans import tables

    silver = tables.silver_events(spark, sf001)
    exact_days = {r.event_date: (r.s, r.u) for r in silver.where(F.col("event_date").isNotNull())
                  .groupBy("event_date").agg(F.countDistinct("session_id").alias("s"),
                                             F.countDistinct("user_id").alias("u")).collect()}
    approx_days = {r.event_date: (r.approx_sessions, r.approx_users)
                   for r in tables.approx_daily_visitors(spark, sf001).collect()}
    assert approx_days.keys() == exact_days.keys() and exact_days
    for day, (s, u) in exact_days.items():
        a_s, a_u = approx_days[day]
        assert abs(a_s - s) <= max(1, 0.05 * s) and abs(a_u - u) <= max(1, 0.05 * u)
    views = silver.where((F.col("event_type") == "page_view") & F.col("product_id").isNotNull()
                         & F.col("session_id").isNotNull())
    exact_products = {r.product_id: r.n for r in
                      views.groupBy("product_id").agg(F.countDistinct("session_id").alias("n")).collect()}
    approx_products = {r.product_id: r.approx_view_sessions
                       for r in tables.approx_product_viewers(spark, sf001).collect()}
    assert approx_products.keys() == exact_products.keys() and exact_products
    total_exact = sum(exact_products.values())
    assert abs(sum(approx_products.values()) - total_exact) <= 0.02 * total_exact
    assert all(abs(approx_products[p] - n) <= max(1, 0.05 * n) for p, n in exact_products.items())


def test_first_and_latest_per_key_match_brute_force(spark):
    from lakecart.functions.dedup import first_per_key

    rng = random.Random(7)
    rows = [(rng.choice(["a", "b", "c", None]), rng.choice([None, 1, 2, 3]), rng.choice([None, "x", "y"]))
            for _ in range(400)]
    df = spark.createDataFrame(rows, "k string, o int, v string")

    def order(row):                                   # NULL sorts first, then the value
        return tuple((0, 0) if x is None else (1, x) for x in (row[1], row[2]))

    keys = {r[0] for r in rows}
    want_first = {k: min((r for r in rows if r[0] == k), key=order) for k in keys}
    want_latest = {k: max((r for r in rows if r[0] == k), key=order) for k in keys}
    got_first = {tuple(r) for r in first_per_key(df, ["k"], [F.col("o")]).collect()}
    got_latest = {tuple(r) for r in latest_per_key(df, ["k"], [F.col("o")]).collect()}
    assert got_first == set(want_first.values())
    assert got_latest == set(want_latest.values())


def test_only_whole_json_objects_are_valid_messages(spark):
    # Message values made up for the test.
    values = {'{"event_id":"a"}': True, '\n\t {"event_id":"b"} \r\n': True, '{"event_id":"c"} trailing': False,
              '{"event_id":"d"}{"event_id":"e"}': False, '{"event_id":"f"},{"event_id":"g"}': False, '{"event_id":"i"}], [{"event_id":"j"}': False,
              '{"event_id":"k"},': False, '["h"]': False,
              '{"event_id":': False, '"{}"': False, "{}": True, "": False}
    rows = spark.createDataFrame([(v,) for v in values] + [(None,)], "msg_value string")
    got = {r.msg_value: r.is_valid for r in events.decode_messages(rows).collect()}
    assert got == values | {None: False}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_cleaning_keeps_the_rows_it_has_to(spark, folder, request):
    root = request.getfixturevalue(folder)
    audit = tables.cleaning_row_audit(spark, root).select("entity", "batch_date", "kept_rows")
    expected = tables.cleaning_row_audit_reference(spark, root)
    assert sorted(map(tuple, audit.collect())) == sorted(map(tuple, expected.collect()))
