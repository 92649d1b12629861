"""Accounts of one customer, revenue by traffic source and fields of messages, against brute force on made-up rows."""

import datetime as dt
import json
import random
from collections import defaultdict
from decimal import Decimal

from lakecart.operators.attribution import channel_attribution
from lakecart.operators.identities import customer_identities

START = dt.datetime(2025, 1, 1)


def test_long_chains_of_shared_emails(spark):
    order = list(range(40))
    random.Random(3).shuffle(order)
    rows = [(f"u{order[i]:02d}", f"{'  ' if i % 2 else ''}Mail{i + k}@shop.test") for i in range(40) for k in (0, 1)]
    rows += [("v1", None), ("v2", " "), ("v3", ""), ("v4", "own@shop.test"), (None, "mail3@shop.test"), (None, "own@shop.test")]
    found = customer_identities(spark.createDataFrame(rows + rows[:9], "user_id string, email string")).collect()
    assert sorted(map(tuple, found)) == [(f"u{i:02d}", "u00", 40) for i in range(40)] + [(f"v{i}", f"v{i}", 1) for i in range(1, 5)]


def test_revenue_is_shared_among_visits(spark):
    draw = random.Random(5)
    moments = [START + dt.timedelta(hours=12 * draw.randint(0, 40)) for _ in range(260)]
    visits = [(f"s{i}", draw.choice(["a", "a", "b", None]), at, draw.choice(["ads", "mail", None])) for i, at in enumerate(moments[:130])]
    orders = [(f"o{i}", draw.choice(["a", "b", "c", None]), draw.choice(["completed", "completed", "pending"]), draw.choice([at, at, at, None]),
               draw.choice([Decimal("10.00"), Decimal("-3.50"), None])) for i, at in enumerate(moments[130:])]
    expected = defaultdict(lambda: (set(), set(), []))
    for order, user, status, placed, net in orders:
        if user and placed and status == "completed":
            own = [v for v in visits if v[1] == user and placed - dt.timedelta(days=2) <= v[2] <= placed]
            for session, _, _, source in own:
                seen, led_to, shares = expected[source]
                seen.add(session)
                led_to.add(order)
                shares.append(float(net or 0) / len(own))
    found = channel_attribution(
        spark.createDataFrame(orders, "order_id string, user_id string, status string, created_at timestamp, net_amount decimal(13,2)"),
        spark.createDataFrame(visits, "session_id string, user_id string, first_event_ts timestamp, source string"), days=2).collect()
    assert {r.source: (r.visits, r.orders, round(r.revenue, 6)) for r in found} == {
        source: (len(seen), len(led_to), round(sum(shares), 6)) for source, (seen, led_to, shares) in expected.items()}


def test_visits_are_sent_once_a_period(spark):
    # An order and a visit that come twice, a visit without a time and others without a user or an order.
    orders = [("o1", "a", "completed", START, Decimal("9.00")), ("o1", "a", "completed", START, Decimal("9.00")), ("o2", "b", "completed", START, None)]
    visits = [("s1", "a", START, "ads"), ("s1", "a", START, "ads"), ("s2", "a", START - dt.timedelta(days=2), None), ("s3", "a", None, "ads"),
              ("s4", None, START, "mail"), ("s5", "c", START, "mail"), ("s6", "b", START + dt.timedelta(seconds=1), "mail")]
    found = channel_attribution(
        spark.createDataFrame(orders, "order_id string, user_id string, status string, created_at timestamp, net_amount decimal(13,2)"),
        spark.createDataFrame(visits, "session_id string, user_id string, first_event_ts timestamp, source string"), days=2)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    # The points of the time line are made above the first window, so after its shuffle.
    assert plan.index("Generate inline(") < plan.index("collect_set(")
    assert {r.source: (r.visits, r.orders, round(r.revenue, 6)) for r in found.collect()} == {"ads": (1, 2, 6.0), None: (1, 2, 3.0)}
