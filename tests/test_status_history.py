"""Status periods, daily backlogs and overdue shipments against plain Python, however events are delivered."""
import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from ordermill.plans.history import merge_history, standing_orders, status_changes, status_periods, stored_periods
from ordermill.session import scratch_folder
from ordermill.sources.tables import TableStore
from ordermill.streaming.statuses import stream_overdue_shipments

COLUMNS = "update_id long, orderid string, new_status string, changed_at timestamp_ntz, received_at timestamp_ntz, source string, note string"
START = dt.datetime(2024, 1, 1)


def made_up_events(n=400):
    """Events of 40 orders at few distinct times, so that ties, repeats and midnights are common."""
    choose = random.Random(5)
    statuses = ["Shipped", " shipped ", "DELIVERED", "Returned", "Shipped", None, " \t", " Pending"]
    events = [(i, choose.choice([f"o{choose.randrange(40)}", None] if i % 50 == 0 else [f"o{choose.randrange(40)}"]), choose.choice(statuses),
               START + dt.timedelta(hours=12 * choose.randrange(80)), START, "ops_console", None) for i in range(n)]
    return events + choose.sample(events, 60)


def expected_periods(events):
    last = {}
    for u, order, status, at, *_ in events:
        status = (status or "").strip()
        if order and status:
            last[order, at] = max(last.get((order, at), (-1, "")), (u, status.capitalize()))
    periods = []
    for order in {o for o, _ in last}:
        runs = []
        for (_, at), (u, status) in sorted(x for x in last.items() if x[0][0] == order):
            if not runs or runs[-1][0] != status:
                runs.append((status, at, u))
        ends = [at for _, at, _ in runs[1:]] + [None]
        periods += [(order, status, at, end, end is None, u) for (status, at, u), end in zip(runs, ends)]
    return sorted(periods, key=str)


@pytest.fixture(scope="module")
def events():
    return made_up_events()


def test_history_is_the_same_for_any_deliveries(spark, events):
    shuffled = random.Random(1).sample(events, len(events))
    deliveries = [("a", shuffled[:200]), ("b", shuffled[150:]), ("a", shuffled[:200]), ("none", [])]
    store = TableStore(spark, scratch_folder(spark, "history-test"))
    assert stored_periods(store).count() == 0
    for name, rows in deliveries:
        merge_history(store, spark.createDataFrame(rows, COLUMNS), name, buckets=4)
    assert sorted(map(tuple, stored_periods(store).collect()), key=str) == expected_periods(events)


def test_a_late_event_splits_a_closed_period_and_leaves_other_buckets_alone(spark):
    def event(i, order, status, day):
        return i, order, status, START + dt.timedelta(days=day), START, "returns_desk", None

    store = TableStore(spark, scratch_folder(spark, "late-test"))
    first = [event(1, "x", "Shipped", 1), event(2, "x", "Shipped", 5), event(3, "x", "Delivered", 9)] + [event(10 + i, f"y{i}", "Shipped", 1) for i in range(30)]
    merge_history(store, spark.createDataFrame(first, COLUMNS), "monday")
    files = lambda: {f for f in store.read("status_periods").inputFiles()}
    before = files()
    merge_history(store, spark.createDataFrame([event(4, "x", "Returned", 3)], COLUMNS), "tuesday")
    found = stored_periods(store).where("orderid = 'x'").orderBy("valid_from").collect()
    assert [(r.status, r.valid_from.day, r.valid_to and r.valid_to.day) for r in found] == [
        ("Shipped", 2, 4), ("Returned", 4, 6), ("Shipped", 6, 10), ("Delivered", 10, None)]
    # One bucket's file is new.
    assert len(before - files()) == len(files() - before) == 1 and len(before) > 10


def test_daily_backlog_counts_every_order_and_day(spark, events):
    # The last event leaves a gap of days without any.
    events = events + [(9_999, "o1", "Pending", START + dt.timedelta(days=60, hours=1), START, "ops_console", None)]
    periods = expected_periods(events)
    want = {}
    for i in range(61):
        midnight = START + dt.timedelta(days=i + 1)
        for _, status, begin, end, _, _ in periods:
            if begin < midnight and (end is None or end >= midnight):
                want.setdefault(((START + dt.timedelta(days=i)).date(), status), []).append((midnight - begin) / dt.timedelta(days=1))
    got = standing_orders(status_periods(status_changes(spark.createDataFrame(events, COLUMNS)))).collect()
    assert {(r.day, r.status): r.orders for r in got} == {k: len(v) for k, v in want.items()}
    assert all(r.mean_age_days == pytest.approx(sum(want[r.day, r.status]) / r.orders) for r in got)


def test_no_events(spark):
    none = status_periods(status_changes(spark.createDataFrame([], COLUMNS)))
    assert none.count() == 0 and standing_orders(none).count() == 0


def test_overdue_alerts_survive_restarts_and_late_changes(spark, events):
    root = tempfile.mkdtemp(prefix="overdue-")
    folder, sink, checkpoint = (os.path.join(root, d) for d in ("in", "sink", "ck"))

    def deliver(rows):
        spark.createDataFrame(rows, COLUMNS).coalesce(1).write.mode("append").parquet(folder)
        found = stream_overdue_shipments(spark, folder, spark.createDataFrame([], COLUMNS).schema, sink, checkpoint)
        return {r.orderid: (r.shipped_at, r.waiting_days) for r in found.collect()}

    def expected(rows):
        valid = [(at, u, o, s.strip()) for u, o, s, at, *_ in rows if o and (s or "").strip()]
        now = max(valid)[0]
        current = {o: (at, s) for at, _, o, s in sorted(valid)}
        return {o: (at, (now - at).days) for o, (at, s) in current.items() if s.lower() == "shipped" and now - at > dt.timedelta(days=14)}

    shuffled = random.Random(2).sample(events, len(events))
    assert deliver(shuffled[:250]) == expected(shuffled[:250]) != {}
    assert deliver(shuffled[200:]) == (alerts := expected(events)) != {}
    # A change that comes late, and is older than the clock, withdraws an alert.
    order, (shipped, _) = min(alerts.items())
    late = (5_000, order, "Delivered", shipped + dt.timedelta(hours=1), START, "carrier_feed", None)
    assert deliver([late]) == {o: a for o, a in alerts.items() if o != order}
