"""Shift rosters, level shifts and bucketed tables, on small inputs made up here."""

import datetime as dt
import itertools
import random

import numpy as np

from storepulse.operators import rosters
from storepulse.operators.inventory import demand_totals
from storepulse.plans.buckets import store_by_order
from storepulse.plans.loading import same_rows
from storepulse.schemas import SCHEMAS
from tests.fixture import tables


def covered(starts, length):
    return [sum(starts[(h - i) % len(starts)] for i in range(length)) for h in range(len(starts))]


def test_no_roster_has_fewer_shifts():
    rng = random.Random(3)
    for _ in range(60):
        hours, length = rng.randint(4, 7), rng.randint(2, 4)
        needed = [rng.choice([0, 0, 1, 2]) for _ in range(hours)]
        fewest = min(sum(s) for s in itertools.product(range(3), repeat=hours) if all(a >= b for a, b in zip(covered(s, length), needed)))
        found = rosters.fewest_shifts(needed, length)
        assert min(found) >= 0 and sum(found) == fewest
        assert all(a >= b for a, b in zip(covered(found, length), needed))


def test_every_peak_is_staffed_around_the_week(spark):
    monday = dt.datetime(2026, 6, 1)
    trips = [(i, 1, i % 2, 1, t, t, t + dt.timedelta(minutes=50), None)
             for i in range(500) for t in [monday + dt.timedelta(minutes=(i * i * 37) % (14 * 1440))]]
    orders = spark.createDataFrame(trips, SCHEMAS["delivery_orders"])
    rows = rosters.rider_shift_plan(orders, spark.createDataFrame([], SCHEMAS["riders"])).collect()
    assert len(rows) == 2 * 168
    for store in (0, 1):
        plan = sorted((r.hour_of_week, r.riders_needed, r.riders_starting, r.riders_on_shift) for r in rows if r.store_id == store)
        assert [p[3] for p in plan] == covered([p[2] for p in plan], 8)
        assert all(p[3] >= p[1] for p in plan) and max(p[1] for p in plan) > 1


def test_lasting_shifts_are_found_and_noise_is_not(spark):
    rng = np.random.default_rng(5)
    total = rng.integers(40, 80, 90)
    rate = np.where(np.arange(90) < 30, 0.1, np.where(np.arange(90) < 60, 0.35, 0.15))
    found = rosters.level_shifts(rng.binomial(total, rate), total)
    assert len(found) == 2 and abs(found[0] - 30) <= 2 and abs(found[1] - 60) <= 2
    assert sum(len(rosters.level_shifts(rng.binomial(total, 0.2), total)) for _ in range(50)) <= 2
    start = dt.datetime(2026, 4, 1)
    rows = [(i, 1, 1, 1, t, t, t + dt.timedelta(minutes=1) if i % 10 < (2 if day < 20 else 7) else t, None)
            for i in range(4000) for day in [i // 100] for t in [start + dt.timedelta(days=day)]]
    shifts = rosters.breach_level_shifts(spark.createDataFrame(rows, SCHEMAS["delivery_orders"])).collect()
    assert [tuple(r) for r in shifts] == [(1, dt.date(2026, 4, 21), 20.0, 70.0)]


def test_bucketed_lines_meet_their_orders_without_a_shuffle(spark, scratch):
    t = tables(spark)
    spark.sql("CREATE DATABASE IF NOT EXISTS bucket_test")
    store_by_order(t, scratch, "bucket_test", buckets=4)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sold = demand_totals(spark.table("bucket_test.order_items"), spark.table("bucket_test.delivery_orders"))
        plan = sold._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "hashpartitioning(order_id" not in plan
        assert same_rows(sold, demand_totals(t["order_items"], t["delivery_orders"]))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        spark.sql("DROP DATABASE bucket_test CASCADE")
