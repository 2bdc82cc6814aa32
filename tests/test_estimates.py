"""Approximate, sampled and learned results meet their stated error bounds,
checked against brute-force answers on the regular test tables."""

import hashlib
import math
import os
from bisect import bisect_right
from hashlib import md5
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from storepulse.functions import minutes_between
from storepulse.operators import estimates as est
from storepulse.operators import forecast as fc
from storepulse.operators import ids
from storepulse.operators import models
from storepulse.operators import planning
from storepulse.sources import Tables


@pytest.fixture(scope="module")
def t(spark, data_dir):
    return Tables(spark, os.path.join(data_dir, "sf0.01"))


def test_percentiles_within_rank_error(t):
    o = t.delivery_orders
    got = {r.store_id: r for r in est.approx_delivery_percentiles(o).collect()}
    exact = (o.where("store_id is not null and actual_delivery_time is not null")
             .select("store_id", minutes_between("order_time", "actual_delivery_time").alias("m")).collect())
    by_store = {}
    for r in exact:
        by_store.setdefault(r.store_id, []).append(r.m)
    for store, values in by_store.items():
        values.sort()
        n = len(values)
        assert got[store].delivered == n
        for q, v in ((0.5, got[store].p50_minutes), (0.9, got[store].p90_minutes), (0.99, got[store].p99_minutes)):
            lo = min(max(math.ceil((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert values[lo - 1] <= v <= values[hi - 1]


def test_distinct_customers_within_five_percent(t):
    got = est.approx_distinct_customers(t.delivery_orders)
    exact = (t.delivery_orders.where("store_id is not null")
             .groupBy("store_id", F.to_date("order_time").alias("order_date"))
             .agg(F.countDistinct("customer_id").alias("c"), F.countDistinct("order_id").alias("o")))
    for r in got.join(exact, ["store_id", "order_date"]).collect():
        assert r.orders == r.o
        assert abs(r.approx_customers - r.c) <= round(0.05 * r.c)


def test_top_products(t):
    items = t.order_items.where("product_id is not null")
    n = items.count()
    counts = {r.product_id: r["count"] for r in items.groupBy("product_id").count().collect()}
    got = {r.product_id: r.est_lines for r in est.approx_top_products(t.order_items).collect()}
    assert {p for p, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[p] >= 0.009 * n and abs(got[p] - counts[p]) <= 0.001 * n for p in got)


def test_stratified_sample_size_and_membership(t):
    o = t.delivery_orders
    s = est.stratified_order_sample(o)
    sizes = {r.store_id: r["count"] for r in s.groupBy("store_id").count().collect()}
    totals = {r.store_id: r["count"] for r in o.where("store_id is not null").groupBy("store_id").count().collect()}
    assert sizes == {k: min(100, v) for k, v in totals.items()}
    assert s.exceptAll(o).isEmpty()
    again = est.stratified_order_sample(o.repartition(7))
    assert s.exceptAll(again).isEmpty() and again.exceptAll(s).isEmpty()


def test_copies_enter_the_sample_one_by_one(t):
    one = t.delivery_orders.where("store_id is not null").limit(1).withColumns({"order_id": F.lit(-1).cast("bigint"), "store_id": F.lit(1).cast("bigint")})
    others = one.select(*[c for c in one.columns if c != "order_id"], F.explode(F.expr("sequence(1L, 1000L)")).alias("order_id"))
    copies = others.withColumn("order_id", F.lit(-1).cast("bigint"))
    sample = est.stratified_order_sample(others.unionByName(copies)).collect()
    assert len(sample) == 100 and 30 < sum(r.order_id == -1 for r in sample) < 70


def test_sampled_rate_close_to_full_rate(t):
    o = t.delivery_orders
    got = {r.store_id: r for r in est.sampled_breach_by_store(o).collect()}
    full = (o.where("store_id is not null").groupBy("store_id")
            .agg((100.0 * F.count_if(F.col("actual_delivery_time") > F.col("promised_delivery_time")) / F.count("*")).alias("r"))
            .collect())
    for r in full:
        assert abs(got[r.store_id].est_breach_rate_pct - r.r) < 5


def test_store_effects_match_least_squares(t):
    got = {r.store_id: r for r in models.estimate_store_effects(
        t.delivery_orders, t.dark_stores, t.weather_traffic_flags).collect()}
    from storepulse.operators.sla import store_hour_load

    load = store_hour_load(t.delivery_orders.where("store_id is not null"))
    rows = (t.delivery_orders.where("store_id is not null and actual_delivery_time is not null")
            .withColumn("order_date", F.to_date("order_time")).withColumn("order_hour", F.hour("order_time"))
            .join(t.dark_stores.select("store_id", "zone"), "store_id")
            .join(t.weather_traffic_flags.select("zone", F.col("date").alias("order_date"),
                                                 F.col("hour").alias("order_hour"), "traffic_level", "weather"),
                  ["zone", "order_date", "order_hour"])
            .where("traffic_level in ('low','medium','high') and weather is not null")
            .join(load, ["store_id", "order_date", "order_hour"])
            .select("store_id", minutes_between("order_time", "actual_delivery_time").alias("y"),
                    "traffic_level", "weather", "concurrent_orders").collect())
    stores = sorted({r.store_id for r in rows})
    x = np.array([[1.0 if r.store_id == s else 0.0 for s in stores]
                  + [r.traffic_level == "medium", r.traffic_level == "high", r.weather == "Rain",
                     max(0, r.concurrent_orders - 15)] for r in rows], dtype=float)
    y = np.array([r.y for r in rows])
    coef = np.linalg.lstsq(x, y, rcond=None)[0]
    s = coef[:len(stores)]
    n = np.array([sum(1 for r in rows if r.store_id == st) for st in stores])
    s = s - (s * n).sum() / n.sum()
    for st, eff, cnt in zip(stores, s, n):
        assert got[st].rows == cnt
        assert abs(got[st].effect_minutes - eff) < 0.01


def test_delay_model_beats_the_mean(t):
    p = models.fit_delivery_delay_model(t.delivery_orders, t.dark_stores, t.weather_traffic_flags, t.order_items)
    train = (t.delivery_orders.where("store_id is not null and actual_delivery_time is not null")
             .distinct().where(F.col("order_time") < F.lit("2026-06-17").cast("timestamp_ntz"))
             .agg(F.avg(minutes_between("order_time", "actual_delivery_time"))).first()[0])
    r = p.agg(F.avg(F.abs(F.col("predicted_minutes") - F.col("actual_minutes"))).alias("mae"),
              F.avg(F.abs(F.lit(train) - F.col("actual_minutes"))).alias("base")).first()
    assert r.mae <= 0.7 * r.base


def test_breach_model_ranks_and_calibrates(t):
    p = models.breach_risk_model(t.delivery_orders, t.dark_stores, t.weather_traffic_flags, t.order_items)
    rows = p.select("breached", "breach_probability").collect()
    share = (t.delivery_orders.where("store_id is not null and actual_delivery_time is not null").distinct()
             .where(F.col("order_time") < F.lit("2026-06-17").cast("timestamp_ntz"))
             .agg(F.avg((F.col("actual_delivery_time") > F.col("promised_delivery_time")).cast("double"))).first()[0])
    y = np.array([r.breached for r in rows], dtype=float)
    q = np.array([r.breach_probability for r in rows])
    assert ((q >= 0) & (q <= 1)).all()
    pos, neg = q[y == 1], q[y == 0]
    auc = (np.searchsorted(np.sort(neg), pos, side="left").sum()
           + 0.5 * (np.searchsorted(np.sort(neg), pos, side="right") - np.searchsorted(np.sort(neg), pos, side="left")).sum()) / (len(pos) * len(neg))
    assert auc >= 0.75
    assert ((q - y) ** 2).mean() <= 0.9 * ((share - y) ** 2).mean()


def test_forecast_beats_weekly_repeat(t):
    f = fc.demand_forecast(t.order_items, t.delivery_orders)
    daily = fc.daily_units(t.order_items, t.delivery_orders)
    shifted = daily.select("store_id", "product_id", F.col("day").alias("src"), F.col("units").alias("prev"))
    cut = F.lit("2026-06-17").cast("date")
    naive = (f.withColumn("src", F.when(F.col("day") < F.date_add(cut, 7), F.date_sub("day", 7))
                          .otherwise(F.date_sub("day", 14)))
             .join(shifted, ["store_id", "product_id", "src"], "left").fillna(0, ["prev"]))
    r = naive.agg(F.sum(F.abs(F.col("forecast_units") - F.col("actual_units"))).alias("e"),
                  F.sum(F.abs(F.col("prev") - F.col("actual_units"))).alias("b"),
                  F.sum("actual_units").alias("a")).first()
    assert r.e / r.a <= 0.9 * (r.b / r.a)


def test_weighted_draws_match_a_direct_computation(spark, t):
    got = {(r.order_id, r.draw): r.product_id
           for r in planning.weighted_basket_sample(t.delivery_orders.where("order_id <= 40"), t.products).collect()}
    cats = sorted((r.product_id, planning.CATEGORY_WEIGHTS.get(r.category, 0)) for r in t.products.collect())
    total = sum(w for _, w in cats)
    for (oid, i), pid in got.items():
        h = int(hashlib.md5(f"42:{oid}:{i}".encode()).hexdigest()[:8], 16) % total
        before = 0
        for p, w in cats:
            if before <= h < before + w:
                assert p == pid
                break
            before += w
    assert len(got) == 3 * t.delivery_orders.where("order_id <= 40").select("order_id").distinct().count()


def test_dense_ids_do_not_depend_on_partitioning(t):
    a = planning.assign_dense_ids(t.inventory_stock)
    b = planning.assign_dense_ids(t.inventory_stock.repartition(5, "product_id"))
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_expected_breach_agreement_counts(t):
    got = models.expected_breach_agreement(t.delivery_orders, t.dark_stores, t.weather_traffic_flags).collect()
    assert got
    for r in got:
        assert 0 <= r.agreeing_rows <= r.rows
        assert r.expected_breaches <= r.rows and r.actual_breaches <= r.rows
        assert abs(r.agreement_share - r.agreeing_rows / r.rows) < 1e-12
    assert sum(r.agreeing_rows for r in got) / sum(r.rows for r in got) > 0.8


def test_weighted_draws_match_plain_draws(t):
    # Weights derived from customer ids give a catalogue-independent item table
    # with zero-weight rows mixed in.
    items = t.customers.select(F.col("customer_id"), (F.col("customer_id") % 5).alias("w"))
    got = planning.weighted_sample(t.delivery_orders, "order_id", items, "customer_id", "w", 2, 7).collect()
    rows = sorted((r.customer_id, r.w) for r in items.where("w > 0").collect())
    upto = list(accumulate(w for _, w in rows))
    orders = {r.order_id for r in t.delivery_orders.select("order_id").collect()}
    draw = lambda o, i: int(md5(f"7:{o}:{i}".encode()).hexdigest()[:8], 16) % upto[-1]
    assert sorted((r.order_id, r.draw, r.customer_id) for r in got) == sorted(
        (o, i, rows[bisect_right(upto, draw(o, i))][0]) for o in orders for i in (1, 2))


def test_running_totals_match_prefix_sums(t):
    items = t.customers.select("customer_id", (F.col("customer_id") % 5).alias("w"))
    got = {r.customer_id: r.lo for r in ids.running_totals(
        items.repartition(3), [F.col("customer_id").asc()], F.col("w"), "lo").collect()}
    before = 0
    for r in sorted(items.collect(), key=lambda r: r.customer_id):
        assert got[r.customer_id] == before
        before += r.w


def test_quotes_are_short_and_kept(t):
    quotes = models.quote_delivery_promises(t.delivery_orders, t.dark_stores, t.weather_traffic_flags)
    delivered = t.delivery_orders.where("store_id is not null and actual_delivery_time is not null").distinct()
    cutoff = F.lit("2026-06-17").cast("date").cast("timestamp_ntz")
    assert quotes.count() == delivered.where(F.col("order_time") >= cutoff).count()
    kept, mean = quotes.agg(F.avg((F.col("actual_minutes") <= F.col("promise_minutes")).cast("int")), F.avg("promise_minutes")).first()
    minutes = F.timestamp_diff("MICROSECOND", F.col("order_time"), F.col("actual_delivery_time")) / 60e6
    single = delivered.where(F.col("order_time") < cutoff).agg(F.ceil(F.percentile(minutes, F.lit(0.9)))).first()[0]
    assert kept >= 0.87 and mean <= 0.9 * single
    at_once = F.when((F.col("order_time") >= cutoff) & F.col("actual_delivery_time").isNotNull(), F.col("order_time")).otherwise(
        F.col("actual_delivery_time"))
    blind = models.quote_delivery_promises(t.delivery_orders.withColumn("actual_delivery_time", at_once), t.dark_stores, t.weather_traffic_flags)
    quoted = quotes.select("order_id", F.col("promise_minutes").alias("p"))
    assert blind.join(quoted, "order_id").where("promise_minutes <> p").isEmpty()   # no quote depends on its own delivery
