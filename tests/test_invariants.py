"""Properties that hold on any input: totals add up, results do not depend
on the session time zone or on partitioning, and typed conformance."""

import os

import pytest
from pyspark.sql import functions as F

from storepulse.operators import enrich as en
from storepulse.operators import inventory as inv
from storepulse.operators import sla
from storepulse.plans import jobs
from storepulse.plans.loading import same_rows
from storepulse.schemas import SCHEMAS, conform
from storepulse.sources import Tables


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "odd")


def test_store_totals_add_up(spark, root):
    t = Tables(spark, root)
    by_store = sla.breach_by_store(t.delivery_orders)
    agg = by_store.agg(F.sum("total_orders").alias("n"), F.sum("breached_orders").alias("late")).first()
    assert agg.n == t.delivery_orders.count()
    assert by_store.where(F.col("breached_orders") > F.col("total_orders")).isEmpty()


def test_enrichment_keeps_every_order_row(spark, root):
    t = Tables(spark, root)
    assert en.order_values(t.delivery_orders, t.order_items).count() == t.delivery_orders.count()
    unique_flags = t.weather_traffic_flags.dropDuplicates(["zone", "date", "hour"])
    assert en.orders_with_conditions(t.delivery_orders, t.dark_stores, unique_flags).count() == \
        t.delivery_orders.count()


def test_session_time_zone_does_not_matter(spark, root):
    before = jobs.breach_by_traffic(spark, root).collect()
    late = jobs.late_order_list(spark, root)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert jobs.breach_by_traffic(spark, root).collect() == before
        assert same_rows(jobs.late_order_list(spark, root), late)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_partitioning_does_not_matter(spark, root):
    t = Tables(spark, root)
    a = inv.store_mismatch(t.inventory_stock, t.order_items, t.delivery_orders)
    b = inv.store_mismatch(t.inventory_stock.repartition(7), t.order_items.repartition(3, "product_id"),
                           t.delivery_orders.repartition(5))
    assert same_rows(a, b)


def test_conform_casts_to_declared_types(spark):
    raw = spark.createDataFrame([("7", "Riverside", "12", "2026-04-01", "x")],
                                "store_id string, city string, capacity string, opening_date string, extra string")
    raw = raw.withColumn("zone", F.lit("Z"))
    typed = conform(raw, "dark_stores")
    assert [(f.name, f.dataType) for f in typed.schema.fields] == \
        [(f.name, f.dataType) for f in SCHEMAS["dark_stores"].fields]
    assert typed.first().capacity == 12


def test_capacity_weeks_add_up_in_any_time_zone(spark, root):
    t = Tables(spark, root)
    weeks = jobs.store_capacity_utilisation(spark, root)
    placed = t.delivery_orders.where(F.col("store_id").isNotNull() & F.col("order_time").isNotNull())
    assert weeks.agg(F.sum("total_orders")).first()[0] == placed.count()
    assert weeks.where(F.dayofweek("week_start") != 2).isEmpty()
    before = weeks.collect()
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        assert jobs.store_capacity_utilisation(spark, root).collect() == before
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
