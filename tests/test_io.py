"""CSV round trips, raw order CSV parsing, validated loads, resumed loads,
quarantine splits and order upserts on small rows built here."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from storepulse.operators.feed import current_orders
from storepulse.operators.quality import constraint_report
from storepulse.plans import loading, raw_files
from storepulse.plans.merge import read_orders_table, upsert_orders
from storepulse.schemas import SCHEMAS, TABLES
from storepulse.sources import Tables, versioned
from storepulse.sources.csv import read_csv, read_raw_orders_csv, write_csv
from storepulse.sources.folders import write_in_place_of
from tests.fixture import tables


def test_csv_round_trip_keeps_awkward_text(spark, scratch):
    # Made-up product names with commas, quotes, a line break and edge spaces.
    rows = [(1, 'Tea, "green"', " Drinks ", 10, Decimal("1.50"), Decimal("2.00")),
            (2, "Two\nlines", None, None, None, Decimal("0.05"))]
    df = spark.createDataFrame(rows, SCHEMAS["products"])
    write_csv(df, os.path.join(scratch, "p"))
    back = read_csv(spark, os.path.join(scratch, "p"), "products")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_timestamps_keep_microseconds(spark, scratch):
    t = tables(spark)
    write_csv(t["delivery_orders"], os.path.join(scratch, "o"))
    back = read_csv(spark, os.path.join(scratch, "o"), "delivery_orders")
    assert loading.same_rows(back, t["delivery_orders"])


def test_export_reports_equal_round_trips(spark, scratch):
    out = loading.export_tables_csv(tables(spark), scratch)
    got = {r.table_name: (r.rows_written, r.round_trip_equal) for r in out.collect()}
    assert got["delivery_orders"] == (22, True)
    assert all(eq for _, eq in got.values())


def test_a_second_export_is_all_that_readers_find(spark, scratch):
    t = tables(spark)
    loading.export_tables_csv(t, scratch)
    few = {name: df.limit(1) for name, df in t.items()}
    loading.export_tables_csv(few, scratch)
    for name in TABLES:
        assert spark.read.csv(os.path.join(scratch, name), header=True).count() == 1
    assert len(os.listdir(os.path.join(scratch, "_replaced"))) == len(TABLES)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_quoted_line_breaks_survive_at_block_borders(spark, scratch, end):
    # Made-up names with quotes, commas and line breaks, among them one longer than several blocks.
    names = [['Tea, "green"', "Two\nlines", '"', "\n\n", "a\r\nb", 'x"\n"y', "plain", None][i % 8] for i in range(600)]
    names[300] = "long\n" * 400
    with open(os.path.join(scratch, "p.csv"), "w", newline="") as fh:
        fh.write("product_id,product_name,category,shelf_life_days,unit_cost,price" + end)
        for i, name in enumerate(names):
            fh.write(f"{i}," + ("" if name is None else '"' + name.replace('"', '""') + '"') + f",c,,1.00,2.00{end}")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        df = read_csv(spark, os.path.join(scratch, "p.csv"), "products")
        assert df.rdd.getNumPartitions() > 8
        assert {r.product_id: r.product_name for r in df.collect()} == dict(enumerate(names))
        assert df.count() == 600
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_raw_orders_csv(spark, scratch):
    path = os.path.join(scratch, "raw.csv")
    # Made-up rows in the float-typed layout: rider 12.0, nine fractional digits, noisy amounts.
    with open(path, "w") as fh:
        fh.write("order_id,customer_id,store_id,rider_id,order_time,promised_delivery_time,"
                 "actual_delivery_time,order_value\n")
        fh.write("1,7,2,12.0,2026-04-01 10:00:00,2026-04-01 10:15:00,2026-04-01 10:20:01.123456999,"
                 "301.70000000000005\n")
        fh.write("2,,2,,2026-04-01 11:00:00,2026-04-01 11:15:00,,0.125\n")
    got = sorted(read_raw_orders_csv(spark, path).collect())
    assert got[0].rider_id == 12
    assert got[0].actual_delivery_time == dt.datetime(2026, 4, 1, 10, 20, 1, 123456)
    assert got[0].order_value == Decimal("301.70")
    assert got[1].customer_id is None and got[1].rider_id is None
    assert got[1].order_value == Decimal("0.13")


def test_raw_orders_csv_fails_on_bad_value(spark, scratch):
    path = os.path.join(scratch, "bad.csv")
    with open(path, "w") as fh:
        fh.write("order_id,customer_id,store_id,rider_id,order_time,promised_delivery_time,"
                 "actual_delivery_time,order_value\n")
        fh.write("1,7,2,12.5,2026-04-01 10:00:00,2026-04-01 10:15:00,,1.00\n")
    with pytest.raises(Exception):
        read_raw_orders_csv(spark, path).collect()


def _csvs(spark, scratch, t):
    root = os.path.join(scratch, "csv")
    for name in TABLES:
        write_csv(t[name], os.path.join(root, name))
    return root


def test_load_stops_at_first_bad_table(spark, scratch):
    t = tables(spark)
    t["order_items"] = t["order_items"].unionByName(t["order_items"].limit(1))
    csv_root = _csvs(spark, scratch, t)
    out = loading.load_tables(spark, csv_root, os.path.join(scratch, "store"))
    status = [(r.table_name, r.status, r.rows_loaded, r.first_rule) for r in out.collect()]
    assert status[:6] == [(n, "loaded", t[n].count(), None) for n in TABLES[:6]]
    assert status[6] == ("order_items", "rejected", 0, "key")
    assert status[7][1] == "skipped"
    assert loading.read_stored_table(spark, os.path.join(scratch, "store"), "order_items").count() == 0


def test_load_rejects_dangling_reference(spark, scratch):
    t = tables(spark)
    t["riders"] = spark.createDataFrame([(1, 9, None)], SCHEMAS["riders"])
    csv_root = _csvs(spark, scratch, t)
    out = {r.table_name: r for r in loading.load_tables(spark, csv_root, os.path.join(scratch, "s")).collect()}
    assert out["riders"].status == "rejected"
    assert out["riders"].first_rule == "reference"


@pytest.mark.parametrize("price", ["123.456", "100000000.00"])
def test_load_rejects_amounts_that_do_not_fit(spark, scratch, price):
    t = tables(spark)
    t["products"] = t["products"].withColumn("price", F.lit(price))
    csv_root, store = _csvs(spark, scratch, t), os.path.join(scratch, "s")
    out = {r.table_name: r for r in loading.load_tables(spark, csv_root, store).collect()}
    assert (out["products"].status, out["products"].first_rule) == ("rejected", "width")
    assert loading.read_stored_table(spark, store, "products").count() == 0


def test_resume_replaces_a_cut_write_and_is_idempotent(spark, scratch):
    t = tables(spark)
    csv_root = _csvs(spark, scratch, t)
    store = os.path.join(scratch, "store")
    first = read_csv(spark, os.path.join(csv_root, "customers"), "customers")
    version = versioned.new_version()
    versioned.write_data(first, os.path.join(store, "customers"), version)
    versioned.commit(spark, os.path.join(store, "customers"), version, "append", first.count(), source=csv_root)
    partial = read_csv(spark, os.path.join(csv_root, "dark_stores"), "dark_stores").limit(1)
    versioned.write_data(partial, os.path.join(store, "dark_stores"), versioned.new_version())
    one = [tuple(r) for r in loading.load_tables_resume(spark, csv_root, store).collect()]
    two = [tuple(r) for r in loading.load_tables_resume(spark, csv_root, store).collect()]
    assert one == two
    assert ("customers", 22, "loaded") in one and ("dark_stores", 3, "loaded") in one


def test_quarantine_first_rule_and_no_row_in_both(spark, scratch):
    t = tables(spark)
    d = dt.date(2024, 1, 1)
    # Made-up bad condition rows: an out-of-range hour and a misspelt level.
    bad = spark.createDataFrame([(9, d, "Z1", 24, "low", "Clear"), (10, d, "Z1", 5, "HIGH", None)],
                                SCHEMAS["weather_traffic_flags"])
    t["weather_traffic_flags"] = t["weather_traffic_flags"].unionByName(bad)
    t["delivery_orders"] = t["delivery_orders"].unionByName(t["delivery_orders"].limit(2))
    out = {(r.table_name, r.rule): r.rows_quarantined
           for r in loading.quarantine_bad_rows(t, scratch).collect()}
    assert out[("weather_traffic_flags", "domain")] == 2
    clean = loading.read_clean(spark, scratch, "delivery_orders")
    assert clean.count() == 22
    bad = loading.read_quarantine(spark, scratch)
    for name in TABLES:
        kept = loading.read_clean(spark, scratch, name)
        assert kept.count() + bad.where(f"table_name = '{name}'").count() == t[name].distinct().count()


def test_upsert_is_idempotent_and_order_free(spark, scratch):
    t = tables(spark)
    o = t["delivery_orders"]
    # An exact repeat of order 3 and an early copy of order 4 without a delivery time.
    feed = o.unionByName(o.where("order_id = 3")).unionByName(
        o.where("order_id = 4").selectExpr(*[c if c != "actual_delivery_time" else "CAST(NULL AS TIMESTAMP_NTZ) AS actual_delivery_time" for c in o.columns]))
    a, b = feed.where("order_id % 2 = 0"), feed.where("order_id % 2 = 1")
    r1 = os.path.join(scratch, "one")
    r2 = os.path.join(scratch, "two")
    for batch in (a, b, b):
        upsert_orders(batch, r1)
    for batch in (b, a):
        upsert_orders(batch, r2, compact_every=1)
    one, two = read_orders_table(spark, r1), read_orders_table(spark, r2)
    assert loading.same_rows(one, two)
    assert loading.same_rows(one, current_orders(feed))
    assert one.count() == 22
    assert one.where("order_id = 4").first().actual_delivery_time is not None


def test_what_refers_to_a_row_set_aside_is_set_aside(spark, scratch):
    t = tables(spark)
    # Made up: store 2's zone is too long, rider 2 is unknown, and one order comes twice.
    t["dark_stores"] = t["dark_stores"].withColumn("zone", F.when(F.col("store_id") == 2, "Z" * 51).otherwise(F.col("zone")))
    orders = t["delivery_orders"].withColumn("rider_id", F.when(F.col("order_id") == 3, 2))
    t["delivery_orders"] = orders.unionByName(orders.where("order_id = 4"))
    t["products"] = t["products"].withColumn("price", F.when(F.col("product_id") == 3, F.lit("1.005")).otherwise(F.col("price").cast("string")))
    csv_root, out = _csvs(spark, scratch, t), os.path.join(scratch, "out")

    def stored(name):
        return {r[0] for r in Tables(spark, os.path.join(out, "tables")).all()[name].collect()}
    for _ in range(2):   # a second run changes nothing
        health = raw_files.raw_files_to_reports(spark, csv_root, out)
        assert stored("dark_stores") == {1, 3} and stored("products") == {1, 2}
        assert stored("delivery_orders") == {1, 2, 4, 5, 6, 7, 21, 22}
        assert stored("order_items") == {1, 2, 3, 7} and stored("inventory_stock") == {1, 2, 3}
        aside = spark.read.parquet(os.path.join(out, "set_aside", "delivery_orders"))
        assert aside.count() == 14 and {r.table_name for r in aside.collect()} == {"delivery_orders"}
        report = constraint_report(Tables(spark, os.path.join(out, "tables")).all())
        assert report.where("violations > 0").isEmpty()
        assert [r.store_id for r in health.collect()] == [1]
    with pytest.raises(ValueError):
        write_in_place_of(spark, os.path.join(out, "tables"), lambda folder: int("no folder"))
    assert stored("products") == {1, 2}
