"""One planted violation per kind of constraint is found and counted."""

import datetime as dt
from decimal import Decimal

from storepulse.operators import quality as qa
from storepulse.schemas import SCHEMAS
from tests.fixture import tables


def _counts(df):
    return {(r.table_name, r.rule): r.violations for r in df.collect()}


def test_clean_fixture_has_no_violations_but_references(spark):
    t = tables(spark)
    assert set(_counts(qa.check_primary_keys(t)).values()) == {0}
    fk = _counts(qa.check_foreign_keys(t))
    assert fk[("order_items", "product_id -> products.product_id")] == 0
    assert len(fk) == 8


def test_planted_violations(spark):
    t = tables(spark)
    d = dt.date(2024, 1, 1)
    t["customers"] = t["customers"].unionByName(spark.createDataFrame(
        [(101, "North"), (None, "x" * 51)], SCHEMAS["customers"]))
    t["riders"] = spark.createDataFrame([(1, 77, d), (2, None, d)], SCHEMAS["riders"])
    t["weather_traffic_flags"] = t["weather_traffic_flags"].unionByName(spark.createDataFrame(
        [(8, d, "Z1", 24, "severe", "Clear"), (9, d, "Z1", None, None, None)], SCHEMAS["weather_traffic_flags"]))
    t["order_items"] = t["order_items"].unionByName(spark.createDataFrame(
        [(99, 1, 1, 1, Decimal("99999999.99"))], SCHEMAS["order_items"]))
    report = {(r.check, r.table_name, r.rule): r.violations for r in qa.constraint_report(t).collect()}
    assert len(report) == 31
    assert report[("primary_key", "customers", "primary_key")] == 2
    assert report[("foreign_key", "riders", "store_id -> dark_stores.store_id")] == 1
    assert report[("domain", "weather_traffic_flags", "hour between 0 and 23")] == 1
    assert report[("domain", "weather_traffic_flags", "traffic_level in (low, medium, high)")] == 1
    assert report[("width", "customers", "city length <= 50")] == 1
    assert report[("width", "order_items", "price_at_order fits numeric(10,2)")] == 0


def test_money_misfit_on_raw_values(spark):
    df = spark.createDataFrame([("123.456",), ("100000000",), ("12.50",), (None,)], "v string")
    from pyspark.sql import functions as F

    assert df.where(qa.money_misfit(F.col("v"), df.schema["v"].dataType)).count() == 2
