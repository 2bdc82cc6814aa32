"""The six operations reports on the hand-computed fixture, rows in order."""

from decimal import Decimal as D

from storepulse.operators import inventory as inv
from storepulse.operators import sla
from tests.fixture import tables


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_breach_by_store(spark):
    t = tables(spark)
    assert rows(sla.breach_by_store(t["delivery_orders"])) == [
        (3, 1, 1, D("100.00")), (2, 13, 9, D("69.23")), (1, 7, 3, D("42.86")), (None, 1, 0, D("0.00"))]


def test_breach_by_traffic_drops_orders_without_flags(spark):
    t = tables(spark)
    got = sla.breach_by_traffic(t["delivery_orders"], t["dark_stores"], t["weather_traffic_flags"])
    assert rows(got) == [("high", 19, 12, D("63.16")), ("low", 1, 0, D("0.00"))]


def test_repeated_flags_multiply_orders(spark):
    import datetime as dt

    t = tables(spark, extra_flags=[(4, dt.date(2024, 1, 1), "Z1", 13, "low", "Clear")])
    got = sla.breach_by_traffic(t["delivery_orders"], t["dark_stores"], t["weather_traffic_flags"])
    assert rows(got)[1] == ("low", 2, 0, D("0.00"))


def test_breach_by_load_buckets_hours(spark):
    t = tables(spark)
    assert rows(sla.breach_by_load(t["delivery_orders"])) == [
        ("High (13+)", 13, 9, D("69.23")), ("Low (1-5)", 2, 1, D("50.00")),
        ("Medium (6-12)", 6, 3, D("50.00"))]


def test_load_report_equals_rate_over_orders_with_load(spark):
    t = tables(spark)
    per_row = sla.breach_rate(sla.orders_with_load(t["delivery_orders"]), ["load_bucket"])
    assert sorted(rows(per_row)) == sorted(rows(sla.breach_by_load(t["delivery_orders"])))


def test_top_overstocked_puts_null_first_and_hides_unstocked_pairs(spark):
    t = tables(spark)
    got = inv.top_overstocked(t["inventory_stock"], t["order_items"], t["delivery_orders"], t["products"])
    assert [r[:2] + r[4:] for r in rows(got)] == [
        (2, 1, 0, 2, -2, None), (1, 3, 5, 0, 5, D("100.00")), (2, 2, 3, 1, 2, D("66.67")),
        (1, 1, 9, 5, 4, D("44.44")), (1, 2, 2, 3, -1, D("-50.00"))]


def test_top_understocked_is_the_reverse(spark):
    t = tables(spark)
    over = rows(inv.top_overstocked(t["inventory_stock"], t["order_items"], t["delivery_orders"], t["products"]))
    under = rows(inv.top_understocked(t["inventory_stock"], t["order_items"], t["delivery_orders"], t["products"]))
    assert under == list(reversed(over))


def test_store_health_rounds_the_half_cent_tie_up(spark):
    t = tables(spark)
    got = inv.store_health(t["delivery_orders"], t["inventory_stock"], t["order_items"])
    assert rows(got) == [(2, D("69.23"), D("66.67"), D("67.95")), (1, D("42.86"), D("64.81"), D("53.84"))]


def test_store_health_rank(spark):
    t = tables(spark)
    health = inv.store_health(t["delivery_orders"], t["inventory_stock"], t["order_items"])
    assert [(r[0], r[4], r[5], r[6]) for r in rows(inv.store_health_rank(health))] == [
        (2, 1, 1, 1), (1, 2, 2, 2)]


def test_surplus_plus_sold_is_stocked(spark):
    t = tables(spark)
    m = inv.inventory_mismatch(t["inventory_stock"], t["order_items"], t["delivery_orders"], t["products"])
    assert all(r.surplus_units + r.total_sold == r.total_stocked for r in m.collect())


def test_store_capacity_utilisation_weeks_and_odd_capacities(spark):
    import datetime as dt

    from storepulse.schemas import SCHEMAS

    def order(oid, store, day, hour=10):
        at = None if day is None else dt.datetime(2024, 1, day, hour)
        return (oid, 1, store, None, at, at, at, D("1.00"))

    # Saturday 6 and Sunday 7 January fall in the week of Monday 1 January.
    days = [(1, 6)] * 4 + [(1, 7), (1, 8), (1, 8), (2, 8), (3, 8), (4, 9), (None, 8), (1, None)]
    orders = spark.createDataFrame([order(i, s, d) for i, (s, d) in enumerate(days)],
                                   SCHEMAS["delivery_orders"])
    opened = dt.date(2023, 1, 1)
    stores = spark.createDataFrame(
        [(1, "A", "Z1", 2, opened), (1, "A", "Z1", 3, opened), (2, "A", "Z2", 0, opened),
         (3, "A", "Z3", None, opened)], SCHEMAS["dark_stores"])
    monday1, monday8 = dt.date(2024, 1, 1), dt.date(2024, 1, 8)
    assert rows(sla.store_capacity_utilisation(orders, stores)) == [
        (1, monday1, 3, 2, 5, 4, 1, D("133.33")),
        (1, monday8, 3, 1, 2, 2, 0, D("66.67")),
        (2, monday8, 0, 1, 1, 1, 1, None),
        (3, monday8, None, 1, 1, 1, None, None),
        (4, monday8, None, 1, 1, 1, None, None),
    ]
