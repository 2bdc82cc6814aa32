"""A small hand-computed set of tables (made up for the tests).

Everything happens on 2024-01-01 and every promise is 15 minutes after the
order.  Store 1 has six orders in hour 12 (a medium hour) and one at 13:00;
store 2 has thirteen in hour 18 (a high hour); store 3 one at 09:00 with no
condition record and no stock; one order has no store.
"""

import datetime as dt
from decimal import Decimal

from storepulse.schemas import SCHEMAS

DAY = dt.datetime(2024, 1, 1)


def _order(oid, store, at, minutes):
    placed = DAY + at
    promised = placed + dt.timedelta(minutes=15)
    actual = None if minutes is None else placed + minutes
    return (oid, 100 + oid, store, None, placed, promised, actual, Decimal("10.00"))


def orders_rows():
    rows = []
    deliver = [dt.timedelta(minutes=20), dt.timedelta(minutes=16), dt.timedelta(minutes=15),
               dt.timedelta(minutes=10), None, dt.timedelta(minutes=15, microseconds=1)]
    for i, d in enumerate(deliver):
        rows.append(_order(i + 1, 1, dt.timedelta(hours=12, minutes=10 * i), d))
    rows.append(_order(7, 1, dt.timedelta(hours=13), dt.timedelta(minutes=10)))
    for oid in range(8, 21):
        minutes = 25 if oid <= 16 else 10
        rows.append(_order(oid, 2, dt.timedelta(hours=18, minutes=oid - 8), dt.timedelta(minutes=minutes)))
    rows.append(_order(21, 3, dt.timedelta(hours=9), dt.timedelta(minutes=30)))
    rows.append(_order(22, None, dt.timedelta(hours=9), dt.timedelta(minutes=10)))
    return rows


def tables(spark, extra_flags=()):
    d = DAY.date()
    stores = [(1, "North", "Z1", 100, d), (2, "North", "Z2", 100, d), (3, "South", "Z3", 100, d)]
    products = [(1, "Milk 1 l", "Dairy", 5, Decimal("1.00"), Decimal("2.00")),
                (2, "Rice 1 kg", "Staples", 365, Decimal("1.00"), Decimal("2.00")),
                (3, "Bread", "Bakery", 3, Decimal("1.00"), Decimal("2.00"))]
    flags = [(1, d, "Z1", 12, "high", "Clear"), (2, d, "Z1", 13, "low", "Rain"),
             (3, d, "Z2", 18, "high", "Clear"), *extra_flags]
    lines = [(1, 1, 1, 3), (2, 2, 1, 2), (3, 1, 2, 3), (4, 8, 1, 2), (5, 8, 2, 1), (6, 9, 3, 1), (7, 21, 1, 1)]
    items = [(i, o, p, q, Decimal("2.00")) for i, o, p, q in lines]
    restocks = [(1, 1, 4), (1, 1, 5), (1, 2, 2), (1, 3, 5), (2, 1, 0), (2, 2, 3)]
    stock = [(i + 1, s, p, d, q, f"B{i + 1}") for i, (s, p, q) in enumerate(restocks)]
    customers = [(100 + i, "North") for i in range(1, 23)]
    riders = [(1, 1, d)]
    data = {
        "customers": customers, "dark_stores": stores, "products": products, "riders": riders,
        "inventory_stock": stock, "delivery_orders": orders_rows(), "order_items": items,
        "weather_traffic_flags": flags,
    }
    return {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in data.items()}
