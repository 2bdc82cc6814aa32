"""Batch expiry, stock transfers and rider staffing against plain versions, on small tables made up here."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from storepulse.operators import riders, shelf, transfers
from storepulse.schemas import SCHEMAS

DAY = dt.date(2026, 6, 1)


def at(day, hour=12, minute=0, second=0):
    return dt.datetime.combine(DAY, dt.time()) + dt.timedelta(days=day, hours=hour, minutes=minute, seconds=second)


def order(oid, store, placed, delivered=None):
    return (oid, 1, store, 1, placed, placed + dt.timedelta(minutes=15), delivered, Decimal("5.00"))


@pytest.fixture(scope="module")
def data():
    rng = random.Random(11)
    products = [(1, "Milk", "Dairy", 2, None, None), (2, "Rice", "Dry", None, None, None), (3, "Fish", "Fresh", 0, None, None), (4, "Old", "x", -1, None, None)]
    stock, orders, items = [], [], []
    for i in range(160):
        stock.append((i, rng.randint(1, 2), rng.randint(1, 5), DAY + dt.timedelta(days=rng.randrange(12)), rng.choice([3, 8, 20, 0, -4, None]), None))
    for i in range(200):
        orders.append(order(i, rng.choice([1, 2, 2, None]), at(rng.randrange(12), rng.randrange(24))))
        for _ in range(rng.randint(0, 3)):
            items.append((len(items), i, rng.choice([1, 1, 2, 3, 4, 5, None]), rng.choice([1, 2, 3, 0, None]), Decimal("1.00")))
    orders += orders[:30]   # repeated rows
    items += items[:40]
    return products, stock, orders, items


def frames(spark, products, stock, orders, items):
    return {"stock": spark.createDataFrame(stock, SCHEMAS["inventory_stock"]), "products": spark.createDataFrame(products, SCHEMAS["products"]),
            "items": spark.createDataFrame(items, SCHEMAS["order_items"]), "orders": spark.createDataFrame(orders, SCHEMAS["delivery_orders"])}


def test_batches_are_followed_day_by_day(spark, data):
    products, stock, orders, items = data
    until = DAY + dt.timedelta(days=9)
    life = {p[0]: p[3] for p in products}
    placed = {o[0]: (o[2], o[4].date()) for o in orders}
    used = defaultdict(int)
    for n in range(10):
        day = DAY + dt.timedelta(days=n)
        wanted = defaultdict(int)
        for _, oid, product, quantity, _ in set(items):
            if placed[oid][1] == day and quantity and product:
                wanted[placed[oid][0], product] += quantity
        for _, store, product, came, quantity, _ in stock:
            if came == day and (quantity or 0) < 0:
                wanted[store, product] -= quantity
        for (store, product), units in wanted.items():
            usable = [s for s in stock if s[1:3] == (store, product) and (s[4] or 0) > 0 and s[3] <= day
                      and (life.get(product) is None or s[3] + dt.timedelta(days=life[product]) >= day)]
            for s in sorted(usable, key=lambda s: (s[3], s[0])):
                taken = min(units, s[4] - used[s[0]])
                used[s[0]] += taken
                units -= taken
    expected = set()
    for sid, _, product, came, quantity, _ in stock:
        if (quantity or 0) > 0 and came <= until:
            over = life.get(product) is not None and came + dt.timedelta(days=life[product]) < until
            rest = quantity - used[sid]
            expected.add((sid, quantity, used[sid], rest if over else 0, 0 if over else rest))
    found = shelf.batch_expiry(**frames(spark, *data), as_of=until).collect()
    assert {(r.stock_id, r.quantity, r.used_units, r.expired_units, r.left_units) for r in found} == expected
    assert len(found) == len(expected)


def test_accounts_add_up(spark, data):
    products, stock, orders, items = data
    products = [(*p[:4], Decimal("1.25") if p[0] != 2 else None, None) for p in products]
    until = DAY + dt.timedelta(days=9)
    f = frames(spark, products, stock, orders, items)
    charged = sum(5 for o in set(orders) if o[2] and o[4].date() <= until)
    known, unknown = [1, 3, 4], [2, 5, None]
    sold = [(i[2], i[3]) for i in set(items) if i[3] and orders[i[1]][2] and orders[i[1]][4].date() <= until]
    expired = [(r.product_id, r.expired_units) for r in shelf.batch_expiry(**f, as_of=until).collect()]
    assert sum(n for _, n in expired) > 0
    found = shelf.store_accounts(**f, as_of=until).collect()
    assert sum(r.charged for r in found) == charged
    assert sum(r.goods_cost for r in found) == Decimal("1.25") * sum(n for p, n in sold if p in known)
    assert sum(r.waste_cost for r in found) == Decimal("1.25") * sum(n for p, n in expired if p in known)
    assert sum(r.uncosted_units for r in found) == sum(n for p, n in sold + expired if p in unknown)
    assert all(r.profit == r.charged - r.goods_cost - r.waste_cost for r in found)
    assert {(r.store_id, r.month) for r in found} >= {(1, DAY), (2, DAY)}   # and the month before, where stock was no longer usable on arrival


def test_transfers_follow_single_units(spark):
    rng = random.Random(2)
    stores = [(i, rng.choice(["A", "B", None]), f"Z{i}", 1, DAY) for i in range(14)]
    stock = [(i, i % 15, i // 15, DAY, rng.randint(0, 9), None) for i in range(45)]
    orders = [order(i, i, at(0)) for i in range(15)]
    items = [(i, i % 15, i // 15, rng.randint(0, 9), Decimal("1.00")) for i in range(45)]
    expected = defaultdict(int)
    for product in range(3):
        for city in ("A", "B", None):
            balance = {s[0]: stock[15 * product + s[0]][4] - items[15 * product + s[0]][3] for s in stores if s[1] == city}
            line = sorted(balance, key=lambda s: (-abs(balance[s]), s))
            given = [s for s in line for _ in range(balance[s]) if city]
            needed = [s for s in line for _ in range(-balance[s])]
            for k, taker in enumerate(needed):
                expected[product, given[k] if k < len(given) else None, taker] += 1
    f = frames(spark, [], stock, orders, items)
    found = transfers.stock_transfer_plan(f["stock"], f["items"], f["orders"], spark.createDataFrame(stores, SCHEMAS["dark_stores"]))
    assert {tuple(r)[:3]: r.units for r in found.collect()} == dict(expected)


def test_deliveries_are_counted_at_every_moment(spark):
    rng = random.Random(4)
    trips = []
    for i in range(300):
        start = at(0, rng.randrange(5), rng.randrange(60))
        trips.append(order(i, i % 2, start, start + dt.timedelta(minutes=rng.choice([-3, 0, 10, 20, 60, 130]))))
    staff = [(1, 0, None), (2, 0, DAY), (3, 0, DAY + dt.timedelta(days=1)), (4, None, None)]
    peaks = defaultdict(int)
    for store in (0, 1):
        for minute in range(60 * 9):
            now = at(0, 0, minute)
            n = sum(t[2] == store and t[4] <= now < t[6] for t in trips)
            peaks[store, now.replace(minute=0)] = max(peaks[store, now.replace(minute=0)], n)
    found = riders.rider_staffing(spark.createDataFrame(trips + trips[:20], SCHEMAS["delivery_orders"]), spark.createDataFrame(staff, SCHEMAS["riders"])).collect()
    assert {(r.store_id, r.hour_start): r.peak_orders for r in found} == {k: n for k, n in peaks.items() if n}
    assert all(r.riders == (2 if r.store_id == 0 else 0) and r.riders_short == max(0, r.peak_orders - r.riders) for r in found)
