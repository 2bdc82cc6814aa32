"""Restock decisions against a walk unit by unit, on small tables made up here."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from storepulse.operators import restocking
from storepulse.schemas import SCHEMAS

START = dt.date(2026, 6, 17)
LIFE = {1: None, 2: 0, 3: 2, 4: -1, 5: 40}


def decided(spark, lines):
    """Decisions from (store, product, days after START, quantity) lines, one order each."""
    orders = [(i, 1, store, 1, dt.datetime.combine(START + dt.timedelta(days=day), dt.time(9)), dt.datetime(2026, 7, 9), None, Decimal("5.00"))
              for i, (store, _, day, _) in enumerate(lines)]
    items = [(i, i, product, quantity, Decimal("1.00")) for i, (_, product, _, quantity) in enumerate(lines)]
    products = [(k, "x", "x", v, None, None) for k, v in LIFE.items()]
    return {(r.store_id, r.product_id, (r.day - START).days): r for r in restocking.daily_restock_decisions(
        spark.createDataFrame(items, SCHEMAS["order_items"]), spark.createDataFrame(orders, SCHEMAS["delivery_orders"]),
        spark.createDataFrame(products, SCHEMAS["products"])).collect()}


@pytest.fixture(scope="module")
def lines():
    rng = random.Random(21)
    return [(rng.choice([1, 2, None]), rng.choice([1, 1, 2, 3, 4, 5, 6, None]), rng.randrange(-40, 14), rng.choice([1, 1, 2, 5, 0, None])) for _ in range(2500)
            ] + [(3, 1, 2, 4), (4, 1, -35, 1)]   # the first pair sells nothing before START, the second long before it


def test_shelves_are_sold_oldest_first(spark, lines):
    rows, wanted = decided(spark, lines), defaultdict(int)
    for store, product, day, quantity in lines:
        if store and product and quantity:
            wanted[store, product, day] += quantity
    assert set(rows) == {(s, p, d) for s, p, before in wanted if before < 0 for d in range(14)}
    for store, product in {k[:2] for k in rows}:
        life, shelf = LIFE.get(product), []
        for day in range(14):
            r = rows[store, product, day]
            shelf += [day] * r.restock_units
            sold = min(wanted[store, product, day], len(shelf))
            shelf = shelf[sold:]
            kept = [a for a in shelf if life is None or a + max(life, 0) > day]
            assert (r.demand_units, r.lost_units, r.expired_units, r.left_units) == (
                wanted[store, product, day], wanted[store, product, day] - sold, len(shelf) - len(kept), len(kept))
            shelf = kept


def test_decisions_do_not_know_later_sales(spark, lines):
    known, other = decided(spark, lines), decided(spark, [x if x[2] < 6 else (*x[:3], 30) for x in lines])
    assert all(known[k].restock_units == other[k].restock_units for k in known if k[2] <= 6)
    assert any(known[k].restock_units != other[k].restock_units for k in known)


def test_less_is_lost_than_by_repeating_last_week(spark, lines):
    rows = decided(spark, lines).values()
    ours = sum(r.lost_units + r.expired_units + (r.left_units if r.day == START + dt.timedelta(days=13) else 0) for r in rows)
    assert 0 < ours < 0.5 * sum(r.demand_units for r in rows)
