"""The current-row rule, the stream alerts and the report refresh against
direct computations on rows built here."""

import datetime as dt
import os
from decimal import Decimal


from storepulse.operators.feed import WINNER_ORDER, current_orders
from storepulse.operators.sla import ORDER_COLUMNS
from storepulse.plans.refresh import REPORTS, ops_reports_refresh, read_report
from storepulse.schemas import SCHEMAS

T0 = dt.datetime(2026, 4, 1, 10, 0)


def _winner(rows):
    def key(r):
        d = dict(zip(ORDER_COLUMNS, r))
        return tuple((d[c] is not None, d[c] if d[c] is not None else 0) for c in WINNER_ORDER)
    return max(rows, key=key)


def test_current_row_rule_matches_a_direct_maximum(spark):
    m = dt.timedelta(minutes=1)
    # Made-up feed rows: repeats, an early copy, NULLs in tie-break fields.
    feed = [
        (1, 5, 1, 9, T0, T0 + 15 * m, None, Decimal("10.00")),
        (1, 5, 1, 9, T0, T0 + 15 * m, T0 + 12 * m, Decimal("10.00")),
        (1, 5, 1, 9, T0, T0 + 15 * m, T0 + 12 * m, Decimal("10.00")),
        (2, None, 1, None, T0, T0 + 15 * m, T0 + 20 * m, None),
        (2, 6, 1, None, T0, T0 + 15 * m, T0 + 20 * m, None),
        (2, 6, None, 4, T0, T0 + 15 * m, T0 + 20 * m, Decimal("3.00")),
        (3, 7, 2, 1, T0, T0 + 15 * m, None, None),
        (3, 7, 2, 1, T0 + m, T0 + 16 * m, None, None),
    ]
    got = {tuple(r) for r in current_orders(spark.createDataFrame(feed, SCHEMAS["delivery_orders"])).collect()}
    want = {_winner([r for r in feed if r[0] == oid]) for oid in {r[0] for r in feed}}
    assert got == want


def test_refresh_writes_every_report_in_order(spark, scratch, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    out = {r.report: r.rows_written for r in ops_reports_refresh(spark, root, scratch).collect()}
    assert set(out) == set(REPORTS)
    for name, job in REPORTS.items():
        stored = [tuple(r) for r in read_report(spark, scratch, name).collect()]
        assert stored == [tuple(r) for r in job(spark, root).collect()]
        assert out[name] == len(stored)
    again = {r.report: r.rows_written for r in ops_reports_refresh(spark, root, scratch).collect()}
    assert again == out
