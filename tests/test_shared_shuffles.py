"""Large tables are shuffled once where several steps need them by the same key."""

import os

from storepulse.plans import raw_files, refresh
from storepulse.sources.csv import write_csv
from tests.fixture import tables


def test_lines_are_made_distinct_and_meet_their_orders_in_one_shuffle(spark, scratch):
    lines = tables(spark)["order_items"]
    write_csv(lines.unionByName(lines), os.path.join(scratch, "order_items"))
    rows = raw_files._source_rows(spark, scratch, "order_items")
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(") == plan.count("Exchange hashpartitioning(order_id#") == 1
    assert rows.count() == lines.distinct().count()


def test_reports_share_the_units_sold(spark, scratch, monkeypatch):
    root, kept = os.path.join(scratch, "tables"), {}
    for name, df in tables(spark).items():
        df.write.parquet(os.path.join(root, f"{name}.parquet"))

    def watched(name, job):
        def run(spark, root):
            report = job(spark, root)
            kept[name] = "InMemoryRelation" in report._jdf.queryExecution().withCachedData().toString()
            return report
        return run

    stock = ("top_overstocked", "top_understocked", "store_health")
    monkeypatch.setattr(refresh, "REPORTS", {name: watched(name, refresh.REPORTS[name]) for name in stock})
    refresh.ops_reports_refresh(spark, root, os.path.join(scratch, "reports"))
    assert kept == dict.fromkeys(stock, True)
