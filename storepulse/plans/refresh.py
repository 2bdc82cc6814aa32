"""Recompute the six operations reports and store each as its own table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from storepulse.operators.inventory import demand_totals
from storepulse.plans import jobs
from storepulse.sources import Tables
from storepulse.sources.folders import write_in_place_of
from storepulse.sources.jdbc import read_jdbc_count, write_jdbc

# The six operations reports, in the order they are refreshed.
REPORTS = {
    "breach_by_store": jobs.breach_by_store,
    "breach_by_traffic": jobs.breach_by_traffic,
    "breach_by_load": jobs.breach_by_load,
    "top_overstocked": jobs.top_overstocked,
    "top_understocked": jobs.top_understocked,
    "store_health": jobs.store_health,
}


def ops_reports_refresh(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Recompute every report over the tables under ``root`` and store each as ``out_root/<report>``, in place of
    its earlier content. Files and the rows within them follow the report's order (see :func:`read_report`).

    Three reports need the units sold per store and product. Spark keeps them while the reports are made, so order lines
    meet their orders once."""
    t = Tables(spark, root)
    sold = demand_totals(t.order_items, t.delivery_orders).persist()
    written = []
    try:
        for name, job in REPORTS.items():
            write_in_place_of(spark, os.path.join(out_root, name), job(spark, root).write.parquet)
            written.append((name, read_report(spark, out_root, name).count()))
    finally:
        sold.unpersist()
    return spark.createDataFrame(written, "report string, rows_written bigint")


def read_report(spark: SparkSession, out_root: str, report: str) -> DataFrame:
    """A stored report in its own order, however many files hold it."""
    return spark.read.parquet(os.path.join(out_root, report)).orderBy("_metadata.file_name", "_metadata.row_index")


def write_reports_jdbc(spark: SparkSession, root: str, url: str, batch: int = 5000,
                       properties: dict[str, str] | None = None) -> DataFrame:
    """Append the six reports to database tables of the same names, at most
    ``batch`` rows per INSERT batch, and read back each table's row count."""
    out = []
    for name, job in REPORTS.items():
        df = job(spark, root)
        rows = df.count()
        write_jdbc(df, url, name, batch, properties)
        out.append((name, rows, read_jdbc_count(spark, url, name, properties)))
    return spark.createDataFrame(out, "report string, rows_appended bigint, rows_read_back bigint")
