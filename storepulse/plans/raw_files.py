"""From raw CSV files to the six operations reports, over the rows that the schema allows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.operators import quality as qa
from storepulse.operators.feed import current_orders
from storepulse.plans.refresh import ops_reports_refresh, read_report
from storepulse.schemas import FOREIGN_KEYS, MONEY_COLUMNS, TABLES, conform
from storepulse.session import work_folder
from storepulse.sources.csv import read_csv_amounts_as_text
from storepulse.sources.folders import write_in_place_of
from storepulse.sources.tables import read_table, table_path


def _source_rows(spark: SparkSession, csv_root: str, table: str) -> DataFrame:
    """The rows of a table's files, each once; of orders, the current row. Amounts keep the digits that a
    check of their width needs."""
    rows = read_csv_amounts_as_text(spark, os.path.join(csv_root, table), table)
    for t, column in MONEY_COLUMNS:
        if t == table:
            rows = rows.withColumn(column, F.col(column).cast(T.DecimalType(38, 10)))
    if table == "delivery_orders":
        return current_orders(rows)
    if table == "order_items":  # equal lines and the order that they name meet in one shuffle
        rows = rows.repartition("order_id")
    return rows.distinct()


def store_valid_rows(spark: SparkSession, csv_root: str, out_root: str) -> None:
    """Store the valid rows of each table in ``out_root/tables`` and the others in ``out_root/set_aside``.

    A row is valid if its texts and amounts fit, its values lie in their domains and whatever it refers to is
    stored. Tables are stored parents first, so what refers to a row set aside is set aside too: an order with its store,
    and a line with its order.
    """
    for table in TABLES:
        rows = _source_rows(spark, csv_root, table)
        rules = qa.width_predicates(rows, table) + (qa.domain_predicates() if table == "weather_traffic_flags" else [])
        valid = F.lit(True)
        for _, broken in rules:
            valid = valid & ~F.coalesce(broken, F.lit(False))
        for i, (child, column, parent, parent_column) in enumerate(FOREIGN_KEYS):
            if child == table:
                stored = (read_table(spark, os.path.join(out_root, "tables"), parent)
                          .select(F.col(parent_column).alias(f"parent_{i}")).where(f"parent_{i} is not null").distinct())
                rows = rows.join(stored, F.col(column) == F.col(f"parent_{i}"), "left")
                valid = valid & (F.col(column).isNull() | F.col(f"parent_{i}").isNotNull())
        judged = os.path.join(work_folder(spark, "raw-files"), table)
        columns = [c for c in rows.columns if not c.startswith("parent_")]
        rows.select(*columns, valid.alias("_valid")).write.parquet(judged)
        judged_rows = spark.read.parquet(judged)
        write_in_place_of(spark, table_path(os.path.join(out_root, "tables"), table),
                          conform(judged_rows.where("_valid"), table).write.parquet)
        write_in_place_of(spark, os.path.join(out_root, "set_aside", table),
                          judged_rows.where("not _valid").drop("_valid").withColumn("table_name", F.lit(table)).write.parquet)


def raw_files_to_reports(spark: SparkSession, csv_root: str, out_root: str) -> DataFrame:
    """Store the valid rows of the CSV folders ``csv_root/<table>``, make the six reports from them in
    ``out_root/reports``, and return the store health report. All output takes the place of an earlier run's."""
    store_valid_rows(spark, csv_root, out_root)
    reports = os.path.join(out_root, "reports")
    ops_reports_refresh(spark, os.path.join(out_root, "tables"), reports)
    return read_report(spark, reports, "store_health")
