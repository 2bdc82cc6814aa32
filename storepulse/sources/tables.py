"""Scans of the stored operational tables.

A table lives at ``<root>/<name>.parquet`` (a file or a folder of part files).
Every scan applies the declared schema, so Spark never infers types and the
Parquet reader can prune columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from storepulse.schemas import SCHEMAS, TABLES


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def scan_table(spark: SparkSession, root: str, name: str, view: bool = False) -> DataFrame:
    """Full scan of a stored table; optionally also registered as a temporary
    view of the same name for users who prefer SQL."""
    df = read_table(spark, root, name)
    if view:
        df.createOrReplaceTempView(name)
    return df


class Tables:
    """Lazy accessor for the eight tables under one root folder.

    ``Tables(spark, root).delivery_orders`` is a fresh scan each time it is
    read, so every query plans its own pruned and filtered scan.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    def all(self) -> dict[str, DataFrame]:
        return {name: read_table(self.spark, self.root, name) for name in TABLES}
