"""Tables kept as committed versions.

A table folder holds ``data/<version>/`` (Parquet written by Spark) and
``_log/<version>/`` (one JSON record written after the data is complete).
A version exists for readers only once its log record exists, so a job that
stops half-way through writing leaves nothing visible, and a rerun simply
writes a new version.  Nothing is ever deleted or overwritten in place: to
replace a table, a job commits a newer version; to append, it commits
another version of kind ``append``.
"""

from __future__ import annotations

import os
import time
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("note", T.StringType()),
])


def new_version() -> str:
    """A version id that sorts by creation time."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def data_path(table_root: str, version: str) -> str:
    return os.path.join(table_root, "data", version)


def write_data(df: DataFrame, table_root: str, version: str) -> str:
    """Write a version's rows; invisible until :func:`commit`."""
    path = data_path(table_root, version)
    df.write.mode("errorifexists").parquet(path)
    return path


def commit(spark: SparkSession, table_root: str, version: str, kind: str, rows: int,
           source: str = "", note: str = "") -> None:
    """Record a written version in the table's log, making it visible."""
    record = [(version, kind, int(rows), source, note)]
    (spark.createDataFrame(record, LOG_SCHEMA).coalesce(1)
     .write.mode("errorifexists").json(os.path.join(table_root, "_log", version)))


def log(spark: SparkSession, table_root: str) -> list[dict]:
    """Committed versions of a table, oldest first (empty when none)."""
    try:
        rows = spark.read.schema(LOG_SCHEMA).json(os.path.join(table_root, "_log", "*")).collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return sorted((r.asDict() for r in rows), key=lambda r: r["version"])


def read_latest(spark: SparkSession, table_root: str, schema: T.StructType | None = None
                ) -> DataFrame | None:
    """The most recently committed version, or None."""
    entries = log(spark, table_root)
    if not entries:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(data_path(table_root, entries[-1]["version"]))


def read_appended(spark: SparkSession, table_root: str, schema: T.StructType) -> DataFrame:
    """The union of every committed ``append`` version (empty when none)."""
    paths = [data_path(table_root, e["version"]) for e in log(spark, table_root)
             if e["kind"] == "append"]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def last_per_source(entries: list[dict]) -> list[dict]:
    """Of versions committed under the same source, only the last."""
    return list({e["source"]: e for e in entries}.values())


def read_batches(spark: SparkSession, table_root: str, schema: T.StructType) -> DataFrame:
    """The union of every ``append`` version, where a source that was written
    again counts once (empty when none)."""
    entries = last_per_source([e for e in log(spark, table_root) if e["kind"] == "append"])
    if not entries:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[data_path(table_root, e["version"]) for e in entries])


def replace(df: DataFrame, table_root: str, source: str = "", note: str = "") -> int:
    """Commit ``df`` as the table's new current content; returns its rows."""
    spark = df.sparkSession
    version = new_version()
    path = write_data(df, table_root, version)
    rows = spark.read.parquet(path).count()
    commit(spark, table_root, version, "replace", rows, source, note)
    return rows


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
