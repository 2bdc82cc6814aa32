"""Batched output to a relational database through JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_jdbc(df: DataFrame, url: str, table: str, batch: int = 5000,
               properties: dict[str, str] | None = None) -> None:
    """Append ``df`` to database table ``table``, at most ``batch`` rows per
    INSERT batch.  Connection settings (user, password, driver) come from the
    caller through ``properties``."""
    (df.write.format("jdbc").option("url", url).option("dbtable", table)
     .option("batchsize", str(batch)).options(**(properties or {}))
     .mode("append").save())


def read_jdbc_count(spark: SparkSession, url: str, table: str,
                    properties: dict[str, str] | None = None) -> int:
    """Number of rows now in database table ``table``."""
    return (spark.read.format("jdbc").option("url", url).option("dbtable", table)
            .options(**(properties or {})).load().count())
