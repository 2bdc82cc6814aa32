"""Typed CSV input and output.

Files have a header row and an empty field for NULL.  Text holding commas,
quotes or line breaks is quoted with doubled quotes inside; timestamps keep
all six fractional digits.  Reads always apply the declared schema and fail
on a value that cannot be parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.schemas import MONEY_COLUMNS, SCHEMAS
from storepulse.sources.csv_records import csv_records

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    # Keep spaces around text exactly as stored (the writer trims by default).
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as a folder of CSV files with a header.

    The default refuses to write into an existing folder; callers that
    replace output write a new folder per run.
    """
    df.write.options(**_OPTIONS).mode(mode).csv(path)


def _largest_file(spark: SparkSession, path: str) -> int:
    return spark.read.format("binaryFile").load(path).agg(F.max("length")).first()[0] or 0


def _read(spark: SparkSession, schema: T.StructType, table: str, path: str) -> DataFrame:
    """Records end at line breaks where no column is text. Otherwise a file is read whole by one task if it fits into
    one block, and by several tasks (see :mod:`storepulse.sources.csv_records`) if not."""
    options = {**_OPTIONS, "mode": "FAILFAST"}
    text = any(isinstance(f.dataType, T.StringType) for f in SCHEMAS[table].fields)
    if text and _largest_file(spark, path) > spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes():
        record = F.from_csv("record", ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema), options)
        return csv_records(spark, path).select(record.alias("row")).select("row.*")
    return spark.read.schema(schema).options(**options).option("multiLine", str(text).lower()).csv(path)


def read_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a CSV folder of one operational table with its declared types."""
    return _read(spark, SCHEMAS[table], table, path)


def read_csv_amounts_as_text(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Like :func:`read_csv`, but amounts stay as written, for checks that must
    see them before they are rounded to the declared type."""
    money = {column for t, column in MONEY_COLUMNS if t == table}
    schema = T.StructType([T.StructField(f.name, T.StringType() if f.name in money else f.dataType)
                           for f in SCHEMAS[table].fields])
    return _read(spark, schema, table, path)


def read_csv_text(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a CSV folder of one table with every declared column as text, for
    checks that must see values before they are cast."""
    schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in SCHEMAS[table].fields])
    return _read(spark, schema, table, path)


def read_raw_orders_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an order CSV as the original data preparation writes it into the
    typed order table.

    Ids may carry a decimal part (``12.0`` from a float column), delivery
    times up to nine fractional digits and amounts binary float noise
    (``301.70000000000005``).  Ids are read as decimals and then made whole
    (``12.0`` is 12, never NULL); fractional seconds beyond six digits are
    truncated; amounts are rounded half away from zero to cents.  A value
    that cannot be parsed fails the read.
    """
    raw = read_csv_text(spark, path, "delivery_orders")

    def whole(c: str):
        v = F.col(c).cast(T.DecimalType(38, 6))
        return F.when(v.isNull(), None).when(v == F.floor(v), v.cast("bigint")).otherwise(
            F.raise_error(F.concat(F.lit(f"{c} is not a whole number: "), F.col(c))))

    def stamp(c: str):
        text = F.col(c)
        trimmed = F.regexp_replace(text, r"(\.\d{6})\d+$", "$1")
        return F.when(text.isNull(), None).otherwise(trimmed.cast(T.TimestampNTZType()))

    amount = F.round(F.col("order_value").cast(T.DecimalType(38, 18)), 2).cast(T.DecimalType(10, 2))
    return raw.select(
        whole("order_id").alias("order_id"),
        whole("customer_id").alias("customer_id"),
        whole("store_id").alias("store_id"),
        whole("rider_id").alias("rider_id"),
        stamp("order_time").alias("order_time"),
        stamp("promised_delivery_time").alias("promised_delivery_time"),
        stamp("actual_delivery_time").alias("actual_delivery_time"),
        amount.alias("order_value"),
    )
