"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.session import work_folder

# The characters that separate words: space and \x09-\x0D, as bytes.split() has them.
SPACES = " \t\n\x0b\x0c\r"

BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back: cuts the
    lineage, survives lost executors, and is computed once however often it is read."""
    path = os.path.join(work_folder(df.sparkSession, purpose), "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, whose session from now on hands texts to Python workers 4 MB at a time. Of Spark's usual 64 MB, each
    task holds several copies, in the executor and in the worker. A limit that the session already has stands."""
    conf = docs.sparkSession.conf
    if conf.get(BATCH_LIMIT, None) is None:
        conf.set(BATCH_LIMIT, "4m")
    return docs


def uniform(*keys: Column) -> Column:
    """A number strictly between 0 and 1, fixed by the keys."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 12) + F.lit(0.5)) / F.lit(float(2**52))
