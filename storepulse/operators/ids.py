"""Positions in a global order without a single-task window.

A window with no partitioning moves every row into one task.  Instead the
rows are range-partitioned and sorted on the full order, each row records its
partition and its place within it, and a table with one row per partition
(bounded by the number of shuffle partitions) supplies each partition's
offset.  The keyed rows are checkpointed to the shared checkpoint folder so
that the counting pass and the numbering pass see the very same partitions,
even when a task is retried on another executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.session import computed_once

_PID = "_sp_pid"
_POS = "_sp_pos"


def _keyed(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    keyed = (df.repartitionByRange(*order).sortWithinPartitions(*order)
             .withColumn(_PID, F.spark_partition_id())
             .withColumn(_POS, F.monotonically_increasing_id()))
    return computed_once(keyed)


def _partition_offsets(keyed: DataFrame, weight: Column) -> DataFrame:
    sizes = keyed.groupBy(_PID).agg(F.sum(weight).alias("_sp_n"), F.min(_POS).alias("_sp_first"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select(_PID, "_sp_first",
                        F.coalesce(F.sum("_sp_n").over(before), F.lit(0)).alias("_sp_offset"))


def dense_ids(df: DataFrame, order: Sequence[Column], name: str = "new_id", start: int = 1) -> DataFrame:
    """Add ``name`` = start, start+1, ... following ``order``, which should be
    a total order (end it with a unique key) for the numbering to be
    reproducible."""
    keyed = _keyed(df, order)
    offsets = _partition_offsets(keyed, F.lit(1))
    numbered = keyed.join(F.broadcast(offsets), _PID)
    return numbered.withColumn(
        name, (F.col("_sp_offset") + F.col(_POS) - F.col("_sp_first") + start).cast("bigint")
    ).drop(_PID, _POS, "_sp_first", "_sp_offset")


def running_totals(df: DataFrame, order: Sequence[Column], weight: Column, name: str) -> DataFrame:
    """Add ``name`` = the sum of ``weight`` over every row before this one in
    ``order`` (0 for the first row).  ``order`` should be a total order.  Each
    partition sums its own rows and adds the totals of the partitions before
    it, so no task holds more than one range partition."""
    keyed = _keyed(df, order)
    offsets = _partition_offsets(keyed, weight)
    before = Window.partitionBy(_PID).orderBy(_POS).rowsBetween(Window.unboundedPreceding, -1)
    return keyed.join(F.broadcast(offsets), _PID).withColumn(
        name, (F.col("_sp_offset") + F.coalesce(F.sum(weight).over(before), F.lit(0))).cast("bigint")
    ).drop(_PID, _POS, "_sp_first", "_sp_offset")


def assign_ids(df: DataFrame, order_by: Sequence[str | Column], name: str, start: int = 1) -> DataFrame:
    """Dense surrogate keys ``start..`` in the order of ``order_by`` (columns
    ascending, NULLs first, unless given as sort expressions)."""
    order = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by]
    return dense_ids(df, order, name, start)


def rank_desc(df: DataFrame, ranks: dict[str, str]) -> DataFrame:
    """For each ``value → name`` of ``ranks``, add ``name`` = 1 + the number of
    rows with a strictly greater non-NULL ``value`` (ties share a rank, the
    next rank skips); NULL values get a NULL rank.

    Rows are first counted per (measure, distinct value), and one ordering
    pass over those counts serves every measure at once.
    """
    measures = list(ranks)
    entries = F.array(*[F.struct(F.lit(i).alias("_sp_m"),
                                 F.col(v).cast("decimal(38,10)").alias("_sp_v"))
                        for i, v in enumerate(measures)])
    counts = (df.select(F.inline(entries)).where(F.col("_sp_v").isNotNull())
              .groupBy("_sp_m", "_sp_v").agg(F.count(F.lit(1)).alias("_sp_c")))
    keyed = _keyed(counts, [F.col("_sp_m").asc(), F.col("_sp_v").desc()])
    sizes = keyed.groupBy(_PID, "_sp_m").agg(F.sum("_sp_c").alias("_sp_n"))
    before = (Window.partitionBy("_sp_m").orderBy(_PID)
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select(_PID, "_sp_m",
                           F.coalesce(F.sum("_sp_n").over(before), F.lit(0)).alias("_sp_offset"))
    within = (Window.partitionBy(_PID, "_sp_m").orderBy(_POS)
              .rowsBetween(Window.unboundedPreceding, -1))
    ranked = (keyed.join(F.broadcast(offsets), [_PID, "_sp_m"])
              .select("_sp_m", "_sp_v",
                      (F.lit(1) + F.col("_sp_offset")
                       + F.coalesce(F.sum("_sp_c").over(within), F.lit(0))).cast("int").alias("_sp_r")))
    out = df
    for i, value in enumerate(measures):
        r = ranked.where(F.col("_sp_m") == i).select(
            F.col("_sp_v").alias(f"_sp_v{i}"), F.col("_sp_r").alias(ranks[value]))
        out = out.join(r,
                       F.col(value).cast("decimal(38,10)") == F.col(f"_sp_v{i}"), "left"
                       ).drop(f"_sp_v{i}")
    return out
