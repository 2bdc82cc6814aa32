"""Merging order-feed batches into a stored order table keyed by order_id.

The table is kept as a snapshot plus a log of merged batches.  Because the
winning row of an order is a maximum under a total order (see
:mod:`storepulse.operators.feed`), merging is associative, commutative and
idempotent: the current table is the winner per order over the snapshot and
every batch logged after it.  A merge therefore only appends its batch
(reduced to one row per order) — its cost grows with the batch, not with the
table — and every ``compact_every`` merges the log is folded into a new
snapshot so reads stay bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storepulse.operators.feed import current_orders
from storepulse.operators.sla import ORDER_COLUMNS
from storepulse.schemas import SCHEMAS
from storepulse.sources import versioned

COMPACT_EVERY = 8


def _pending(entries: list[dict]) -> tuple[dict | None, list[dict]]:
    snapshot = None
    for e in entries:
        if e["kind"] == "snapshot":
            snapshot = e
    covered = snapshot["source"] if snapshot else ""
    logged = [e for e in entries if e["kind"] == "append" and e["version"] > covered]
    return snapshot, logged


def read_orders_table(spark: SparkSession, target_root: str) -> DataFrame | None:
    """The current order table (one row per order_id), or None before the
    first merge."""
    snapshot, logged = _pending(versioned.log(spark, target_root))
    paths = ([versioned.data_path(target_root, snapshot["version"])] if snapshot else [])
    paths += [versioned.data_path(target_root, e["version"]) for e in logged]
    if not paths:
        return None
    return current_orders(spark.read.schema(SCHEMAS["delivery_orders"]).parquet(*paths))


def compact_orders(spark: SparkSession, target_root: str) -> None:
    """Fold the snapshot and all logged batches into a new snapshot."""
    entries = versioned.log(spark, target_root)
    _, logged = _pending(entries)
    if not logged:
        return
    current = read_orders_table(spark, target_root)
    version = versioned.new_version()
    path = versioned.write_data(current, target_root, version)
    rows = spark.read.parquet(path).count()
    versioned.commit(spark, target_root, version, "snapshot", rows, source=logged[-1]["version"])


def append_batch(batch: DataFrame, target_root: str, tag: str = "") -> None:
    """Log one batch, reduced to its winning row per order."""
    spark = batch.sparkSession
    version = versioned.new_version()
    path = versioned.write_data(current_orders(batch.select(*ORDER_COLUMNS)), target_root, version)
    rows = spark.read.parquet(path).count()
    versioned.commit(spark, target_root, version, "append", rows, note=tag)


def upsert_orders(batch: DataFrame, target_root: str, compact_every: int = COMPACT_EVERY) -> None:
    """Merge one batch of the feed into the order table at ``target_root``:
    orders already present move to their winning row, new orders are
    inserted, and merging the same batch again changes nothing.  A merge cut
    short is never committed and leaves the table as it was."""
    spark = batch.sparkSession
    append_batch(batch, target_root)
    _, logged = _pending(versioned.log(spark, target_root))
    if len(logged) >= compact_every:
        compact_orders(spark, target_root)
