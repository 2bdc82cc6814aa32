"""How many units each store should receive every morning, judged on the sales that followed."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.operators.shelf import daily_sales

HISTORY_DAYS = 28   # whole weeks before a day that its expected sales rest on
_RESULTS = ["demand_units", "restock_units", "lost_units", "expired_units", "left_units"]


def expected_sales(sales: np.ndarray, shape: np.ndarray, day: int, ahead: int) -> np.ndarray:
    """Units that each pair (row) should sell in ``ahead`` days from column ``day`` on, from the columns before it.

    ``shape`` is a weekday's sales over those of an average day, per row and column modulo 7."""
    usual = sales[:, day - HISTORY_DAYS:day].mean(axis=1)
    return usual * sum(shape[:, (day + i) % 7] for i in range(ahead))


def decide_and_sell(sales: np.ndarray, shape: np.ndarray, life: np.ndarray) -> np.ndarray:
    """Restocks every pair (row of ``sales``) for each day after the first HISTORY_DAYS, and sells from the shelf, oldest first.

    Another unit on the shelf is worth having while it is likelier to be asked for today than to be unsold when its
    last usable day ends. For sums of many small purchases both chances are equal at the geometric mean of
    today's expected sales and those until that last day, so the shelf is filled up to there. What
    is left after the last day counts as unsold too. ``life`` is the number of days that a unit stays usable after its
    arrival. Returns rows × days × _RESULTS.
    """
    n, days = len(sales), sales.shape[1] - HISTORY_DAYS
    shelf, out = np.zeros((n, days), np.int64), np.zeros((n, days, len(_RESULTS)), np.int64)
    for d in range(days):
        today = HISTORY_DAYS + d
        usable = np.minimum(life, days - 1 - d)   # days after this one
        until = np.stack([expected_sales(sales, shape, today, k + 1) for k in range(days - d)])[usable, np.arange(n)]
        target = np.floor(np.sqrt(expected_sales(sales, shape, today, 1) * until) + 1 / 3).astype(np.int64)
        shelf[:, d] = np.maximum(target - shelf.sum(axis=1), 0)
        restocked, wanted = shelf[:, d].copy(), sales[:, today].copy()
        for arrived in range(d + 1):
            taken = np.minimum(wanted, shelf[:, arrived])
            shelf[:, arrived] -= taken
            wanted -= taken
        ending = np.flatnonzero(life <= d)
        expired = np.zeros(n, np.int64)
        expired[ending] = shelf[ending, d - life[ending]]
        shelf[ending, d - life[ending]] = 0
        out[:, d] = np.stack([sales[:, today], restocked, wanted, expired, shelf.sum(axis=1)], axis=1)
    return out


def daily_restock_decisions(items: DataFrame, orders: DataFrame, products: DataFrame,
                            start: str | dt.date = "2026-06-17", days: int = 14) -> DataFrame:
    """Units to restock per store, product and day from ``start`` on, with what was asked for, lost, expired and left.

    Each decision uses sales of earlier days only; shelves start empty. Pairs that sold nothing before ``start`` are
    left out. Products without a shelf life, or missing from the catalogue, never expire. A pair is one row of at most
    HISTORY_DAYS + ``days`` daily totals, however well it sells.
    """
    first = F.date_sub(F.lit(str(start)).cast("date"), HISTORY_DAYS)
    sales = (daily_sales(items, orders).withColumn("at", F.date_diff("day", first))
             .where(F.col("at") < HISTORY_DAYS + days))
    pairs = (sales.groupBy("store_id", "product_id")
             .agg(F.min("at").alias("began"), F.collect_list(F.when(F.col("at") >= 0, F.struct("at", "units"))).alias("sales"))
             .where(F.col("began") < HISTORY_DAYS).drop("began"))
    recent = sales.where(F.col("at").between(0, HISTORY_DAYS - 1))
    shape = recent.groupBy("store_id").agg(F.array(*[
        F.sum(F.when(F.col("at") % 7 == i, F.col("units")).otherwise(0)) * 7 / F.sum("units") for i in range(7)]).alias("shape"))
    life = (products.where("shelf_life_days is not null").groupBy("product_id")
            .agg(F.greatest(F.min("shelf_life_days"), F.lit(0)).alias("life")))
    rows = pairs.join(shape, "store_id", "left").join(life, "product_id", "left").select(
        "store_id", "product_id", "sales", F.coalesce("shape", F.array(*[F.lit(1.0)] * 7)).alias("shape"),
        F.least(F.coalesce("life", F.lit(days)), F.lit(days)).cast("bigint").alias("life"))

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, lists = batch.num_rows, batch.column("sales")
            table = np.zeros((n, HISTORY_DAYS + days), np.int64)
            sold = lists.flatten()
            of = np.repeat(np.arange(n), lists.value_lengths().to_numpy())
            table[of, sold.field("at").to_numpy()] = sold.field("units").to_numpy()
            found = decide_and_sell(table, batch.column("shape").flatten().to_numpy().reshape(n, 7), batch.column("life").to_numpy())
            each = pa.array(np.repeat(np.arange(n), days))
            yield pa.record_batch([batch.column("store_id").take(each), batch.column("product_id").take(each), pa.array(np.tile(np.arange(days), n)),
                                   *[pa.array(found[:, :, i].ravel()) for i in range(len(_RESULTS))]], ["store_id", "product_id", "ahead", *_RESULTS])

    decided = rows.mapInArrow(decide, "store_id bigint, product_id bigint, ahead bigint, " + ", ".join(f"{c} bigint" for c in _RESULTS))
    return decided.select("store_id", "product_id", F.date_add(F.lit(str(start)).cast("date"), F.col("ahead").cast("int")).alias("day"), *_RESULTS)
