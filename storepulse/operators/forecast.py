"""Daily demand forecast per store and product.

The forecast of a day is the pair's median daily units over the last
``history_days`` days before the cutoff (days without sales count as 0),
times the store's weekday factor (units sold on that weekday relative to an
average day, over all days before the cutoff).  The median suits absolute
error on sparse daily counts; the weekday factor carries the weekly shape.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions import order_date
from storepulse.operators.inventory import sold_lines
from storepulse.session import computed_once

DEFAULT_CUTOFF = "2026-06-17"


def daily_units(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Units sold per (store, product, day), days with sales only."""
    lines = sold_lines(items, orders).where(
        F.col("store_id").isNotNull() & F.col("product_id").isNotNull())
    return lines.groupBy("store_id", "product_id", order_date("order_time").alias("day")).agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"))


def demand_forecast(items: DataFrame, orders: DataFrame, cutoff: str | dt.date = DEFAULT_CUTOFF,
                    horizon: int = 14, history_days: int = 28) -> DataFrame:
    """Forecast units per pair and day for ``horizon`` days from ``cutoff``,
    from sales before ``cutoff`` only, beside the actual units."""
    cut = F.lit(str(cutoff)).cast("date")
    daily = computed_once(daily_units(items, orders))
    before = daily.where(F.col("day") < cut)
    pairs = (before.groupBy("store_id", "product_id").agg(F.sum("units").alias("_sold"))
             .where(F.col("_sold") >= 1).select("store_id", "product_id"))
    recent_days = pairs.select("store_id", "product_id", F.explode(
        F.sequence(F.date_sub(cut, history_days), F.date_sub(cut, 1))).alias("day"))
    recent = recent_days.join(before, ["store_id", "product_id", "day"], "left").select(
        "store_id", "product_id", F.coalesce(F.col("units"), F.lit(0)).alias("units"))
    level = recent.groupBy("store_id", "product_id").agg(
        F.percentile(F.col("units"), 0.5).alias("_level"))
    by_weekday = before.groupBy("store_id", F.weekday("day").alias("_wd")).agg(
        F.sum("units").alias("_u"))
    store_total = Window.partitionBy("store_id")
    factor = by_weekday.select("store_id", "_wd", (F.col("_u") * 7.0 / F.sum("_u").over(store_total))
                               .alias("_factor"))
    days = pairs.select("store_id", "product_id", F.explode(
        F.sequence(cut, F.date_add(cut, horizon - 1))).alias("day"))
    return (days.withColumn("_wd", F.weekday("day"))
            .join(level, ["store_id", "product_id"], "left")
            .join(factor, ["store_id", "_wd"], "left")
            .join(daily, ["store_id", "product_id", "day"], "left")
            .select("store_id", "product_id", "day",
                    F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("actual_units"),
                    F.greatest(F.coalesce(F.col("_level") * F.col("_factor"), F.lit(0.0)), F.lit(0.0))
                    .cast("double").alias("forecast_units")))
