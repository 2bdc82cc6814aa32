"""Traffic and weather per zone and hour: one usable record each, and what they did to late orders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions import is_late, order_date, order_hour
from storepulse.operators.enrich import (
    DEFAULT_TRAFFIC, DEFAULT_WEATHER, LOAD_FREE_ORDERS, RAIN_SECONDS, SECONDS_PER_EXTRA_ORDER, TRAFFIC_SECONDS,
    normalized_city as plain_text, store_hour_conditions, zone_hour_grid,
)

WEATHERS = ("Clear", "Rain", "Cloudy")


def clean_condition_feed(flags: DataFrame, stores: DataFrame, start: dt.date | str = "2026-04-01",
                         end: dt.date | str = "2026-06-30") -> DataFrame:
    """One traffic level and weather per zone of a store, date and hour of the period.

    Case and surrounding space of the feed's text do not matter. Each column has the usable value of the latest report
    that has one, and ``medium`` or ``Clear`` without any. Reports are reduced to one row per zone and hour before
    they meet the zones.
    """
    def latest(column: str, values: tuple[str, ...]) -> Column:
        known = F.create_map(*[F.lit(x) for v in values for x in (v.lower(), v)])
        value = F.try_element_at(known, plain_text(column))
        return F.max(F.when(value.isNotNull(), F.struct("flag_id", value.alias("value")))).getField("value").alias(column)

    reports = (flags.where(F.col("date").between(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date")))
               .groupBy(plain_text("zone").alias("plain"), "date", "hour")
               .agg(latest("traffic_level", tuple(TRAFFIC_SECONDS)), latest("weather", WEATHERS)))
    grid = zone_hour_grid(stores, flags.limit(0), start, end).select("zone", "date", "hour", plain_text("zone").alias("plain"))
    return grid.join(reports, ["plain", "date", "hour"], "left").select(
        "zone", "date", "hour", F.coalesce("traffic_level", F.lit(DEFAULT_TRAFFIC)).alias("traffic_level"),
        F.coalesce("weather", F.lit(DEFAULT_WEATHER)).alias("weather"))


def late_order_causes(orders: DataFrame, stores: DataFrame, flags: DataFrame) -> DataFrame:
    """Per store: late orders, and how many of them would have been in time without the delay from traffic, from rain, from a
    crowded store, or only without all three.

    Delays are the fixed terms of the expected delivery time. They are worked out per store-hour; late orders alone
    are joined to them.
    """
    hours = store_hour_conditions(orders, stores, flags).select(
        "store_id", "order_date", "order_hour", "concurrent_orders", F.coalesce("traffic_level", F.lit(DEFAULT_TRAFFIC)).alias("traffic_level"),
        F.coalesce("weather", F.lit(DEFAULT_WEATHER)).alias("weather")).where(F.col("traffic_level").isin(*TRAFFIC_SECONDS)).distinct()
    traffic = F.try_element_at(F.create_map(*[F.lit(x) for pair in TRAFFIC_SECONDS.items() for x in pair]), F.col("traffic_level"))
    delays = hours.select(
        "store_id", "order_date", "order_hour", traffic.alias("traffic"), F.when(F.col("weather") == "Rain", RAIN_SECONDS).otherwise(0).alias("rain"),
        (SECONDS_PER_EXTRA_ORDER * F.greatest(F.col("concurrent_orders") - LOAD_FREE_ORDERS, F.lit(0))).alias("crowding"))
    late = orders.where(F.col("store_id").isNotNull() & is_late()).distinct().select(
        "store_id", order_date().alias("order_date"), order_hour().alias("order_hour"),
        F.timestamp_diff("MICROSECOND", F.col("promised_delivery_time"), F.col("actual_delivery_time")).alias("late"))

    def explains(*names: str) -> Column:
        return F.col("late") <= sum((F.col(n) for n in names), F.lit(0)) * 1_000_000

    causes = ("traffic", "rain", "crowding")
    alone = explains("traffic") | explains("rain") | explains("crowding")
    return late.join(delays, ["store_id", "order_date", "order_hour"]).groupBy("store_id").agg(
        F.count("*").alias("late_orders"), *[F.count_if(explains(c)).alias(f"by_{c}") for c in causes],
        F.count_if(~alone & explains(*causes)).alias("by_combination"), F.count_if(~explains(*causes)).alias("unexplained"))
