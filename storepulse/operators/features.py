"""Order features known when an order is placed: store, calendar, promise
length, zone conditions, store-hour load and basket size.

Conditions are collapsed to one row per (zone, date, hour) before they meet
the orders, so repeated condition reports never duplicate an order row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions import order_date, order_hour
from storepulse.operators.sla import store_hour_load

# Severity index of the recorded traffic levels; other spellings count as unknown.
TRAFFIC_INDEX = {"low": 0, "medium": 1, "high": 2}
UNKNOWN_TRAFFIC = 3


def zone_hour_conditions(flags: DataFrame) -> DataFrame:
    """Per (zone, date, hour): the worst recorded traffic (index, 3 when
    unknown), whether any report says rain, and how many reports exist."""
    level = F.try_element_at(
        F.create_map(*[x for k, v in TRAFFIC_INDEX.items() for x in (F.lit(k), F.lit(v))]),
        F.col("traffic_level"))
    return flags.groupBy(F.col("zone"), F.col("date").alias("order_date"),
                         F.col("hour").alias("order_hour")).agg(
        F.coalesce(F.max(level), F.lit(UNKNOWN_TRAFFIC)).alias("traffic_index"),
        F.max((F.col("weather") == "Rain").cast("int")).alias("rain"),
        F.count(F.lit(1)).alias("flag_reports"))


def order_conditions(orders: DataFrame, stores: DataFrame, flags: DataFrame) -> DataFrame:
    """Distinct order rows of a store with the traffic (index), rain and load of their store-hour.

    Load and conditions are combined per store-hour first (aggregates only), so the order rows meet them in one
    join."""
    with_store = orders.where(F.col("store_id").isNotNull())
    base = with_store.distinct()
    keyed = base.select("*", order_date().alias("order_date"), order_hour().alias("order_hour"))
    per_hour = (store_hour_load(with_store)
                .join(stores.select("store_id", "zone"), "store_id", "left")
                .join(zone_hour_conditions(flags), ["zone", "order_date", "order_hour"], "left")
                .select("store_id", "order_date", "order_hour", "concurrent_orders",
                        "traffic_index", "rain"))
    return keyed.join(per_hour, ["store_id", "order_date", "order_hour"], "left").fillna(
        {"traffic_index": UNKNOWN_TRAFFIC, "rain": 0, "concurrent_orders": 0})


def order_features(orders: DataFrame, stores: DataFrame, flags: DataFrame,
                   items: DataFrame) -> DataFrame:
    """Distinct order rows with features known at order time (never delivery
    times): store, hour, weekday, promise minutes, traffic index, rain,
    store-hour load, load above 15, basket lines and units.

    The order rows meet load and conditions in one join and their baskets in another.
    """
    baskets = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("basket_lines"),
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("basket_units"))
    joined = order_conditions(orders, stores, flags).join(baskets, "order_id", "left")
    promise = F.timestamp_diff("SECOND", F.col("order_time"), F.col("promised_delivery_time")) / 60.0
    return joined.select(
        "order_id", "store_id", "order_time", "promised_delivery_time", "actual_delivery_time",
        F.col("order_hour").cast("double").alias("hour"),
        F.weekday("order_date").cast("double").alias("weekday"),
        promise.cast("double").alias("promise_minutes"),
        F.coalesce(F.col("traffic_index"), F.lit(UNKNOWN_TRAFFIC)).cast("double").alias("traffic_index"),
        F.coalesce(F.col("rain"), F.lit(0)).cast("double").alias("rain"),
        F.coalesce(F.col("concurrent_orders"), F.lit(0)).cast("double").alias("store_hour_load"),
        F.greatest(F.coalesce(F.col("concurrent_orders"), F.lit(0)) - 15, F.lit(0)).cast("double")
        .alias("load_over_15"),
        F.coalesce(F.col("basket_lines"), F.lit(0)).cast("double").alias("basket_lines"),
        F.coalesce(F.col("basket_units"), F.lit(0)).cast("double").alias("basket_units"),
    )
