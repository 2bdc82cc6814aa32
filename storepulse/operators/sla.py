"""Delivery service-level operators: where and when orders miss their promise.

An order is late (breached) when ``actual_delivery_time`` is strictly after
``promised_delivery_time``.  A NULL delivery time is not late but still counts
as an order.  Rates are exact decimals rounded half away from zero.

Reports that relate orders to hourly road conditions first collapse orders
to one row per (store, date, hour) with their order and late counts, and only
then join to stores and condition flags.  The join therefore runs on
store-hours, whose number is bounded by stores × hours, instead of on raw
orders, and a store that takes a third of all orders adds only its hours.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions import (
    breach_counts,
    exact_pct,
    is_late,
    load_bucket,
    minutes_between,
    order_date,
    order_hour,
)

ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "store_id",
    "rider_id",
    "order_time",
    "promised_delivery_time",
    "actual_delivery_time",
    "order_value",
)


def _with_rate(df: DataFrame) -> DataFrame:
    return df.withColumn("breach_rate_pct", exact_pct("breached_orders", "total_orders"))


def breach_rate(orders: DataFrame, by: Sequence[str | Column]) -> DataFrame:
    """Per group: ``total_orders``, ``breached_orders`` and ``breach_rate_pct``."""
    return _with_rate(orders.groupBy(*by).agg(*breach_counts()))


def _rate_from_sums(df: DataFrame, by: Sequence[str | Column]) -> DataFrame:
    """Re-aggregate pre-counted rows (``total_orders``, ``breached_orders``)."""
    agg = df.groupBy(*by).agg(
        F.sum("total_orders").cast("bigint").alias("total_orders"),
        F.sum("breached_orders").cast("bigint").alias("breached_orders"),
    )
    return _with_rate(agg)


def _worst_first(df: DataFrame, *keys: str) -> DataFrame:
    return df.orderBy(F.col("breach_rate_pct").desc_nulls_first(),
                      *[F.col(k).asc_nulls_last() for k in keys])


def breach_by_store(orders: DataFrame) -> DataFrame:
    """Late-delivery rate per store (NULL store a group), worst first."""
    return _worst_first(breach_rate(orders, ["store_id"]), "store_id")


def breach_by_rider(orders: DataFrame) -> DataFrame:
    """Late-delivery rate per rider (NULL rider a group), worst first."""
    return _worst_first(breach_rate(orders, ["rider_id"]), "rider_id")


def daily_breach_trend(orders: DataFrame) -> DataFrame:
    """Late-delivery rate per calendar date of the order, in date order."""
    return breach_rate(orders, [order_date().alias("order_date")]).orderBy("order_date")


def store_hour_breaches(orders: DataFrame) -> DataFrame:
    """Orders and late orders per (store_id, order_date, order_hour).

    NULL stores form their own group.  This is the pre-aggregate every
    store-hour report starts from; the aggregation is partial on the map side,
    so skew in stores is absorbed before the shuffle.
    """
    return orders.groupBy(
        F.col("store_id"), order_date().alias("order_date"), order_hour().alias("order_hour")
    ).agg(*breach_counts())


def store_hour_load(orders: DataFrame) -> DataFrame:
    """Number of order rows each store received per date and clock hour."""
    return orders.groupBy(
        F.col("store_id"), order_date().alias("order_date"), order_hour().alias("order_hour")
    ).agg(F.count(F.lit(1)).alias("concurrent_orders"))


def orders_with_load(orders: DataFrame, bounds: tuple[int, int] = (5, 12)) -> DataFrame:
    """Each order row with a store (repeats kept) plus ``concurrent_orders`` —
    the store's order rows in the same date and clock hour — and its
    ``load_bucket``.

    The hourly counts are aggregated separately and joined back on the
    store-hour key.  Unlike a window over (store, date, hour), this lets
    adaptive execution split a skewed hour across tasks.
    """
    with_store = orders.where(F.col("store_id").isNotNull())
    keyed = with_store.select(
        *ORDER_COLUMNS,
        order_date().alias("_d"),
        order_hour().alias("_h"),
    )
    load = store_hour_load(with_store).select(
        F.col("store_id"), F.col("order_date").alias("_d"), F.col("order_hour").alias("_h"),
        F.col("concurrent_orders"))
    return keyed.join(load, ["store_id", "_d", "_h"], "inner").select(
        *ORDER_COLUMNS,
        F.col("concurrent_orders"),
        load_bucket("concurrent_orders", bounds).alias("load_bucket"),
    )


def _bucketed_store_hours(orders: DataFrame, bounds: tuple[int, int] = (5, 12)) -> DataFrame:
    """Store-hour counts of non-NULL stores with the hour's load bucket.

    The load of a store-hour is its own order count, so bucketing at
    store-hour level gives the same bucket every order row of it would get.
    """
    sh = store_hour_breaches(orders.where(F.col("store_id").isNotNull()))
    return sh.withColumn("load_bucket", load_bucket(F.col("total_orders"), bounds))


def breach_by_load(orders: DataFrame, bounds: tuple[int, int] = (5, 12)) -> DataFrame:
    """Late-delivery rate per store-hour load bucket, worst first.

    A two-level aggregate: one scan of orders instead of the self-join of
    orders to their own hourly counts.
    """
    return _worst_first(_rate_from_sums(_bucketed_store_hours(orders, bounds), ["load_bucket"]),
                        "load_bucket")


def _flags_by_key(flags: DataFrame, *extra: str) -> DataFrame:
    return flags.select(
        F.col("zone"), F.col("date").alias("order_date"), F.col("hour").alias("order_hour"),
        *[F.col(c) for c in extra])


def _store_zones(stores: DataFrame) -> DataFrame:
    return stores.select("store_id", "zone")


def store_hours_with_flags(store_hours: DataFrame, stores: DataFrame, flags: DataFrame,
                           *flag_columns: str) -> DataFrame:
    """Inner-join store-hour rows to their store's zone and to every flag row of
    that zone, date and hour (exact text; repeated flags repeat the row)."""
    zoned = store_hours.join(_store_zones(stores), "store_id", "inner")
    return zoned.join(_flags_by_key(flags, *flag_columns),
                      ["zone", "order_date", "order_hour"], "inner")


def promise_length_needed(orders: DataFrame, stores: DataFrame, flags: DataFrame,
                          percent: int = 90) -> DataFrame:
    """Per store and recorded traffic level, the shortest promise in whole minutes
    that ``percent`` of the delivered orders would have kept.

    Orders are counted per store-hour and minute before they meet the flags; a
    delivery on the minute keeps the promise, one before the order keeps any."""
    micros = F.timestamp_diff("MICROSECOND", F.col("order_time"), F.col("actual_delivery_time"))
    minutes = F.greatest(F.ceil(micros / F.lit(60_000_000).cast("decimal(8,0)")), F.lit(0)).cast("bigint")
    counts = (orders.where("store_id is not null and actual_delivery_time is not null")
              .groupBy("store_id", F.to_date("order_time").alias("order_date"),
                       F.hour("order_time").alias("order_hour"), minutes.alias("minutes"))
              .agg(F.count(F.lit(1)).alias("n")))
    by_minute = (store_hours_with_flags(counts, stores, flags, "traffic_level")
                 .groupBy("store_id", "traffic_level", "minutes").agg(F.sum("n").alias("n")))
    level = Window.partitionBy("store_id", "traffic_level")
    return (by_minute.withColumn("kept", F.sum("n").over(level.orderBy("minutes")))
            .withColumn("delivered_orders", F.sum("n").over(level))
            .where(F.col("kept") * 100 >= F.col("delivered_orders") * percent)
            .groupBy("store_id", "traffic_level", "delivered_orders")
            .agg(F.min("minutes").alias("promise_minutes")))


def breach_by_traffic(orders: DataFrame, stores: DataFrame, flags: DataFrame) -> DataFrame:
    """Late-delivery rate per traffic level recorded in the store's zone at the
    order's date and hour, worst first.  Orders without a store or a matching
    flag drop out; an order matching two flag rows counts twice."""
    sh = store_hour_breaches(orders.where(F.col("store_id").isNotNull()))
    matched = store_hours_with_flags(sh, stores, flags, "traffic_level")
    return _worst_first(_rate_from_sums(matched, ["traffic_level"]), "traffic_level")


def breach_by_traffic_weather(orders: DataFrame, stores: DataFrame, flags: DataFrame) -> DataFrame:
    """Late-delivery rate per (traffic level, weather) recorded at the order's
    zone and hour, worst first."""
    sh = store_hour_breaches(orders.where(F.col("store_id").isNotNull()))
    matched = store_hours_with_flags(sh, stores, flags, "traffic_level", "weather")
    return _worst_first(_rate_from_sums(matched, ["traffic_level", "weather"]),
                        "traffic_level", "weather")


def breach_by_load_traffic(orders: DataFrame, stores: DataFrame, flags: DataFrame) -> DataFrame:
    """Late-delivery rate per store-load bucket and traffic level together."""
    matched = store_hours_with_flags(_bucketed_store_hours(orders), stores, flags, "traffic_level")
    return _rate_from_sums(matched, ["load_bucket", "traffic_level"]).orderBy(
        F.col("load_bucket").asc_nulls_last(), F.col("traffic_level").asc_nulls_last())


def breach_heatmap_zone_hour(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Late-delivery rate per delivery zone and hour of day."""
    sh = store_hour_breaches(orders.where(F.col("store_id").isNotNull()))
    zoned = sh.join(_store_zones(stores), "store_id", "inner")
    return _rate_from_sums(zoned, ["zone", "order_hour"]).orderBy("zone", "order_hour")


def orders_missing_flags(orders: DataFrame, stores: DataFrame, flags: DataFrame) -> DataFrame:
    """Per store (NULL a group): order rows, rows with no condition flag for
    their zone, date and hour, and that share.  Orders of a NULL or unknown
    store always count as missing."""
    sh = store_hour_breaches(orders)
    zoned = sh.join(_store_zones(stores), "store_id", "left")
    flag_keys = _flags_by_key(flags).groupBy("zone", "order_date", "order_hour").agg(
        F.lit(True).alias("_has_flag"))
    marked = zoned.join(flag_keys, ["zone", "order_date", "order_hour"], "left")
    out = marked.groupBy("store_id").agg(
        F.sum("total_orders").cast("bigint").alias("order_rows"),
        F.sum(F.when(F.col("_has_flag").isNull(), F.col("total_orders")).otherwise(0))
        .cast("bigint").alias("rows_without_flag"),
    )
    return out.withColumn("missing_share",
                          F.col("rows_without_flag").cast("double") / F.col("order_rows"))


def conflicting_flags(flags: DataFrame, stores: DataFrame, orders: DataFrame) -> DataFrame:
    """Zone-hours reported two or more times, how many distinct traffic levels
    and weathers the reports carry, and how many order rows they multiply."""
    repeated = (flags.groupBy("zone", "date", "hour")
                .agg(F.count(F.lit(1)).alias("flag_rows"),
                     F.countDistinct("traffic_level").alias("traffic_levels"),
                     F.countDistinct("weather").alias("weathers"))
                .where(F.col("flag_rows") >= 2))
    sh = store_hour_load(orders.where(F.col("store_id").isNotNull()))
    zone_hours = (sh.join(_store_zones(stores), "store_id", "inner")
                  .groupBy(F.col("zone"), F.col("order_date").alias("date"),
                           F.col("order_hour").alias("hour"))
                  .agg(F.sum("concurrent_orders").cast("bigint").alias("order_rows")))
    return (repeated.join(zone_hours, ["zone", "date", "hour"], "left")
            .select("zone", "date", "hour", "flag_rows", "traffic_levels", "weathers",
                    F.coalesce(F.col("order_rows"), F.lit(0)).cast("bigint").alias("order_rows")))


def late_order_list(orders: DataFrame, threshold_minutes: float = 10) -> DataFrame:
    """Distinct order rows delivered more than ``threshold_minutes`` after the
    promise, with how late they were in minutes."""
    late_micros = F.timestamp_diff("MICROSECOND", F.col("promised_delivery_time"),
                                   F.col("actual_delivery_time"))
    late = orders.where(late_micros > F.lit(int(round(threshold_minutes * 60_000_000))))
    return late.select(*ORDER_COLUMNS).distinct().select(
        "order_id", "store_id", "promised_delivery_time", "actual_delivery_time",
        minutes_between("promised_delivery_time", "actual_delivery_time").alias("minutes_late"))


def delivery_time_stats(orders: DataFrame) -> DataFrame:
    """Per store (NULL a group): delivered rows and the least, mean and greatest
    delivery time in minutes.  Deliveries stamped before the order are kept."""
    micros = F.timestamp_diff("MICROSECOND", F.col("order_time"), F.col("actual_delivery_time"))
    delivered = orders.where(F.col("actual_delivery_time").isNotNull()).select(
        "store_id", micros.alias("_us"))
    agg = delivered.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("delivered"),
        F.min("_us").alias("_min"),
        F.sum(F.col("_us").cast("decimal(38,0)")).alias("_sum"),
        F.max("_us").alias("_max"),
    )
    per_minute = F.lit(60_000_000.0)
    return agg.select(
        "store_id", "delivered",
        (F.col("_min").cast("double") / per_minute).alias("min_minutes"),
        (F.col("_sum").cast("double") / (F.col("delivered").cast("double") * per_minute))
        .alias("avg_minutes"),
        (F.col("_max").cast("double") / per_minute).alias("max_minutes"),
    )


def rider_workload(orders: DataFrame) -> DataFrame:
    """Distinct orders and distinct late orders per rider and order date."""
    per_order = (orders.where(F.col("rider_id").isNotNull())
                 .groupBy("rider_id", order_date().alias("order_date"), "order_id")
                 .agg(F.max(F.coalesce(is_late(), F.lit(False))).alias("_late")))
    return per_order.groupBy("rider_id", "order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("_late")).alias("late_orders"),
    )


def rider_cross_store_orders(orders: DataFrame, riders: DataFrame) -> DataFrame:
    """Order rows delivered by a rider employed at another store, per pair of
    (order store, rider's store), with the distinct riders involved."""
    employed = riders.select("rider_id", F.col("store_id").alias("rider_store_id")).where(
        F.col("rider_store_id").isNotNull())
    o = orders.where(F.col("store_id").isNotNull() & F.col("rider_id").isNotNull()).select(
        F.col("store_id").alias("order_store_id"), "rider_id")
    crossed = o.join(employed, "rider_id", "inner").where(
        F.col("order_store_id") != F.col("rider_store_id"))
    return crossed.groupBy("order_store_id", "rider_store_id").agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.countDistinct("rider_id").alias("riders"),
    )


def breach_by_promise_length(orders: DataFrame) -> DataFrame:
    """Late-delivery rate per promised window length in whole minutes
    (promised − order time, rounded down), shortest first: are longer
    promises kept more often?"""
    window = F.floor(F.timestamp_diff("SECOND", F.col("order_time"), F.col("promised_delivery_time")) / 60)
    return breach_rate(orders, [window.cast("bigint").alias("promise_minutes")]).orderBy(
        F.col("promise_minutes").asc_nulls_last())


def breach_by_rider_tenure(orders: DataFrame, riders: DataFrame) -> DataFrame:
    """Late-delivery rate by the rider's tenure in whole months on the order
    date (orders of riders with a known join date), shortest tenure first."""
    joined = orders.select("rider_id", "order_time", "promised_delivery_time", "actual_delivery_time").join(
        riders.where(F.col("join_date").isNotNull()).select("rider_id", "join_date"), "rider_id", "inner")
    tenure = F.floor(F.months_between(order_date(), F.col("join_date"), roundOff=False)).cast("bigint")
    return breach_rate(joined, [tenure.alias("tenure_months")]).orderBy(
        F.col("tenure_months").asc_nulls_last())


def store_capacity_utilisation(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Per store and week (weeks start on Monday): the busiest day's order rows
    against the store's declared capacity, read as orders per day.

    Columns: ``store_id``, ``week_start``, ``capacity``, ``active_days`` (days
    with at least one order), ``total_orders``, ``peak_day_orders``,
    ``days_over_capacity`` (days whose orders exceed the capacity) and
    ``peak_utilisation_pct`` (100 × peak / capacity).  The last two are NULL
    when the capacity is unknown, and the percentage also when it is 0.
    Orders without a store or an order time are left out; a store id repeated
    in the store table takes its largest capacity, and a store missing from it
    keeps its weeks with a NULL capacity.  Ordered by store and week.

    Orders collapse to store-days first (partial aggregation on the map side),
    so the join to stores and the weekly aggregation run on at most
    stores × days rows however the orders are skewed.
    """
    daily = orders.where(F.col("store_id").isNotNull() & F.col("order_time").isNotNull()).groupBy(
        "store_id", order_date().alias("order_date")).agg(F.count(F.lit(1)).alias("day_orders"))
    caps = stores.where(F.col("store_id").isNotNull()).groupBy("store_id").agg(
        F.max("capacity").alias("capacity"))
    over = (F.when(F.col("capacity").isNull(), F.lit(None))
            .when(F.col("day_orders") > F.col("capacity"), F.lit(1)).otherwise(F.lit(0)))
    weekly = daily.join(caps, "store_id", "left").groupBy(
        "store_id", F.date_trunc("week", F.col("order_date")).cast("date").alias("week_start")
    ).agg(
        F.max("capacity").alias("capacity"),
        F.count(F.lit(1)).alias("active_days"),
        F.sum("day_orders").cast("bigint").alias("total_orders"),
        F.max("day_orders").alias("peak_day_orders"),
        F.sum(over).cast("bigint").alias("days_over_capacity"),
    )
    return weekly.withColumn(
        "peak_utilisation_pct", exact_pct("peak_day_orders", "capacity")).orderBy("store_id", "week_start")
