"""Riders: how many a store needs at once, and how fast each one is for the conditions met."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions import minutes_between
from storepulse.operators.enrich import orders_with_conditions
from storepulse.operators.feed import current_orders


def rider_staffing(orders: DataFrame, riders: DataFrame) -> DataFrame:
    """Per store and clock hour with a delivery under way: the most at one moment, the riders employed and those short.

    A delivery is under way from its order time up to, not including, its delivery time. It is cut at clock hours, so
    that every store-hour is swept by itself: starts and ends at the same instant are added up first, and the
    running total of these is the number under way.
    """
    one_hour = F.expr("interval 1 hour")
    start, end = F.col("order_time"), F.col("actual_delivery_time")
    hours = F.sequence(F.date_trunc("hour", start).cast("timestamp_ntz"),
                       F.date_trunc("hour", end - F.expr("interval 1 microsecond")).cast("timestamp_ntz"), one_hour)
    cut = (current_orders(orders).where(F.col("store_id").isNotNull() & (end > start))
           .select("store_id", "order_time", "actual_delivery_time", F.explode(hours).alias("hour_start")))
    changes = F.array(F.struct(F.greatest("order_time", "hour_start").alias("at"), F.lit(1).alias("change")),
                      F.struct(F.least("actual_delivery_time", F.col("hour_start") + one_hour).alias("at"), F.lit(-1).alias("change")))
    instants = (cut.select("store_id", "hour_start", F.inline(changes))
                .groupBy("store_id", "hour_start", "at").agg(F.sum("change").alias("change")))
    sweep = Window.partitionBy("store_id", "hour_start").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    peaks = (instants.withColumn("under_way", F.sum("change").over(sweep))
             .groupBy("store_id", "hour_start").agg(F.max("under_way").alias("peak_orders")))
    joined = riders.where("store_id is not null").groupBy("store_id").agg(
        F.collect_list(F.coalesce("join_date", F.lit("0001-01-01").cast("date"))).alias("joined"))
    employed = F.coalesce(F.size(F.filter("joined", lambda d: d <= F.to_date("hour_start"))), F.lit(0)).cast("bigint")
    return (peaks.join(joined, "store_id", "left")
            .select("store_id", "hour_start", "peak_orders", F.when(F.col("joined").isNull(), 0).otherwise(employed).cast("bigint").alias("riders"))
            .withColumn("riders_short", F.greatest(F.col("peak_orders") - F.col("riders"), F.lit(0)).cast("bigint")))


def rider_efficiency(orders: DataFrame, stores: DataFrame, flags: DataFrame) -> DataFrame:
    """Per rider: deliveries, their mean minutes, and the mean minutes usual for the same store, traffic and weather.

    Deliveries are summed per rider and condition first; the usual minutes follow from these sums, so that no
    delivery is joined back to its group.
    """
    condition = ["store_id", "traffic_level", "weather"]
    rows = (orders_with_conditions(orders, stores, flags).where("store_id is not null and actual_delivery_time is not null").distinct()
            .withColumn("minutes", minutes_between("order_time", "actual_delivery_time")))
    sums = rows.groupBy("rider_id", *condition).agg(F.count("*").alias("n"), F.sum("minutes").alias("minutes"))
    usual = Window.partitionBy(*condition)
    return (sums.withColumn("usual", F.sum("minutes").over(usual) / F.sum("n").over(usual))
            .where("rider_id is not null").groupBy("rider_id")
            .agg(F.sum("n").alias("deliveries"), (F.sum("minutes") / F.sum("n")).alias("mean_minutes"),
                 (F.sum(F.col("usual") * F.col("n")) / F.sum("n")).alias("usual_minutes")))
