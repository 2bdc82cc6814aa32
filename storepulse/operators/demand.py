"""Demand shape: who orders how often, when orders arrive, what baskets hold
and what sells where."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.functions import hour_band, is_weekend, order_date, order_hour
from storepulse.operators.inventory import demand_totals, sold_lines

# Order-frequency tiers of a customer: (upper bound of distinct orders, label).
CUSTOMER_TIERS: tuple[tuple[int, str], ...] = ((0, "0"), (3, "1-3"), (8, "4-8"))
TOP_CUSTOMER_TIER = "9+"

REVENUE_TYPE = T.DecimalType(18, 2)


def customer_tiers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers and their distinct orders per (city as stored, tier)."""
    per_customer = (orders.where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id").agg(F.countDistinct("order_id").alias("_n")))
    n = F.coalesce(F.col("_n"), F.lit(0))
    tier = None
    for upper, label in CUSTOMER_TIERS:
        tier = F.when(n <= upper, label) if tier is None else tier.when(n <= upper, label)
    tier = tier.otherwise(TOP_CUSTOMER_TIER)
    joined = customers.select("customer_id", "city").join(per_customer, "customer_id", "left")
    return joined.groupBy("city", tier.alias("tier")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum(n).cast("bigint").alias("orders"))


def _banded_orders(orders: DataFrame, *keys: str) -> DataFrame:
    """Distinct orders per (keys, hour band, weekend flag)."""
    return orders.groupBy(
        *keys, hour_band(order_hour()).alias("hour_band"),
        is_weekend(order_date()).alias("is_weekend"),
    ).agg(F.countDistinct("order_id").alias("orders"))


def demand_profile(orders: DataFrame) -> DataFrame:
    """Share of distinct orders per hour band and weekend flag.

    The share divides by the total over the (at most six) result rows, so the
    window below sees six rows, never the orders.
    """
    banded = _banded_orders(orders)
    total = F.sum("orders").over(Window.partitionBy())
    return banded.withColumn("order_share", F.col("orders").cast("double") / total)


def demand_profile_by_store(orders: DataFrame) -> DataFrame:
    """Each store's share of its distinct orders per hour band and weekend flag."""
    banded = _banded_orders(orders.where(F.col("store_id").isNotNull()), "store_id")
    total = F.sum("orders").over(Window.partitionBy("store_id"))
    return banded.withColumn("order_share", F.col("orders").cast("double") / total)


def _day_counts(start: dt.date, end: dt.date) -> tuple[int, int]:
    days = (end - start).days + 1
    weekend = sum(1 for k in range(days) if (start + dt.timedelta(days=k)).weekday() >= 5)
    return weekend, days - weekend


def weekend_uplift(orders: DataFrame, start: dt.date | str = "2026-04-01",
                   end: dt.date | str = "2026-06-30") -> DataFrame:
    """Per store: distinct orders on weekend days and weekdays of the period,
    and orders per weekend day relative to orders per weekday."""
    start_d = dt.date.fromisoformat(str(start))
    end_d = dt.date.fromisoformat(str(end))
    weekend_days, weekdays = _day_counts(start_d, end_d)
    d = order_date()
    scoped = orders.where(F.col("store_id").isNotNull()
                          & d.between(F.lit(start_d), F.lit(end_d)))
    per_order = scoped.select("store_id", "order_id", is_weekend(d).alias("_we")).distinct()
    counts = per_order.groupBy("store_id").agg(
        F.count_if(F.col("_we")).alias("weekend_orders"),
        F.count_if(~F.col("_we")).alias("weekday_orders"))
    uplift = F.when(F.col("weekday_orders") > 0,
                    (F.col("weekend_orders").cast("double") / F.lit(float(weekend_days)))
                    / (F.col("weekday_orders").cast("double") / F.lit(float(weekdays))))
    return counts.withColumn("uplift", uplift)


def basket_size_distribution(orders: DataFrame, items: DataFrame) -> DataFrame:
    """How many distinct orders have 0, 1, 2, ... distinct lines."""
    lines = (items.select("order_id", "order_item_id").distinct()
             .groupBy("order_id").agg(F.count(F.lit(1)).alias("_lines")))
    heads = orders.select("order_id").distinct()
    sized = heads.join(lines, "order_id", "left").select(
        F.coalesce(F.col("_lines"), F.lit(0)).cast("bigint").alias("lines"))
    return sized.groupBy("lines").agg(F.count(F.lit(1)).alias("orders"))


def revenue_by_store_category(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Units and line revenue per (store, product category as stored)."""
    lines = sold_lines(items, orders, "price_at_order").join(
        products.select("product_id", "category"), "product_id", "inner")
    return lines.groupBy("store_id", "category").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum(F.col("quantity") * F.col("price_at_order")), F.lit(0))
        .cast(REVENUE_TYPE).alias("revenue"),
    )


def top_products_per_store(items: DataFrame, orders: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-selling products of each store by units sold.

    The window is partitioned by store over the store's sold products, so a
    partition is bounded by the catalogue, not by the orders.
    """
    demand = demand_totals(items, orders).where(
        F.col("store_id").isNotNull() & F.col("product_id").isNotNull()
        & F.col("total_sold").isNotNull())
    w = Window.partitionBy("store_id").orderBy(F.col("total_sold").desc(), F.col("product_id").asc())
    return (demand.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("store_id", "rank", "product_id", "total_sold"))
