"""Approximate and sampled answers: percentiles within a rank error,
distinct counts within a relative error, frequent products, and uniform
samples that do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions import is_late, minutes_between, order_date
from storepulse.operators.sla import ORDER_COLUMNS


def approx_delivery_percentiles(orders: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Median, 90th and 99th percentile delivery minutes per store, each an
    actual delivery time whose rank is within 1/accuracy of the exact one
    (a mergeable quantile summary per store, built map-side)."""
    delivered = orders.where(F.col("store_id").isNotNull() & F.col("actual_delivery_time").isNotNull())
    minutes = minutes_between("order_time", "actual_delivery_time")
    q = F.percentile_approx(minutes, [0.5, 0.9, 0.99], accuracy)
    return delivered.groupBy("store_id").agg(F.count(F.lit(1)).alias("delivered"), q.alias("_q")).select(
        "store_id", "delivered",
        F.col("_q")[0].alias("p50_minutes"), F.col("_q")[1].alias("p90_minutes"),
        F.col("_q")[2].alias("p99_minutes"))


def approx_distinct_customers(orders: DataFrame, bits: int = 14) -> DataFrame:
    """Per store and order date: exact distinct orders and a HyperLogLog
    estimate of distinct customers from sketches of 2^``bits`` registers, which
    are exact for small groups.

    The exact and the approximate count are separate aggregations joined on
    the (store, date) key: in one aggregation the exact distinct count would
    make Spark expand every row once per distinct aggregate.
    """
    scoped = orders.where(F.col("store_id").isNotNull()).withColumn("order_date", order_date())
    exact = scoped.groupBy("store_id", "order_date").agg(F.countDistinct("order_id").alias("orders"))
    sketch = scoped.groupBy("store_id", "order_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", bits)).alias("approx_customers"))
    return exact.join(sketch, ["store_id", "order_date"]).select(
        "store_id", "order_date", "orders", "approx_customers")


def approx_top_products(items: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of the order lines (non-NULL product),
    with their line counts, from one pass over the lines.

    Lines are counted per product with map-side partial aggregation; the
    total is a scalar subquery over those counts, which reuses the same
    shuffle, so the lines are scanned once and no result passes through the
    driver.
    """
    per_product = items.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("est_lines"))
    total = per_product.agg(F.sum("est_lines")).scalar()
    return per_product.where(F.col("est_lines") >= F.lit(share) * total).select("product_id", "est_lines")


def sampled_breach_by_store(orders: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Late-delivery rate per store estimated from a Bernoulli sample of rows."""
    sample = orders.where(F.col("store_id").isNotNull()).sample(False, fraction, seed)
    late = F.coalesce(is_late(), F.lit(False))
    return sample.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("sampled_rows"),
        (F.lit(100.0) * F.count_if(late) / F.count(F.lit(1))).alias("est_breach_rate_pct"))


def stratified_order_sample(orders: DataFrame, k: int = 100, seed: int = 42) -> DataFrame:
    """``min(k, n)`` order rows per store, uniformly without replacement.

    Each row, and each copy of it by itself, gets a pseudo-random key from a seeded hash of its columns, and the k smallest
    keys of each store are kept, so the sample is the same on every run and every partitioning. Keys are drawn from
    hashes and numbers of copies alone; the rows themselves are only read to find those chosen.
    """
    row = F.xxhash64(*ORDER_COLUMNS)
    rows = orders.where(F.col("store_id").isNotNull()).select(*ORDER_COLUMNS, row.alias("_row"))
    w = Window.partitionBy("store_id").orderBy("_key", "_row")
    chosen = (rows.groupBy("store_id", "_row").agg(F.count("*").alias("_n"))
              .select("store_id", "_row", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_n"))).alias("_copy"))
              .withColumn("_key", F.xxhash64(F.lit(seed), "_row", "_copy"))
              .withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k)
              .groupBy("store_id", "_row").agg(F.count("*").alias("_times")))
    return (rows.join(chosen, ["store_id", "_row"]).select(*ORDER_COLUMNS, "_times").distinct()
            .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_times")))).select(*ORDER_COLUMNS))
