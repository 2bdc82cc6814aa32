"""Planning operators: restock schedules, dense restock ids and reproducible
weighted basket draws."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions import md5_draw
from storepulse.operators.ids import dense_ids, running_totals

# Days between restocks of a perishable and of any other product.
DEFAULT_GAPS = (3, 14)
# A product is perishable when its shelf life is at most this many days.
PERISHABLE_DAYS = 10
# Demand assumed for a store-product pair with no sales record.
UNSEEN_DEMAND = 30
MIN_BATCH_UNITS = 5

# Integer draw weight of each product category (exact text match; any other
# category, NULL included, weighs 0).
CATEGORY_WEIGHTS: dict[str, int] = {
    "Dairy": 30,
    "Fresh Produce": 30,
    "Bakery": 15,
    "Snacks": 25,
    "Beverages": 20,
    "Personal Care": 8,
    "Household": 8,
    "Frozen Foods": 12,
    "Staples": 16,
    "Baby Care": 5,
}


def assign_dense_ids(stock: DataFrame) -> DataFrame:
    """Dense surrogate ids 1..N for restock events in the order
    (store_id, product_id, stock_in_date, stock_id), NULLs first, with the
    matching ``B<id>`` batch ids.  Independent of partitioning."""
    order = [F.col(c).asc_nulls_first() for c in ("store_id", "product_id", "stock_in_date", "stock_id")]
    numbered = dense_ids(stock.select("store_id", "product_id", "stock_in_date", "stock_id"), order)
    return numbered.select("stock_id", "new_id",
                           F.concat(F.lit("B"), F.col("new_id").cast("string")).alias("new_batch_id"))


def restock_plan(stores: DataFrame, products: DataFrame, demand: DataFrame,
                 start: dt.date | str = "2026-04-01", days: int = 90, cover: float = 1,
                 gaps: tuple[int, int] = DEFAULT_GAPS) -> DataFrame:
    """Dated restock batches for every store and catalogue product covering the
    observed demand (``demand``: store_id, product_id, total_sold).

    Perishables are restocked every ``gaps[0]`` days, others every ``gaps[1]``.
    batches = max(1, days // gap); units = max(5, floor(demand × cover / batches));
    batch i falls on start + i × gap and never after start + days.

    The catalogue (a fixed-size dimension) is gathered into one array, a
    scalar subquery attached to every store row, and exploded: the
    store × catalogue grid is the result itself, and no join enumerates pairs.
    """
    perishable_gap, other_gap = gaps
    catalogue = products.select(F.sort_array(F.collect_list(F.struct(
        F.col("product_id"),
        F.coalesce(F.col("shelf_life_days") <= PERISHABLE_DAYS, F.lit(False)).alias("perishable"),
    ))).alias("_catalogue"))
    grid = stores.select("store_id", F.inline(catalogue.scalar()))
    sold = demand.select("store_id", "product_id", F.col("total_sold"), F.lit(True).alias("_seen"))
    pairs = grid.join(sold, ["store_id", "product_id"], "left")
    units_wanted = (F.when(F.col("_seen").isNull(), F.lit(UNSEEN_DEMAND))
                    .otherwise(F.coalesce(F.col("total_sold"), F.lit(0))))
    gap = F.when(F.col("perishable"), F.lit(perishable_gap)).otherwise(F.lit(other_gap))
    batches = F.greatest(F.lit(1), F.floor(F.lit(days) / gap).cast("int"))
    start_d = F.lit(str(start)).cast("date")
    planned = pairs.select(
        "store_id", "product_id", gap.alias("_gap"), batches.alias("_batches"),
        units_wanted.cast("bigint").alias("_demand"))
    units = F.greatest(F.lit(MIN_BATCH_UNITS).cast("bigint"), F.floor(
        F.col("_demand").cast("decimal(20,0)") * F.lit(Decimal(str(cover))) / F.col("_batches")
    ).cast("bigint"))
    batches_rows = planned.select(
        "store_id", "product_id", units.alias("quantity"),
        F.explode(F.sequence(F.lit(0), F.col("_batches") - 1)).alias("_i"), "_gap")
    dated = batches_rows.select(
        "store_id", "product_id", "quantity",
        F.date_add(start_d, F.col("_i") * F.col("_gap")).alias("stock_in_date")
    ).where(F.col("stock_in_date") <= F.date_add(start_d, F.lit(days)))
    order = [F.col(c).asc_nulls_first() for c in ("store_id", "product_id", "stock_in_date")]
    numbered = dense_ids(dated, order, "stock_id")
    return numbered.select("stock_id", "store_id", "product_id", "stock_in_date", "quantity",
                           F.concat(F.lit("B"), F.col("stock_id").cast("string")).alias("batch_id"))


def weighted_sample(keys: DataFrame, key: str, items: DataFrame, item: str, weight: str,
                    n: int, seed: int) -> DataFrame:
    """For every distinct ``key`` of ``keys``, ``n`` draws with replacement
    from ``items``, each item drawn in proportion to its integer ``weight``.

    Draw i of a key is the first 8 hex digits of ``md5('seed:key:i')`` modulo
    the total weight, mapped to the item whose cumulative-weight interval
    (items in ascending ``item`` order) holds it.  The value depends only on
    the key, the draw number and the seed — never on partitioning.  The
    lookup is an equi-join on a coarse bucket of the draw value against the
    items' intervals (about two rows per item), followed by the exact
    interval test.  Running weights are summed per range partition.
    """
    weighted = items.select(F.col(item).alias("_item"), F.col(weight).cast("bigint").alias("_w"))
    stats = weighted.agg(F.sum("_w").alias("total"), F.count(F.lit(1)).alias("k")).first()
    total = int(stats["total"] or 0)
    if total <= 0:
        raise ValueError("no item has a positive weight")
    intervals = running_totals(weighted.where(F.col("_w") > 0), [F.col("_item").asc()], F.col("_w"), "_lo")
    width = max(1, -(-total // max(1, int(stats["k"]))))
    buckets = intervals.select(
        "_item", "_lo", "_w",
        F.explode(F.sequence(F.floor(F.col("_lo") / width).cast("bigint"),
                             F.floor((F.col("_lo") + F.col("_w") - 1) / width).cast("bigint")))
        .alias("_bucket"))
    draws = (keys.select(F.col(key)).distinct()
             .select(F.col(key), F.explode(F.sequence(F.lit(1), F.lit(n))).alias("draw"))
             .withColumn("_h", md5_draw(seed, F.col(key), F.col("draw"), F.lit(total)))
             .withColumn("_bucket", F.floor(F.col("_h") / width).cast("bigint")))
    return (draws.join(buckets, "_bucket", "inner")
            .where((F.col("_h") >= F.col("_lo")) & (F.col("_h") < F.col("_lo") + F.col("_w")))
            .select(F.col(key), F.col("draw").cast("int").alias("draw"), F.col("_item").alias(item)))


def weighted_basket_sample(orders: DataFrame, products: DataFrame, n: int = 3, seed: int = 42,
                           weights: Mapping[str, int] | None = None) -> DataFrame:
    """For every distinct order, ``n`` weighted draws with replacement from the
    product catalogue, each product weighing its category's weight (exact
    category text; any other category weighs 0)."""
    weights = dict(CATEGORY_WEIGHTS if weights is None else weights)
    weight_of = F.try_element_at(
        F.create_map(*[x for k, v in weights.items() for x in (F.lit(k), F.lit(v))]),
        F.col("category"))
    catalogue = products.select("product_id", F.coalesce(weight_of, F.lit(0)).alias("weight"))
    return weighted_sample(orders, "order_id", catalogue, "product_id", "weight", n, seed)
