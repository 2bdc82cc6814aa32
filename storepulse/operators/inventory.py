"""Stock against demand: where restocks do not match what stores sell.

``inventory_stock`` holds restock events, not stock levels, so supply is the
sum of all restocks of a store-product pair over all history, and demand the
sum of the units sold on its order lines.  Both are aggregated before they
meet (joining raw restocks to raw lines would also multiply the sums).
Mismatch starts from supply: a pair sold but never stocked is invisible to
it.  Percentages are exact decimals rounded half away from zero.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.functions import BREACH_RATE_TYPE, exact_pct, order_date

_EXACT = T.DecimalType(20, 0)


def supply_totals(stock: DataFrame) -> DataFrame:
    """Units restocked per (store_id, product_id) over all history.

    Every row counts, zero and negative quantities included; NULL quantities
    are ignored, and a pair whose quantities are all NULL totals NULL.
    """
    return stock.groupBy("store_id", "product_id").agg(
        F.sum("quantity").cast("bigint").alias("total_stocked"))


def sold_lines(items: DataFrame, orders: DataFrame, *line_columns: str) -> DataFrame:
    """Order lines joined to every order row with their ``order_id`` (lines of
    unknown orders drop out; a repeated order row counts its lines again).

    Returns ``store_id, product_id, quantity, order_time`` plus any extra
    ``line_columns`` — the one large fact-to-fact shuffle of the inventory
    reports, keyed on ``order_id``.
    """
    lines = items.select("order_id", "product_id", "quantity", *line_columns)
    heads = orders.select("order_id", "store_id", "order_time")
    return lines.join(heads, "order_id", "inner").select(
        "store_id", "product_id", "quantity", "order_time", *line_columns)


def demand_totals(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Units sold per (store_id, product_id); NULL keys form their own groups,
    and ``total_sold`` is NULL when every quantity of the pair is NULL."""
    return sold_lines(items, orders).groupBy("store_id", "product_id").agg(
        F.sum("quantity").cast("bigint").alias("total_sold"))


def _supply_vs_demand(stock: DataFrame, items: DataFrame, orders: DataFrame) -> DataFrame:
    supply = supply_totals(stock)
    demand = demand_totals(items, orders)
    return supply.join(demand, ["store_id", "product_id"], "left").select(
        "store_id", "product_id", "total_stocked",
        F.coalesce(F.col("total_sold"), F.lit(0)).cast("bigint").alias("total_sold"))


def inventory_mismatch(stock: DataFrame, items: DataFrame, orders: DataFrame,
                       products: DataFrame) -> DataFrame:
    """Per stocked pair of a known product: stocked, sold, surplus and the
    surplus as a percentage of stocked units (NULL when nothing was stocked)."""
    pairs = _supply_vs_demand(stock, items, orders)
    catalogue = products.select("product_id", "product_name", "category")
    surplus = F.col("total_stocked") - F.col("total_sold")
    return pairs.join(catalogue, "product_id", "inner").select(
        "store_id", "product_id", "product_name", "category", "total_stocked", "total_sold",
        surplus.cast("bigint").alias("surplus_units"),
        exact_pct(surplus, F.col("total_stocked")).alias("surplus_pct"),
    )


def top_overstocked(stock: DataFrame, items: DataFrame, orders: DataFrame,
                    products: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` pairs with the highest surplus percentage (NULL first)."""
    return inventory_mismatch(stock, items, orders, products).orderBy(
        F.col("surplus_pct").desc_nulls_first(), F.col("store_id").asc(),
        F.col("product_id").asc()).limit(n)


def top_understocked(stock: DataFrame, items: DataFrame, orders: DataFrame,
                     products: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` pairs with the lowest surplus percentage (NULL last)."""
    return inventory_mismatch(stock, items, orders, products).orderBy(
        F.col("surplus_pct").asc_nulls_last(), F.col("store_id").asc(),
        F.col("product_id").asc()).limit(n)


def _abs_mismatch(stocked: Column, sold: Column) -> Column:
    """Unrounded |100 × (stocked − sold) / stocked| as an exact decimal."""
    ratio = F.try_divide(F.lit(Decimal("100.0")) * (stocked - sold).cast(_EXACT),
                         F.nullif(stocked, F.lit(0)).cast(_EXACT))
    return F.abs(ratio)


def store_mismatch(stock: DataFrame, items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per store of the restock table: its stocked pairs and the plain mean of
    their unrounded absolute surplus percentages, rounded to 2 places."""
    pairs = _supply_vs_demand(stock, items, orders)
    return pairs.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.round(F.avg(_abs_mismatch(F.col("total_stocked"), F.col("total_sold"))), 2)
        .try_cast(BREACH_RATE_TYPE).alias("avg_mismatch_pct"),
    )


def store_health(orders: DataFrame, stock: DataFrame, items: DataFrame) -> DataFrame:
    """Per store with both orders and restocks: the mean of its rounded
    late-delivery rate and its rounded average absolute mismatch, rounded
    again; higher is worse, worst first."""
    from storepulse.operators.sla import breach_rate

    sla = breach_rate(orders.where(F.col("store_id").isNotNull()), ["store_id"]).select(
        "store_id", "breach_rate_pct")
    inv = store_mismatch(stock, items, orders).select("store_id", "avg_mismatch_pct")
    penalty = F.round((F.col("breach_rate_pct") + F.col("avg_mismatch_pct")) / F.lit(Decimal(2)), 2)
    return (sla.join(inv, "store_id", "inner")
            .select("store_id", "breach_rate_pct", "avg_mismatch_pct",
                    penalty.try_cast(BREACH_RATE_TYPE).alias("health_score_penalty"))
            .orderBy(F.col("health_score_penalty").desc_nulls_first(), F.col("store_id").asc()))


def _regime(low: float, high: float) -> Column:
    lo = F.lit(Decimal(str(low)))
    hi = F.lit(Decimal(str(high)))
    stocked = F.col("total_stocked").cast(_EXACT)
    sold = F.col("total_sold").cast(_EXACT)
    return (F.when(stocked.isNull(), F.lit(None).cast("string"))
            .when(stocked < lo * sold, "understocked")
            .when(stocked > hi * sold, "overstocked")
            .otherwise("matched"))


def stock_regimes(mismatch: DataFrame, low: float = 0.9, high: float = 1.1) -> DataFrame:
    """Label each stocked pair understocked (stocked < low × sold), overstocked
    (stocked > high × sold) or matched; exact decimal comparison, NULL when
    nothing is known of the stocked units."""
    return mismatch.select("store_id", "product_id", "total_stocked", "total_sold",
                           _regime(low, high).alias("regime"))


def category_mismatch(mismatch: DataFrame, low: float = 0.9, high: float = 1.1) -> DataFrame:
    """Per product category (as stored, NULL a group): stocked pairs by regime."""
    r = _regime(low, high)
    return mismatch.groupBy("category").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(r == "overstocked").alias("overstocked"),
        F.count_if(r == "understocked").alias("understocked"),
        F.count_if(r == "matched").alias("matched"),
        F.count_if(r.isNull()).alias("unlabeled"),
    )


def product_split_stock(mismatch: DataFrame, products: DataFrame,
                        low: float = 0.9, high: float = 1.1) -> DataFrame:
    """Products overstocked at some stores and understocked at others."""
    r = F.col("regime")
    counts = stock_regimes(mismatch, low, high).groupBy("product_id").agg(
        F.count_if(r == "overstocked").alias("overstocked_stores"),
        F.count_if(r == "understocked").alias("understocked_stores"),
        F.count_if(r == "matched").alias("matched_stores"),
    ).where((F.col("overstocked_stores") > 0) & (F.col("understocked_stores") > 0))
    return counts.join(products.select("product_id", "product_name"), "product_id", "left").select(
        "product_id", "product_name", "overstocked_stores", "understocked_stores", "matched_stores")


def daily_stock_flow(stock: DataFrame, items: DataFrame, orders: DataFrame) -> DataFrame:
    """Units restocked and sold per (store_id, product_id, day); NULL stores
    and products are left out, NULL quantities ignored."""
    restocks = (stock.where(F.col("store_id").isNotNull() & F.col("product_id").isNotNull())
                .select("store_id", "product_id", F.col("stock_in_date").alias("day"),
                        F.col("quantity").cast("bigint").alias("stocked"),
                        F.lit(None).cast("bigint").alias("sold")))
    sales = (sold_lines(items, orders)
             .where(F.col("store_id").isNotNull() & F.col("product_id").isNotNull())
             .select("store_id", "product_id", order_date("order_time").alias("day"),
                     F.lit(None).cast("bigint").alias("stocked"),
                     F.col("quantity").cast("bigint").alias("sold")))
    return restocks.unionByName(sales).groupBy("store_id", "product_id", "day").agg(
        F.coalesce(F.sum("stocked"), F.lit(0)).cast("bigint").alias("stocked"),
        F.coalesce(F.sum("sold"), F.lit(0)).cast("bigint").alias("sold"),
    )


def running_stock_balance(stock: DataFrame, items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per store, product and active day: units restocked, units sold and the
    running balance of all restocks minus all sales up to that day.

    The running sum is a window per (store, product) ordered by day; a pair
    has at most one row per day, so its partition is bounded by the calendar.
    """
    flow = daily_stock_flow(stock, items, orders)
    w = (Window.partitionBy("store_id", "product_id").orderBy("day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return flow.withColumn("balance", F.sum(F.col("stocked") - F.col("sold")).over(w).cast("bigint"))


def stockout_days(balance: DataFrame) -> DataFrame:
    """Per pair with a negative running balance: its active days, negative
    days and the first negative day."""
    neg = F.col("balance") < 0
    return (balance.groupBy("store_id", "product_id")
            .agg(F.count(F.lit(1)).alias("active_days"),
                 F.count_if(neg).alias("negative_days"),
                 F.min(F.when(neg, F.col("day"))).alias("first_negative_day"))
            .where(F.col("negative_days") > 0))


def restock_cadence(stock: DataFrame, products: DataFrame) -> DataFrame:
    """Per pair restocked on two or more dates: rows, distinct dates, the mean
    gap in days and whether the product is perishable (shelf life ≤ 10)."""
    cadence = (stock.groupBy("store_id", "product_id")
               .agg(F.count(F.lit(1)).alias("restock_rows"),
                    F.countDistinct("stock_in_date").alias("restock_dates"),
                    F.min("stock_in_date").alias("_first"),
                    F.max("stock_in_date").alias("_last"))
               .where(F.col("restock_dates") >= 2))
    shelf = products.select("product_id", (F.col("shelf_life_days") <= 10).alias("perishable"))
    return cadence.join(shelf, "product_id", "left").select(
        "store_id", "product_id", "restock_rows", "restock_dates",
        (F.datediff("_last", "_first").cast("double") / (F.col("restock_dates") - 1))
        .alias("mean_gap_days"),
        "perishable")


def store_health_rank(health: DataFrame) -> DataFrame:
    """Store health with ranks of the penalty, the breach rate and the
    mismatch: 1 + the number of stores with a strictly greater value."""
    from storepulse.operators.ids import rank_desc
    from storepulse.session import computed_once

    ranked = rank_desc(computed_once(health), {"health_score_penalty": "penalty_rank",
                                "breach_rate_pct": "breach_rank",
                                "avg_mismatch_pct": "mismatch_rank"})
    return ranked.orderBy(F.col("penalty_rank").asc_nulls_last(), F.col("store_id").asc())
