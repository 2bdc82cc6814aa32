"""Which store sends surplus stock to which short store of its city."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.operators.inventory import demand_totals, supply_totals


def stock_balances(stock: DataFrame, items: DataFrame, orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Units restocked minus units sold per (store_id, city, product_id) of a known store; unknown totals count as 0."""
    keys = ["store_id", "product_id"]
    totals = supply_totals(stock).join(demand_totals(items, orders), keys, "full").where(F.col("product_id").isNotNull())
    cities = stores.groupBy("store_id").agg(F.min("city").alias("city"))
    return totals.join(cities, "store_id").select(
        "store_id", "city", "product_id",
        (F.coalesce("total_stocked", F.lit(0)) - F.coalesce("total_sold", F.lit(0))).alias("balance"))


def stock_transfer_plan(stock: DataFrame, items: DataFrame, orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Units that each store sends to each short store of its city, per product, and, without ``from_store_id``, units to buy.

    Givers stand in a line from the largest balance down and takers from the largest shortage down, so each holds an
    interval of a running total. The end points of both lines cut the units into pieces that one giver sends to
    one taker: a piece belongs to the first giver and the first taker that end at or after it. So every store is
    read once and no pairs are listed. Stores without a city give nothing and get nothing; their shortage is bought.
    """
    side = ["product_id", "city", F.col("balance") > 0]
    line = Window.partitionBy(*side).orderBy(F.abs("balance").desc(), "store_id").rowsBetween(Window.unboundedPreceding, 0)
    ends = (stock_balances(stock, items, orders, stores).where("balance < 0 or (balance > 0 and city is not null)")
            .withColumn("upto", F.sum(F.abs("balance")).over(line))
            .groupBy("product_id", "city", "upto").agg(F.max(F.when(F.col("balance") > 0, F.col("store_id"))).alias("giver"),
                                                       F.max(F.when(F.col("balance") < 0, F.col("store_id"))).alias("taker")))
    down = Window.partitionBy("product_id", "city").orderBy(F.desc("upto"))
    behind = down.rowsBetween(Window.unboundedPreceding, 0)
    return ends.select(
        "product_id", F.last("giver", ignorenulls=True).over(behind).alias("from_store_id"),
        F.last("taker", ignorenulls=True).over(behind).alias("to_store_id"),
        (F.col("upto") - F.coalesce(F.lead("upto").over(down), F.lit(0))).cast("bigint").alias("units"),
    ).where(F.col("to_store_id").isNotNull())
