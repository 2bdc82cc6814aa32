"""What becomes of each restocked batch: sold, expired or still on the shelf."""

from __future__ import annotations

import datetime as dt
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions import order_date
from storepulse.operators.feed import current_orders

AS_OF = "2026-06-30"


def lines_with_orders(items: DataFrame, orders: DataFrame) -> DataFrame:
    """(store_id, order_time, product_id, quantity) of every order line with units, each once, with its order's current row.

    Lines and orders are both partitioned by order, so that they are deduplicated and joined in one shuffle."""
    lines = (items.where("quantity > 0").select("order_id", "order_item_id", "product_id", "quantity")
             .repartition("order_id").groupBy("order_id", "order_item_id").agg(F.min("product_id").alias("product_id"), F.min("quantity").alias("quantity")))
    heads = current_orders(orders).where("store_id is not null").select("order_id", "store_id", "order_time")
    return lines.join(heads, "order_id").drop("order_id", "order_item_id")


def daily_sales(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Units sold per (store_id, product_id, day)."""
    return (lines_with_orders(items.where("product_id is not null"), orders)
            .groupBy("store_id", "product_id", order_date().alias("day")).agg(F.sum("quantity").alias("units")))


def _first_in_first_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walks store-product pairs, each in order of days, and returns every batch with the units used of it.

    Rows without a stock_id are a day's demand. Only the usable batches of one pair are held."""
    pair, shelf, schema, done = None, deque(), None, []

    def result() -> pa.RecordBatch:
        out = pa.RecordBatch.from_pylist(done, schema)
        done.clear()
        return out

    for batch in batches:
        schema = batch.schema
        for row in batch.to_pylist():
            if (row["store_id"], row["product_id"]) != pair:
                done += shelf
                pair, shelf = (row["store_id"], row["product_id"]), deque()
            if not row["demand"]:
                shelf.append(row)
                continue
            wanted = row["units"]
            while shelf and wanted:
                oldest = shelf[0]
                usable = oldest["last_day"] is None or oldest["last_day"] >= row["day"]
                taken = min(wanted, oldest["units"] - oldest["used"]) if usable else 0
                oldest["used"] += taken
                wanted -= taken
                if not usable or oldest["used"] == oldest["units"]:
                    done.append(shelf.popleft())
        yield result()
    done += shelf
    if schema is not None:
        yield result()


def batch_fates(stock: DataFrame, products: DataFrame, items: DataFrame, orders: DataFrame,
                as_of: str | dt.date = AS_OF) -> DataFrame:
    """Per restocked batch: units used by ``as_of``, units that expired before it, units left, and its last usable day.

    A batch can be used from the day it arrives until its product's shelf life is over, without end where that is
    unknown. Each day's batches arrive first; then sales and write-offs (negative restocks) use the oldest usable
    units. Demand beyond them is lost.

    Sales are summed per day before they meet the batches, so a pair has at most one row of demand a day, however
    well it sells.
    """
    until = F.lit(str(as_of)).cast("date")
    day = F.unix_date("stock_in_date")
    restocks = stock.where(F.col("stock_in_date") <= until)
    shelf_life = products.groupBy("product_id").agg(F.min("shelf_life_days").alias("shelf_life"))
    arrivals = restocks.where("quantity > 0").join(shelf_life, "product_id", "left").select(
        "store_id", "product_id", day.alias("day"), F.lit(False).alias("demand"), "stock_id", F.col("quantity").cast("bigint").alias("units"),
        (day.cast("bigint") + F.col("shelf_life")).alias("last_day"), F.lit(0).cast("bigint").alias("used"))
    sold = daily_sales(items, orders).where(F.col("day") <= until)
    demand = (sold.unionByName(restocks.where("quantity < 0").select(
                  "store_id", "product_id", F.col("stock_in_date").alias("day"), (-F.col("quantity").cast("bigint")).alias("units")))
              .groupBy("store_id", "product_id", F.unix_date("day").alias("day")).agg(F.sum("units").alias("units"))
              .withColumns({"demand": F.lit(True), "stock_id": F.lit(None).cast("bigint"), "last_day": F.lit(None).cast("bigint"),
                            "used": F.lit(0).cast("bigint")}))
    walked = (arrivals.unionByName(demand).repartition("store_id", "product_id")
              .sortWithinPartitions("store_id", "product_id", "day", "demand", "stock_id"))
    rest = F.col("units") - F.col("used")
    expired = F.coalesce(F.col("last_day") < F.unix_date(until), F.lit(False))
    return walked.mapInArrow(_first_in_first_out, walked.schema).select(
        "stock_id", "store_id", "product_id", F.date_from_unix_date("day").alias("stock_in_date"), F.col("units").cast("int").alias("quantity"),
        F.col("used").alias("used_units"), F.when(expired, rest).otherwise(0).alias("expired_units"),
        F.when(expired, 0).otherwise(rest).alias("left_units"), F.date_from_unix_date(F.col("last_day").cast("int")).alias("last_day"))


def batch_expiry(stock: DataFrame, products: DataFrame, items: DataFrame, orders: DataFrame,
                 as_of: str | dt.date = AS_OF) -> DataFrame:
    """Per restocked batch: units used, expired and left as of a day (see :func:`batch_fates`)."""
    return batch_fates(stock, products, items, orders, as_of).drop("last_day")


def store_accounts(stock: DataFrame, products: DataFrame, items: DataFrame, orders: DataFrame,
                   as_of: str | dt.date = AS_OF) -> DataFrame:
    """Per store and month up to ``as_of``: amounts charged, cost of the goods sold and of those expired, units whose
    cost is unknown, and the profit left.

    Sold and expired units are summed per store, month and product before they meet the product costs.
    """
    placed = order_date() <= F.lit(str(as_of)).cast("date")
    month = F.trunc("day", "month").alias("month")
    money = "decimal(28,2)"
    nothing = F.lit(None).cast("bigint")
    charged = (current_orders(orders).where(F.col("store_id").isNotNull() & placed).withColumn("day", order_date())
               .groupBy("store_id", month).agg(F.sum("order_value").cast(money).alias("charged")))
    sold = (lines_with_orders(items, orders).where(placed).withColumn("day", order_date())
            .groupBy("store_id", month, "product_id").agg(F.sum("quantity").alias("sold")).withColumn("expired", nothing))
    expired = (batch_fates(stock, products, items, orders, as_of).where("expired_units > 0").withColumn("day", F.col("last_day"))
               .groupBy("store_id", month, "product_id").agg(F.sum("expired_units").alias("expired")).withColumn("sold", nothing))
    costs = products.groupBy("product_id").agg(F.min("unit_cost").alias("unit_cost"))
    goods = (sold.unionByName(expired).join(costs, "product_id", "left").groupBy("store_id", "month").agg(
        *[F.sum(F.col(units).cast("decimal(18,0)") * F.col("unit_cost")).cast(money).alias(cost) for units, cost in (("sold", "goods_cost"), ("expired", "waste_cost"))],
        F.sum(F.when(F.col("unit_cost").isNull(), F.coalesce("sold", "expired"))).alias("uncosted_units")))
    amounts = ["charged", "goods_cost", "waste_cost"]
    return (charged.join(goods, ["store_id", "month"], "full")
            .select("store_id", "month", *[F.coalesce(c, F.lit(0).cast(money)).alias(c) for c in amounts],
                    F.coalesce("uncosted_units", F.lit(0)).cast("bigint").alias("uncosted_units"))
            .withColumn("profit", (F.col("charged") - F.col("goods_cost") - F.col("waste_cost")).cast(money)))
