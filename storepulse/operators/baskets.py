"""What customers come back for and buy together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions import exact_pct, is_late
from storepulse.operators.feed import current_orders

WEEK_SECONDS = 7 * 24 * 3600


def customer_retention(orders: DataFrame, until: str = "2026-07-01", weeks: int = 12) -> DataFrame:
    """Per number of weeks, and by whether the first delivery was late: customers whose first order is that old by
    ``until``, and how many of them ordered again within that time.

    Only a customer's first two orders matter. They are reduced to counts per age and gap in whole weeks before the
    numbers of weeks are laid out.
    """
    order = Window.partitionBy("customer_id").orderBy("order_time", "order_id")
    two = (current_orders(orders).where("customer_id is not null").withColumn("place", F.row_number().over(order)).where("place <= 2")
           .groupBy("customer_id").agg(F.min("order_time").alias("first"), F.max(F.when(F.col("place") == 2, F.col("order_time"))).alias("second"),
                                       F.max((F.col("place") == 1) & F.coalesce(is_late(), F.lit(False))).alias("first_late")))
    end = F.lit(until).cast("date").cast("timestamp_ntz")

    def whole_weeks(later: Column) -> Column:
        return F.floor(F.timestamp_diff("SECOND", F.col("first"), later) / WEEK_SECONDS).cast("int")

    counts = two.groupBy("first_late", whole_weeks(end).alias("age"), whole_weeks(F.col("second")).alias("gap")).agg(F.count("*").alias("n"))
    spans = counts.withColumn("weeks", F.explode(F.sequence(F.lit(1), F.lit(weeks)))).where("age >= weeks")
    return spans.groupBy("first_late", "weeks").agg(
        F.sum("n").alias("customers"), F.coalesce(F.sum(F.when(F.col("gap") < F.col("weeks"), F.col("n"))), F.lit(0)).alias("returned"),
    ).withColumn("returned_pct", exact_pct("returned", "customers"))


def products_bought_together(items: DataFrame) -> DataFrame:
    """Every pair of products found in one order: orders with both, with each, and the lift of the two over chance.

    The pairs of an order are made within its row and summed before they are shuffled, so that what moves is at most the square of the
    catalogue per task.
    """
    baskets = items.where("product_id is not null").groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("products"))
    alone = baskets.select(F.explode("products").alias("product_id")).groupBy("product_id").agg(F.count("*").alias("n"))
    pairs = (baskets.select(F.posexplode("products").alias("place", "product_a"), "products")
             .select("product_a", F.explode(F.expr("slice(products, place + 2, size(products))")).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count("*").alias("baskets_together")))
    a, b = (alone.select(F.col("product_id").alias(f"product_{x}"), F.col("n").alias(f"baskets_{x}")) for x in "ab")
    total = baskets.agg(F.count("*").cast("double")).scalar()
    return pairs.join(a, "product_a").join(b, "product_b").select(
        "product_a", "product_b", "baskets_together", "baskets_a", "baskets_b",
        (F.col("baskets_together") * total / (F.col("baskets_a") * F.col("baskets_b").cast("double"))).alias("lift"))


def discount_cannibalisation(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per product: orders that have it only at a discount and only at full price, with the mean units of it and of
    other full-price products of its category in both.

    Lines are summed per order and product; the other units follow from the order's total of the category, so products of one
    order are never paired.
    """
    priced = products.where("price is not null and category is not null").groupBy("product_id").agg(
        F.min("price").alias("price"), F.min("category").alias("category"))
    lines = (items.where("quantity > 0 and price_at_order is not null").select("order_id", "order_item_id", "product_id", "quantity", "price_at_order")
             .repartition("order_id").groupBy("order_id", "order_item_id")
             .agg(*[F.min(c).alias(c) for c in ("product_id", "quantity", "price_at_order")]).join(priced, "product_id"))
    full = F.col("price_at_order") >= F.col("price")
    held = lines.groupBy("order_id", "category", "product_id").agg(
        F.sum("quantity").alias("units"), F.sum(F.when(full, F.col("quantity")).otherwise(0)).alias("full_units"), F.count_if(full).alias("full"),
        F.count("*").alias("lines"))
    others = F.sum("full_units").over(Window.partitionBy("order_id", "category")) - F.col("full_units")
    kinds = {"discount": F.col("full") == 0, "full_price": F.col("full") == F.col("lines")}
    held = held.withColumn("others", others)
    return held.groupBy("product_id").agg(
        *[F.count_if(kind).alias(f"{name}_orders") for name, kind in kinds.items()],
        *[F.avg(F.when(kind, F.col(column))).alias(f"{label}_units_{name}")
          for label, column in (("own", "units"), ("other", "others")) for name, kind in kinds.items()],
    ).where("discount_orders > 0 and full_price_orders > 0")
