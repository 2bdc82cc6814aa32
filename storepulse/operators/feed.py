"""The order feed: one current row per order out of repeats, early copies
and late rows.

The winning row of an order has the greatest ``actual_delivery_time`` (NULL
lowest), then the greatest (order_time, promised_delivery_time, store_id,
customer_id, rider_id, order_value), NULL lowest in each.  That is a total
order on rows, so the winner does not depend on how the feed is split into
batches, on their order, or on a batch arriving twice.  It is computed as a
``max`` over a struct, which Spark aggregates partially on the map side, so
an order repeated many times never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.operators.sla import ORDER_COLUMNS

# Fields compared, in priority order, to pick an order's current row.
WINNER_ORDER = (
    "actual_delivery_time",
    "order_time",
    "promised_delivery_time",
    "store_id",
    "customer_id",
    "rider_id",
    "order_value",
)


def current_orders(orders: DataFrame) -> DataFrame:
    """One row per ``order_id``: the winning row of the feed."""
    best = F.max(F.struct(*[F.col(c) for c in WINNER_ORDER])).alias("_w")
    return orders.groupBy("order_id").agg(best).select(
        "order_id", *[F.col(f"_w.{c}").alias(c) for c in WINNER_ORDER]
    ).select(*ORDER_COLUMNS)


def merge_orders(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Update-or-insert ``batch`` into ``target`` (both order tables)."""
    incoming = batch.select(*ORDER_COLUMNS)
    if target is None:
        return current_orders(incoming)
    return current_orders(target.select(*ORDER_COLUMNS).unionByName(incoming))
