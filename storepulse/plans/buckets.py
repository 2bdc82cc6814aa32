"""Orders and their lines stored so that joining them needs no shuffle."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame

BY_ORDER = ("delivery_orders", "order_items")


def store_by_order(tables: Mapping[str, DataFrame], folder: str, database: str = "default", buckets: int = 2048) -> None:
    """Store orders and order lines as tables of ``database``, below ``folder``, in buckets sorted by order.

    Every report takes ``spark.table("<database>.order_items")`` and ``spark.table("<database>.delivery_orders")`` like any
    other table, and then joins lines to orders bucket by bucket. One bucket should fit into a task: 2048 suit a
    few hundred gigabytes of lines. Existing tables are left alone with an error.
    """
    for name in BY_ORDER:
        (tables[name].repartition(buckets, "order_id").write.bucketBy(buckets, "order_id").sortBy("order_id")
         .option("path", os.path.join(folder, name)).saveAsTable(f"{database}.{name}"))
