"""Declared schemas and constraint metadata of the eight operational tables.

The tables describe a rapid-delivery grocery business that ships from small
urban warehouses ("dark stores").  Each table has one explicit ``StructType``;
nothing is ever inferred.  Constraint metadata (primary keys, references,
domains and declared widths) drives the validation jobs in
:mod:`storepulse.operators.quality` and the loaders in :mod:`storepulse.plans`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_ID = T.LongType()
_MONEY = T.DecimalType(10, 2)
_TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "customers": _struct(("customer_id", _ID), ("city", T.StringType())),
    "dark_stores": _struct(
        ("store_id", _ID),
        ("city", T.StringType()),
        ("zone", T.StringType()),
        ("capacity", T.IntegerType()),
        ("opening_date", T.DateType()),
    ),
    "products": _struct(
        ("product_id", _ID),
        ("product_name", T.StringType()),
        ("category", T.StringType()),
        ("shelf_life_days", T.IntegerType()),
        ("unit_cost", _MONEY),
        ("price", _MONEY),
    ),
    "riders": _struct(("rider_id", _ID), ("store_id", _ID), ("join_date", T.DateType())),
    "inventory_stock": _struct(
        ("stock_id", _ID),
        ("store_id", _ID),
        ("product_id", _ID),
        ("stock_in_date", T.DateType()),
        ("quantity", T.IntegerType()),
        ("batch_id", T.StringType()),
    ),
    "delivery_orders": _struct(
        ("order_id", _ID),
        ("customer_id", _ID),
        ("store_id", _ID),
        ("rider_id", _ID),
        ("order_time", _TS),
        ("promised_delivery_time", _TS),
        ("actual_delivery_time", _TS),
        ("order_value", _MONEY),
    ),
    "order_items": _struct(
        ("order_item_id", _ID),
        ("order_id", _ID),
        ("product_id", _ID),
        ("quantity", T.IntegerType()),
        ("price_at_order", _MONEY),
    ),
    "weather_traffic_flags": _struct(
        ("flag_id", _ID),
        ("date", T.DateType()),
        ("zone", T.StringType()),
        ("hour", T.IntegerType()),
        ("traffic_level", T.StringType()),
        ("weather", T.StringType()),
    ),
}

# Load order: every parent table comes before the tables that reference it.
TABLES: tuple[str, ...] = (
    "customers",
    "dark_stores",
    "products",
    "riders",
    "inventory_stock",
    "delivery_orders",
    "order_items",
    "weather_traffic_flags",
)

# The primary key of every table is its first column.
PRIMARY_KEYS: dict[str, str] = {name: SCHEMAS[name].fields[0].name for name in TABLES}

# Declared references: (child table, child column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("riders", "store_id", "dark_stores", "store_id"),
    ("inventory_stock", "store_id", "dark_stores", "store_id"),
    ("inventory_stock", "product_id", "products", "product_id"),
    ("delivery_orders", "customer_id", "customers", "customer_id"),
    ("delivery_orders", "store_id", "dark_stores", "store_id"),
    ("delivery_orders", "rider_id", "riders", "rider_id"),
    ("order_items", "order_id", "delivery_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
)

# Declared text widths in characters: (table, column, width).
TEXT_WIDTHS: tuple[tuple[str, str, int], ...] = (
    ("customers", "city", 50),
    ("dark_stores", "city", 50),
    ("dark_stores", "zone", 50),
    ("products", "product_name", 100),
    ("products", "category", 50),
    ("inventory_stock", "batch_id", 20),
    ("weather_traffic_flags", "zone", 50),
    ("weather_traffic_flags", "traffic_level", 10),
    ("weather_traffic_flags", "weather", 20),
)

# Amounts declared as numeric(10,2): (table, column).
MONEY_COLUMNS: tuple[tuple[str, str], ...] = (
    ("products", "unit_cost"),
    ("products", "price"),
    ("delivery_orders", "order_value"),
    ("order_items", "price_at_order"),
)

# Allowed traffic levels, compared exactly.
TRAFFIC_LEVELS: tuple[str, ...] = ("low", "medium", "high")


def conform(df: DataFrame, table: str) -> DataFrame:
    """Give rows the declared column names, order and types of ``table``.

    Columns are matched by name and cast with ``try_cast`` semantics off: a
    value that cannot be represented raises under ANSI mode, which is the
    point of a declared schema.
    """
    schema = SCHEMAS[table]
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def ddl(table: str) -> str:
    """The table's schema as a Spark DDL string."""
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS[table].fields)
