"""Order enrichment and lookups: conditions at the order's zone and hour,
line values, and small per-key member lists."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.functions import daypart, order_date, order_hour
from storepulse.operators.sla import ORDER_COLUMNS, store_hour_load

# Defaults for an order hour with no condition record (or a NULL value).
DEFAULT_TRAFFIC = "medium"
DEFAULT_WEATHER = "Clear"

LINES_VALUE_TYPE = T.DecimalType(18, 2)


def orders_with_conditions(orders: DataFrame, stores: DataFrame, flags: DataFrame) -> DataFrame:
    """Every order row with its store's zone and the traffic and weather
    recorded there at the order's date and hour.

    An order matching two flag rows appears twice; one matching none appears
    once with the defaults ``medium`` and ``Clear``, which also replace NULL
    values.  Out-of-domain spellings are kept as stored.
    """
    zoned = orders.join(stores.select("store_id", "zone"), "store_id", "left").select(
        *ORDER_COLUMNS, "zone",
        order_date().alias("order_date"), order_hour().alias("order_hour"))
    f = flags.select(F.col("zone"), F.col("date").alias("order_date"),
                     F.col("hour").alias("order_hour"), "traffic_level", "weather")
    joined = zoned.join(f, ["zone", "order_date", "order_hour"], "left")
    return joined.select(
        *ORDER_COLUMNS, "zone", "order_date", "order_hour",
        F.coalesce(F.col("traffic_level"), F.lit(DEFAULT_TRAFFIC)).alias("traffic_level"),
        F.coalesce(F.col("weather"), F.lit(DEFAULT_WEATHER)).alias("weather"),
    )


def order_line_values(items: DataFrame) -> DataFrame:
    """Per ``order_id`` of the lines: the sum of quantity × price paid, lines
    with either NULL contributing nothing (0.00 when none has both)."""
    return items.groupBy("order_id").agg(
        F.coalesce(F.sum(F.col("quantity") * F.col("price_at_order")),
                   F.lit(0)).cast(LINES_VALUE_TYPE).alias("lines_value"))


def order_values(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each order row (repeats kept) with the value of its lines, NULL when it
    has no lines at all.  The lines are summed per order before the join, so
    the join meets one row per order on each side."""
    return orders.select("order_id", "order_value").join(
        order_line_values(items), "order_id", "left").select(
        "order_id", "order_value", "lines_value")


def order_value_reconciliation(values: DataFrame) -> DataFrame:
    """Order rows whose charged value differs from the value of their lines."""
    ov, lv = F.col("order_value"), F.col("lines_value")
    differs = (ov != lv) | (ov.isNull() != lv.isNull())
    return values.where(differs).select(
        "order_id", "order_value", "lines_value",
        (ov - lv).cast(LINES_VALUE_TYPE).alias("difference"))


def members_by_key(df: DataFrame, key: str, member: str, alias: str) -> DataFrame:
    """Per non-NULL ``key``: the ascending list of ``member`` values, one entry
    per row."""
    return (df.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.sort_array(F.collect_list(member)).alias(alias)))


def stores_per_city(stores: DataFrame) -> DataFrame:
    """The stores of each city, as a sorted list."""
    return members_by_key(stores, "city", "store_id", "store_ids")


def riders_per_store(riders: DataFrame) -> DataFrame:
    """The riders employed by each store, as a sorted list, with its length."""
    return members_by_key(riders, "store_id", "rider_id", "rider_ids").withColumn(
        "riders_count", F.size("rider_ids").cast("bigint"))


def distinct_zones(stores: DataFrame) -> DataFrame:
    """The delivery zones that have a store."""
    return stores.select("zone").distinct()


def zone_hour_grid(stores: DataFrame, flags: DataFrame,
                   start: dt.date | str = "2026-04-01",
                   end: dt.date | str = "2026-06-30") -> DataFrame:
    """Every zone × date × hour of the period (both ends included), with its
    traffic daypart and how many condition rows exist for it.

    The grid is generated per zone with ``explode(sequence(...))`` — no join
    enumerates it — and condition rows are counted per key before they meet
    it, so repeats show as ``flag_rows`` above 1 and gaps as 0.
    """
    start_d = F.lit(str(start)).cast("date")
    end_d = F.lit(str(end)).cast("date")
    grid = (stores.where(F.col("zone").isNotNull()).select("zone").distinct()
            .select("zone", F.explode(F.sequence(start_d, end_d)).alias("date"))
            .select("zone", "date", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")))
    counts = (flags.where(F.col("date").between(start_d, end_d))
              .groupBy("zone", "date", "hour").agg(F.count(F.lit(1)).alias("flag_rows")))
    return grid.join(counts, ["zone", "date", "hour"], "left").select(
        "zone", "date", "hour", daypart("hour").alias("daypart"),
        F.coalesce(F.col("flag_rows"), F.lit(0)).cast("bigint").alias("flag_rows"))


# Fixed delay terms of the expected-delivery model, in seconds.
BASE_SECONDS = 420
MIN_SECONDS = 120
TRAFFIC_SECONDS = {"low": 0, "medium": 180, "high": 540}
RAIN_SECONDS = 240
LOAD_FREE_ORDERS = 15
SECONDS_PER_EXTRA_ORDER = 24
STORE_EFFECT_RANGE = (-5.0, 8.0)


def store_hour_conditions(orders: DataFrame, stores: DataFrame, flags: DataFrame) -> DataFrame:
    """Per (store, date, hour) with orders — NULL store included — its order
    count and every condition row of its zone at that hour (one row per flag
    row; one row with NULL conditions when there is none).

    Built from aggregates only, so it has store-hour size, not order size.
    """
    load = store_hour_load(orders)
    zoned = load.join(stores.select("store_id", "zone"), "store_id", "left")
    f = flags.select(F.col("zone"), F.col("date").alias("order_date"),
                     F.col("hour").alias("order_hour"), "traffic_level", "weather")
    return zoned.join(f, ["zone", "order_date", "order_hour"], "left")


def expected_delivery(orders: DataFrame, stores: DataFrame, flags: DataFrame,
                      store_effects: DataFrame | None = None) -> DataFrame:
    """Per order row of :func:`orders_with_conditions`: the expected delivery
    time from fixed delay terms and whether it breaks the promise.

    expected seconds = max(120, 420 + 60 × E + T + W + 24 × max(0, n − 15)),
    where E is the store's own effect in minutes (from ``store_effects``,
    columns ``store_id, effect``; clipped to [−5, 8]; 0 when absent), T the
    traffic term, W the rain term and n the store's orders in that hour.

    The hourly load and the zone's conditions are first combined per
    store-hour (:func:`store_hour_conditions`), so the order rows are
    shuffled once, to meet that table.
    """
    keyed = orders.select("order_id", "store_id", "order_time", "promised_delivery_time",
                          order_date().alias("_d"), order_hour().alias("_h"))
    cond = store_hour_conditions(orders, stores, flags).select(
        F.col("store_id").alias("_s"), F.col("order_date").alias("_cd"),
        F.col("order_hour").alias("_ch"), "concurrent_orders", "traffic_level", "weather")
    joined = keyed.join(cond, F.col("store_id").eqNullSafe(F.col("_s"))
                        & (F.col("_d") == F.col("_cd")) & (F.col("_h") == F.col("_ch")), "left")
    joined = joined.withColumns({
        "traffic_level": F.coalesce(F.col("traffic_level"), F.lit(DEFAULT_TRAFFIC)),
        "weather": F.coalesce(F.col("weather"), F.lit(DEFAULT_WEATHER)),
    })
    if store_effects is not None:
        eff = store_effects.select(F.col("store_id").alias("_es"), F.col("effect").alias("_effect"))
        joined = joined.join(eff, F.col("store_id") == F.col("_es"), "left")
        effect = F.coalesce(F.col("_effect").cast("double"), F.lit(0.0))
    else:
        effect = F.lit(0.0)
    lo, hi = STORE_EFFECT_RANGE
    effect_seconds = F.round(F.least(F.greatest(effect, F.lit(lo)), F.lit(hi)) * 60).cast("int")
    traffic = F.col("traffic_level")
    traffic_seconds = F.try_element_at(
        F.create_map(*[x for k, v in TRAFFIC_SECONDS.items() for x in (F.lit(k), F.lit(v))]),
        traffic)
    rain = F.when(F.col("weather") == "Rain", F.lit(RAIN_SECONDS)).otherwise(F.lit(0))
    load_term = SECONDS_PER_EXTRA_ORDER * F.greatest(
        F.col("concurrent_orders") - LOAD_FREE_ORDERS, F.lit(0))
    total = F.greatest(F.lit(MIN_SECONDS),
                       F.lit(BASE_SECONDS) + effect_seconds + traffic_seconds + rain + load_term)
    valid = F.col("store_id").isNotNull() & traffic.isin(*TRAFFIC_SECONDS)
    seconds = F.when(valid, total.cast("int"))
    expected_time = F.timestamp_add("SECOND", seconds, F.col("order_time"))
    return joined.select(
        "order_id", "store_id", "order_time", "promised_delivery_time", "traffic_level", "weather",
        F.col("concurrent_orders").cast("bigint").alias("concurrent_orders"),
        seconds.alias("expected_seconds"),
        expected_time.alias("expected_delivery_time"),
        (expected_time > F.col("promised_delivery_time")).alias("expected_breach"),
    )


def normalized_city(c: str | Column) -> Column:
    """City text with surrounding white space removed and lower-cased."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(col, r"(?U)^\s+|\s+$", ""))


def customer_city_mix(orders: DataFrame, customers: DataFrame, stores: DataFrame) -> DataFrame:
    """Distinct orders per (customer city, serving store city), cities compared
    without case or surrounding space, and whether the two are the same."""
    cust = customers.select("customer_id", normalized_city("city").alias("customer_city"))
    st = stores.select("store_id", normalized_city("city").alias("store_city"))
    joined = (orders.select("order_id", "customer_id", "store_id")
              .join(cust, "customer_id", "inner").join(st, "store_id", "inner"))
    return joined.groupBy("customer_city", "store_city").agg(
        F.countDistinct("order_id").alias("orders")).withColumn(
        "same_city", F.coalesce(F.col("customer_city") == F.col("store_city"), F.lit(False)))


def price_at_order_drift(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per known product: priced lines, lines paid at other than the list
    price, the least and greatest price paid and the list price.

    Lines are first counted per (product, price paid) — a handful of prices
    per product — so the hot product is absorbed by partial aggregation.
    """
    per_price = items.groupBy("product_id", "price_at_order").agg(
        F.count(F.lit(1)).alias("_n"))
    joined = per_price.join(products.select("product_id", F.col("price").alias("list_price")),
                            "product_id", "inner")
    paid = F.col("price_at_order")
    return joined.groupBy("product_id", "list_price").agg(
        F.sum(F.when(paid.isNotNull(), F.col("_n")).otherwise(0)).cast("bigint").alias("priced_lines"),
        F.sum(F.when(paid != F.col("list_price"), F.col("_n")).otherwise(0)).cast("bigint")
        .alias("drifted_lines"),
        F.min(paid).alias("min_paid"),
        F.max(paid).alias("max_paid"),
    ).select("product_id", "priced_lines", "drifted_lines", "min_paid", "max_paid", "list_price")
