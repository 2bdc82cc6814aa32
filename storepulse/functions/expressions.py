"""Reusable column expressions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Percentages are reported as exact decimals with two places.
BREACH_RATE_TYPE = T.DecimalType(12, 2)

# Hours of the demand bands (orders by hour of day).
PEAK_HOURS = (12, 13, 18, 19, 20, 21)
SHOULDER_HOURS = (8, 9, 10, 11, 14, 15, 16, 17, 22)

# Hours of the traffic dayparts (road conditions by hour of day).
NIGHT_HOURS = (0, 1, 2, 3, 4, 5)


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_late(actual: str | Column = "actual_delivery_time",
            promised: str | Column = "promised_delivery_time") -> Column:
    """True when delivered strictly after the promise; NULL when either is NULL."""
    return _c(actual) > _c(promised)


def breach_counts(late: Column | None = None) -> list[Column]:
    """``total_orders`` (every row) and ``breached_orders`` (late rows) aggregates.

    A NULL delivery time is not late but stays in the denominator, so the
    count is ``count(*)`` and never an average over a nullable flag.
    """
    late = is_late() if late is None else late
    return [
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("breached_orders"),
    ]


def exact_pct(numerator: str | Column, denominator: str | Column,
              scale: int = 2, out_type: T.DecimalType = BREACH_RATE_TYPE) -> Column:
    """``100 × numerator / denominator`` in exact decimal arithmetic, rounded
    half away from zero; NULL when the denominator is 0 or NULL, and NULL
    rather than a failed job when the value does not fit ``out_type``
    (10^10 or more in absolute value for the default decimal(12,2))."""
    hundred = F.lit(Decimal("100.0"))
    ratio = F.try_divide(hundred * _c(numerator).cast(T.DecimalType(20, 0)),
                         F.nullif(_c(denominator), F.lit(0)).cast(T.DecimalType(20, 0)))
    return F.round(ratio, scale).try_cast(out_type)


def order_date(ts: str | Column = "order_time") -> Column:
    """Calendar date of a wall-clock timestamp (no time zone involved)."""
    return F.to_date(_c(ts))


def order_hour(ts: str | Column = "order_time") -> Column:
    """Clock hour 0-23 of a wall-clock timestamp."""
    return F.hour(_c(ts))


def hourly_window_start(ts: str | Column = "order_time") -> Column:
    """Start of the clock hour holding ``ts``."""
    return F.date_trunc("hour", _c(ts)).cast(T.TimestampNTZType())


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """``end − start`` in minutes, microseconds kept, as a double."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end)).cast("double") / F.lit(60_000_000.0)


def load_bucket(concurrent: str | Column = "concurrent_orders",
                bounds: tuple[int, int] = (5, 12)) -> Column:
    """Label of a store-hour by how many orders the store took in it:
    ``Low (1-a)``, ``Medium (a+1-b)`` and ``High (b+1+)`` for bounds (a, b);
    the default bounds give Low (1-5), Medium (6-12) and High (13+)."""
    n = _c(concurrent)
    low, high = bounds
    return (F.when(n <= low, F.lit(f"Low (1-{low})"))
            .when(n <= high, F.lit(f"Medium ({low + 1}-{high})"))
            .when(n.isNotNull(), F.lit(f"High ({high + 1}+)")))


def hour_band(hour: str | Column) -> Column:
    """Demand band of an hour of day: peak, shoulder or quiet."""
    h = _c(hour)
    return (F.when(h.isin(*PEAK_HOURS), "peak")
            .when(h.isin(*SHOULDER_HOURS), "shoulder")
            .otherwise("quiet"))


def daypart(hour: str | Column) -> Column:
    """Traffic daypart of an hour of day: peak, night or normal."""
    h = _c(hour)
    return (F.when(h.isin(*PEAK_HOURS), "peak")
            .when(h.isin(*NIGHT_HOURS), "night")
            .otherwise("normal"))


def is_weekend(date: str | Column) -> Column:
    """Saturday or Sunday (``weekday`` counts Monday as 0)."""
    return F.weekday(_c(date)) >= 5


def md5_draw(seed: int, key: str | Column, i: str | Column, modulus: str | Column) -> Column:
    """Reproducible draw in ``[0, modulus)``: the first 8 hex digits of
    ``md5('seed:key:i')`` read as an unsigned integer, modulo ``modulus``.

    The value depends only on the row's own fields, never on partitioning.
    """
    text = F.concat_ws(":", F.lit(str(seed)), _c(key).cast("string"), _c(i).cast("string"))
    head = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return F.pmod(head, _c(modulus).cast("bigint"))
