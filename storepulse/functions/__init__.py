"""Column expressions shared by the operators: lateness, exact percentages,
calendar keys, hour bands and reproducible hashed draws.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation and never leaves the JVM.
"""

from storepulse.functions.expressions import (
    BREACH_RATE_TYPE,
    breach_counts,
    daypart,
    exact_pct,
    hour_band,
    hourly_window_start,
    is_late,
    is_weekend,
    load_bucket,
    md5_draw,
    minutes_between,
    order_date,
    order_hour,
)

__all__ = [
    "BREACH_RATE_TYPE",
    "breach_counts",
    "daypart",
    "exact_pct",
    "hour_band",
    "hourly_window_start",
    "is_late",
    "is_weekend",
    "load_bucket",
    "md5_draw",
    "minutes_between",
    "order_date",
    "order_hour",
]
