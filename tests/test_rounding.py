"""Exact percentages round half away from zero for any counts, and the
health score's average of two rounded values rounds the half-cent up."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from storepulse.functions import exact_pct

pairs = st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(-10**12, 10**12)),
                 min_size=1, max_size=200)


def _python_pct(n: int, d: int):
    """The exact value, or None when undefined or beyond decimal(12,2)."""
    if d == 0:
        return None
    value = (Decimal(100) * Decimal(n) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return value if abs(value) < Decimal(10) ** 10 else None


@settings(max_examples=15, deadline=None)
@given(pairs)
def test_exact_pct_matches_decimal_arithmetic(spark, rows):
    df = spark.createDataFrame(rows, "n bigint, d bigint")
    got = [(r.n, r.d, r.p) for r in df.select("n", "d", exact_pct("n", "d").alias("p")).collect()]
    for n, d, p in got:
        assert p == _python_pct(n, d), (n, d, p)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10000), st.integers(0, 100000)), min_size=1, max_size=200))
def test_half_cent_average_rounds_up(spark, rows):
    df = spark.createDataFrame([(Decimal(a) / 100, Decimal(b) / 100) for a, b in rows],
                               "a decimal(12,2), b decimal(12,2)")
    out = df.select("a", "b", F.round((F.col("a") + F.col("b")) / F.lit(Decimal(2)), 2)
                    .cast("decimal(12,2)").alias("h")).collect()
    for r in out:
        assert r.h == ((r.a + r.b) / 2).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
