"""Weekly rosters of rider shifts, and lasting changes of a store's service."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions import breach_counts, order_date
from storepulse.operators.riders import rider_staffing

WEEK_HOURS = 168
SHIFT_HOURS = 8


def fewest_shifts(needed: list[int], length: int = SHIFT_HOURS) -> list[int]:
    """How many shifts start in each hour of a repeating period, so that every hour has those ``needed`` with the fewest in all.

    For a given total, coverage only bounds differences between running totals of starts, also around the end of the
    period. The least running totals that keep these bounds are found by raising them until nothing changes; if they
    pass the given total, it is too small. The smallest total that is not is found by halving.
    """
    hours = len(needed)

    def running(total: int) -> list[int] | None:
        before = [0] * (hours + 1)   # starts before each hour
        changed = True
        while changed and before[hours] <= total:
            changed = False
            for h in range(hours):
                first = h + 1 - length
                gone = before[first] if first >= 0 else before[first + hours] - total
                least = max(before[h], gone + needed[h])
                if least > before[h + 1]:
                    before[h + 1], changed = least, True
        return before if before[hours] <= total else None

    low, high = -1, sum(needed)
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (low, middle) if running(middle) is not None else (middle, high)
    before = running(high)
    before[hours] = high
    return np.diff(before).tolist()


def rider_shift_plan(orders: DataFrame, riders: DataFrame) -> DataFrame:
    """A weekly roster of eight-hour shifts per store that covers each hour's highest peak of deliveries with the fewest shifts.

    Hour 0 begins on Monday at midnight, and the last shifts of Sunday run on into it. The peaks of all weeks are reduced to
    one row per store and hour of the week first, so a store is a group of at most 168 rows.
    """
    hour = (F.weekday("hour_start") * 24 + F.hour("hour_start")).alias("hour_of_week")
    peaks = rider_staffing(orders, riders).groupBy("store_id", hour).agg(F.max("peak_orders").alias("peak"))

    def plan(rows: pd.DataFrame) -> pd.DataFrame:
        needed = np.zeros(WEEK_HOURS, np.int64)
        needed[rows.hour_of_week] = rows.peak
        starting = np.array(fewest_shifts(needed.tolist()))
        on_shift = sum(np.roll(starting, i) for i in range(SHIFT_HOURS))
        return pd.DataFrame({"store_id": rows.store_id.iloc[0], "hour_of_week": range(WEEK_HOURS), "riders_needed": needed,
                             "riders_starting": starting, "riders_on_shift": on_shift})

    return peaks.groupBy("store_id").applyInPandas(
        plan, "store_id bigint, hour_of_week int, riders_needed bigint, riders_starting bigint, riders_on_shift bigint")


def level_shifts(late: np.ndarray, total: np.ndarray, least_days: int = 7, gain: float = 10.0) -> list[int]:
    """Days, by place, from which the rate ``late / total`` is at a new level.

    The period is split where two rates explain the counts best, and its parts are split again, as long as both last
    ``least_days`` and the log-likelihood grows by more than ``gain``.
    """
    sums = np.concatenate([[[0, 0]], np.cumsum(np.stack([late, total], 1), 0)]).astype(float)

    def fit(a, b) -> np.ndarray:
        x, n = (sums[b] - sums[a]).T if np.ndim(a) or np.ndim(b) else sums[b] - sums[a]
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.nan_to_num(x * np.log(x / n)) + np.nan_to_num((n - x) * np.log((n - x) / n))

    found, parts = [], [(0, len(late))]
    while parts:
        a, b = parts.pop()
        cuts = np.arange(a + least_days, b - least_days + 1)
        if len(cuts):
            better = fit(np.full(len(cuts), a), cuts) + fit(cuts, np.full(len(cuts), b)) - fit(a, b)
            best = int(cuts[np.argmax(better)])
            if better.max() > gain:
                found.append(best)
                parts += [(a, best), (best, b)]
    return sorted(found)


def breach_level_shifts(orders: DataFrame) -> DataFrame:
    """Dates from which a store's share of late orders stays at a new level, with the share before and after.

    The shares are those between the neighbouring shifts. Orders are counted per store and day first, so a store is a
    group of one row per day.
    """
    days = (orders.where("store_id is not null and order_time is not null").distinct()
            .groupBy("store_id", order_date().alias("day")).agg(*breach_counts()))

    def shifts(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("day")
        late, total = rows.breached_orders.to_numpy(), rows.total_orders.to_numpy()
        at = level_shifts(late, total)
        edges = [0, *at, len(rows)]
        rates = [100.0 * late[a:b].sum() / total[a:b].sum() for a, b in zip(edges, edges[1:])]
        return pd.DataFrame({"store_id": rows.store_id.iloc[0], "shift_date": rows.day.iloc[at], "rate_before_pct": rates[:-1], "rate_after_pct": rates[1:]})

    return days.groupBy("store_id").applyInPandas(
        shifts, "store_id bigint, shift_date date, rate_before_pct double, rate_after_pct double")
