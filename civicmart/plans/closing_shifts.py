"""When a department's number of daily closings lastingly rose or fell."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_DAYS = 90
PENALTY = 3.0


def best_segments(counts: np.ndarray, least: int = LEAST_DAYS, penalty: float = PENALTY) -> list[int]:
    """Starts of the segments that divide ``counts`` at least cost.

    The cost is the squared distance of each day to its segment's mean, plus for each cut
    ``penalty * v * ln(n)``, where v is the day-to-day variance (half the mean squared
    difference of successive days).  Of equal costs the fewest cuts win, then the earliest.
    """
    n = len(counts)
    if n < 2 * least:
        return [0]
    # long doubles keep sums of squares exact enough to recognise equal costs
    total = np.concatenate([[0], np.cumsum(counts)]).astype(np.longdouble)
    squares = np.concatenate([[0], np.cumsum(counts.astype(np.int64) ** 2)]).astype(np.longdouble)
    per_cut = penalty * np.mean(np.diff(counts).astype(np.longdouble) ** 2) / 2 * np.log(np.longdouble(n))
    equal = 1e-14 * max(float(squares[-1]), 1.0)
    # from day i on: the least cost, the cuts it takes and where the next segment starts
    cost, cuts, following = np.full(n + 1, np.inf, np.longdouble), np.zeros(n + 1, int), np.full(n + 1, n)
    for i in range(n - least, -1, -1):
        ends = np.concatenate([np.arange(i + least, n - least + 1), [n]])
        spread = squares[ends] - squares[i] - (total[ends] - total[i]) ** 2 / (ends - i)
        whole = spread + np.where(ends < n, cost[ends] + per_cut, 0)
        number = np.where(ends < n, cuts[ends] + 1, 0)
        tied = np.flatnonzero(whole <= whole.min() + equal)
        chosen = tied[np.argmin(number[tied])]
        cost[i], cuts[i], following[i] = whole[chosen], number[chosen], ends[chosen]
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def _department_segments(daily: pd.DataFrame, first: dt.date, days: int) -> pd.DataFrame:
    """One row per segment of a department's series; ``daily`` has a row per day at most."""
    counts = np.zeros(days, np.int64)
    counts[daily["day"]] = daily["closings"]
    starts = best_segments(counts)
    ends = [*starts[1:], days]
    return pd.DataFrame({
        "department": daily["department"].iloc[0],
        "start_date": [first + dt.timedelta(s) for s in starts],
        "end_date": [first + dt.timedelta(e - 1) for e in ends],
        "mean_closings": [float(counts[s:e].mean()) for s, e in zip(starts, ends)],
    })


def department_closing_shifts(fact: DataFrame, dim_request_detail: DataFrame, open_years: Iterable[int]) -> DataFrame:
    """Per department the periods of steady closing, in order: first and last day and the
    mean closings a day.  A department without a shift has one period.

    Facts are counted by department and day first, so each department's task gets one row
    per day of the period, however many cases it closes.
    """
    first, end = dt.date(min(open_years), 1, 1), dt.date(max(open_years) + 1, 1, 1)
    day = F.datediff(F.to_date("closed_date"), F.lit(first))
    days = (end - first).days
    per_key = fact.select("request_dtl_key", day.alias("day")).where(F.col("day").between(0, days - 1)).groupBy(
        "request_dtl_key", "day"
    ).count()
    departments = dim_request_detail.select("request_dtl_key", F.upper("department").alias("department"))
    daily = per_key.join(departments, "request_dtl_key").groupBy("department", "day").agg(F.sum("count").alias("closings"))
    return daily.groupBy("department").applyInPandas(
        lambda rows: _department_segments(rows, first, days),
        "department string, start_date date, end_date date, mean_closings double",
    )
