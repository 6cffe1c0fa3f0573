"""Durations, on-time flags and exactly rounded rates.

Rates and means are rounded half away from zero to two places from the exact
ratio with integer arithmetic, then converted to double; rounding a double
ratio instead can move the last digit (23 of 160 is 14.375 exactly, 14.37 in
floating point).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _seconds_of_day(ts: Column) -> Column:
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when ``end`` is earlier),
    computed on wall-clock fields so no time zone shifts it."""
    days = F.datediff(F.to_date(end), F.to_date(start)).cast("bigint")
    return days * 86400 + (_seconds_of_day(end) - _seconds_of_day(start)).cast("bigint")


def whole_hours_between(start: Column, end: Column) -> Column:
    """Whole hours from ``start`` to ``end``, truncated toward zero
    (119 minutes is 1, -90 minutes is -1)."""
    s = elapsed_seconds(start, end)
    return F.when(s >= 0, F.floor(s / 3600)).otherwise(-F.floor(-s / 3600)).cast("bigint")


def is_on_time(flag: Column) -> Column:
    """True when the staged flag reads exactly ``ONTIME``; NULL counts as not."""
    return F.coalesce(flag == "ONTIME", F.lit(False))


def _round_ratio(num: str, den: str, multiplier: int) -> Column:
    # multiplier * num / den rounded half away from zero to 2 places:
    # |q| = (2 * 100 * multiplier * |num| + den) div (2 * den), signed like num.
    k = 200 * multiplier
    n = f"CAST(`{num}` AS BIGINT)"
    d = f"CAST(`{den}` AS BIGINT)"
    magnitude = f"(({k} * abs({n}) + {d}) div (2 * {d}))"
    signed = f"CASE WHEN {n} < 0 THEN -{magnitude} ELSE {magnitude} END"
    return F.expr(f"CASE WHEN {d} > 0 THEN CAST({signed} AS DOUBLE) / 100.0 END")


def rounded_pct(num: str, den: str) -> Column:
    """100 * num / den to two places, half away from zero, as double; NULL when
    ``den`` is 0 or NULL.  Arguments are column names of integer counts."""
    return _round_ratio(num, den, 100)


def rounded_mean(total: str, count: str) -> Column:
    """total / count to two places, half away from zero, as double."""
    return _round_ratio(total, count, 1)
