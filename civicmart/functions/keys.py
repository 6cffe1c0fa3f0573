"""Calendar and clock keys, from wall-clock fields with integer arithmetic.

Formatting a time with a pattern goes through the session time zone and can move
a value in a daylight-saving gap; field extraction of a ``timestamp_ntz`` does not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(ts: Column) -> Column:
    """yyyyMMdd as int; NULL for NULL."""
    return (F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)).cast("int")


def time_key(ts: Column) -> Column:
    """HHmmss as int (00:00:07 is 7); NULL for NULL."""
    return (F.hour(ts) * 10000 + F.minute(ts) * 100 + F.second(ts)).cast("int")


def date_key_str(key: Column) -> Column:
    """Eight-character text of a date key."""
    return F.lpad(key.cast("string"), 8, "0")


def time_key_str(key: Column) -> Column:
    """Six-character text of a time key (7 is ``000007``)."""
    return F.lpad(key.cast("string"), 6, "0")
