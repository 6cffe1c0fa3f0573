"""Date and clock dimensions, generated from bounds rather than read."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmart.functions import date_key, date_key_str, time_key, time_key_str

# The unknown calendar member: key -1 stands for 2124-01-01, stored with weekday 2.
UNKNOWN_DATE = (-1, "21240101", dt.date(2124, 1, 1), 2124, 1, 1, 2)
# The unknown clock member: key -1 reads 000000 / 00:00:00.
UNKNOWN_TIME = (-1, "000000", "00:00:00", 0, 0, 0)

DATE_SCHEMA = (
    "date_key int, date_key_str string, date date, year int, month int, "
    "day_of_month int, day_of_week int"
)
TIME_SCHEMA = "time_key int, time_key_str string, time string, hour int, minute int, second int"


def dim_date(spark: SparkSession, start: dt.date, end: dt.date, with_unknown: bool = True) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included; weekday 1 is Sunday."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("date")
    )
    key = date_key(F.col("date"))
    rows = days.select(
        key.alias("date_key"),
        date_key_str(key).alias("date_key_str"),
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day_of_month"),
        F.dayofweek("date").alias("day_of_week"),
    )
    if with_unknown:
        rows = rows.unionByName(spark.createDataFrame([UNKNOWN_DATE], DATE_SCHEMA))
    return rows


def dim_time(spark: SparkSession, with_unknown: bool = True) -> DataFrame:
    """One row per second of the day, 00:00:00 to 23:59:59."""
    seconds = spark.range(86400).select(
        F.make_timestamp_ntz(
            F.lit(2000), F.lit(1), F.lit(1),
            (F.col("id") / 3600).cast("int"),
            ((F.col("id") % 3600) / 60).cast("int"),
            (F.col("id") % 60).cast("int"),
        ).alias("t")
    )
    key = time_key(F.col("t"))
    rows = seconds.select(
        key.alias("time_key"),
        time_key_str(key).alias("time_key_str"),
        F.concat_ws(
            ":", *[F.lpad(f("t").cast("string"), 2, "0") for f in (F.hour, F.minute, F.second)]
        ).alias("time"),
        F.hour("t").alias("hour"),
        F.minute("t").alias("minute"),
        F.second("t").alias("second"),
    )
    if with_unknown:
        rows = rows.unionByName(spark.createDataFrame([UNKNOWN_TIME], TIME_SCHEMA))
    return rows
