"""How long cases take to close, with cases that are still open counted as far as they go."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicmart.functions import whole_hours_between

THIRTY_DAYS = 720  # hours


def expected_time_to_close(latest: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per type: cases, closed cases, the median hours to close, and the share of cases
    expected to be open after 30 days.

    These come from the product-limit estimate of the share still open after t hours.  A case
    open at ``as_of`` counts as long as it has been open, so new cases do not make closing look
    slow, nor leaving them out make it look quick.  The median is NULL while more than half
    are expected to stay open.  Cases are first counted by whole hours, so the windows hold at
    most one row for each hour of the period.
    """
    moment = F.lit(as_of).cast("timestamp_ntz")
    closed = F.coalesce(F.col("closed_dt") < moment, F.lit(False))
    hours = whole_hours_between(F.col("open_dt"), F.when(closed, F.col("closed_dt")).otherwise(moment))
    counts = latest.where(F.col("open_dt") < moment).groupBy("type", F.greatest(hours, F.lit(0)).alias("hours")).agg(
        F.count(F.lit(1)).alias("cases"), F.count_if(closed).alias("closed")
    )
    by_type = Window.partitionBy("type")
    at_risk = F.sum("cases").over(by_type.orderBy(F.desc("hours")))
    still_open = F.product(1 - F.col("closed") / F.col("at_risk")).over(by_type.orderBy("hours"))
    curve = counts.withColumn("at_risk", at_risk).withColumn("still_open", still_open)
    half_closed = (F.col("closed") > 0) & (F.col("still_open") <= 0.5 + 1e-9)
    return curve.groupBy("type").agg(
        F.sum("cases").alias("cases"), F.sum("closed").alias("closed_cases"),
        F.min(F.when(half_closed, F.col("hours"))).alias("median_hours"),
        F.coalesce(F.min(F.when(F.col("hours") <= THIRTY_DAYS, F.col("still_open"))), F.lit(1.0)).alias("open_after_30_days"),
    )
