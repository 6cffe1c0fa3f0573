"""Bursts of complaints: requests of one type at one address that keep following each other."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicmart.functions import elapsed_seconds

GAP_SECONDS = 24 * 3600
LEAST_REQUESTS = 3


def complaint_bursts(latest: DataFrame, gap_seconds: int = GAP_SECONDS, least_requests: int = LEAST_REQUESTS) -> DataFrame:
    """(type, location_street_name, started, ended, requests) for every burst.

    A burst ends when no further case of its type is opened at its street for more than
    ``gap_seconds``; it is reported if it holds ``least_requests`` cases or more.  Cases
    without type, street or opening time take no part.

    Time is cut into slots as long as the gap.  All cases of a slot belong to one burst, so
    they are counted first, wherever they lie.  What is then put in order has one row per
    slot, and its length depends on the calendar, not on how busy an address is.
    """
    place = ["type", "location_street_name"]
    start = F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz")
    slots = latest.where("type <> '' and location_street_name <> '' and open_dt is not null").groupBy(
        *place, F.floor(elapsed_seconds(start, F.col("open_dt")) / gap_seconds).alias("slot")
    ).agg(F.min("open_dt").alias("first"), F.max("open_dt").alias("last"), F.count(F.lit(1)).alias("cases"))
    in_order = Window.partitionBy(*place).orderBy("slot")
    silence = elapsed_seconds(F.lag("last").over(in_order), F.col("first"))
    begins = slots.withColumn("begins", F.coalesce(silence > gap_seconds, F.lit(True)).cast("int"))
    return begins.withColumn("burst", F.sum("begins").over(in_order)).groupBy(*place, "burst").agg(
        F.min("first").alias("started"), F.max("last").alias("ended"), F.sum("cases").alias("requests")
    ).where(F.col("requests") >= least_requests).drop("burst")
