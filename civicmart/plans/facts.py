"""The request fact: one row per staged case opened in the load years.

Date and time keys are computed from the staged times, not looked up.  The three
dimension keys come from left joins that add only the key; a miss is -1.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.functions import date_key, street_parts, time_key
from civicmart.operators import lookup_key
from civicmart.operators.few import sent_if_few
from civicmart.plans.dimensions import REQUEST_DETAIL_TUPLE

FACT_COLUMNS = (
    "request_id", "case_stg_id", "case_enquiry_id", "open_date", "sla_target_date",
    "closed_date", "open_date_key", "open_time_key", "sla_date_key", "sla_time_key",
    "close_date_key", "close_time_key", "request_dtl_key", "source_key", "location_key",
    "closure_reason", "case_status", "on_time", "open_year",
)
FACT_KEY_COLUMNS = (
    "open_date_key", "open_time_key", "sla_date_key", "sla_time_key", "close_date_key",
    "close_time_key", "request_dtl_key", "source_key", "location_key",
)


def in_load_window(open_ts, first_open: dt.datetime, end_open: dt.datetime):
    """Half-open range on the open time: a plain comparison Spark can push down."""
    return (open_ts >= F.lit(first_open).cast("timestamp_ntz")) & (
        open_ts < F.lit(end_open).cast("timestamp_ntz")
    )


def _key_or_unknown(key):
    return F.coalesce(key, F.lit(-1))


def fact_base(stage: DataFrame, first_open: dt.datetime, end_open: dt.datetime) -> DataFrame:
    """Stage rows in the load window with time keys and the lookup columns."""
    _, street1, street2 = street_parts(F.col("location_street_name"))
    return stage.where(in_load_window(F.col("open_dt"), first_open, end_open)).select(
        "case_stg_id",
        F.col("case_enquiry_id").cast("string").alias("case_enquiry_id"),
        F.col("open_dt").alias("open_date"),
        F.col("sla_target_dt").alias("sla_target_date"),
        F.col("closed_dt").alias("closed_date"),
        _key_or_unknown(date_key(F.col("open_dt"))).alias("open_date_key"),
        _key_or_unknown(time_key(F.col("open_dt"))).alias("open_time_key"),
        _key_or_unknown(date_key(F.col("sla_target_dt"))).alias("sla_date_key"),
        _key_or_unknown(time_key(F.col("sla_target_dt"))).alias("sla_time_key"),
        _key_or_unknown(date_key(F.col("closed_dt"))).alias("close_date_key"),
        _key_or_unknown(time_key(F.col("closed_dt"))).alias("close_time_key"),
        *REQUEST_DETAIL_TUPLE,
        "source",
        # a missing street or neighborhood can never match a place
        F.when(F.col("location_street_name").isNotNull(), street1).alias("lk_street1"),
        street2.alias("lk_street2"),
        F.col("neighborhood").alias("lk_neighborhood"),
        F.col("location_zipcode").alias("lk_zipcode"),
        "closure_reason",
        "case_status",
        "on_time",
        F.year("open_dt").alias("open_year"),
    )


def attach_keys(
    base: DataFrame,
    dim_location: DataFrame,
    dim_request_detail: DataFrame,
    dim_source: DataFrame,
) -> DataFrame:
    """Look up the three dimension keys.  The unknown rows (key -1) are left out
    of each lookup, so a real value reading ``UNKNOWN`` keeps its own key.  Up to
    some million places are sent to every task, so that the facts stay where they are."""
    detail = dim_request_detail.where(F.col("request_dtl_key") != -1).select(
        "request_dtl_key", *[F.col(c).alias(f"d_{c}") for c in REQUEST_DETAIL_TUPLE]
    )
    facts = lookup_key(
        base,
        detail,
        _all_equal([(base[c], detail[f"d_{c}"]) for c in REQUEST_DETAIL_TUPLE]),
        "request_dtl_key",
    )
    source = dim_source.where(F.col("source_key") != -1).select("source_key", F.col("source").alias("s_source"))
    facts = lookup_key(facts, source, facts["source"] == source["s_source"], "source_key")
    place = dim_location.where(F.col("location_key") != -1).select(
        "location_key",
        F.col("street_name1").alias("l_street1"),
        F.col("street_name2").alias("l_street2"),
        F.col("neighborhood").alias("l_neighborhood"),
        F.col("zipcode").alias("l_zipcode"),
    )
    condition = (
        (facts["lk_street1"] == place["l_street1"])
        & (facts["lk_neighborhood"] == place["l_neighborhood"])
        & facts["lk_street2"].eqNullSafe(place["l_street2"])
        & facts["lk_zipcode"].eqNullSafe(place["l_zipcode"])
    )
    facts = lookup_key(facts, sent_if_few(place), condition, "location_key")
    return facts.select(
        F.col("case_stg_id").alias("request_id"),
        *[c for c in FACT_COLUMNS if c not in ("request_id",)],
    )


def _all_equal(pairs):
    cond = None
    for a, b in pairs:
        cond = (a == b) if cond is None else cond & (a == b)
    return cond


def fact_requests(
    stage: DataFrame,
    dim_location: DataFrame,
    dim_request_detail: DataFrame,
    dim_source: DataFrame,
    first_open: dt.datetime,
    end_open: dt.datetime,
) -> DataFrame:
    """Fact rows for stage rows opened in [first_open, end_open)."""
    return attach_keys(
        fact_base(stage, first_open, end_open), dim_location, dim_request_detail, dim_source
    )


def dropped_rows(stage: DataFrame, first_open: dt.datetime, end_open: dt.datetime) -> DataFrame:
    """Stage rows the fact leaves out, by reason, in one pass over ``open_dt``."""
    o = F.col("open_dt")
    return stage.agg(
        F.count(F.lit(1)).alias("stage"),
        F.count_if(o.isNull()).alias("dropped_no_open_time"),
        F.count_if(o < F.lit(first_open).cast("timestamp_ntz")).alias("dropped_before_window"),
        F.count_if(o >= F.lit(end_open).cast("timestamp_ntz")).alias("dropped_after_window"),
    )
