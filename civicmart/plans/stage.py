"""Stage: one typed, cleaned row per export line, numbered densely and repeatably."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmart.config import LOAD_YEARS
from civicmart.functions import (
    clip,
    parse_case_id,
    parse_coordinate,
    parse_timestamp,
    trim_spaces,
    upper_trim,
    zero_pad_zip,
)
from civicmart.operators import with_sequential_ids

# Text columns whose values are upper-cased as well as trimmed.
UPPER_CASED = (
    "on_time", "case_status", "case_title", "subject", "reason", "type", "location",
    "neighborhood", "location_street_name", "source",
)

# Stage columns after the id, in table order.
STAGE_COLUMNS: tuple[str, ...] = (
    "case_enquiry_id", "open_dt", "sla_target_dt", "closed_dt", "on_time", "case_status",
    "closure_reason", "case_title", "subject", "reason", "type", "queue", "department",
    "location", "fire_district", "pwd_district", "city_council_district", "police_district",
    "neighborhood", "neighborhood_services_district", "ward", "precinct",
    "location_street_name", "location_zipcode", "latitude", "longitude", "geom_4326", "source",
)

# Declared maximum lengths of the stage's text columns.
STAGE_LENGTH_LIMITS: dict[str, int] = {
    "on_time": 10, "case_status": 10, "closure_reason": 255, "case_title": 255,
    "subject": 100, "reason": 50, "type": 50, "queue": 60, "department": 4,
    "location": 110, "fire_district": 5, "pwd_district": 5, "city_council_district": 1,
    "police_district": 5, "neighborhood": 50, "neighborhood_services_district": 2,
    "ward": 10, "precinct": 5, "location_street_name": 80, "location_zipcode": 6,
    "source": 20,
}


def _clean_column(name: str) -> Column:
    c = F.col(name)
    if name == "case_enquiry_id":
        return parse_case_id(c)
    if name in ("open_dt", "sla_target_dt", "closed_dt"):
        return parse_timestamp(c)
    if name in ("latitude", "longitude"):
        return parse_coordinate(c)
    if name == "location_zipcode":
        return zero_pad_zip(c)
    if name == "closure_reason":
        return trim_spaces(clip(c, 255))
    if name in UPPER_CASED:
        return upper_trim(c)
    return trim_spaces(c)


def clean_lines(feed: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Export lines to typed stage columns (no id).  ``keep`` passes extra raw
    columns through unchanged, such as ``export_year``."""
    return feed.select(
        *[_clean_column(c).alias(c) for c in STAGE_COLUMNS], *[F.col(k) for k in keep]
    )


def stage_order() -> list[Column]:
    """The order that numbers stage rows: case number, then every other column,
    ascending, NULLs first, text in binary order."""
    return [F.col(c).asc_nulls_first() for c in STAGE_COLUMNS]


def select_years(feed: DataFrame, years: Iterable[int] = LOAD_YEARS) -> DataFrame:
    """Lines of the given export years; a plain predicate, so it reaches the scan."""
    return feed.where(F.col("export_year").isin(list(years)))


def stage_requests(
    feed: DataFrame,
    years: Iterable[int] = LOAD_YEARS,
    first_id: int = 1,
    num_partitions: int | None = None,
    keep: Iterable[str] = (),
) -> DataFrame:
    """Stage rows of the given export years with ``case_stg_id`` = first_id.. in
    stage order.  Repeated lines stay.  Columns in ``keep`` (such as
    ``export_year``) are carried along and order lines that are otherwise
    identical."""
    extra = list(keep)
    cleaned = clean_lines(select_years(feed, years), keep=extra)
    order = stage_order() + [F.col(c).asc_nulls_first() for c in extra]
    return with_sequential_ids(cleaned, order, "case_stg_id", start=first_id, num_partitions=num_partitions)


def export_year_report(feed: DataFrame, years: Iterable[int] = LOAD_YEARS) -> DataFrame:
    """Lines and distinct case numbers per wanted export year, missing years
    included with 0 lines.  Reads only two columns of the feed."""
    wanted = list(years)
    spark = feed.sparkSession
    year_frame = spark.createDataFrame([(y,) for y in wanted], "export_year int")
    counts = (
        select_years(feed, wanted)
        .groupBy("export_year")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("case_enquiry_id").alias("distinct_cases"),
        )
    )
    return (
        year_frame.join(counts, "export_year", "left")
        .select(
            "export_year",
            F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
            (F.coalesce("lines", F.lit(0)) == 0).alias("missing"),
            F.coalesce("distinct_cases", F.lit(0)).cast("bigint").alias("distinct_cases"),
        )
    )
