"""Location, request-detail and source dimensions, built from stage rows.

Each dimension is a deduplication (an aggregate that Spark combines map-side)
followed by dense numbering in a fixed order, so keys do not depend on how the
input happens to be partitioned.  Every dimension carries an unknown member with
key -1, which facts use when a lookup finds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.functions import first_digit_run_int, parse_int_code, street_parts
from civicmart.operators import with_sequential_ids
from civicmart.operators.few import join_few

LOCATION_GROUP = ("street_name1", "street_name2", "neighborhood", "zipcode")
LOCATION_COLUMNS = (
    "location_key", "location_street_name", "is_intersection", "street_name1", "street_name2",
    "neighborhood", "city", "state", "zipcode", "neighborhood_services_district",
    "police_district", "fire_district", "pwd_district", "city_council_district", "ward",
    "precinct", "latitude", "longitude",
)
REQUEST_DETAIL_TUPLE = ("case_title", "subject", "reason", "type", "department", "queue")
REQUEST_DETAIL_COLUMNS = ("request_dtl_key", *REQUEST_DETAIL_TUPLE)
SOURCE_COLUMNS = ("source_key", "source")


def parsed_locations(stage: DataFrame) -> DataFrame:
    """Stage rows as location candidates: parsed street, typed district codes."""
    flag, name1, name2 = street_parts(F.col("location_street_name"))
    return stage.select(
        "case_stg_id",
        "location_street_name",
        flag.alias("is_intersection"),
        name1.alias("street_name1"),
        name2.alias("street_name2"),
        "neighborhood",
        F.col("location_zipcode").alias("zipcode"),
        parse_int_code(F.col("neighborhood_services_district")).alias("neighborhood_services_district"),
        F.substring("police_district", 1, 3).alias("police_district"),
        parse_int_code(F.col("fire_district")).alias("fire_district"),
        F.substring("pwd_district", 1, 3).alias("pwd_district"),
        parse_int_code(F.col("city_council_district")).alias("city_council_district"),
        first_digit_run_int(F.col("ward")).alias("ward"),
        parse_int_code(F.col("precinct")).alias("precinct"),
        "latitude",
        "longitude",
    )


def first_seen_locations(stage: DataFrame) -> DataFrame:
    """One candidate per place, taken whole from its stage row with the lowest id.

    The ids are found from the place's own columns alone, which Spark aggregates without
    sorting; only the rows with these ids are then read as a whole.
    """
    firsts = parsed_locations(stage).groupBy(*LOCATION_GROUP).agg(F.min("case_stg_id").alias("case_stg_id"))
    return parsed_locations(join_few(stage, firsts.select("case_stg_id"), ["case_stg_id"], "left_semi"))


def unknown_location(location_rows: DataFrame, city: str, state: str) -> DataFrame:
    spark = location_rows.sparkSession
    return spark.createDataFrame(
        [(-1, "N", "UNKNOWN", city, state)],
        "location_key bigint, is_intersection string, street_name1 string, city string, state string",
    )


def _location_rows(stage: DataFrame, city: str, state: str) -> DataFrame:
    places = first_seen_locations(stage)
    return places.select(
        *[c for c in places.columns if c != "case_stg_id"],
        F.lit(city).alias("city"),
        F.lit(state).alias("state"),
    )


def _with_unknown(numbered: DataFrame, unknown: DataFrame, columns) -> DataFrame:
    return numbered.unionByName(unknown, allowMissingColumns=True).select(*columns)


def location_order():
    return [F.col(c).asc_nulls_first() for c in LOCATION_GROUP]


def dim_location(stage: DataFrame, city: str, state: str, with_unknown: bool = True) -> DataFrame:
    numbered = with_sequential_ids(_location_rows(stage, city, state), location_order(), "location_key")
    if not with_unknown:
        return numbered.select(*LOCATION_COLUMNS)
    return _with_unknown(numbered, unknown_location(numbered, city, state), LOCATION_COLUMNS)


def request_detail_tuples(stage: DataFrame) -> DataFrame:
    """Distinct six-column tuples with no NULL, compared exactly."""
    return stage.select(*REQUEST_DETAIL_TUPLE).dropna().distinct()


def request_detail_order():
    return [F.col(c).asc() for c in REQUEST_DETAIL_TUPLE]


def unknown_request_detail(spark) -> DataFrame:
    return spark.createDataFrame(
        [(-1, "UNKNOWN", "UNKNOWN", "UNKNOWN", "UNKNOWN", "UNK", "UNKNOWN")],
        "request_dtl_key bigint, case_title string, subject string, reason string, "
        "type string, department string, queue string",
    )


def dim_request_detail(stage: DataFrame, with_unknown: bool = True) -> DataFrame:
    numbered = with_sequential_ids(request_detail_tuples(stage), request_detail_order(), "request_dtl_key")
    if not with_unknown:
        return numbered.select(*REQUEST_DETAIL_COLUMNS)
    return _with_unknown(numbered, unknown_request_detail(stage.sparkSession), REQUEST_DETAIL_COLUMNS)


def source_values(stage: DataFrame) -> DataFrame:
    return stage.select("source").where(F.col("source").isNotNull()).distinct()


def unknown_source(spark) -> DataFrame:
    return spark.createDataFrame([(-1, "UNKNOWN")], "source_key bigint, source string")


def dim_source(stage: DataFrame, with_unknown: bool = True) -> DataFrame:
    numbered = with_sequential_ids(source_values(stage), [F.col("source").asc()], "source_key")
    if not with_unknown:
        return numbered.select(*SOURCE_COLUMNS)
    return _with_unknown(numbered, unknown_source(stage.sparkSession), SOURCE_COLUMNS)
