"""The raw inputs of the warehouse: export lines, case updates, district lists."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 30 text columns of a yearly export, in file order.
FEED_TEXT_COLUMNS: tuple[str, ...] = (
    "case_enquiry_id", "open_dt", "sla_target_dt", "closed_dt", "on_time", "case_status",
    "closure_reason", "case_title", "subject", "reason", "type", "queue", "department",
    "submitted_photo", "closed_photo", "location", "fire_district", "pwd_district",
    "city_council_district", "police_district", "neighborhood",
    "neighborhood_services_district", "ward", "precinct", "location_street_name",
    "location_zipcode", "latitude", "longitude", "geom_4326", "source",
)

FEED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in FEED_TEXT_COLUMNS]
    + [T.StructField("export_year", T.IntegerType())]
)

UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("case_enquiry_id", T.StringType()),
        T.StructField("extracted_at", T.TimestampNTZType()),
        T.StructField("case_status", T.StringType()),
        T.StructField("closed_dt", T.StringType()),
        T.StructField("on_time", T.StringType()),
        T.StructField("closure_reason", T.StringType()),
    ]
)


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


class RawTables:
    """The raw tables of one source folder, each opened when it is first used."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self._spark = spark
        self._source_dir = source_dir

    def _read(self, name: str) -> DataFrame:
        return self._spark.read.parquet(table_path(self._source_dir, name))

    @cached_property
    def feed(self) -> DataFrame:
        return self._read("request_feed")

    @cached_property
    def updates(self) -> DataFrame:
        return self._read("request_updates")

    @cached_property
    def police(self) -> DataFrame:
        return self._read("police_district_list")

    @cached_property
    def fire(self) -> DataFrame:
        return self._read("fire_district_list")

    @cached_property
    def works(self) -> DataFrame:
        return self._read("works_district_list")

    @cached_property
    def council(self) -> DataFrame:
        return self._read("council_district_list")
