"""The twelve warehouse tables as declared: columns, required columns and defaults.

With these a warehouse can be created before anything is loaded.  Required columns are
those of the table's key and its not-null rules.  As in all checks of the load, a row that
breaks a declaration is stored and reported, not refused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicmart.config import WarehouseSettings
from civicmart.plans.calendars import DATE_SCHEMA, TIME_SCHEMA, UNKNOWN_DATE, UNKNOWN_TIME
from civicmart.plans.dimensions import unknown_location, unknown_request_detail, unknown_source
from civicmart.plans.rules import WAREHOUSE_RULES
from civicmart.plans.warehouse import TABLE_NAMES, TABLE_STEPS, Warehouse
from civicmart.sources.raw import RawTables
from civicmart.sources.store import TableStore

# Column names and types in table order, without the audit columns that all tables end with.
TABLE_COLUMNS: dict[str, str] = {
    "stage": """
        case_stg_id bigint, case_enquiry_id bigint, open_dt timestamp_ntz, sla_target_dt timestamp_ntz,
        closed_dt timestamp_ntz, on_time string, case_status string, closure_reason string, case_title string,
        subject string, reason string, type string, queue string, department string, location string,
        fire_district string, pwd_district string, city_council_district string, police_district string,
        neighborhood string, neighborhood_services_district string, ward string, precinct string,
        location_street_name string, location_zipcode string, latitude decimal(10,7), longitude decimal(10,7),
        geom_4326 string, source string, export_year int""",
    "police_districts": "police_district string, name string",
    "fire_districts": "fire_district int, division string, name string",
    "public_works_districts": "pwd_district string, name string",
    "council_districts": "city_council_district int, name string, councilor string",
    "electoral_divisions": "ward int, precinct int",
    "dim_date": DATE_SCHEMA,
    "dim_time": TIME_SCHEMA,
    "dim_location": """
        location_key bigint, location_street_name string, is_intersection string, street_name1 string,
        street_name2 string, neighborhood string, city string, state string, zipcode string,
        neighborhood_services_district int, police_district string, fire_district int, pwd_district string,
        city_council_district int, ward int, precinct int, latitude decimal(10,7), longitude decimal(10,7)""",
    "dim_request_detail": """
        request_dtl_key bigint, case_title string, subject string, reason string, type string, department string,
        queue string""",
    "dim_source": "source_key bigint, source string",
    "fact_requests": """
        request_id bigint, case_stg_id bigint, case_enquiry_id string, open_date timestamp_ntz,
        sla_target_date timestamp_ntz, closed_date timestamp_ntz, open_date_key int, open_time_key int,
        sla_date_key int, sla_time_key int, close_date_key int, close_time_key int, request_dtl_key bigint,
        source_key bigint, location_key bigint, closure_reason string, case_status string, on_time string, open_year int""",
}
AUDIT_TYPES = (
    "db_created_datetime timestamp_ntz, db_modified_datetime timestamp_ntz, created_by string, modified_by string, process_id int"
)
PARTITIONS = {"fact_requests": ("open_year",)}


def declared_table(name: str, settings: WarehouseSettings) -> T.StructType:
    """The columns of table ``name``: type, whether a value is required, and default."""
    rules = WAREHOUSE_RULES[name]
    defaults = {"created_by": "system", "process_id": "1"}
    if name == "dim_location":
        defaults |= {"city": settings.city, "state": settings.state}
    return T.StructType([
        T.StructField(c.name, c.dataType, c.name not in rules.key + rules.not_null,
                      {"default": defaults[c.name]} if c.name in defaults else {})
        for c in T.StructType.fromDDL(f"{TABLE_COLUMNS[name]}, {AUDIT_TYPES}")
    ])


def create_tables(store: TableStore, settings: WarehouseSettings) -> None:
    """Create all twelve tables.  The five dimensions get their unknown member, the others
    stay empty."""
    for name in TABLE_NAMES:
        store.declare(name, declared_table(name, settings), PARTITIONS.get(name, ()))
    spark = store.spark
    unknown = {
        "dim_date": spark.createDataFrame([UNKNOWN_DATE], DATE_SCHEMA),
        "dim_time": spark.createDataFrame([UNKNOWN_TIME], TIME_SCHEMA),
        "dim_location": unknown_location(spark.range(0), settings.city, settings.state),
        "dim_request_detail": unknown_request_detail(spark),
        "dim_source": unknown_source(spark),
    }
    for name, rows in unknown.items():
        store.insert(_stamped(rows, settings), name)


def _stamped(rows: DataFrame, settings: WarehouseSettings) -> DataFrame:
    return rows.withColumn("db_created_datetime", F.lit(settings.run.timestamp).cast("timestamp_ntz"))


def fill_tables(wh: Warehouse) -> None:
    """Load created tables from the raw tables of ``wh``.  Values that are the same in every
    row (city, state, who loads) are left to the columns' defaults."""
    for name in TABLE_NAMES:
        rows = TABLE_STEPS[name](wh)
        declared = wh.store.declared_columns(name)
        if name.startswith("dim_"):
            rows = rows.where(F.col(declared[0].name) != -1)
        if name == "fact_requests":
            rows = rows.hint("rebalance", F.col("open_year")).sortWithinPartitions("open_year", "open_date", "request_id")
        wh.store.insert(_stamped(rows.drop(*[c.name for c in declared if "default" in c.metadata]), wh.settings), name)


def install_warehouse(store: TableStore, raw: RawTables, settings: WarehouseSettings | None = None) -> DataFrame:
    """Create the tables in an empty store, then fill them.

    One row per table and column: its type, whether it is required, its default, and the
    table's rows when created and after the load.
    """
    settings = settings or WarehouseSettings()
    create_tables(store, settings)
    wh = Warehouse(store, raw, settings, set(TABLE_NAMES))
    created = wh.row_counts()
    fill_tables(wh)
    loaded = wh.row_counts()
    rows = []
    for name in TABLE_NAMES:
        declared = store.declared_columns(name)
        for column, kind in [*wh.table(name).dtypes, ("created_by", "string"), ("process_id", "int")]:
            field = declared[column]
            rows.append((name, column, kind, not field.nullable, field.metadata.get("default"), created[name], loaded[name]))
    return store.spark.createDataFrame(
        rows, "table_name string, column_name string, column_type string, required boolean, default_value string, "
              "rows_created bigint, rows_loaded bigint"
    )
