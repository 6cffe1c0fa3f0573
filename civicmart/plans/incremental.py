"""Incremental loads: a new export year appended to stage, new places, request
details and sources merged into their dimensions with existing keys kept, new
facts appended, one open-year partition reloaded, and a fact load that resumes
after a stop.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.config import WarehouseSettings
from civicmart.operators import with_sequential_ids
from civicmart.operators.audit import with_audit_columns, without_audit_columns
from civicmart.plans import dimensions, facts
from civicmart.plans.stage import STAGE_COLUMNS, stage_requests
from civicmart.sources.store import TableStore

LOADS_TABLE = "stage_loads"


def _max_key(df: DataFrame, key: str) -> int:
    return int(df.agg(F.coalesce(F.max(key), F.lit(0))).first()[0])


def loaded_years(store: TableStore) -> set[int]:
    if not store.exists(LOADS_TABLE):
        return set()
    return {r.export_year for r in store.read(LOADS_TABLE).select("export_year").distinct().collect()}


def load_stage(store: TableStore, feed: DataFrame, years: Iterable[int], settings: WarehouseSettings) -> DataFrame:
    """Write a fresh stage of ``years`` and record which years it holds."""
    years = list(years)
    staged = stage_requests(feed, years, keep=["export_year"])
    store.overwrite(with_audit_columns(staged, settings.run), "stage", partition_by=("export_year",))
    _record_load(store, years, "overwrite")
    return store.read("stage").select("case_stg_id", *STAGE_COLUMNS)


def _record_load(store: TableStore, years: list[int], mode: str) -> None:
    loads = store.spark.createDataFrame([(int(y),) for y in years], "export_year int")
    if mode == "overwrite":
        store.overwrite(loads, LOADS_TABLE)
    else:
        store.append(loads, LOADS_TABLE)


def append_stage_year(store: TableStore, feed: DataFrame, year: int, settings: WarehouseSettings) -> DataFrame:
    """Append export ``year`` to the stage, ids continuing after the largest.

    Refuses a year already loaded, before writing anything.  The year is a partition
    of its own and counts as loaded once it is recorded, so after a stop the same
    call replaces what was written.  Returns the appended rows.
    """
    if year in loaded_years(store):
        raise ValueError(f"export year {year} is already in the stage")
    stage = store.read("stage")
    first_id = _max_key(stage.where(F.col("export_year") != year), "case_stg_id") + 1
    new_rows = stage_requests(feed, [year], first_id=first_id, keep=["export_year"])
    store.replace_partition(with_audit_columns(new_rows, settings.run), "stage", "export_year", year)
    _record_load(store, [year], "append")
    return store.read("stage").where(F.col("export_year") == year).select("case_stg_id", *STAGE_COLUMNS)


def new_locations(existing: DataFrame, new_stage_rows: DataFrame, city: str, state: str) -> DataFrame:
    """Places first seen in ``new_stage_rows``, with keys after the current largest."""
    known = existing.where(F.col("location_key") != -1)
    candidates = dimensions.first_seen_locations(new_stage_rows)
    group = dimensions.LOCATION_GROUP
    cond = None
    for c in group:
        term = candidates[c].eqNullSafe(known[c])
        cond = term if cond is None else cond & term
    fresh = candidates.join(known.select(*group), cond, "left_anti").select(
        *[c for c in candidates.columns if c != "case_stg_id"], F.lit(city).alias("city"), F.lit(state).alias("state")
    )
    start = _max_key(known, "location_key") + 1
    numbered = with_sequential_ids(fresh, dimensions.location_order(), "location_key", start=start)
    return numbered.select(*dimensions.LOCATION_COLUMNS)


def merge_locations(existing: DataFrame, new_stage_rows: DataFrame, city: str, state: str) -> DataFrame:
    """Existing location rows kept as they are, and the new places."""
    return existing.unionByName(new_locations(existing, new_stage_rows, city, state))


def new_request_details(existing: DataFrame, new_stage_rows: DataFrame) -> DataFrame:
    known = existing.where(F.col("request_dtl_key") != -1)
    tuples = dimensions.request_detail_tuples(new_stage_rows)
    fresh = tuples.join(known.select(*dimensions.REQUEST_DETAIL_TUPLE), list(dimensions.REQUEST_DETAIL_TUPLE), "left_anti")
    start = _max_key(known, "request_dtl_key") + 1
    numbered = with_sequential_ids(fresh, dimensions.request_detail_order(), "request_dtl_key", start=start)
    return numbered.select(*dimensions.REQUEST_DETAIL_COLUMNS)


def merge_request_details(existing: DataFrame, new_stage_rows: DataFrame) -> DataFrame:
    return existing.unionByName(new_request_details(existing, new_stage_rows))


def new_sources(existing: DataFrame, new_stage_rows: DataFrame) -> DataFrame:
    known = existing.where(F.col("source_key") != -1)
    fresh = dimensions.source_values(new_stage_rows).join(known.select("source"), "source", "left_anti")
    start = _max_key(known, "source_key") + 1
    numbered = with_sequential_ids(fresh, [F.col("source").asc()], "source_key", start=start)
    return numbered.select(*dimensions.SOURCE_COLUMNS)


def merge_sources(existing: DataFrame, new_stage_rows: DataFrame) -> DataFrame:
    return existing.unionByName(new_sources(existing, new_stage_rows))


def replace_table(store: TableStore, df: DataFrame, name: str, settings: WarehouseSettings) -> DataFrame:
    """Make ``df``, which may be derived from table ``name``, that table's content.
    The rows are written aside first, since a table cannot be read while it is replaced."""
    aside = f"{name}_next"
    store.overwrite(with_audit_columns(df, settings.run), aside)
    store.overwrite(store.read(aside), name)
    return without_audit_columns(store.read(name))


def fact_year_rows(
    stage: DataFrame, dim_location: DataFrame, dim_request_detail: DataFrame, dim_source: DataFrame, year: int
) -> DataFrame:
    """Fact rows opened in calendar ``year``."""
    return facts.fact_requests(
        stage, dim_location, dim_request_detail, dim_source, dt.datetime(year, 1, 1), dt.datetime(year + 1, 1, 1)
    )


def reload_fact_year(store: TableStore, fact_rows: DataFrame, year: int, settings: WarehouseSettings,
                     name: str = "fact_requests") -> DataFrame:
    """Replace only partition ``open_year = year``; other years' files stay."""
    store.replace_partition(with_audit_columns(fact_rows, settings.run), name, "open_year", year)
    return without_audit_columns(store.read(name)).where(F.col("open_year") == year)


def resumable_fact_load(store: TableStore, fact_rows: DataFrame, years: Iterable[int], settings: WarehouseSettings,
                        name: str = "fact_requests") -> list[int]:
    """Write the fact one open-year partition at a time, recording each finished
    year; years already recorded are skipped, and any other year's partition
    is replaced whole, so a load stopped part-way can simply be run again.
    Returns the years written by this run."""
    done = set(store.list_names(f"{name}_progress"))
    written = []
    for year in years:
        if str(year) in done:
            continue
        store.replace_partition(with_audit_columns(fact_rows, settings.run), name, "open_year", year)
        store.write_marker(f"{name}_progress/{year}", "complete")
        written.append(year)
    return written
