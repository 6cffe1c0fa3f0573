"""One entry point per job, each taking ``(spark, source_dir)``.

``source_dir`` holds the raw tables as ``<name>.parquet``.  Reports and load
steps run over a warehouse of that folder; within one session each table is built
when a job first needs it and then reused.  The tables go to a fresh folder under
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import logging
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmart.config import WarehouseSettings, shared_location
from civicmart.operators.audit import with_audit_columns, without_audit_columns
from civicmart.operators.sequential_ids import partitions_for
from civicmart.plans import analytics
from civicmart.plans.stage import stage_requests
from civicmart.plans.warehouse import Warehouse
from civicmart.sources.csv_exports import csv_yearly_scan
from civicmart.sources.raw import FEED_TEXT_COLUMNS, RawTables
from civicmart.sources.store import TableStore

log = logging.getLogger(__name__)

_warehouses: dict[tuple, Warehouse] = {}
_lock = threading.Lock()


def _source_state(spark: SparkSession, source_dir: str) -> tuple:
    """The application, the folder, and the size, file count and time of each raw
    table, asked of the file system that holds them."""
    source = TableStore(spark, source_dir)
    tables = [f"{name}.parquet" for name in (
        "request_feed", "police_district_list", "fire_district_list", "works_district_list", "council_district_list"
    )]
    return (spark.sparkContext.applicationId, source.root, *[source.state(name) for name in tables])


def raw_tables(spark: SparkSession, source_dir: str) -> RawTables:
    return RawTables(spark, source_dir)


def warehouse_for(spark: SparkSession, source_dir: str) -> Warehouse:
    """This session's warehouse over ``source_dir``; it builds a table when a job
    first needs it."""
    key = _source_state(spark, source_dir)
    with _lock:
        if key not in _warehouses:
            _warehouses[key] = Warehouse(TableStore(spark, shared_location(spark, "warehouse")), raw_tables(spark, source_dir))
        return _warehouses[key]


def warehouse_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build all twelve tables into a fresh folder; one row per table with its count."""
    wh = Warehouse(TableStore(spark, shared_location(spark, "warehouse")), raw_tables(spark, source_dir))
    return spark.createDataFrame(list(wh.row_counts().items()), "table_name string, row_count bigint")


def warehouse_install(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the twelve tables from their declarations in a new folder, then fill them."""
    from civicmart.plans.declarations import install_warehouse

    return install_warehouse(TableStore(spark, shared_location(spark, "installed-warehouse")), raw_tables(spark, source_dir))


# ---- analytic reports -------------------------------------------------------

DEFAULT_AS_OF = None


def top_reasons(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    wh = warehouse_for(spark, source_dir)
    return analytics.top_reasons(wh.fact, wh.dim_request_detail, as_of or dt.date.today())


def resolution_time_by_reason(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse_for(spark, source_dir)
    return analytics.resolution_time_by_reason(wh.fact, wh.dim_request_detail)


def sla_compliance_by_department(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse_for(spark, source_dir)
    return analytics.sla_compliance_by_department(wh.fact, wh.dim_request_detail)


def top_reasons_by_neighborhood(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse_for(spark, source_dir)
    return analytics.top_reasons_by_neighborhood(wh.fact, wh.dim_location, wh.dim_request_detail)


def request_trends_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse_for(spark, source_dir)
    return analytics.request_trends_monthly(wh.fact, wh.dim_date)


def sla_compliance_by_neighborhood(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse_for(spark, source_dir)
    return analytics.sla_compliance_by_neighborhood(wh.fact, wh.dim_location)


def sla_compliance_by_source(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse_for(spark, source_dir)
    return analytics.sla_compliance_by_source(wh.fact, wh.dim_source)


def open_backlog_by_department(spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    wh = warehouse_for(spark, source_dir)
    return analytics.open_backlog_by_department(
        wh.fact, wh.dim_request_detail, as_of or dt.datetime.now().replace(microsecond=0)
    )


def requests_by_weekday_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse_for(spark, source_dir)
    return analytics.requests_by_weekday_hour(wh.fact, wh.dim_date, wh.dim_time)


def requests_by_police_district(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse_for(spark, source_dir)
    return analytics.requests_by_police_district(wh.fact, wh.dim_location, raw_tables(spark, source_dir).police)


def requests_by_council_district(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse_for(spark, source_dir)
    return analytics.requests_by_council_district(wh.fact, wh.dim_location, raw_tables(spark, source_dir).council)


def sla_breach_by_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse_for(spark, source_dir)
    return analytics.sla_breach_by_dates(wh.fact, wh.dim_request_detail)


def yearly_growth_by_reason(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse_for(spark, source_dir)
    return analytics.yearly_growth_by_reason(wh.fact, wh.dim_request_detail)


def rolling_7day_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse_for(spark, source_dir)
    return analytics.rolling_7day_volume(wh.fact)


def neighborhood_monthly_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse_for(spark, source_dir)
    return analytics.neighborhood_monthly_scorecard(wh.fact, wh.dim_location)


def top_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse_for(spark, source_dir)
    return analytics.top_locations(wh.fact, wh.dim_location)


def source_channel_mix_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse_for(spark, source_dir)
    return analytics.source_channel_mix_by_year(wh.fact, wh.dim_source)


def closure_duplicate_share_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse_for(spark, source_dir)
    return analytics.closure_duplicate_share_by_type(wh.fact, wh.dim_request_detail)


def department_sla_trend_yearly(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse_for(spark, source_dir)
    return analytics.department_sla_trend_yearly(wh.fact, wh.dim_request_detail)


def resolution_time_by_department_year(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse_for(spark, source_dir)
    return analytics.resolution_time_by_department_year(wh.fact, wh.dim_request_detail)


def ward_precinct_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse_for(spark, source_dir)
    return analytics.ward_precinct_volume(wh.fact, wh.dim_location)


def repeat_requests_same_location(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse_for(spark, source_dir)
    return analytics.repeat_requests_same_location(wh.fact, wh.dim_request_detail)


def request_wide_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the flat request table for dashboards, partitioned by open year, and return it."""
    wh = warehouse_for(spark, source_dir)
    wide = analytics.wide_requests(wh.fact, wh.dim_location, wh.dim_request_detail, wh.dim_source, wh.dim_date)
    store = TableStore(spark, shared_location(spark, "wide-export"))
    store.overwrite(wide.hint("rebalance", F.col("open_year")), "request_wide", partition_by=("open_year",))
    return store.read("request_wide").drop("open_year")


def department_volume_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requests to expect per department and month of 2024, from those of earlier years."""
    from civicmart.plans import forecast

    wh = warehouse_for(spark, source_dir)
    return forecast.department_volume_forecast(wh.fact, wh.dim_request_detail)


def department_closing_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Periods of steady daily closings of each department."""
    from civicmart.plans import closing_shifts

    wh = warehouse_for(spark, source_dir)
    return closing_shifts.department_closing_shifts(wh.fact, wh.dim_request_detail, wh.settings.open_years)


def request_type_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Request types that follow each other within 30 days at many places."""
    from civicmart.plans import type_sequences

    wh = warehouse_for(spark, source_dir)
    return type_sequences.request_type_sequences(wh.fact, wh.dim_request_detail)


# ---- load steps -------------------------------------------------------------

def stage_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage rows of the ten load years as written (audit columns aside)."""
    return warehouse_for(spark, source_dir).stage


def csv_stage_load(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Stage the yearly CSV exports ``<year>.csv`` of a folder; missing years are reported."""
    s = WarehouseSettings()
    lines, missing = csv_yearly_scan(spark, f"{exports_dir}/{{year}}.csv", s.years, FEED_TEXT_COLUMNS, multi_line=True)
    if missing:
        log.warning("no export file for %s", missing)
    exports, store = TableStore(spark, exports_dir), TableStore(spark, shared_location(spark, "csv-stage"))
    size = sum(exports.state(f"{year}.csv")[0] for year in s.years if year not in missing)
    staged = stage_requests(lines, s.years, num_partitions=partitions_for(spark, size))
    store.overwrite(with_audit_columns(staged, s.run), "stage")
    return without_audit_columns(store.read("stage"))


def district_lookups_load(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = warehouse_for(spark, source_dir)
    from civicmart.plans.lookups import district_lookups

    return district_lookups(
        wh.table("police_districts"), wh.table("fire_districts"),
        wh.table("public_works_districts"), wh.table("council_districts"),
    )


def electoral_divisions_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse_for(spark, source_dir).table("electoral_divisions")


def location_dimension_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse_for(spark, source_dir).dim_location


def request_detail_dimension_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse_for(spark, source_dir).dim_request_detail


def source_dimension_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse_for(spark, source_dir).dim_source


def fact_request_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse_for(spark, source_dir).fact


def street_intersection_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    from civicmart.functions import street_parts

    streets = warehouse_for(spark, source_dir).stage.select("location_street_name").distinct()
    flag, name1, name2 = street_parts(F.col("location_street_name"))
    return streets.select(
        "location_street_name", flag.alias("is_intersection"), name1.alias("street_name1"), name2.alias("street_name2")
    )


def location_gap_fill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged rows without neighborhood or zip code, completed from their address."""
    from civicmart.plans import gap_fill

    return gap_fill.location_gap_fill(warehouse_for(spark, source_dir).stage)


# ---- load checks ------------------------------------------------------------

def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    from civicmart.plans import quality

    wh = warehouse_for(spark, source_dir)
    return quality.table_row_counts(wh.stage, wh.dim_request_detail, wh.dim_location, wh.fact)


def fact_rows_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    from civicmart.plans import quality

    return quality.fact_rows_per_year(warehouse_for(spark, source_dir).fact)


def load_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    from civicmart.plans import quality

    wh = warehouse_for(spark, source_dir)
    s = WarehouseSettings()
    return quality.load_reconciliation(wh.stage, wh.fact, s.first_open, s.end_open)


def unknown_key_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    from civicmart.plans import quality

    return quality.unknown_key_counts(warehouse_for(spark, source_dir).fact)


def orphan_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    from civicmart.plans import quality

    wh = warehouse_for(spark, source_dir)
    return quality.orphan_keys(
        wh.fact,
        {"date": wh.dim_date, "time": wh.dim_time, "location": wh.dim_location,
         "request_detail": wh.dim_request_detail, "source": wh.dim_source},
    )


def district_code_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    from civicmart.plans import quality

    wh = warehouse_for(spark, source_dir)
    raw = raw_tables(spark, source_dir)
    return quality.district_code_coverage(wh.stage, raw.police, raw.fire, raw.works, raw.council)


def stage_constraint_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    from civicmart.plans import quality

    return quality.stage_constraint_violations(warehouse_for(spark, source_dir).stage)


def warehouse_constraint_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    from civicmart.plans.rules import warehouse_rule_violations

    return warehouse_rule_violations(warehouse_for(spark, source_dir))


def status_close_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    from civicmart.plans import quality

    return quality.status_close_consistency(warehouse_for(spark, source_dir).stage)


def export_repeat_report(spark: SparkSession, source_dir: str) -> DataFrame:
    from civicmart.plans import quality

    return quality.export_repeat_report(raw_tables(spark, source_dir).feed)


def export_year_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    from civicmart.plans.stage import export_year_report

    return export_year_report(raw_tables(spark, source_dir).feed).orderBy("export_year")


def feed_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    from civicmart.plans import quality

    return quality.feed_column_profile(raw_tables(spark, source_dir).feed)


def feed_validation_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write lines breaking a rule to a quarantine table (whole, with their
    rules) and return the count of breaking lines per case, year and rule.  The
    feed itself is not changed; staging reads all lines."""
    from civicmart.plans import quality
    from civicmart.plans.stage import select_years

    s = WarehouseSettings()
    feed = select_years(raw_tables(spark, source_dir).feed, s.years)
    flags = quality.feed_rule_flags(feed, s.first_open, s.end_open)
    rule_list = F.filter(
        F.array(*[F.when(F.col(r), F.lit(r)) for r in quality.VALIDATION_RULES]), lambda x: x.isNotNull()
    )
    quarantined = flags.select(*feed.columns, rule_list.alias("rules")).where(F.size("rules") > 0)
    store = TableStore(spark, shared_location(spark, "quarantine"))
    store.overwrite(quarantined, "feed_quarantine", partition_by=("export_year",))
    return (
        store.read("feed_quarantine").select("case_enquiry_id", "export_year", F.explode("rules").alias("rule"))
        .groupBy("case_enquiry_id", "export_year", "rule")
        .agg(F.count(F.lit(1)).cast("bigint").alias("lines"))
    )


# ---- estimates, models and case state ----------------------------------------

def approx_distinct_streets_by_neighborhood(spark: SparkSession, source_dir: str) -> DataFrame:
    from civicmart.plans import approx

    return approx.approx_distinct_streets_by_neighborhood(warehouse_for(spark, source_dir).stage)


def approx_distinct_cases_by_export_year(spark: SparkSession, source_dir: str) -> DataFrame:
    from civicmart.plans import approx

    return approx.approx_distinct_cases_by_export_year(raw_tables(spark, source_dir).feed)


def export_overlap_estimates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cases that each two yearly exports share, from one kept sketch per export."""
    from civicmart.plans import approx

    years = WarehouseSettings().years
    store = TableStore(spark, shared_location(spark, "case-sketches"))
    return approx.export_overlap_estimates(approx.keep_case_sketches(store, raw_tables(spark, source_dir).feed, years), years)


def approx_resolution_percentiles_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    from civicmart.plans import approx

    wh = warehouse_for(spark, source_dir)
    return approx.approx_resolution_percentiles_by_type(wh.fact, wh.dim_request_detail)


def approx_heavy_streets(spark: SparkSession, source_dir: str) -> DataFrame:
    from civicmart.plans import approx

    return approx.approx_heavy_streets(warehouse_for(spark, source_dir).stage)


def sampled_sla_compliance(spark: SparkSession, source_dir: str, seed: int = 42) -> DataFrame:
    from civicmart.plans import approx

    wh = warehouse_for(spark, source_dir)
    return approx.sampled_sla_compliance(wh.fact, wh.dim_request_detail, seed)


def _features(spark: SparkSession, source_dir: str) -> DataFrame:
    from civicmart.plans import models

    wh = warehouse_for(spark, source_dir)
    return models.opening_features(wh.fact, wh.dim_request_detail, wh.dim_location, wh.dim_source)


def on_time_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    from civicmart.plans import models

    return models.on_time_classifier(_features(spark, source_dir))


def resolution_hours_regressor(spark: SparkSession, source_dir: str) -> DataFrame:
    from civicmart.plans import models

    return models.resolution_hours_regressor(_features(spark, source_dir))


def location_hotspot_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    from civicmart.plans import models

    return models.location_hotspot_clusters(warehouse_for(spark, source_dir).stage)


_latest: dict[tuple, str] = {}


def _latest_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current-case table built from ``source_dir`` in this session,
    written once and reused by the jobs that start from it."""
    from civicmart.plans import current_cases

    key = _source_state(spark, source_dir)
    stage = warehouse_for(spark, source_dir).stage_with_export_year
    with _lock:
        root = _latest.get(key)
        if root is None:
            root = shared_location(spark, "current-cases")
            store = TableStore(spark, root)
            store.overwrite(current_cases.stage_latest_case(stage), "stage_latest_case")
            _latest[key] = root
    return TableStore(spark, root).read("stage_latest_case")


def stage_latest_case(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return one current row per case from the ten exports."""
    return _latest_cases(spark, source_dir)


def case_updates_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the case updates into this session's current-case table; rejects (unknown
    case numbers) are written beside it."""
    from civicmart.plans import current_cases

    latest = _latest_cases(spark, source_dir)
    store = TableStore(spark, _latest[_source_state(spark, source_dir)])
    return current_cases.upsert_current_cases(store, latest, raw_tables(spark, source_dir).updates)


def late_update_report(spark: SparkSession, source_dir: str) -> DataFrame:
    from civicmart.plans import current_cases

    return current_cases.late_updates(raw_tables(spark, source_dir).updates)


def reopened_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closed cases that a later update reopened, by department and month."""
    from civicmart.plans import case_history

    stage = warehouse_for(spark, source_dir).stage
    return case_history.reopened_cases(stage, _latest_cases(spark, source_dir), raw_tables(spark, source_dir).updates)


def case_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the status of each case over time; ``case_history.status_at`` looks
    up any moment in it."""
    from civicmart.plans import case_history

    history = case_history.case_status_history(
        warehouse_for(spark, source_dir).stage, _latest_cases(spark, source_dir), raw_tables(spark, source_dir).updates
    )
    store = TableStore(spark, shared_location(spark, "case-history"))
    store.overwrite(history, "case_status_history")
    return store.read("case_status_history")


def open_cases_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open cases of each department at the end of each month, from the status history."""
    from civicmart.plans import case_history

    return case_history.open_cases_by_month(case_status_history(spark, source_dir), _latest_cases(spark, source_dir))


def expected_time_to_close(spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Median hours to close by request type as of a moment (by default, now)."""
    from civicmart.plans import time_to_close

    return time_to_close.expected_time_to_close(
        _latest_cases(spark, source_dir), as_of or dt.datetime.now().replace(microsecond=0)
    )


def incident_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cases of one type reported close to each other in place and time."""
    from civicmart.plans import incidents

    return incidents.incident_groups(_latest_cases(spark, source_dir))


def complaint_bursts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of requests of one type at one address, each within a day of the one before."""
    from civicmart.plans import bursts

    return bursts.complaint_bursts(_latest_cases(spark, source_dir))


def sla_due_soon(spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Open cases that fall due within a day of ``as_of`` (by default, now)."""
    from civicmart.plans import case_history

    return case_history.sla_due_soon(_latest_cases(spark, source_dir), as_of or dt.datetime.now().replace(microsecond=0))


def export_case_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values of a case that a later yearly export changed."""
    from civicmart.plans import case_history

    return case_history.export_case_revisions(warehouse_for(spark, source_dir).stage_with_export_year)


def duplicate_case_roots(spark: SparkSession, source_dir: str) -> DataFrame:
    from civicmart.plans import current_cases

    return current_cases.duplicate_case_roots(_latest_cases(spark, source_dir))


# ---- incremental loads ------------------------------------------------------

NEW_EXPORT_YEAR = 2025


def _base_and_new(spark: SparkSession, source_dir: str, year: int):
    """A stage of the years before ``year`` with its dimensions, then ``year``
    appended; returns (store, settings, base stage, appended rows)."""
    from civicmart.plans import incremental

    settings = WarehouseSettings()
    store = TableStore(spark, shared_location(spark, f"increment-{year}"))
    feed = raw_tables(spark, source_dir).feed
    base = incremental.load_stage(store, feed, range(min(settings.years), year), settings)
    appended = incremental.append_stage_year(store, feed, year, settings)
    return store, settings, base, appended


def stage_append_year(spark: SparkSession, source_dir: str, year: int = NEW_EXPORT_YEAR) -> DataFrame:
    """Append export ``year`` to a stage of the earlier years; the appended rows."""
    _, _, _, appended = _base_and_new(spark, source_dir, year)
    return appended


def _merged_dimensions(spark: SparkSession, source_dir: str, year: int):
    from civicmart.plans import dimensions, incremental

    store, settings, base, appended = _base_and_new(spark, source_dir, year)
    loc = incremental.replace_table(store, dimensions.dim_location(base, settings.city, settings.state), "dim_location", settings)
    det = incremental.replace_table(store, dimensions.dim_request_detail(base), "dim_request_detail", settings)
    src = incremental.replace_table(store, dimensions.dim_source(base), "dim_source", settings)
    return store, settings, base, appended, loc, det, src


def location_dimension_merge(spark: SparkSession, source_dir: str, year: int = NEW_EXPORT_YEAR) -> DataFrame:
    from civicmart.plans import incremental

    store, settings, _, appended, loc, _, _ = _merged_dimensions(spark, source_dir, year)
    merged = incremental.merge_locations(loc, appended, settings.city, settings.state)
    return incremental.replace_table(store, merged, "dim_location", settings)


def request_detail_dimension_merge(spark: SparkSession, source_dir: str, year: int = NEW_EXPORT_YEAR) -> DataFrame:
    from civicmart.plans import incremental

    store, settings, _, appended, _, det, _ = _merged_dimensions(spark, source_dir, year)
    merged = incremental.merge_request_details(det, appended)
    return incremental.replace_table(store, merged, "dim_request_detail", settings)


def fact_incremental_append(spark: SparkSession, source_dir: str, year: int = NEW_EXPORT_YEAR) -> DataFrame:
    """Facts of the appended export year, appended into their open-year
    partitions (earlier ones included) after the dimensions are merged."""
    from civicmart.plans import facts, incremental
    from civicmart.plans.warehouse import report_left_out, write_fact

    store, settings, base, appended, loc, det, src = _merged_dimensions(spark, source_dir, year)
    base_facts = facts.fact_requests(base, loc, det, src, settings.first_open, settings.end_open)
    write_fact(store, base_facts, settings)
    loc = incremental.replace_table(store, incremental.merge_locations(loc, appended, settings.city, settings.state),
                                    "dim_location", settings)
    det = incremental.replace_table(store, incremental.merge_request_details(det, appended), "dim_request_detail", settings)
    src = incremental.replace_table(store, incremental.merge_sources(src, appended), "dim_source", settings)
    report_left_out(store, appended, settings)
    new_facts = facts.fact_requests(appended, loc, det, src, settings.first_open, settings.end_open)
    staged = f"fact_append/{year}"
    store.overwrite(new_facts, staged)
    added = store.read(staged)
    write_fact(store, added, settings, mode="append")
    return added


def fact_year_reload(spark: SparkSession, source_dir: str, year: int = 2020) -> DataFrame:
    """Rebuild the facts opened in ``year`` from the current stage and dimensions and
    replace that partition of the fact; other years' files stay."""
    from civicmart.plans import incremental

    wh = warehouse_for(spark, source_dir)
    wh.stored("fact_requests")
    rows = incremental.fact_year_rows(wh.stage, wh.dim_location, wh.dim_request_detail, wh.dim_source, year)
    return incremental.reload_fact_year(wh.store, rows, year, wh.settings)
