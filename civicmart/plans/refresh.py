"""Changing an existing warehouse in place: a new export year, and later case updates.

Both first write what they are about to change beside the tables and then carry it
over.  A run that stops part-way is finished by the next one, from the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.functions import date_key, time_key
from civicmart.operators.audit import with_audit_columns
from civicmart.operators.few import join_few
from civicmart.plans import current_cases, facts, incremental, lookups
from civicmart.plans.stage import stage_requests
from civicmart.plans.warehouse import Warehouse, report_left_out, write_fact
from civicmart.sources.store import stored


def add_export_year(wh: Warehouse, feed: DataFrame, year: int) -> DataFrame:
    """Add export ``year`` of ``feed`` to the stage, the electoral divisions, three
    dimensions and the fact of ``wh``.  Rows and keys already there never change.

    Returns (table_name, rows_before, rows_added, rows_after) for every table.  A year
    already loaded is refused with nothing changed.
    """
    store, s, work = wh.store, wh.settings, f"_added_years/{year}"
    unfinished = store.complete(f"{work}/counts") and not store.exists(f"{work}/done")
    if not unfinished and not wh.stage_with_export_year.where(F.col("export_year") == year).isEmpty():
        raise ValueError(f"export year {year} is already in the warehouse")

    def once(name: str, rows: Callable[[], DataFrame]) -> DataFrame:
        if not store.complete(f"{work}/{name}"):
            store.overwrite(rows(), f"{work}/{name}")
        return store.read(f"{work}/{name}")

    def add(name: str, key: Sequence[str], rows: Callable[[], DataFrame]) -> DataFrame:
        new = once(name, rows)
        missing = new.join(wh.table(name).select(*key), list(key), "left_anti").select(*new.columns)
        if name == "fact_requests":
            write_fact(store, missing, s, mode="append")
        else:
            store.append(with_audit_columns(missing, s.run), name)
        return new

    before = once("counts", lambda: store.spark.createDataFrame(list(wh.row_counts().items()), "table_name string, rows bigint"))
    last_id = lambda: wh.stage.agg(F.coalesce(F.max("case_stg_id"), F.lit(0))).first()[0]
    stage = add("stage", ["case_stg_id"], lambda: stage_requests(feed, [year], first_id=last_id() + 1, keep=["export_year"]))
    pair = ["ward", "precinct"]
    add("electoral_divisions", pair, lambda: lookups.electoral_divisions(stage).join(wh.table("electoral_divisions"), pair, "left_anti"))
    add("dim_location", ["location_key"], lambda: incremental.new_locations(wh.dim_location, stage, s.city, s.state))
    add("dim_request_detail", ["request_dtl_key"], lambda: incremental.new_request_details(wh.dim_request_detail, stage))
    add("dim_source", ["source_key"], lambda: incremental.new_sources(wh.dim_source, stage))
    report_left_out(store, stage, s)
    add("fact_requests", ["request_id"], lambda: facts.fact_requests(
        stage, wh.dim_location, wh.dim_request_detail, wh.dim_source, s.first_open, s.end_open
    ))
    store.write_marker(f"{work}/done")
    rows_before = {r.table_name: r.rows for r in before.collect()}
    counts = [(name, rows_before[name], rows - rows_before[name], rows) for name, rows in wh.row_counts().items()]
    return store.spark.createDataFrame(counts, "table_name string, rows_before bigint, rows_added bigint, rows_after bigint")


UPDATED_COLUMNS = ("closed_date", "close_date_key", "close_time_key", "case_status", "on_time", "closure_reason")


def _replace_years(wh: Warehouse, changed: str) -> None:
    """Put the partitions of table ``changed`` in the place of the fact's own."""
    rows = wh.store.read(changed).drop("is_updated")
    for year in sorted(r.open_year for r in rows.select("open_year").distinct().collect()):
        wh.store.replace_partition(rows, "fact_requests", "open_year", year)
    wh.store.write_marker(f"{changed}/_carried_over")


def refresh_fact_status(wh: Warehouse, updates: DataFrame, stage: DataFrame | None = None) -> DataFrame:
    """Carry the newest update of each case into its current fact, the one made from the
    case's latest export line, and return the facts so updated.

    Status, on-time flag, closure reason and close time change, all else stays.  Only
    years with such facts are rewritten, one after the other, so that the updates of a year
    can go to its facts instead of all facts being shuffled.  The same updates again change
    nothing.  ``stage`` (with ``export_year``) is the warehouse's own unless given.
    """
    store = wh.store
    runs = [f"_status_refreshes/{name}" for name in store.list_names("_status_refreshes")]
    for changed in runs:
        if store.exists(f"{changed}/_whole") and not store.exists(f"{changed}/_carried_over"):
            _replace_years(wh, changed)

    latest = current_cases.stage_latest_case(wh.stage_with_export_year if stage is None else stage).select("case_enquiry_id", "case_stg_id")
    newest = current_cases.winning_updates(updates).where("extracted_at is not null").join(latest, "case_enquiry_id")
    values = newest.select(F.col("case_stg_id").alias("request_id"), F.struct(
        F.col("closed_dt").alias("closed_date"), F.coalesce(date_key(F.col("closed_dt")), F.lit(-1)).alias("close_date_key"),
        F.coalesce(time_key(F.col("closed_dt")), F.lit(-1)).alias("close_time_key"), "case_status", "on_time", "closure_reason",
    ).alias("update"))
    fact = store.read("fact_requests")
    news = stored(fact.select("request_id", "open_year").join(values, "request_id"), "status-updates")
    is_updated = F.col("update").isNotNull()
    changed = f"_status_refreshes/{len(runs):06d}"
    store.create(changed, fact.withColumn("is_updated", F.lit(True)).schema, ("open_year",))
    for year in sorted(r.open_year for r in news.select("open_year").distinct().collect()):
        of_year = F.col("open_year") == year
        merged = join_few(fact.where(of_year), news.where(of_year).drop("open_year"), ["request_id"], "left").select(*[
            F.when(is_updated, F.col(f"update.{c}")).otherwise(F.col(c)).alias(c) if c in UPDATED_COLUMNS else F.col(c)
            for c in fact.columns
        ], is_updated.alias("is_updated"))
        store.append(merged.sortWithinPartitions("open_date", "request_id"), changed, partition_by=("open_year",))
    store.write_marker(f"{changed}/_whole")
    _replace_years(wh, changed)
    return store.read(changed).where("is_updated").select(
        "request_id", "case_enquiry_id", "open_date", *UPDATED_COLUMNS, "open_year"
    )
