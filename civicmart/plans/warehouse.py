"""The load: raw exports and district lists to the twelve warehouse tables.

Each table has one step, which reads the raw tables or tables written before it.
A warehouse runs a step when its table is first asked for, and writes the result,
so a job builds what it needs and nothing else, a lost executor never recomputes
the cleaning, and the plan of each step stays short.
"""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmart.config import WarehouseSettings
from civicmart.operators.audit import with_audit_columns, without_audit_columns
from civicmart.plans import calendars, dimensions, facts, lookups
from civicmart.plans.stage import select_years, stage_requests
from civicmart.sources.raw import RawTables
from civicmart.sources.store import TableStore

log = logging.getLogger(__name__)


@dataclass
class Warehouse:
    """The tables of one warehouse.

    With ``raw`` tables, a table that this object has not built yet is built when
    it is first read.  Without them, the tables are those written earlier.
    """

    store: TableStore
    raw: RawTables | None = None
    settings: WarehouseSettings = field(default_factory=WarehouseSettings)
    _built: set[str] = field(default_factory=set)
    _lock: threading.RLock = field(default_factory=threading.RLock)

    def stored(self, name: str) -> DataFrame:
        """A table as written, audit columns included."""
        with self._lock:
            if self.raw is not None and name not in self._built:
                rows = TABLE_STEPS[name](self)
                if name == "fact_requests":
                    write_fact(self.store, rows, self.settings)
                else:
                    self.store.overwrite(with_audit_columns(rows, self.settings.run), name)
                self._built.add(name)
        return self.store.read(name)

    def table(self, name: str) -> DataFrame:
        rows = without_audit_columns(self.stored(name))
        return rows.drop("export_year") if name == "stage" else rows

    @property
    def stage(self) -> DataFrame:
        return self.table("stage")

    @property
    def stage_with_export_year(self) -> DataFrame:
        return without_audit_columns(self.stored("stage"))

    @property
    def fact(self) -> DataFrame:
        return self.table("fact_requests")

    @property
    def dim_location(self) -> DataFrame:
        return self.table("dim_location")

    @property
    def dim_request_detail(self) -> DataFrame:
        return self.table("dim_request_detail")

    @property
    def dim_source(self) -> DataFrame:
        return self.table("dim_source")

    @property
    def dim_date(self) -> DataFrame:
        return self.table("dim_date")

    @property
    def dim_time(self) -> DataFrame:
        return self.table("dim_time")

    def row_counts(self) -> dict[str, int]:
        return {name: self.stored(name).count() for name in TABLE_NAMES}

    def clear(self) -> None:
        """Remove the rows of all tables and keep their columns."""
        for name in TABLE_NAMES:
            self.stored(name)
            self.store.clear(name)


def emptied_columns(wh: Warehouse) -> DataFrame:
    """Empty all tables of ``wh``.  One row per table and column, as read afterwards, with
    the table's rows before and after."""
    before = wh.row_counts()
    wh.clear()
    after = wh.row_counts()
    rows = [(t, column, kind, before[t], after[t]) for t in TABLE_NAMES for column, kind in wh.table(t).dtypes]
    return wh.store.spark.createDataFrame(
        rows, "table_name string, column_name string, column_type string, rows_before bigint, rows_after bigint"
    )


def _stage_rows(wh: Warehouse) -> DataFrame:
    years = wh.settings.years
    present = {r.export_year for r in select_years(wh.raw.feed, years).select("export_year").distinct().collect()}
    for year in sorted(set(years) - present):
        log.warning("export year %s has no lines", year)
    return stage_requests(wh.raw.feed, years, keep=["export_year"])


def report_left_out(store: TableStore, stage: DataFrame, settings: WarehouseSettings) -> None:
    """Add to the table ``load_report`` how many of the staged rows the fact leaves out, by
    reason, and the time of the run."""
    counts = facts.dropped_rows(stage, settings.first_open, settings.end_open).first().asDict()
    rows = [("fact_requests", reason, rows, settings.run.timestamp) for reason, rows in counts.items() if reason != "stage"]
    store.append(
        store.spark.createDataFrame(rows, "table_name string, reason string, rows bigint, loaded_at timestamp_ntz").coalesce(1), "load_report"
    )


def _fact_rows(wh: Warehouse) -> DataFrame:
    s = wh.settings
    report_left_out(wh.store, wh.stage, s)
    return facts.fact_requests(
        wh.stage, wh.dim_location, wh.dim_request_detail, wh.dim_source, s.first_open, s.end_open
    )


TABLE_STEPS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "stage": _stage_rows,
    "police_districts": lambda wh: lookups.police_districts(wh.raw.police),
    "fire_districts": lambda wh: lookups.fire_districts(wh.raw.fire),
    "public_works_districts": lambda wh: lookups.public_works_districts(wh.raw.works),
    "council_districts": lambda wh: lookups.council_districts(wh.raw.council),
    "electoral_divisions": lambda wh: lookups.electoral_divisions(wh.stage),
    "dim_date": lambda wh: calendars.dim_date(wh.store.spark, wh.settings.calendar_start, wh.settings.calendar_end),
    "dim_time": lambda wh: calendars.dim_time(wh.store.spark),
    "dim_location": lambda wh: dimensions.dim_location(wh.stage, wh.settings.city, wh.settings.state),
    "dim_request_detail": lambda wh: dimensions.dim_request_detail(wh.stage),
    "dim_source": lambda wh: dimensions.dim_source(wh.stage),
    "fact_requests": _fact_rows,
}
TABLE_NAMES = tuple(TABLE_STEPS)


def write_fact(store: TableStore, fact: DataFrame, settings: WarehouseSettings, name: str = "fact_requests",
               mode: str = "overwrite") -> None:
    """Write facts partitioned by open year, sorted by open time inside each file
    so that row groups carry tight open-date ranges for pruning.

    Spark deals the rows by year and then splits or merges the shares to an even
    size, so the number of files follows the data.
    """
    laid_out = fact.hint("rebalance", F.col("open_year")).sortWithinPartitions("open_year", "open_date", "request_id")
    write = store.append if mode == "append" else store.overwrite
    write(with_audit_columns(laid_out, settings.run), name, partition_by=("open_year",))


def open_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """A warehouse written earlier under ``root``."""
    return Warehouse(TableStore(spark, root))
