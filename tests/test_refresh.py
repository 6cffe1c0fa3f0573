"""Jobs that change an existing warehouse in place, CSV exports, and the forecast."""

from __future__ import annotations

import collections
import tempfile

import pytest
from pyspark.sql import functions as F

from civicmart import jobs
from civicmart.config import WarehouseSettings
from civicmart.plans import incremental, refresh
from civicmart.plans.warehouse import TABLE_NAMES, Warehouse, emptied_columns, open_warehouse
from civicmart.sources.raw import FEED_TEXT_COLUMNS
from civicmart.sources.store import TableStore
from tests.conftest import data_dir


def built(spark, years) -> Warehouse:
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    Warehouse(store, jobs.raw_tables(spark, data_dir("sf0.001")), WarehouseSettings(years=tuple(years))).row_counts()
    return open_warehouse(spark, store.root)


def contents(wh, names=TABLE_NAMES):
    return {name: collections.Counter(wh.table(name).collect()) for name in names if name not in ("dim_time", "dim_date")}


def test_added_year_survives_a_stop_and_is_refused_twice(spark, monkeypatch):
    feed = jobs.raw_tables(spark, data_dir("sf0.001")).feed
    whole, stopped = built(spark, range(2015, 2024)), built(spark, range(2015, 2024))
    before = contents(whole)
    counts = {r.table_name: r for r in refresh.add_export_year(whole, feed, 2024).collect()}
    with monkeypatch.context() as patched:
        patched.setattr(incremental, "new_sources", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh.add_export_year(stopped, feed, 2024)
    again = {r.table_name: r for r in refresh.add_export_year(stopped, feed, 2024).collect()}
    after = contents(whole)
    assert again == counts and contents(stopped) == after
    assert all(not before[name] - after[name] for name in before)
    assert counts["stage"].rows_added == feed.where("export_year = 2024").count() > 0
    assert counts["fact_requests"].rows_after == jobs.fact_request_load(spark, data_dir("sf0.001")).count()
    for wh in (whole, built(spark, [2024])):
        rows = wh.row_counts()
        with pytest.raises(ValueError):
            refresh.add_export_year(wh, feed, 2024)
        assert wh.row_counts() == rows


def test_status_refresh_reads_a_stage_kept_elsewhere(spark):
    source = built(spark, [2020, 2021])
    updates = jobs.raw_tables(spark, data_dir("sf0.001")).updates
    wh = open_warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    wh.store.overwrite(source.stored("fact_requests"), "fact_requests", partition_by=("open_year",))
    changed = refresh.refresh_fact_status(wh, updates, source.stage_with_export_year).collect()
    assert changed and sorted(changed) == sorted(refresh.refresh_fact_status(source, updates).collect())
    assert collections.Counter(wh.fact.collect()) == collections.Counter(source.fact.collect())


def test_emptied_tables_keep_their_columns(spark):
    wh = built(spark, [2020])
    kinds, rows = {name: wh.table(name).dtypes for name in TABLE_NAMES}, wh.row_counts()
    report = emptied_columns(wh).collect()
    assert {(r.table_name, r.column_name, r.column_type) for r in report} == {(t, *c) for t in kinds for c in kinds[t]}
    assert all(r.rows_before == rows[r.table_name] and r.rows_after == 0 for r in report)
    assert wh.fact.count() == 0


def test_csv_exports_keep_every_value(spark):
    # made-up texts with everything that CSV has to quote
    odd = ["", None, " padded ", 'a "quoted", \\ text', "two\nlines", "\r\nx", '"', "\\", ",", "\\\"", "é"]
    rows = [(str(100 + i), "2015-03-01 10:00:00", v, v) for i, v in enumerate(odd)]
    lines = spark.createDataFrame(rows, "case_enquiry_id string, open_dt string, queue string, closure_reason string")
    lines = lines.select(*[c if c in lines.columns else F.lit(None).cast("string").alias(c) for c in FEED_TEXT_COLUMNS])
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for year, columns in ((2015, lines.columns), (2016, lines.columns[::-1])):
        lines.select(*columns).coalesce(1).write.options(
            header=True, escape='"', emptyValue='""', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
        ).csv(f"{folder}/{year}.csv")
    staged = jobs.csv_stage_load(spark, folder).select("case_enquiry_id", "queue", "closure_reason").collect()
    trimmed = [(100 + i, v and v.strip(" "), v and v.strip(" ")) for i, v in enumerate(odd)]
    assert collections.Counter(map(tuple, staged)) == collections.Counter(trimmed * 2)


def test_forecast_is_nearer_than_the_year_before(spark):
    folder = data_dir("sf0.1")
    predicted = {(r.department, r.month): r.predicted_requests for r in jobs.department_volume_forecast(spark, folder).collect()}
    wh = jobs.warehouse_for(spark, folder)
    counts = collections.Counter({(r.y, r.d, r.m): r["count"] for r in wh.fact.join(wh.dim_request_detail, "request_dtl_key").groupBy(
        F.col("open_year").alias("y"), F.upper("department").alias("d"), F.month("open_date").alias("m")
    ).count().collect()})
    assert len(predicted) == 12 * len({d for y, d, _ in counts if y < 2024}) and min(predicted.values()) >= 0
    error = lambda guess: sum(abs(guess(*key) - counts[2024, *key]) for key in predicted)
    assert error(lambda d, m: predicted[d, m]) < error(lambda d, m: counts[2023, d, m])
