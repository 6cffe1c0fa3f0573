"""Load steps on an existing warehouse: each builds only what it needs, replaces
only what it names, and can be run again after a stop."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pytest

from civicmart import jobs
from civicmart.config import WarehouseSettings
from civicmart.operators import first_row_per_group
from civicmart.plans import dimensions, incremental
from civicmart.plans.warehouse import open_warehouse
from civicmart.sources.store import TableStore
from tests.conftest import data_dir


def new_folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def files_by_year(root: str) -> dict[str, set[str]]:
    return {p.name: {f.name for f in p.glob("*.parquet")} for p in Path(root.removeprefix("file:")).glob("open_year=*")}


def test_district_lookups_need_no_request_feed(spark):
    folder = new_folder()
    for name in ("police_district_list", "fire_district_list", "works_district_list", "council_district_list"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    rows = jobs.district_lookups_load(spark, folder)
    assert rows.count() == jobs.district_lookups_load(spark, data_dir("sf0.001")).count() > 0


def test_emptied_year_and_cleared_table_still_read(spark):
    store = TableStore(spark, new_folder())
    rows = spark.createDataFrame([(1, "a", 2020), (2, "b", 2021)], "id long, v string, year int")
    store.overwrite(rows, "t", partition_by=("year",))
    store.replace_partition(rows.where("id = 1"), "t", "year", 2021)
    assert [tuple(r) for r in store.read("t").collect()] == [(1, "a", 2020)]
    store.clear("t")
    assert store.read("t").columns == ["id", "v", "year"] and store.read("t").count() == 0
    store.replace_partition(rows, "t", "year", 2021)
    assert [tuple(r) for r in store.read("t").collect()] == [(2, "b", 2021)]


def test_year_reload_touches_one_partition(spark):
    folder = data_dir("sf0.001")
    wh = jobs.warehouse_for(spark, folder)
    facts = sorted(wh.fact.collect())
    before = files_by_year(wh.store.path("fact_requests"))
    reloaded = jobs.fact_year_reload(spark, folder, 2020)
    after = files_by_year(wh.store.path("fact_requests"))
    assert {y for y in before if before[y] != after[y]} == {"open_year=2020"}
    assert sorted(wh.fact.collect()) == facts
    assert sorted(reloaded.collect()) == [f for f in facts if f.open_year == 2020]
    assert sorted(open_warehouse(spark, wh.store.root).fact.collect()) == facts


def test_append_refuses_a_loaded_year_and_survives_a_stop(spark, monkeypatch):
    feed = jobs.raw_tables(spark, data_dir("sf0.001")).feed
    store, settings = TableStore(spark, new_folder()), WarehouseSettings()
    incremental.load_stage(store, feed, range(2015, 2024), settings)
    loaded = store.read("stage").count()

    def stop(*_):
        raise RuntimeError("stopped before the record")

    with monkeypatch.context() as patched:
        patched.setattr(incremental, "_record_load", stop)
        with pytest.raises(RuntimeError):
            incremental.append_stage_year(store, feed, 2024, settings)
    appended = incremental.append_stage_year(store, feed, 2024, settings).count()
    assert appended == feed.where("export_year = 2024").count()
    with pytest.raises(ValueError):
        incremental.append_stage_year(store, feed, 2024, settings)
    assert store.read("stage").count() == loaded + appended
    assert store.read("stage").select("case_stg_id").distinct().count() == loaded + appended


def test_merged_dimension_replaces_the_table(spark):
    store, settings = TableStore(spark, new_folder()), WarehouseSettings()
    rows = spark.createDataFrame([(1, "A")], "source_key long, source string")
    incremental.replace_table(store, rows, "dim_source", settings)
    wh = open_warehouse(spark, store.root)
    merged = wh.dim_source.union(spark.createDataFrame([(2, "B")], rows.schema))
    incremental.replace_table(store, merged, "dim_source", settings)
    assert sorted(tuple(r) for r in wh.dim_source.collect()) == [(1, "A"), (2, "B")]


def test_places_are_found_without_sorting_the_stage(spark):
    stage = jobs.warehouse_for(spark, data_dir("sf0.001")).stage
    places = dimensions.first_seen_locations(stage)
    assert "SortAggregate" not in places._jdf.queryExecution().executedPlan().toString()
    whole = first_row_per_group(dimensions.parsed_locations(stage), dimensions.LOCATION_GROUP, "case_stg_id")
    assert sorted(places.select(*whole.columns).collect(), key=str) == sorted(whole.collect(), key=str)
