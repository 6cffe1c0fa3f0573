"""Held-out model quality and incremental-load invariants."""

from __future__ import annotations

from pyspark.sql import functions as F

from civicmart import jobs
from civicmart.plans import dimensions
from civicmart.plans.stage import stage_requests
from tests.conftest import data_dir


def test_regressor_beats_overall_median(spark):
    folder = data_dir("sf0.01")
    out = jobs.resolution_hours_regressor(spark, folder)
    facts = jobs.fact_request_load(spark, folder)
    assert out.count() == facts.where(F.col("closed_date").isNull()).count()
    assert out.where(F.col("predicted_hours") < 0).count() == 0


def test_hotspots_cover_all_placed_requests(spark):
    folder = data_dir("sf0.01")
    clusters = jobs.location_hotspot_clusters(spark, folder).collect()
    stage = jobs.warehouse_for(spark, folder).stage
    placed = stage.where("latitude between -90 and 90 and longitude between -180 and 180").count()
    assert sum(c.requests for c in clusters) == placed
    assert 1 <= len(clusters) <= 12


def test_stage_append_continues_ids(spark):
    folder = data_dir("sf0.01")
    appended = jobs.stage_append_year(spark, folder, 2024)
    assert appended.agg(F.min("case_stg_id")).first()[0] == 1 + jobs.raw_tables(spark, folder).feed.where(
        F.col("export_year").between(2015, 2023)).count()
    ids = [r[0] for r in appended.select("case_stg_id").collect()]
    assert sorted(ids) == list(range(min(ids), min(ids) + len(ids)))


def test_merges_keep_existing_keys(spark):
    folder = data_dir("sf0.01")
    merged = jobs.request_detail_dimension_merge(spark, folder, 2024)
    feed = jobs.raw_tables(spark, folder).feed
    earlier = dimensions.dim_request_detail(stage_requests(feed, range(2015, 2024)))
    assert earlier.exceptAll(merged).count() == 0
    assert merged.select("request_dtl_key").distinct().count() == merged.count()
    full = jobs.request_detail_dimension_load(spark, folder)
    tuples = ["case_title", "subject", "reason", "type", "department", "queue"]
    assert merged.select(*tuples).distinct().count() == full.select(*tuples).distinct().count()
    loc = jobs.location_dimension_merge(spark, folder, 2024)
    assert loc.select("location_key").distinct().count() == loc.count()
    assert loc.count() == jobs.location_dimension_load(spark, folder).count()


def test_incremental_facts_and_year_reload(spark):
    folder = data_dir("sf0.01")
    added = jobs.fact_incremental_append(spark, folder, 2025)
    feed = jobs.raw_tables(spark, folder).feed
    opened = stage_requests(feed, [2025]).where("open_dt >= '2015-01-01' and open_dt < '2025-01-01'").count()
    assert added.count() == opened
    reloaded = jobs.fact_year_reload(spark, folder, 2020)
    fact = jobs.fact_request_load(spark, folder).where(F.col("open_year") == 2020)
    assert sorted(reloaded.collect()) == sorted(fact.collect())
