"""Estimates checked against exact brute-force answers on the same data."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from civicmart import jobs
from civicmart.plans import approx
from tests.conftest import data_dir


def test_distinct_streets_within_bounds(spark):
    folder = data_dir("sf0.01")
    est = {r.neighborhood: r.approx_streets for r in jobs.approx_distinct_streets_by_neighborhood(spark, folder).collect()}
    exact = {
        r.neighborhood: r.n
        for r in jobs.stage_load(spark, folder).groupBy("neighborhood")
        .agg(F.count_distinct("location_street_name").alias("n")).collect()
    }
    assert set(est) == set(exact)
    for k, n in exact.items():
        if n < 100:
            assert est[k] == n
        else:
            assert abs(est[k] - n) <= 0.05 * n


def test_distinct_cases_within_two_percent(spark):
    folder = data_dir("sf0.01")
    feed = jobs.raw_tables(spark, folder).feed
    exact = {r.export_year: (r.lines, r.n) for r in feed.groupBy("export_year").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("case_enquiry_id").alias("n")).collect()}
    for r in jobs.approx_distinct_cases_by_export_year(spark, folder).collect():
        lines, n = exact[r.export_year]
        assert r.lines == lines
        assert abs(r.approx_cases - n) <= 0.02 * n


def test_heavy_streets_cover_every_street_over_one_percent(spark):
    folder = data_dir("sf0.01")
    stage = jobs.stage_load(spark, folder)
    n = stage.count()
    exact = {r.location_street_name: r.c for r in stage.where(F.col("location_street_name").isNotNull())
             .groupBy("location_street_name").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.location_street_name: r.approx_requests for r in jobs.approx_heavy_streets(spark, folder).collect()}
    for street, c in exact.items():
        if c >= 0.01 * n:
            assert street in got
        if c < 0.009 * n:
            assert street not in got
    for street, est in got.items():
        assert abs(est - exact[street]) <= 0.001 * n


def test_percentiles_within_rank_tolerance(spark):
    folder = data_dir("sf0.01")
    wh = jobs.warehouse_for(spark, folder)
    hours = (
        wh.fact.where(F.col("closed_date").isNotNull())
        .join(wh.dim_request_detail.select("request_dtl_key", "type"), "request_dtl_key")
        .select("type", ((F.unix_seconds(F.col("closed_date").cast("timestamp"))
                          - F.unix_seconds(F.col("open_date").cast("timestamp"))) / 3600.0).alias("h"))
    )
    by_type: dict[str, list[float]] = {}
    for r in hours.collect():
        by_type.setdefault(r.type, []).append(r.h)
    for r in jobs.approx_resolution_percentiles_by_type(spark, folder).collect():
        values = sorted(by_type[r.type])
        n = len(values)
        assert r.closed_requests == n
        slack = max(1, math.floor(0.01 * n))
        for q, got in ((0.5, r.p50_hours), (0.9, r.p90_hours)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - got) < 1e-9]
            assert any(abs(rank - target) <= slack for rank in ranks)


def test_sample_is_repeatable_and_near_one_percent(spark):
    folder = data_dir("sf0.1")
    a = {r.department: (r.sampled, r.est_rate) for r in jobs.sampled_sla_compliance(spark, folder, seed=3).collect()}
    b = {r.department: (r.sampled, r.est_rate) for r in jobs.sampled_sla_compliance(spark, folder, seed=3).collect()}
    assert a == b
    facts = jobs.fact_request_load(spark, folder).count()
    sampled = sum(v[0] for v in a.values())
    assert abs(sampled - 0.01 * facts) <= 5 * math.sqrt(0.01 * facts)


def test_blank_street_counts_as_a_street(spark):
    rows = spark.createDataFrame([("A", ""), ("A", "1 Oak St"), ("A", "2 Elm St"), ("A", None)], "neighborhood string, location_street_name string")
    assert approx.approx_distinct_streets_by_neighborhood(rows).first()["approx_streets"] == 3.0
