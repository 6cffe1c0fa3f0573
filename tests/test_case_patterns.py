"""Incidents, closing shifts, status history and declared tables, against plain versions."""

from __future__ import annotations

import datetime as dt
import random
import time
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicmart import jobs
from civicmart.config import WarehouseSettings, shared_location
from civicmart.plans import case_history, declarations, type_sequences
from civicmart.plans.closing_shifts import best_segments
from civicmart.plans.rules import warehouse_rule_violations
from civicmart.plans.type_sequences import request_type_sequences
from civicmart.plans.warehouse import TABLE_NAMES, open_warehouse
from civicmart.sources.store import TableStore
from tests.conftest import data_dir

NEW_YEAR = dt.datetime(2020, 1, 1)


def brute_incidents(cases) -> dict[int, tuple[int, int]]:
    """Incident and size of each case in one, by comparing all pairs."""
    group = {c[0]: {c[0]} for c in cases}
    for a, b in combinations(cases, 2):
        near = a[1] == b[1] and all(abs(round((a[i] - b[i]) * 10**7)) <= 10_000 for i in (2, 3))
        if near and abs((a[4] - b[4]).total_seconds()) <= 7200 and group[a[0]] is not group[b[0]]:
            group[a[0]] |= group[b[0]]
            for member in group[a[0]]:
                group[member] = group[a[0]]
    return {case: (min(g), len(g)) for case, g in group.items() if len(g) > 1}


def test_incidents_of_the_sample(spark):
    folder = data_dir("sf0.01")
    latest = jobs.stage_latest_case(spark, folder).select("case_enquiry_id", "type", "latitude", "longitude", "open_dt").dropna()
    by_type: dict[str, list] = {}
    for row in latest.collect():
        by_type.setdefault(row.type, []).append(tuple(row))
    want = {}
    for cases in by_type.values():
        # only cases opened within two hours of another can be linked
        cases.sort(key=lambda c: c[4])
        close = [i for i in range(1, len(cases)) if (cases[i][4] - cases[i - 1][4]).total_seconds() <= 7200]
        want |= brute_incidents([cases[i] for i in sorted({i for j in close for i in (j - 1, j)})])
    assert {r.case_enquiry_id: (r.incident_id, r.reports) for r in jobs.incident_groups(spark, folder).collect()} == want


def slow_segments(x: np.ndarray, least: int, penalty: float) -> list[int]:
    """The same rule by trying every set of cuts."""
    n = len(x)
    v = np.mean(np.diff(x) ** 2.0) / 2
    best = None
    for k in range(n // least):
        for cuts in combinations(range(least, n - least + 1), k):
            edges = [0, *cuts, n]
            if min(np.diff(edges)) < least:
                continue
            cost = sum(((x[a:b] - x[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:])) + k * penalty * v * np.log(n)
            key = (round(cost, 7), k, cuts)
            best = min(best, key) if best else key
    return [0, *best[2]]


@pytest.mark.parametrize("seed", range(12))
def test_segments_against_every_division(seed):
    rng = np.random.default_rng(seed)
    x = np.concatenate([rng.poisson(level, 7) for level in rng.choice([0, 1, 6], 3)])
    assert best_segments(x, least=4, penalty=0.5) == slow_segments(x, 4, 0.5)


def test_segments_of_quiet_and_shifted_series():
    rng = np.random.default_rng(1)
    assert best_segments(np.zeros(3653, np.int64)) == [0]
    assert best_segments(rng.poisson(5, 3653)) == [0]
    shifted = np.concatenate([rng.poisson(5, 1500), rng.poisson(9, 2153)])
    starts = best_segments(shifted)
    assert len(starts) == 2 and abs(starts[1] - 1500) < 15


def test_closing_shift_periods_cover_the_years(spark):
    folder = data_dir("sf0.01")
    rows = jobs.department_closing_shifts(spark, folder).toPandas().sort_values(["department", "start_date"])
    facts = jobs.fact_request_load(spark, folder).where("closed_date >= '2015-01-01' and closed_date < '2025-01-01'").count()
    lengths = [(e - s).days + 1 for s, e in zip(rows.start_date, rows.end_date)]
    assert round((rows.mean_closings * lengths).sum()) == facts
    for _, periods in rows.groupby("department"):
        assert periods.start_date.iloc[0] == dt.date(2015, 1, 1) and periods.end_date.iloc[-1] == dt.date(2024, 12, 31)
        assert all(s == e + dt.timedelta(1) for s, e in zip(periods.start_date[1:], periods.end_date))


def test_status_at_any_moment_replays_the_events(spark):
    day = lambda n: NEW_YEAR + dt.timedelta(days=n)
    # made-up cases: reopened, closed before it opened, without any time, and unknown
    stage = spark.createDataFrame([(1, day(3)), (2, day(-5)), (3, None), (4, day(1))], "case_enquiry_id long, closed_dt timestamp_ntz")
    latest = spark.createDataFrame([(1, day(0), "A"), (2, day(0), "A"), (3, None, "B"), (4, None, None)],
                                   "case_enquiry_id long, open_dt timestamp_ntz, department string")
    updates = spark.createDataFrame([("1", day(5), "Open"), ("1", day(5), "open"), (" 1", day(9), "CLOSED "), ("1", day(10), "closed"), ("9", day(1), "Open")],
                                    "case_enquiry_id string, extracted_at timestamp_ntz, case_status string")
    history = case_history.case_status_history(stage, latest, updates)
    assert sorted(tuple(r) for r in history.where("case_enquiry_id = 1").collect()) == [
        (1, "CLOSED", day(3), day(5)), (1, "CLOSED", day(9), None), (1, "OPEN", day(0), day(3)), (1, "OPEN", day(5), day(9))]
    moments = [(1, day(-1)), (1, day(0)), (1, day(3)), (1, day(8)), (1, day(30)), (2, day(0)), (3, day(0)), (4, day(2)), (9, day(2))]
    got = case_history.status_at(history, spark.createDataFrame(moments, "case_enquiry_id long, at timestamp_ntz"))
    assert {(r.case_enquiry_id, r.at): r.status for r in got.collect()} == dict(zip(
        moments, [None, "OPEN", "CLOSED", "OPEN", "CLOSED", "CLOSED", None, "CLOSED", None]))


def test_open_cases_by_month_equal_a_count_of_each_month_end(spark):
    folder = data_dir("sf0.01")
    history = jobs.case_status_history(spark, folder)
    got = jobs.open_cases_by_month(spark, folder)
    departments = jobs.stage_latest_case(spark, folder).select("case_enquiry_id", F.upper("department").alias("department"))
    ends = got.select("month_end").distinct()
    after = F.date_add("month_end", 1).cast("timestamp_ntz")
    open_then = history.where("status = 'OPEN'").join(
        ends, (F.col("valid_from") < after) & (F.col("valid_to").isNull() | (F.col("valid_to") >= after))
    ).join(departments, "case_enquiry_id").groupBy("department", "month_end").count()
    want = {(r[0], r[1]): r[2] for r in open_then.collect()}
    assert {(r[0], r[1]): r[2] for r in got.where("open_cases > 0").collect()} == {
        k: v for k, v in want.items() if k in {(r[0], r[1]) for r in got.collect()}}


def test_sequences_cross_the_spans_of_a_place(spark):
    day = lambda n: dt.datetime(1970, 1, 1) + dt.timedelta(days=n)
    details = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C"), (-1, "UNKNOWN")], "request_dtl_key long, type string")
    facts = spark.createDataFrame(
        [(7, 1, day(58)), (7, 2, day(61)), (7, 3, day(91)), (7, 3, day(91)), (7, -1, day(92)), (-1, 1, day(58)), (8, 1, day(5)), (8, 2, day(5))],
        "location_key long, request_dtl_key long, open_date timestamp_ntz",
    )
    got = {tuple(r) for r in request_type_sequences(facts, details).collect()}
    assert got == {("A", "B", None, 1), ("B", "C", None, 1), ("A", "B", "C", 1)}


@pytest.mark.parametrize("busy", [10, 1000])
def test_sequences_of_dense_places_equal_a_plain_search(spark, monkeypatch, busy):
    monkeypatch.setattr(type_sequences, "BUSY", busy)
    rng = random.Random(21)
    day = lambda n: dt.datetime(2020, 1, 1) + dt.timedelta(days=n)
    requests = [(place, rng.randrange(1, 6), rng.randrange(300)) for place in (1, 2) for _ in range(40)]
    facts = spark.createDataFrame(
        [(p, k, day(n)) for p, k, n in requests], "location_key long, request_dtl_key long, open_date timestamp_ntz"
    )
    details = spark.createDataFrame([(k, f"T{k}") for k in range(1, 6)], "request_dtl_key long, type string")
    follows = lambda a, b: a[0] == b[0] and 0 < b[2] - a[2] <= 30
    pairs = [(a, b) for a in requests for b in requests if follows(a, b)]
    found = {(a[0], f"T{a[1]}", f"T{b[1]}", None) for a, b in pairs}
    found |= {(a[0], f"T{a[1]}", f"T{b[1]}", f"T{c[1]}") for a, b in pairs for c in requests if follows(b, c)}
    expected = Counter(x[1:] for x in found)
    rows = request_type_sequences(facts, details).collect()
    assert {tuple(r)[:3]: r.places for r in rows} == expected and len(rows) == len(expected)


def test_many_requests_at_one_place_are_searched_in_little_time():
    rng = np.random.default_rng(22)
    at, kind = np.sort(rng.integers(0, 60 * 86400, 100_000)), rng.integers(0, 30, 100_000)
    began = time.process_time()
    assert len(type_sequences._place_sequences(at, kind, np.ones(len(at), bool))) == 30**2 + 30**3
    assert time.process_time() - began < 10


def test_declared_tables_can_be_read_loaded_and_take_defaults(spark):
    folder, root = data_dir("sf0.001"), shared_location(spark, "declared")
    store, settings = TableStore(spark, root), WarehouseSettings()
    declarations.create_tables(store, settings)
    empty = open_warehouse(spark, root)
    built = jobs.warehouse_for(spark, folder)
    for name in TABLE_NAMES:
        assert sorted(empty.stored(name).dtypes) == sorted(built.stored(name).dtypes), name
        assert empty.stored(name).count() == (1 if name.startswith("dim_") else 0), name
    store.insert(spark.createDataFrame([(5, "N", "ELM ST")], "location_key long, is_intersection string, street_name1 string"), "dim_location")
    row = store.read("dim_location").where("location_key = 5").first()
    assert (row.city, row.state, row.created_by, row.process_id, row.zipcode) == ("Harborview", "ZZ", "system", 1, None)
    with pytest.raises(ValueError):
        declarations.create_tables(store, settings)


def test_installed_warehouse_equals_a_built_one(spark):
    folder = data_dir("sf0.001")
    rows = jobs.warehouse_install(spark, folder).collect()
    counts = {r.table_name: r.rows_loaded for r in rows}
    assert counts == jobs.warehouse_for(spark, folder).row_counts()
    assert {r.table_name for r in rows if r.rows_created} == {"dim_date", "dim_time", "dim_location", "dim_request_detail", "dim_source"}
    required = {(r.table_name, r.column_name) for r in rows if r.required}
    assert ("fire_districts", "division") not in required and ("stage", "case_stg_id") in required
    assert {(r.column_name, r.default_value) for r in rows if r.default_value} == {
        ("city", "Harborview"), ("state", "ZZ"), ("created_by", "system"), ("process_id", "1")}


class _OneTable:
    """Stands in for a warehouse whose tables all have a few rows that break rules."""

    def __init__(self, tables):
        self.table = tables.__getitem__


def test_rule_violations_are_counted_exactly(spark):
    from civicmart.plans.rules import WAREHOUSE_RULES

    # made-up rows: a repeated key, a missing name, a name that is too long and a wrong flag
    police = spark.createDataFrame([("N4", "North"), ("N4", None), (None, "A name far beyond its limit")], "police_district string, name string")
    place = spark.createDataFrame([(1, "Y", "ELM ST", "Z"), (2, "X", None, "ZZZ")], "location_key long, is_intersection string, street_name1 string, state string")
    full = {n: spark.createDataFrame([], declarations.declared_table(n, WarehouseSettings())) for n in ("police_districts", "dim_location")}
    tables = {"police_districts": full["police_districts"].unionByName(police, allowMissingColumns=True),
              "dim_location": full["dim_location"].unionByName(place, allowMissingColumns=True)}
    counted = warehouse_rule_violations(_OneTable(tables), {n: WAREHOUSE_RULES[n] for n in tables})
    found = {(r.table_name, r.rule, r.column_name): r.violations for r in counted.where("violations > 0").collect()}
    assert found == {
        ("police_districts", "duplicate_key", "police_district"): 2, ("police_districts", "not_null", "police_district"): 1,
        ("police_districts", "not_null", "name"): 1, ("police_districts", "length", "name"): 1,
        ("dim_location", "allowed_value", "is_intersection"): 1, ("dim_location", "not_null", "street_name1"): 1,
        ("dim_location", "length", "state"): 1,
    }
