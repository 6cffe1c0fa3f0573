"""Current-case state: latest line per case, update merges and duplicate chains,
checked against plain-Python versions over small rows built here."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from civicmart import jobs
from civicmart.operators.chains import resolve_chains
from tests.conftest import data_dir


def brute_chains(refs: dict[int, int]) -> dict[int, tuple[int, int]]:
    out = {}
    for start in refs:
        path = [start]
        node = refs[start]
        hops = 1
        seen = {start: 0}
        while node in refs and node not in seen:
            seen[node] = hops
            path.append(node)
            node = refs[node]
            hops += 1
        if node not in refs:
            out[start] = (node, hops)
            continue
        loop = path[seen[node]:]
        root = min(loop)
        # walk again until the root is first reached
        cur, steps = refs[start], 1
        while cur != root:
            cur, steps = refs[cur], steps + 1
        out[start] = (root, steps)
    return out


def test_chains_with_tails_loops_and_unknown_targets(spark):
    refs = {1: 2, 2: 3, 3: 99, 4: 3, 10: 11, 11: 12, 12: 10, 13: 10, 14: 13, 20: 20, 21: 20, 30: 31}
    got = resolve_chains(spark.createDataFrame(list(refs.items()), "node long, ref long"))
    result = {r.node: (r.root, r.hops) for r in got.collect()}
    assert result == brute_chains(refs)


def test_duplicate_roots_against_brute_force(spark):
    folder = data_dir("sf0.01")
    latest = jobs.stage_latest_case(spark, folder)
    pdf = latest.select("case_enquiry_id", "closure_reason").toPandas()
    ref = pdf.closure_reason.str.extract(r"(?i)DUPLICATE OF CASE #([0-9]+)")[0]
    refs = {int(c): int(r) for c, r in zip(pdf.case_enquiry_id, ref) if isinstance(r, str)}
    got = {r.case_enquiry_id: (r.root_case_id, r.hops) for r in jobs.duplicate_case_roots(spark, folder).collect()}
    assert got == brute_chains(refs)


def test_latest_case_counts_every_line(spark):
    folder = data_dir("odd")
    latest = jobs.stage_latest_case(spark, folder)
    stage = jobs.stage_load(spark, folder).where(F.col("case_enquiry_id").isNotNull())
    assert latest.agg(F.sum("lines")).first()[0] == stage.count()
    assert latest.select("case_enquiry_id").distinct().count() == latest.count()


def test_upsert_job_against_pandas(spark):
    folder = data_dir("sf0.01")
    latest = jobs.stage_latest_case(spark, folder).toPandas().set_index("case_enquiry_id")
    ups = jobs.raw_tables(spark, folder).updates.toPandas()
    ups["case"] = pd.to_numeric(ups.case_enquiry_id.str.strip().where(ups.case_enquiry_id.str.strip().str.fullmatch(r"[0-9]+")),
                                errors="coerce")
    ups = ups.dropna(subset=["case"])
    ups["closing"] = ups.case_status.str.strip().str.upper() == "CLOSED"
    ups["close_key"] = ups.closed_dt.fillna("")
    ups = ups.sort_values(["case", "extracted_at", "closing", "close_key"])
    winners = ups.groupby("case").tail(1).set_index("case")
    got = {r.case_enquiry_id: r for r in jobs.case_updates_upsert(spark, folder).collect()}
    assert len(got) == len(latest)
    for case, w in winners.iterrows():
        if case not in latest.index:
            continue
        r = got[int(case)]
        assert r.case_status == w.case_status.strip().upper()
        assert r.last_extracted_at == w.extracted_at.to_pydatetime()


def test_rows_left_out_of_the_fact_are_reported(spark):
    folder = data_dir("sf0.001")
    wh = jobs.warehouse_for(spark, folder)
    left_out = wh.stage.count() - wh.fact.count()
    assert wh.store.read("load_report").agg(F.sum("rows")).first()[0] == left_out > 0
