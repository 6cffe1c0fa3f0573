"""Complaint bursts against a sequential scan, kept sketches, and exact rule counts."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import combinations, groupby

from civicmart.config import shared_location
from civicmart.plans import approx, bursts, quality
from civicmart.sources.store import TableStore

NEW_YEAR = dt.datetime(2020, 1, 1)


def scanned_bursts(cases, gap, least):
    """The bursts found by walking through the cases of each place in order of time."""
    found = []
    for place, rows in groupby(sorted(cases), key=lambda c: c[:2]):
        times = [c[2] for c in rows]
        run = times[:1]
        for time in [*times[1:], dt.datetime.max]:
            if time - run[-1] > gap:
                if len(run) >= least:
                    found.append((*place, run[0], run[-1], len(run)))
                run = []
            run.append(time)
    return sorted(found)


def test_bursts_equal_a_sequential_scan(spark):
    rng = random.Random(3)
    # one address has most of the cases
    cases = [
        (rng.choice(["NOISE", "LITTER"]), "1 MAIN ST" if i % 4 else f"{i} ELM ST", NEW_YEAR + dt.timedelta(seconds=rng.randrange(200_000)))
        for i in range(3000)
    ]
    # a silence of exactly the gap, then one of a second more; equal times count each
    cases += [("GRAFFITI", "2 MAIN ST", NEW_YEAR + dt.timedelta(seconds=s)) for s in (0, 0, 120, 241, 300)]
    odd = [(None, "1 MAIN ST", NEW_YEAR), ("NOISE", None, NEW_YEAR), ("NOISE", "", NEW_YEAR), ("NOISE", "1 MAIN ST", None)]
    rows = spark.createDataFrame(cases + odd, "type string, location_street_name string, open_dt timestamp_ntz")
    got = sorted(map(tuple, bursts.complaint_bursts(rows, gap_seconds=120).collect()))
    assert got == scanned_bursts(cases, dt.timedelta(seconds=120), 3)
    assert ("GRAFFITI", "2 MAIN ST", NEW_YEAR, NEW_YEAR + dt.timedelta(seconds=120), 3) in got
    assert bursts.complaint_bursts(rows.limit(0)).count() == 0


def test_sketches_are_kept_and_combined(spark):
    exports = {2015: range(60_000), 2016: range(40_000, 90_000), 2017: range(100_000, 100_500), 2018: range(100_400, 100_600)}
    feed = None
    for year, cases in exports.items():
        part = spark.range(cases.start, cases.stop).selectExpr("cast(id as string) case_enquiry_id", f"{year} export_year")
        feed = part if feed is None else feed.union(part)
    store = TableStore(spark, shared_location(spark, "sketch-test"))
    approx.keep_case_sketches(store, feed.where("export_year < 2018"), [2015, 2016, 2017])
    # earlier years come from the table, whatever the feed holds of them now
    sketches = approx.keep_case_sketches(store, feed.where("export_year = 2018"), exports)
    assert sketches.count() == 4
    got = {(r.export_year, r.later_year): r for r in approx.export_overlap_estimates(sketches, exports).collect()}
    assert set(got) == set(combinations(exports, 2))
    for (a, b), row in got.items():
        both, either = len(set(exports[a]) & set(exports[b])), len(set(exports[a]) | set(exports[b]))
        allowed = 4 * either / math.sqrt(2**approx.SKETCH_LG_ENTRIES) if either > 16_384 else 0
        assert abs(row.cases_in_both - both) <= allowed and abs(row.cases_in_either - either) <= allowed


def test_stage_rule_counts(spark):
    rows = [(1, "abc", None), (1, "abcd", "xy"), (2, "abcde", "xyz"), (None, None, "x"), (None, "", ""), (3, "äöü", "x")]
    stage = spark.createDataFrame(rows, "case_stg_id long, type string, ward string")
    got = {(r.rule, r.column_name): r.violations for r in quality.stage_constraint_violations(stage, {"type": 3, "ward": 2}).collect()}
    assert got == {("length", "type"): 2, ("length", "ward"): 1, ("not_null", "case_stg_id"): 2, ("duplicate_key", "case_stg_id"): 2}
