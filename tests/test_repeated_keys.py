"""Whole lines are only moved for the keys that repeat."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from civicmart.plans.case_history import export_case_revisions
from civicmart.plans.quality import export_repeat_report
from civicmart.plans.stage import STAGE_COLUMNS

LINES = [  # stage id, case, export year, status
    (1, 7, 2019, "OPEN"), (2, 7, 2020, "CLOSED"), (3, 7, 2019, "CLOSED"), (4, 8, 2020, "OPEN"), (5, None, 2020, "OPEN"),
    (6, 9, 2021, "OPEN"), (7, 9, 2021, "CLOSED"), (8, 6, 2019, "OPEN"), (9, 6, 2021, "CLOSED"),
]


def _stage(spark):
    rows = spark.createDataFrame(LINES, "case_stg_id long, case_enquiry_id long, export_year int, case_status string")
    others = [c for c in STAGE_COLUMNS if c not in rows.columns]
    return rows.select("*", *[F.lit("0").cast("decimal(10,7)" if "itude" in c else "string").alias(c) for c in others])


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_only_cases_of_several_exports_are_compared(spark):
    revisions = export_case_revisions(_stage(spark))
    assert "LeftSemi" in _plan(revisions)
    assert [tuple(r) for r in revisions.collect()] == [(6, 2021, "case_status", 2019, "OPEN", "CLOSED")]


def test_only_lines_that_occur_again_are_counted_whole(spark):
    lines = [("1", "a", 2019)] * 3 + [("1", "a", 2020), ("2", None, 2020), ("2", None, 2020), ("3", "b", 2021)]
    report = export_repeat_report(spark.createDataFrame(lines, "case_enquiry_id string, text string, export_year int"))
    assert "LeftSemi" in _plan(report)
    assert [tuple(r) for r in report.collect()] == [(2019, 3, 1, 2, 1), (2020, 3, 2, 1, 1), (2021, 1, 1, 0, 0)]
