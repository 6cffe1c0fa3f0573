"""Overdue alerts are raised when the clock passes, withdrawn on proof, and survive a repeat."""

from __future__ import annotations

import datetime as dt

from civicmart.config import shared_location
from civicmart.streaming.overdue_alerts import alert_writer, cases_to_watch, current_alerts

START = dt.datetime(2020, 1, 1)


def day(n: int) -> dt.datetime:
    return START + dt.timedelta(days=n)


def test_alerts_batch_by_batch(spark):
    latest = spark.createDataFrame(
        [(1, "pwks", day(2), None), (2, "PWKS", day(2), day(1)), (3, None, day(5), day(6)), (4, "PRKS", None, None), (5, "PRKS", day(9), None)],
        "case_enquiry_id long, department string, sla_target_dt timestamp_ntz, closed_dt timestamp_ntz",
    )
    root = shared_location(spark, "alerts-test")
    handle = alert_writer(cases_to_watch(latest), root)
    # made-up updates: (case, extracted_at, closed_dt)
    batches = [
        [("99", day(3), None)],
        [("3", day(6), None), ("3", day(6), None), (" 1", day(4), "2020-01-02 00:00:00")],
        [("1", day(7), "2020-01-02 00:00:00"), ("5", day(20), "2020-01-09 00:00:00")],
        [],
    ]
    seen = []
    for number, rows in enumerate(batches):
        batch = spark.createDataFrame(rows, "case_enquiry_id string, extracted_at timestamp_ntz, closed_dt string")
        handle(batch, number)
        handle(batch, number)  # as after a stop
        seen.append(sorted(tuple(r) for r in current_alerts(spark, root).collect()))
    assert seen == [[(1, "PWKS", day(2))], [(3, None, day(5))], [(3, None, day(5))], [(3, None, day(5))]]
    changes = spark.read.parquet(f"{root}/changes").select("case_enquiry_id", "raised", "batch_id")
    assert sorted(tuple(r) for r in changes.collect()) == [(1, False, 1), (1, True, 0), (3, True, 1)]
