"""Yearly CSV exports: by-name binding, missing years, and a Parquet round trip."""

from __future__ import annotations

import os
import tempfile

import pytest

from civicmart.sources import csv_exports
from civicmart.sources.csv_exports import csv_yearly_scan
from civicmart.sources.store import TableStore


def test_yearly_csv_binds_by_name_and_skips_missing_years(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # made-up export lines for the test; the second file lists its columns in another order
    with open(os.path.join(folder, "export_2015.csv"), "w") as f:
        f.write("case_enquiry_id,reason,queue\n1,Trees,Q1\n2,Noise, Q2 \n")
    with open(os.path.join(folder, "export_2017.csv"), "w") as f:
        f.write("queue,case_enquiry_id,reason,extra\nQ3,3,Sanitation,x\n")
    lines, missing = csv_yearly_scan(
        spark, os.path.join(folder, "export_{year}.csv"), range(2015, 2018), ["case_enquiry_id", "reason", "queue"]
    )
    assert missing == [2016]
    got = sorted(tuple(r) for r in lines.collect())
    assert got == [("1", "Trees", "Q1", 2015), ("2", "Noise", " Q2 ", 2015), ("3", "Sanitation", "Q3", 2017)]


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_one_csv_file_is_read_in_shares_that_may_begin_inside_of_a_value(spark, monkeypatch, end):
    monkeypatch.setattr(csv_exports, "SHARE_BYTES", 40)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # made-up export lines for the test; one value is longer than a share
    values = ["plain", 'a ""quoted"", text', "two\nlines", '""\n', "\n".join(["long"] * 40), ",\n,", ""]
    with open(os.path.join(folder, "2015.csv"), "w", newline="") as f:
        f.write("id,reason,queue" + end + "".join(f'{i},"{v}",5" pipe{end}'.replace("\n", end).replace("\r\r", "\r") for i, v in enumerate(values)))
    lines, _ = csv_yearly_scan(spark, folder + "/{year}.csv", [2015], ["id", "reason", "queue"], multi_line=True)
    assert lines.rdd.getNumPartitions() > 5
    assert sorted(tuple(r) for r in lines.collect()) == [
        (str(i), v.replace('""', '"'), '5" pipe', 2015) for i, v in enumerate(values)
    ]


def test_parquet_store_round_trip_and_partition_replace(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    df = spark.createDataFrame([(1, 2020, None), (2, 2021, "b")], "id long, year int, v string")
    store.overwrite(df, "t", partition_by=("year",))
    assert sorted(tuple(r) for r in store.read("t").select("id", "year", "v").collect()) == [(1, 2020, None), (2, 2021, "b")]
    store.replace_partition(spark.createDataFrame([(3, 2021, "c")], "id long, year int, v string"), "t", "year", 2021)
    assert sorted(tuple(r) for r in store.read("t").select("id", "year", "v").collect()) == [(1, 2020, None), (3, 2021, "c")]
