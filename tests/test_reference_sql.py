"""Every job that has reference SQL returns the same rows as DuckDB running that
SQL over the same raw tables; ordered reports also match in order."""

from __future__ import annotations

import datetime as dt
import decimal
from functools import partial

import duckdb
import pytest

from civicmart import jobs
from civicmart.plans.reference_sql import reference_queries
from tests.conftest import data_dir

RAW_TABLES = ("request_feed", "request_updates", "police_district_list", "fire_district_list",
              "works_district_list", "council_district_list")
ORDERED = {"top_reasons", "resolution_time_by_reason", "sla_compliance_by_department", "top_reasons_by_neighborhood",
           "request_trends_monthly", "sla_compliance_by_neighborhood", "top_locations", "fact_rows_per_year",
           "export_year_inventory"}
PARAMETERS = {
    "top_reasons": {"as_of": dt.date(2022, 1, 1)},
    "open_backlog_by_department": {"as_of": dt.datetime(2022, 1, 1)},
    "expected_time_to_close": {"as_of": dt.datetime(2022, 1, 1)},
    "sla_due_soon": {"as_of": dt.datetime(2022, 6, 15, 12)},
}
SQL = reference_queries()


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sample(request):
    folder = data_dir(request.param)
    return folder, _duck(folder)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, sample, name):
    folder, con = sample
    job = partial(getattr(jobs, name), **PARAMETERS.get(name, {}))
    got = [tuple(_norm(x) for x in r) for r in job(spark, folder).collect()]
    want = [tuple(_norm(x) for x in r) for r in con.execute(SQL[name]).fetchall()]
    if name in ORDERED:
        assert got == want
    else:
        assert sorted(got, key=_key) == sorted(want, key=_key)
