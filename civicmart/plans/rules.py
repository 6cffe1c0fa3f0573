"""Declared rules of the twelve warehouse tables and their violation counts.

The rules are the table definitions a relational store would enforce on insert:
primary keys, NOT NULL columns, text lengths and allowed values.  Parquet keeps
none of them, so the load checks them after writing.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame

from civicmart.plans.quality import table_rule_violations
from civicmart.plans.stage import STAGE_LENGTH_LIMITS


@dataclass(frozen=True)
class TableRules:
    key: tuple[str, ...]
    not_null: tuple[str, ...] = ()
    lengths: dict[str, int] = field(default_factory=dict)
    allowed: dict[str, tuple[str, ...]] = field(default_factory=dict)


# Declared rules per table: primary key, NOT NULL columns, maximum text lengths
# and allowed values.  One council name is longer than 50 characters, so that
# limit is 100.
WAREHOUSE_RULES: dict[str, TableRules] = {
    "stage": TableRules(key=("case_stg_id",), lengths=dict(STAGE_LENGTH_LIMITS)),
    "dim_time": TableRules(
        key=("time_key",), not_null=("time_key_str", "time", "hour", "minute", "second"),
        lengths={"time_key_str": 6, "time": 8},
    ),
    "dim_date": TableRules(
        key=("date_key",), not_null=("date_key_str", "date", "year", "month", "day_of_month", "day_of_week"),
        lengths={"date_key_str": 8},
    ),
    "police_districts": TableRules(key=("police_district",), not_null=("name",),
                                   lengths={"police_district": 3, "name": 15}),
    "fire_districts": TableRules(key=("fire_district",), not_null=("name",), lengths={"division": 10, "name": 100}),
    "public_works_districts": TableRules(key=("pwd_district",), not_null=("name",),
                                         lengths={"pwd_district": 3, "name": 50}),
    "council_districts": TableRules(key=("city_council_district",), not_null=("name", "councilor"),
                                    lengths={"name": 100, "councilor": 20}),
    "electoral_divisions": TableRules(key=("ward", "precinct")),
    "dim_source": TableRules(key=("source_key",), not_null=("source",), lengths={"source": 20}),
    "dim_request_detail": TableRules(
        key=("request_dtl_key",),
        not_null=("case_title", "subject", "reason", "type", "department", "queue"),
        lengths={"case_title": 255, "subject": 100, "reason": 50, "type": 50, "department": 4, "queue": 60},
    ),
    "dim_location": TableRules(
        key=("location_key",), not_null=("is_intersection", "street_name1"),
        lengths={"location_street_name": 80, "street_name1": 100, "street_name2": 100, "neighborhood": 50,
                 "city": 10, "state": 2, "zipcode": 6, "police_district": 3, "pwd_district": 3},
        allowed={"is_intersection": ("Y", "N")},
    ),
    "fact_requests": TableRules(
        key=("request_id",), not_null=("case_stg_id", "case_enquiry_id"),
        lengths={"case_enquiry_id": 50, "closure_reason": 255, "case_status": 50, "on_time": 10},
    ),
}


def warehouse_rule_violations(warehouse, rules: dict[str, TableRules] = WAREHOUSE_RULES) -> DataFrame:
    """One row per (table, rule, column) with its violation count, zeros included."""
    frames = [
        table_rule_violations(name, warehouse.table(name), r.key, r.not_null, r.lengths, r.allowed)
        for name, r in rules.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), frames)
