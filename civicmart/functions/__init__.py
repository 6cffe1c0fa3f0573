"""Column expressions used across the warehouse.  All are built-in Spark
functions, so they stay inside whole-stage code generation."""

from civicmart.functions.keys import date_key, date_key_str, time_key, time_key_str
from civicmart.functions.measures import (
    elapsed_seconds,
    is_on_time,
    rounded_mean,
    rounded_pct,
    whole_hours_between,
)
from civicmart.functions.parse import (
    first_digit_run_int,
    parse_case_id,
    parse_coordinate,
    parse_int_code,
    parse_timestamp,
    zero_pad_zip,
)
from civicmart.functions.streets import street_parts
from civicmart.functions.text import clip, trim_spaces, upper_trim

__all__ = [
    "clip",
    "date_key",
    "date_key_str",
    "elapsed_seconds",
    "first_digit_run_int",
    "is_on_time",
    "parse_case_id",
    "parse_coordinate",
    "parse_int_code",
    "parse_timestamp",
    "rounded_mean",
    "rounded_pct",
    "street_parts",
    "time_key",
    "time_key_str",
    "trim_spaces",
    "upper_trim",
    "whole_hours_between",
    "zero_pad_zip",
]
