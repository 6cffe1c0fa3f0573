"""Value-level cleaning, parsing, keys and rounding rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from civicmart.functions import parse

from civicmart.functions import (
    date_key,
    first_digit_run_int,
    parse_coordinate,
    parse_int_code,
    parse_timestamp,
    rounded_mean,
    rounded_pct,
    street_parts,
    time_key,
    trim_spaces,
    upper_trim,
    whole_hours_between,
    zero_pad_zip,
)


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_trim_only_spaces_and_upper(spark):
    assert one_col(spark, [" Q1 ", " ", "\tq\t"], trim_spaces) == ["Q1", "", "\tq\t"]
    assert one_col(spark, [" app ", "straße"], upper_trim) == ["APP", "STRASSE"]


def test_zip_padding(spark):
    got = one_col(spark, ["2118", "2118.0", "123456", None, "02408", "abc", "0", " 2408 "], zero_pad_zip)
    assert got == ["02118", "02118", "123456", None, "02408", None, "00000", "02408"]


def test_timestamp_and_coordinate_parsing(spark):
    got = one_col(spark, ["junk", "2024-02-30 00:00:00", "2024-03-10 02:30:00", "03/10/2024 02:30:00 AM",
                          "2024-01-01 24:00:00", " 2020-01-01 00:00:01 "], parse_timestamp)
    assert got == [None, None, dt.datetime(2024, 3, 10, 2, 30), None, None, dt.datetime(2020, 1, 1, 0, 0, 1)]
    got = one_col(spark, ["42.12345675", "1234.5", "-71.1", "x", None], parse_coordinate)
    assert got == [Decimal("42.1234568"), None, Decimal("-71.1000000"), None, None]


def test_integer_codes(spark):
    assert one_col(spark, ["0502", "7.0", "1A", "", None], parse_int_code) == [502, 7, None, None, None]
    assert one_col(spark, ["Ward 3", "03", "3", "none", None], first_digit_run_int) == [3, 3, 3, None, None]


def test_street_parts(spark):
    streets = ["INTERSECTION ELM ST & OAK ST", "INTERSECTION ELM ST", "INTERSECTION OF A & B & C", "A & B PLAZA", None,
               "INTERSECTION A&B"]
    df = spark.createDataFrame([(s,) for s in streets], "s string")
    flag, n1, n2 = street_parts(F.col("s"))
    got = [tuple(r) for r in df.select(flag, n1, n2).collect()]
    assert got == [
        ("Y", "ELM ST", "OAK ST"), ("Y", "ELM ST", None), ("Y", "OF A", "B"), ("N", "A & B PLAZA", None),
        ("N", "UNKNOWN", None), ("Y", "A", "B"),
    ]


def test_keys_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30),)], "t timestamp_ntz")
        row = df.select(date_key(F.col("t")), time_key(F.col("t"))).first()
        assert tuple(row) == (20240310, 23000)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_whole_hours_truncate_toward_zero(spark):
    base = dt.datetime(2020, 1, 1, 10, 0)
    rows = [(base, base + dt.timedelta(minutes=m)) for m in (2, 119, -90)]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    hours = [r[0] for r in df.select(whole_hours_between(F.col("a"), F.col("b"))).collect()]
    assert hours == [0, 1, -1]
    mean = df.agg(F.sum(whole_hours_between(F.col("a"), F.col("b"))).alias("s"), F.count(F.lit(1)).alias("n"))
    assert mean.select(rounded_mean("s", "n")).first()[0] == 0.0


def test_exact_rounding(spark):
    df = spark.createDataFrame([(23, 160), (1, 3), (2, 3), (0, 5), (-1, 8), (1, 0)], "a long, b long")
    got = [r[0] for r in df.select(rounded_pct("a", "b")).collect()]
    assert got == [14.38, 33.33, 66.67, 0.0, -12.5, None]
    means = [r[0] for r in df.select(rounded_mean("a", "b")).collect()]
    assert means == [0.14, 0.33, 0.67, 0.0, -0.13, None]


def test_a_final_line_break_is_not_accepted(spark):
    row = spark.createDataFrame([("12\n", "2020-01-01 00:00:00\n")], "n string, t string").select(
        parse.parse_case_id(F.col("n")).alias("a"), parse.parse_int_code(F.col("n")).alias("b"),
        parse.zero_pad_zip(F.col("n")).alias("c"), parse.parse_timestamp(F.col("t")).alias("d"),
    ).first()
    assert tuple(row) == (None, None, None, None)
