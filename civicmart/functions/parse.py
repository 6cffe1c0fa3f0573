"""Typed parsing of export text.  Every parser returns NULL for text it does not
accept instead of failing, so one bad line never stops a load."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
DIGITS = r"^[0-9]+\z"
DIGITS_WITH_FRACTION = r"^([0-9]+)(\.[0-9]*)?\z"


def parse_timestamp(c: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` (after trimming) as a wall-clock time; else NULL.

    The shape is checked first, so other layouts (``MM/dd/yyyy``, ``n/a``) are
    NULL; the cast then rejects impossible dates such as 30 February.  Parsing
    into ``timestamp_ntz`` keeps the value independent of the session zone.
    """
    t = F.trim(c)
    return F.when(t.rlike(TIMESTAMP_SHAPE), t.try_cast("timestamp_ntz"))


def parse_case_id(c: Column) -> Column:
    """A case number: all ASCII digits (after trimming) as bigint, else NULL."""
    t = F.trim(c)
    return F.when(t.rlike(DIGITS), t.try_cast("bigint"))


def parse_coordinate(c: Column) -> Column:
    """Decimal degrees rounded half up to 7 places; NULL when unparseable or when
    the integer part has more than 3 digits."""
    return F.trim(c).try_cast("decimal(10,7)")


def _integer_part(c: Column) -> Column:
    t = F.trim(c)
    return F.when(t.rlike(DIGITS_WITH_FRACTION), F.regexp_extract(t, DIGITS_WITH_FRACTION, 1))


def parse_int_code(c: Column) -> Column:
    """Digits with an optional decimal fraction, the fraction dropped, as int
    (``'0301'`` is 301, ``'7.0'`` is 7); anything else NULL."""
    return _integer_part(c).try_cast("int")


def first_digit_run_int(c: Column) -> Column:
    """The first run of ASCII digits as int (``'Ward 3'`` is 3); NULL without one."""
    digits = F.regexp_extract(c, r"([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("int"))


def zero_pad_zip(c: Column) -> Column:
    """A zip code written with at least five digits.

    Digits with an optional fraction are read as an integer (leading zeros and
    the fraction dropped) and left-padded with zeros to five digits; longer
    numbers keep all their digits.  Anything else is NULL.  Done on text, so no
    length overflows.
    """
    digits = _integer_part(c)
    stripped = F.regexp_replace(digits, r"^0+(?=[0-9])", "")
    return F.when(F.length(stripped) < 5, F.lpad(stripped, 5, "0")).otherwise(stripped)
