"""Text cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(c: Column) -> Column:
    """Strip leading and trailing U+0020 only; tabs stay, a blank becomes ''."""
    return F.trim(c)


def upper_trim(c: Column) -> Column:
    """Unicode upper case of the space-trimmed text."""
    return F.upper(F.trim(c))


def clip(c: Column, length: int) -> Column:
    """The first ``length`` characters."""
    return F.substring(c, 1, length)
