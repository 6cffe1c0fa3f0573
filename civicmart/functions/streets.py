"""Street text to intersection flag and first and second street."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def street_parts(street: Column) -> tuple[Column, Column, Column]:
    """``(is_intersection, street_name1, street_name2)`` of a street text.

    Text containing ``INTERSECTION`` (case-sensitive) is an intersection: the
    first street is characters 13 to 112 of the text before the first ``&``,
    the second the text between the first and second ``&``, both trimmed, and
    later pieces are dropped.  Other text is the first street itself; a missing
    street is ``UNKNOWN``.
    """
    crossing = F.coalesce(street.contains("INTERSECTION"), F.lit(False))
    pieces = F.split(street, "&", -1)
    first = F.trim(F.substring(F.get(pieces, 0), 13, 100))
    second = F.trim(F.get(pieces, 1))
    is_intersection = F.when(crossing, F.lit("Y")).otherwise(F.lit("N"))
    name1 = F.when(crossing, first).otherwise(F.coalesce(street, F.lit("UNKNOWN")))
    name2 = F.when(crossing, second)
    return is_intersection, name1, name2
