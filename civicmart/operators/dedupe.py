"""One whole row per group, chosen repeatably."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_row_per_group(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Per distinct ``keys`` (NULLs equal), the row with the smallest ``order_col``.

    ``min_by`` is an ordinary aggregate, so Spark combines it map-side: a hot
    group is reduced to one candidate per input partition before the shuffle,
    unlike a window over the group.
    """
    rest = [c for c in df.columns if c not in keys]
    best = F.min_by(F.struct(*[F.col(c) for c in rest]), F.col(order_col)).alias("__best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"__best.{c}").alias(c) for c in rest])
