"""Surrogate-key lookups with an unknown-member default."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_key(
    facts: DataFrame,
    dim: DataFrame,
    condition: Column,
    key_col: str,
    unknown: int = -1,
) -> DataFrame:
    """Left-join ``dim`` and add only its ``key_col``; no match gives ``unknown``.

    ``dim`` must be unique on the columns ``condition`` compares, so the row
    count of ``facts`` never changes.  Only the key and the columns named in
    ``condition`` should be selected into ``dim``.
    """
    joined = facts.join(dim, condition, "left")
    return joined.select(
        *[facts[c] for c in facts.columns],
        F.coalesce(dim[key_col], F.lit(unknown).cast("bigint")).alias(key_col),
    )
