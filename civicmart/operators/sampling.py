"""Bernoulli sampling that does not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SCALE = 1 << 53


def hash_sample(df: DataFrame, key: Column | str, fraction: float, seed: int) -> DataFrame:
    """Rows whose seeded hash of ``key`` falls below ``fraction``.

    Each row enters independently with probability ``fraction``; the same seed
    selects the same rows however the data is partitioned or re-run, unlike
    ``DataFrame.sample``, whose draw depends on partition layout.  The test is a
    plain filter, so it runs inside the scan's code-generated stage.
    """
    k = F.col(key) if isinstance(key, str) else key
    u = F.pmod(F.xxhash64(F.lit(seed).cast("bigint"), k), F.lit(_SCALE)) / F.lit(float(_SCALE))
    return df.where(u < F.lit(fraction))
