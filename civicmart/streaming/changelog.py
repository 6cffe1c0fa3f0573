"""A change-log table for streaming aggregates in update mode."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"


def changelog_writer(path: str):
    """A ``foreachBatch`` function writing each batch's updated rows to
    ``<path>/batch_id=<n>``.  Replaying a batch after a restart rewrites the
    same folder, so the table stays exactly-once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")

    return write


def latest_rows(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The newest row per key of a change-log table (NULL keys are values)."""
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in (*keys, BATCH_COLUMN)]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("v"))
    return newest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])
