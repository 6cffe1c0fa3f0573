"""The five audit columns every warehouse table ends with."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.config import RunInfo

AUDIT_COLUMNS = (
    "db_created_datetime",
    "db_modified_datetime",
    "created_by",
    "modified_by",
    "process_id",
)


def with_audit_columns(df: DataFrame, run: RunInfo) -> DataFrame:
    """Stamp rows from one run value; the modified columns are NULL."""
    return df.select(
        *df.columns,
        F.lit(run.timestamp).cast("timestamp_ntz").alias("db_created_datetime"),
        F.lit(None).cast("timestamp_ntz").alias("db_modified_datetime"),
        F.lit(run.user).cast("string").alias("created_by"),
        F.lit(None).cast("string").alias("modified_by"),
        F.lit(run.process_id).cast("int").alias("process_id"),
    )


def without_audit_columns(df: DataFrame) -> DataFrame:
    return df.select(*[c for c in df.columns if c not in AUDIT_COLUMNS])
