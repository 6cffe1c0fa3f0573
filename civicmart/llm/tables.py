"""Reading the corpus tables and keeping intermediate results in shared storage."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from civicmart.sources.store import discard, stored

SLICE_ROWS = 500

__all__ = ["discard", "in_slices", "read_table", "stored"]


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that a worker never holds the results of
    thousands of texts at once."""
    for batch in batches:
        for start in range(0, max(1, batch.num_rows), SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)
