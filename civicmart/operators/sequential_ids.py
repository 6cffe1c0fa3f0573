"""Dense, repeatable row ids (1..n in a total order) without a single-task window.

A global ``row_number()`` window moves every row into one task.  Instead the rows
are range-partitioned on the order and sorted inside each partition, then
written with their partition and position, so both are fixed (and lineage is
cut, so a lost executor recomputes nothing upstream).  Each row's id is its
position inside its partition plus the number of rows in all earlier
partitions.  The per-partition counts form a table with one row per partition,
a size fixed by the partition count, so it is safe to broadcast.  The result
equals ``row_number()`` over the whole order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicmart.sources.store import stored

_PID = "__seq_partition"
_POS = "__seq_position"
# Rows are dealt into parts of about this many bytes, by Spark's estimate of their size.  For
# files that is their compressed size; sorted in memory, text takes fifteen times as much or more.
PARTITION_BYTES = 16 << 20
MOST_PARTITIONS = 100_000
UNKNOWN_SIZE = 1 << 60  # Spark's estimate is beyond this when it knows nothing


def partitions_for(spark: SparkSession, size: int) -> int:
    """The number of parts for rows of ``size`` bytes in files."""
    least = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return least if size >= UNKNOWN_SIZE else max(least, min(size // PARTITION_BYTES, MOST_PARTITIONS))


def _partition_count(df: DataFrame, num_partitions: int | None) -> int:
    return num_partitions or partitions_for(df.sparkSession, df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def with_sequential_ids(
    df: DataFrame,
    order: Sequence[Column | str],
    id_col: str,
    start: int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """``df`` with ``id_col`` = start, start+1, ... following ``order``.

    ``order`` must be a total order of the rows (rows that tie must be
    identical), ascending with NULLs first unless the columns say otherwise.
    ``start`` may be a Python int or a one-row DataFrame's value computed by the
    caller, for example max(existing id) + 1.
    """
    parts = _partition_count(df, num_partitions)
    ordered = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    tagged = stored(
        ordered.select("*", F.spark_partition_id().alias(_PID), F.monotonically_increasing_id().alias(_POS)), "ordered-rows"
    )
    counts = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__seq_rows"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        _PID, F.coalesce(F.sum("__seq_rows").over(before), F.lit(0)).alias("__seq_offset")
    )
    # monotonically_increasing_id() = partition index * 2^33 + position in partition
    position = F.col(_POS) - F.col(_PID).cast("bigint") * F.lit(1 << 33)
    numbered = tagged.join(F.broadcast(offsets), _PID).select(
        (F.lit(start).cast("bigint") + F.col("__seq_offset") + position).alias(id_col),
        *[F.col(c) for c in df.columns],
    )
    return numbered
