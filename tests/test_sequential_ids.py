"""Dense ids equal a global row_number and do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from civicmart.operators import first_row_per_group, with_sequential_ids
from civicmart.operators.sequential_ids import _partition_count


def test_ids_match_row_number_for_any_partitioning(spark):
    rows = [(i % 37, f"k{i % 11}" if i % 5 else None) for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b string")
    order = [F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first()]
    expected = df.select(F.row_number().over(Window.orderBy(*order)).alias("id"), "a", "b")
    for parts in (1, 3, 16):
        got = with_sequential_ids(df.repartition(parts), order, "id", start=1, num_partitions=parts)
        assert sorted(got.collect()) == sorted(expected.collect())


def test_ids_start_after_offset(spark):
    df = spark.createDataFrame([("x",), ("y",), ("z",)], "s string")
    got = with_sequential_ids(df, [F.col("s")], "id", start=101)
    assert sorted((r.id, r.s) for r in got.collect()) == [(101, "x"), (102, "y"), (103, "z")]


def test_first_row_per_group_takes_lowest_order(spark):
    df = spark.createDataFrame(
        [(7, "A", None, 1.0), (3, "A", None, 2.0), (5, "B", "z", 3.0), (9, None, None, 4.0)],
        "id long, g1 string, g2 string, v double",
    )
    got = sorted(first_row_per_group(df, ["g1", "g2"], "id").collect(), key=lambda r: r.id)
    assert [(r.id, r.v) for r in got] == [(3, 2.0), (5, 3.0), (9, 4.0)]


def test_large_tables_are_sorted_in_parts_that_fit_in_memory(spark):
    assert _partition_count(spark.range(1 << 28), None) == 128  # 2 GiB
    assert _partition_count(spark.range(10), None) == int(spark.conf.get("spark.sql.shuffle.partitions"))
