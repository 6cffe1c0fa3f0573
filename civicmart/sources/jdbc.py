"""JDBC connector: partitioned table reads, database-side queries, batched appends.

The database is the caller's; nothing here starts one.  Credentials come from
the caller's connection properties, never from this library.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class JdbcConnection:
    url: str
    properties: dict[str, str] = field(default_factory=dict)


def jdbc_table_scan(
    spark: SparkSession,
    conn: JdbcConnection,
    table: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 1,
) -> DataFrame:
    """A whole table, read in ``num_partitions`` parallel ranges of an integer
    column (for example the stage id).  Bounds only shape the ranges: rows
    outside them are still read, by the first and last range."""
    reader = spark.read.format("jdbc").option("url", conn.url).option("dbtable", table)
    for k, v in conn.properties.items():
        reader = reader.option(k, v)
    if partition_column and num_partitions > 1:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    return reader.load()


def jdbc_query_scan(spark: SparkSession, conn: JdbcConnection, sql: str) -> DataFrame:
    """The result of a query the database evaluates (for example a DISTINCT)."""
    reader = spark.read.format("jdbc").option("url", conn.url).option("query", sql)
    for k, v in conn.properties.items():
        reader = reader.option(k, v)
    return reader.load()


def jdbc_append(df: DataFrame, conn: JdbcConnection, table: str, batch_size: int = 1000) -> None:
    """Append rows to an existing table, matching columns by name, in batches.
    A failed write raises; it is never reported as success."""
    writer = df.write.format("jdbc").mode("append").option("url", conn.url).option("dbtable", table)
    for k, v in conn.properties.items():
        writer = writer.option(k, v)
    writer.option("batchsize", batch_size).save()


# Batch sizes used when copying warehouse tables to a database.
EXPORT_BATCH_SIZES = {"stage": 1000, "fact_requests": 5000}


def export_warehouse(warehouse, conn: JdbcConnection, tables=None) -> dict[str, int]:
    """Append each warehouse table to the database table of the same name and
    return the row counts read back from the database."""
    from civicmart.plans.warehouse import TABLE_STEPS

    counts: dict[str, int] = {}
    names = tables or TABLE_STEPS
    for name in names:
        jdbc_append(warehouse.stored(name).drop("export_year"), conn, name, EXPORT_BATCH_SIZES.get(name, 1000))
        back = jdbc_query_scan(warehouse.store.spark, conn, f"SELECT COUNT(*) AS n FROM {name}")
        counts[name] = int(back.first()[0])
    return counts
