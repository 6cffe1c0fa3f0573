"""Streams of export lines: stage ingestion, hourly volume and a running
on-time share."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from civicmart.config import LOAD_YEARS
from civicmart.functions import is_on_time, parse_timestamp, rounded_pct, upper_trim
from civicmart.plans.stage import clean_lines, select_years
from civicmart.sources.raw import FEED_SCHEMA
from civicmart.streaming.changelog import changelog_writer, latest_rows


def feed_stream(spark: SparkSession, folder: str, years: Iterable[int] = LOAD_YEARS,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Export lines arriving as Parquet files in ``folder``."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return select_years(reader.parquet(folder), years)


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingest_stage_stream(lines: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Clean each line as staging does and append it to a Parquet table.  The
    file sink commits each batch once, so a restart adds no line twice."""
    writer = (
        clean_lines(lines).writeStream.format("parquet").outputMode("append")
        .option("path", table_path).option("checkpointLocation", checkpoint)
    )
    return _run(writer, available_now)


def hourly_volume(lines: DataFrame) -> DataFrame:
    """Lines per opening hour and department; late lines count in their own
    hour (no watermark drops them, so the state keeps every hour)."""
    opened = lines.select(
        parse_timestamp(F.col("open_dt")).alias("event_time"), upper_trim(F.col("department")).alias("department")
    ).where(F.col("event_time").isNotNull())
    hour_start = F.make_timestamp_ntz(
        F.year("event_time"), F.month("event_time"), F.dayofmonth("event_time"), F.hour("event_time"), F.lit(0), F.lit(0)
    )
    return opened.groupBy(hour_start.alias("window_start"), "department").agg(F.count(F.lit(1)).alias("lines"))


def running_sla_compliance(lines: DataFrame) -> DataFrame:
    """Lines and on-time lines per department, as counts kept in state."""
    cleaned = lines.select(upper_trim(F.col("department")).alias("department"), upper_trim(F.col("on_time")).alias("on_time"))
    return cleaned.groupBy("department").agg(
        F.count(F.lit(1)).alias("total_lines"), F.count_if(is_on_time(F.col("on_time"))).alias("on_time_lines")
    )


def run_aggregate(aggregate: DataFrame, log_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run a streaming aggregate in update mode into a change-log table."""
    writer = (
        aggregate.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
        .foreachBatch(changelog_writer(log_path))
    )
    return _run(writer, available_now)


def hourly_volume_result(spark: SparkSession, log_path: str) -> DataFrame:
    return latest_rows(spark, log_path, ["window_start", "department"]).select(
        "window_start", "department", F.col("lines").cast("bigint")
    )


def running_sla_result(spark: SparkSession, log_path: str) -> DataFrame:
    latest = latest_rows(spark, log_path, ["department"])
    return latest.select(
        "department", F.col("total_lines").cast("bigint"), F.col("on_time_lines").cast("bigint"),
        rounded_pct("on_time_lines", "total_lines").alias("sla_compliance_rate"),
    )
