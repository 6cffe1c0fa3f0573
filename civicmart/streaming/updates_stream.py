"""Case updates applied continuously to the current-case table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from civicmart.functions import parse_case_id, parse_timestamp
from civicmart.plans.current_cases import CURRENT_COLUMNS, update_rank
from civicmart.sources.raw import UPDATES_SCHEMA
from civicmart.streaming.changelog import changelog_writer, latest_rows


def updates_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(UPDATES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def winning_update_stream(updates: DataFrame) -> DataFrame:
    """Per case number, the best update seen so far.  The ranking is a total
    order (later extraction, then closing, then greater close text), so the
    kept winner does not depend on arrival order, and a repeated row changes
    nothing."""
    keyed = updates.select(parse_case_id(F.col("case_enquiry_id")).alias("case_id"), "*").where(
        F.col("case_id").isNotNull()
    )
    return keyed.groupBy("case_id").agg(
        F.max_by(
            F.struct(
                F.upper(F.trim(F.col("case_status"))).alias("case_status"),
                parse_timestamp(F.col("closed_dt")).alias("closed_dt"),
                F.upper(F.trim(F.col("on_time"))).alias("on_time"),
                F.trim(F.col("closure_reason")).alias("closure_reason"),
                F.col("extracted_at").alias("extracted_at"),
            ),
            update_rank(),
        ).alias("u"),
        F.max(update_rank()).alias("rank"),
    ).select("case_id", "u.*", "rank")


def run_updates_stream(updates: DataFrame, known_cases: DataFrame, log_path: str, rejects_path: str,
                       checkpoint: str, available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the winner aggregation and the rejects sink (updates whose case
    number is not a known case, kept whole)."""
    agg = (
        winning_update_stream(updates).writeStream.outputMode("update")
        .option("checkpointLocation", f"{checkpoint}/winners").foreachBatch(changelog_writer(log_path))
    )
    keys = known_cases.select(F.col("case_enquiry_id").alias("__case"))
    rejects = updates.select(parse_case_id(F.col("case_enquiry_id")).alias("__case"), "*").join(
        keys, "__case", "left_anti"
    ).drop("__case")
    rej = (
        rejects.writeStream.format("parquet").outputMode("append").option("path", rejects_path)
        .option("checkpointLocation", f"{checkpoint}/rejects")
    )
    if available_now:
        agg, rej = agg.trigger(availableNow=True), rej.trigger(availableNow=True)
    return agg.start(), rej.start()


def current_cases_from_stream(spark: SparkSession, current: DataFrame, log_path: str) -> DataFrame:
    """The current-case table with the stream's winning updates applied."""
    wins = latest_rows(spark, log_path, ["case_id"]).alias("w")
    cur = current.alias("c")
    joined = cur.join(wins, F.col("c.case_enquiry_id") == F.col("w.case_id"), "left")
    take = F.col("w.case_id").isNotNull()
    return joined.select(
        F.col("c.case_enquiry_id").alias("case_enquiry_id"),
        *[F.when(take, F.col(f"w.{c}")).otherwise(F.col(f"c.{c}")).alias(c)
          for c in ("case_status", "closed_dt", "on_time", "closure_reason")],
        F.when(take, F.col("w.extracted_at")).otherwise(F.col("c.last_extracted_at")).alias("last_extracted_at"),
    ).select(*CURRENT_COLUMNS)


