"""Alerts for cases that pass their due time unclosed, kept up while updates arrive.

The stream's clock is the latest extraction time read so far.  Every micro-batch writes three
small tables under ``alerts/``, each in a folder of the batch's number:

- ``clock``: the time reached,
- ``in_time``: cases first known to be closed by their due time from this batch,
- ``changes``: alerts raised, because the clock passed the due time, and alerts withdrawn,
  because a late update shows a closing in time.

A batch reads only what earlier batches wrote.  So one that is repeated after a stop writes
the same again, and an alert is neither lost nor raised twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from civicmart.functions import parse_case_id, parse_timestamp

ALERT_COLUMNS = ("case_enquiry_id", "department", "sla_target_dt")
CASE_SCHEMA = "case_enquiry_id bigint, department string, sla_target_dt timestamp_ntz"


def cases_to_watch(latest: DataFrame) -> DataFrame:
    """Cases with a due time that their latest export line does not show closed by then."""
    in_time = F.coalesce(F.col("closed_dt") <= F.col("sla_target_dt"), F.lit(False))
    return latest.where(F.col("sla_target_dt").isNotNull() & ~in_time).select(
        "case_enquiry_id", F.upper("department").alias("department"), "sla_target_dt"
    )


def _earlier(spark: SparkSession, root: str, table: str, schema: str, batch_id: int) -> DataFrame:
    return spark.read.schema(f"{schema}, batch_id bigint").parquet(f"{root}/{table}").where(F.col("batch_id") < batch_id)


def alert_writer(watched: DataFrame, root: str) -> Callable[[DataFrame, int], None]:
    """The function that handles one micro-batch of updates."""
    spark = watched.sparkSession
    for table, schema in (("clock", "reached timestamp_ntz"), ("in_time", CASE_SCHEMA), ("changes", f"{CASE_SCHEMA}, raised boolean")):
        # the folder must be there for the first batch to read
        spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{root}/{table}/batch_id=-1")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write = lambda rows, table: rows.write.mode("overwrite").parquet(f"{root}/{table}/batch_id={batch_id}")
        before = _earlier(spark, root, "clock", "reached timestamp_ntz", batch_id).agg(F.max("reached")).first()[0]
        newest = batch.agg(F.max("extracted_at")).first()[0]
        clock = max((t for t in (before, newest) if t is not None), default=None)
        write(spark.createDataFrame([(clock,)], "reached timestamp_ntz"), "clock")
        if clock is None:
            return
        passed = lambda t: F.col("sla_target_dt") < F.lit(t).cast("timestamp_ntz") if t is not None else F.lit(False)

        known = _earlier(spark, root, "in_time", CASE_SCHEMA, batch_id).select("case_enquiry_id")
        closings = batch.select(
            parse_case_id(F.col("case_enquiry_id")).alias("case_enquiry_id"), parse_timestamp(F.col("closed_dt")).alias("closed_dt")
        ).dropna().groupBy("case_enquiry_id").agg(F.min("closed_dt").alias("closed_dt"))
        first_seen = watched.join(closings, "case_enquiry_id").where("closed_dt <= sla_target_dt").join(
            known, "case_enquiry_id", "left_anti"
        )
        write(first_seen.select(*ALERT_COLUMNS), "in_time")
        in_time = spark.read.schema(CASE_SCHEMA).parquet(f"{root}/in_time/batch_id={batch_id}")
        due = watched.where(passed(clock) & ~passed(before))
        raised = due.join(known.union(in_time.select("case_enquiry_id")), "case_enquiry_id", "left_anti")
        withdrawn = in_time.where(passed(before))
        write(
            raised.select(*ALERT_COLUMNS, F.lit(True).alias("raised")).union(withdrawn.select("*", F.lit(False).alias("raised"))),
            "changes",
        )

    return handle


def run_alert_stream(updates: DataFrame, watched: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream of case updates against the watched cases.  ``watched`` should be a
    written table ordered by due time: a batch then reads only the part that became due."""
    query = updates.writeStream.option("checkpointLocation", checkpoint).foreachBatch(alert_writer(watched, root))
    return (query.trigger(availableNow=True) if available_now else query).start()


def current_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts raised and not withdrawn since."""
    changes = spark.read.schema(f"{CASE_SCHEMA}, raised boolean").parquet(f"{root}/changes")
    withdrawn = changes.where(~F.col("raised")).select("case_enquiry_id")
    return changes.where("raised").join(withdrawn, "case_enquiry_id", "left_anti").select(*ALERT_COLUMNS)
