"""What happened to cases over time: their status at any past moment, reopenings, values
revised by a later export, and open cases that are about to miss their due time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicmart.functions import parse_case_id
from civicmart.operators.few import join_few
from civicmart.plans.stage import STAGE_COLUMNS


def _case_events(stage: DataFrame, updates: DataFrame) -> DataFrame:
    """(case_enquiry_id, at, closing): a closing at each close time staged for a case, and
    what each of its updates says, closed or open."""
    status = F.upper(F.trim("case_status"))
    closings = stage.select("case_enquiry_id", F.col("closed_dt").alias("at"), F.lit(True).alias("closing"))
    changes = updates.where(status.isin("CLOSED", "OPEN")).select(
        parse_case_id(F.col("case_enquiry_id")).alias("case_enquiry_id"),
        F.col("extracted_at").cast("timestamp_ntz").alias("at"), (status == "CLOSED").alias("closing"),
    )
    return closings.union(changes).dropna()


def reopened_cases(stage: DataFrame, latest: DataFrame, updates: DataFrame) -> DataFrame:
    """Reopenings per department, year and month.

    A case closes at each close time staged for it and at each update that says so;
    an update that reads ``OPEN`` reopens it when the event before was a closing.  Events
    of one case at the same instant count as one, a closing if any of them is.
    """
    events = _case_events(stage, updates).groupBy("case_enquiry_id", "at").agg(F.max("closing").alias("closing"))
    before = F.lag("closing").over(Window.partitionBy("case_enquiry_id").orderBy("at"))
    reopenings = events.withColumn("was_closed", before).where(~F.col("closing") & F.col("was_closed"))
    per_case = reopenings.groupBy("case_enquiry_id", F.year("at").alias("year"), F.month("at").alias("month")).count()
    departments = latest.select("case_enquiry_id", F.upper("department").alias("department"))
    return per_case.join(departments, "case_enquiry_id").groupBy("department", "year", "month").agg(
        F.count(F.lit(1)).alias("reopened_cases"), F.sum("count").alias("reopenings")
    )


def case_status_history(stage: DataFrame, latest: DataFrame, updates: DataFrame) -> DataFrame:
    """(case_enquiry_id, status, valid_from, valid_to): one row per case and period of equal
    status; the last period has no end.

    A case opens at the opening time of its latest export line, and later closings and updates
    change it.  What is dated before the opening counts as happening at it.
    """
    opened = latest.select("case_enquiry_id", "open_dt")
    events = _case_events(stage, updates).join(opened, "case_enquiry_id").select(
        "case_enquiry_id", F.greatest("at", "open_dt").alias("at"), "closing"
    )
    openings = opened.dropna().select("case_enquiry_id", F.col("open_dt").alias("at"), F.lit(False).alias("closing"))
    states = events.union(openings).groupBy("case_enquiry_id", "at").agg(F.max("closing").alias("closing"))
    in_case = Window.partitionBy("case_enquiry_id").orderBy("at")
    changes = states.withColumn("before", F.lag("closing").over(in_case)).where("before is null or before <> closing")
    return changes.select(
        "case_enquiry_id", F.when(F.col("closing"), "CLOSED").otherwise("OPEN").alias("status"),
        F.col("at").alias("valid_from"), F.lead("at").over(in_case).alias("valid_to"),
    )


def status_at(history: DataFrame, moments: DataFrame) -> DataFrame:
    """The rows of ``moments`` (case_enquiry_id, at, ...) with the case's ``status`` at that
    moment: NULL for unknown cases and before the case began."""
    asked, period = moments.alias("m"), history.alias("h")
    valid = (
        (F.col("m.case_enquiry_id") == F.col("h.case_enquiry_id")) & (F.col("h.valid_from") <= F.col("m.at"))
        & (F.col("h.valid_to").isNull() | (F.col("h.valid_to") > F.col("m.at")))
    )
    return asked.join(period, valid, "left").select("m.*", "h.status")


def open_cases_by_month(history: DataFrame, latest: DataFrame) -> DataFrame:
    """Cases open at the end of each month, by department, from the first month in which a
    case of the department opened to the last with a change.

    A period of being open adds a case in the month it begins and takes it away in the month
    it ends, so no case is repeated for each month it stays open.
    """
    month = lambda c: F.trunc(c, "month").alias("month")
    periods = history.where("status = 'OPEN'").join(
        latest.select("case_enquiry_id", F.upper("department").alias("department")), "case_enquiry_id"
    )
    steps = periods.select("department", month("valid_from"), F.lit(1).alias("step")).union(
        periods.where("valid_to is not null").select("department", month("valid_to"), F.lit(-1).alias("step"))
    ).groupBy("department", "month").agg(F.sum("step").alias("change"))
    span = steps.groupBy("department").agg(F.min("month").alias("first"), F.max("month").alias("last")).select(
        "department", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month")
    )
    change = F.sum(F.coalesce("change", F.lit(0))).over(Window.partitionBy("department").orderBy("month"))
    same = span["department"].eqNullSafe(steps["department"]) & (span["month"] == steps["month"])
    return span.join(steps, same, "left").select(
        span["department"], F.last_day(span["month"]).alias("month_end"), "change", span["month"]
    ).select("department", "month_end", change.alias("open_cases"))


def sla_due_soon(latest: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per department: cases open at ``as_of`` that fall due within the next 24 hours,
    and the earliest of their due times."""
    moment = lambda t: F.lit(t).cast("timestamp_ntz")
    is_open = (F.col("open_dt") < moment(as_of)) & (F.col("closed_dt").isNull() | (F.col("closed_dt") >= moment(as_of)))
    due = (F.col("sla_target_dt") >= moment(as_of)) & (F.col("sla_target_dt") < moment(as_of + dt.timedelta(days=1)))
    return latest.where(is_open & due).groupBy(F.upper("department").alias("department")).agg(
        F.count(F.lit(1)).alias("due_cases"), F.min("sla_target_dt").alias("next_due")
    )


def _as_text(name: str) -> Column:
    # a decimal zero would read 0E-7 as plain text
    return F.format_number(name, 7) if name in ("latitude", "longitude") else F.col(name).cast("string")


def export_case_revisions(stage: DataFrame) -> DataFrame:
    """Values that a later export changed: one row per case, export year and column.

    ``stage`` carries ``export_year``.  The line with the greatest id stands for a case
    in a year and is compared with the case's line of the latest year before.  Only cases
    that several exports hold are looked at as a whole.
    """
    compared = [c for c in STAGE_COLUMNS if c != "case_enquiry_id"]
    values = F.struct(*[_as_text(c).alias(c) for c in compared])
    staged = stage.where("case_enquiry_id is not null")
    several = staged.groupBy("case_enquiry_id").agg(F.min("export_year").alias("first"), F.max("export_year").alias("last"))
    carried = join_few(staged, several.where("first <> last").select("case_enquiry_id"), ["case_enquiry_id"], "left_semi")
    yearly = carried.groupBy("case_enquiry_id", "export_year").agg(
        F.max_by(values, "case_stg_id").alias("new")
    )
    by_year = Window.partitionBy("case_enquiry_id").orderBy("export_year")
    pairs = yearly.select(
        "*", F.lag("export_year").over(by_year).alias("previous_year"), F.lag("new").over(by_year).alias("old")
    ).where("previous_year is not null and not (new <=> old)")
    revision = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"old.{c}").alias("old_value"), F.col(f"new.{c}").alias("new_value"))
        for c in compared
    ]))
    return pairs.select("case_enquiry_id", "export_year", "previous_year", revision.alias("r")).where(
        ~F.col("r.old_value").eqNullSafe(F.col("r.new_value"))
    ).select("case_enquiry_id", "export_year", "r.column_name", "previous_year", "r.old_value", "r.new_value")
