"""Reports over the star schema.

The fact is the only large table.  Reports first aggregate facts by the foreign
keys they need (Spark combines these map-side, so a hot key such as the
unknown member or the busiest address never reaches one task whole), then join
the much smaller per-key result to the dimension, then aggregate by the
dimension's attribute.  Dimension sides are pruned to the key and the attribute.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicmart.functions import elapsed_seconds, is_on_time, rounded_mean, rounded_pct, whole_hours_between



def years_before(day: dt.date, years: int) -> dt.date:
    """The same calendar day ``years`` earlier; 29 February maps to the 28th."""
    try:
        return day.replace(year=day.year - years)
    except ValueError:
        return day.replace(year=day.year - years, day=28)


def _by_key(fact: DataFrame, keys: list[str], **measures) -> DataFrame:
    return fact.groupBy(*keys).agg(*[m.alias(n) for n, m in measures.items()])


def _count():
    return F.count(F.lit(1))


def _on_time_count():
    return F.count_if(is_on_time(F.col("on_time")))


def top_reasons(fact: DataFrame, dim_request_detail: DataFrame, as_of: dt.date, years: int = 5, k: int = 5) -> DataFrame:
    """The ``k`` most frequent reasons among facts opened at or after midnight
    of ``as_of`` minus ``years`` years (29 February maps to the 28th)."""
    cutoff = years_before(as_of, years)
    start = dt.datetime(cutoff.year, cutoff.month, cutoff.day)
    # the open_year predicate prunes partitions; the open_date one is exact
    recent = fact.where(
        (F.col("open_year") >= cutoff.year) & (F.col("open_date") >= F.lit(start).cast("timestamp_ntz"))
    )
    per_key = _by_key(recent, ["request_dtl_key"], n=_count())
    reasons = dim_request_detail.select("request_dtl_key", F.col("reason").alias("request_reason"))
    return (
        per_key.join(reasons, "request_dtl_key")
        .groupBy("request_reason")
        .agg(F.sum("n").cast("bigint").alias("total_requests"))
        .orderBy(F.desc("total_requests"), F.asc("request_reason"))
        .limit(k)
    )


def resolution_time_by_reason(fact: DataFrame, dim_request_detail: DataFrame) -> DataFrame:
    """Mean whole hours to close by reason, fastest first."""
    closed = fact.where(F.col("closed_date").isNotNull()).select(
        "request_dtl_key", whole_hours_between(F.col("open_date"), F.col("closed_date")).alias("h")
    )
    per_key = _by_key(closed, ["request_dtl_key"], hours=F.sum("h"), n=_count())
    reasons = dim_request_detail.select("request_dtl_key", F.col("reason").alias("request_reason"))
    grouped = (
        per_key.join(reasons, "request_dtl_key")
        .groupBy("request_reason")
        .agg(F.sum("hours").alias("hours"), F.sum("n").alias("n"))
    )
    return grouped.select(
        "request_reason", rounded_mean("hours", "n").alias("avg_resolution_time_hours")
    ).orderBy("avg_resolution_time_hours", "request_reason")


def _department_of(dim_request_detail: DataFrame) -> DataFrame:
    return dim_request_detail.select("request_dtl_key", F.upper(F.col("department")).alias("department"))


def _sla_columns(group_cols: list[str], total: str = "total_requests", on_time: str = "on_time_requests"):
    return [*group_cols, total, on_time, rounded_pct(on_time, total).alias("sla_compliance_rate")]


def sla_compliance_by_department(fact: DataFrame, dim_request_detail: DataFrame) -> DataFrame:
    """Share of facts flagged ``ONTIME`` per upper-cased department, best first."""
    per_key = _by_key(fact, ["request_dtl_key"], n=_count(), on=_on_time_count())
    grouped = (
        per_key.join(_department_of(dim_request_detail), "request_dtl_key")
        .groupBy("department")
        .agg(F.sum("n").cast("bigint").alias("total_requests"), F.sum("on").cast("bigint").alias("on_time_requests"))
    )
    return grouped.select(*_sla_columns(["department"])).orderBy(
        F.desc("sla_compliance_rate"), F.asc("department")
    )


def top_reasons_by_neighborhood(
    fact: DataFrame, dim_location: DataFrame, dim_request_detail: DataFrame, n: int = 3
) -> DataFrame:
    """Reasons ranked 1..n by volume inside each neighborhood; ties share a rank,
    so a neighborhood can return more than n rows."""
    per_key = _by_key(fact, ["location_key", "request_dtl_key"], c=_count())
    places = dim_location.select("location_key", "neighborhood")
    reasons = dim_request_detail.select("request_dtl_key", F.col("reason").alias("request_reason"))
    counted = (
        per_key.join(places, "location_key")
        .join(reasons, "request_dtl_key")
        .groupBy("neighborhood", "request_reason")
        .agg(F.sum("c").cast("bigint").alias("total_requests"))
    )
    w = Window.partitionBy("neighborhood").orderBy(F.desc("total_requests"))
    ranked = counted.withColumn("rnk", F.rank().over(w)).where(F.col("rnk") <= n)
    return ranked.orderBy(F.asc_nulls_first("neighborhood"), "rnk", "request_reason").select(
        "neighborhood", "request_reason", "total_requests"
    )


def request_trends_monthly(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Volume and on-time share per (year, month) of the open date."""
    per_key = _by_key(fact, ["open_date_key"], n=_count(), on=_on_time_count())
    days = dim_date.select(F.col("date_key").alias("open_date_key"), "year", "month")
    grouped = (
        per_key.join(days, "open_date_key")
        .groupBy("year", "month")
        .agg(F.sum("n").cast("bigint").alias("total_requests"), F.sum("on").cast("bigint").alias("on_time_requests"))
    )
    return grouped.select(*_sla_columns(["year", "month"])).orderBy("year", "month")


def sla_compliance_by_neighborhood(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    per_key = _by_key(fact, ["location_key"], n=_count(), on=_on_time_count())
    grouped = (
        per_key.join(dim_location.select("location_key", "neighborhood"), "location_key")
        .groupBy("neighborhood")
        .agg(F.sum("n").cast("bigint").alias("total_requests"), F.sum("on").cast("bigint").alias("on_time_requests"))
    )
    return grouped.select(*_sla_columns(["neighborhood"])).orderBy(
        F.desc("sla_compliance_rate"), F.asc_nulls_first("neighborhood")
    )


def sla_compliance_by_source(fact: DataFrame, dim_source: DataFrame) -> DataFrame:
    per_key = _by_key(fact, ["source_key"], total_requests=_count(), on_time_requests=_on_time_count())
    return per_key.join(dim_source.select("source_key", "source"), "source_key").select(
        *_sla_columns(["source_key", "source"])
    ).orderBy("source_key")


def open_backlog_by_department(fact: DataFrame, dim_request_detail: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Facts open at ``as_of`` (opened before it, not closed before it) by department."""
    t = F.lit(as_of).cast("timestamp_ntz")
    open_now = fact.where(
        (F.col("open_year") <= as_of.year)
        & (F.col("open_date") < t)
        & (F.col("closed_date").isNull() | (F.col("closed_date") >= t))
    ).select("request_dtl_key", "open_date", elapsed_seconds(F.col("open_date"), t).alias("age_s"))
    per_key = _by_key(open_now, ["request_dtl_key"], n=_count(), age=F.sum("age_s"), oldest=F.min("open_date"))
    grouped = (
        per_key.join(_department_of(dim_request_detail), "request_dtl_key")
        .groupBy("department")
        .agg(F.sum("n").alias("open_cases"), F.sum("age").alias("age"), F.min("oldest").alias("oldest_open_date"))
    )
    return grouped.select(
        "department",
        F.col("open_cases").cast("bigint"),
        (F.col("age").cast("double") / F.col("open_cases") / 86400.0).alias("mean_age_days"),
        "oldest_open_date",
    ).orderBy("department")


def requests_by_weekday_hour(fact: DataFrame, dim_date: DataFrame, dim_time: DataFrame) -> DataFrame:
    per_key = _by_key(
        fact, ["open_date_key", "open_time_key"], n=_count(), closed=F.count("closed_date")
    )
    days = dim_date.select(F.col("date_key").alias("open_date_key"), "day_of_week")
    hours = dim_time.select(F.col("time_key").alias("open_time_key"), "hour")
    return (
        per_key.join(days, "open_date_key")
        .join(hours, "open_time_key")
        .groupBy("day_of_week", "hour")
        .agg(F.sum("n").cast("bigint").alias("total_requests"), F.sum("closed").cast("bigint").alias("closed_requests"))
        .orderBy("day_of_week", "hour")
    )


def requests_by_police_district(fact: DataFrame, dim_location: DataFrame, police_list: DataFrame) -> DataFrame:
    per_key = _by_key(fact, ["location_key"], n=_count(), open_n=F.count_if(F.col("closed_date").isNull()))
    grouped = (
        per_key.join(dim_location.select("location_key", "police_district"), "location_key")
        .groupBy("police_district")
        .agg(F.sum("n").cast("bigint").alias("total_requests"), F.sum("open_n").cast("bigint").alias("open_requests"))
    )
    names = F.broadcast(police_list.select("police_district", F.col("name").alias("district_name")))
    return grouped.join(names, "police_district", "left").select(
        "police_district", "district_name", "total_requests", "open_requests"
    ).orderBy(F.asc_nulls_first("police_district"))


def requests_by_council_district(fact: DataFrame, dim_location: DataFrame, council_list: DataFrame) -> DataFrame:
    per_key = _by_key(fact, ["location_key"], n=_count(), on=_on_time_count())
    grouped = (
        per_key.join(dim_location.select("location_key", "city_council_district"), "location_key")
        .groupBy("city_council_district")
        .agg(F.sum("n").cast("bigint").alias("total_requests"), F.sum("on").cast("bigint").alias("on_time_requests"))
    )
    lst = F.broadcast(council_list.select(F.col("city_council_district").cast("int"), "name", "councilor"))
    return grouped.join(lst, "city_council_district", "left").select(
        *_sla_columns(["city_council_district", "name", "councilor"])
    ).orderBy(F.asc_nulls_first("city_council_district"))


def sla_breach_by_dates(fact: DataFrame, dim_request_detail: DataFrame) -> DataFrame:
    """Breaches measured from the dates, and facts whose flag says otherwise."""
    measured = fact.where(F.col("closed_date").isNotNull() & F.col("sla_target_date").isNotNull()).select(
        "request_dtl_key",
        (F.col("closed_date") > F.col("sla_target_date")).alias("late"),
        is_on_time(F.col("on_time")).alias("flag"),
    )
    per_key = _by_key(
        measured, ["request_dtl_key"],
        m=_count(), b=F.count_if("late"), d=F.count_if(F.col("late") == F.col("flag")),
    )
    grouped = (
        per_key.join(_department_of(dim_request_detail), "request_dtl_key")
        .groupBy("department")
        .agg(F.sum("m").cast("bigint").alias("measured"), F.sum("b").cast("bigint").alias("breached"),
             F.sum("d").cast("bigint").alias("flag_disagreements"))
    )
    return grouped.select(
        "department", "measured", "breached", rounded_pct("breached", "measured").alias("breach_rate"),
        "flag_disagreements",
    ).orderBy("department")


def yearly_growth_by_reason(fact: DataFrame, dim_request_detail: DataFrame) -> DataFrame:
    per_key = _by_key(fact, ["request_dtl_key", "open_year"], n=_count())
    reasons = dim_request_detail.select("request_dtl_key", F.col("reason").alias("request_reason"))
    yearly = (
        per_key.join(reasons, "request_dtl_key")
        .groupBy("request_reason", "open_year")
        .agg(F.sum("n").cast("bigint").alias("total_requests"))
    )
    prev = yearly.select(
        "request_reason", (F.col("open_year") + 1).alias("open_year"),
        F.col("total_requests").alias("previous_year_requests"),
    )
    joined = yearly.join(prev, ["request_reason", "open_year"], "left").withColumn(
        "change", F.col("total_requests") - F.col("previous_year_requests")
    )
    return joined.select(
        "request_reason", "open_year", "total_requests", "previous_year_requests",
        rounded_pct("change", "previous_year_requests").alias("change_pct"),
    ).orderBy("request_reason", "open_year")


def rolling_7day_volume(fact: DataFrame) -> DataFrame:
    """Daily counts with the total of that day and the six days before.  The
    window runs over one row per calendar day, a size set by the calendar."""
    daily = fact.groupBy(F.to_date("open_date").alias("open_day")).agg(_count().alias("requests"))
    day_no = F.datediff(F.col("open_day"), F.lit(dt.date(1970, 1, 1)))
    w = Window.orderBy(day_no).rangeBetween(-6, 0)
    return daily.select(
        "open_day", F.col("requests").cast("bigint"), F.sum("requests").over(w).cast("bigint").alias("trailing_7day")
    ).orderBy("open_day")


def neighborhood_monthly_scorecard(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    closed = F.col("closed_date").isNotNull()
    hours = F.when(closed, whole_hours_between(F.col("open_date"), F.col("closed_date")))
    per_key = fact.groupBy(
        "location_key", F.year("open_date").alias("year"), F.month("open_date").alias("month")
    ).agg(
        _count().alias("n"), F.count_if(closed).alias("c"), F.sum(hours).alias("h"), _on_time_count().alias("on")
    )
    grouped = (
        per_key.join(dim_location.select("location_key", "neighborhood"), "location_key")
        .groupBy("neighborhood", "year", "month")
        .agg(F.sum("n").cast("bigint").alias("total_requests"), F.sum("c").cast("bigint").alias("closed_requests"),
             F.sum("h").alias("hours"), F.sum("on").cast("bigint").alias("on_time"))
    )
    return grouped.select(
        "neighborhood", F.col("year").cast("int"), F.col("month").cast("int"), "total_requests", "closed_requests",
        rounded_mean("hours", "closed_requests").alias("avg_resolution_hours"),
        rounded_pct("on_time", "total_requests").alias("sla_compliance_rate"),
    ).orderBy(F.asc_nulls_first("neighborhood"), "year", "month")


def top_locations(fact: DataFrame, dim_location: DataFrame, k: int = 20) -> DataFrame:
    per_key = fact.where(F.col("location_key") != -1).groupBy("location_key").agg(
        _count().cast("bigint").alias("total_requests")
    )
    top = per_key.orderBy(F.desc("total_requests"), F.asc("location_key")).limit(k)
    return top.join(
        dim_location.select("location_key", "street_name1", "street_name2", "neighborhood"), "location_key"
    ).select("location_key", "street_name1", "street_name2", "neighborhood", "total_requests").orderBy(
        F.desc("total_requests"), F.asc("location_key")
    )


def source_channel_mix_by_year(fact: DataFrame, dim_source: DataFrame) -> DataFrame:
    per_key = _by_key(fact, ["open_year", "source_key"], requests=_count())
    w = Window.partitionBy("open_year")
    with_total = per_key.withColumn("year_total", F.sum("requests").over(w))
    return with_total.join(dim_source.select("source_key", "source"), "source_key").select(
        "open_year", "source_key", "source", F.col("requests").cast("bigint"),
        rounded_pct("requests", "year_total").alias("share_pct"),
    ).orderBy("open_year", "source_key")


def closure_duplicate_share_by_type(fact: DataFrame, dim_request_detail: DataFrame) -> DataFrame:
    closed = fact.where(F.col("closed_date").isNotNull())
    dup = F.coalesce(F.upper(F.col("closure_reason")).contains("DUPLICATE OF CASE"), F.lit(False))
    per_key = _by_key(closed, ["request_dtl_key"], n=_count(), d=F.count_if(dup))
    grouped = (
        per_key.join(dim_request_detail.select("request_dtl_key", "type"), "request_dtl_key")
        .groupBy("type")
        .agg(F.sum("n").cast("bigint").alias("closed_requests"), F.sum("d").cast("bigint").alias("duplicate_closures"))
    )
    return grouped.select(
        "type", "closed_requests", "duplicate_closures",
        rounded_pct("duplicate_closures", "closed_requests").alias("duplicate_pct"),
    ).orderBy("type")


def department_sla_trend_yearly(fact: DataFrame, dim_request_detail: DataFrame) -> DataFrame:
    per_key = _by_key(fact, ["request_dtl_key", "open_year"], n=_count(), on=_on_time_count())
    grouped = (
        per_key.join(_department_of(dim_request_detail), "request_dtl_key")
        .groupBy("department", "open_year")
        .agg(F.sum("n").cast("bigint").alias("total_requests"), F.sum("on").cast("bigint").alias("on_time_requests"))
    )
    return grouped.select(*_sla_columns(["department", "open_year"])).orderBy("department", "open_year")


def resolution_time_by_department_year(fact: DataFrame, dim_request_detail: DataFrame) -> DataFrame:
    closed = fact.where(F.col("closed_date").isNotNull()).select(
        "request_dtl_key", "open_year", whole_hours_between(F.col("open_date"), F.col("closed_date")).alias("h")
    )
    per_key = _by_key(closed, ["request_dtl_key", "open_year"], n=_count(), h=F.sum("h"))
    grouped = (
        per_key.join(_department_of(dim_request_detail), "request_dtl_key")
        .groupBy("department", "open_year")
        .agg(F.sum("n").cast("bigint").alias("closed_requests"), F.sum("h").alias("hours"))
    )
    return grouped.select(
        "department", "open_year", "closed_requests",
        rounded_mean("hours", "closed_requests").alias("avg_resolution_hours"),
    ).orderBy("department", "open_year")


def ward_precinct_volume(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    per_key = _by_key(fact, ["location_key"], n=_count(), o=F.count_if(F.col("closed_date").isNull()))
    return (
        per_key.join(dim_location.select("location_key", "ward", "precinct"), "location_key")
        .groupBy("ward", "precinct")
        .agg(F.sum("n").cast("bigint").alias("total_requests"), F.sum("o").cast("bigint").alias("open_requests"))
        .orderBy(F.asc_nulls_first("ward"), F.asc_nulls_first("precinct"))
    )


WEEK_SECONDS = 7 * 86400


def repeat_requests_same_location(fact: DataFrame, dim_request_detail: DataFrame) -> DataFrame:
    """Facts repeating a request of the same type at the same place within a week.

    A fact repeats when an earlier one (or one of the same time and a smaller id)
    at the same place and type lies at most seven days before it.  Within one
    seven-day bucket that holds for every fact but the first, and for the
    first when the bucket before ends at most seven days earlier.  So the count, first
    and last time of each (place, type, bucket) are enough, and a busy place is
    reduced before any shuffle.  Facts without a place (-1) never repeat.
    """
    types = dim_request_detail.select("request_dtl_key", "type")
    secs = elapsed_seconds(F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz"), F.col("open_date"))
    typed = fact.select("location_key", "request_dtl_key", secs.alias("t")).join(types, "request_dtl_key")
    weeks = typed.groupBy("location_key", "type", F.floor(F.col("t") / WEEK_SECONDS).alias("bucket")).agg(
        _count().alias("n"), F.min("t").alias("first_t"), F.max("t").alias("last_t")
    )
    before = weeks.select("location_key", "type", (F.col("bucket") + 1).alias("bucket"), F.col("last_t").alias("before_t"))
    first_repeats = F.coalesce(F.col("first_t") - F.col("before_t") <= WEEK_SECONDS, F.lit(False)).cast("int")
    repeats = F.when(F.col("location_key") == -1, 0).otherwise(F.col("n") - 1 + first_repeats)
    return (
        weeks.join(before, ["location_key", "type", "bucket"], "left")
        .groupBy("type")
        .agg(F.sum("n").cast("bigint").alias("total_requests"), F.sum(repeats).cast("bigint").alias("repeats"))
        .orderBy("type")
    )


def wide_requests(fact: DataFrame, dim_location: DataFrame, dim_request_detail: DataFrame, dim_source: DataFrame,
                  dim_date: DataFrame) -> DataFrame:
    """One flat row per fact with the attributes that dashboards filter and group by."""
    return (
        fact.join(dim_request_detail.select("request_dtl_key", "reason", "type", "department"), "request_dtl_key")
        .join(dim_location.select("location_key", "neighborhood", "street_name1"), "location_key")
        .join(dim_source, "source_key")
        .join(dim_date.select(F.col("date_key").alias("open_date_key"), F.col("day_of_week").alias("open_day_of_week")), "open_date_key")
        .select(
            "request_id", "open_date", "closed_date", "case_status", "on_time", "reason", "type", "department",
            "neighborhood", "street_name1", "source", "open_day_of_week", "open_year",
        )
    )
