"""Load checks: counts, reconciliation, unknown and orphan keys, declared-rule
violations, raw-feed validation and profiling.

Parquet enforces no primary key, NOT NULL or length limit, so these checks are
how a load proves its tables keep the declared rules.  Each one is a single
aggregate pass (``count_if`` per rule), never one job per rule.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmart.functions import parse_timestamp
from civicmart.operators.few import join_few
from civicmart.plans.facts import FACT_KEY_COLUMNS
from civicmart.plans.stage import STAGE_LENGTH_LIMITS
from civicmart.sources.raw import FEED_TEXT_COLUMNS


def _stack(pairs: Sequence[tuple[str, Column]], name_col: str, value_col: str) -> Column:
    """One struct per pair, exploded later into (name, value) rows."""
    return F.explode(
        F.array(*[F.struct(F.lit(n).alias(name_col), v.alias(value_col)) for n, v in pairs])
    )


def _unpivot_counts(counts_row: DataFrame, names: Sequence[str], name_col: str, value_col: str) -> DataFrame:
    exploded = counts_row.select(_stack([(n, F.col(n)) for n in names], name_col, value_col).alias("kv"))
    return exploded.select(F.col(f"kv.{name_col}").alias(name_col), F.col(f"kv.{value_col}").alias(value_col))


def table_row_counts(stage: DataFrame, dim_request_detail: DataFrame, dim_location: DataFrame, fact: DataFrame) -> DataFrame:
    def one(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )

    return (
        one("stage", stage)
        .unionByName(one("dim_request_detail", dim_request_detail))
        .unionByName(one("dim_location", dim_location))
        .unionByName(one("fact_requests", fact))
    )


def fact_rows_per_year(fact: DataFrame) -> DataFrame:
    return fact.groupBy("open_year").agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).orderBy("open_year")


def load_reconciliation(stage: DataFrame, fact: DataFrame, first_open: dt.datetime, end_open: dt.datetime) -> DataFrame:
    """Stage rows = fact rows + rows dropped for each reason."""
    o = F.col("open_dt")
    stage_counts = stage.agg(
        F.count(F.lit(1)).alias("stage"),
        F.count_if(o.isNull()).alias("dropped_no_open_time"),
        F.count_if(o < F.lit(first_open).cast("timestamp_ntz")).alias(f"dropped_before_{first_open.year}"),
        F.count_if(o >= F.lit(end_open).cast("timestamp_ntz")).alias(f"dropped_after_{end_open.year - 1}"),
    )
    names = ["stage", "dropped_no_open_time", f"dropped_before_{first_open.year}", f"dropped_after_{end_open.year - 1}"]
    stage_rows = _unpivot_counts(stage_counts, names, "item", "row_count")
    fact_rows = fact.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("fact").alias("item"), "row_count")
    return stage_rows.unionByName(fact_rows).select("item", F.col("row_count").cast("bigint"))


def unknown_key_counts(fact: DataFrame) -> DataFrame:
    """Facts whose key fell back to the unknown member, per key column."""
    counts = fact.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(k) == -1).alias(k) for k in FACT_KEY_COLUMNS],
    )
    rows = counts.select("__rows", _stack([(k, F.col(k)) for k in FACT_KEY_COLUMNS], "key_name", "n").alias("kv"))
    return rows.select(
        F.col("kv.key_name").alias("key_name"),
        F.col("kv.n").cast("bigint").alias("unknown_rows"),
        (F.col("kv.n") / F.col("__rows")).cast("double").alias("share"),
    )


def orphan_keys(fact: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """Fact key values with no row in their dimension, counted per key column.

    ``dims`` maps ``date``, ``time``, ``location``, ``request_detail`` and
    ``source`` to dimensions that include their unknown rows.  Facts are first
    reduced to (key column, value, count), so each anti-join sees distinct key
    values only; the date and time dimensions have a fixed size.
    """
    key_dim = {
        "open_date_key": ("date", "date_key"), "sla_date_key": ("date", "date_key"),
        "close_date_key": ("date", "date_key"), "open_time_key": ("time", "time_key"),
        "sla_time_key": ("time", "time_key"), "close_time_key": ("time", "time_key"),
        "request_dtl_key": ("request_detail", "request_dtl_key"),
        "source_key": ("source", "source_key"), "location_key": ("location", "location_key"),
    }
    values = fact.select(
        _stack([(k, F.col(k).cast("bigint")) for k in FACT_KEY_COLUMNS], "key_name", "value").alias("kv")
    ).select("kv.key_name", "kv.value").groupBy("key_name", "value").agg(F.count(F.lit(1)).alias("n"))
    known = None
    for key, (dim_name, dim_key) in key_dim.items():
        part = dims[dim_name].select(F.lit(key).alias("key_name"), F.col(dim_key).cast("bigint").alias("value"))
        known = part if known is None else known.unionByName(part)
    orphans = values.join(known, ["key_name", "value"], "left_anti").groupBy("key_name").agg(
        F.sum("n").alias("orphans")
    )
    names = fact.sparkSession.createDataFrame([(k,) for k in FACT_KEY_COLUMNS], "key_name string")
    return names.join(orphans, "key_name", "left").select(
        "key_name", F.coalesce(F.col("orphans"), F.lit(0)).cast("bigint").alias("orphans")
    )


def district_code_coverage(
    stage: DataFrame, police: DataFrame, fire: DataFrame, works: DataFrame, council: DataFrame
) -> DataFrame:
    """Distinct district codes used by stage rows and whether each list has them.

    Stage rows are reduced to (lookup, code, count) first; the lists are tiny and
    fixed, so they are broadcast.
    """
    used = (
        stage.select(
            _stack(
                [("police", F.col("police_district")), ("fire", F.col("fire_district")),
                 ("works", F.col("pwd_district")), ("council", F.col("city_council_district"))],
                "lookup", "code",
            ).alias("kv")
        )
        .select("kv.lookup", "kv.code")
        .where(F.col("code").isNotNull() & (F.col("code") != ""))
        .groupBy("lookup", "code")
        .agg(F.count(F.lit(1)).cast("bigint").alias("requests"))
    )
    as_int = F.when(F.col("code").rlike(r"^[0-9]+\z"), F.col("code").try_cast("int"))
    listed = (
        police.select(F.lit("police").alias("l_lookup"), F.col("police_district").cast("string").alias("l_text"),
                      F.lit(None).cast("int").alias("l_num"))
        .unionByName(works.select(F.lit("works").alias("l_lookup"), F.col("pwd_district").cast("string").alias("l_text"),
                                  F.lit(None).cast("int").alias("l_num")))
        .unionByName(fire.select(F.lit("fire").alias("l_lookup"), F.lit(None).cast("string").alias("l_text"),
                                 F.col("fire_district").cast("int").alias("l_num")))
        .unionByName(council.select(F.lit("council").alias("l_lookup"), F.lit(None).cast("string").alias("l_text"),
                                    F.col("city_council_district").cast("int").alias("l_num")))
        .distinct()
    )
    keyed = used.withColumn("num", as_int)
    matched = keyed.join(
        F.broadcast(listed),
        (keyed["lookup"] == listed["l_lookup"])
        & ((keyed["code"] == listed["l_text"]) | (keyed["num"] == listed["l_num"])),
        "left",
    )
    return matched.groupBy("lookup", "code", "requests").agg(
        F.max(F.col("l_lookup").isNotNull()).alias("listed")
    ).select("lookup", "code", "listed", "requests").orderBy("lookup", "code")


def stage_constraint_violations(stage: DataFrame, limits: Mapping[str, int] = STAGE_LENGTH_LIMITS) -> DataFrame:
    """Length, NOT NULL and duplicate-key violations of the stage table."""
    lengths = stage.agg(
        *[F.count_if(F.length(F.col(c)) > limit).alias(c) for c, limit in limits.items()],
        F.count_if(F.col("case_stg_id").isNull()).alias("__nulls"),
    )
    length_rows = _unpivot_counts(lengths, list(limits), "column_name", "violations").select(
        F.lit("length").alias("rule"), "column_name", F.col("violations").cast("bigint")
    )
    null_rows = lengths.select(
        F.lit("not_null").alias("rule"), F.lit("case_stg_id").alias("column_name"),
        F.col("__nulls").cast("bigint").alias("violations"),
    )
    dup = (
        stage.where(F.col("case_stg_id").isNotNull())
        .groupBy("case_stg_id").agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations"))
        .select(F.lit("duplicate_key").alias("rule"), F.lit("case_stg_id").alias("column_name"), "violations")
    )
    return length_rows.unionByName(null_rows).unionByName(dup)


def table_rule_violations(
    table_name: str,
    df: DataFrame,
    key: Sequence[str],
    not_null: Sequence[str] = (),
    lengths: Mapping[str, int] | None = None,
    allowed: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Rows of one table breaking its declared rules, one row per (rule, column).

    Rules: ``duplicate_key`` (rows whose key occurs more than once), ``not_null``
    (key columns included), ``length`` (characters over the limit) and
    ``allowed_value`` (non-NULL values outside the allowed set).
    """
    lengths = lengths or {}
    allowed = allowed or {}
    checks: list[tuple[str, str, Column]] = []
    for c in dict.fromkeys([*key, *not_null]):
        checks.append(("not_null", c, F.count_if(F.col(c).isNull())))
    for c, n in lengths.items():
        checks.append(("length", c, F.count_if(F.length(F.col(c)) > n)))
    for c, values in allowed.items():
        checks.append(("allowed_value", c, F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(list(values)))))
    agg = df.agg(*[m.alias(f"__{i}") for i, (_, _, m) in enumerate(checks)])
    rows = agg.select(
        F.explode(F.array(*[
            F.struct(F.lit(r).alias("rule"), F.lit(c).alias("column_name"), F.col(f"__{i}").cast("bigint").alias("violations"))
            for i, (r, c, _) in enumerate(checks)
        ])).alias("kv")
    ).select("kv.*")
    dup = (
        df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations"))
        .select(F.lit("duplicate_key").alias("rule"), F.lit(",".join(key)).alias("column_name"), "violations")
    )
    return rows.unionByName(dup).select(F.lit(table_name).alias("table_name"), "rule", "column_name", "violations")


def status_close_consistency(stage: DataFrame) -> DataFrame:
    has_close = F.col("closed_dt").isNotNull()
    return (
        stage.groupBy(F.col("case_status").alias("status"), has_close.alias("has_close"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.count_if(has_close & F.col("open_dt").isNotNull() & (F.col("closed_dt") < F.col("open_dt")))
            .cast("bigint").alias("close_before_open"),
        )
        .orderBy(F.asc_nulls_first("status"), "has_close")
    )


def export_repeat_report(feed: DataFrame) -> DataFrame:
    """Per export year: lines, distinct cases, exact repeated lines and cases
    that also appear in another year's export.

    Lines are first compared by a hash, and only those whose hash occurs again are
    then counted by all their columns (a hot line collapses in the map-side combine).
    Cross-year cases come from one aggregate per case number and year.
    """
    cols = feed.columns
    lines = feed.where("export_year is not null").groupBy("export_year").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("case_enquiry_id").alias("distinct_cases")
    )
    hashed = feed.withColumn("line_hash", F.xxhash64(*cols))
    again = hashed.groupBy("line_hash").count().where(F.col("count") > 1).select("line_hash")
    repeats = join_few(hashed, again, ["line_hash"], "left_semi").groupBy(*cols).count().groupBy("export_year").agg(
        F.sum(F.col("count") - 1).alias("repeats")
    )
    case_years = feed.groupBy("case_enquiry_id", "export_year").agg(F.lit(1).alias("one"))
    spread = case_years.groupBy("case_enquiry_id").agg(F.count(F.lit(1)).alias("years"))
    shared = (
        case_years.join(spread.where(F.col("years") > 1), "case_enquiry_id")
        .groupBy("export_year").agg(F.count(F.lit(1)).alias("cases_in_other_years"))
    )
    return (
        lines.join(repeats, "export_year", "left")
        .join(shared, "export_year", "left")
        .select(
            "export_year",
            F.col("lines").cast("bigint"),
            F.col("distinct_cases").cast("bigint"),
            F.coalesce("repeats", F.lit(0)).cast("bigint").alias("exact_repeats"),
            F.coalesce("cases_in_other_years", F.lit(0)).cast("bigint").alias("cases_in_other_years"),
        )
        .orderBy("export_year")
    )


def feed_column_profile(feed: DataFrame, columns: Sequence[str] = FEED_TEXT_COLUMNS) -> DataFrame:
    """Per raw column: rows, NULLs, blanks, longest value, distinct values.

    The feed is unpivoted to (column, value) and reduced to distinct values with
    their counts first; repeated values collapse map-side, so one pass and two
    shuffles of distinct values cover all columns.
    """
    pairs = feed.select(_stack([(c, F.col(c)) for c in columns], "column_name", "value").alias("kv")).select(
        "kv.column_name", "kv.value"
    )
    per_value = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    blank = F.col("value").isNotNull() & (F.trim(F.col("value")) == "")
    return (
        per_value.groupBy("column_name")
        .agg(
            F.sum("n").cast("bigint").alias("rows"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_count"),
            F.coalesce(F.sum(F.when(blank, F.col("n"))), F.lit(0)).cast("bigint").alias("blank_count"),
            F.max(F.length("value")).cast("int").alias("max_length"),
            F.count("value").cast("bigint").alias("distinct_count"),
        )
        .orderBy("column_name")
    )


VALIDATION_RULES = (
    "open_dt_unparsed", "open_dt_out_of_range", "closed_before_open", "coordinate_invalid", "case_id_invalid",
)


def _coordinate_invalid(c: Column) -> Column:
    t = F.trim(c)
    return t.isNull() | F.trim(c).try_cast("decimal(10,7)").isNull()


def feed_rule_flags(feed: DataFrame, first_open: dt.datetime, end_open: dt.datetime) -> DataFrame:
    """Raw lines with one boolean column per validation rule (values trimmed first)."""
    opened = parse_timestamp(F.col("open_dt"))
    closed = parse_timestamp(F.col("closed_dt"))
    return feed.select(
        "*",
        opened.isNull().alias("open_dt_unparsed"),
        F.coalesce(
            (opened < F.lit(first_open).cast("timestamp_ntz")) | (opened >= F.lit(end_open).cast("timestamp_ntz")),
            F.lit(False),
        ).alias("open_dt_out_of_range"),
        F.coalesce(closed < opened, F.lit(False)).alias("closed_before_open"),
        (_coordinate_invalid(F.col("latitude")) | _coordinate_invalid(F.col("longitude"))).alias("coordinate_invalid"),
        (~F.coalesce(F.trim(F.col("case_enquiry_id")).rlike(r"^[0-9]{1,18}\z"), F.lit(False))).alias(
            "case_id_invalid"
        ),
    )
