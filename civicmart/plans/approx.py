"""Estimates from mergeable sketches and samples.

Each estimate is an aggregate that Spark combines map-side: every task builds a
small sketch of its rows and only sketches are shuffled, so the cost of an
estimate does not grow with the number of distinct values.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.functions import elapsed_seconds
from civicmart.operators import hash_sample
from civicmart.sources.store import TableStore

CASE_SKETCHES = "case_sketches"
SKETCH_LG_ENTRIES = 14


def approx_distinct_streets_by_neighborhood(stage: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct street texts per neighborhood from a HyperLogLog sketch.

    With 2^14 registers the relative error is about 0.8%; below a few hundred
    values the sketch holds the hashed values themselves, so rounding its
    estimate gives the exact count.  Sketches skip empty strings, so every street
    is counted behind a fixed letter.
    """
    return stage.groupBy("neighborhood").agg(
        F.round(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("s"), F.col("location_street_name")), lg_k))).cast("double").alias(
            "approx_streets"
        )
    )


def approx_distinct_cases_by_export_year(feed: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Lines and estimated distinct case numbers per export year."""
    return feed.groupBy("export_year").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.approx_count_distinct("case_enquiry_id", rsd).cast("double").alias("approx_cases"),
    )


def keep_case_sketches(store: TableStore, feed: DataFrame, years: Iterable[int]) -> DataFrame:
    """The table ``case_sketches`` of ``store``: one theta sketch of case numbers per export year.

    Only years that the table lacks are read from the feed, so a new export costs one pass
    over its own lines.
    """
    kept = set()
    if store.exists(f"_tables/{CASE_SKETCHES}.json"):
        kept = {row.export_year for row in store.read(CASE_SKETCHES).select("export_year").collect()}
    lacking = sorted(set(years) - kept)
    if lacking:
        # sketches skip empty strings, so every case number is counted behind a fixed letter
        cases = F.theta_sketch_agg(F.concat(F.lit("c"), F.col("case_enquiry_id")), SKETCH_LG_ENTRIES)
        new = feed.where(F.col("export_year").isin(lacking)).groupBy("export_year").agg(cases.alias("cases"))
        store.append(new, CASE_SKETCHES)
    return store.read(CASE_SKETCHES)


def export_overlap_estimates(sketches: DataFrame, years: Iterable[int]) -> DataFrame:
    """Estimated cases that two yearly exports share, and cases in either, for each two years.

    A sketch holds up to 2^14 case numbers, and up to that size counts are exact.  Beyond it
    the standard error of both counts is at most about 0.8% of the cases in either export.
    """
    later = sketches.select(F.col("export_year").alias("later_year"), F.col("cases").alias("later_cases"))
    pairs = sketches.withColumn("later_year", F.explode(F.array(*map(F.lit, years)))).where("later_year > export_year")
    return pairs.join(later, "later_year").select(
        "export_year", "later_year",
        F.theta_sketch_estimate(F.theta_intersection("cases", "later_cases")).alias("cases_in_both"),
        F.theta_sketch_estimate(F.theta_union("cases", "later_cases", SKETCH_LG_ENTRIES)).alias("cases_in_either"),
    )


def approx_resolution_percentiles_by_type(fact: DataFrame, dim_request_detail: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th-percentile hours to close per request type.

    Every task summarises its facts of a type in a quantile sketch, and the sketches are
    merged; the rank error is about 1/``accuracy`` of the group size.
    """
    closed = fact.where(F.col("closed_date").isNotNull()).select(
        "request_dtl_key", (elapsed_seconds(F.col("open_date"), F.col("closed_date")) / 3600.0).alias("hours")
    )
    typed = closed.join(dim_request_detail.select("request_dtl_key", "type"), "request_dtl_key")
    return typed.groupBy("type").agg(
        F.count(F.lit(1)).cast("bigint").alias("closed_requests"),
        F.percentile_approx("hours", 0.5, accuracy).alias("p50_hours"),
        F.percentile_approx("hours", 0.9, accuracy).alias("p90_hours"),
    )


def approx_heavy_streets(stage: DataFrame, share: float = 0.01, max_tracked: int = 10000) -> DataFrame:
    """Streets holding at least ``share`` of all rows, with estimated counts.

    A frequent-items sketch (``approx_top_k``) tracks up to ``max_tracked``
    candidates per task and merges across tasks; its count error is a small
    fraction of the row total (far below a tenth of ``share``).  Streets are
    reported when the estimate reaches 95% of the threshold, which keeps every
    street at or above it and none well below it.
    """
    capacity = int(2 / share) + 1
    sketch = stage.agg(
        F.expr(f"approx_top_k(location_street_name, {capacity}, {max_tracked})").alias("top"),
        F.count(F.lit(1)).alias("n"),
    )
    items = sketch.select("n", F.explode("top").alias("t")).select(
        "n", F.col("t.item").alias("location_street_name"), F.col("t.count").cast("double").alias("approx_requests")
    )
    return items.where(
        F.col("location_street_name").isNotNull() & (F.col("approx_requests") >= F.lit(0.95 * share) * F.col("n"))
    ).select("location_street_name", "approx_requests")


def sampled_sla_compliance(fact: DataFrame, dim_request_detail: DataFrame, seed: int, fraction: float = 0.01) -> DataFrame:
    """On-time share per department estimated from a Bernoulli sample of facts.

    The sample is a hash of the fact id and the seed, so a seed always selects
    the same facts however the data is laid out.
    """
    sample = hash_sample(fact.select("request_id", "request_dtl_key", "on_time"), "request_id", fraction, seed)
    per_key = sample.groupBy("request_dtl_key").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.coalesce(F.col("on_time") == "ONTIME", F.lit(False))).alias("on")
    )
    depts = dim_request_detail.select("request_dtl_key", F.upper("department").alias("department"))
    grouped = per_key.join(depts, "request_dtl_key").groupBy("department").agg(
        F.sum("n").cast("bigint").alias("sampled"), F.sum("on").alias("on")
    )
    return grouped.select("department", "sampled", (F.col("on") * 100.0 / F.col("sampled")).alias("est_rate"))
