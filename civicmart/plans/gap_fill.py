"""Missing neighborhoods and zip codes, completed from other requests at the same address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def location_gap_fill(stage: DataFrame) -> DataFrame:
    """(case_stg_id, neighborhood, location_zipcode) for stage rows that lack a value and can
    be completed.

    A row takes what it lacks from the most frequent pair of both values at its street,
    among pairs that agree with the value it has; ties go to the smaller neighborhood, then
    zip code.  Empty text counts as missing.  Pairs are counted before anything is joined, so
    the busiest address is one row on that side.
    """
    filled = lambda c: F.when(F.col(c) != "", F.col(c))
    rows = stage.select(
        "case_stg_id", filled("location_street_name").alias("street"),
        filled("neighborhood").alias("has_neighborhood"), filled("location_zipcode").alias("has_zip"),
    ).where("street is not null")
    pairs = rows.dropna().groupBy("street", F.col("has_neighborhood").alias("n"), F.col("has_zip").alias("z")).count()
    best = F.min_by(F.struct("n", "z"), F.struct(-F.col("count"), "n", "z")).alias("best")
    # one row per street, per street and neighborhood, and per street and zip code
    donors = pairs.groupingSets([["street"], ["street", "n"], ["street", "z"]], "street", "n", "z").agg(best)
    lacking = rows.where("has_neighborhood is null or has_zip is null")
    same = (
        (lacking["street"] == donors["street"]) & lacking["has_neighborhood"].eqNullSafe(donors["n"])
        & lacking["has_zip"].eqNullSafe(donors["z"])
    )
    return lacking.join(donors, same).select(
        "case_stg_id", F.col("best.n").alias("neighborhood"), F.col("best.z").alias("location_zipcode")
    )
