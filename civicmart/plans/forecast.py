"""Expected request volume of the coming year, for staffing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A year counts half as much for a department's level as the year after it.
YEAR_WEIGHT = 0.5
# A department's seasons are drawn towards the city's as if it had this many more requests.
SEASON_PRIOR = 24.0


def department_volume_forecast(fact: DataFrame, request_detail: DataFrame, year: int = 2024) -> DataFrame:
    """(department, month, predicted_requests) for every month of ``year``, learned from
    the facts opened in earlier years only.

    The prediction is the department's yearly level, recent years weighing more, times
    the month's share of its requests.  Years before its first request don't count.
    """
    monthly = fact.where(F.col("open_year") < year).groupBy("request_dtl_key", "open_year", F.month("open_date").alias("month")).count()
    named = monthly.join(request_detail.select("request_dtl_key", F.upper("department").alias("department")), "request_dtl_key")
    counts = named.groupBy("department", "open_year", "month").agg(F.sum("count").alias("n"))

    weight = F.pow(F.lit(YEAR_WEIGHT), F.lit(year - 1) - F.col("open_year"))
    all_weights = (1 - F.pow(F.lit(YEAR_WEIGHT), F.lit(year) - F.min("open_year"))) / (1 - YEAR_WEIGHT)
    levels = counts.groupBy("department").agg(F.sum("n").alias("total"), (F.sum(F.col("n") * weight) / all_weights).alias("level"))
    own = counts.groupBy("department", "month").agg(F.sum("n").alias("own_n"))
    # at most twelve rows
    city = own.groupBy("month").agg(F.sum("own_n").alias("city_n"))
    seasons = city.select("month", (F.col("city_n") / F.sum("city_n").over(Window.partitionBy())).alias("city_share"))
    grid = levels.select("*", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    share = (F.coalesce("own_n", F.lit(0)) + SEASON_PRIOR * F.coalesce("city_share", F.lit(0.0))) / (F.col("total") + SEASON_PRIOR)
    return grid.join(seasons, "month", "left").join(own, ["department", "month"], "left").select(
        "department", "month", (F.col("level") * share).alias("predicted_requests")
    )
