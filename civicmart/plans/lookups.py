"""District lookups: the four published code lists and the ward/precinct pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.functions import first_digit_run_int, parse_int_code


def police_districts(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("police_district").cast("string"), F.col("name").cast("string"))


def fire_districts(rows: DataFrame) -> DataFrame:
    return rows.select(
        F.col("fire_district").cast("int"), F.col("division").cast("string"), F.col("name").cast("string")
    )


def public_works_districts(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("pwd_district").cast("string"), F.col("name").cast("string"))


def council_districts(rows: DataFrame) -> DataFrame:
    return rows.select(
        F.col("city_council_district").cast("int"),
        F.col("name").cast("string"),
        F.col("councilor").cast("string"),
    )


def district_lookups(police: DataFrame, fire: DataFrame, works: DataFrame, council: DataFrame) -> DataFrame:
    """The four lists as one table keyed by (lookup, code); codes as text."""
    none = F.lit(None).cast("string")
    return (
        police.select(F.lit("police").alias("lookup"), F.col("police_district").cast("string").alias("code"),
                      "name", none.alias("division"), none.alias("councilor"))
        .unionByName(fire.select(F.lit("fire").alias("lookup"), F.col("fire_district").cast("string").alias("code"),
                                 "name", F.col("division").cast("string").alias("division"), none.alias("councilor")))
        .unionByName(works.select(F.lit("works").alias("lookup"), F.col("pwd_district").cast("string").alias("code"),
                                  "name", none.alias("division"), none.alias("councilor")))
        .unionByName(council.select(F.lit("council").alias("lookup"),
                                    F.col("city_council_district").cast("string").alias("code"),
                                    "name", none.alias("division"), F.col("councilor").cast("string").alias("councilor")))
    )


def electoral_divisions(stage: DataFrame) -> DataFrame:
    """Distinct (ward, precinct) pairs seen in stage, both read as numbers and
    both present.  ``'Ward 3'``, ``'03'`` and ``'3'`` are all ward 3."""
    return (
        stage.select(
            first_digit_run_int(F.col("ward")).alias("ward"),
            parse_int_code(F.col("precinct")).alias("precinct"),
        )
        .where(F.col("ward").isNotNull() & F.col("precinct").isNotNull())
        .distinct()
    )
