"""The passenger-list report: mean age overall and per sex."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.chances import held_out_chance
from tidepool.operators.columns import require_columns
from tidepool.sources.files import read_csv_inferred
from tidepool.sources.tables import read_table


def age_by_sex(passengers: DataFrame) -> DataFrame:
    """One ``all`` row with the mean of every known age, then one row per sex.

    A single rollup computes both levels in one pass; ``grouping`` tells the
    overall row from a group whose sex is null.
    """
    require_columns(passengers, "age", "sex")
    rolled = passengers.rollup("sex").agg(F.avg("age").cast("double").alias("avg_age"), F.grouping("sex").alias("_g"))
    return rolled.select(
        F.when(F.col("_g") == 1, F.lit("all")).otherwise(F.lit("sex")).alias("scope"),
        F.col("sex"),
        F.col("avg_age"),
    )


def passenger_age_report(spark: SparkSession, csv_path: str) -> DataFrame:
    """Read the passenger CSV (header, inferred types), drop ``body``, report ages."""
    passengers = read_csv_inferred(spark, csv_path).drop("body")
    return age_by_sex(passengers)


AGE_BY_SEX_SQL = """
SELECT 'all' AS scope, CAST(NULL AS VARCHAR) AS sex, avg(age) AS avg_age FROM passengers
UNION ALL
SELECT 'sex', sex, avg(age) FROM passengers GROUP BY sex
"""


def passengers_survival_chance(spark: SparkSession, tables_root: str) -> DataFrame:
    """How likely each passenger was to survive, learnt only from passengers of other groups.

    Passengers fall into five groups by their id. Sex, class, age band and company on board
    count; the boat and the body number, which record the outcome, don't.
    """
    people = read_table(spark, tables_root, "passengers")
    age = F.when(F.col("age") < 13, "child").when(F.col("age") < 50, "adult").when(F.col("age") >= 50, "older")
    company = F.least(F.coalesce("sibsp", F.lit(0)) + F.coalesce("parch", F.lit(0)), F.lit(4)) > 3
    found = held_out_chance(people, "survived", F.pmod("passenger_id", F.lit(5)), [F.col("sex"), F.col("pclass"), age, company])
    return found.select("passenger_id", "survived", "chance")
