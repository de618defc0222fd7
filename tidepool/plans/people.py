"""Jobs over the people export (``people``), with checked column arguments."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.dates import age_years, elapsed_seconds, parse_date, run_stamp
from tidepool.functions.numeric import unit_convert
from tidepool.functions.text import first_token, lowercase, prettify_name
from tidepool.operators.columns import col, prettify_columns, require_columns
from tidepool.operators.nulls import fill_numeric, null_count_column, null_counts, null_row_histogram
from tidepool.operators.ranking import sort_rows
from tidepool.operators.stats import column_summary, describe_column, group_mean, most_frequent
from tidepool.session import use_utc
from tidepool.sources.files import load_checked_csv
from tidepool.sources.tables import read_table

PEOPLE_COLUMNS = [
    "person_id", "name", "birth_name", "height", "bio", "birth_details", "date_of_birth",
    "place_of_birth", "death_details", "date_of_death", "place_of_death", "reason_of_death",
    "spouses_string", "spouses", "divorces", "spouses_with_children", "children",
]


def people_top_first_name(spark: SparkSession, tables_root: str) -> DataFrame:
    """The most common first name (text before the first blank); ties go to
    the smallest name."""
    people = read_table(spark, tables_root, "people")
    return most_frequent(people, first_token(F.col("name")), "first_name", "people")


TOP_FIRST_NAME_SQL = """
SELECT first_name, count(*) AS people
FROM (SELECT CASE WHEN strpos(name, ' ') > 0 THEN substr(name, 1, strpos(name, ' ') - 1) ELSE name END AS first_name
      FROM people WHERE name IS NOT NULL)
GROUP BY first_name ORDER BY people DESC, first_name LIMIT 1
"""


def people_height_by_spouses(
    spark: SparkSession, tables_root: str, value: str = "height", group: str = "spouses"
) -> DataFrame:
    """Mean of ``value`` per ``group`` value; both names are checked first."""
    return group_mean(read_table(spark, tables_root, "people"), value, group, f"avg_{value}")


HEIGHT_BY_SPOUSES_SQL = "SELECT spouses, avg(height) AS avg_height FROM people GROUP BY spouses"


def people_fill_height(spark: SparkSession, tables_root: str, name: str = "height") -> DataFrame:
    """People with missing values of one checked column replaced by 0."""
    return fill_numeric(read_table(spark, tables_root, "people"), name, 0)


FILL_HEIGHT_SQL = "SELECT * REPLACE (coalesce(height, 0) AS height) FROM people"


def people_lowercase_birth_name(spark: SparkSession, tables_root: str, name: str = "birth_name") -> DataFrame:
    """People with one checked text column lower-cased."""
    people = read_table(spark, tables_root, "people")
    require_columns(people, name)
    return people.withColumn(name, lowercase(col(name)))


LOWERCASE_BIRTH_NAME_SQL = "SELECT * REPLACE (lower(birth_name) AS birth_name) FROM people"


def people_describe_height(spark: SparkSession, tables_root: str, name: str = "height") -> DataFrame:
    """count, mean, sample stddev, min and max of one checked column."""
    return describe_column(read_table(spark, tables_root, "people"), name)


DESCRIBE_HEIGHT_SQL = """
SELECT 'count' AS statistic, CAST(count(height) AS DOUBLE) AS value FROM people
UNION ALL SELECT 'mean', avg(height) FROM people
UNION ALL SELECT 'stddev', stddev_samp(height) FROM people
UNION ALL SELECT 'min', CAST(min(height) AS DOUBLE) FROM people
UNION ALL SELECT 'max', CAST(max(height) AS DOUBLE) FROM people
"""


def people_null_height(spark: SparkSession, tables_root: str, name: str = "height") -> DataFrame:
    """Number of nulls in one checked column."""
    return null_count_column(read_table(spark, tables_root, "people"), name)


NULL_HEIGHT_SQL = "SELECT CAST(count(*) FILTER (WHERE height IS NULL) AS BIGINT) AS null_count FROM people"


def people_null_counts(spark: SparkSession, tables_root: str) -> DataFrame:
    """Nulls per column of the people table, zero counts included."""
    return null_counts(read_table(spark, tables_root, "people"))


def null_profile_sql(table: str, columns: list[str], with_table: bool = False) -> str:
    """DuckDB SQL counting nulls per column, one row per column."""
    prefix = f"'{table}' AS table_name, " if with_table else ""
    parts = [
        f"SELECT {prefix}'{c}' AS column_name, CAST(count(*) FILTER (WHERE \"{c}\" IS NULL) AS BIGINT) AS null_count "
        f"FROM {table}"
        for c in columns
    ]
    return "\nUNION ALL ".join(parts)


NULL_COUNTS_SQL = null_profile_sql("people", PEOPLE_COLUMNS)


# The declared seventeen-column people layout, in file order.
PEOPLE_SCHEMA = (
    "person_id string, name string, birth_name string, height int, bio string, birth_details string, "
    "date_of_birth string, place_of_birth string, death_details string, date_of_death string, "
    "place_of_death string, reason_of_death string, spouses_string string, spouses int, divorces int, "
    "spouses_with_children int, children int"
)


def people_checked_load(spark: SparkSession, csv_path: str, sep: str = ",") -> DataFrame:
    """Load people from a CSV file with a header, refusing a path without the
    ``.csv`` suffix before anything is read."""
    return load_checked_csv(spark, csv_path, PEOPLE_SCHEMA, sep=sep)


PEOPLE_SQL = "SELECT * FROM people"


def people_age_years(spark: SparkSession, tables_root: str, as_of: str | None = None) -> DataFrame:
    """Fractional age in years (absolute days / 365) at death, or at ``as_of``
    (default today) when there is no readable death date; dates are
    ``dd.MM.yyyy`` text and an unreadable birth date gives null."""
    people = read_table(spark, tables_root, "people")
    born = parse_date(F.col("date_of_birth"), "dd.MM.yyyy")
    died = parse_date(F.col("date_of_death"), "dd.MM.yyyy")
    return people.select(
        "person_id",
        "date_of_birth",
        "date_of_death",
        age_years(born, died, as_of).alias("age_years"),
    )


_DMY = "CASE WHEN regexp_full_match({c}, '[0-9]{{2}}\\.[0-9]{{2}}\\.[0-9]{{4}}') THEN CAST(try_strptime({c}, '%d.%m.%Y') AS DATE) END"

AGE_YEARS_SQL = f"""
SELECT person_id, date_of_birth, date_of_death,
       abs(datediff('day', {_DMY.format(c='date_of_birth')},
                    coalesce({_DMY.format(c='date_of_death')}, current_date))) / 365.0
         AS age_years
FROM people
"""


def people_height_feet(spark: SparkSession, tables_root: str) -> DataFrame:
    """Height converted from centimetres to feet (factor 0.0328)."""
    people = read_table(spark, tables_root, "people")
    return people.select("person_id", "height", unit_convert(F.col("height")).alias("height_feet"))


HEIGHT_FEET_SQL = "SELECT person_id, height, height * 0.0328 AS height_feet FROM people"


def people_nulls_per_row(spark: SparkSession, tables_root: str) -> DataFrame:
    """How many people rows have 0, 1, 2, ... empty fields."""
    return null_row_histogram(read_table(spark, tables_root, "people"))


NULLS_PER_ROW_SQL = (
    "SELECT CAST("
    + " + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in PEOPLE_COLUMNS)
    + " AS INTEGER) AS nulls_in_row, count(*) AS rows FROM people GROUP BY 1"
)


def people_pretty_columns(spark: SparkSession, tables_root: str) -> DataFrame:
    """The people table with display column names: ``birth_name`` becomes ``Birth name``."""
    return prettify_columns(read_table(spark, tables_root, "people"))


PRETTY_COLUMNS_SQL = "SELECT " + ", ".join(
    f'"{c}" AS "{prettify_name(c)}"' for c in PEOPLE_COLUMNS
) + " FROM people"


def people_by_first_name(spark: SparkSession, tables_root: str) -> DataFrame:
    """Every person with their first name, in ascending first-name order
    (nulls first, then by id), as a globally sorted table."""
    people = read_table(spark, tables_root, "people")
    named = people.select("person_id", "name", first_token(F.col("name")).alias("first_name"))
    return sort_rows(named, ["first_name", "person_id"])


BY_FIRST_NAME_SQL = """
SELECT person_id, name,
       CASE WHEN strpos(name, ' ') > 0 THEN substr(name, 1, strpos(name, ' ') - 1) ELSE name END AS first_name
FROM people ORDER BY first_name NULLS FIRST, person_id
"""


def people_birth_dates(spark: SparkSession, tables_root: str, pattern: str = "dd.MM.yyyy") -> DataFrame:
    """Birth and death dates parsed from text; year-only, unpadded, impossible
    or prefixed text gives null, so unreadable dates stay visible."""
    people = read_table(spark, tables_root, "people")
    return people.select(
        "person_id",
        "date_of_birth",
        parse_date(F.col("date_of_birth"), pattern).alias("birth_date"),
        "date_of_death",
        parse_date(F.col("date_of_death"), pattern).alias("death_date"),
    )


BIRTH_DATES_SQL = f"""
SELECT person_id, date_of_birth, {_DMY.format(c='date_of_birth')} AS birth_date,
       date_of_death, {_DMY.format(c='date_of_death')} AS death_date
FROM people
"""


def people_column_summary(
    spark: SparkSession, tables_root: str, columns: Sequence[str] = ("name", "height", "birth_details", "date_of_birth")
) -> DataFrame:
    """Summary statistics of chosen people columns, text and numeric side by side."""
    return column_summary(read_table(spark, tables_root, "people"), columns)


def people_run_stamp(spark: SparkSession, tables_root: str, start: datetime | None = None, now: datetime | None = None) -> DataFrame:
    """Every person with the start of this run and the seconds it has been running, to tell loads apart.

    The run starts with the Spark application unless ``start`` is given. Times
    given here carry their time zone.
    """
    use_utc(spark)
    start = start or datetime.fromtimestamp(spark.sparkContext.startTime / 1000, UTC)
    stamp = run_stamp(start)
    return read_table(spark, tables_root, "people").select(
        "person_id",
        stamp["run_ts"].alias("run_time"),
        stamp["run_date"].alias("run_date"),
        stamp["run_epoch"].alias("run_epoch"),
        elapsed_seconds(stamp["run_ts"], now or datetime.now(UTC)).alias("elapsed_seconds"),
    )
