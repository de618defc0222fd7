"""Jobs over the shop's invoice lines (``retail_lines``)."""

from __future__ import annotations

from collections.abc import Mapping

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.dates import (
    date_parts,
    epoch_seconds,
    format_timestamp,
    from_utc,
    parse_timestamp,
    to_utc,
)
from tidepool.operators.baskets import basket_rules
from tidepool.operators.catalog import create_database, lookup, qualified, save_bucketed_table
from tidepool.operators.layout import partition_profile, repartition_by_key, repartition_even
from tidepool.operators.nulls import replace_values
from tidepool.operators.ranking import fifths
from tidepool.operators.stats import summary_stats
from tidepool.operators.upkeep import compact, ingest_partitioned, partition_files, read_history, vacuum
from tidepool.session import use_utc, work_path
from tidepool.sources.files import parquet_round_trip, read_csv_inferred
from tidepool.sources.tables import read_table

INVOICE_DATE_PATTERN = "M/d/yyyy H:mm"


def _lines(spark: SparkSession, tables_root: str) -> DataFrame:
    return read_table(spark, tables_root, "retail_lines")


def retail_country_totals(spark: SparkSession, tables_root: str) -> DataFrame:
    """Per country: invoice lines, total quantity, revenue and mean unit price.

    One pass with map-side partial aggregation, so the country holding most
    lines is pre-summed on every partition before the shuffle.
    """
    return (
        _lines(spark, tables_root)
        .groupBy("country")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.sum("quantity").cast("long").alias("total_quantity"),
            F.sum(F.col("quantity") * F.col("unit_price")).alias("revenue"),
            F.avg("unit_price").alias("avg_unit_price"),
        )
    )


COUNTRY_TOTALS_SQL = """
SELECT country, count(*) AS line_count, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       sum(quantity * unit_price) AS revenue, avg(unit_price) AS avg_unit_price
FROM retail_lines GROUP BY country
"""


def invoice_pairs(lines: DataFrame) -> DataFrame:
    """Distinct (invoice_no, invoice_date) pairs with the parsed wall-clock time."""
    pairs = lines.select("invoice_no", "invoice_date").distinct()
    return pairs.withColumn("_ts", parse_timestamp(F.col("invoice_date"), INVOICE_DATE_PATTERN))


def retail_invoice_times(spark: SparkSession, tables_root: str) -> DataFrame:
    """Invoice date text as a UTC timestamp, epoch seconds and standard text."""
    use_utc(spark)
    pairs = invoice_pairs(_lines(spark, tables_root))
    return pairs.select(
        "invoice_no",
        "invoice_date",
        F.col("_ts").alias("invoice_ts"),
        epoch_seconds(F.col("_ts")).alias("epoch_seconds"),
        format_timestamp(F.col("_ts")).alias("time_text"),
    )


_PAIRS_SQL = """
SELECT DISTINCT invoice_no, invoice_date,
       CAST(try_strptime(invoice_date, '%-m/%-d/%Y %-H:%M') AS TIMESTAMP) AS ts
FROM retail_lines
"""

INVOICE_TIMES_SQL = f"""
WITH p AS ({_PAIRS_SQL})
SELECT invoice_no, invoice_date, ts AS invoice_ts, CAST(epoch(ts) AS BIGINT) AS epoch_seconds,
       strftime(ts, '%Y-%m-%d %H:%M:%S') AS time_text
FROM p
"""


def retail_invoice_date_parts(spark: SparkSession, tables_root: str) -> DataFrame:
    """Year, month and day of year of each invoice's date."""
    use_utc(spark)
    pairs = invoice_pairs(_lines(spark, tables_root))
    parts = date_parts(F.col("_ts"))
    return pairs.select("invoice_no", "invoice_date", *[c.alias(n) for n, c in parts.items()])


INVOICE_DATE_PARTS_SQL = f"""
WITH p AS ({_PAIRS_SQL})
SELECT invoice_no, invoice_date, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       CAST(dayofyear(ts) AS INTEGER) AS day_of_year
FROM p
"""


def retail_local_time(spark: SparkSession, tables_root: str, zone: str = "Europe/Warsaw") -> DataFrame:
    """Invoice wall-clock times converted between ``zone`` and UTC both ways."""
    use_utc(spark)
    pairs = invoice_pairs(_lines(spark, tables_root))
    wall = F.col("_ts")
    return pairs.select(
        "invoice_no",
        "invoice_date",
        wall.alias("wall_ts"),
        to_utc(wall, zone).alias("to_utc_ts"),
        from_utc(wall, zone).alias("from_utc_ts"),
    )


def retail_summary(spark: SparkSession, tables_root: str) -> DataFrame:
    """count, mean, stddev, min, quartiles and max of quantity and unit price."""
    return summary_stats(_lines(spark, tables_root), ["quantity", "unit_price"])


def retail_country_replace(
    spark: SparkSession, tables_root: str, mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Retail lines with placeholder country values replaced."""
    mapping = {"Unspecified": "Unknown"} if mapping is None else mapping
    return replace_values(_lines(spark, tables_root), mapping, ["country"])


COUNTRY_REPLACE_SQL = """
SELECT * REPLACE (CASE WHEN country = 'Unspecified' THEN 'Unknown' ELSE country END AS country)
FROM retail_lines
"""


def retail_repartition_by_key(spark: SparkSession, tables_root: str, n: int = 4) -> DataFrame:
    """Retail lines hashed on stock code into at most ``n`` partitions."""
    return repartition_by_key(_lines(spark, tables_root), n, "stock_code", then_by=("description", "country", "unit_price"))


def retail_repartition_even(spark: SparkSession, tables_root: str, n: int = 500) -> DataFrame:
    """Retail lines spread round-robin over exactly ``n`` partitions."""
    return repartition_even(_lines(spark, tables_root), n)


RETAIL_LINES_SQL = "SELECT * FROM retail_lines"


def retail_basket_rules(spark: SparkSession, tables_root: str, min_support: float = 0.05, min_confidence: float = 0.5) -> DataFrame:
    """Which stock codes tend to be on an invoice along with others; only bought items count."""
    return basket_rules(_lines(spark, tables_root).where("quantity > 0"), "invoice_no", "stock_code", min_support, min_confidence)


def retail_customer_rfm(spark: SparkSession, tables_root: str) -> DataFrame:
    """Customers scored from 1 to 5 by how recently, how often and for how much they bought.

    Cancelled lines reduce a customer's value; customers with equal figures get
    equal scores.
    """
    use_utc(spark)
    lines = _lines(spark, tables_root).where("customer_id is not null")
    bought = F.when(F.col("quantity") > 0, parse_timestamp(F.col("invoice_date"), INVOICE_DATE_PATTERN))
    price = F.col("unit_price").cast("decimal(20,6)")
    customers = (
        lines.select("customer_id", "invoice_no", bought.alias("bought"), (F.col("quantity") * price).alias("amount"))
        .groupBy(F.col("customer_id").cast("bigint").alias("customer_id"))
        .agg(
            F.max("bought").alias("last_purchase"),
            F.count_distinct(F.when(F.col("bought").isNotNull(), F.col("invoice_no"))).alias("invoices"),
            F.sum("amount").cast("decimal(20,2)").alias("value"),
        )
        .where("last_purchase is not null")
        .withColumn("last_micros", F.unix_micros("last_purchase"))
    )
    customers = parquet_round_trip(customers, work_path(spark, "customer-figures"), customers.schema)
    scores = {"recency_score": "last_micros", "frequency_score": "invoices", "value_score": "value"}
    return customers.select(
        "customer_id", "last_purchase", "invoices", "value", *[fifths(customers, figure).alias(name) for name, figure in scores.items()]
    )


_FIFTH_SQL = "CAST(1 + 5 * (rank() OVER (ORDER BY {0}) - 1) // count(*) OVER () AS INTEGER)"

CUSTOMER_RFM_SQL = f"""
WITH l AS (
    SELECT *, CASE WHEN quantity > 0 THEN CAST(try_strptime(invoice_date, '%-m/%-d/%Y %-H:%M') AS TIMESTAMP) END AS bought
    FROM retail_lines WHERE customer_id IS NOT NULL
), c AS (
    SELECT customer_id, max(bought) AS last_purchase, count(DISTINCT invoice_no) FILTER (bought IS NOT NULL) AS invoices,
           CAST(sum(quantity * CAST(unit_price AS DECIMAL(18, 6))) AS DECIMAL(20, 2)) AS value
    FROM l GROUP BY customer_id HAVING max(bought) IS NOT NULL
)
SELECT *, {_FIFTH_SQL.format("last_purchase")} AS recency_score, {_FIFTH_SQL.format("invoices")} AS frequency_score,
       {_FIFTH_SQL.format("value")} AS value_score
FROM c
"""


def retail_partition_profile(
    spark: SparkSession, tables_root: str, n: int = 4, key: str | None = "stock_code"
) -> DataFrame:
    """Rows per partition after redistributing the lines (by ``key``, or evenly)."""
    lines = _lines(spark, tables_root)
    spread = repartition_by_key(lines, n, key) if key else repartition_even(lines, n)
    return partition_profile(spread)


# ---------------------------------------------------------------- stored table
#
# The shop's CSV export is stored as a country-partitioned Parquet table
# registered by location; later jobs look rows up, compact, inventory,
# vacuum and list the table's history.

RETAIL_PARTITION = "country"


def retail_partitioned_ingest(
    spark: SparkSession, csv_path: str, root: str, table: str, partitions: int = 500
) -> DataFrame:
    """Read the invoice-line CSV (header, inferred types), store it with one
    folder per country under ``root``, register ``table`` there and read it
    back spread over ``partitions`` partitions."""
    lines = read_csv_inferred(spark, csv_path)
    ingest_partitioned(spark, lines, root, table, [RETAIL_PARTITION])
    return spark.table(table).repartition(partitions)


def retail_stock_lookup(spark: SparkSession, table: str, code: str = "30117") -> DataFrame:
    """Every stored line of one stock code, via a parameterised SQL query."""
    return lookup(spark, table, "stock_code", code)


def retail_compact_by_stock(spark: SparkSession, table: str, root: str) -> DataFrame:
    """Rewrite the table clustered by stock code within each country and read it back."""
    compact(spark, table, root, [RETAIL_PARTITION], ["stock_code"])
    return spark.table(table)


def _lookup_figures(spark: SparkSession, table: str, code: str, layout: str) -> tuple:
    """Time a lookup with all its rows, and count the files whose range of stock codes holds the code."""
    began = time.monotonic()
    digest = F.xxhash64(*spark.table(table).columns).cast("decimal(38,0)")
    lines, same = retail_stock_lookup(spark, table, code).agg(F.count("*"), F.sum(digest)).first()
    seconds = time.monotonic() - began
    ranges = spark.table(table).groupBy("_metadata.file_path").agg(F.min("stock_code").alias("low"), F.max("stock_code").alias("high"))
    files, candidates = ranges.agg(F.count("*"), F.count_if((F.col("low") <= code) & (F.col("high") >= code))).first()
    return layout, lines, files, candidates, seconds, same


def retail_lookup_before_after_compaction(spark: SparkSession, table: str, root: str, code: str = "30117") -> DataFrame:
    """Look a stock code up before and after the table is clustered by stock code.

    Two rows: lines found, files the table reads, files that may hold the code,
    and the lookup's seconds. Both lookups must find the same lines.
    """
    before = _lookup_figures(spark, table, code, "before")
    retail_compact_by_stock(spark, table, root)
    after = _lookup_figures(spark, table, code, "after")
    if (before[1], before[-1]) != (after[1], after[-1]):
        raise RuntimeError(f"the lookups of {code} differ: {before[1]} and {after[1]} lines")
    return spark.createDataFrame([before[:-1], after[:-1]], "layout string, matching_lines bigint, files bigint, candidate_files bigint, seconds double")


def retail_partition_files(spark: SparkSession, root: str) -> DataFrame:
    """Data files and bytes under each country folder of the stored table."""
    return partition_files(spark, root, RETAIL_PARTITION)


def retail_vacuum(
    spark: SparkSession, table: str, root: str, retention_hours: float = 168.0, delete: bool = False
) -> DataFrame:
    """Files under the table root the table no longer reads, by age; see
    :func:`tidepool.operators.upkeep.vacuum`."""
    return vacuum(spark, table, root, retention_hours, delete)


def retail_table_history(spark: SparkSession, root: str) -> DataFrame:
    """Changes made to the stored table, newest first."""
    return read_history(spark, root).select("version", "time", "operation", "rows", "files")


def retail_bucketed_table(
    spark: SparkSession,
    tables_root: str,
    name: str = "retail_lines_bucketed",
    db: str = "retail_store",
    buckets: int = 16,
) -> DataFrame:
    """Save the lines as table ``db.name`` with ``buckets`` buckets on stock
    code, each sorted by invoice number (replacing an earlier table), and
    read the table back. A new database is placed under the shared folder."""
    lines = _lines(spark, tables_root)
    create_database(spark, db, work_path(spark, f"db-{db}"))
    target = qualified(db, name)
    save_bucketed_table(lines, target, "stock_code", buckets, sort_by=["invoice_no"])
    return spark.table(target)
