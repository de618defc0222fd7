"""Jobs that follow the shop's invoice lines through time: returns, prices and returning customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.dates import parse_timestamp
from tidepool.operators.running import running, taken_back
from tidepool.plans.retail import INVOICE_DATE_PATTERN
from tidepool.session import use_utc
from tidepool.sources.tables import read_table


def _timed_lines(spark: SparkSession, tables_root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_root, "retail_lines").withColumn("time", parse_timestamp(F.col("invoice_date"), INVOICE_DATE_PATTERN))


_TIMED_SQL = "SELECT *, CAST(try_strptime(invoice_date, '%-m/%-d/%Y %-H:%M') AS TIMESTAMP) AS time FROM retail_lines"


def retail_returns_matched(spark: SparkSession, tables_root: str) -> DataFrame:
    """Which purchase each cancelled line takes back: first bought, first returned.

    Returns of a customer and stock code take back the oldest units bought so far. Units
    that find nothing, and returns of unknown customers, have no purchase. At equal
    times purchases come first, then smaller invoice numbers.
    """
    cancelled = F.col("invoice_no").startswith("C")
    lines = _timed_lines(spark, tables_root).where(F.col("time").isNotNull() & ((cancelled & (F.col("quantity") < 0)) | (~cancelled & (F.col("quantity") > 0))))
    moves = lines.groupBy(F.col("customer_id").cast("bigint").alias("customer_id"), "stock_code", "time", cancelled.alias("cancelled"), "invoice_no")
    moves = moves.agg(F.sum(F.col("quantity").cast("bigint")).alias("units")).withColumn("day", F.to_date("time"))
    known = taken_back(moves.where("customer_id is not null"), ["customer_id", "stock_code"], "day", ["time", "cancelled", "invoice_no"])
    found = known.select(
        "back.customer_id", "back.stock_code", F.col("back.invoice_no").alias("return_invoice"), F.col("back.time").alias("return_time"),
        F.col("came.invoice_no").alias("purchase_invoice"), F.col("came.time").alias("purchase_time"), F.col("units").alias("quantity"),
    )
    unknown = moves.where("customer_id is null and cancelled").selectExpr(
        "customer_id", "stock_code", "invoice_no", "time", "cast(null as string)", "cast(null as timestamp)", "-units"
    )
    return found.union(unknown)


RETURNS_MATCHED_SQL = f"""
WITH m AS (
    SELECT customer_id, stock_code, time, invoice_no, invoice_no LIKE 'C%' AS cancelled, CAST(sum(quantity) AS BIGINT) AS units
    FROM ({_TIMED_SQL})
    WHERE time IS NOT NULL AND ((invoice_no LIKE 'C%' AND quantity < 0) OR (invoice_no NOT LIKE 'C%' AND quantity > 0))
    GROUP BY ALL
), r AS (
    SELECT *, sum(greatest(units, 0)) OVER w AS came, sum(greatest(-units, 0)) OVER w AS gone FROM m WHERE customer_id IS NOT NULL
    WINDOW w AS (PARTITION BY customer_id, stock_code ORDER BY time, cancelled, invoice_no ROWS UNBOUNDED PRECEDING)
), l AS (
    SELECT *, greatest(0, -min(came - gone) OVER w) AS missed, greatest(0, coalesce(-min(came - gone) OVER b, 0)) AS missed_before FROM r
    WINDOW w AS (PARTITION BY customer_id, stock_code ORDER BY time, cancelled, invoice_no ROWS UNBOUNDED PRECEDING),
           b AS (PARTITION BY customer_id, stock_code ORDER BY time, cancelled, invoice_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), x AS (
    SELECT *, gone + units - missed_before AS a, gone - missed AS b FROM l WHERE cancelled
), p AS (
    SELECT *, came - units AS a, came AS b FROM l WHERE NOT cancelled
)
SELECT customer_id, stock_code, x.invoice_no AS return_invoice, x.time AS return_time, p.invoice_no AS purchase_invoice,
       p.time AS purchase_time, CAST(least(x.b, p.b) - greatest(x.a, p.a) AS BIGINT) AS quantity
FROM x JOIN p USING (customer_id, stock_code) WHERE greatest(x.a, p.a) < least(x.b, p.b)
UNION ALL
SELECT customer_id, stock_code, invoice_no, time, NULL, NULL, CAST(missed - missed_before AS BIGINT) FROM x WHERE missed > missed_before
UNION ALL
SELECT customer_id, stock_code, invoice_no, time, NULL, NULL, -units FROM m WHERE customer_id IS NULL AND cancelled
"""


def retail_price_changes(spark: SparkSession, tables_root: str) -> DataFrame:
    """Every invoice line's price beside the last earlier price of the same stock code.

    Only sold lines with a price above zero set one; lines of the same minute aren't earlier
    than each other, and the highest of several prices counts. Prices are first reduced to one
    for each stock code and minute, then carried from day to day, so a very common
    stock code is spread over many tasks.
    """
    lines = _timed_lines(spark, tables_root)
    price = F.when((F.col("quantity") > 0) & (F.col("unit_price") > 0) & ~F.isnan("unit_price"), F.col("unit_price"))
    minutes = lines.where("time is not null").groupBy("stock_code", "time").agg(F.max(price).alias("price")).withColumn("day", F.to_date("time"))
    priced = F.when(F.col("price").isNotNull(), F.struct("time", "price"))
    before = running(minutes, ["stock_code"], "day", ["time"], {"before": (F.max, priced)}, itself=False).select("stock_code", "time", "before")
    found = lines.join(before, ["stock_code", "time"], "left")
    return found.select(
        "invoice_no", "stock_code", F.col("time").alias("invoice_time"), "unit_price", F.col("before.time").alias("previous_time"),
        F.col("before.price").alias("previous_price"), (F.col("unit_price") - F.col("before.price")).alias("price_change"),
    )


PRICE_CHANGES_SQL = f"""
WITH l AS ({_TIMED_SQL}), p AS (
    SELECT stock_code, time, max(unit_price) AS price FROM l
    WHERE time IS NOT NULL AND quantity > 0 AND unit_price > 0 AND NOT isnan(unit_price) GROUP BY ALL
)
SELECT l.invoice_no, l.stock_code, l.time AS invoice_time, l.unit_price, p.time AS previous_time, p.price AS previous_price,
       l.unit_price - p.price AS price_change
FROM l ASOF LEFT JOIN p ON l.stock_code = p.stock_code AND l.time > p.time
"""


def retail_cohort_retention(spark: SparkSession, tables_root: str) -> DataFrame:
    """How many customers of each starting month buy in each later month, months without buyers included."""
    month = F.trunc("time", "month").alias("month")
    bought = _timed_lines(spark, tables_root).where("customer_id is not null and quantity > 0 and time is not null").select("customer_id", month).distinct()
    cohorts = bought.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    active = bought.join(cohorts, "customer_id").groupBy("cohort_month", since).agg(F.count("*").alias("active"))
    last = bought.agg(F.max("month").alias("last"))
    months = F.explode(F.sequence(F.lit(0), F.months_between("last", "cohort_month").cast("int"))).alias("months_since")
    sizes = cohorts.groupBy("cohort_month").agg(F.count("*").alias("customers")).join(F.broadcast(last)).select("cohort_month", "customers", months)
    found = sizes.join(active, ["cohort_month", "months_since"], "left").na.fill(0, ["active"])
    return found.select("cohort_month", "months_since", "customers", "active", (F.col("active") / F.col("customers")).alias("retention"))


COHORT_RETENTION_SQL = f"""
WITH b AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', time) AS DATE) AS month FROM ({_TIMED_SQL})
    WHERE customer_id IS NOT NULL AND quantity > 0 AND time IS NOT NULL
), c AS (SELECT customer_id, min(month) AS cohort_month FROM b GROUP BY ALL),
s AS (SELECT cohort_month, count(*) AS customers FROM c GROUP BY ALL),
m AS (SELECT cohort_month, customers, CAST(unnest(range(0, datediff('month', cohort_month, (SELECT max(month) FROM b)) + 1)) AS INTEGER) AS months_since FROM s),
a AS (SELECT cohort_month, datediff('month', cohort_month, month) AS months_since, count(*) AS active FROM b JOIN c USING (customer_id) GROUP BY ALL)
SELECT cohort_month, months_since, customers, coalesce(active, 0) AS active, coalesce(active, 0) / customers AS retention
FROM m LEFT JOIN a USING (cohort_month, months_since)
"""
