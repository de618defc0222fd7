"""Jobs over the copied sales tables: products and order headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.numeric import square, square_root
from tidepool.functions.text import capitalize_segments, capitalize_segments_py
from tidepool.functions.udf import apply_udf
from tidepool.operators.columns import col, require_columns
from tidepool.operators.nulls import drop_incomplete, fill_strings
from tidepool.operators.stats import group_aggregates, money_stats
from tidepool.sources.tables import read_table


def _products(spark: SparkSession, tables_root: str) -> DataFrame:
    return read_table(spark, tables_root, "products")


def product_model_aggregates(spark: SparkSession, tables_root: str) -> DataFrame:
    """Per product model: product count, exact total and mean list price, highest weight."""
    return group_aggregates(
        _products(spark, tables_root),
        ["product_model_id"],
        {
            "products": F.count(F.lit(1)),
            "list_price_sum": F.sum("list_price"),
            "list_price_avg": F.avg("list_price").cast("double"),
            "weight_max": F.max("weight"),
        },
    )


MODEL_AGGREGATES_SQL = """
SELECT product_model_id, count(*) AS products, CAST(sum(list_price) AS DECIMAL(29,4)) AS list_price_sum,
       avg(CAST(list_price AS DOUBLE)) AS list_price_avg, max(weight) AS weight_max
FROM products GROUP BY product_model_id
"""


def product_three_key_aggregates(spark: SparkSession, tables_root: str) -> DataFrame:
    """Per (model, colour, category): product count, mean cost, lowest list price."""
    return group_aggregates(
        _products(spark, tables_root),
        ["product_model_id", "color", "product_category_id"],
        {
            "products": F.count(F.lit(1)),
            "standard_cost_avg": F.avg("standard_cost").cast("double"),
            "list_price_min": F.min("list_price"),
        },
    )


THREE_KEY_AGGREGATES_SQL = """
SELECT product_model_id, color, product_category_id, count(*) AS products,
       avg(CAST(standard_cost AS DOUBLE)) AS standard_cost_avg, min(list_price) AS list_price_min
FROM products GROUP BY product_model_id, color, product_category_id
"""


def product_cost_by_color(spark: SparkSession, tables_root: str) -> DataFrame:
    """Mean standard cost per colour."""
    return group_aggregates(
        _products(spark, tables_root), ["color"], {"standard_cost_avg": F.avg("standard_cost").cast("double")}
    )


COST_BY_COLOR_SQL = """
SELECT color, avg(CAST(standard_cost AS DOUBLE)) AS standard_cost_avg FROM products GROUP BY color
"""


def product_weight_variance_by_size(spark: SparkSession, tables_root: str) -> DataFrame:
    """Sample variance of weight per size; null for fewer than two weights."""
    return group_aggregates(
        _products(spark, tables_root), ["size"], {"weight_variance": F.var_samp(F.col("weight").cast("double"))}
    )


WEIGHT_VARIANCE_SQL = """
SELECT size, var_samp(CAST(weight AS DOUBLE)) AS weight_variance FROM products GROUP BY size
"""


def product_first_modified_by_start(spark: SparkSession, tables_root: str) -> DataFrame:
    """Earliest modification time per sell-start date."""
    return group_aggregates(
        _products(spark, tables_root), ["sell_start_date"], {"modified_min": F.min("modified_date")}
    )


FIRST_MODIFIED_SQL = """
SELECT sell_start_date, min(modified_date) AS modified_min FROM products GROUP BY sell_start_date
"""


def product_thumbnail_case(spark: SparkSession, tables_root: str) -> DataFrame:
    """Thumbnail file names with each '_' segment's first letter upper-cased."""
    p = _products(spark, tables_root)
    return p.select(
        "product_id", capitalize_segments(F.col("thumbnail_photo_file_name")).alias("thumbnail_photo_file_name")
    )


THUMBNAIL_CASE_SQL = """
SELECT product_id,
       array_to_string(list_transform(string_split(thumbnail_photo_file_name, '_'),
                                      lambda s: upper(substring(s, 1, 1)) || substring(s, 2)), '_')
         AS thumbnail_photo_file_name
FROM products
"""


def product_category_square(spark: SparkSession, tables_root: str) -> DataFrame:
    """Each product's category id squared as a 64-bit integer."""
    p = _products(spark, tables_root)
    return p.select("product_id", square(F.col("product_category_id")).alias("product_category_id"))


CATEGORY_SQUARE_SQL = """
SELECT product_id, CAST(product_category_id AS BIGINT) * CAST(product_category_id AS BIGINT) AS product_category_id
FROM products
"""


def product_price_root(spark: SparkSession, tables_root: str) -> DataFrame:
    """Square root of each list price; a negative price gives NaN."""
    p = _products(spark, tables_root)
    return p.select("product_id", square_root(F.col("list_price")).alias("list_price"))


PRICE_ROOT_SQL = "SELECT product_id, sqrt(CAST(list_price AS DOUBLE)) AS list_price FROM products"


def product_user_function(
    spark: SparkSession,
    tables_root: str,
    column: str = "thumbnail_photo_file_name",
    func=capitalize_segments_py,
    return_type: str = "string",
) -> DataFrame:
    """A caller's scalar function applied to one column; nulls pass through."""
    p = _products(spark, tables_root)
    require_columns(p, column)
    return p.select("product_id", apply_udf(col(column), func, return_type).alias(column))


def products_fill_text_nulls(spark: SparkSession, tables_root: str) -> DataFrame:
    """Products with nulls in every text column replaced by '0'."""
    return fill_strings(_products(spark, tables_root), "0")


FILL_TEXT_NULLS_SQL = """
SELECT * REPLACE (coalesce(name, '0') AS name, coalesce(product_number, '0') AS product_number,
                  coalesce(color, '0') AS color, coalesce(size, '0') AS size,
                  coalesce(thumbnail_photo_file_name, '0') AS thumbnail_photo_file_name)
FROM products
"""


PRODUCT_COLUMNS = [
    "product_id", "name", "product_number", "color", "standard_cost", "list_price", "size", "weight",
    "product_category_id", "product_model_id", "sell_start_date", "sell_end_date", "discontinued_date",
    "thumbnail_photo_file_name", "modified_date",
]


def products_drop_incomplete(spark: SparkSession, tables_root: str) -> DataFrame:
    """Only the products with every column filled."""
    return drop_incomplete(_products(spark, tables_root))


DROP_INCOMPLETE_SQL = f"SELECT * FROM products WHERE {' AND '.join(c + ' IS NOT NULL' for c in PRODUCT_COLUMNS)}"


def order_money_stats(spark: SparkSession, tables_root: str) -> DataFrame:
    """Order count, mean freight, and sample stddev and variance of tax."""
    stats = money_stats(read_table(spark, tables_root, "order_headers"), "freight", "tax_amt")
    return stats.select(
        F.col("rows").alias("orders"),
        F.col("mean").alias("freight_mean"),
        F.col("stddev").alias("tax_stddev"),
        F.col("variance").alias("tax_variance"),
    )


ORDER_MONEY_STATS_SQL = """
SELECT count(*) AS orders, avg(CAST(freight AS DOUBLE)) AS freight_mean,
       stddev_samp(CAST(tax_amt AS DOUBLE)) AS tax_stddev, var_samp(CAST(tax_amt AS DOUBLE)) AS tax_variance
FROM order_headers
"""


def product_aggregate_spec(
    spark: SparkSession, tables_root: str, spec: dict[str, str] | None = None
) -> DataFrame:
    """Per product model, aggregates named as column -> function
    (default: mean list price, weight variance, earliest sell-start date);
    outputs are named ``<function>_<column>`` in the order given."""
    spec = spec or {"list_price": "avg", "weight": "variance", "sell_start_date": "min"}
    p = _products(spark, tables_root)
    require_columns(p, *spec)
    named = {f"{fn}_{c}": F.expr(f"{fn}(`{c}`)") for c, fn in spec.items()}
    return group_aggregates(p, ["product_model_id"], named)


AGGREGATE_SPEC_SQL = """
SELECT product_model_id, avg(list_price) AS avg_list_price, var_samp(CAST(weight AS DOUBLE)) AS variance_weight,
       min(sell_start_date) AS min_sell_start_date
FROM products GROUP BY product_model_id
"""
