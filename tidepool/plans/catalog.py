"""Catalog jobs: save the media tables as managed tables, list and empty them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.operators.catalog import empty_managed_tables, save_managed_tables, table_inventory
from tidepool.session import work_path
from tidepool.sources.tables import read_table

MEDIA_TABLES = ["people", "films", "film_ratings", "credits"]


def _save(spark: SparkSession, tables_root: str, db: str) -> DataFrame:
    tables = {name: read_table(spark, tables_root, name) for name in MEDIA_TABLES}
    return save_managed_tables(spark, db, tables, location=work_path(spark, f"db-{db}"))


def catalog_managed_tables(spark: SparkSession, tables_root: str, db: str = "media") -> DataFrame:
    """Create ``db`` if needed and save the four media tables into it as
    managed tables (replacing earlier versions); rows per saved table."""
    return _save(spark, tables_root, db)


def catalog_table_inventory(spark: SparkSession, tables_root: str, db: str = "media") -> DataFrame:
    """Tables of the media database after saving, with types and row counts."""
    _save(spark, tables_root, db)
    return table_inventory(spark, [db])


def catalog_empty_tables(spark: SparkSession, tables_root: str, db: str = "media_scratch") -> DataFrame:
    """Save the media tables into ``db``, then empty every managed table of it."""
    _save(spark, tables_root, db)
    return empty_managed_tables(spark, db)


def _counts_sql(db: str | None, kind: str | None, zero: bool) -> str:
    parts = []
    for t in MEDIA_TABLES:
        cols = []
        if db is not None:
            cols.append(f"'{db}' AS database")
        cols.append(f"'{t}' AS table_name")
        if kind is not None:
            cols.append(f"'{kind}' AS table_type")
        cols.append("CAST(0 AS BIGINT) AS row_count" if zero else "count(*) AS row_count")
        parts.append(f"SELECT {', '.join(cols)}" + ("" if zero else f" FROM {t}"))
    return "\nUNION ALL ".join(parts)


MANAGED_TABLES_SQL = _counts_sql(None, None, False)
TABLE_INVENTORY_SQL = _counts_sql("media", "MANAGED", False)
EMPTY_TABLES_SQL = _counts_sql(None, "MANAGED", True)
