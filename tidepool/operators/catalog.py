"""Catalog tables: managed tables, external tables by location, inventories,
emptying, parameterised lookups and bucketed tables."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


PARTITIONS_IN_CATALOG = "spark.sql.hive.manageFilesourcePartitions"


def quote(identifier: str) -> str:
    """A SQL identifier in backticks, safe for any name."""
    return "`" + identifier.replace("`", "``") + "`"


def qualified(db: str, table: str) -> str:
    return f"{quote(db)}.{quote(table)}"


def schema_ddl(schema: T.StructType, skip: Sequence[str] = ()) -> str:
    """Column list for CREATE TABLE from a DataFrame schema."""
    return ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields if f.name not in skip)


def sql_text(value: str) -> str:
    """A SQL string literal for ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(spark: SparkSession, db: str, location: str | None = None) -> None:
    """Create database ``db`` if absent (optionally at an explicit location)."""
    where = f" LOCATION {sql_text(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(db)}{where}")


def count_rows(spark: SparkSession, tables: Mapping[str, str], key: str = "table_name") -> DataFrame:
    """Row count of each catalog table, ``{label: qualified name}``, in one job."""
    parts = [
        spark.table(fqn).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(label).alias(key), "row_count")
        for label, fqn in tables.items()
    ]
    if not parts:
        schema = T.StructType([T.StructField(key, T.StringType()), T.StructField("row_count", T.LongType())])
        return spark.createDataFrame([], schema)
    return reduce(lambda a, b: a.unionByName(b), parts)


def save_managed_tables(spark: SparkSession, db: str, tables: Mapping[str, DataFrame], location: str | None = None) -> DataFrame:
    """Save each DataFrame as managed table ``db.<name>``, replacing an earlier one.

    Returns ``table_name, row_count`` read from the saved tables. Saving twice
    leaves the same content.
    """
    create_database(spark, db, location)
    for name, df in tables.items():
        df.write.mode("overwrite").saveAsTable(qualified(db, name))
    return count_rows(spark, {name: qualified(db, name) for name in tables})


def list_relations(spark: SparkSession, db: str) -> list[tuple[str, str]]:
    """(name, type) of every table and view of ``db``; temporary views are left out."""
    return [(t.name, t.tableType) for t in spark.catalog.listTables(db) if not t.isTemporary]


def table_inventory(spark: SparkSession, databases: Sequence[str] | None = None) -> DataFrame:
    """One row per table or view of each database: database, name, type, rows."""
    dbs = list(databases) if databases is not None else [d.name for d in spark.catalog.listDatabases()]
    parts = []
    for db in dbs:
        for name, kind in list_relations(spark, db):
            parts.append(
                spark.table(qualified(db, name))
                .agg(F.count(F.lit(1)).alias("row_count"))
                .select(
                    F.lit(db).alias("database"),
                    F.lit(name).alias("table_name"),
                    F.lit(kind).alias("table_type"),
                    "row_count",
                )
            )
    if not parts:
        return spark.createDataFrame([], "database string, table_name string, table_type string, row_count bigint")
    return reduce(lambda a, b: a.unionByName(b), parts)


def empty_managed_tables(spark: SparkSession, db: str) -> DataFrame:
    """Remove all rows from every managed table of ``db``, keeping schemas.

    Views and external tables are left alone. Returns every relation of the
    database afterwards: table_name, table_type, row_count.
    """
    for name, kind in list_relations(spark, db):
        if kind == "MANAGED":
            spark.sql(f"TRUNCATE TABLE {qualified(db, name)}")
    return table_inventory(spark, [db]).drop("database")


def register_external_table(
    spark: SparkSession,
    name: str,
    location: str,
    schema: T.StructType,
    partition_columns: Sequence[str] = (),
    file_format: str = "parquet",
) -> None:
    """Point external table ``name`` at the files at ``location``, creating it if need be.

    A table with the same columns is switched in one step: readers find either
    the old files or the new ones. Partitions are found in the folders, not kept
    in the catalog, so none has to be recovered after a switch. A table with
    other columns is defined anew, which leaves its files alone. Managed tables
    and views are refused, since replacing those would delete data.
    """
    parts = list(partition_columns)
    # Partition columns come last, as Spark lays out partitioned tables.
    fields = [schema[f] for f in schema.fieldNames() if f not in parts] + [schema[p] for p in parts]
    if spark.catalog.tableExists(name):
        if (kind := spark.catalog.getTable(name).tableType) != "EXTERNAL":
            raise ValueError(f"{name} is not an external table but {kind}")
        if [(f.name, f.dataType) for f in spark.table(name).schema] == [(f.name, f.dataType) for f in fields]:
            spark.sql(f"ALTER TABLE {name} SET LOCATION {sql_text(location)}")
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE {name}")
    partitioned = f" PARTITIONED BY ({', '.join(quote(p) for p in parts)})" if parts else ""
    kept = spark.conf.get(PARTITIONS_IN_CATALOG)
    spark.conf.set(PARTITIONS_IN_CATALOG, "false")
    try:
        spark.sql(
            f"CREATE TABLE {name} ({schema_ddl(T.StructType(fields))}) USING {file_format}{partitioned} LOCATION {sql_text(location)}"
        )
    finally:
        spark.conf.set(PARTITIONS_IN_CATALOG, kept)


def table_location(spark: SparkSession, name: str) -> str:
    """The storage location the catalog records for table ``name``."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    for r in rows:
        if r.col_name == "Location":
            return r.data_type
    raise ValueError(f"table {name} has no location")


def lookup(spark: SparkSession, table: str, column: str, value) -> DataFrame:
    """Rows of ``table`` whose ``column`` equals ``value`` exactly.

    The table name and the value are bound parameters, never pasted into the
    SQL text; the equality reaches the file scan as a pushed filter.
    """
    return spark.sql(
        f"SELECT * FROM IDENTIFIER(:table) WHERE {quote(column)} = :value",
        args={"table": table, "value": value},
    )


def save_bucketed_table(
    df: DataFrame,
    name: str,
    key: str,
    buckets: int = 16,
    sort_by: Sequence[str] = (),
    target_rows_per_file: int = 5_000_000,
) -> None:
    """Save ``df`` as catalog table ``name`` hashed into ``buckets`` buckets on ``key``.

    Every writing task holds rows of a single bucket and writes one sorted file.
    A bucket gets as many tasks as its own row count needs, and its rows are dealt
    to them by a hash of the whole row, so a key with a large share of the rows
    is split. A later aggregation grouped on ``key`` reads the buckets without a
    shuffle.
    """
    # The same hash Spark uses to assign buckets, so tasks never mix buckets.
    bucket = F.pmod(F.hash(F.col(key)), F.lit(buckets))
    counts = {r[0]: r[1] for r in df.groupBy(bucket).count().collect()}
    tasks = [max(1, math.ceil(counts.get(b, 0) / target_rows_per_file)) for b in range(buckets)]
    first = F.get(F.array(*[F.lit(sum(tasks[:b])) for b in range(buckets)]), bucket)
    share = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.get(F.array(*[F.lit(t) for t in tasks]), bucket))
    placed = df.withColumn("_slot", first + share).repartitionByRange(sum(tasks), "_slot").drop("_slot")
    writer = placed.write.mode("overwrite").format("parquet").bucketBy(buckets, key)
    if sort_by:
        writer = writer.sortBy(*sort_by)
    writer.saveAsTable(name)
