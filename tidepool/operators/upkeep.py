"""Upkeep of a versioned, partitioned Parquet table.

Layout under a table root::

    <root>/v00001-<id>/<col>=<value>/part-*.parquet   data written by version 1
    <root>/v00002-<id>/...                            a later rewrite (compaction)
    <root>/_history/                             change log (Parquet)

The catalog table points at one version folder. A rewrite goes to a new
folder, its row count is checked against the live table, and only then is
the table re-pointed, so readers see the old or the new files, never a mix.
Old folders stay until :func:`vacuum` finds them unread and older than the
retention period. Every write attempt gets a folder of its own, so a
retried job never meets the remains of a failed one; those remains are
simply unread files for vacuum. One writer per table is assumed. Folder names beginning
with ``_`` or ``.`` are skipped by Spark's file listing, which keeps the
change log out of the data.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.operators.catalog import register_external_table, table_location

HISTORY_DIR = "_history"
HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("operation", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("files", T.LongType()),
        T.StructField("location", T.StringType()),
    ]
)
TARGET_FILE_BYTES = 128 * 1024 * 1024
#: A task sorts the rows of its file in memory, where well-compressed ones take many times their stored size.
TARGET_FILE_ROWS = 4_000_000
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Version folders written by this process; vacuum deletes only these.
_WRITTEN_HERE: set[str] = set()


def normalise_path(path: str) -> str:
    """``file:/x``, ``file:///x`` and ``/x`` all become ``/x``."""
    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    return path.rstrip("/")


def history_path(root: str) -> str:
    return f"{root.rstrip('/')}/{HISTORY_DIR}"


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """The table's change log, newest first."""
    try:
        log = spark.read.schema(HISTORY_SCHEMA).parquet(history_path(root))
    except Exception as error:
        if "PATH_NOT_FOUND" in str(error) or "does not exist" in str(error):
            return spark.createDataFrame([], HISTORY_SCHEMA)
        raise
    return log.orderBy(F.col("version").desc())


def _next_version(spark: SparkSession, root: str) -> int:
    latest = read_history(spark, root).agg(F.max("version")).first()[0]
    return 1 if latest is None else int(latest) + 1


def _version_folder(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v{version:05d}-{uuid.uuid4().hex[:8]}"


def append_history(spark: SparkSession, root: str, version: int, operation: str, rows: int, files: int, location: str) -> None:
    entry = spark.createDataFrame(
        [(version, None, operation, rows, files, location)], HISTORY_SCHEMA
    ).withColumn("time", F.current_timestamp())
    entry.coalesce(1).write.mode("append").parquet(history_path(root))


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Every data file below ``path``: path, length, modification time.

    File contents are never read. Names starting with ``_`` or ``.`` are
    skipped, as Spark's listing does for bookkeeping files.
    """
    try:
        listing = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(path)
            .select("path", "length", "modificationTime")
        )
    except Exception as error:
        if "PATH_NOT_FOUND" in str(error) or "does not exist" in str(error):
            return spark.createDataFrame([], "path string, length bigint, modificationTime timestamp")
        raise
    return listing


def _stats(spark: SparkSession, location: str) -> tuple[int, int, int]:
    """Rows (from Parquet footers), files and bytes stored at ``location``."""
    rows = spark.read.parquet(location).count()
    files = list_files(spark, location).agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    return rows, int(files[0]), int(files[1])


def write_version(
    spark: SparkSession,
    df: DataFrame,
    root: str,
    table: str,
    partition_columns: Sequence[str],
    operation: str,
) -> str:
    """Write ``df`` as the table's next version folder, point ``table`` at it
    and log the change. Returns the new location."""
    version = _next_version(spark, root)
    location = _version_folder(root, version)
    df.write.mode("errorifexists").partitionBy(*partition_columns).parquet(location)
    _WRITTEN_HERE.add(normalise_path(location))
    rows, files, _ = _stats(spark, location)
    register_external_table(spark, table, location, df.schema, partition_columns)
    append_history(spark, root, version, operation, rows, files, location)
    return location


def ingest_partitioned(
    spark: SparkSession, df: DataFrame, root: str, table: str, partition_columns: Sequence[str]
) -> str:
    """Store ``df`` as a new version of a table with one folder per partition
    value and register ``table`` by that location, replacing earlier content.

    Rows are rebalanced on the partition columns first: adaptive execution
    gathers each partition value into few tasks and splits a very large
    value into several, so the number of files stays proportional to size.
    """
    balanced = df.hint("rebalance", *partition_columns)
    return write_version(spark, balanced, root, table, partition_columns, "WRITE")


def _file_of_row(df: DataFrame, files: DataFrame, partition_columns: Sequence[str], cluster_by: Sequence[str], tasks: int) -> DataFrame:
    """``df`` with ``_file``: the number of the file that each row goes to, among all partitions' ``tasks`` files.

    ``files`` has the number of files (``tasks``) of each partition value, and of those before it (``first``). Rows
    are counted per cluster key; a key's place among its partition's rows gives
    the file, so files hold ranges of keys. A hash of the row spreads a key that
    is too large for one file over neighbouring ones. Only the keys at which a file
    starts or ends are sent to the rows, so the table isn't shuffled to meet its counts.
    """
    of_partition = Window.partitionBy(*[f"_{c}" for c in partition_columns])
    in_order = of_partition.orderBy("_key")
    key = F.struct(*cluster_by)
    counts = df.groupBy(*[F.col(c).alias(f"_{c}") for c in partition_columns], key.alias("_key")).agg(F.count("*").alias("_n"))
    before = F.coalesce(F.sum("_n").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = counts.withColumns({"_before": before, "_all": F.sum("_n").over(of_partition)})
    same = [F.col(f"_{c}").cast("string").eqNullSafe(F.col(f"_of_{c}")) for c in partition_columns]
    files = files.select(*[F.col(c).alias(f"_of_{c}") for c in partition_columns], "tasks", "first")
    counts = counts.join(F.broadcast(files), reduce(Column.__and__, same), "left").fillna({"tasks": 1, "first": 0})

    def file_at(rows_before: Column) -> Column:
        return F.floor(rows_before / F.col("_all") * F.col("tasks"))

    counts = counts.withColumns({"_from": file_at(F.col("_before")), "_to": file_at(F.col("_before") + F.col("_n"))})
    starts = counts.withColumn("_last", F.lag("_from").over(in_order)).where(~F.col("_from").eqNullSafe(F.col("_last")) | (F.col("_to") > F.col("_from")))
    starts = starts.groupBy(*[f"_{c}" for c in partition_columns], "_all", "tasks", "first").agg(
        F.array_sort(F.collect_list(F.struct("_key", "_before", "_n", "_from"))).alias("_starts")
    )
    rows = df.join(F.broadcast(starts), reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in partition_columns]))

    def nearer(place: Column, step: Column) -> Column:
        return F.when(F.get("_starts", place + step)["_key"] <= key, place + step).otherwise(place)

    # Binary search for the last start that isn't after the row's key; a partition has at most two for each file.
    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range((2 * tasks).bit_length()))])
    rows = rows.withColumn("_start", F.get("_starts", F.aggregate(steps, F.lit(0), nearer)))
    within = F.pmod(F.xxhash64(*df.columns), F.lit(1 << 20)) / (1 << 20)
    spread = file_at(F.col("_start._before") + F.col("_start._n") * within)
    file = F.when(F.col("_start._key") == key, spread).otherwise(F.col("_start._from"))
    return rows.select(*df.columns, (F.col("first") + file).cast("int").alias("_file"))


def compact(
    spark: SparkSession,
    table: str,
    root: str,
    partition_columns: Sequence[str],
    cluster_by: Sequence[str],
    target_file_bytes: int = TARGET_FILE_BYTES,
    bloom_filters: bool = True,
    target_file_rows: int = TARGET_FILE_ROWS,
) -> str:
    """Rewrite ``table`` into few files per partition, ordered by ``cluster_by``.

    A partition gets one file for each ``target_file_bytes`` it holds, or for about
    ``target_file_rows`` rows if these take less, at least one and never more than it has now. Files hold ranges of the cluster keys, and
    a key with very many rows is spread over neighbouring files. With
    ``bloom_filters`` the files also carry Parquet bloom filters on the cluster
    columns, so equality lookups skip row groups that cannot hold the key. Content
    is unchanged: the row count is checked before the table is re-pointed.
    """
    live = table_location(spark, table)
    current = spark.table(table)
    before_rows = spark.read.parquet(live).count()
    order = [*partition_columns, *cluster_by]
    files = partition_files(spark, live, *partition_columns)
    stored_bytes = files.agg(F.sum("total_bytes")).first()[0] or 0
    file_bytes = min(target_file_bytes, max(1.0, target_file_rows * stored_bytes / max(1, before_rows)))
    needed = F.least("file_count", F.ceil(F.col("total_bytes") / file_bytes))
    files = files.withColumn("tasks", F.greatest(needed, F.lit(1)))
    files = files.withColumn("first", F.sum("tasks").over(Window.orderBy(*partition_columns)) - F.col("tasks"))
    files = files.withColumns({c: F.when(F.col(c) != NULL_PARTITION, F.col(c)) for c in partition_columns})
    tasks = files.agg(F.sum("tasks")).first()[0] or 1
    placed = _file_of_row(current, files, partition_columns, cluster_by, tasks)
    clustered = placed.repartitionById(tasks, F.col("_file")).sortWithinPartitions(*order).drop("_file")
    version = _next_version(spark, root)
    location = _version_folder(root, version)
    writer = clustered.write.mode("errorifexists").partitionBy(*partition_columns)
    if bloom_filters:
        for c in cluster_by:
            writer = writer.option(f"parquet.bloom.filter.enabled#{c}", "true")
    writer.parquet(location)
    _WRITTEN_HERE.add(normalise_path(location))
    after_rows, after_files, _ = _stats(spark, location)
    if after_rows != before_rows:
        raise RuntimeError(
            f"rewrite of {table} holds {after_rows} rows, the table {before_rows}; table left unchanged"
        )
    register_external_table(spark, table, location, current.schema, partition_columns)
    append_history(spark, root, version, "OPTIMIZE", after_rows, after_files, location)
    return location


def partition_files(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Data files and bytes under each ``column=value`` folder below ``root``.

    Counts every version folder, read by the table or not. Values are decoded
    from Spark's folder-name escaping back to the original text.
    """
    files = list_files(spark, root)
    raw = {c: F.regexp_extract(F.col("path"), f"/{c}=([^/]*)/", 1) for c in columns}
    decoded = [F.url_decode(F.regexp_replace(value, "\\+", "%2B")).alias(c) for c, value in raw.items()]
    inside = reduce(Column.__and__, [value != "" for value in raw.values()], F.lit(True))
    return files.where(inside).groupBy(*decoded).agg(F.count(F.lit(1)).alias("file_count"), F.sum("length").alias("total_bytes"))


def _delete_folder(spark: SparkSession, folder: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.delete(path, True))


def vacuum(
    spark: SparkSession,
    table: str,
    root: str,
    retention_hours: float = 168.0,
    delete: bool = False,
) -> DataFrame:
    """Report every data file below ``root`` and whether the table still reads it.

    ``status`` is ``live`` (under the table's current location), ``retained``
    (unread but younger than the retention period) or ``removable`` (unread
    and older). With ``delete=True`` removable files are deleted a whole
    version folder at a time, only when every file of the folder is
    removable and the folder was written by this process; those rows read
    ``deleted``. The live set must be non-empty before anything is deleted.
    """
    live = normalise_path(table_location(spark, table))
    cutoff = time.time() - retention_hours * 3600.0
    files = list_files(spark, root).withColumn("path", F.regexp_replace("path", "^file:/+", "/"))
    folder = F.regexp_extract(F.col("path"), "^(.*/v[0-9]+-[0-9a-f]+)/", 1)
    status = (
        F.when(F.col("path").startswith(live + "/"), F.lit("live"))
        .when(F.unix_seconds(F.col("modificationTime")) >= F.lit(int(cutoff)), F.lit("retained"))
        .otherwise(F.lit("removable"))
    )
    report = files.select(
        "path",
        folder.alias("version_folder"),
        F.col("length").alias("bytes"),
        F.col("modificationTime").alias("modified"),
        status.alias("status"),
    )
    if not delete:
        return report
    # Keep the listing as it was before anything is removed.
    report = report.checkpoint(eager=True)
    per_folder = (
        report.groupBy("version_folder")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") == "removable").alias("removable"))
        .where((F.col("n") == F.col("removable")) & (F.col("version_folder") != ""))
        .collect()
    )
    if report.where(F.col("status") == "live").limit(1).count() == 0:
        raise RuntimeError(f"no live files found for {table} under {root}; nothing deleted")
    gone = [r.version_folder for r in per_folder if r.version_folder in _WRITTEN_HERE and _delete_folder(spark, r.version_folder)]
    for g in gone:
        _WRITTEN_HERE.discard(g)
    if gone:
        removed = report.where(F.col("version_folder").isin(gone)).count()
        append_history(spark, root, _next_version(spark, root), "VACUUM", 0, removed, live)
    return report.withColumn(
        "status", F.when(F.col("version_folder").isin(gone), F.lit("deleted")).otherwise(F.col("status"))
    )
