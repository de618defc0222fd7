"""File sources and sinks: CSV, JSON lines, multi-line JSON documents, Parquet.

CSV is read and written with RFC 4180 quoting (a quote inside a quoted
field is doubled) and with leading and trailing blanks kept, so text
holding quotes, commas, brackets or edge blanks survives a round trip. Readers never infer a schema unless asked: inference costs an
extra pass over the data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions.json import CORRUPT_COLUMN, is_json_object, parse_json, with_corrupt_column

CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
STATUS_COLUMN = "record_status"


# ---------------------------------------------------------------- CSV


def read_csv_inferred(
    spark: SparkSession, path: str, sep: str = ",", sampling_ratio: float = 1.0, multi_line: bool = False
) -> DataFrame:
    """CSV with a header line and column types inferred from the text.

    Inference reads the data once more; ``sampling_ratio`` below 1 trades
    exactness of the inferred types for a cheaper pass on very large inputs.
    """
    return spark.read.options(**CSV_OPTIONS).csv(
        path, header=True, inferSchema=True, sep=sep, samplingRatio=sampling_ratio, multiLine=multi_line
    )


def read_csv_with_schema(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str,
    sep: str = ",",
    header: bool = True,
    multi_line: bool = False,
) -> DataFrame:
    """CSV bound to a declared schema by position; empty fields read as null."""
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path, header=header, sep=sep, multiLine=multi_line)


def load_checked_csv(
    spark: SparkSession, path: str, schema: T.StructType | str, sep: str = ",", multi_line: bool = False
) -> DataFrame:
    """Read a CSV file with a declared schema, refusing any path not ending in ``.csv``.

    The suffix is checked before Spark touches the path.
    """
    if not str(path).endswith(".csv"):
        raise ValueError(f"expected a path ending in .csv, got {path!r}")
    return read_csv_with_schema(spark, path, schema, sep=sep, multi_line=multi_line)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", sep: str = ",") -> None:
    """Write CSV with a header line, quoting as the readers here expect."""
    df.write.options(**CSV_OPTIONS).mode(mode).csv(path, header=True, sep=sep)


# ---------------------------------------------------------------- JSON lines


def read_json_inferred(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """JSON lines with a schema inferred from the data; unreadable lines show
    up in a ``_corrupt_record`` column."""
    return spark.read.json(path, samplingRatio=sampling_ratio)


def json_column_inferred(df: DataFrame, column: str, stage_path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """A table from a column of JSON text, with a schema inferred from the values.

    Spark infers JSON schemas only when reading files, so the non-null values
    are first landed as text lines under ``stage_path`` (a new folder); the
    lines are then read as JSON with inference.
    """
    texts = df.where(F.col(column).isNotNull()).select(F.col(column).alias("value"))
    texts.write.mode("errorifexists").text(stage_path)
    return read_json_inferred(df.sparkSession, stage_path, sampling_ratio)


def read_json_permissive(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON lines against ``schema`` keeping every line that isn't blank.

    A line that is not one complete JSON object has all fields null; a field
    whose value does not fit its type is null. Either way ``_corrupt_record``
    holds the line's text, whichever columns a later step reads.
    """
    lines = spark.read.text(path).where(F.trim("value") != "")
    return _parsed_texts(lines, schema)


def _parsed_texts(texts: DataFrame, schema: T.StructType) -> DataFrame:
    """The declared fields of every ``value``, with the text of bad ones in ``_corrupt_record``."""
    parsed = texts.select("value", parse_json(F.col("value"), schema, keep_corrupt=True).alias("_doc"))
    corrupt = F.when(F.col("_doc").isNull(), F.col("value")).otherwise(F.col("_doc").getField(CORRUPT_COLUMN))
    return parsed.select(*[F.col("_doc").getField(n).alias(n) for n in schema.fieldNames()], corrupt.alias(CORRUPT_COLUMN))


def read_json_failfast(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON lines against ``schema``; a malformed line anywhere is an error.

    All lines are checked before any row is returned, so the outcome does not
    depend on the columns or the number of rows that a later step reads.
    """
    lines = read_json_permissive(spark, path, schema)
    bad = lines.where(F.col(CORRUPT_COLUMN).isNotNull()).select(CORRUPT_COLUMN).first()
    if bad:
        raise ValueError(f"malformed JSON line below {path}: {bad[0][:200]}")
    return lines.drop(CORRUPT_COLUMN)


@dataclass
class SplitJson:
    """The outcome of :func:`split_json_lines`: every line as parsed
    (``lines``, with ``_corrupt_record``), the good records, and the
    quarantined line texts with their location."""

    lines: DataFrame
    good: DataFrame
    quarantine: DataFrame
    location: str


def split_json_lines(
    spark: SparkSession, path: str, schema: T.StructType, out_path: str, mode: str = "errorifexists"
) -> SplitJson:
    """Separate well-formed JSON lines from malformed ones in a single pass.

    Every line is parsed against the full schema once and written, in one
    job, under ``out_path`` partitioned by ``record_status``: ``good`` holds
    the typed records, ``bad`` the original text of every other line in
    ``_corrupt_record``. Because the split is stored, later steps that read
    only some columns still see exactly the good records (Spark would
    otherwise check only the columns a query reads). Good plus bad equals the
    number of input lines, and no line is in both. ``mode="overwrite"``
    replaces an earlier split at ``out_path``.
    """
    parsed = read_json_permissive(spark, path, schema)
    status = F.when(F.col(CORRUPT_COLUMN).isNull(), F.lit("good")).otherwise(F.lit("bad"))
    parsed.withColumn(STATUS_COLUMN, status).write.mode(mode).partitionBy(STATUS_COLUMN).parquet(out_path)
    stored_schema = T.StructType(
        with_corrupt_column(schema).fields + [T.StructField(STATUS_COLUMN, T.StringType())]
    )
    stored = spark.read.schema(stored_schema).parquet(out_path)
    lines = stored.drop(STATUS_COLUMN)
    good = stored.where(F.col(STATUS_COLUMN) == "good").select(*schema.fieldNames())
    bad = stored.where(F.col(STATUS_COLUMN) == "bad").select(F.col(CORRUPT_COLUMN).alias("value"))
    return SplitJson(lines=lines, good=good, quarantine=bad, location=f"{out_path}/{STATUS_COLUMN}=bad")


def read_json_drop_malformed(spark: SparkSession, path: str, schema: T.StructType, out_path: str) -> DataFrame:
    """Only the well-formed lines, typed; see :func:`split_json_lines`."""
    return split_json_lines(spark, path, schema, out_path).good


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write JSON lines; fails when the path exists unless ``mode="overwrite"``."""
    df.write.mode(mode).json(path)


def write_text_lines(df: DataFrame, column: str, path: str, mode: str = "errorifexists") -> None:
    """Write one string column as plain text, one value per line."""
    df.select(F.col(column).alias("value")).write.mode(mode).text(path)


def json_round_trip(
    df: DataFrame, path: str, schema: T.StructType, mode: str = "errorifexists"
) -> DataFrame:
    """Write ``df`` as JSON lines and read the files back with ``schema``."""
    write_json_lines(df, path, mode)
    return df.sparkSession.read.schema(schema).json(path)


def csv_to_json(
    spark: SparkSession,
    csv_path: str,
    schema: T.StructType,
    json_path: str,
    mode: str = "errorifexists",
) -> DataFrame:
    """Read a CSV file with a declared schema, store it as JSON lines and read those back."""
    return json_round_trip(read_csv_with_schema(spark, csv_path, schema), json_path, schema, mode)


# ---------------------------------------------------------------- documents


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per file under ``path`` (searched recursively) with its whole text in ``value``."""
    return spark.read.option("recursiveFileLookup", True).text(path, wholetext=True)


def read_json_documents(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Whole-file JSON documents (one value spread over many lines per file).

    Every file under ``path`` gives one row with the declared fields; a file
    that does not parse gives a row of nulls with its text in
    ``_corrupt_record``, as does a file with a field that does not fit its
    type (that field alone is null). Each file is parsed from its text, so
    the result is the same whichever columns a later step reads.
    """
    return _parsed_texts(read_whole_files(spark, path), schema)


def readable_documents(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Only the documents whose file is one complete JSON object, typed."""
    texts = read_whole_files(spark, path).where(is_json_object(F.col("value")))
    doc = parse_json(F.col("value"), schema)
    return texts.select(*[doc.getField(n).alias(n) for n in schema.fieldNames()])


# ---------------------------------------------------------------- Parquet


def parquet_round_trip(df: DataFrame, path: str, schema: T.StructType, mode: str = "errorifexists") -> DataFrame:
    """Store ``df`` as Parquet and read the files back with a declared schema."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)
