"""Null profiling and repair over any schema.

Spark's rules are kept: ``isNull`` does not match NaN, while ``na.fill`` on
numeric columns and ``na.drop`` treat NaN as missing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.operators.columns import col, require_columns


def null_counts(df: DataFrame, name_col: str = "column_name", count_col: str = "null_count") -> DataFrame:
    """One row per column of ``df`` with its number of nulls, zeros included.

    All counts come from a single aggregate pass; the one-row result is then
    turned into rows.
    """
    aliases = [f"c{i}" for i in range(len(df.columns))]
    counts = df.agg(*[F.count_if(col(c).isNull()).alias(a) for c, a in zip(df.columns, aliases)])
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias(name_col), F.col(a).cast("long").alias(count_col))
            for c, a in zip(df.columns, aliases)
        ]
    )
    return counts.select(F.inline(pairs))


def null_count_column(df: DataFrame, name: str) -> DataFrame:
    """One row: the number of nulls in column ``name`` (checked first)."""
    require_columns(df, name)
    return df.agg(F.count_if(col(name).isNull()).cast("long").alias("null_count"))


def nulls_per_row(df: DataFrame) -> Column:
    """Number of null fields in each row, as an integer column expression."""
    terms = [col(c).isNull().cast("int") for c in df.columns]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def null_row_histogram(df: DataFrame, out: str = "nulls_in_row") -> DataFrame:
    """How many rows have 0, 1, 2, ... null fields."""
    return df.select(nulls_per_row(df).alias(out)).groupBy(out).agg(F.count(F.lit(1)).alias("rows"))


def fill_strings(df: DataFrame, value: str = "0") -> DataFrame:
    """Replace nulls with ``value`` in every string column; others are untouched."""
    return df.na.fill(value)


def fill_numeric(df: DataFrame, name: str, value: float | int = 0) -> DataFrame:
    """Replace null (and NaN for floating columns) with ``value`` in one checked column."""
    require_columns(df, name)
    return df.na.fill(value, subset=[name])


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Keep only rows with no null (or NaN) in ``subset`` (default: every column)."""
    return df.na.drop(how="any", subset=list(subset) if subset else None)


def replace_values(df: DataFrame, mapping: Mapping[str, str], columns: Sequence[str]) -> DataFrame:
    """Replace exact values in ``columns`` once (replacements are not chained)."""
    require_columns(df, *columns)
    return df.na.replace(dict(mapping), subset=list(columns))
