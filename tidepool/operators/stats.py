"""Grouped and summary statistics.

Several statistics over one table are computed in a single aggregate, so
the data is scanned once and the partial aggregates are combined map-side
before the (small) shuffle. Aggregates skip nulls; a null key is a group.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.operators.columns import col, require_columns

SUMMARY_STATISTICS = ("count", "mean", "stddev", "min", "25%", "50%", "75%", "max")
DESCRIBE_STATISTICS = ("count", "mean", "stddev", "min", "max")


def accuracy_for(relative_error: float) -> int:
    """``percentile_approx`` accuracy giving at most ``relative_error`` rank error."""
    if relative_error <= 0:
        raise ValueError("relative error must be positive")
    return max(1, math.ceil(1.0 / relative_error))


def rows_from_columns(one_row: DataFrame, rows: Sequence[tuple[str, Mapping[str, str]]], key: str) -> DataFrame:
    """Turn a one-row aggregate into several rows.

    ``rows`` lists ``(key value, {output column: aggregate column})``.
    """
    outputs = list(rows[0][1].keys())
    structs = [
        F.struct(F.lit(k).alias(key), *[F.col(src).alias(out) for out, src in mapping.items()])
        for k, mapping in rows
    ]
    return one_row.select(F.inline(F.array(*structs))).select(key, *outputs)


def money_stats(df: DataFrame, mean_of: str, spread_of: str) -> DataFrame:
    """Row count, mean of one column and sample spread of another, in one pass."""
    require_columns(df, mean_of, spread_of)
    spread = col(spread_of).cast("double")
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(col(mean_of)).cast("double").alias("mean"),
        F.stddev_samp(spread).alias("stddev"),
        F.var_samp(spread).alias("variance"),
    )


def compare_means(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Plain means of several columns side by side: ``{output: column}``."""
    require_columns(df, *columns.values())
    return df.agg(*[F.avg(col(c)).cast("double").alias(out) for out, c in columns.items()])


def group_count(df: DataFrame, key: str, alias: str = "count") -> DataFrame:
    require_columns(df, key)
    return df.groupBy(col(key)).agg(F.count(F.lit(1)).alias(alias))


def group_mean(df: DataFrame, value: str, group: str, alias: str | None = None) -> DataFrame:
    """Mean of ``value`` per ``group``; both names are checked before planning."""
    require_columns(df, value, group)
    return df.groupBy(col(group)).agg(F.avg(col(value)).cast("double").alias(alias or f"avg_{value}"))


def group_aggregates(df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column]) -> DataFrame:
    """Several named aggregates per key combination: ``{output: aggregate}``."""
    require_columns(df, *keys)
    return df.groupBy(*[col(k) for k in keys]).agg(*[m.alias(out) for out, m in measures.items()])


def most_frequent(df: DataFrame, value: Column, value_name: str, count_name: str = "count") -> DataFrame:
    """The most common non-null value; ties go to the smallest value.

    Counting is a partial-then-final aggregate, so a heavily repeated value
    never gathers its rows in one task; the winner is a one-row top-k.
    """
    counted = (
        df.select(value.alias(value_name))
        .where(F.col(value_name).isNotNull())
        .groupBy(value_name)
        .agg(F.count(F.lit(1)).alias(count_name))
    )
    return counted.orderBy(F.col(count_name).desc(), F.col(value_name).asc()).limit(1)


def approx_medians(
    df: DataFrame,
    columns: Sequence[str],
    relative_error: float = 0.25,
    name_col: str = "column_name",
    value_col: str = "approx_median",
) -> DataFrame:
    """Approximate median of each column, one row per column, from one scan."""
    require_columns(df, *columns)
    acc = accuracy_for(relative_error)
    aliases = [f"m{i}" for i in range(len(columns))]
    one = df.agg(
        *[F.percentile_approx(col(c), 0.5, acc).cast("double").alias(a) for c, a in zip(columns, aliases)]
    )
    return rows_from_columns(one, [(c, {value_col: a}) for c, a in zip(columns, aliases)], name_col)


def describe_column(df: DataFrame, name: str) -> DataFrame:
    """count, mean, sample stddev, min and max of one checked numeric column as doubles."""
    require_columns(df, name)
    if not isinstance(df.schema[name].dataType, T.NumericType):
        raise ValueError(f"column {name!r} is not numeric")
    c = col(name)
    one = df.agg(
        F.count(c).cast("double").alias("count"),
        F.avg(c).cast("double").alias("mean"),
        F.stddev_samp(c.cast("double")).alias("stddev"),
        F.min(c).cast("double").alias("min"),
        F.max(c).cast("double").alias("max"),
    )
    return rows_from_columns(one, [(s, {"value": s}) for s in DESCRIBE_STATISTICS], "statistic")


def summary_stats(df: DataFrame, columns: Sequence[str], relative_error: float = 0.0001) -> DataFrame:
    """count, mean, sample stddev, min, approximate quartiles and max per column.

    One row per statistic, one double column per input column, all from one
    aggregate pass (quartiles use a mergeable quantile sketch). Columns must
    be numeric.
    """
    require_columns(df, *columns)
    text = [c for c in columns if not isinstance(df.schema[c].dataType, T.NumericType)]
    if text:
        raise ValueError(f"summary statistics need numeric columns; not numeric: {text}")
    acc = accuracy_for(relative_error)
    aggs = []
    for i, c in enumerate(columns):
        x = col(c).cast("double")
        q = F.percentile_approx(x, [0.25, 0.5, 0.75], acc)
        aggs += [
            F.count(x).cast("double").alias(f"count_{i}"),
            F.avg(x).alias(f"mean_{i}"),
            F.stddev_samp(x).alias(f"stddev_{i}"),
            F.min(x).alias(f"min_{i}"),
            q.alias(f"q_{i}"),
            F.max(x).alias(f"max_{i}"),
        ]
    one = df.agg(*aggs)
    for i in range(len(columns)):
        one = one.withColumns(
            {
                f"25%_{i}": F.col(f"q_{i}")[0],
                f"50%_{i}": F.col(f"q_{i}")[1],
                f"75%_{i}": F.col(f"q_{i}")[2],
            }
        )
    rows = [(s, {c: f"{s}_{i}" for i, c in enumerate(columns)}) for s in SUMMARY_STATISTICS]
    structs = [
        F.struct(F.lit(s).alias("statistic"), *[F.col(f"`{src}`").alias(out) for out, src in m.items()])
        for s, m in rows
    ]
    return one.select(F.inline(F.array(*structs)))


NUMBER_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$"


def column_summary(df: DataFrame, columns: Sequence[str], relative_error: float = 0.001) -> DataFrame:
    """count, mean, sample stddev, min, approximate quartiles and max of text and numeric columns.

    One row per column. In a text column the mean, the spread and the quartiles
    are taken over the values that are plain numbers; min and max compare text.
    """
    require_columns(df, *columns)
    rows = []
    for name in columns:
        c, text = col(name), isinstance(df.schema[name].dataType, T.StringType)
        number = F.when(c.rlike(NUMBER_TEXT), F.trim(c)).try_cast("double") if text else c.cast("double")
        quartiles = F.percentile_approx(number, [0.25, 0.5, 0.75], accuracy_for(relative_error))
        rows.append(
            F.struct(
                F.lit(name).alias("column_name"), F.count(c).alias("count"), F.avg(number).alias("mean"), F.stddev_samp(number).alias("stddev"),
                _plain(F.min(c), text).alias("min"), F.get(quartiles, F.lit(0)).alias("p25"), F.get(quartiles, F.lit(1)).alias("p50"),
                F.get(quartiles, F.lit(2)).alias("p75"), _plain(F.max(c), text).alias("max"),
            )
        )
    return df.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def _plain(value: Column, text: bool) -> Column:
    """A value as text, numbers without exponent or trailing zeros."""
    return value if text else F.regexp_replace(value.cast("decimal(38,9)").cast("string"), r"\.?0+$", "")
