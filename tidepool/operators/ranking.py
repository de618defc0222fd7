"""Sorting, first rows and top-k rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.operators.columns import col


def head_rows(df: DataFrame, order: Sequence[str], n: int = 3) -> DataFrame:
    """The first ``n`` rows in ascending order of ``order`` (a top-k, no full sort)."""
    return df.orderBy(*[col(c).asc() for c in order]).limit(n)


def sort_rows(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Global ascending sort (range-partitioned), nulls first."""
    return df.orderBy(*[col(c).asc_nulls_first() for c in order])


def top_counts(values: DataFrame, value_col: str, k: int, count_col: str = "count") -> DataFrame:
    """The ``k`` most frequent values of ``value_col``; ties go to the smaller value.

    The count is a partial/final aggregate, so a very frequent value is
    pre-counted on every partition; the ranking is a bounded top-k.
    """
    counts = values.groupBy(value_col).agg(F.count(F.lit(1)).alias(count_col))
    return counts.orderBy(F.col(count_col).desc(), F.col(value_col).asc()).limit(k)


def values_at(df: DataFrame, column: str, places: Sequence[int], bins: int = 200) -> list:
    """The values at ``places`` (from 1) of a column in ascending order, exactly; nulls don't count.

    Equal values are counted first. Approximate quantiles then split the rest into
    ranges of similar size, and only the ranges that hold a wanted place are
    sorted, so that no task sees the whole column.
    """
    counted = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
    edges = counted.agg(F.percentile_approx("value", [i / bins for i in range(1, bins)], 10 * bins)).first()[0]
    if not edges:
        return [None] * len(places)
    kind = counted.schema["value"].dataType
    limits = F.array(*[F.lit(e).cast(kind) for e in sorted(set(edges))])
    ranged = counted.select("value", "n", F.size(F.filter(limits, lambda e: e < F.col("value"))).alias("range"))
    sizes = sorted(map(tuple, ranged.groupBy("range").agg(F.sum("n")).collect()))
    found, end = {}, 0
    for number, size in sizes:
        found |= {p: (number, p - end) for p in places if end < p <= end + size}
        end += size
    reached = F.sum("n").over(Window.partitionBy("range").orderBy("value"))
    sorted_ranges = ranged.where(F.col("range").isin([number for number, _ in found.values()])).withColumn("reached", reached)
    wanted = [F.min(F.when((F.col("range") == found[p][0]) & (F.col("reached") >= found[p][1]), F.col("value"))) for p in places]
    return list(sorted_ranges.agg(*[w.alias(f"v{i}") for i, w in enumerate(wanted)]).first())


def fifths(df: DataFrame, column: str) -> Column:
    """A score from 1 to 5: ``1 + floor(5 * s / n)`` with ``s`` of the ``n`` rows strictly smaller.

    ``s`` reaches a fifth of the rows exactly where the value exceeds the one at
    that place in sorted order, so four values of the column decide every score.
    """
    n = df.count()
    limits = values_at(df, column, [-(-n * k // 5) for k in range(1, 5)]) if n else []
    kind = df.schema[column].dataType
    return sum(((F.col(column) > F.lit(v).cast(kind)).cast("int") for v in limits), F.lit(1))
