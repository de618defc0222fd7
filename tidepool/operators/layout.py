"""Redistributing rows over partitions and measuring the result."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.operators.columns import col, require_columns


def repartition_even(df: DataFrame, n: int = 500) -> DataFrame:
    """Round-robin rows over exactly ``n`` partitions of nearly equal size."""
    return df.repartition(n)


def repartition_by_key(df: DataFrame, n: int, *keys: str, then_by: Sequence[str] = ()) -> DataFrame:
    """Hash rows on ``keys`` into at most ``n`` partitions; equal keys share one.

    Rows are sorted by key, and by the columns ``then_by``, before they are sent: like
    rows side by side compress to far less, which counts when ``n`` is small.
    """
    require_columns(df, *keys, *then_by)
    return df.sortWithinPartitions(*[col(c) for c in (*keys, *then_by)]).repartition(n, *[col(k) for k in keys])


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows held by each partition of ``df`` and their share of all rows
    (empty partitions do not appear).

    Each partition counts its own rows before the tiny shuffle, so this costs
    one pass and no data movement; the share is taken over the per-partition
    counts, one row per partition.
    """
    counts = (
        df.select(F.spark_partition_id().alias("partition_id"))
        .groupBy("partition_id")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    total = F.sum("rows").over(Window.partitionBy())
    return counts.withColumn("share", F.col("rows") / total)
