"""Counting who takes given steps in order and in time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def funnel(events: DataFrame, steps: Sequence[str], within: timedelta) -> DataFrame:
    """``(step, event_type, users)``: how many users reach each of ``steps``.

    A user reaches a step by events of all steps up to it, in their order, each strictly
    later than the one before and the last at most ``within`` after the first. ``events`` has
    user_id, ts and event_type; rows without one of them are left out.

    For every event that can be a step, the latest possible start of the steps
    before it is a running maximum, so no events are paired. Time is cut into
    stretches as long as ``within``; each is searched with the one before it, which spreads a very
    active user over many tasks.
    """
    if not steps or within < timedelta(0):
        raise ValueError("a funnel needs a step and a time limit of zero or more")
    limit = max(1, within // timedelta(microseconds=1))
    taken = events.where(F.col("event_type").isin(*steps) & F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    taken = taken.select("user_id", F.unix_micros(F.col("ts").cast("timestamp")).alias("at"), "event_type").distinct()
    stretch = F.floor(F.col("at") / F.lit(limit))
    taken = taken.withColumn("stretch", F.explode(F.array(stretch, stretch + 1)))
    earlier = Window.partitionBy("user_id", "stretch").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    for number, kind in enumerate(steps):
        start = F.max(f"start_{number - 1}").over(earlier) if number else F.col("at")
        in_time = (F.col("event_type") == kind) & (F.col("at") - start <= within // timedelta(microseconds=1))
        taken = taken.withColumn(f"start_{number}", F.when(in_time, start))
    reached = taken.groupBy("user_id").agg(*[F.max(F.col(f"start_{n}").isNotNull()).cast("int").alias(f"s{n}") for n in range(len(steps))])
    counts = reached.agg(*[F.coalesce(F.sum(f"s{n}"), F.lit(0)).alias(f"s{n}") for n in range(len(steps))])
    rows = [F.struct(F.lit(n + 1).alias("step"), F.lit(kind).alias("event_type"), F.col(f"s{n}").alias("users")) for n, kind in enumerate(steps)]
    return counts.select(F.inline(F.array(*rows)))
