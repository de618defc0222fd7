"""Ranking the members of shared groups by how well connected they are."""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.session import work_path
from tidepool.sources.files import parquet_round_trip


LINKS_PER_PART = 250_000


def placed(links: DataFrame, key: str, parts: int) -> DataFrame:
    """``links`` kept on the executors' disks, in ``parts`` partitions by ``key`` and in its order."""
    return links.repartition(parts, key).sortWithinPartitions(key).persist(StorageLevel.DISK_ONLY)


def passed_on(by_member: DataFrame, by_group: DataFrame, scores: DataFrame, parts: int) -> DataFrame:
    """``(m, passed)``: what every member gets when all pass their scores to their groups, and these to their members."""
    given = by_member.join(scores.select("m", "score").repartition(parts, "m"), "m")
    totals = given.groupBy("g").agg(F.sum(F.col("score") / F.col("groups")).alias("total"))
    return by_group.join(totals.repartition(parts, "g"), "g").groupBy("m").agg(F.sum(F.col("total") / F.col("size")).alias("passed"))


def influence(members: DataFrame, damping: float = 0.85, tolerance: float = 1e-3) -> DataFrame:
    """``(member, groups, score)`` for every member in ``members (member, group)``.

    ``score`` is the member's share of an endless random walk that goes, with chance
    ``damping``, to one of the member's groups and on to one of its members, and otherwise
    to any member. Repeated rows change nothing; rows without member or group are left out.

    A round passes the scores through the groups' totals, so a group is never
    expanded into pairs. The links stay where they are, once placed by member and once by
    group; only sums move between them. Such a walk has only real eigenvalues from 0 to ``damping``, which lets
    every round (Chebyshev's method) gain more than plain repetition: about 25 rounds
    for a hundred thousand members, and three more for ten times as many. The number is
    chosen for each score to be within ``tolerance`` of its exact value.
    """
    if not 0 < damping < 1:
        raise ValueError("damping lies between 0 and 1")
    spark = members.sparkSession

    def kept(df: DataFrame) -> DataFrame:
        return parquet_round_trip(df, work_path(spark, "influence"), df.schema)

    pairs = kept(members.select("member", "group").dropna().distinct())
    # Numbers take less room than the given keys in every round's shuffles.
    groups = kept(pairs.groupBy("group").agg(F.count("*").alias("size")).withColumn("g", F.monotonically_increasing_id()))
    people = kept(pairs.groupBy("member").agg(F.count("*").alias("groups")).withColumn("m", F.monotonically_increasing_id()))
    n = people.count()
    if not n:
        return people.withColumn("score", F.lit(0.0))
    links = kept(pairs.join(groups, "group").join(people, "member").select("m", "g", "size", "groups"))
    parts = 2 + links.count() // LINKS_PER_PART
    by_member, by_group = placed(links.select("m", "g", "groups"), "m", parts), placed(links.select("m", "g", "size"), "g", parts)
    spread = damping / (2 - damping)
    gain = (1 - math.sqrt(1 - spread * spread)) / spread
    rounds = math.ceil(math.log(tolerance / (4 * n)) / math.log(gain))
    scores = people.select("m", F.lit(1 / n).alias("score"), F.lit(0.0).alias("last"))
    weight = 1.0
    for k in range(rounds):
        passed = passed_on(by_member, by_group, scores, parts)
        step = 2 / (2 - damping) * ((1 - damping) / n + damping * F.col("passed") - F.col("score"))
        score = weight * (step + F.col("score") - F.col("last")) + F.col("last")
        scores = kept(scores.join(passed, "m").select("m", score.alias("next"), F.col("score").alias("last")).select("m", F.col("next").alias("score"), "last"))
        weight = 1 / (1 - spread * spread / 2) if k == 0 else 1 / (1 - spread * spread * weight / 4)
    by_member.unpersist()
    by_group.unpersist()
    return people.join(scores, "m").select("member", "groups", "score")
