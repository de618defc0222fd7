"""How many shared groups lie between one member and every other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.session import work_path


def hop_distances(memberships: DataFrame, member: str, group: str, start: object) -> DataFrame:
    """``(member, distance)``: the fewest links from ``start`` to every member, null if none lead there.

    Two members are linked if they share a group; repeated memberships change
    nothing. A breadth-first search writes one level of members per round to shared
    storage. Members next to a level are on that level, the one before or
    the one after, so a round compares its finds with two levels only. Large
    groups are never expanded into pairs. An unknown start raises ``ValueError``.
    """
    spark, root = memberships.sparkSession, work_path(memberships.sparkSession, "distances")
    memberships.select(member, group).distinct().write.parquet(f"{root}/memberships")
    links = spark.read.parquet(f"{root}/memberships")
    people = links.select(member)
    before, level, distance = people.limit(0), people.where(F.col(member) == F.lit(start)).distinct(), 0
    if level.isEmpty():
        raise ValueError(f"unknown {member}: {start!r}")
    while True:
        path = f"{root}/levels/distance={distance}"
        level.write.parquet(path)
        level = spark.read.schema(people.schema).parquet(path)
        if level.isEmpty():
            break
        groups = links.join(level, member, "left_semi").select(group).distinct()
        near = links.join(groups, group, "left_semi").select(member).distinct()
        before, level, distance = level, near.join(level.union(before), member, "left_anti"), distance + 1
    reached = spark.read.parquet(f"{root}/levels").select(member, F.col("distance").cast("int").alias("distance"))
    return people.distinct().join(reached, member, "left")
