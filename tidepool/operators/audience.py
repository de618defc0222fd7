"""How many people two tags share, from small summaries saved for each day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.sources.tables import folder_names

#: A set summary keeps up to 2**15 of a tag's authors; beyond that, its errors stay near half a percent of all authors compared.
SUMMARY_SIZE = 15
SUMMARY_SCHEMA = "tag string, uses bigint, authors binary, day date"


def save_author_summaries(uses: DataFrame, path: str) -> None:
    """Add the days of ``uses (day, tag, author)`` to the summaries below ``path``.

    Each day and tag gets its number of uses and a mergeable summary (theta sketch) of its
    distinct authors. Null authors don't count as people. Earlier days are neither read nor
    changed; a day that is already there is refused, so nothing counts twice.
    """
    new = {f"day={row['day']}" for row in uses.select("day").where("day is not null").distinct().collect()}
    if there := new.intersection(folder_names(uses.sparkSession, path)):
        raise ValueError(f"already summarised: {', '.join(sorted(there))}")
    days = uses.where("day is not null").groupBy("day", "tag")
    days.agg(F.count("*").alias("uses"), F.theta_sketch_agg("author", SUMMARY_SIZE).alias("authors")).write.mode("append").partitionBy("day").parquet(path)


def shared_authors(spark: SparkSession, path: str, k: int = 30, first: date | None = None, last: date | None = None) -> DataFrame:
    """``(tag_a, tag_b, authors_a, authors_b, shared)`` for every two of the ``k`` most used tags of a span of days.

    Only the summaries of the days from ``first`` to ``last``, both included, are read. Up to
    ``2**SUMMARY_SIZE`` authors of a tag the numbers are exact, beyond that estimates.
    """
    days = spark.read.schema(SUMMARY_SCHEMA).parquet(path)
    if first:
        days = days.where(F.col("day") >= F.lit(first))
    if last:
        days = days.where(F.col("day") <= F.lit(last))
    top = days.groupBy("tag").agg(F.sum("uses").alias("uses")).orderBy(F.desc("uses"), "tag").limit(k).select("tag")
    tags = days.join(F.broadcast(top), "tag").groupBy("tag").agg(F.theta_union_agg("authors", SUMMARY_SIZE).alias("authors"))
    pairs = tags.toDF("tag_a", "a").join(tags.toDF("tag_b", "b"), F.col("tag_a") < F.col("tag_b"))
    numbers = {"authors_a": F.col("a"), "authors_b": F.col("b"), "shared": F.theta_intersection("a", "b")}
    return pairs.select("tag_a", "tag_b", *[F.theta_sketch_estimate(c).cast("bigint").alias(name) for name, c in numbers.items()])
