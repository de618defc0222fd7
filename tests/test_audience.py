"""Shared authors of tags from saved days against exact sets, on uses made up here."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tidepool.operators.audience import save_author_summaries, shared_authors

DAYS = [dt.date(2025, 3, d) for d in (1, 2, 3)]


def test_any_span_of_days_is_answered_from_the_summaries(spark, scratch):
    rng = random.Random(1)
    uses = [(rng.choice(DAYS), rng.choice("abcde"), rng.choice([None, *"pqrstuvwxyz"])) for _ in range(120)] + [(DAYS[0], "silent", None)] * 60
    table = spark.createDataFrame(uses, "day date, tag string, author string")
    save_author_summaries(table.where(F.col("day") < F.lit(DAYS[2])), scratch)
    save_author_summaries(table.where(F.col("day") == F.lit(DAYS[2])), scratch)
    with pytest.raises(ValueError):
        save_author_summaries(table, scratch)
    for first, last in ((None, None), (DAYS[1], None), (DAYS[0], DAYS[0])):
        inside = [u for u in uses if (first or DAYS[0]) <= u[0] <= (last or DAYS[2])]
        authors = defaultdict(set)
        for _, tag, author in inside:
            authors[tag] |= {author} - {None}
        counts = Counter(tag for _, tag, _ in inside)
        top = sorted(counts, key=lambda tag: (-counts[tag], tag))[:4]
        expected = {(a, b, len(authors[a]), len(authors[b]), len(authors[a] & authors[b])) for a in top for b in top if a < b}
        assert {tuple(r) for r in shared_authors(spark, scratch, 4, first, last).collect()} == expected


def test_estimates_of_large_audiences(spark, scratch):
    people = spark.range(400_000).withColumn("day", F.lit(DAYS[0]))
    uses = people.where("id < 250000").withColumn("tag", F.lit("a")).union(people.where("id >= 150000").withColumn("tag", F.lit("b")))
    save_author_summaries(uses.select("day", "tag", F.col("id").cast("string").alias("author")), scratch)
    row, = shared_authors(spark, scratch).collect()
    assert all(abs(found - exact) <= 0.03 * 400_000 for found, exact in zip(row[2:], (250_000, 250_000, 100_000), strict=True))
