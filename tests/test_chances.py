"""Held-out chances: they never see the row's own outcome, and are no worse than plain shares of groups."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tidepool.operators.chances import held_out_chance
from tidepool.plans import passengers


def test_rates_are_drawn_towards_the_wider_group(spark):
    # Two folds; the chance of fold 0 comes from fold 1 alone.
    rows = [(0, "a", 1)] + [(1, "a", 1)] * 3 + [(1, "a", 0)] + [(1, "b", 0)] * 4 + [(1, None, None)]
    table = spark.createDataFrame(rows, "fold int, kind string, hit int")
    found = held_out_chance(table, "hit", F.col("fold"), [F.col("kind")], prior_rows=4)
    assert found.where("fold = 0").first()["chance"] == pytest.approx((3 + 4 * 3 / 8) / 8)
    assert found.where("fold = 1 and kind = 'b'").first()["chance"] == pytest.approx(1.0)
    assert found.count() == len(rows)
    assert held_out_chance(table.where("fold = 0"), "hit", F.col("fold"), [F.col("kind")]).first()["chance"] == pytest.approx(0.5)
    assert held_out_chance(table.where("false"), "hit", F.col("fold"), [F.col("kind")]).count() == 0


def test_survival_chances_are_about_as_good_as_group_shares_or_better(spark, tables_root):
    root = os.path.join(os.path.dirname(tables_root), "sf0.1")
    rows = spark.read.parquet(f"{root}/passengers.parquet").collect()
    chance = {r["passenger_id"]: r["chance"] for r in passengers.passengers_survival_chance(spark, root).collect()}
    assert len(chance) == len(rows) and all(0 <= c <= 1 for c in chance.values())
    alike = defaultdict(list)
    for r in rows:
        alike[r["sex"], r["pclass"]].append((r["passenger_id"] % 5, r["survived"]))
    plain = learnt = 0.0
    for r in rows:
        others = [s for fold, s in alike[r["sex"], r["pclass"]] if fold != r["passenger_id"] % 5]
        plain += (sum(others) / len(others) - r["survived"]) ** 2 / len(rows)
        learnt += (chance[r["passenger_id"]] - r["survived"]) ** 2 / len(rows)
    assert learnt <= plain + 0.002


def test_own_outcome_has_no_influence(spark, tables_root, scratch):
    given = spark.read.parquet(f"{tables_root}/passengers.parquet")
    changed = F.col("passenger_id") == given.agg(F.min("passenger_id")).first()[0]
    other = given.withColumn("survived", F.when(changed, 1 - F.col("survived")).otherwise(F.col("survived")))
    other.withColumn("boat", F.when(~changed, F.col("boat"))).write.parquet(f"{scratch}/passengers.parquet")
    found = [passengers.passengers_survival_chance(spark, root).orderBy("passenger_id").first()["chance"] for root in (tables_root, scratch)]
    assert found[0] == pytest.approx(found[1])
