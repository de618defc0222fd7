"""Influence through shared groups and similar texts against plain versions, on rows made up here."""

import random
import re

import numpy as np
import pytest

from tidepool.operators.influence import influence, passed_on, placed


def test_influence_matches_solving_the_equations(spark):
    rng = random.Random(3)
    rows = {(f"p{min(int(rng.paretovariate(0.7)), 40)}", rng.randrange(25)) for _ in range(140)} | {("alone", 99), ("twin1", 3), ("twin2", 3)}
    people, groups = sorted({p for p, _ in rows}), sorted({g for _, g in rows})
    member = np.zeros((len(people), len(groups)))
    for p, g in rows:
        member[people.index(p), groups.index(g)] = 1
    walk = (member / member.sum(axis=0)) @ (member / member.sum(axis=1, keepdims=True)).T
    exact = np.linalg.solve(np.eye(len(people)) - 0.85 * walk, np.full(len(people), 0.15 / len(people)))
    given = spark.createDataFrame([*rows, *list(rows)[:20], (None, 1), ("nobody", None)], "member string, group int")
    found = {r["member"]: r for r in influence(given).collect()}
    assert sorted(found) == people
    assert np.allclose([found[p]["score"] for p in people], exact, rtol=1e-3, atol=0)
    assert [found[p]["groups"] for p in people] == member.sum(axis=1).tolist()
    assert influence(given.where("false")).count() == 0


def test_only_sums_move_between_members_and_groups(spark):
    links = spark.createDataFrame([(m, g, 2, 2) for m in range(9) for g in (m, m + 1)], "m long, g long, size long, groups long")
    by_member, by_group = placed(links, "m", 3), placed(links, "g", 3)
    passed = passed_on(by_member, by_group, spark.range(9).selectExpr("id as m", "1D as score"), 3)
    plan = passed._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"Exchange[^\n]*\n[^\n]*InMemoryTableScan", plan) and plan.count("InMemoryTableScan") == 2
    assert {r["m"]: r["passed"] for r in passed.collect()} == {m: 0.75 if m in (0, 8) else 1.0 for m in range(9)}
    by_member.unpersist()
    by_group.unpersist()


def similarity(a, b):
    a, b = ({t[i : i + 3] for i in range(len(t) - 2)} or {t} for t in (a, b))
    return len(a & b) / len(a | b)
