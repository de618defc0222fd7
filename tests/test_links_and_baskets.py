"""Distances over shared groups, rules between items, and exact places in sorted order."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tidepool.operators.baskets import basket_rules
from tidepool.operators.distance import hop_distances
from tidepool.operators.ranking import fifths, values_at


def plain_distances(pairs, start):
    """Breadth-first search over (member, group) pairs."""
    found, level = {start: 0}, {start}
    while level:
        groups = {g for m, g in pairs if m in level}
        level = {m for m, g in pairs if g in groups} - set(found)
        found |= dict.fromkeys(level, max(found.values()) + 1)
    return {m: found.get(m) for m, _ in pairs}


def test_distances_over_a_long_chain_and_an_island(spark):
    pairs = [(f"p{i}", f"g{i + k}") for i in range(7) for k in (0, 1)] * 2 + [("far", "alone"), ("p3", "alone2")]
    got = hop_distances(spark.createDataFrame(pairs, "person string, club string"), "person", "club", "p0")
    assert {tuple(r) for r in got.collect()} == set(plain_distances(pairs, "p0").items())
    assert got.count() == 8
    with pytest.raises(ValueError):
        hop_distances(spark.createDataFrame(pairs, "person string, club string"), "person", "club", "nobody")


def plain_rules(baskets, least, min_confidence):
    counts = Counter(s for b in baskets for n in range(1, len(b) + 1) for s in combinations(sorted(b), n))
    for items, n in counts.items():
        for item in items if len(items) > 1 and n >= least else ():
            rest = tuple(i for i in items if i != item)
            if n / counts[rest] >= min_confidence:
                yield rest, item, n, round(n / counts[rest], 9), round(n / counts[rest] / (counts[(item,)] / len(baskets)), 9)


def test_rules_include_both_limits(spark):
    draw = random.Random(5)
    # 0.05 * 140 is slightly over 7 as a floating-point number; exactly 7 baskets hold x and y.
    baskets = [{"x", "y"} if i < 7 else {"x"} if i < 14 else set(draw.sample("abcde", draw.randint(1, 4))) for i in range(140)]
    lines = [(i, item) for i, b in enumerate(baskets) for item in b for _ in range(2)]
    got = basket_rules(spark.createDataFrame(lines, "basket int, item string"), "basket", "item")
    got = {(tuple(r.antecedent), r.consequent, r.baskets, round(r.confidence, 9), round(r.lift, 9)) for r in got.collect()}
    assert got == set(plain_rules(baskets, 7, 0.5)) and {("x",), ("y",)} <= {r[0] for r in got}
    assert basket_rules(spark.createDataFrame([], "basket int, item string"), "basket", "item").count() == 0


def test_places_in_sorted_order_are_exact(spark):
    draw = random.Random(3)
    values = [draw.choice([7, draw.randint(0, 3000)]) for _ in range(2003)]
    df = spark.createDataFrame([(v,) for v in [*values, None]], "v bigint")
    places = [1, 400, 1001, 1500, 2003]
    assert values_at(df, "v", places, bins=16) == [sorted(values)[p - 1] for p in places]
    assert values_at(df.limit(0), "v", [1]) == [None]
    for some in (values, [1, 1, 1], [1, 2, 3, 4, 5], [5]):
        df = spark.createDataFrame([(v,) for v in some], "v bigint")
        want = {v: 1 + 5 * sum(x < v for x in some) // len(some) for v in set(some)}
        assert dict(map(tuple, df.select("v", fifths(df, "v")).distinct().collect())) == want
