"""Nearest places and the fields of JSON texts against plain versions, on rows made up here."""

import json
import math
import random

import pytest
from tidepool.operators.nearest import nearest_places, reached_cells
from tidepool.plans import geo


def kilometres(a, b):
    """The haversine distance of two points in degrees."""
    (lon_a, lat_a), (lon_b, lat_b) = ((math.radians(x) for x in p) for p in (a, b))
    h = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6371 * math.asin(min(1.0, math.sqrt(h)))


@pytest.mark.parametrize("seed, k", [(1, 3), (2, 5), (3, 1)])
def test_no_unlisted_place_is_nearer(spark, seed, k):
    rng = random.Random(seed)
    places = [[(rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(rng.choice([1, 1, 3]))] for _ in range(60)]
    places += [[(20 + rng.gauss(0, 0.01), 50 + rng.gauss(0, 0.01))] for _ in range(60)]
    places += [[(20.5, 50.5)]] * 30 + [[(180.0, 10.0)], [(-180.0, 10.0)], [(179.999, 10.0)], [(-179.999, 10.0)], [(0.0, 90.0)], [(120.0, 90.0)], [(77.0, 89.999)]]
    table = spark.createDataFrame(list(enumerate(places)), "place int, points array<struct<lon: double, lat: double>>")
    found = {}
    for r in nearest_places(table, k).orderBy("place", "rank").collect():
        found.setdefault(r["place"], []).append((r["near"], r["distance_km"]))
    for i, points in enumerate(places):
        apart = {j: min(kilometres(a, b) for a in points for b in others) for j, others in enumerate(places) if j != i}
        assert len({near for near, _ in found[i]}) == k
        assert [d for _, d in found[i]] == pytest.approx(sorted(apart.values())[:k], abs=1e-4)
        assert [d for _, d in found[i]] == pytest.approx([apart[near] for near, _ in found[i]], abs=1e-4)


def test_a_place_is_sent_to_eight_cells_that_hold_all_within_reach(spark):
    rng = random.Random(4)
    points = [(i, *(rng.choice([0.0, 0.1, rng.uniform(-1, 1)]) for _ in "xyz")) for i in range(50)]
    cells = {}
    for r in reached_cells(spark.createDataFrame(points, "spot int, x double, y double, z double"), 0.05).collect():
        cells.setdefault(r["of"], set()).add((r["cx"], r["cy"], r["cz"]))
    for i, *at in points:
        assert len(cells[i]) == 8
        assert tuple(math.floor(c / 0.1) for c in at) in cells[i]
        assert all(tuple(math.floor((c + rng.uniform(-0.0499, 0.0499)) / 0.1) for c in at) in cells[i] for _ in range(20))


def test_few_places_list_all_others(spark):
    table = spark.createDataFrame([("a", [(0.0, 0.0)]), ("b", [(180.0, 0.0)])], "place string, points array<struct<lon: double, lat: double>>")
    found = {(r["place"], r["rank"], r["near"]): r["distance_km"] for r in nearest_places(table).collect()}
    assert found == pytest.approx({("a", 1, "b"): math.pi * 6371, ("b", 1, "a"): math.pi * 6371})
    assert nearest_places(table.where("place = 'a'")).count() == 0
    assert nearest_places(table.where("false")).count() == 0


def test_only_pairs_of_degrees_are_places(spark, scratch):
    coordinates = [[1, 2], [1, 2, 3], [], None, [181, 0], [0, 91], [None, 1], [1, 3, 50, 50], ["x", 1]]
    features = [{"id": i, "geometry": {"coordinates": c}} for i, c in enumerate(coordinates)] + [{"id": 99}, {"geometry": None}]
    rows = [("one.json", json.dumps({"features": features})), ("two.json", json.dumps({"features": None})), ("cut.json", '{"features": [')]
    spark.createDataFrame(rows, "file_name string, body string").write.parquet(f"{scratch}/geo_docs.parquet")
    found = {tuple(r)[:5] for r in geo.geo_nearest_features(spark, scratch).collect()}
    assert found == {("one.json", 1, 1, "one.json", 8), ("one.json", 8, 1, "one.json", 1)}


def json_type(value):
    names = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
    return names.get(type(value), "number")


def inner_values(value, path=""):
    inside = value.items() if isinstance(value, dict) else [("[]", v) for v in value] if isinstance(value, list) else []
    for name, inner in inside:
        place = path + name if name == "[]" or not path else f"{path}.{name}"
        yield place, json_type(inner)
        yield from inner_values(inner, place)
