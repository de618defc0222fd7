"""Jobs over small hand-built inputs with edge cases."""

from pyspark.sql import functions as F

from tidepool.plans import geo
from tidepool.plans.passengers import age_by_sex


def test_age_by_sex_has_total_and_null_group(spark):
    df = spark.createDataFrame(
        [("male", 20.0), ("male", None), ("female", 30.0), (None, 50.0), ("female", 0.5)], "sex string, age double"
    )
    got = {(r.scope, r.sex): r.avg_age for r in age_by_sex(df).collect()}
    assert got == {("all", None): 25.125, ("sex", "male"): 20.0, ("sex", "female"): 15.25, ("sex", None): 50.0}


# Made-up geo documents: complete, cut short, empty features, a feature
# without properties, and one with a population written as text.
DOCS = [
    ("a.json", '{\n "id": 1, "type": "C",\n "meta": {"id": "m1", "name": "One", "updated": 5},\n'
     ' "features": [\n  {"id": 10, "type": "F", "properties": {"name": "x", "category": "town", "population": 7},\n'
     '   "geometry": {"type": "Point", "coordinates": [1.5, 2.5]}},\n'
     '  {"id": 11, "type": "F", "geometry": null}\n ]\n}'),
    ("b.json", '{\n "id": 2, "meta": {"id": "m2"},\n "features": [\n  {"id": 20, "properties": {"categ'),
    ("c.json", '{"id": 3, "features": []}'),
    ("d.json", '{"id": 4, "features": [{"id": 40, "properties": {"category": "town", "population": "many"}}]}'),
]


def land_docs(spark, path):
    df = spark.createDataFrame(DOCS, "file_name string, body string")
    df.repartition("file_name").write.partitionBy("file_name").text(path)


def test_geo_jobs_on_small_documents(spark, scratch):
    path = f"{scratch}/docs"
    land_docs(spark, path)
    read = geo.geo_docs_read_multiline(spark, path)
    bad = read.where(F.col("_corrupt_record").isNotNull()).collect()
    assert len(bad) == 1 and bad[0].id is None and bad[0]._corrupt_record.startswith('{\n "id": 2')
    assert read.count() == 4
    flat = geo.geo_docs_flatten(spark, path)
    assert flat.columns == ["id", "type", "meta_id", "meta_name", "meta_updated", "features"]
    assert sorted(r.id for r in flat.collect()) == [1, 3, 4]
    features = geo.geo_features_explode(spark, path)
    assert features.columns == [
        "doc_id", "meta_id", "meta_name", "feature_id", "feature_type", "properties_name",
        "properties_category", "properties_population", "geometry_type", "geometry_coordinates",
    ]
    rows = {r.feature_id: r for r in features.collect()}
    assert sorted(rows) == [10, 11, 40]
    assert rows[10].geometry_coordinates == [1.5, 2.5] and rows[11].properties_category is None
    assert rows[40].properties_population is None and rows[40].properties_category == "town"
    counts = {r.category: tuple(r)[1:] for r in geo.geo_feature_counts(spark, path).collect()}
    assert counts == {"town": (2, 1, 7), None: (1, 0, None)}
