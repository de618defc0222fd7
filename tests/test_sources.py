import os

import pytest
from pyspark.sql import types as T

from tidepool.sources import files

SCHEMA = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.StringType())])
# Made-up lines for the tests: one good, one with a wrong type, one cut short.
LINES = ['{"a":1,"b":"x"}', '{"a":"zz","b":"y"}', "{broken"]


@pytest.fixture()
def lines_path(spark, scratch):
    path = f"{scratch}/lines"
    spark.createDataFrame([(v,) for v in LINES], "value string").coalesce(1).write.text(path)
    return path


def test_json_modes(spark, lines_path, scratch):
    perm = sorted((tuple(r) for r in files.read_json_permissive(spark, lines_path, SCHEMA).collect()), key=str)
    assert perm == sorted([(1, "x", None), (None, "y", LINES[1]), (None, None, LINES[2])], key=str)
    dropped = files.read_json_drop_malformed(spark, lines_path, SCHEMA, f"{scratch}/split")
    assert [tuple(r) for r in dropped.collect()] == [(1, "x")]
    # Only one column read later: the split is stored, so the bad lines stay out.
    assert dropped.select("b").count() == 1
    with pytest.raises(Exception):
        files.read_json_failfast(spark, lines_path, SCHEMA).collect()
    split = files.split_json_lines(spark, lines_path, SCHEMA, f"{scratch}/split2")
    bad = sorted(r.value for r in split.quarantine.collect())
    assert split.good.count() == 1 and bad == sorted(LINES[1:])
    stored = spark.read.parquet(split.location).count()
    assert stored == 2


def test_checked_csv_rejects_suffix_before_reading(spark):
    with pytest.raises(ValueError, match=".csv"):
        files.load_checked_csv(spark, "/nowhere/people.txt", "a string")


def test_csv_round_trip_keeps_quotes_and_blanks(spark, scratch):
    # Made-up cast rows with quotes, commas, brackets and edge blanks.
    rows = [("f1", "1", '["Ann, \\"Jo\\""]', " lead "), ("f2", "2", None, "")]
    df = spark.createDataFrame(rows, "film_id string, ordering string, characters string, job string")
    path = f"{scratch}/cast.csv"
    files.write_csv(df.coalesce(1), path)
    back = files.csv_to_json(spark, path, df.schema, f"{scratch}/cast-json")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(
        [("f1", "1", '["Ann, \\"Jo\\""]', " lead "), ("f2", "2", None, None)], key=str
    )
    with pytest.raises(Exception):
        files.write_json_lines(df, f"{scratch}/cast-json", mode="errorifexists")


def test_documents_keep_unreadable_files_visible(spark, scratch):
    # Made-up documents: one good, one cut short, one with a wrongly typed field.
    docs = spark.createDataFrame(
        [("a", '{\n "a": 1,\n "b": "x"\n}'), ("b", '{\n "a": 2,\n "b'), ("c", '{"a": "zz", "b": "q"}')],
        "file_name string, body string",
    )
    path = f"{scratch}/docs"
    docs.repartition("file_name").write.partitionBy("file_name").text(path)
    got = sorted((tuple(r) for r in files.read_json_documents(spark, path, SCHEMA).select("a", "b").collect()), key=str)
    assert got == sorted([(1, "x"), (None, None), (None, "q")], key=str)


def test_parquet_round_trip(spark, scratch):
    df = spark.createDataFrame([("x", 1), (None, None)], "s string, i int")
    back = files.parquet_round_trip(df, f"{scratch}/p", df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_checked_csv_with_other_separator(spark, scratch):
    df = spark.createDataFrame([("p1", "Ann; Lee", 170), ("p2", None, None)], "person_id string, name string, height int")
    path = f"{scratch}/people.csv"
    files.write_csv(df.coalesce(1), path, sep=";")
    back = files.load_checked_csv(spark, path, df.schema, sep=";")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_stored_split_keeps_corrupt_column_exact_under_pruning(spark, lines_path, scratch):
    lines = files.split_json_lines(spark, lines_path, SCHEMA, f"{scratch}/split3").lines
    assert lines.where("_corrupt_record IS NOT NULL").select("a").count() == 2
    assert sorted(map(tuple, lines.select("b", "_corrupt_record").collect()), key=str) == sorted(
        [("x", None), ("y", LINES[1]), (None, LINES[2])], key=str
    )


def test_json_column_inferred(spark, scratch):
    df = spark.createDataFrame([('{"k": 69, "s": "a"}',), ('{"k": 2}',), (None,)], "props string")
    got = files.json_column_inferred(df, "props", f"{scratch}/props")
    assert got.columns == ["k", "s"] and dict(got.dtypes)["k"] == "bigint"
    assert sorted(map(tuple, got.collect()), key=str) == [(2, None), (69, "a")]
