import math

import pytest
from pyspark.sql import functions as F

from tidepool.operators import catalog, layout, nested, nulls, ranking, stats
from tidepool.operators.columns import MissingColumnError, checked, prettify_columns, require_columns


@pytest.fixture()
def sid(spark):
    return spark.createDataFrame([(None, None, None), ("x", 1, float("nan")), ("y", 2, 1.5)], "s string, i int, d double")


def test_null_counts_one_per_column(spark, sid):
    got = {r.column_name: r.null_count for r in nulls.null_counts(sid).collect()}
    assert got == {"s": 1, "i": 1, "d": 1}


def test_null_counts_odd_names(spark):
    df = spark.createDataFrame([(None, 1), ("a", None)], "`a b` string, `x.y` int")
    got = {r.column_name: r.null_count for r in nulls.null_counts(df).collect()}
    assert got == {"a b": 1, "x.y": 1}


def test_fill_and_drop_follow_spark_nan_rules(spark, sid):
    filled = nulls.fill_strings(sid).collect()
    assert filled[0].s == "0" and filled[0].i is None
    num = nulls.fill_numeric(sid, "d").collect()
    assert [r.d for r in num] == [0.0, 0.0, 1.5]
    assert nulls.drop_incomplete(sid).collect() == [sid.collect()[2]]
    hist = {r.nulls_in_row: r.rows for r in nulls.null_row_histogram(sid).collect()}
    assert hist == {3: 1, 0: 2}


def test_unknown_column_raises_before_reading(spark, sid):
    with pytest.raises(MissingColumnError, match="height"):
        stats.group_mean(sid, "height", "s")
    with pytest.raises(MissingColumnError):
        nulls.null_count_column(sid, "S")
    with pytest.warns(UserWarning):
        out = checked(sid, ["nope"], lambda: sid, empty=lambda: sid.limit(0), on_missing="empty")
    assert out.count() == 0
    require_columns(sid, "s", "i")


def test_describe_and_single_row_spread(spark):
    df = spark.createDataFrame([(150,), (170,), (None,)], "height int")
    got = {r.statistic: r.value for r in stats.describe_column(df, "height").collect()}
    assert got["count"] == 2 and got["mean"] == 160 and got["min"] == 150 and got["max"] == 170
    assert math.isclose(got["stddev"], math.sqrt(200))
    one = spark.createDataFrame([(5.0,)], "x double")
    assert stats.money_stats(one.withColumn("y", F.col("x")), "x", "y").first().stddev is None


def test_approx_medians_rank_bound(spark):
    df = spark.range(1, 1001).select(F.col("id").cast("int").alias("a"), (F.col("id") * 2).cast("int").alias("b"))
    got = {r.column_name: r.approx_median for r in stats.approx_medians(df, ["a", "b"], 0.01).collect()}
    assert abs(got["a"] - 500) <= 10 and abs(got["b"] / 2 - 500) <= 10


def test_summary_stats_rows(spark):
    df = spark.range(1, 101).select(F.col("id").cast("int").alias("q"), (F.col("id") / 10).alias("p"))
    got = {r.statistic: r for r in stats.summary_stats(df, ["q", "p"]).collect()}
    assert list(got) == list(stats.SUMMARY_STATISTICS)
    assert got["count"].q == 100 and got["max"].p == 10.0 and abs(got["50%"].q - 50) <= 1


def test_most_frequent_breaks_ties_by_value(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,), (None,), (None,)], "v string")
    row = stats.most_frequent(df, F.col("v"), "v", "n").first()
    assert (row.v, row.n) == ("a", 2)


def test_top_counts_ties(spark):
    df = spark.createDataFrame([(t,) for t in ["x", "y", "y", "z", "x", "w"]], "t string")
    got = [(r.t, r["count"]) for r in ranking.top_counts(df, "t", 3).collect()]
    assert got == [("x", 2), ("y", 2), ("w", 1)]


def test_flatten_names_by_path_and_rejects_collisions(spark):
    df = spark.createDataFrame([((1, "n"), (2,), [1, 2])], "a struct<id:int,name:string>, b struct<id:int>, arr array<int>")
    assert nested.flatten_structs(df).columns == ["a_id", "a_name", "b_id", "arr"]
    with pytest.raises(ValueError, match="collide"):
        nested.flatten_structs(df, leaf_names=True)
    clash = spark.createDataFrame([(1, (2,))], "a_b int, a struct<b:int>")
    with pytest.raises(ValueError):
        nested.flatten_structs(clash)
    with pytest.raises(ValueError):
        prettify_columns(spark.createDataFrame([(1, 2)], "`a_b` int, `a b` int"))


def test_explode_records_skips_null_and_empty(spark):
    df = spark.createDataFrame(
        [(1, [(10, (5,))]), (2, []), (3, None), (4, [(11, None)])],
        "id int, items array<struct<id:int,props:struct<pop:int>>>",
    )
    out = nested.explode_records(df, "items", {"doc_id": "id"}, element_prefix={"id": "item_id"})
    assert out.columns == ["doc_id", "item_id", "props_pop"]
    assert sorted(tuple(r) for r in out.collect()) == [(1, 10, 5), (4, 11, None)]


def test_repartition_by_key_keeps_keys_together(spark):
    df = spark.createDataFrame([(k % 7, i) for i, k in enumerate(range(200))], "k int, v int")
    spread = layout.repartition_by_key(df, 4, "k")
    placed = spread.select("k", F.spark_partition_id().alias("pid")).distinct().collect()
    keys = [r.k for r in placed]
    assert len(keys) == len(set(keys)) == 7
    assert spread.rdd.getNumPartitions() <= 4
    even = layout.repartition_even(df, 5)
    profile = layout.partition_profile(even).collect()
    sizes = [r.rows for r in profile]
    assert len(sizes) == 5 and sum(sizes) == 200 and max(sizes) - min(sizes) <= 1
    assert abs(sum(r.share for r in profile) - 1.0) < 1e-9


def test_empty_tables_leaves_views_and_external_tables(spark, scratch):
    db = "emptying_test"
    catalog.save_managed_tables(
        spark, db, {"t1": spark.range(5), "t2": spark.range(3)}, location=f"{scratch}/db"
    )
    spark.range(4).write.parquet(f"{scratch}/ext")
    spark.sql(f"CREATE TABLE {db}.ext USING parquet LOCATION '{scratch}/ext'")
    spark.sql(f"CREATE VIEW {db}.v AS SELECT 1 AS one")
    got = {r.table_name: (r.table_type, r.row_count) for r in catalog.empty_managed_tables(spark, db).collect()}
    assert got == {"t1": ("MANAGED", 0), "t2": ("MANAGED", 0), "ext": ("EXTERNAL", 4), "v": ("VIEW", 1)}
    assert spark.table(f"{db}.t1").columns == ["id"]


def test_save_managed_tables_twice_is_not_doubled(spark, scratch):
    db = "saving_test"
    tables = {"a": spark.range(7)}
    catalog.save_managed_tables(spark, db, tables, location=f"{scratch}/db")
    got = catalog.save_managed_tables(spark, db, tables, location=f"{scratch}/db").collect()
    assert [(r.table_name, r.row_count) for r in got] == [("a", 7)]


def test_bucketed_table_groups_without_shuffle(spark, scratch):
    catalog.create_database(spark, "bucket_test", f"{scratch}/db")
    df = spark.createDataFrame([(str(i % 13), i) for i in range(300)], "code string, n int")
    catalog.save_bucketed_table(df, "bucket_test.t", "code", 4, sort_by=["n"])
    grouped = spark.table("bucket_test.t").groupBy("code").count()
    plan = grouped._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert sorted(tuple(r) for r in grouped.collect()) == sorted(tuple(r) for r in df.groupBy("code").count().collect())


def test_bucketed_table_splits_a_hot_key_over_tasks(spark, scratch):
    catalog.create_database(spark, "bucket_hot", f"{scratch}/db")
    # Made-up lines where code '0' holds half of all rows.
    rows = [("0" if i % 2 else str(i % 11), i) for i in range(400)]
    df = spark.createDataFrame(rows, "code string, n int")
    catalog.save_bucketed_table(df, "bucket_hot.t", "code", 4, sort_by=["n"], target_rows_per_file=50)
    table = spark.table("bucket_hot.t")
    assert sorted(map(tuple, table.collect())) == sorted(map(tuple, df.collect()))
    files = table.select(F.input_file_name().alias("f"), "code").distinct()
    hot_files = files.where("code = '0'").count()
    assert hot_files > 1
    buckets_per_file = files.groupBy("f").agg(F.countDistinct(F.pmod(F.hash("code"), F.lit(4))).alias("b"))
    assert buckets_per_file.where("b > 1").count() == 0
    grouped = table.groupBy("code").count()
    assert "Exchange" not in grouped._jdf.queryExecution().executedPlan().toString()


def test_summary_stats_rejects_text_columns(spark):
    df = spark.createDataFrame([("a", 1)], "s string, n int")
    with pytest.raises(ValueError, match="numeric"):
        stats.summary_stats(df, ["s", "n"])
