import pytest
from pyspark.sql import functions as F

from tidepool.operators import upkeep
from tidepool.operators.catalog import lookup


def lines(spark):
    # Made-up invoice lines; country values exercise folder-name escaping.
    countries = ["Sweden", "Sweden ", "Côte d'Ivoire", "New Zealand", "A+B", "50%"]
    rows = [(f"{i}", f"{i % 9}", i % 5, countries[i % len(countries)]) for i in range(240)]
    return spark.createDataFrame(rows, "invoice_no string, stock_code string, quantity int, country string")


def test_ingest_compact_inventory_vacuum_history(spark, scratch):
    root, table = f"{scratch}/retail", "upkeep_retail"
    df = lines(spark)
    upkeep.ingest_partitioned(spark, df.repartition(6), root, table, ["country"])
    assert spark.table(table).where(F.col("country") == "Sweden ").count() == 40
    before = {r.country: r.file_count for r in upkeep.partition_files(spark, root, "country").collect()}
    assert set(before) == {r.country for r in df.select("country").distinct().collect()}

    upkeep.compact(spark, table, root, ["country"], ["stock_code"])
    after = spark.table(table)
    assert sorted(map(tuple, after.collect())) == sorted(map(tuple, df.select(*after.columns).collect()))
    live = upkeep.list_files(spark, upkeep.table_location(spark, table))
    per_country = live.select(F.regexp_extract("path", "country=([^/]*)/", 1).alias("c")).groupBy("c").count()
    assert per_country.where("count > 1").count() == 0
    # Rows of a partition file are ordered by stock code.
    one = spark.read.parquet(live.first().path).select("stock_code").collect()
    assert [r.stock_code for r in one] == sorted(r.stock_code for r in one)

    assert lookup(spark, table, "stock_code", "3").count() == df.where("stock_code = '3'").count()

    report = upkeep.vacuum(spark, table, root)
    counts = {r.status: r["count"] for r in report.groupBy("status").count().collect()}
    assert counts["live"] == live.count() and "removable" not in counts
    gone = upkeep.vacuum(spark, table, root, retention_hours=0, delete=True)
    assert gone.where("status = 'deleted'").count() == sum(before.values())
    assert spark.table(table).count() == 240
    assert upkeep.list_files(spark, root).count() == live.count()

    history = [(r.version, r.operation) for r in upkeep.read_history(spark, root).collect()]
    assert history == [(3, "VACUUM"), (2, "OPTIMIZE"), (1, "WRITE")]


def test_country_filter_prunes_partitions(spark, scratch):
    root, table = f"{scratch}/retail", "pruned_retail"
    upkeep.ingest_partitioned(spark, lines(spark), root, table, ["country"])
    one = spark.table(table).where(F.col("country") == "Côte d'Ivoire")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "Côte d'Ivoire" in plan
    assert one.count() == 40 and {r.country for r in one.collect()} == {"Côte d'Ivoire"}


def test_compaction_range_splits_large_partitions(spark, scratch):
    root, table = f"{scratch}/retail", "big_retail"
    # Made-up lines: one country with most rows and one stock code with a third of them.
    rows = [(f"{i}", "7" if i % 3 == 0 else f"{i % 40:02d}", i % 5, "Big" if i % 10 else "Small") for i in range(3000)]
    df = spark.createDataFrame(rows, "invoice_no string, stock_code string, quantity int, country string")
    upkeep.write_version(spark, df.repartition(8), root, table, ["country"], "WRITE")
    upkeep.compact(spark, table, root, ["country"], ["stock_code"], target_file_bytes=4000)
    after = spark.table(table)
    assert sorted(map(tuple, after.collect())) == sorted(map(tuple, df.select(*after.columns).collect()))
    live = upkeep.list_files(spark, upkeep.table_location(spark, table)).collect()
    big = [f.path for f in live if "country=Big/" in f.path]
    small = [f.path for f in live if "country=Small/" in f.path]
    assert len(big) > 1 and len(small) >= 1
    ranges = []
    for path in big:
        codes = [r.stock_code for r in spark.read.parquet(path).select("stock_code").collect()]
        assert codes == sorted(codes)
        ranges.append((codes[0], codes[-1]))
    # Files of the large partition cover ordered, non-overlapping code ranges
    # (a code may continue into the next file when it is split).
    ranges.sort()
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))


def test_compaction_bounds_the_rows_of_a_file(spark, scratch):
    root, table = f"{scratch}/retail", "many_rows_retail"
    rows = spark.range(4000).selectExpr("cast(id % 50 as string) as stock_code", "'Big' as country")
    upkeep.write_version(spark, rows.repartition(8), root, table, ["country"], "WRITE")
    upkeep.compact(spark, table, root, ["country"], ["stock_code"], target_file_rows=1000)
    live = [f.path for f in upkeep.list_files(spark, upkeep.table_location(spark, table)).collect()]
    sizes = [spark.read.parquet(path).count() for path in live]
    assert 4 <= len(sizes) <= 8 and sum(sizes) == 4000 and max(sizes) <= 1100


def test_rows_find_their_file_without_a_shuffle_of_the_table(spark, scratch):
    # Made-up lines: missing stock codes and countries, and one code with a third of the rows.
    code = "case when id % 3 = 0 then '7' when id % 11 <> 0 then cast(id % 500 as string) end as stock_code"
    rows = spark.range(6000).selectExpr("id", code, "case when id % 7 <> 0 then 'Big' end as country")
    rows.write.parquet(scratch)
    rows = spark.read.parquet(scratch)
    files = spark.createDataFrame([("Big", 6, 0), (None, 2, 6)], "country string, tasks int, first int")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        placed = upkeep._file_of_row(rows, files, ["country"], ["stock_code"], 8)
        found = placed.collect()
        plan = placed._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "SortMergeJoin" not in plan
    assert sorted(r.id for r in found) == list(range(6000))
    held = {}
    for r in found:
        held.setdefault(r._file, []).append((r.stock_code is not None, r.stock_code or ""))
        assert (r._file < 6) == (r.country == "Big")
    assert sorted(held) == list(range(8))
    for group in (range(6), range(6, 8)):
        sizes = [len(held[f]) for f in group]
        assert max(sizes) < 1.2 * sum(sizes) / len(sizes)
        assert all(max(held[f]) <= min(held[f + 1]) for f in group[:-1])


def test_compaction_never_adds_files(spark, scratch):
    root, table = f"{scratch}/retail", "one_file_retail"
    df = lines(spark)
    upkeep.write_version(spark, df.coalesce(1), root, table, ["country"], "WRITE")
    upkeep.compact(spark, table, root, ["country"], ["stock_code"], target_file_bytes=100)
    live = upkeep.partition_files(spark, upkeep.table_location(spark, table), "country").collect()
    assert len(live) == 6 and {r.file_count for r in live} == {1}
    assert spark.table(table).count() == 240


def test_a_table_is_never_missing_or_empty_while_it_is_switched(spark, scratch, monkeypatch):
    root, table = f"{scratch}/retail", "switched_retail"
    upkeep.ingest_partitioned(spark, lines(spark), root, table, ["country"])
    statements, run = [], type(spark).sql

    def watched(session, text, *args, **named):
        result = run(session, text, *args, **named)
        if not text.startswith(("DESCRIBE", "SELECT")):
            statements.append(text.split()[0])
            assert spark.table(table).count() == 240
        return result

    monkeypatch.setattr(type(spark), "sql", watched)
    upkeep.compact(spark, table, root, ["country"], ["stock_code"])
    assert statements == ["ALTER"]


def test_managed_tables_are_not_replaced(spark, scratch):
    lines(spark).write.mode("overwrite").saveAsTable("managed_retail")
    with pytest.raises(ValueError):
        upkeep.ingest_partitioned(spark, lines(spark), f"{scratch}/retail", "managed_retail", ["country"])
    assert spark.table("managed_retail").count() == 240


def test_history_counts_removed_files(spark, scratch):
    root, table = f"{scratch}/retail", "vacuumed_retail"
    upkeep.write_version(spark, lines(spark).repartition(3), root, table, ["country"], "WRITE")
    upkeep.compact(spark, table, root, ["country"], ["stock_code"])
    gone = upkeep.vacuum(spark, table, root, retention_hours=0, delete=True).where("status = 'deleted'").count()
    assert upkeep.read_history(spark, root).first().files == gone > 6
