"""Each ready-made job against its SQL, run by DuckDB over the same tables."""

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from tidepool.plans import catalog, people, retail


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def normalised(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def run_sql(tables_root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(tables_root):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables_root}/{f}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


ODD_TABLES = os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_retail_summary_quartiles_within_one_percent(spark, tables_root):
    lines = spark.read.parquet(f"{tables_root}/retail_lines.parquet")
    got = {r.statistic: r for r in retail.retail_summary(spark, tables_root).collect()}
    n = lines.count()
    assert got["count"].quantity == n
    for stat, p in (("25%", 0.25), ("50%", 0.5), ("75%", 0.75)):
        v = got[stat].quantity
        below = lines.where(F.col("quantity") < v).count()
        at_or_below = lines.where(F.col("quantity") <= v).count()
        assert below <= p * n + 0.01 * n and at_or_below >= p * n - 0.01 * n


def test_local_time_round_trip(spark, tables_root):
    out = retail.retail_local_time(spark, tables_root)
    back = out.select("wall_ts", F.from_utc_timestamp("to_utc_ts", "Europe/Warsaw").alias("back"))
    assert back.where(F.col("wall_ts") != F.col("back")).count() == 0


def test_partition_profile_counts_all_rows(spark, tables_root):
    rows = spark.read.parquet(f"{tables_root}/retail_lines.parquet").count()
    profile = retail.retail_partition_profile(spark, tables_root, n=4).collect()
    assert len(profile) <= 4 and sum(r.rows for r in profile) == rows


def test_stock_lookup_pushes_filter(spark, tables_root, scratch):
    from tidepool.operators.upkeep import ingest_partitioned

    lines = spark.read.parquet(f"{tables_root}/retail_lines.parquet")
    ingest_partitioned(spark, lines, f"{scratch}/retail", "plan_retail", ["country"])
    found = retail.retail_stock_lookup(spark, "plan_retail")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(stock_code), EqualTo(stock_code,30117)]" in plan
    assert found.count() == lines.where("stock_code = '30117'").count()
    assert retail.retail_stock_lookup(spark, "plan_retail", "30117A").count() == lines.where(
        "stock_code = '30117A'"
    ).count()


def test_people_by_first_name_is_sorted(spark, tables_root):
    rows = people.people_by_first_name(spark, tables_root).collect()
    keys = [(r.first_name is not None, r.first_name or "", r.person_id) for r in rows]
    assert keys == sorted(keys)
