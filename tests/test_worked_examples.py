"""Jobs on small made-up tables, with results worked out by hand."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidepool.functions.json import MESSAGE_SCHEMA, parse_json
from tidepool.functions.udf import apply_udf
from tidepool.operators.stats import column_summary
from tidepool.plans import  retail
from tidepool.sources.files import read_json_documents, read_json_failfast, split_json_lines


@pytest.fixture()
def tables(spark, scratch):
    """Save made-up rows as tables of one folder."""

    def save(**given):
        for name, (rows, schema) in given.items():
            spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
        return scratch

    return save


def message(**fields):
    return json.dumps({"id": 1, "createdAt": 1_740_787_200_000, **fields})


ARRIVED = dt.datetime(2025, 3, 1, 2, 0, 30)
LOG = "record_offset bigint, topic_partition int, ingest_ts timestamp, value string"


ODD_TEXTS = ['{"id":1},2]', "{'id':1}", '{"id":1,\'lang\':"pl"}', '{"id":1}{"id":2}', '{"id":1} junk', '{"id":1}]', '{"id":1},{"id":2}', '{"id":1', "[1]", "ping"]


def test_text_after_an_object_is_malformed(spark, scratch):
    good = ['{"id":1}', ' {"id": 2, "text": "}{ it\'s \\"\'\\""} ', '{"id":"x"}']
    found = spark.createDataFrame([(t,) for t in ODD_TEXTS + good], "t string").select(parse_json(F.col("t"), MESSAGE_SCHEMA).alias("m")).collect()
    assert [r.m is None for r in found] == [True] * len(ODD_TEXTS) + [False] * 3
    spark.createDataFrame([(t,) for t in ODD_TEXTS + good[:2]], "t string").write.text(f"{scratch}/lines")
    split = split_json_lines(spark, f"{scratch}/lines", MESSAGE_SCHEMA, f"{scratch}/split")
    assert sorted(r.id for r in split.good.collect()) == [1, 2]
    assert sorted(r.value for r in split.quarantine.collect()) == sorted(ODD_TEXTS)
    with pytest.raises(ValueError):
        read_json_failfast(spark, f"{scratch}/lines", MESSAGE_SCHEMA)
    spark.createDataFrame([(ODD_TEXTS[0],)], "t string").write.text(f"{scratch}/one")
    assert [r.id for r in read_json_documents(spark, f"{scratch}/one", MESSAGE_SCHEMA).collect()] == [None]


def test_user_functions_get_exact_values(spark):
    large, day, money = 9_007_199_254_740_993, dt.date(2024, 2, 29), Decimal("12345678901234567.89")
    df = spark.createDataFrame([(large, day, money), (None, None, None)], "n bigint, d date, m decimal(20,2)").coalesce(1)
    shown = df.select(*[apply_udf(F.col(c), repr, "string").alias(c) for c in df.columns]).collect()
    assert {tuple(r) for r in shown} == {(repr(large), repr(day), repr(money)), (None, None, None)}


def test_retail_totals_and_replacement(spark, tables):
    schema = "invoice_no string, stock_code string, description string, quantity int, invoice_date string, unit_price double, customer_id bigint, country string"
    rows = [("1", "a", None, 2, "1/2/2023 9:05", 1.5, 1, "Eire"), ("2", "a", None, -1, "1/2/2023 9:05", 2.0, None, "Eire"), ("3", "b", None, 4, "x", 0.25, 1, "Unspecified")]
    root = tables(retail_lines=(rows, schema))
    found = {r[0]: tuple(r)[1:] for r in retail.retail_country_totals(spark, root).collect()}
    assert found["Eire"][:3] == (2, 1, 1.0) and found["Unspecified"][:3] == (1, 4, 1.0)
    replaced = retail.retail_country_replace(spark, root, {"Unspecified": "Unknown", "Eire": "Unspecified"})
    assert sorted(r.country for r in replaced.collect()) == ["Unknown", "Unspecified", "Unspecified"]


def test_summary_of_text_and_numbers(spark):
    df = spark.createDataFrame([("1950", 3), (" 10. ", 1), ("NaN", None), ("3.2.1950", 2), (None, 100)], "t string, n int")
    text, number = column_summary(df, ["t", "n"]).collect()
    assert (text["count"], text["mean"], text["min"], text["max"], text["p25"]) == (4, 980.0, " 10. ", "NaN", 10.0)
    assert (number["count"], number["mean"], number["min"], number["max"], number["p50"]) == (4, 26.5, "1", "100", 2.0)
