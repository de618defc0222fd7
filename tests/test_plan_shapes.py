"""Properties of the physical plans that results alone cannot show."""

import pytest
from tidepool.plans import products, retail

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_user_function_runs_in_arrow_batches(spark, tables_root):
    plan = physical(products.product_user_function(spark, tables_root))
    assert "ArrowEvalPython" in plan


def test_lines_are_sorted_before_they_are_redistributed(spark, tables_root):
    plan = physical(retail.retail_repartition_by_key(spark, tables_root))
    assert "Sort [stock_code" in plan.partition("REPARTITION_BY_NUM")[2]


def test_summary_is_one_aggregate_pass(spark, tables_root):
    plan = physical(retail.retail_summary(spark, tables_root))
    assert plan.count("Scan parquet") == 1
