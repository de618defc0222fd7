"""Applying a caller's own scalar function to a column.

Built-in functions are always preferred; this is for logic Spark cannot
express. Values travel in Arrow batches, and nulls are passed through without
calling the function.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def null_safe_udf(func: Callable[[Any], Any], return_type: T.DataType | str) -> Callable[[Column], Column]:
    """Wrap ``func`` (one value in, one value out) as a column function.

    Values reach it as Python objects of their own type, so large integers,
    decimals and dates stay exact whatever else is in the batch.
    """
    return F.udf(lambda value: None if value is None else func(value), return_type, useArrow=True)


def apply_udf(col: Column, func: Callable[[Any], Any], return_type: T.DataType | str) -> Column:
    """``func`` applied to every non-null value of ``col``; null stays null."""
    return null_safe_udf(func, return_type)(col)
