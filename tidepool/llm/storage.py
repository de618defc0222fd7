"""Intermediate results on shared storage, and identity of document rows."""

from __future__ import annotations

import ctypes
import functools
import gc
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.session import work_path


@functools.lru_cache(1)
def held(build: Callable, argument: object) -> object:
    """What ``build`` makes of ``argument``, kept by this Python process until it needs another such thing.

    Spark uses a Python process for many tasks, so a tokenizer or a model is
    loaded once; holding one at a time bounds the memory of a job with several.
    """
    return build(argument)


def give_back_memory() -> None:
    """Return what earlier work left in this Python process to the machine.

    Spark keeps idle Python processes beside its executors, where their memory
    would count against the next stage's.
    """
    held.cache_clear()
    gc.collect()
    give_back_unused()


def give_back_unused() -> None:
    """Return freed memory to the machine and keep what :func:`held` holds."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the session's shared folder and read it back.

    This cuts the lineage: what follows reads the files, so a lost executor
    costs only its own tasks, and work used several times is done once.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_key(text: str = "text") -> Column:
    """Tells apart rows that share a doc_id but not their text."""
    return F.xxhash64(F.col(text))
