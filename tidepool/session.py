"""Session helpers: shared work folder, time zone and unique names."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WORK_DIR_NAME = "tidepool-work"


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must write intermediate or output files put them here, so every
    executor can read them back and lost executors can be replaced.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "the whole cluster before running jobs that write files"
        )
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared root for one job run."""
    return f"{shared_root(spark)}/{WORK_DIR_NAME}/{name}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A catalog-safe unique identifier, e.g. for a database or stream."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def use_utc(spark: SparkSession) -> None:
    """Read and write wall-clock times in UTC for this session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
