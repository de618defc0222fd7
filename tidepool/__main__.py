"""Run one ready-made job from the command line.

    python -m tidepool MODULE.JOB TABLES_ROOT [--output PATH] [--format parquet|csv|json] [--show N]

``MODULE.JOB`` names a job in :mod:`tidepool.plans`, e.g.
``feed.feed_top_tags`` or ``retail.retail_country_totals``; it is called as
``job(spark, TABLES_ROOT)``. The result is written to ``--output`` (replacing
it) or, without one, its first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tidepool", description="Run one tidepool job.")
    parser.add_argument("job", help="MODULE.JOB inside tidepool.plans, e.g. feed.feed_top_tags")
    parser.add_argument("tables_root", help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    module_name, _, job_name = args.job.rpartition(".")
    if not module_name:
        parser.error("give the job as MODULE.JOB")
    job = getattr(importlib.import_module(f"tidepool.plans.{module_name}"), job_name)
    spark = SparkSession.builder.appName(f"tidepool {args.job}").config("spark.ui.enabled", "false").getOrCreate()
    result = job(spark, args.tables_root)
    if args.output:
        writer = result.write.mode("overwrite").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.save(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
