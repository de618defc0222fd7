"""Standalone application: mean passenger age overall and per sex.

    python -m tidepool.apps.passenger_ages PASSENGERS_CSV [--master local[4]]

Reads the passenger CSV (header line, inferred types), drops the ``body``
column and prints one line per result row.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tidepool.plans.passengers import passenger_age_report


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("csv_path")
    parser.add_argument("--master", default=None, help="Spark master; default from spark-submit")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName("passenger-ages").config("spark.ui.enabled", "false")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    try:
        for row in passenger_age_report(spark, args.csv_path).orderBy("scope", "sex").collect():
            print(f"{row.scope}\t{row.sex}\t{row.avg_age}")
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
