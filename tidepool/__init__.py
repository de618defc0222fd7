"""tidepool: everyday data jobs on Spark DataFrames.

Ingest CSV, JSON, Parquet and JDBC data with control over malformed records,
flatten nested documents, profile and repair nulls, derive date, text and
rating features, compute grouped and summary statistics, lay out and upkeep
stored tables, and rank trending hashtags with Structured Streaming.

Every operator is a plain function over DataFrames or Columns, so Catalyst
plans the whole job; the ``plans`` package wires them into ready-made jobs
that read a folder of Parquet tables.
"""

__version__ = "0.1.0"
