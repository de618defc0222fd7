"""Column-level functions: dates, text, numbers, JSON and user functions.

Each takes and returns ``Column`` objects built from ``pyspark.sql.functions``
so they stay inside whole-stage code generation. Parsing functions use the
``try_*`` family, giving null instead of an error under ANSI mode.
"""
