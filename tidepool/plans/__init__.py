"""Ready-made jobs, one module per data set.

Jobs over the Parquet tables are functions ``(spark, tables_root, ...)``
where ``tables_root`` holds one ``<table>.parquet`` per input table. Jobs
whose input arrives in another form take its location instead: a CSV
export, a folder of JSON lines or documents, a registered table and its
root, or JDBC connection options. Jobs whose result can be stated in SQL
keep that SQL beside them (``*_SQL`` constants, written for DuckDB over the
same tables) as an independent check.
"""
