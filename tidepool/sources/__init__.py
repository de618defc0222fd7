"""Readers and writers: Parquet tables, CSV, JSON lines and documents, JDBC."""
