"""Readers and writers for landed pages, raw CSV, Parquet tables and the SQL serving store."""
