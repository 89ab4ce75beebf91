"""Readers and writers: raw Parquet tables, CSV exports, catalog tables, JDBC."""
