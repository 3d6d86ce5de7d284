"""Readers and writers for text exports, Parquet tables, incremental batch tables and models."""
