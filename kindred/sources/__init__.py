"""Readers and writers: Parquet tables, URL lists, metadata CSV, body files, JSON Lines."""
