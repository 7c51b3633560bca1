"""Parquet tables and their write operations: replace, append, merge and snapshot."""
