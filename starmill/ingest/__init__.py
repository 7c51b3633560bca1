"""Ingest source files and payloads into raw tables, which preserve all values as the original strings."""
