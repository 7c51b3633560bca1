"""Readers for external sources: directory trees, CSV files, typed extracts and relational databases."""
