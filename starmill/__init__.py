"""Starmill: Spark pipelines that turn CSV file drops into a tested star schema and reports."""

__version__ = "0.1.0"
