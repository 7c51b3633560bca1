"""Nightly ingestion of all promoted files."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from starmill.ingest.loader import ingest_tables
from starmill.ingest.specs import TableSpec
from starmill.landing.catalog import list_batches
from starmill.landing.lake import Lake
from starmill.landing.validate import validate_batches
from starmill.tables.warehouse import Warehouse


def run_nightly(
    lake: Lake,
    warehouse: Warehouse,
    specs: Iterable[TableSpec],
    snapshot_day: str,
    add_columns: bool = False,
) -> DataFrame:
    """Validate the landing zone, merge each feed and write its snapshot for `snapshot_day`.

    Validation errors are logged and returned. They do not block the load, which reads previously promoted files.
    """
    _, validation_errors = validate_batches(list_batches(lake))
    ingest_tables(
        lake, warehouse, specs, add_columns=add_columns, snapshot_day=snapshot_day
    )
    return validation_errors
