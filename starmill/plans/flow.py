"""Ingestion flow from drop folder to snapshot: land, validate, promote, merge and export.

Every step is safe to retry, and source files leave the drop folder only after promotion to the load set.
To recover from an interruption, rerun the flow.
"""

from __future__ import annotations

import logging
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct

from starmill.findings import Findings
from starmill.ingest.loader import ingest_table
from starmill.ingest.specs import Specs
from starmill.landing.catalog import TABLE_KEY, TIME_ORDER, list_batches
from starmill.landing.lake import DROP_ZONE, MANIFEST, Lake, table_folder
from starmill.landing.land import (
    BatchMetadata,
    dropped_files,
    assign_table,
    store_batches,
)
from starmill.landing.promote import promote
from starmill.landing.validate import validate_batches
from starmill.runtime import run_concurrently, create_small_dataframe
from starmill.sources.errors import BadFileError
from starmill.storage import Folder
from starmill.tables.table import Table
from starmill.tables.warehouse import Warehouse

logger = logging.getLogger(__name__)


class InvalidLandingError(Exception):
    """Raised when any of a table's batches fails structural validation. Carries `Findings` listing every error."""


class NoSpecError(Exception):
    """Raised when a table's files have landed but no table spec defines how to merge them."""


_STATUS_BY_ERROR = {
    InvalidLandingError: "invalid",
    NoSpecError: "no_spec",
    BadFileError: "bad_file",
}


class FlowResult(NamedTuple):
    namespace: str
    table_name: str
    dropped_files: int
    status: str
    raw_rows: int | None = None
    reason: str | None = None


def land_and_promote_drop(
    lake: Lake,
    namespace: str,
    table: str,
    metadata: BatchMetadata,
    *,
    source: Folder | str | None = None,
    pattern: str = "*.csv",
    move: bool = True,
    dry_run: bool = False,
) -> None:
    """Land files from `source` (the table's drop folder by default), validate the table's batches and promote one.

    The new batch is promoted even if another has a later run date. With no new files, the latest batch is promoted.
    """
    drop_folder = f"{DROP_ZONE}/{table_folder(namespace, table)}"
    incoming_files = (
        lake.source_files(source, pattern)
        if source
        else lake.files(drop_folder, pattern)
    )
    if dry_run:
        logger.info(
            "%s/%s: would land %d files as %s",
            namespace,
            table,
            incoming_files.entries.count(),
            metadata.batch_id,
        )
        return
    original_files = store_batches(
        lake, assign_table(incoming_files, namespace, table), metadata
    )
    batch_listing = list_batches(lake, namespace, table)
    error_count, errors_df = validate_batches(batch_listing)
    if error_count:
        raise InvalidLandingError(Findings.store("landing problems", errors_df))
    batch_path = metadata.folder(namespace, table)
    if not lake.root.exists(f"{batch_path}/{MANIFEST}"):
        batch_path = batch_listing.entries.agg(
            max_by("batch_path", struct(*TIME_ORDER))
        ).first()[0]
    promote(lake, batch_listing.where(col("batch_path") == batch_path))
    if move:
        lake.retire(original_files)


def run_flow(
    lake: Lake,
    warehouse: Warehouse,
    specs: Specs,
    namespace: str,
    table: str,
    metadata: BatchMetadata | None = None,
    *,
    add_columns: bool = True,
    dry_run: bool = False,
    **landing_options,
) -> Table | None:
    """Run the full flow for one table, using the batch's run date as the snapshot date. A dry run returns `None`."""
    spec = specs.find(namespace, table)
    metadata = metadata or BatchMetadata.new()
    if spec:
        metadata = replace(metadata, encoding=spec.encoding)
    land_and_promote_drop(
        lake, namespace, table, metadata, dry_run=dry_run, **landing_options
    )
    if dry_run:
        return None
    if spec is None:
        raise NoSpecError(f"no spec reads {table_folder(namespace, table)}")
    return ingest_table(
        lake, warehouse, spec, add_columns, snapshot_day=metadata.run_date
    )


def process_drop_folders(
    lake: Lake,
    warehouse: Warehouse,
    specs: Specs,
    metadata: BatchMetadata | None = None,
    *,
    pattern: str = "*.csv",
    **flow_options,
) -> DataFrame:
    """Run the flow concurrently for all non-empty drop folders and return one `FlowResult` row per table.

    The status is `loaded`, `dry_run`, `invalid`, `no_spec`, `bad_file` or, for unexpected exceptions, `error`.
    A table that fails to load is left unchanged and does not block the others.
    """
    metadata = metadata or BatchMetadata.new()

    def process_folder(pending_drop: tuple[str, str, int]) -> FlowResult:
        namespace, table, _ = pending_drop
        try:
            raw_table = run_flow(
                lake,
                warehouse,
                specs,
                namespace,
                table,
                metadata,
                pattern=pattern,
                **flow_options,
            )
            if raw_table is None:
                return FlowResult(*pending_drop, "dry_run")
            return FlowResult(
                *pending_drop,
                "loaded",
                raw_table.read().count() if raw_table.exists() else 0,
            )
        except Exception as exc:
            logger.warning("%s/%s was not loaded: %s", namespace, table, exc)
            return FlowResult(
                *pending_drop, _STATUS_BY_ERROR.get(type(exc), "error"), reason=str(exc)
            )

    pending_drops = sorted(
        dropped_files(lake, pattern).entries.groupBy(*TABLE_KEY).count().collect()
    )
    schema = "namespace string, table_name string, dropped_files bigint, status string, raw_rows bigint, reason string"
    return create_small_dataframe(
        lake.spark, run_concurrently(lake.spark, process_folder, pending_drops), schema
    )
