"""Rebuild raw tables from the landing history."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import format_string

from starmill.findings import Findings
from starmill.ingest.loader import merge_files, get_raw_table, snapshot_table
from starmill.ingest.specs import Specs
from starmill.landing.catalog import TABLE_KEY, list_batches, summarize_batches
from starmill.landing.lake import LANDING_ZONE, Lake, table_folder
from starmill.landing.promote import (
    BATCH_ORDER,
    to_promoted_files,
    matches_table,
    report_missing_parts,
    reset_load_sets,
)
from starmill.runtime import run_concurrently
from starmill.sources.listing import FileSet
from starmill.tables.warehouse import Warehouse

logger = logging.getLogger(__name__)


class ReplayResult(NamedTuple):
    """The rows that the batches `supplied`, by spec, and all batches that had no parts folder."""

    supplied: dict[str, DataFrame | None]
    partless_batches: Findings | None


def replay(
    lake: Lake,
    warehouse: Warehouse,
    specs: Specs,
    *,
    namespace: str | None = None,
    table: str | None = None,
    since: str | None = None,
    snapshot_day: str | None = None,
) -> ReplayResult:
    """Merge each table's batches from run date `since` onward and replace its load set with their files.

    All of a table's batches are read directly from the landing zone and applied chronologically in a single merge.
    The table is not truncated first, so keys absent from the batches are preserved.
    """
    landed_tables = [
        table_key
        for table_key in lake.tables_in(LANDING_ZONE)
        if namespace in (None, table_key[0]) and table in (None, table_key[1])
    ]
    specs_by_table = {
        table_key: spec
        for table_key in landed_tables
        if (spec := specs.find(*table_key))
    }
    for table_key in sorted(landed_tables - specs_by_table.keys()):
        logger.warning("skipping %s, which has no spec", table_folder(*table_key))
    is_selected = format_string(table_folder("%s", "%s"), *TABLE_KEY).isin(
        [spec.folder for spec in specs_by_table.values()]
    )
    batch_listing = list_batches(lake, namespace, table, since).where(is_selected)
    files = to_promoted_files(lake, batch_listing)

    def replay_table(table_key: tuple[str, str]) -> tuple[str, DataFrame | None]:
        spec = specs_by_table[table_key]
        table_files = FileSet.measure(
            lake.root, files.entries.where(matches_table(*table_key))
        )
        replayed_df = merge_files(
            get_raw_table(warehouse, spec),
            table_files,
            spec,
            add_columns=True,
            order=BATCH_ORDER,
        )
        if snapshot_day:
            snapshot_table(lake, warehouse, spec, snapshot_day)
        return spec.name, replayed_df

    replayed_by_spec = dict(run_concurrently(lake.spark, replay_table, specs_by_table))
    reset_load_sets(lake, list(specs_by_table), files)
    return ReplayResult(
        replayed_by_spec, report_missing_parts(summarize_batches(batch_listing))
    )
