"""Recover a lost or corrupted raw table by restoring a snapshot and replaying the batches it may be missing."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, left, lit

from starmill.ingest.loader import merge_files, get_raw_table
from starmill.ingest.specs import TableSpec
from starmill.landing.catalog import list_batches
from starmill.landing.lake import Lake, parse_table_path
from starmill.landing.promote import BATCH_ORDER, to_promoted_files
from starmill.operators.merge import current_records
from starmill.runtime import run_concurrently
from starmill.tables.merges import upsert_into
from starmill.tables.snapshots import Snapshots
from starmill.tables.table import ORIGIN_COLUMN, Table
from starmill.tables.warehouse import Warehouse


def restore(
    snapshots: Snapshots,
    snapshot_name: str,
    table: Table,
    last_trusted_day: str,
    partition: str | None = None,
) -> str:
    """Overwrite `table` with its latest snapshot on or before `last_trusted_day` and return the snapshot date."""
    snapshot_day = snapshots.newest(snapshot_name, last_trusted_day)
    table.replace(snapshots.read(snapshot_name, snapshot_day), partition)
    return snapshot_day


def find_replay_start_date(batches: DataFrame, snapshot_day: str) -> str | None:
    """Return the earliest `run_date` of the batches that arrived after `snapshot_day`, or None if there are none.

    Batches with later run dates take precedence over a late-arriving batch, so they must be replayed with it.
    """
    return (
        batches.where(left("batch_id", lit(8)) > snapshot_day)
        .agg(F.min("run_date"))
        .first()[0]
    )


def recover_tables(
    lake: Lake, warehouse: Warehouse, specs: Iterable[TableSpec], last_trusted_day: str
) -> None:
    """Recover each feed's raw table from its snapshots and landing batches, without modifying either."""

    def recover_table(spec: TableSpec) -> None:
        table = get_raw_table(warehouse, spec)
        snapshot_day = restore(
            lake.snapshots, spec.target, table, last_trusted_day, spec.partition
        )
        if not all(table_key := parse_table_path(spec.folder)):
            return
        batch_listing = list_batches(lake, *table_key)
        if start_date := find_replay_start_date(batch_listing.entries, snapshot_day):
            files = to_promoted_files(
                lake, batch_listing.where(col("run_date") >= start_date)
            )
            merge_files(table, files, spec, add_columns=True, order=BATCH_ORDER)

    run_concurrently(lake.spark, recover_table, specs)


def recover_from_records(
    snapshots: Snapshots,
    snapshot_name: str,
    table: Table,
    records: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    last_trusted_day: str,
) -> None:
    """Recover a table from a snapshot and parsed `records`. Replayed rows use their `batch_id` as their origin."""
    start_date = find_replay_start_date(
        records, restore(snapshots, snapshot_name, table, last_trusted_day)
    )
    if start_date is not None:
        latest_records = current_records(
            records.where(col("run_date") >= start_date), keys, order
        )
        upsert_into(
            table,
            latest_records.select(
                *table.read().columns, col("batch_id").alias(ORIGIN_COLUMN)
            ),
            keys,
        )
