"""Merge CSV files into keyed raw tables with all-string schemas.

A raw table tracks its ingested files, their headers and the origin of each row. Incremental runs therefore read
only new files, including late-arriving ones, and still produce the same table as a full load.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starmill.functions.dates import timestamp_ntz_literal
from starmill.ingest.specs import TableSpec
from starmill.landing.lake import Lake
from starmill.landing.promote import FILE_STAMP_EXPR, load_set
from starmill.operators.joins import join_summary
from starmill.operators.merge import (
    current_records,
    pack_columns,
    replace_by_keys,
    replace_unless_older,
)
from starmill.runtime import checkpoint, run_concurrently, staged
from starmill.sources.csv_headers import count_headings, build_unified_fields
from starmill.sources.csv_regular import scan_regular
from starmill.sources.csv_scan import SOURCE_COLUMN, scan_csv
from starmill.sources.errors import surfacing_bad_files
from starmill.sources.listing import FileSet
from starmill.tables.merges import merge_into
from starmill.tables.table import ORIGIN_COLUMN, Table
from starmill.tables.warehouse import Warehouse

logger = logging.getLogger(__name__)

RAW_SCHEMA = "raw"

_NAME_ORDER = ("name",)
_FILE_KEY_COLUMNS = ["name", "stamp"]
_HEADINGS = "headings"
_FILES_TAKEN = "files_taken"
_SPEC = "spec"

# One task reads and sorts a regular file to find the last record per key. Larger files are rebalanced before the sort.
_MOST_BYTES_SORTED_WHOLE = 128 << 20


def get_raw_table(warehouse: Warehouse, spec: TableSpec) -> Table:
    return warehouse.table(RAW_SCHEMA, spec.target)


def to_load_set(files: FileSet) -> FileSet:
    """Convert a file listing to a load set, treating each file as a separate load."""
    return files.select("path", "name", "size", FILE_STAMP_EXPR, "name AS load")


def merge_files(
    table: Table,
    files: FileSet,
    spec: TableSpec,
    add_columns: bool = False,
    order: Sequence[str] = _NAME_ORDER,
) -> DataFrame | None:
    """Merge an entire load set in one commit, overwriting matching rows, and return the loaded rows.

    All headers are validated before anything is written. A new table gets the union of the headers; an existing
    table gains columns only with `add_columns`. If no file has a header, do nothing and return None.
    """
    header_counts = count_headings(files, spec.format, order, required=spec.keys)
    if not header_counts:
        logger.info("%s: no files with a header", spec.name)
        return None
    combine = partial(replace_by_keys, keys=spec.keys)
    return _merge(
        table,
        files,
        files.entries,
        spec,
        header_counts,
        order,
        combine=combine,
        add_columns=add_columns,
    )


def merge_new_files(
    table: Table, files: FileSet, spec: TableSpec, add_columns: bool = False
) -> None:
    """Incrementally merge the new or modified files in a load set.

    A row is never overwritten by a file (or batch, in replace mode) that sorts before its origin. Nothing is written
    if there are no new files. All files are reloaded if the spec has changed or previously ignored columns are added.
    """
    version = table.version()
    ingested_files = files.entries
    properties = version.properties
    columns = version.schema.names
    ignored_columns = {
        field.name for field in build_unified_fields(properties.get(_HEADINGS, {}))
    } - set(columns)
    if properties.get(_SPEC) == repr(spec) and not (add_columns and ignored_columns):
        previous_files = table.spark.read.schema("name string, stamp string").parquet(
            str(table.folder / properties[_FILES_TAKEN])
        )
        new_files = files.entries.join(previous_files, _FILE_KEY_COLUMNS, "left_anti")
        ingested_files = previous_files.union(new_files.select(_FILE_KEY_COLUMNS)).hint(
            "rebalance"
        )
        if spec.load_mode == "replace":
            new_files = files.entries.join(new_files, "load", "left_semi")
        files = FileSet.measure(files.root, checkpoint(new_files))
    new_counts = files.count and count_headings(
        files, spec.format, _NAME_ORDER, required=spec.keys
    )
    if not new_counts:
        logger.info("%s: no new files with a header", spec.name)
        return
    # If the table has no properties (e.g. after a restore), infer duplicate header names from its columns.
    known_counts = properties.get(_HEADINGS) or {
        name: 2 for name in new_counts if name not in columns and f"{name}_2" in columns
    }
    header_counts = known_counts | {
        name: max(count, known_counts.get(name, 0))
        for name, count in new_counts.items()
    }
    newly_duplicated = [
        name
        for name in columns
        if header_counts.get(name, 1) > 1 and f"{name}_1" not in columns
    ]
    options = {
        "add_columns": add_columns,
        "renamed": {name: f"{name}_1" for name in newly_duplicated if add_columns},
    }
    combine = partial(replace_unless_older, keys=spec.keys, order=[ORIGIN_COLUMN])
    _merge(
        table,
        files,
        ingested_files,
        spec,
        header_counts,
        _NAME_ORDER,
        combine=combine,
        **options,
    )


def ingest_table(
    lake: Lake,
    warehouse: Warehouse,
    spec: TableSpec,
    add_columns: bool = False,
    snapshot_day: str | None = None,
    until: datetime | None = None,
) -> Table:
    """Incrementally merge a feed's load set into its raw table, and save a snapshot if `snapshot_day` is given.

    Files dated at or after `until` are deferred to a later run. Removing a file from the load set does not delete
    its rows.
    """
    table = get_raw_table(warehouse, spec)
    files = load_set(lake, spec.folder, spec.filename_glob)
    merge_new_files(
        table,
        files.where(col("dated_at") < timestamp_ntz_literal(until)) if until else files,
        spec,
        add_columns,
    )
    if snapshot_day:
        snapshot_table(lake, warehouse, spec, snapshot_day)
    return table


def ingest_tables(
    lake: Lake, warehouse: Warehouse, specs: Iterable[TableSpec], **options
) -> list[Table]:
    """Run `ingest_table` for multiple feeds concurrently."""
    return run_concurrently(
        lake.spark, lambda spec: ingest_table(lake, warehouse, spec, **options), specs
    )


def snapshot_table(lake: Lake, warehouse: Warehouse, spec: TableSpec, day: str) -> None:
    """Export a snapshot of the feed's raw table for `day`, if the table exists."""
    table = get_raw_table(warehouse, spec)
    if table.exists():
        lake.snapshots.export(spec.target, table.read(), day)


def _merge(
    table: Table,
    files: FileSet,
    ingested_files: DataFrame,
    spec: TableSpec,
    header_counts: Mapping[str, int],
    order: Sequence[str],
    **options,
) -> DataFrame:
    """Merge `files` into `table`. `ingested_files` is written first, but takes effect only if the merge commits."""
    scan = partial(
        scan_regular if spec.regular else scan_csv,
        files,
        build_unified_fields(header_counts),
        spec.format,
    )
    properties = {
        _FILES_TAKEN: table.new_folder(),
        _HEADINGS: header_counts,
        _SPEC: repr(spec),
    }
    ingested_files.select(_FILE_KEY_COLUMNS).write.parquet(
        str(table.folder / properties[_FILES_TAKEN])
    )
    merge = partial(
        merge_into, table, partition=spec.partition, properties=properties, **options
    )
    with surfacing_bad_files():
        if spec.load_mode == "upsert":
            records = scan(carry=order)
            if spec.regular and files.largest_bytes > _MOST_BYTES_SORTED_WHOLE:
                records = records.hint("rebalance", SOURCE_COLUMN)
            latest_records = current_records(records, spec.keys, [SOURCE_COLUMN])
            merge(
                updates := latest_records.withColumn(
                    ORIGIN_COLUMN, col(SOURCE_COLUMN)["name"]
                ).drop(SOURCE_COLUMN)
            )
            return updates
        records = (
            scan(carry=["load"])
            .withColumn(ORIGIN_COLUMN, col(SOURCE_COLUMN)["load"])
            .drop(SOURCE_COLUMN)
        )
        with staged(records) as staged_records:
            merge(_filter_latest_loads(staged_records, spec.keys))
        return _filter_latest_loads(records, spec.keys)


def _filter_latest_loads(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each key, including null keys, return all records from the latest load that contains it."""
    keyed_records = records.withColumn(SOURCE_COLUMN, pack_columns(keys))
    latest_loads = keyed_records.groupBy(SOURCE_COLUMN).agg(
        F.max(ORIGIN_COLUMN).alias(ORIGIN_COLUMN)
    )
    return join_summary(
        keyed_records, latest_loads, [SOURCE_COLUMN, ORIGIN_COLUMN], "left_semi"
    ).drop(SOURCE_COLUMN)
