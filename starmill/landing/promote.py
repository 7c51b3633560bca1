"""Manage load sets: the files merged into each raw table, whose names determine the merge order.

Promoting a batch is a metadata-only operation. It adds one row per file to the `Lake.promoted` table, holding the
name `T_D_batch_id=B_FILE`, the physical `path` and the timestamp used to compute its age. Retention keeps those paths
valid, so a promoted file remains available after its batch expires. Physical files in the table's `db_ingestion`
folder are also part of the load set, unless a promoted file has the same name.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from starmill.findings import Findings
from starmill.functions.paths import matches_glob
from starmill.landing.catalog import (
    LATEST,
    TABLE_KEY,
    distinct_parts,
    list_batches,
    resolve_batch,
    summarize_batches,
)
from starmill.landing.lake import IN_LOAD_SET, LOAD_ZONE, Lake, table_folder
from starmill.landing.profile import profile_files
from starmill.operators.columns import union_by_name
from starmill.operators.merge import deduplicate_latest
from starmill.runtime import checkpoint, run_concurrently
from starmill.sources.listing import FileSet

logger = logging.getLogger(__name__)

# `stamp` changes when a file's content changes. Files from the same batch share a `load`, which sorts in batch order.
LOAD_COLUMNS = ("path", "name", "size", "stamp", "load", "dated_at")
BATCH_ORDER = ("load", "name")
FILE_STAMP_EXPR = "concat(modified_at, ' ', size) AS stamp"

_PROMOTED_NAME_EXPR = (
    "concat(table_name, '_', run_date, '_batch_id=', batch_id, '_', part_name)"
)
_BATCH_LOAD_ID_EXPR = "concat(table_name, '_', run_date, ' ', batch_id)"
# A physical file belongs to the batch identified in its name. Without a batch ID, it is treated as a separate load.
_FILE_LOAD_ID_EXPR = (
    r"regexp_replace(name, r'(?s)_batch_id=([0-9]{8}T[0-9]{6}Z_[0-9a-f]{8})_.*', ' $1')"
)


def load_set(lake: Lake, folder: str, pattern: str = "*.csv") -> FileSet:
    """Return `LOAD_COLUMNS` for the files promoted to a table's `folder`, without listing the landing zone."""
    physical_files = lake.dated(lake.files(f"{LOAD_ZONE}/{folder}", pattern))
    physical_files = physical_files.select(
        "*", FILE_STAMP_EXPR, f"{_FILE_LOAD_ID_EXPR} AS load"
    ).select(*LOAD_COLUMNS)
    if not lake.promoted(folder).exists():
        return physical_files
    promoted = (
        lake.promoted(folder)
        .read()
        .where((col("place") == IN_LOAD_SET) & matches_glob("name", pattern))
    )
    combined = promoted.select(*LOAD_COLUMNS).unionByName(
        physical_files.entries.join(promoted, "name", "left_anti")
    )
    return FileSet.measure(lake.root, checkpoint(combined))


def to_promoted_files(lake: Lake, contents: FileSet) -> FileSet:
    """Convert the data files of a `list_batches` result to load set entries: `TABLE_KEY`, `LOAD_COLUMNS`, `place`."""
    parts = lake.dated(distinct_parts(contents)).with_columns(
        name=expr(_PROMOTED_NAME_EXPR), place=lit(IN_LOAD_SET)
    )
    parts = parts.select("*", FILE_STAMP_EXPR, f"{_BATCH_LOAD_ID_EXPR} AS load")
    return parts.select(*TABLE_KEY, *LOAD_COLUMNS, "place").transform(checkpoint)


def promote_batch(
    lake: Lake,
    namespace: str,
    table: str,
    run_date: str | None = None,
    batch_id: str = LATEST,
) -> DataFrame:
    """Add one batch to its table's load set, even if its files had aged out. See `promote_latest` for the result."""
    contents = list_batches(lake, namespace, table, since=run_date)
    batch = resolve_batch(
        summarize_batches(contents), namespace, table, run_date, batch_id
    )
    if not batch.has_parts:
        raise FileNotFoundError(f"{batch.batch_path} has no parts folder")
    return _describe_promoted_files(
        promote(lake, contents.where(col("batch_path") == batch.batch_path), again=True)
    )


def promote_latest(lake: Lake, contents: FileSet) -> DataFrame:
    """Promote the latest batch of every table and run date in a `list_batches` result.

    Returns the `promoted_name`, `source_path` and content `md5` of each newly added file. File contents are read
    only when the result is evaluated.
    """
    latest_batches = deduplicate_latest(
        summarize_batches(contents), [*TABLE_KEY, "run_date"], ["batch_id"]
    )
    latest_contents = contents.transform(
        lambda entries: entries.join(latest_batches, "batch_path", "left_semi")
    )
    return _describe_promoted_files(promote(lake, latest_contents))


def promote(lake: Lake, contents: FileSet, again: bool = False) -> FileSet:
    """Add the files of a `list_batches` result to their load sets, and return the newly added files.

    A previously promoted file is skipped, unless it is no longer in the load set and `again` is set.
    """
    candidates = to_promoted_files(lake, contents)

    def promote_table(table: tuple[str, str]) -> DataFrame:
        target = lake.promoted(table_folder(*table))
        new_df = candidates.entries.where(matches_table(*table))
        if not target.exists():
            target.replace(new_df.drop(*TABLE_KEY))
            return new_df
        existing_df = target.read()
        new_df = new_df.join(
            existing_df.where(col("place") == IN_LOAD_SET) if again else existing_df,
            "name",
            "left_anti",
        )
        if not new_df.isEmpty():
            target.replace(
                existing_df.join(new_df, "name", "left_anti")
                .unionByName(new_df.drop(*TABLE_KEY))
                .hint("rebalance")
            )
        return new_df

    added_dfs = run_concurrently(
        lake.spark,
        promote_table,
        candidates.entries.select(*TABLE_KEY).distinct().collect(),
    )
    return candidates.transform(lambda entries: union_by_name(added_dfs or [entries]))


def reset_load_sets(lake: Lake, tables: list[tuple[str, str]], files: FileSet) -> None:
    """Overwrite the load sets of `tables` with a `to_promoted_files` result."""

    def reset_table(table: tuple[str, str]) -> None:
        lake.promoted(table_folder(*table)).replace(
            files.entries.where(matches_table(*table)).drop(*TABLE_KEY)
        )

    run_concurrently(lake.spark, reset_table, tables)
    folders = [f"{LOAD_ZONE}/{table_folder(*table)}/" for table in tables]
    parent_folder = expr("left(path, length(path) - length(name))")
    lake.retire(
        lake.list(LOAD_ZONE, depth=3).files("*").where(parent_folder.isin(folders))
    )


def report_missing_parts(batches: DataFrame) -> Findings | None:
    """Warn about the summarized batches that have no parts folder and so give no files, and return them all."""
    missing_parts_df = batches.where("NOT has_parts").select("batch_path")
    if missing_parts_df.isEmpty():
        return None
    findings = Findings.store("batches without a parts folder", missing_parts_df)
    logger.warning("%s", findings)
    return findings


def matches_table(namespace: str, table: str) -> Column:
    return (col("namespace") == namespace) & (col("table_name") == table)


def _describe_promoted_files(files: FileSet) -> DataFrame:
    stats_df = profile_files(
        files.select("path", "size", *TABLE_KEY, "name"), unpack=True
    )
    return stats_df.selectExpr(
        *TABLE_KEY, "name AS promoted_name", "path AS source_path", "md5"
    )
