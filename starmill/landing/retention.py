"""Data retention: compress and later expire old landing batches, and archive old promoted files."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    desc,
    endswith,
    isnotnull,
    lit,
    substr,
    when,
)

from starmill.functions.dates import compact_date, timestamp_ntz_literal
from starmill.landing.catalog import (
    TABLE_KEY,
    TIME_ORDER,
    list_batches,
    summarize_batches,
)
from starmill.landing.lake import IN_LOAD_SET, LOAD_ZONE, PROMOTED_ZONE, Lake
from starmill.landing.profile import copy_file, measure_file
from starmill.operators.columns import union_by_name
from starmill.operators.merge import deduplicate_latest
from starmill.operators.ordering import top_k_per_group
from starmill.runtime import checkpoint, run_concurrently
from starmill.sources.listing import FileSet
from starmill.storage import CHUNK_BYTES, GZIP_SUFFIX, Folder

RETENTION_DAYS = 60

# Subfolder holding copies of load set files whose batches have expired.
_KEPT = "kept"
# A gzip header (RFC 1952) with a comment and no timestamp. After an interrupted run, the comment distinguishes
# files compressed by this job from gzip files delivered alongside an uncompressed file of the same name.
_GZIP_HEADER = (
    b"\x1f\x8b\x08\x10\x00\x00\x00\x00\x00\xff" + b"compressed by landing retention\x00"
)


@dataclass(frozen=True)
class RetentionPolicy:
    """Age thresholds, measured from midnight on the run date. Each table's latest `protected` batches never expire."""

    delete_after_days: int = 90
    compress_after_days: int = 60
    protected: int = 3


def plan_retention(
    batches: DataFrame, now: datetime, policy: RetentionPolicy = RetentionPolicy()
) -> DataFrame:
    """Add `is_protected` and `action` (`keep`, `compress`, `delete` or `skip`) to summarized batches.

    A batch with an invalid run date is skipped, but is still ranked when selecting the protected batches.
    """
    latest_df = top_k_per_group(
        batches,
        TABLE_KEY,
        [desc(name) for name in TIME_ORDER],
        policy.protected,
        "recency",
    )
    run_date_start = compact_date("run_date").cast("timestamp_ntz")
    is_protected = isnotnull("recency")

    def is_older_than(days: int) -> Column:
        return run_date_start < timestamp_ntz_literal(now - timedelta(days=days))

    action = (
        when(run_date_start.isNull(), "skip")
        .when(is_older_than(policy.delete_after_days) & ~is_protected, "delete")
        .when(is_older_than(policy.compress_after_days), "compress")
        .otherwise("keep")
    )
    ranked_df = batches.join(
        latest_df.select("batch_path", "recency"), "batch_path", "left"
    )
    return ranked_df.withColumns({"is_protected": is_protected, "action": action}).drop(
        "recency"
    )


def clean_landing(
    lake: Lake,
    now: datetime,
    policy: RetentionPolicy = RetentionPolicy(),
    dry_run: bool = False,
    contents: FileSet | None = None,
) -> DataFrame:
    """Apply the retention plan and return it. Rerunning resumes an interrupted run.

    An uncompressed file is retired only after its gzip file is complete, and is kept if both were delivered together.
    Load sets are preserved: their entries are repointed to the gzip file or a copy before anything is retired.
    Pass `contents` to reuse an existing `list_batches` result for the whole zone.
    """
    contents = contents or list_batches(lake)
    plan = checkpoint(plan_retention(summarize_batches(contents), now, policy))
    if dry_run:
        return plan
    planned_files = contents.transform(
        lambda entries: entries.join(plan.select("batch_path", "action"), "batch_path")
    )
    file_cols = ("path", "is_dir", "modified_at", "size", "action")
    to_compress = planned_files.where(
        "action = 'compress' AND is_data AND endswith(name, '.csv')"
    ).select(*file_cols)
    compressed_df = (
        to_compress.map(_compress, "replaced boolean")
        .where("replaced")
        .select(*file_cols)
    )
    expired = planned_files.where("action = 'delete'").select(*file_cols)
    to_retire = expired.transform(
        lambda entries: checkpoint(entries.union(compressed_df))
    )
    run_concurrently(
        lake.spark,
        partial(_update_load_set_paths, lake, to_retire.entries),
        lake.promoted_folders(),
    )
    lake.retire(to_retire)
    return plan


def _update_load_set_paths(lake: Lake, leaving: DataFrame, folder: str) -> None:
    """Repoint load set entries for files about to be retired (`leaving`) to their gzip file or a retained copy."""
    table = lake.promoted(folder)
    affected_df = (
        table.read()
        .where(col("place") == IN_LOAD_SET)
        .join(leaving.select("path", "action"), "path")
    )
    compression_suffix = when(
        endswith("path", lit(GZIP_SUFFIX)), GZIP_SUFFIX
    ).otherwise("")
    retained_path = concat(
        lit(f"{PROMOTED_ZONE}/{folder}/{_KEPT}/"), "name", compression_suffix
    )
    new_path = when(col("action") == "delete", retained_path).otherwise(
        concat("path", lit(GZIP_SUFFIX))
    )
    to_repoint = FileSet.measure(
        lake.root,
        affected_df.select("path", "size", "action", new_path.alias("new_path")),
    )
    if to_repoint.count:
        to_copy = to_repoint.where("action = 'delete'")
        to_copy.for_each(
            lambda root, file: copy_file(root, file["path"], root, file["new_path"])
        )
        joined_df = table.read().join(
            to_repoint.entries.select("path", "new_path"), "path", "left"
        )
        table.replace(
            joined_df.withColumn("path", coalesce("new_path", "path")).drop("new_path")
        )


def age_out_promoted(
    lake: Lake,
    now: datetime,
    retention_days: int = RETENTION_DAYS,
    mode: Literal["archive", "delete"] = "archive",
    dry_run: bool = False,
) -> DataFrame:
    """Remove CSV files last modified more than `retention_days` ago from the load sets.

    Returns one row per file checked: `file_path`, `action` (`keep` or the mode), `final_path` and its `size` when
    landed or listed. A file promoted from a batch is treated as if it were in its table's `db_ingestion` folder, and
    is archived as uncompressed CSV. Its source batch is not modified.
    """
    if mode not in ("archive", "delete"):
        raise ValueError(f"the mode is 'archive' or 'delete', not {mode!r}")
    expired = col("dated_at") < timestamp_ntz_literal(
        now - timedelta(days=retention_days)
    )
    physical_files = lake.dated(
        lake.list(LOAD_ZONE).files("*.csv").where(f"path != '{LOAD_ZONE}/' || name")
    )
    entry_dfs = [
        physical_files.entries.selectExpr(
            "path", "size", "dated_at", "path AS file_path", "false AS promoted"
        )
    ]
    folders = lake.promoted_folders()
    for folder in folders:
        file_path = concat(lit(f"{LOAD_ZONE}/{folder}/"), "name").alias("file_path")
        active_df = lake.promoted(folder).read().where(col("place") == IN_LOAD_SET)
        entry_dfs.append(
            active_df.select(
                "path", "size", "dated_at", file_path, lit(True).alias("promoted")
            )
        )
    files = deduplicate_latest(union_by_name(entry_dfs), ["file_path"], ["promoted"])
    relative_path = substr("file_path", lit(len(LOAD_ZONE) + 2))
    files = checkpoint(
        files.withColumns(
            {"action": when(expired, mode).otherwise("keep"), "below": relative_path}
        )
    )
    if not dry_run:
        to_archive = FileSet.measure(
            lake.root, files.where("action = 'archive'").select("path", "size", "below")
        )
        to_archive.for_each(partial(_archive_file, lake.archive))
        # Also retire any physical file shadowed by an expired promoted file, or it would replace it in the load set.
        expired_paths = files.where("action != 'keep'").selectExpr("file_path AS path")
        lake.retire(
            physical_files.transform(
                lambda entries: entries.join(expired_paths, "path", "left_semi")
            )
        )
        run_concurrently(
            lake.spark, partial(_retire_expired_files, lake, expired, mode), folders
        )
    archive_path = when(
        col("action") == "archive", concat(lit(lake.address(lake.archive)), "below")
    )
    final_path = archive_path.when(col("action") == "keep", col("file_path"))
    return files.select("file_path", "action", final_path.alias("final_path"), "size")


def _retire_expired_files(lake: Lake, expired: Column, place: str, folder: str) -> None:
    """Set `place` on a load set's expired entries, and retire retained copies that are no longer needed."""
    table = lake.promoted(folder)
    existing_df = table.read()
    should_retire = expired & (col("place") == IN_LOAD_SET)
    if existing_df.where(should_retire).isEmpty():
        return
    table.replace(
        existing_df.withColumn(
            "place", when(should_retire, place).otherwise(col("place"))
        )
    )
    if lake.root.exists(retained_folder := f"{PROMOTED_ZONE}/{folder}/{_KEPT}"):
        active_df = table.read().where(col("place") == IN_LOAD_SET)
        lake.retire(
            lake.list(retained_folder).transform(
                lambda entries: entries.join(active_df, "path", "left_anti")
            )
        )


def _archive_file(archive: Folder, root: Folder, file: dict) -> None:
    copy_file(root, file["path"], archive, file["below"], unpack=True)


def _compress(root: Folder, file: dict) -> Iterator[dict]:
    source_path = file["path"]
    gzip_path = file["path"] + GZIP_SUFFIX
    if root.exists(gzip_path):
        with root.open(gzip_path) as stream:
            header_matches = stream.read(len(_GZIP_HEADER)) == _GZIP_HEADER
        yield {
            "replaced": header_matches
            and measure_file(root, gzip_path, unpack=True)
            == measure_file(root, source_path)
        }
        return
    compressor = zlib.compressobj(wbits=-zlib.MAX_WBITS)
    checksum = 0
    size = 0
    with root.open(source_path) as source, root.create(gzip_path) as target:
        target.write(_GZIP_HEADER)
        while chunk := source.read(CHUNK_BYTES):
            checksum, size = zlib.crc32(chunk, checksum), size + len(chunk)
            target.write(compressor.compress(chunk))
        target.write(compressor.flush() + struct.pack("<II", checksum, size % 2**32))
    yield {"replaced": True}
