"""Data lake layout and file retirement (soft deletion).

manual_drop/namespace=N/table=T/FILE                                files waiting to be landed
landing/namespace=N/table=T/run_date=D/batch_id=B/manifest.json     batch manifest
landing/namespace=N/table=T/run_date=D/batch_id=B/parts/FILE        batch data files
promoted/namespace=N/table=T/                                       load set: table of promoted files
db_ingestion/namespace=N/table=T/FILE                               load set: files added directly
archive/...                                                         files aged out of a load set
snapshots/YYYYMMDD/T                                                dated snapshots of raw tables
retired/...                                                         ledger of soft-deleted files and folders
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, concat, expr, lit, struct

from starmill.landing.profile import measure_file
from starmill.runtime import (
    checkpoint,
    for_each_row,
    locate,
    create_scratch_folder,
    create_small_dataframe,
    utc_now,
)
from starmill.sources.extracts import read_extract
from starmill.sources.listing import FileSet, list_tree, make_subtree_filter
from starmill.storage import EPOCH, Folder
from starmill.tables.snapshots import Snapshots
from starmill.tables.table import Table

DROP_ZONE = "manual_drop"
LANDING_ZONE = "landing"
LOAD_ZONE = "db_ingestion"
PROMOTED_ZONE = "promoted"
ARCHIVE_ZONE = "archive"
SNAPSHOT_ZONE = "snapshots"
MANIFEST = "manifest.json"
PARTS = "parts"
IN_LOAD_SET = "load_set"

_LEDGER_NAME = "retired"
_LEDGER_SCHEMA = (
    "path string, is_dir boolean, modified_at timestamp_ntz, size bigint, md5 string"
)


def table_folder(namespace: str, table: str) -> str:
    """Return a table's folder path relative to any zone."""
    return f"namespace={namespace}/table={table}"


def parse_table_path(path: str) -> tuple[str | None, str | None]:
    """Extract the namespace and table from a path's `key=value` segments, returning None for either if missing."""
    attributes = dict(
        segment.split("=", 1) for segment in path.split("/") if "=" in segment
    )
    return attributes.get("namespace"), attributes.get("table")


class Lake:
    """A data lake at `root`. Its archive and snapshots may use separate storage.

    Jobs never physically delete files. A moved, replaced or expired file is *retired* (soft-deleted): it is
    recorded in a ledger and excluded from later listings. The lake's owner uses the ledger to purge files.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: Folder | str,
        archive_root: Folder | str | None = None,
        snapshot_root: Folder | str | None = None,
    ):
        self.spark, self.root = spark, locate(spark, root)
        self.archive = locate(spark, archive_root or self.root / ARCHIVE_ZONE)
        self.snapshots = Snapshots(spark, snapshot_root or self.root / SNAPSHOT_ZONE)

    def list(self, folder: str = "", **options) -> FileSet:
        """List the entries under `folder` with `list_tree`, excluding retired ones."""
        return self.without_retired(list_tree(self.spark, self.root, folder, **options))

    def files(self, folder: str, pattern: str = "*.csv") -> FileSet:
        """List the files directly in `folder` whose names match `pattern`."""
        return self.list(folder, depth=1).files(pattern)

    def source_files(self, source: Folder | str, pattern: str = "*.csv") -> FileSet:
        """Like `files`, but `source` must exist and may be a lake-relative path, or any absolute path or URI."""
        root, folder = self._resolve(source)
        if not root.exists(folder):
            raise FileNotFoundError(f"there is no source folder {root / folder}")
        return self.without_retired(list_tree(self.spark, root, folder, depth=1)).files(
            pattern
        )

    def tables_in(self, zone: str) -> list[tuple[str, str]]:
        """Return the namespace and name of every table that has a folder in `zone`."""
        namespaces = self.root.subfolders(zone)
        paths = (
            f"{namespace}/{table}"
            for namespace in namespaces
            for table in self.root.subfolders(f"{zone}/{namespace}")
        )
        return [
            parse_table_path(path)
            for path in paths
            if table_folder(*parse_table_path(path)) == path
        ]

    def promoted(self, folder: str) -> Table:
        """Return the table of all files ever promoted to `folder`. `place` shows which are still in the load set."""
        return Table(self.spark, self.root / PROMOTED_ZONE / folder)

    def promoted_folders(self) -> list[str]:
        """Return the folders of tables with at least one promoted batch."""
        folders = (table_folder(*table) for table in self.tables_in(PROMOTED_ZONE))
        return [folder for folder in folders if self.promoted(folder).exists()]

    def dated(self, files: FileSet) -> FileSet:
        """Add `dated_at`, the timestamp used to compute each file's age."""
        return files.select("*", "modified_at AS dated_at")

    def retire(self, entries: FileSet) -> None:
        """Soft-delete the given files and folders, all from one zone, by recording them in the ledger.

        A later file at the same path counts as new if its modification time, size or checksum differs. Checksums are
        compared only when `entries` has an `md5`, which is required for files that a sender can overwrite.
        """
        prefix = self.address(entries.root)
        md5 = (
            "md5"
            if "md5" in entries.entries.columns
            else lit(None).cast("string").alias("md5")
        )
        path = concat(lit(prefix), "path").alias("path")
        tombstones = entries.entries.select(path, "is_dir", "modified_at", "size", md5)
        output_path = f"{_get_ledger_partition(prefix + entries.folder)}/{utc_now():%Y%m%dT%H%M%SZ}_{uuid.uuid4().hex}"
        tombstones.hint("rebalance").write.parquet(str(self.root / output_path))

    def without_retired(self, listing: FileSet) -> FileSet:
        """Filter out the entries in `listing` that the ledger marks as retired."""
        prefix = self.address(listing.root)
        ledger_path = (
            _get_ledger_partition(folder)
            if (folder := prefix + listing.folder)
            else _LEDGER_NAME
        )
        if not self.root.exists(ledger_path):
            return listing
        tombstones = self._read_ledger(ledger_path).where(
            col("path").startswith(folder)
        )
        tombstones = tombstones.groupBy(_file_identity(col("path"))).agg(
            collect_set("md5").alias("checksums")
        )
        join_key = _file_identity(concat(lit(prefix), "path"))
        joined = listing.transform(
            lambda entries: entries.select("*", join_key).join(
                tombstones, "identity", "left"
            )
        )
        replaced_files = (
            joined.where("size(checksums) > 0")
            .drop("identity")
            .map(_check_replaced, "replaced boolean")
        )
        columns = listing.entries.columns
        active_entries = (
            joined.entries.where("checksums IS NULL")
            .select(*columns)
            .union(replaced_files.select(*columns))
        )
        return listing.transform(lambda _: checkpoint(active_entries))

    def withdraw(self, location: Folder | str) -> None:
        """Retire one file or folder, such as an invalid file or corrupt batch that blocks its table from loading."""
        root, path = self._resolve(location)
        if not path or not root.exists(path):
            raise FileNotFoundError(f"there is no {root / path}")
        in_subtree = concat("path", lit("/")).startswith(f"{self.address(root)}{path}/")
        for table in map(self.promoted, self.promoted_folders()):
            if not table.read().where(in_subtree).isEmpty():
                table.replace(table.read().where(~in_subtree))
        entries = self.without_retired(
            list_tree(
                self.spark,
                root,
                posixpath.dirname(path),
                keep=make_subtree_filter(path),
            )
        )
        self.retire(
            replace(
                entries,
                entries=entries.map(_compute_checksum, "md5 string"),
                folder=path,
            )
        )

    def retired(self) -> DataFrame:
        """Return all ledger entries. Each applies only while the file's modification time, size and any `md5` match."""
        return (
            self._read_ledger(_LEDGER_NAME)
            if self.root.exists(_LEDGER_NAME)
            else create_small_dataframe(self.spark, [], _LEDGER_SCHEMA)
        )

    def purgeable(self) -> DataFrame:
        """Return `uri` and `is_dir` for every retired file and folder that still exists and is unchanged."""
        entries = FileSet.measure(self.root, self.retired())
        return (
            entries.map(_check_unchanged, "uri string")
            .select("uri", "is_dir")
            .distinct()
        )

    def address(self, folder: Folder) -> str:
        """Return the prefix for paths under `folder`: lake-relative if it is inside the lake, otherwise a URI."""
        return f"{folder}/".removeprefix(f"{self.root}/")

    def _resolve(self, location: Folder | str) -> tuple[Folder, str]:
        """Split `location` into a root and a relative path, using the lake root for locations inside the lake."""
        path = (
            self.address(locate(self.spark, location))
            if Folder.is_absolute(location)
            else location
        )
        if not Folder.is_absolute(path):
            return self.root, path.rstrip("/")
        parent, _, name = path.rstrip("/").rpartition("/")
        return Folder(parent), name

    def _read_ledger(self, folder: str) -> DataFrame:
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(
            str(self.root / folder), recursiveFileLookup=True
        )


class WorkingCopy(Lake):
    """A lake unpacked into a private scratch folder, for running jobs or doing dry runs.

    `packed_files` has one row per file: `file_path` (a folder if it ends in `/`), `file_bytes` and `modified_at`.
    The current run created every file in the copy, so retiring a file deletes it immediately.
    """

    def __init__(self, packed_files: DataFrame):
        spark = packed_files.sparkSession
        self._own_folder = create_scratch_folder(spark, "lake")
        self._times = packed_files.selectExpr(
            "file_path AS path", "modified_at AS packed_at"
        )
        super().__init__(spark, self._own_folder)
        # Parallelize the writes: even a small archive can hold many files, and file creation is the bottleneck.
        num_partitions = max(
            spark.sparkContext.defaultParallelism, packed_files.rdd.getNumPartitions()
        )
        files = packed_files.select("file_path", "file_bytes").repartition(
            num_partitions, "file_path"
        )
        for_each_row(files, partial(_unpack_file, self._own_folder))

    def dated(self, files: FileSet) -> FileSet:
        """Add `dated_at`, preferring the packed modification time, which most storage cannot set on the file itself."""
        joined = files.transform(
            lambda entries: entries.join(self._times, "path", "left")
        )
        return joined.select("*", "coalesce(packed_at, modified_at) AS dated_at").drop(
            "packed_at"
        )

    def retire(self, entries: FileSet) -> None:
        scratch_folder = self._own_folder
        if entries.root.uri == scratch_folder.uri:
            entries.select("path").for_each(
                lambda _, entry: scratch_folder.remove(entry["path"])
            )
        else:
            super().retire(entries)


def unpack_lake(
    spark: SparkSession, data_dir: str, *folders: str, packed_in: str = "lake_files"
) -> WorkingCopy:
    """Unpack the lake in `data_dir` into a working copy, restricted to `folders` if any are given."""
    packed_files = read_extract(spark, data_dir, packed_in)
    path_filter = lit(not folders)
    for folder in folders:
        path_filter |= packed_files.file_path.startswith(f"{folder}/")
    return WorkingCopy(packed_files.where(path_filter))


def _get_ledger_partition(path: str) -> str:
    """Return the ledger partition for `path`. Partitioning by zone lets a listing read only the relevant entries."""
    zone = path.split("/")[0]
    return f"{_LEDGER_NAME}/{zone if zone in (DROP_ZONE, LANDING_ZONE, LOAD_ZONE) else 'elsewhere'}"


def _file_identity(path: Column) -> Column:
    """Build a join key from path, size and mtime, truncated to milliseconds to match Spark's native file sources."""
    mtime_ms = expr(
        "timestampdiff(MILLISECOND, timestamp_ntz'1970-01-01 00:00:00', modified_at) AS stamp"
    )
    return struct(path.alias("path"), col("size"), mtime_ms).alias("identity")


def _compute_checksum(root: Folder, entry: dict) -> Iterator[dict]:
    yield {"md5": None if entry["is_dir"] else measure_file(root, entry["path"])["md5"]}


def _check_replaced(root: Folder, file: dict) -> Iterator[dict]:
    if measure_file(root, file["path"])["md5"] not in file["checksums"]:
        yield {"replaced": True}


def _check_unchanged(root: Folder, entry: dict) -> Iterator[dict]:
    location = (
        Folder(entry["path"])
        if Folder.is_absolute(entry["path"])
        else root / entry["path"]
    )
    file_info = location.info()
    if file_info and file_info.is_file:
        modified_at = EPOCH + timedelta(microseconds=file_info.mtime_ns // 1000)
        metadata_matches = (modified_at, file_info.size) == (
            entry["modified_at"],
            entry["size"],
        )
        if metadata_matches and (
            entry["md5"] is None or entry["md5"] == measure_file(location, "")["md5"]
        ):
            yield {"uri": location.uri}
    elif file_info and entry["is_dir"]:
        yield {"uri": location.uri}


def _unpack_file(folder: Folder, file: dict) -> None:
    if file["file_path"].endswith("/"):
        folder.make_folder(file["file_path"])
    else:
        folder.write_bytes(file["file_path"], file["file_bytes"])
