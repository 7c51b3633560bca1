"""Copy delivered files byte for byte into landing batches, each with a manifest."""

from __future__ import annotations

import json
import re
import secrets
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from starmill.functions.paths import path_attribute
from starmill.functions.text import matches
from starmill.landing.catalog import IN_PROGRESS_SUFFIX, TABLE_KEY
from starmill.landing.lake import (
    DROP_ZONE,
    LANDING_ZONE,
    MANIFEST,
    PARTS,
    Lake,
    table_folder,
    parse_table_path,
)
from starmill.landing.profile import FILE_STATS_SCHEMA, copy_file, profile_files
from starmill.runtime import checkpoint, utc_now
from starmill.sources.listing import FileSet
from starmill.storage import Folder


@dataclass(frozen=True)
class BatchMetadata:
    """Batch-level manifest fields, excluding the table identifier and the file list."""

    run_date: str
    batch_id: str
    source: str
    extracted_at: str
    encoding: str
    notes: str

    @classmethod
    def new(
        cls,
        now: datetime | None = None,
        *,
        run_date: str | None = None,
        batch_id: str | None = None,
        source: str = "manual",
        encoding: str = "utf-8",
        notes: str = "",
    ) -> BatchMetadata:
        """Create metadata for a batch arriving at `now` (UTC). Generated IDs start with that time to sort by arrival."""
        now = now or utc_now()
        run_date = run_date or f"{now:%Y%m%d}"
        batch_id = batch_id or f"{now:%Y%m%dT%H%M%SZ}_{secrets.token_hex(4)}"
        if not re.fullmatch("[0-9]{8}", run_date) or not re.fullmatch(
            r"[\w-]+", batch_id
        ):
            raise ValueError(
                f"{run_date!r} must be YYYYMMDD and {batch_id!r} only letters, digits, '_' and '-'"
            )
        return cls(
            run_date, batch_id, source, f"{now:%Y-%m-%dT%H:%M:%SZ}", encoding, notes
        )

    def folder(self, namespace: str, table: str) -> str:
        return f"{LANDING_ZONE}/{table_folder(namespace, table)}/run_date={self.run_date}/batch_id={self.batch_id}"


def dropped_files(lake: Lake, pattern: str = "*.csv") -> FileSet:
    """List the files directly under each table's drop folder, adding `namespace` and `table_name` columns."""
    is_in_table_folder = matches(
        "path", f"{DROP_ZONE}/{table_folder('[^/]*', '[^/]*')}/[^/]+"
    )
    files = lake.list(DROP_ZONE, depth=3).files(pattern).where(is_in_table_folder)
    return files.with_columns(
        namespace=path_attribute("path", "namespace"),
        table_name=path_attribute("path", "table"),
    )


def assign_table(files: FileSet, namespace: str, table: str) -> FileSet:
    """Assign all `files` to one table by setting their `namespace` and `table_name` columns."""
    return files.with_columns(namespace=lit(namespace), table_name=lit(table))


def land_folder(
    lake: Lake,
    folder: Folder | str,
    label: BatchMetadata | None = None,
    *,
    namespace: str | None = None,
    table: str | None = None,
    pattern: str = "*.csv",
    **options,
) -> DataFrame:
    """Land a folder from inside or outside the lake.

    `namespace` and `table` default to the folder's `namespace=` and `table=` path segments.
    """
    path_namespace, path_table = parse_table_path(str(folder))
    namespace = namespace or path_namespace
    table = table or path_table
    if not namespace or not table:
        raise ValueError(f"{folder} does not name a namespace and a table; pass them")
    files = assign_table(lake.source_files(folder, pattern), namespace, table)
    return land_files(lake, files, label or BatchMetadata.new(), **options)


def store_batches(lake: Lake, files: FileSet, label: BatchMetadata) -> FileSet:
    """Write one batch per table in `files`, and return the source files with stats for the copied data.

    Tasks copy and profile the files into a staging folder, which is published once its manifest is written. On
    storage that cannot rename folders, an in-progress marker hides the batch from listings until its manifest
    exists. Landing the same files with the same `label` is idempotent.
    """
    staging_suffix = f".{secrets.token_hex(4)}.tmp" if lake.root.can_rename else ""
    landed_df = checkpoint(
        files.map(
            partial(_land_file, lake.root, label, staging_suffix), FILE_STATS_SCHEMA
        )
    )
    sorted_df = landed_df.repartition(*TABLE_KEY).sortWithinPartitions(
        *TABLE_KEY, "name"
    )
    staged_df = sorted_df.mapInArrow(
        partial(_write_manifests, lake.root, label, staging_suffix), "batch_path string"
    )
    # Collects only one row per table.
    for (batch_path,) in staged_df.collect():
        if staging_suffix:
            lake.root.publish(batch_path + staging_suffix, batch_path)
    return files.transform(lambda _: landed_df)


def land_files(
    lake: Lake,
    files: FileSet,
    label: BatchMetadata,
    *,
    move: bool = False,
    dry_run: bool = False,
) -> DataFrame:
    """Land `files` with `store_batches` and return the manifest entries.

    With `move`, the source files are retired afterwards. A dry run only profiles the files.
    """
    if dry_run:
        landed_df = profile_files(files)
    else:
        source_files = store_batches(lake, files, label)
        landed_df = source_files.entries
        if move:
            lake.retire(source_files)
    return landed_df.select(
        *TABLE_KEY,
        lit(label.run_date).alias("run_date"),
        lit(label.batch_id).alias("batch_id"),
        expr(f"'{PARTS}/' || name AS path"),
        expr("content_size AS size"),
        "md5",
        "row_count",
    )


def _land_file(
    lake_root: Folder, label: BatchMetadata, draft: str, root: Folder, file: dict
) -> Iterator[dict]:
    batch_path = label.folder(file["namespace"], file["table_name"])
    part_path = f"{PARTS}/{file['name']}"
    if not lake_root.exists(f"{batch_path}/{MANIFEST}"):
        if not draft and not lake_root.exists(batch_path + IN_PROGRESS_SUFFIX):
            lake_root.write_bytes(batch_path + IN_PROGRESS_SUFFIX, b"")
        batch_path += draft
    elif not lake_root.exists(f"{batch_path}/{part_path}"):
        raise FileExistsError(
            f"{batch_path} was landed without {file['name']}; use a new batch id"
        )
    yield copy_file(root, file["path"], lake_root, f"{batch_path}/{part_path}")


def _write_manifests(
    lake_root: Folder,
    label: BatchMetadata,
    draft: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write one manifest per table, streaming the entries so memory use does not grow with manifest size."""
    files = (file for batch in batches for file in batch.to_pylist())
    for (namespace, table), entries in groupby(files, itemgetter(*TABLE_KEY)):
        batch_path = label.folder(namespace, table)
        if lake_root.exists(f"{batch_path}/{MANIFEST}"):
            continue
        metadata_json = json.dumps(
            {"namespace": namespace, "table": table, **vars(label)}, ensure_ascii=False
        )
        with lake_root.create(f"{batch_path}{draft}/{MANIFEST}") as manifest:
            prefix = metadata_json.removesuffix("}") + ', "files": ['
            for file in entries:
                entry = {
                    "path": f"{PARTS}/{file['name']}",
                    "size": file["content_size"],
                    "md5": file["md5"],
                    "rows": file["row_count"],
                }
                manifest.write(
                    f"{prefix}\n  {json.dumps(entry, ensure_ascii=False)}".encode()
                )
                prefix = ","
            manifest.write(b"\n]}\n")
        yield pa.record_batch({"batch_path": [batch_path]})
