"""Ingest unvalidated deliveries, quarantining invalid files so they do not block a feed."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from starmill.ingest.loader import to_load_set, merge_new_files, get_raw_table
from starmill.ingest.specs import TableSpec
from starmill.landing.profile import copy_file, measure_file
from starmill.operators.columns import union_by_name
from starmill.runtime import (
    checkpoint,
    locate,
    run_concurrently,
    create_small_dataframe,
)
from starmill.sources.csv_headers import check_files
from starmill.sources.listing import list_tree
from starmill.storage import GZIP_SUFFIX, Folder
from starmill.tables.merges import upsert_into
from starmill.tables.warehouse import Warehouse

QUARANTINE_LOG = ("logs", "quarantined_files")
_LOG_SCHEMA = (
    "table_name string, path string, size bigint, problem string, kept_at string"
)


def ingest_or_quarantine(
    warehouse: Warehouse,
    specs: Iterable[TableSpec],
    source_root: Folder | str,
    quarantine_root: Folder | str,
) -> DataFrame:
    """Merge the valid plain or gzip files in each spec's folder under `source_root`, and return the invalid ones.

    Each file is fully validated first, so an invalid file contributes no records or columns. It is copied unchanged
    to `quarantine_root/FOLDER/MD5/NAME` and logged with its error in the `QUARANTINE_LOG` table.
    """
    spark = warehouse.spark
    source = locate(spark, source_root)
    quarantine = locate(spark, quarantine_root)
    if not source.exists():
        raise FileNotFoundError(f"there is no source folder {source}")

    def ingest_feed(spec: TableSpec) -> DataFrame:
        listing = list_tree(spark, source, spec.folder, depth=1)
        files = listing.files(spec.filename_glob, spec.filename_glob + GZIP_SUFFIX)
        check_results = check_files(files, spec.format, spec.keys).selectExpr(
            "file_path AS path", "problem"
        )
        checked_files = files.transform(
            lambda entries: checkpoint(entries.join(check_results, "path"))
        )
        invalid_files = checked_files.where("problem IS NOT NULL").select(
            "path", "size", "problem"
        )
        copied_files = checkpoint(
            invalid_files.map(partial(_quarantine_file, quarantine), "kept_at string")
        )
        merge_new_files(
            get_raw_table(warehouse, spec),
            to_load_set(checked_files.where("problem IS NULL")),
            spec,
            add_columns=True,
        )
        return copied_files.select(lit(spec.name).alias("table_name"), "*")

    quarantined = union_by_name(
        [
            create_small_dataframe(spark, [], _LOG_SCHEMA),
            *run_concurrently(spark, ingest_feed, specs),
        ]
    )
    upsert_into(
        warehouse.table(*QUARANTINE_LOG), quarantined, ["table_name", "kept_at"]
    )
    return quarantined


def _quarantine_file(quarantine: Folder, source: Folder, file: dict) -> Iterator[dict]:
    folder, _, name = file["path"].rpartition("/")
    target = f"{folder}/{measure_file(source, file['path'])['md5']}/{name}".lstrip("/")
    copy_file(source, file["path"], quarantine, target)
    yield {"kept_at": str(quarantine / target)}
