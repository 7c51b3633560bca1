"""Streaming upserts into raw tables. Each row stores its position in load order, so arrival order is irrelevant."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, endswith, lit, substring_index

from starmill.functions.paths import matches_glob
from starmill.ingest.loader import to_load_set, merge_new_files
from starmill.ingest.specs import TableSpec
from starmill.landing.lake import Lake
from starmill.operators.merge import drop_missing_keys
from starmill.runtime import checkpoint, locate
from starmill.sources.errors import surfacing_bad_files
from starmill.sources.listing import FileSet, list_tree
from starmill.storage import Folder
from starmill.streaming.runner import run_available_now
from starmill.tables.merges import merge_latest
from starmill.tables.table import Table

_UTC_WALL_TIME = "timestamp_ntz'1970-01-01 00:00:00' + unix_micros(modificationTime) * interval '0.000001' second"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# By default Spark skips files that are a week older than the newest, but late files may have old modification times.
_MAX_FILE_AGE = "36500d"


def stream_records(
    records: DataFrame,
    table: Table,
    keys: Sequence[str],
    order: Sequence[str],
    checkpoint_dir: Folder | str,
    partition: str | None = None,
) -> None:
    """Upsert a stream into `table`, keeping the latest record per key by `order`, regardless of arrival time.

    With a `partition` expression over the keys, each micro-batch rewrites only the affected partitions.
    """

    def upsert_batch(batch_df: DataFrame, _) -> None:
        merge_latest(table, batch_df, keys, order, partition=partition)

    run_available_now(drop_missing_keys(records, keys), upsert_batch, checkpoint_dir)


def stream_files(
    lake: Lake,
    inbox: Folder | str,
    table: Table,
    spec: TableSpec,
    checkpoint_dir: Folder | str,
) -> None:
    """Merge new CSV files from `inbox` into `table`, as if all files had been loaded in one batch in name order.

    Files are tracked by name, so a corrected file needs a new name. A bad file blocks the stream until it is
    retired in `lake`. The inbox may be outside the lake.
    """
    spark, inbox = lake.spark, locate(lake.spark, inbox)

    def merge_files(files: FileSet) -> None:
        merge_new_files(
            table, to_load_set(lake.without_retired(files)), spec, add_columns=True
        )

    file_stream = (
        spark.readStream.load(
            str(inbox),
            "binaryFile",
            _BINARY_FILE_SCHEMA,
            maxFileAge=_MAX_FILE_AGE,
            recursiveFileLookup=True,
        )
        .withColumn("name", substring_index("path", "/", -1))
        .where(
            endswith("path", concat(lit(f"{inbox.path}/"), "name"))
            & matches_glob("name", spec.filename_glob)
        )
        .selectExpr(
            "name AS path", "name", "length AS size", f"{_UTC_WALL_TIME} AS modified_at"
        )
    )
    with surfacing_bad_files():
        run_available_now(
            file_stream,
            lambda entries, _: merge_files(FileSet.measure(inbox, checkpoint(entries))),
            checkpoint_dir,
        )
    # Spark's file source skips hidden files, so list them separately. The table tracks which are already loaded.
    hidden_files = list_tree(
        spark, inbox, depth=1, keep=lambda name, _: name.startswith(("_", "."))
    )
    if hidden_files.count:
        merge_files(hidden_files.files(spec.filename_glob))
