"""Catalog of landed batches. Attributes are parsed from the path, never the manifest, and sort lexicographically."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, desc, expr, lit

from starmill.functions.dates import compact_date
from starmill.functions.paths import path_attribute
from starmill.landing.lake import LANDING_ZONE, MANIFEST, PARTS, Lake
from starmill.operators.merge import deduplicate_latest
from starmill.operators.ordering import rank_within_groups
from starmill.sources.listing import FileSet
from starmill.storage import Folder

LATEST = "latest"
TABLE_KEY = ("namespace", "table_name")
TIME_ORDER = ("run_date", "batch_id")

# Suffixes of temporary folders left by an interrupted or rerun landing job. These are not batches.
_TEMP_SUFFIXES = (".tmp", ".bak")
# On storage without folder renames, a sibling file with this suffix marks a batch incomplete until it has a manifest.
IN_PROGRESS_SUFFIX = ".landing"
_PARTITION_KEYS = ("namespace", "table", "run_date", "batch_id")


def list_batches(
    lake: Lake,
    namespace: str | None = None,
    table: str | None = None,
    since: str | None = None,
) -> FileSet:
    """List batch folders, including empty ones, and their contents. Folders that do not match the filters are pruned.

    Each entry also has its batch's `namespace`, `table_name`, `run_date`, `batch_id` and `batch_path`, its
    batch-relative path as `member`, and `is_data`, which flags plain or gzip CSV files in the parts folder.
    """
    listing = lake.list(
        LANDING_ZONE,
        keep=partial(_should_visit_path, lake.root, namespace, table, since),
    )
    depth = len(_PARTITION_KEYS) + 1
    batch_entries = listing.where(f"size(split(path, '/')) >= {depth}").select(
        "*", f"substring_index(path, '/', {depth}) AS batch_path"
    )
    attributes = {
        name: path_attribute("batch_path", key)
        for name, key in zip((*TABLE_KEY, *TIME_ORDER), _PARTITION_KEYS)
    }
    return (
        batch_entries.with_columns(**attributes)
        .select("*", "substring(path, length(batch_path) + 2) AS member")
        .select(
            "*",
            f"NOT is_dir AND member = '{PARTS}/' || name AND name LIKE ANY ('%.csv', '%.csv.gz') AS is_data",
        )
    )


def summarize_batches(listing: FileSet) -> DataFrame:
    """Aggregate a `list_batches` result into one row per batch summarizing its contents."""
    return listing.entries.groupBy("batch_path", *TABLE_KEY, *TIME_ORDER).agg(
        expr("count_if(is_data) AS data_files"),
        expr("sum(if(is_data, size, 0)) AS data_bytes"),
        expr(f"any(member = '{MANIFEST}' AND NOT is_dir) AS has_manifest"),
        expr(f"any(member = '{PARTS}' AND is_dir) AS has_parts"),
    )


def distinct_parts(listing: FileSet) -> FileSet:
    """Deduplicate each batch's data files by `part_name` (the name without `.gz`), preferring uncompressed files."""
    parts = listing.where("is_data").select(
        "*",
        r"regexp_replace(name, r'\.gz\z', '') AS part_name",
        "endswith(name, '.csv') AS is_plain",
    )
    return parts.transform(
        lambda entries: deduplicate_latest(
            entries, ["batch_path", "part_name"], ["is_plain"]
        )
    )


def catalog_batches(lake: Lake) -> DataFrame:
    """Return every batch with its size, `position` in its table's history and run date as `run_day`, if valid."""
    batches = rank_within_groups(
        summarize_batches(list_batches(lake)), TABLE_KEY, TIME_ORDER, "position"
    )
    run_day = compact_date("run_date").alias("run_day")
    return batches.select(
        *TABLE_KEY,
        *TIME_ORDER,
        run_day,
        "position",
        "data_files",
        "data_bytes",
        "has_manifest",
    )


def get_latest_batches(batches: DataFrame) -> DataFrame:
    """Return the latest batch per table and run date. Flows default to the one with the most recent run date."""
    latest_per_day = batches.groupBy(*TABLE_KEY, "run_date").agg(
        F.max("batch_id").alias("batch_id"), count("*").alias("candidates")
    )
    return latest_per_day.withColumn(
        "is_default",
        col("run_date") == F.max("run_date").over(Window.partitionBy(*TABLE_KEY)),
    )


def compute_feed_freshness(batches: DataFrame, today: date) -> DataFrame:
    """Compute each table's latest valid run date with data, its staleness and late-arriving batch metrics.

    A batch is late if it arrived after its run date. The arrival date is the prefix of the batch ID.
    """
    dated_batches = batches.withColumns(
        {
            "run_day": compact_date("run_date"),
            "arrived": compact_date(expr("left(batch_id, 8)")),
        }
    )
    last_run_day = F.max(expr("if(data_bytes > 0, run_day, NULL)"))
    return dated_batches.groupBy(*TABLE_KEY).agg(
        count("*").alias("batches"),
        last_run_day.alias("last_run_day"),
        datediff(lit(today), last_run_day).alias("days_stale"),
        expr("count_if(arrived > run_day) AS late_batches"),
        expr("greatest(max(datediff(arrived, run_day)), 0) AS longest_delay_days"),
    )


def resolve_batch(
    batches: DataFrame,
    namespace: str,
    table: str,
    run_date: str | None = None,
    batch_id: str = LATEST,
) -> Row:
    """Return the table's batch with the given ID, or its latest batch, optionally restricted to `run_date`."""
    filters = {"namespace": namespace, "table_name": table, "run_date": run_date}
    if batch_id != LATEST:
        filters["batch_id"] = batch_id
    for name, value in filters.items():
        if value is not None:
            batches = batches.where(col(name) == value)
    batch = batches.orderBy(*map(desc, TIME_ORDER)).first()
    if batch is None:
        raise LookupError(
            f"{namespace}/{table} has no batch {batch_id!r} on {run_date or 'any run date'}"
        )
    return batch


def _should_visit_path(
    root: Folder,
    namespace: str | None,
    table: str | None,
    since: str | None,
    path: str,
    is_dir: bool,
) -> bool:
    _, *segments = path.split("/")
    if len(segments) > len(_PARTITION_KEYS):
        return True
    key, separator, value = segments[-1].partition("=")
    matches_filter = {
        "namespace": namespace in (None, value),
        "table": table in (None, value),
        "run_date": value >= (since or ""),
        "batch_id": not value.endswith(_TEMP_SUFFIXES),
    }
    if not (
        is_dir
        and separator == "="
        and key == _PARTITION_KEYS[len(segments) - 1]
        and matches_filter[key]
    ):
        return False
    return (
        key != "batch_id"
        or root.exists(f"{path}/{MANIFEST}")
        or not root.exists(path + IN_PROGRESS_SUFFIX)
    )
