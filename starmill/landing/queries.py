"""Predefined landing zone jobs. Each runs on a working copy of the lake packed in `data_dir`."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starmill.landing.catalog import (
    TABLE_KEY,
    TIME_ORDER,
    catalog_batches,
    compute_feed_freshness,
    get_latest_batches,
    list_batches,
    summarize_batches,
)
from starmill.landing.lake import (
    DROP_ZONE,
    LANDING_ZONE,
    LOAD_ZONE,
    WorkingCopy,
    unpack_lake,
)
from starmill.landing.land import BatchMetadata, dropped_files, assign_table, land_files
from starmill.landing.profile import profile_files
from starmill.landing.promote import promote_latest, report_missing_parts
from starmill.landing.repair import repaired_files
from starmill.landing.retention import age_out_promoted, clean_landing, plan_retention
from starmill.landing.validate import validate_batches, verify_manifests
from starmill.sources.extracts import read_extract
from starmill.sources.queries import TILL_REPORT_FORMAT, TILL_REPORTS

# Default as-of timestamp for the jobs in this module.
AS_OF = datetime(2025, 11, 1, 12)


def file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, checksum and row count of every file outside the landing zone (not covered by a manifest)."""
    lake_files_df = read_extract(spark, data_dir, "lake_files")
    lake = WorkingCopy(
        lake_files_df.where(~lake_files_df.file_path.startswith(f"{LANDING_ZONE}/"))
    )
    stats_df = profile_files(lake.list().files("*").select("path", "size"))
    return stats_df.selectExpr(
        "path AS file_path", "content_size AS size", "md5", "row_count"
    )


def land_batch(spark: SparkSession, data_dir: str, now: datetime = AS_OF) -> DataFrame:
    """Land each drop folder's CSV files as a new batch, and return the manifest entries."""
    lake = unpack_lake(spark, data_dir, DROP_ZONE)
    return land_files(lake, dropped_files(lake), BatchMetadata.new(now))


def batch_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every landing batch with its size and chronological position within its table."""
    return catalog_batches(unpack_lake(spark, data_dir, LANDING_ZONE))


def batch_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest batch for each table and run date, flagging the one a flow uses by default."""
    return get_latest_batches(
        summarize_batches(list_batches(unpack_lake(spark, data_dir, LANDING_ZONE)))
    )


def landing_freshness(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return freshness and batch arrival delay metrics for each landed table."""
    return compute_feed_freshness(
        summarize_batches(list_batches(unpack_lake(spark, data_dir, LANDING_ZONE))),
        now.date(),
    )


def landing_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the structure of all landing batches and return the problems found."""
    _, problems = validate_batches(
        list_batches(unpack_lake(spark, data_dir, LANDING_ZONE))
    )
    return problems


def manifest_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each landed file against its manifest entry."""
    return verify_manifests(list_batches(unpack_lake(spark, data_dir, LANDING_ZONE)))


def batch_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote the latest batch of each table and run date, and return the newly added files."""
    lake = unpack_lake(spark, data_dir, LANDING_ZONE)
    contents = list_batches(lake)
    report_missing_parts(summarize_batches(contents))
    return promote_latest(lake, contents)


def landing_retention_plan(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the default retention policy's action for each batch, without modifying any files."""
    batches = summarize_batches(
        list_batches(unpack_lake(spark, data_dir, LANDING_ZONE))
    )
    return plan_retention(batches, now).select(
        *TABLE_KEY, *TIME_ORDER, "is_protected", "action"
    )


def landing_clean(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Apply the default retention policy, and return the uncompressed size and checksum of each remaining file."""
    lake = unpack_lake(spark, data_dir, LANDING_ZONE)
    clean_landing(lake, now)
    remaining_df = profile_files(
        lake.list(LANDING_ZONE).files("*").select("path", "size"), unpack=True
    )
    return remaining_df.selectExpr(
        "path AS file_path", "content_size", "md5 AS content_md5"
    )


def promoted_file_retention(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Archive promoted files older than the retention period, and return the final location of each file."""
    return age_out_promoted(unpack_lake(spark, data_dir, LOAD_ZONE), now)


def download_repair(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Strip extra trailing commas from the till reports, land the repaired copies, and return the landed records."""
    lake = unpack_lake(spark, data_dir, TILL_REPORTS)
    with repaired_files(lake.files(TILL_REPORTS), TILL_REPORT_FORMAT) as (
        copies,
        records,
    ):
        land_files(
            lake,
            assign_table(copies, "shop", "till_reports"),
            BatchMetadata.new(now, source="download"),
        )
    return records.selectExpr(
        f"'{TILL_REPORTS}/' || name AS file_path", "record_no", "fields", "repaired"
    )
