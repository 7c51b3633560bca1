"""End-to-end pipeline runs. Each uses a working copy of the lake in `data_dir` and a scratch warehouse."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, left, lit, when

from starmill.functions.dates import timestamp_ntz_literal
from starmill.functions.names import quoted
from starmill.ingest.loader import RAW_SCHEMA, ingest_table, get_raw_table
from starmill.ingest.quarantine import ingest_or_quarantine
from starmill.ingest.ratings import LOAD_ORDER, RATING_KEY, raw_ratings
from starmill.ingest.specs import TableSpec, load_specs
from starmill.landing.catalog import list_batches
from starmill.landing.lake import (
    ARCHIVE_ZONE,
    DROP_ZONE,
    IN_LOAD_SET,
    LANDING_ZONE,
    LOAD_ZONE,
    Lake,
    table_folder,
    unpack_lake,
)
from starmill.landing.land import BatchMetadata
from starmill.landing.profile import profile_files
from starmill.landing.promote import load_set, promote
from starmill.landing.queries import AS_OF
from starmill.operators.columns import align_columns, unpivot_columns, union_by_name
from starmill.plans.build import build_star
from starmill.plans.daily import run_daily
from starmill.plans.flow import InvalidLandingError, run_flow, process_drop_folders
from starmill.plans.nightly import run_nightly
from starmill.plans.recover import recover_from_records
from starmill.plans.replay import replay
from starmill.runtime import (
    run_concurrently,
    create_scratch_folder,
    create_small_dataframe,
)
from starmill.sources.extracts import Extracts, read_extract
from starmill.sources.listing import list_tree
from starmill.tables.snapshots import Snapshots
from starmill.tables.table import ORIGIN_COLUMN
from starmill.tables.warehouse import Warehouse

TAKINGS_SPEC = TableSpec(
    "takings",
    table_folder("shop", "takings"),
    load_mode="replace",
    replace_keys=("date", "name"),
)

_TAKINGS_SCHEMA = "date string, name string, item string, quantity string, amount string, remark string"
_CELLS_SCHEMA = "table_name string, key_1 string, key_2 string, key_3 string, column_name string, value string"
_TAGS_SCHEMA = "userId string, movieId string, timestamp string, tag string"
_RATINGS_SCHEMA = "userId string, movieId string, rating string, timestamp string"


def ingest_flow(spark: SparkSession, data_dir: str, now: datetime = AS_OF) -> DataFrame:
    """Ingest the tag files in the drop zone end to end and return the snapshot, or no rows if a batch is invalid."""
    specs = load_specs()
    lake = unpack_lake(
        spark,
        data_dir,
        *(
            f"{zone}/{specs['tags'].folder}"
            for zone in (DROP_ZONE, LANDING_ZONE, LOAD_ZONE)
        ),
    )
    batch_metadata = BatchMetadata.new(now, batch_id=f"{now:%Y%m%dT%H%M%SZ}_00000000")
    with suppress(InvalidLandingError):
        run_flow(lake, Warehouse.scratch(spark), specs, "films", "tags", batch_metadata)
    snapshot = create_small_dataframe(spark, [], _TAGS_SCHEMA)
    if lake.snapshots.exists("tags", batch_metadata.run_date):
        snapshot = align_columns(
            lake.snapshots.read("tags", batch_metadata.run_date), snapshot.schema
        )
    return snapshot.toDF("userid", "movieid", "timestamp", "tag")


def ingest_auto(spark: SparkSession, data_dir: str, now: datetime = AS_OF) -> DataFrame:
    """Run the ingestion flow for every drop folder and return the status of each table."""
    lake = unpack_lake(spark, data_dir, DROP_ZONE, LANDING_ZONE, LOAD_ZONE)
    return process_drop_folders(
        lake, Warehouse.scratch(spark), load_specs(), BatchMetadata.new(now)
    ).drop("reason")


def ingest_all_tables(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Run the nightly pipeline and return its snapshots, unpivoted to one row per table, key and column."""
    lake = unpack_lake(spark, data_dir, LANDING_ZONE, LOAD_ZONE)
    specs = load_specs().values()
    snapshot_day = f"{now:%Y%m%d}"
    run_nightly(lake, Warehouse.scratch(spark), specs, snapshot_day)
    return _unpivot_snapshots(lake, specs, snapshot_day)


def replay_all(spark: SparkSession, data_dir: str, now: datetime = AS_OF) -> DataFrame:
    """Rebuild all raw tables from the landing history; return their snapshots as one row per table, key and column."""
    lake = unpack_lake(spark, data_dir, LANDING_ZONE, LOAD_ZONE)
    specs = load_specs()
    snapshot_day = f"{now:%Y%m%d}"
    replay(lake, Warehouse.scratch(spark), specs, snapshot_day=snapshot_day)
    return _unpivot_snapshots(lake, specs.values(), snapshot_day)


def replay_since(
    spark: SparkSession, data_dir: str, since: str = "20250901"
) -> DataFrame:
    """Load the promoted ratings, replay batches from run date `since` onward, and flag the replayed rows."""
    specs = load_specs()
    warehouse = Warehouse.scratch(spark)
    spec = specs["ratings"]
    lake = unpack_lake(
        spark, data_dir, f"{LANDING_ZONE}/{spec.folder}", f"{LOAD_ZONE}/{spec.folder}"
    )
    table = ingest_table(lake, warehouse, spec)
    replayed_df = replay(
        lake, warehouse, specs, namespace="films", table="ratings", since=since
    ).supplied.get(spec.name)
    ratings = table.read_as(_RATINGS_SCHEMA)
    replay_flags = (
        ratings.limit(0) if replayed_df is None else replayed_df
    ).selectExpr(*spec.keys, "true AS replayed")
    return ratings.join(replay_flags, list(spec.keys), "left").selectExpr(
        "userId AS userid",
        "movieId AS movieid",
        "rating",
        "timestamp",
        "replayed IS NOT NULL AS replayed",
    )


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, store and test the star schema, and return a summary of each stored table."""
    return build_star(Warehouse.scratch(spark), Extracts(spark, data_dir)).summary()


def ingest_incremental(
    spark: SparkSession, data_dir: str, first_run: datetime = datetime(2025, 9, 1)
) -> DataFrame:
    """Ingest in three incremental runs and report which run loaded each row.

    The first run loads the files promoted before `first_run`, the second loads the rest, and the third is a no-op.
    """
    lake = unpack_lake(spark, data_dir, LOAD_ZONE)
    specs = load_specs().values()
    warehouse = Warehouse.scratch(spark)

    def ingest_in_three_runs(spec: TableSpec) -> DataFrame | None:
        for cutoff in (first_run, None, None):
            table = ingest_table(lake, warehouse, spec, add_columns=True, until=cutoff)
        if not table.exists():
            return None
        run_number = (
            when(col("dated_at") < timestamp_ntz_literal(first_run), 1)
            .otherwise(2)
            .alias("loaded_in")
        )
        file_runs = load_set(lake, spec.folder).entries.select(
            col("name").alias(ORIGIN_COLUMN), run_number
        )
        unpivoted_df = _unpivot_table(spec, table.read(with_origin=True), ORIGIN_COLUMN)
        return unpivoted_df.join(file_runs, ORIGIN_COLUMN).withColumnRenamed(
            ORIGIN_COLUMN, "file_name"
        )

    return _union_tables(
        spark,
        run_concurrently(spark, ingest_in_three_runs, specs),
        f"{_CELLS_SCHEMA}, file_name string, loaded_in int",
    )


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid files in the inbox and quarantine the rest; return one row per table, key and column."""
    lake = unpack_lake(spark, data_dir, packed_in="inbox_files")
    specs = load_specs().values()
    warehouse = Warehouse.scratch(spark)
    lake.root.make_folder("inbox")
    ingest_or_quarantine(
        warehouse, specs, lake.root / "inbox", lake.root / "quarantine"
    )
    tables = ((spec, get_raw_table(warehouse, spec)) for spec in specs)
    return _union_tables(
        spark,
        [
            _unpivot_table(spec, table.read())
            for spec, table in tables
            if table.exists()
        ],
        _CELLS_SCHEMA,
    )


def ingest_replace_mode(
    spark: SparkSession, data_dir: str, second_run_from: str = "20251001"
) -> DataFrame:
    """Promote and load the restated takings in two runs, keeping the latest batch's records per day and shop."""
    lake = unpack_lake(spark, data_dir, packed_in="restated_files")
    warehouse = Warehouse.scratch(spark)
    batch_listing = list_batches(lake, "shop", "takings")
    is_first_run = col("batch_id") < second_run_from
    for batch_filter in (is_first_run, ~is_first_run):
        promote(lake, batch_listing.where(batch_filter))
        table = ingest_table(lake, warehouse, TAKINGS_SPEC, add_columns=True)
    return table.read_as(_TAKINGS_SCHEMA)


def daily_cycle(spark: SparkSession, data_dir: str, now: datetime = AS_OF) -> DataFrame:
    """Run the daily pipeline and report each merged file's location, checksum and row count in the snapshot."""
    lake = unpack_lake(spark, data_dir, LANDING_ZONE, LOAD_ZONE)
    specs = load_specs().values()
    warehouse = Warehouse.scratch(spark)
    run_daily(lake, warehouse, specs, now)

    def summarize_merged_files(spec: TableSpec) -> DataFrame:
        files_by_location = {
            IN_LOAD_SET: load_set(lake, spec.folder, spec.filename_glob),
            ARCHIVE_ZONE: list_tree(spark, lake.archive, spec.folder, depth=1).files(
                spec.filename_glob
            ),
        }
        file_sets = [
            files.select("path", "size", "name", f"'{location}' AS place")
            for location, files in files_by_location.items()
        ]
        live_row_counts = (
            get_raw_table(warehouse, spec)
            .read_as(f"{ORIGIN_COLUMN} string")
            .groupBy(col(ORIGIN_COLUMN).alias("name"))
            .count()
        )
        file_profiles = union_by_name(
            [profile_files(files, unpack=True) for files in file_sets]
        ).join(live_row_counts, "name", "left")
        return file_profiles.selectExpr(
            f"'{spec.target}' AS table_name",
            "name AS promoted_name",
            "place",
            "md5",
            "coalesce(count, 0) AS live_rows",
        )

    return union_by_name(run_concurrently(spark, summarize_merged_files, specs))


def snapshot_restore(
    spark: SparkSession,
    data_dir: str,
    snapshot_days: Sequence[str] = ("20250731", "20250930", "20251031"),
    last_trusted_day: str = "20251015",
) -> DataFrame:
    """Snapshot the ratings received by each of `snapshot_days`, then recover the table into an empty warehouse."""
    records = read_extract(spark, data_dir, "rating_records")
    snapshots = Snapshots(spark, create_scratch_folder(spark, "snapshots"))

    def export_snapshot(snapshot_day: str) -> None:
        snapshots.export(
            "ratings",
            raw_ratings(records.where(left("batch_id", lit(8)) <= snapshot_day)),
            snapshot_day,
        )

    run_concurrently(spark, export_snapshot, snapshot_days)
    table = Warehouse.scratch(spark).table(RAW_SCHEMA, "rating_feed")
    recover_from_records(
        snapshots, "ratings", table, records, RATING_KEY, LOAD_ORDER, last_trusted_day
    )
    return (
        table.read(with_origin=True)
        .withColumn("replayed", isnotnull(ORIGIN_COLUMN))
        .drop(ORIGIN_COLUMN)
    )


def _unpivot_snapshots(
    lake: Lake, specs: Iterable[TableSpec], snapshot_day: str
) -> DataFrame:
    specs_with_snapshot = (
        spec for spec in specs if lake.snapshots.exists(spec.target, snapshot_day)
    )
    return _union_tables(
        lake.spark,
        [
            _unpivot_table(spec, lake.snapshots.read(spec.target, snapshot_day))
            for spec in specs_with_snapshot
        ],
        _CELLS_SCHEMA,
    )


def _unpivot_table(
    spec: TableSpec, df: DataFrame, *passthrough_columns: str
) -> DataFrame:
    key_exprs = [
        f"{quoted(key)} AS key_{index}" for index, key in enumerate(spec.keys, 1)
    ]
    unpivoted_df = unpivot_columns(df, [*spec.keys, *passthrough_columns])
    return unpivoted_df.selectExpr(
        f"'{spec.target}' AS table_name",
        *key_exprs,
        "column_name",
        "value",
        *passthrough_columns,
    )


def _union_tables(
    spark: SparkSession, tables: Iterable[DataFrame | None], schema: str
) -> DataFrame:
    return union_by_name(
        [
            create_small_dataframe(spark, [], schema),
            *(table for table in tables if table is not None),
        ]
    )
