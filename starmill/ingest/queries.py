"""Predefined ingestion and load audit queries over the lake and feeds in `data_dir`."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starmill.functions.dates import timestamp_ntz_literal
from starmill.ingest.audit import audit_loads
from starmill.ingest.loader import (
    RAW_SCHEMA,
    to_load_set,
    ingest_table,
    ingest_tables,
    merge_files,
)
from starmill.ingest.ratings import (
    BATCH_ORDER,
    LOAD_ORDER,
    RATING_KEY,
    RATING_VALUES,
    RECORD_ORDER,
)
from starmill.ingest.specs import load_specs
from starmill.ingest.weather import flatten_payloads, log_observations
from starmill.landing.lake import DROP_ZONE, LOAD_ZONE, unpack_lake
from starmill.operators.columns import unpivot_columns, union_by_name
from starmill.operators.merge import current_records, superseded
from starmill.runtime import run_concurrently, utc_now
from starmill.sources.extracts import read_extract
from starmill.tables.table import Table
from starmill.tables.warehouse import Warehouse


def ingest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the promoted movie files, which have schema drift, into a raw table; return one row per movie and column."""
    spec = load_specs()["movies"]
    lake = unpack_lake(spark, data_dir, f"{LOAD_ZONE}/{spec.folder}")
    return _unpivot_movies(ingest_table(lake, Warehouse.scratch(spark), spec))


def raw_table_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the raw table of every configured feed from its load set, and list each table's columns in order."""
    warehouse = Warehouse.scratch(spark)
    ingest_tables(
        unpack_lake(spark, data_dir, LOAD_ZONE), warehouse, load_specs().values()
    )
    return warehouse.describe(RAW_SCHEMA)


def schema_evolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw movies after also merging the drop zone files, both with and without schema evolution."""
    spec = load_specs()["movies"]
    lake = unpack_lake(
        spark, data_dir, f"{LOAD_ZONE}/{spec.folder}", f"{DROP_ZONE}/{spec.folder}"
    )
    warehouse = Warehouse.scratch(spark)
    movies = ingest_table(lake, warehouse, spec)
    drop_zone_files = to_load_set(
        lake.files(f"{DROP_ZONE}/{spec.folder}", spec.filename_glob)
    )

    def merge_with_mode(mode: str) -> DataFrame:
        table = warehouse.table(RAW_SCHEMA, f"movies_{mode}")
        if movies.exists():
            table.replace(movies.read())
        merge_files(table, drop_zone_files, spec, add_columns=mode == "add")
        return _unpivot_movies(table).select(lit(mode).alias("mode"), "*")

    return union_by_name(run_concurrently(spark, merge_with_mode, ["add", "ignore"]))


def dedupe_last_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last loaded rating record for each user and movie, with its lineage columns."""
    latest_records = current_records(
        read_extract(spark, data_dir, "rating_records"), RATING_KEY, LOAD_ORDER
    )
    return latest_records.select(*RATING_KEY, *RATING_VALUES, *LOAD_ORDER)


def superseded_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the superseded rating records, flagging those whose values differ from the latest record."""
    superseded_ratings = superseded(
        read_extract(spark, data_dir, "rating_records"), RATING_KEY, LOAD_ORDER
    )
    return superseded_ratings.select(
        *LOAD_ORDER, *RATING_KEY, *RATING_VALUES, "differs"
    )


def batch_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dropped, duplicate, inserted, changed and unchanged records in each batch of the rating feed."""
    return audit_loads(
        read_extract(spark, data_dir, "rating_records"),
        RATING_KEY,
        RATING_VALUES,
        BATCH_ORDER,
        RECORD_ORDER,
    )


def weather_ingest(
    spark: SparkSession, data_dir: str, backfill_until: datetime = datetime(2012, 1, 1)
) -> DataFrame:
    """Flatten the weather payloads into a log with sequential IDs, running a backfill and then an incremental load."""
    fetches = read_extract(spark, data_dir, "weather_payloads")
    log_table = Warehouse.scratch(spark).table("logs", "weather")
    is_backfill = col("fetched_at") < timestamp_ntz_literal(backfill_until)
    for batch in (fetches.where(is_backfill), fetches.where(~is_backfill)):
        log_observations(log_table, batch, utc_now())
    return log_table.read()


def weather_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected weather fetches with their rejection reasons, so they can be retried."""
    flattened = flatten_payloads(read_extract(spark, data_dir, "weather_payloads"))
    return flattened.where("rejection IS NOT NULL").select(
        "fetch_id", "fetched_at", "rejection"
    )


def _unpivot_movies(table: Table) -> DataFrame:
    movies = table.read() if table.exists() else table.read_as("movieId string")
    return unpivot_columns(movies, ["movieId"]).toDF("movieid", "column_name", "value")
