"""Predefined table maintenance queries over the extracts in `data_dir`. Each uses its own scratch warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starmill.ingest.ratings import (
    USER_PARTITION_EXPR,
    RATING_KEY,
    RECORD_ORDER,
    raw_ratings,
    split_by_arrival,
)
from starmill.operators.columns import union_by_name
from starmill.operators.merge import diff_rows
from starmill.runtime import create_scratch_folder
from starmill.sources.extracts import read_extract
from starmill.tables.logs import append_audited
from starmill.tables.merges import replace_into, upsert_into
from starmill.tables.models import SqlModel, materialize
from starmill.tables.snapshots import Snapshots
from starmill.tables.warehouse import Warehouse

ADDRESS_MODELS = (
    SqlModel(
        "order_addresses",
        """SELECT salesorderid, addressid, onlineorderflag
           FROM salesorderheader UNPIVOT (addressid FOR role IN (billtoaddressid, shiptoaddressid))""",
        materialized="table",
        schema=" marts ",
    ),
    SqlModel(
        "online_addresses", "SELECT * FROM marts.order_addresses WHERE onlineorderflag"
    ),
)


def upsert_raw_table(
    spark: SparkSession, data_dir: str, second_load_from: str = "20250901"
) -> DataFrame:
    """Load the earlier ratings, upsert the rest, and return the table with the merge action for each key."""
    first_load, second_load = map(
        raw_ratings,
        split_by_arrival(
            read_extract(spark, data_dir, "rating_records"), second_load_from
        ),
    )
    table = Warehouse.scratch(spark).table("raw", "rating_feed")
    upsert_into(table, first_load, RATING_KEY, partition=USER_PARTITION_EXPR)
    upsert_into(table, second_load, RATING_KEY, action="action")
    return table.read().fillna({"action": "kept"})


def replace_by_keys(
    spark: SparkSession,
    data_dir: str,
    replace_keys: Sequence[str] = ("userid",),
    new_load_from: str = "20251001",
) -> DataFrame:
    """Load the earlier rating records, then apply the rest as a delete-and-insert on `replace_keys`."""
    first_load, second_load = split_by_arrival(
        read_extract(spark, data_dir, "rating_records"), new_load_from
    )
    table = Warehouse.scratch(spark).table("raw", "rating_records")
    table.replace(first_load)
    replace_into(table, second_load, replace_keys)
    return table.read()


def append_with_audit(
    spark: SparkSession,
    data_dir: str,
    first_run: datetime = datetime(2025, 9, 1),
    second_run: datetime = datetime(2025, 11, 1),
) -> DataFrame:
    """Append complete ratings to a log table in arrival order: those that arrived before `first_run`, then the rest."""
    loads = split_by_arrival(
        read_extract(spark, data_dir, "rating_records"), f"{first_run:%Y%m%d}"
    )
    log_table = Warehouse.scratch(spark).table("logs", "ratings")
    required = [*RATING_KEY, "rating"]
    for load, run_time in zip(loads, (first_run, second_run)):
        append_audited(
            log_table,
            load,
            columns=["id", *required, "created_at"],
            order=["batch_id", *RECORD_ORDER],
            now=run_time,
            required=required,
        )
    return log_table.read()


def snapshot_export(
    spark: SparkSession,
    data_dir: str,
    days: Sequence[str] = ("20250831", "20251031", "20251031"),
) -> DataFrame:
    """Export the raw ratings as of each day and return all snapshots. A repeated day overwrites its snapshot."""
    return _export_rating_snapshots(spark, data_dir, days).read_all("ratings")


def snapshot_changes(
    spark: SparkSession,
    data_dir: str,
    before: str = "20250831",
    after: str = "20251031",
) -> DataFrame:
    """Export two snapshots of the raw ratings and diff them by key, showing what restoring the first would undo."""
    snapshots = _export_rating_snapshots(spark, data_dir, [before, after])
    return diff_rows(
        snapshots.read("ratings", before), snapshots.read("ratings", after), RATING_KEY
    )


def materialize_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize order addresses as a table and online order addresses as a view, then read both from the catalog."""
    materialize(
        Warehouse.scratch(spark),
        ADDRESS_MODELS,
        {"salesorderheader": read_extract(spark, data_dir, "salesorderheader")},
    )

    def read_model(model: SqlModel) -> DataFrame:
        df = spark.table(f"{model.schema_name()}.{model.name}")
        return df.select(
            lit(model.name).alias("model"),
            lit(model.schema_name()).alias("schema_name"),
            "*",
        )

    return union_by_name([read_model(model) for model in ADDRESS_MODELS])


def _export_rating_snapshots(
    spark: SparkSession, data_dir: str, days: Sequence[str]
) -> Snapshots:
    records = read_extract(spark, data_dir, "rating_records")
    snapshots = Snapshots(spark, create_scratch_folder(spark, "snapshots"))
    for day in days:
        snapshots.export("ratings", raw_ratings(records, as_of=day), day)
    return snapshots
