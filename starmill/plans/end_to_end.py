"""End-to-end pipeline: land CSV drops, load raw and typed tables, build the star schema and report revenue."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.ingest.loader import ingest_table
from starmill.ingest.specs import TableSpec
from starmill.landing.lake import Lake, table_folder
from starmill.landing.land import BatchMetadata
from starmill.marts.facts import LINE_KEY
from starmill.marts.star import RELATIONSHIPS
from starmill.operators.columns import cast_to_schema
from starmill.operators.joins import Lookup, join_lookups
from starmill.plans.build import build_star
from starmill.plans.flow import land_and_promote_drop
from starmill.reports.revenue import aggregate_revenue
from starmill.runtime import parse_schema, run_concurrently, utc_now
from starmill.sources.extracts import Sources
from starmill.sources.seeds import SEEDS
from starmill.tables.warehouse import Warehouse

NAMESPACE = "sales"
ORDER_FEED_KEYS = {"salesorderheader": ("salesorderid",), "salesorderdetail": LINE_KEY}

_BREAKDOWN_COLUMNS = (
    "product_category_name",
    "product_subcategory_name",
    "order_status_name",
    "country_name",
)
_BREAKDOWN_DIMENSIONS = ("dim_product", "dim_order_status", "dim_address")


def run_revenue_pipeline(
    lake: Lake,
    warehouse: Warehouse,
    drop_folders: Mapping[str, Sequence[str]],
    master_data: Sources,
    year: int,
) -> DataFrame:
    """Load the order feeds, rebuild and test the star schema, and return the revenue breakdown for `year`.

    `drop_folders` maps each feed in `ORDER_FEED_KEYS` to its folders in the lake, ordered oldest to newest.
    The latest version of each order or order line is kept. Products and addresses come from `master_data`.
    """
    start_time = utc_now()

    def load_feed(name: str) -> tuple[str, DataFrame]:
        for offset, folder in enumerate(drop_folders[name]):
            # Batch IDs sort by timestamp at one-second resolution, so offset each drop to preserve their order.
            land_and_promote_drop(
                lake,
                NAMESPACE,
                name,
                BatchMetadata.new(start_time + timedelta(seconds=offset)),
                source=folder,
            )
        schema_name, columns_ddl, is_regular = SEEDS[name]
        spec = TableSpec(
            name,
            table_folder(NAMESPACE, name),
            ORDER_FEED_KEYS[name],
            regular=is_regular,
        )
        raw_table = ingest_table(lake, warehouse, spec)
        return name, warehouse.store(
            schema_name,
            name,
            cast_to_schema(raw_table.read(), parse_schema(columns_ddl)),
        )

    typed_dfs = dict(run_concurrently(lake.spark, load_feed, ORDER_FEED_KEYS))
    star = build_star(
        warehouse,
        ChainMap(typed_dfs, master_data),
        ["fct_sales", "dim_date", *_BREAKDOWN_DIMENSIONS],
    ).tables
    date_keys_df = (
        star["dim_date"]
        .where(F.year("date_day") == year)
        .selectExpr("date_key AS order_date_key")
    )
    lookups = [
        Lookup(star[rel.dimension], rel.fact_key, rel.key)
        for rel in RELATIONSHIPS
        if rel.dimension in _BREAKDOWN_DIMENSIONS
    ]
    return aggregate_revenue(
        join_lookups(
            star["fct_sales"].join(date_keys_df, "order_date_key", "left_semi"), lookups
        ),
        _BREAKDOWN_COLUMNS,
    )
