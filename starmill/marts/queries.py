"""Predefined models over the sources in `data_dir`. Materialized models are written to a scratch warehouse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmill.functions.dates import timestamp_ntz_literal
from starmill.ingest.loader import ingest_table, ingest_tables
from starmill.ingest.ratings import raw_ratings
from starmill.ingest.specs import load_specs
from starmill.ingest.weather import flatten_payloads
from starmill.landing.catalog import list_batches
from starmill.landing.lake import LANDING_ZONE, LOAD_ZONE, unpack_lake
from starmill.marts.facts import (
    build_order_fact,
    build_order_product_fact,
    refresh_sales_fact,
)
from starmill.marts.films import RAW_FILM_TABLES, build_movie_history, build_movie_mart
from starmill.marts.orders import (
    compute_closing_dates,
    compute_customer_totals,
    generate_line_keys,
    filter_follow_up_orders,
)
from starmill.marts.staging import (
    RAW_ORDERS_SCHEMA,
    build_staged_orders,
    build_staged_ratings,
)
from starmill.marts.star import MARTS_SCHEMA, Star
from starmill.marts.weather import aggregate_daily_weather, join_order_weather
from starmill.sources.extracts import Extracts, read_extract
from starmill.tables.warehouse import Warehouse


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the product dimension with subcategory and category names."""
    return _materialize_model(spark, data_dir, "dim_product")


def dim_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the address dimension with city, state and country names."""
    return _materialize_model(spark, data_dir, "dim_address")


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the customer dimension with the person's full name and the store name."""
    return _materialize_model(spark, data_dir, "dim_customer")


def dim_credit_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the dimension of credit cards used on orders."""
    return _materialize_model(spark, data_dir, "dim_credit_card")


def dim_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the dimension of distinct order statuses and their names."""
    return _materialize_model(spark, data_dir, "dim_order_status")


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a gapless date dimension covering the order years."""
    return _materialize_model(spark, data_dir, "dim_date")


def fct_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the sales fact: one row per order line, with hashed foreign keys to the six dimensions."""
    return _materialize_model(spark, data_dir, "fct_sales")


def obt_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the wide table for reporting tools: the sales fact with all dimension attributes."""
    return _materialize_model(spark, data_dir, "obt_sales")


def fct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the order fact: line totals, average and maximum quality, and the lowest-quality product."""
    sources = Extracts(spark, data_dir)
    fact = build_order_fact(sources["salesorderdetail"], sources["salesorderheader"])
    return Warehouse.scratch(spark).store(MARTS_SCHEMA, "fct_orders", fact)


def fct_order_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the order-product fact from lines deduplicated to their latest version."""
    fact = build_order_product_fact(read_extract(spark, data_dir, "salesorderdetail"))
    return Warehouse.scratch(spark).store(MARTS_SCHEMA, "fct_order_products", fact)


def fct_sales_incremental(
    spark: SparkSession, data_dir: str, backfill_until: datetime = datetime(2012, 1, 1)
) -> DataFrame:
    """Backfill a fact of each line's latest version, upsert later changes, then rerun to check for new ones."""
    sources = Extracts(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    lines = sources["salesorderdetail"]
    for snapshot in (
        lines.where(col("modifieddate") < timestamp_ntz_literal(backfill_until)),
        lines,
        lines,
    ):
        fact = warehouse.table(MARTS_SCHEMA, "fct_sales_current")
        refresh_sales_fact(fact, snapshot, sources["salesorderheader"])
    return fact.read()


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a hash key, a concatenated key and a gapless sequence key for each order line."""
    return generate_line_keys(read_extract(spark, data_dir, "salesorderdetail"))


def filter_orders(
    spark: SparkSession, data_dir: str, since: datetime = datetime(2011, 1, 1)
) -> DataFrame:
    """Return orders that need follow-up: still open, or shipped but missing a ship date or credit card."""
    return filter_follow_up_orders(
        read_extract(spark, data_dir, "salesorderheader"), since
    )


def fallback_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each order's closing date from the first non-null of its ship, due and order dates."""
    return compute_closing_dates(read_extract(spark, data_dir, "salesorderheader"))


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every customer with their order totals."""
    sources = Extracts(spark, data_dir)
    return compute_customer_totals(
        sources["salescustomer"], sources["salesorderheader"]
    )


def stage_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the shop's promoted order exports, then rename and cast their columns."""
    spec = load_specs()["raw_orders"]
    lake = unpack_lake(spark, data_dir, f"{LOAD_ZONE}/{spec.folder}")
    return build_staged_orders(
        ingest_table(lake, Warehouse.scratch(spark), spec).read_as(RAW_ORDERS_SCHEMA)
    )


def stage_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating per user and movie, typed. An invalid one does not fall back to an older rating."""
    return build_staged_ratings(
        raw_ratings(read_extract(spark, data_dir, "rating_records"))
    )


def movie_rating_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the film feeds and join them with the ratings to produce one typed row per movie."""
    specs = load_specs().chosen(list(RAW_FILM_TABLES))
    lake = unpack_lake(
        spark, data_dir, *(f"{LOAD_ZONE}/{spec.folder}" for spec in specs)
    )
    tables = ingest_tables(lake, Warehouse.scratch(spark), specs)
    raw_dfs = {
        name: table.read_as(schema)
        for (name, schema), table in zip(RAW_FILM_TABLES.items(), tables)
    }
    return build_movie_mart(**raw_dfs, ratings=stage_ratings(spark, data_dir))


def dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each movie's title and genres from the landing zone batches."""
    spec = load_specs()["movies"]
    lake = unpack_lake(spark, data_dir, f"{LANDING_ZONE}/{spec.folder}")
    return build_movie_history(list_batches(lake, "films", "movies"), spec.format)


def weather_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the raw weather payloads by city and day."""
    return aggregate_daily_weather(
        flatten_payloads(read_extract(spark, data_dir, "weather_payloads"))
    )


def orders_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order with the weather in its shipping city on the order date."""
    sources = Extracts(spark, data_dir)
    return join_order_weather(
        sources["salesorderheader"], sources["address"], weather_daily(spark, data_dir)
    )


def _materialize_model(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return Warehouse.scratch(spark).store(
        MARTS_SCHEMA, name, Star.of_extracts(spark, data_dir)[name]
    )
