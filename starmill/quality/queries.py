"""Predefined data quality tests and audits for the sources in `data_dir` and the star schema built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmill.ingest.ratings import RATING_KEY, RATING_VALUES, raw_ratings
from starmill.marts.facts import LINE_KEY
from starmill.marts.star import MODELS, RELATIONSHIPS, Star
from starmill.operators.joins import Lookup
from starmill.quality.checks import (
    RESULT_SCHEMA,
    find_null_failures,
    find_duplicate_values,
    run_checks,
)
from starmill.quality.profile import profile_columns
from starmill.quality.reconcile import (
    reconcile_orders,
    compute_relation_overlap,
    count_unmatched_keys,
)
from starmill.runtime import create_small_dataframe
from starmill.sources.extracts import Extracts, read_extract


def check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure count of every column test declared on the star schema, including passing tests."""
    results = run_checks(
        Star.of_extracts(spark, data_dir),
        {name: model.tests for name, model in MODELS.items()},
    )
    return create_small_dataframe(spark, results, RESULT_SCHEMA)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with a null order, product, quantity or price, so they can be fixed at the source."""
    not_null_columns = ["salesorderid", "productid", "orderqty", "unitprice"]
    return find_null_failures(
        read_extract(spark, data_dir, "salesorderdetail"),
        not_null_columns,
        shown=[*LINE_KEY, "modifieddate"],
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales keys that occur more than once because of duplicate or revised records."""
    return find_duplicate_values(
        Star.of_extracts(spark, data_dir)["fct_sales"], "sales_key"
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and revenue with no matching dimension row, per foreign key of the sales fact table."""
    star = Star.of_extracts(spark, data_dir)
    return count_unmatched_keys(
        star["fct_sales"],
        [
            Lookup(
                star[relationship.dimension], relationship.fact_key, relationship.key
            )
            for relationship in RELATIONSHIPS
        ],
    )


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that are dropped by the fact table's join or whose subtotal does not match their lines."""
    sources = Extracts(spark, data_dir)
    return reconcile_orders(sources["salesorderdetail"], sources["salesorderheader"])


def compare_relations(
    spark: SparkSession, data_dir: str, as_of: str = "20250831"
) -> DataFrame:
    """Return the overlap between the raw ratings as of an earlier run date (a) and the current ratings (b)."""
    records = read_extract(spark, data_dir, "rating_records")
    return compute_relation_overlap(raw_ratings(records, as_of), raw_ratings(records))


def approx_raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing and approximate distinct counts for the rating feed, per run date and column."""
    return profile_columns(
        read_extract(spark, data_dir, "rating_records"),
        "run_date",
        [*RATING_KEY, *RATING_VALUES],
    )
