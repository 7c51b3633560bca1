"""Fact tables. Unless noted otherwise, every extracted version of an order line is counted, including duplicates."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from starmill.functions.keys import surrogate_key
from starmill.operators.joins import join_aggregate, filter_to_key_range
from starmill.operators.merge import deduplicate_latest
from starmill.tables.merges import merge_increment
from starmill.tables.table import Table

# Line revenue before discount.
REVENUE_EXPR = "unitprice * orderqty"
LINE_KEY = ("salesorderid", "salesorderdetailid")
MEASURES = ("unitprice", "orderqty", "revenue")

# Header and line columns required by the sales fact.
HEADER_COLUMNS = (
    "salesorderid",
    "customerid",
    "creditcardid",
    "shiptoaddressid",
    "status",
    "orderdate",
)
LINE_COLUMNS = (*LINE_KEY, "productid", "unitprice", "orderqty")

# Initial number of order id range partitions in a fact table. Ids increase over time, so new lines go to the last few.
ORDER_RANGES = 8


class Relationship(NamedTuple):
    """A foreign key of the sales fact: `fact_key` is the hash of `natural_key` and references `key` in `dimension`."""

    fact_key: str
    natural_key: str
    dimension: str
    key: str


RELATIONSHIPS = (
    Relationship("product_key", "productid", "dim_product", "product_key"),
    Relationship("customer_key", "customerid", "dim_customer", "customer_key"),
    Relationship("creditcard_key", "creditcardid", "dim_credit_card", "creditcard_key"),
    Relationship("ship_address_key", "shiptoaddressid", "dim_address", "address_key"),
    Relationship("order_status_key", "status", "dim_order_status", "order_status_key"),
    Relationship("order_date_key", "date(orderdate)", "dim_date", "date_key"),
)


def build_sales_fact(
    lines: DataFrame, headers: DataFrame, extra_columns: Sequence[Column | str] = ()
) -> DataFrame:
    """Build the sales fact with one row per order line that has a matching header.

    `extra_columns` may reference the line's columns and `HEADER_COLUMNS`. Surrogate keys are hashed rather than
    looked up, and only after the join, so that just the narrow natural keys are shuffled.
    """
    return lines.join(headers.select(*HEADER_COLUMNS), "salesorderid").select(
        surrogate_key(*LINE_KEY).alias("sales_key"),
        *(
            surrogate_key(expr(rel.natural_key)).alias(rel.fact_key)
            for rel in RELATIONSHIPS
        ),
        *LINE_KEY,
        "unitprice",
        "orderqty",
        expr(f"{REVENUE_EXPR} AS revenue"),
        *extra_columns,
    )


def refresh_sales_fact(
    table: Table,
    lines: DataFrame,
    headers: DataFrame,
    num_partitions: int = ORDER_RANGES,
) -> None:
    """Upsert the lines modified since the last run into the fact table, keeping each line's latest version."""

    def build_increment(changed_lines: DataFrame) -> DataFrame:
        return build_sales_fact(
            changed_lines,
            filter_to_key_range(headers, changed_lines, "salesorderid"),
            ["modifieddate"],
        )

    changes = lines.select(*LINE_COLUMNS, "modifieddate")
    merge_increment(
        table, changes, LINE_KEY, "modifieddate", build_increment, num_partitions
    )


def build_order_fact(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Aggregate line totals and quality scores per order. Ties for the worst product go to the lowest product id."""
    quality_sort_key = "if(qualityscore IS NULL, NULL, struct(qualityscore, productid IS NULL, productid))"
    return join_aggregate(
        headers.selectExpr(
            "salesorderid", "customerid", "date(orderdate) AS order_date"
        ),
        lines,
        "salesorderid",
        expr("count(*) AS line_count"),
        expr("sum(orderqty) AS units"),
        expr(f"cast(sum({REVENUE_EXPR}) AS decimal(38,4)) AS revenue"),
        expr("avg(qualityscore) AS avg_quality"),
        expr("max(qualityscore) AS best_quality"),
        expr(f"min({quality_sort_key}).productid AS worst_productid"),
    ).fillna({"line_count": 0})


def build_order_product_fact(lines: DataFrame) -> DataFrame:
    """Aggregate each line's latest version by order and product. The order id is the only order-level column."""
    latest_lines = deduplicate_latest(
        lines.select(*LINE_COLUMNS, "qualityscore", "modifieddate"),
        LINE_KEY,
        ["modifieddate"],
    )
    return latest_lines.groupBy("salesorderid", "productid").agg(
        expr("count(*) AS line_count"),
        expr("sum(orderqty) AS units"),
        expr(f"cast(sum({REVENUE_EXPR}) AS decimal(38,4)) AS revenue"),
        expr("min(qualityscore) AS worst_quality"),
    )
