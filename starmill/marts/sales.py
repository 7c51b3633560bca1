"""Sales enriched with dimension attributes. A sale is an order line with a matching order header.

Order-level attributes are looked up once per order, before the join to its lines. Queries over the sources join
on the narrow natural keys and include only the dimensions whose attributes are requested.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.dates import in_year
from starmill.functions.keys import surrogate_key
from starmill.functions.text import case_label
from starmill.marts.dimensions import DAY_ATTRIBUTES, NO_STATUS, ORDER_STATUSES
from starmill.marts.facts import LINE_KEY, MEASURES, RELATIONSHIPS, REVENUE_EXPR
from starmill.operators.columns import require_columns
from starmill.operators.joins import (
    Lookup,
    join_aggregate,
    join_lookups,
    filter_to_key_range,
)
from starmill.sources.extracts import Sources


class _Dimension(NamedTuple):
    """A dimension lookup in which a sale's `foreign_key` references `natural_key` in `model`.

    `key_source` provides the same keys more cheaply when no other attributes are needed.
    """

    model: str
    key_source: str
    foreign_key: str
    natural_key: str
    attributes: tuple[str, ...]


_LOOKUP_DIMENSIONS = (
    _Dimension(
        "dim_product",
        "product",
        "sold_productid",
        "productid",
        (
            "product_name",
            "productnumber",
            "color",
            "class",
            "product_subcategory_name",
            "product_category_name",
        ),
    ),
    _Dimension(
        "dim_customer",
        "salescustomer",
        "buyer_id",
        "customerid",
        ("businessentityid", "fullname", "storebusinessentityid", "storename"),
    ),
    _Dimension(
        "dim_credit_card", "dim_credit_card", "paid_with", "creditcardid", ("cardtype",)
    ),
    _Dimension(
        "dim_address",
        "address",
        "shipped_to",
        "addressid",
        ("city_name", "state_name", "country_name"),
    ),
)

# All dimension columns except the surrogate keys, in the wide table's column order.
ATTRIBUTES = (
    *(
        name
        for dimension in _LOOKUP_DIMENSIONS
        for name in (dimension.natural_key, *dimension.attributes)
    ),
    "order_status",
    "order_status_name",
    "date_day",
    *DAY_ATTRIBUTES,
)


def orders(
    star: Sources, attributes: Sequence[str] = (), year: int | None = None
) -> DataFrame:
    """Return order headers with `date_day`, `order_status` and looked-up `attributes`, optionally filtered by `year`.

    `buyer_id` is the customer id recorded on the order; `customerid` is null if there is no matching customer.
    """
    headers = star["salesorderheader"]
    if year is not None:
        headers = headers.where(in_year("orderdate", year))
    headers = headers.withColumnsRenamed(
        {
            "customerid": "buyer_id",
            "creditcardid": "paid_with",
            "shiptoaddressid": "shipped_to",
        }
    )
    projected = headers.selectExpr(
        "salesorderid",
        "date(orderdate) AS date_day",
        "status AS order_status",
        "buyer_id",
        "paid_with",
        "shipped_to",
    )
    return join_lookups(projected, _build_lookups(star, attributes, projected))


def sales(
    star: Sources, attributes: Sequence[str] = (), year: int | None = None
) -> DataFrame:
    """Return one row per sale with its ids, `sold_productid`, measures, order columns and requested `ATTRIBUTES`."""
    lines = _get_candidate_lines(star, year).withColumnRenamed(
        "productid", "sold_productid"
    )
    lookups = _build_lookups(star, attributes, lines)
    lines = lines.selectExpr(
        *LINE_KEY,
        "sold_productid",
        "unitprice",
        "orderqty",
        f"{REVENUE_EXPR} AS revenue",
    )
    joined = lines.join(orders(star, attributes, year), "salesorderid")
    return _add_derived_attributes(join_lookups(joined, lookups), attributes)


def aggregate_sales_by_order(
    star: Sources, attributes: Sequence[str] = (), year: int | None = None
) -> DataFrame:
    """Compute `revenue`, `units` and `line_count` for each order that has lines."""
    aggregates = (
        F.expr(f"sum({REVENUE_EXPR}) AS revenue"),
        F.expr("sum(orderqty) AS units"),
        F.expr("count(*) AS line_count"),
    )
    order_totals = join_aggregate(
        orders(star, attributes, year),
        _get_candidate_lines(star, year),
        "salesorderid",
        *aggregates,
        how="inner",
    )
    return _add_derived_attributes(order_totals, attributes)


def wide_sales(star: Sources) -> DataFrame:
    """Build the wide table directly from the sources: every sale with all `ATTRIBUTES`."""
    return _as_wide_table(sales(star, ATTRIBUTES))


def denormalize_fact(star: Sources) -> DataFrame:
    """Build the wide table from the materialized fact and dimensions.

    All lines of an order share its five foreign keys, so those dimensions are joined once per order.
    """
    fact = star["fct_sales"]
    product_lookup, *order_lookups = (
        Lookup(star[rel.dimension], rel.fact_key, rel.key) for rel in RELATIONSHIPS
    )
    order_keys = fact.select(
        "salesorderid", *(lookup.foreign_key for lookup in order_lookups)
    ).distinct()
    lines = join_lookups(
        fact.select(*LINE_KEY, *MEASURES, product_lookup.foreign_key), [product_lookup]
    )
    enriched_orders = join_lookups(order_keys, order_lookups)
    return _as_wide_table(lines.join(enriched_orders, "salesorderid"))


def _get_candidate_lines(star: Sources, year: int | None) -> DataFrame:
    """Return the order lines, pruned to the order id range of `year` if given. Lines from other years may remain."""
    lines = star["salesorderdetail"]
    headers = star["salesorderheader"]
    return (
        lines
        if year is None
        else filter_to_key_range(
            lines, headers.where(in_year("orderdate", year)), "salesorderid"
        )
    )


def _as_wide_table(enriched_sales: DataFrame) -> DataFrame:
    """Add `sales_key` and select the wide table's columns. Hashing the key last is cheaper than shuffling it."""
    with_key = enriched_sales.withColumn("sales_key", surrogate_key(*LINE_KEY))
    return with_key.selectExpr("sales_key", *LINE_KEY, *MEASURES, *ATTRIBUTES)


def _build_lookups(
    star: Sources, attributes: Sequence[str], df: DataFrame
) -> list[Lookup]:
    """Build lookups for the dimensions referenced by `df` that provide any of `attributes`, pruned to those columns."""
    lookups = []
    for (
        model,
        key_source,
        foreign_key,
        natural_key,
        available_columns,
    ) in _LOOKUP_DIMENSIONS:
        requested_columns = [
            name for name in (natural_key, *available_columns) if name in attributes
        ]
        if requested_columns and foreign_key in df.columns:
            table = star[key_source if requested_columns == [natural_key] else model]
            lookups.append(
                Lookup(
                    table.selectExpr(f"{natural_key} AS id", *requested_columns),
                    foreign_key,
                    "id",
                )
            )
    return lookups


def _add_derived_attributes(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Add the attributes derived from the order status or date alone, which need not be joined or shuffled."""
    derived_columns = {
        name: F.expr(expr)
        for name, expr in DAY_ATTRIBUTES.items()
        if name in attributes
    }
    if "order_status_name" in attributes:
        derived_columns["order_status_name"] = case_label(
            "order_status", ORDER_STATUSES, NO_STATUS
        )
    df = df.withColumns(derived_columns) if derived_columns else df
    require_columns(df, attributes, "attributes")
    return df
