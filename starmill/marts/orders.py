"""Models at order, line or customer grain that do not depend on dimension tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, when

from starmill.functions.dates import fallback_date, timestamp_ntz_literal
from starmill.functions.keys import concat_key, surrogate_key
from starmill.marts.facts import LINE_KEY
from starmill.operators.joins import join_aggregate
from starmill.operators.ordering import add_row_numbers

_OPEN_STATUSES = [1, 2, 3]
_SHIPPED_STATUS = 5


def filter_follow_up_orders(headers: DataFrame, since: datetime) -> DataFrame:
    """Return customer orders placed on or after `since` that are open, or shipped but missing a ship date or card."""
    status = col("status")
    needs_follow_up = status.isin(_OPEN_STATUSES) | (
        (status == _SHIPPED_STATUS) & (isnull("shipdate") | isnull("creditcardid"))
    )
    filtered = headers.where(
        (col("orderdate") >= timestamp_ntz_literal(since))
        & isnotnull("customerid")
        & needs_follow_up
    )
    return filtered.select(
        "salesorderid",
        "customerid",
        "orderdate",
        "status",
        "shipdate",
        "creditcardid",
        "totaldue",
    )


def compute_closing_dates(headers: DataFrame, days: int = 7) -> DataFrame:
    """Compute each order's closing date by coalescing its ship date, due date and order date plus `days`.

    The `basis` column names the source column that was used.
    """
    basis = coalesce(
        *(when(isnotnull(name), name) for name in ("shipdate", "duedate", "orderdate"))
    )
    closing_date = fallback_date("shipdate", "duedate", start="orderdate", days=days)
    return headers.select(
        "salesorderid", closing_date.alias("closing_date"), basis.alias("basis")
    )


def compute_customer_totals(customers: DataFrame, headers: DataFrame) -> DataFrame:
    """Return every customer with their order count, total and maximum amount due, and latest order date."""
    return join_aggregate(
        customers.select("customerid", "territoryid"),
        headers,
        "customerid",
        count("*").alias("order_count"),
        F.sum("totaldue").cast("decimal(38,4)").alias("total_due"),
        F.max("totaldue").alias("largest_due"),
        F.max("orderdate").alias("last_order_at"),
    ).fillna({"order_count": 0})


def generate_line_keys(lines: DataFrame) -> DataFrame:
    """Generate a hash key, a concatenated key and a gapless sequence key for each distinct order line."""
    numbered_lines = add_row_numbers(
        lines.select(*LINE_KEY).distinct(), LINE_KEY, "sequence_key"
    )
    return numbered_lines.select(
        *LINE_KEY,
        surrogate_key(*LINE_KEY).alias("hash_key"),
        concat_key(*LINE_KEY).alias("concat_key"),
        "sequence_key",
    )
