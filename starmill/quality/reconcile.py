"""Cross-table checks: version comparison, referential integrity and reconciliation of totals."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, when

from starmill.functions.keys import NULL_KEY
from starmill.functions.names import quoted
from starmill.marts.facts import REVENUE_EXPR
from starmill.operators.columns import union_by_name
from starmill.operators.joins import Lookup, join_aggregate
from starmill.operators.merge import pack_columns
from starmill.runtime import create_small_dataframe

# Scale the discount factor to an integer (ten-thousandths) so no precision is lost before the single rounding step.
_NET_AMOUNT_EXPR = f"round({REVENUE_EXPR} * cast((1 - coalesce(unitpricediscount, 0)) * 10000 AS decimal(20,0))) * 0.0001"


def compute_relation_overlap(df_a: DataFrame, df_b: DataFrame) -> DataFrame:
    """Return the count and share of distinct rows found in both tables or in only one, using null-safe equality."""
    if set(df_a.columns) != set(df_b.columns):
        raise ValueError(
            f"the tables have different columns: {df_a.columns} and {df_b.columns}"
        )
    packed_row = pack_columns(df_a.columns).alias("row")
    combined_df = df_a.select(packed_row, lit(True).alias("from_a")).union(
        df_b.select(packed_row, lit(False))
    )
    counts = (
        combined_df.groupBy("row")
        .agg(expr("any(from_a) AS in_a"), expr("any(NOT from_a) AS in_b"))
        .selectExpr(
            "count_if(in_a AND in_b) AS shared",
            "count_if(NOT in_b) AS only_a",
            "count_if(NOT in_a) AS only_b",
            "count(*) AS total",
        )
    )
    stack_expr = "stack(3, true, true, shared, true, false, only_a, false, true, only_b) AS (in_a, in_b, row_count)"
    return (
        counts.selectExpr(stack_expr, "total")
        .where("row_count > 0")
        .selectExpr("in_a", "in_b", "row_count", "row_count / total AS share")
    )


def count_unmatched_keys(fact_df: DataFrame, dimensions: Sequence[Lookup]) -> DataFrame:
    """Return the row count and revenue with no matching dimension row, per foreign key of the fact table.

    `unmatched_null` counts keys derived from a null, such as the credit card key of a cash order, and
    `unmatched_unknown` counts the rest. The fact table is scanned once and aggregated by key before the join.
    """
    foreign_keys = [lookup.foreign_key for lookup in dimensions]
    fact_key_totals = (
        fact_df.unpivot("revenue", foreign_keys, "fact_key", "key")
        .groupBy("fact_key", "key")
        .agg(count("*").alias("rows"), F.sum("revenue").alias("revenue"))
    )
    dimension_keys = union_by_name(
        [
            table.select(
                lit(foreign_key).alias("fact_key"), col(quoted(key)).alias("key")
            )
            for table, foreign_key, key in dimensions
        ]
    ).distinct()
    joined_df = fact_key_totals.join(
        dimension_keys.withColumn("matched", lit(True)), ["fact_key", "key"], "left"
    )
    default_counts = create_small_dataframe(
        fact_df.sparkSession,
        [(name, 0) for name in foreign_keys],
        "fact_key string, rows bigint",
    )
    return (
        union_by_name([joined_df, default_counts])
        .groupBy("fact_key")
        .agg(
            expr("sum(rows) AS fact_rows"),
            expr(
                f"sum(if(matched IS NULL AND key = '{NULL_KEY}', rows, 0)) AS unmatched_null"
            ),
            expr(
                f"sum(if(matched IS NULL AND key != '{NULL_KEY}', rows, 0)) AS unmatched_unknown"
            ),
            expr(
                "cast(coalesce(sum(revenue) FILTER (WHERE matched IS NULL), 0) AS decimal(38,4)) AS unmatched_revenue"
            ),
        )
    )


def reconcile_orders(
    order_lines: DataFrame,
    order_headers: DataFrame,
    tolerance: Decimal = Decimal("0.01"),
) -> DataFrame:
    """Return orders with `no_header`, `no_lines` or a `mismatch` between the subtotal and the discounted line total."""
    totals = join_aggregate(
        order_headers.selectExpr("salesorderid", "subtotal", "true AS has_header"),
        order_lines,
        "salesorderid",
        expr(
            f"cast(coalesce(sum({_NET_AMOUNT_EXPR}), 0) AS decimal(38,4)) AS lines_total"
        ),
        count("*").alias("line_count"),
        how="full",
    )
    failure_reason = (
        when(isnull("has_header"), "no_header")
        .when(isnull("line_count"), "no_lines")
        .when(
            isnull("subtotal") | (expr("abs(subtotal - lines_total)") > tolerance),
            "mismatch",
        )
    )
    checked_orders = totals.select(
        "salesorderid",
        failure_reason.alias("problem"),
        "subtotal",
        "lines_total",
        "line_count",
    )
    return checked_orders.dropna(subset="problem").fillna({"line_count": 0})
