"""Sales reports by week, month or quarter. Sales without an order date are excluded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    col,
    count,
    count_distinct,
    desc_nulls_last,
    expr,
    inline,
    lit,
    struct,
)

from starmill.functions.aggregates import money_total
from starmill.functions.casts import safe_divide
from starmill.functions.dates import GRAINS, date_bucket
from starmill.marts.star import MARTS_SCHEMA
from starmill.operators.columns import union_by_name
from starmill.operators.ordering import add_row_numbers, top_k_per_group
from starmill.runtime import checkpoint, run_concurrently
from starmill.tables.warehouse import Warehouse

PERIOD_COLUMNS = ("period_type", "period")


def compute_period_totals(
    order_sales: DataFrame, grains: Sequence[str] = GRAINS
) -> DataFrame:
    """Return sales metrics for every period of each grain in one DataFrame. Order and customer counts are exact."""
    totals = (
        _explode_periods(order_sales, grains)
        .groupBy(*PERIOD_COLUMNS)
        .agg(
            money_total("revenue").alias("revenue"),
            F.sum("units").alias("units"),
            F.sum("line_count").alias("line_count"),
            count("*").alias("order_count"),
            count_distinct("buyer_id").alias("customer_count"),
        )
    )
    return totals.withColumnRenamed("period", "period_start_date")


def product_sales(sales: DataFrame, grains: Sequence[str]) -> DataFrame:
    """Return `product_sales` per period and `productid`. Unknown IDs are included, and null IDs form one group."""
    grouped = _explode_periods(sales, grains).groupBy(
        *PERIOD_COLUMNS, col("sold_productid").alias("productid")
    )
    return grouped.agg(money_total("revenue").alias("product_sales"))


def compute_product_shares(sales: DataFrame, grain: str = "month") -> DataFrame:
    """Return each product's sales, share of sales and rank within each period.

    Row numbers come from one global sort, so a skewed period with most of the products still spans many tasks.
    """
    numbered_df = add_row_numbers(
        product_sales(sales, [grain]).drop("period_type"),
        ["period", *_product_rank_order()],
        "place",
    )
    period_totals = numbered_df.groupBy("period").agg(
        money_total("product_sales").alias("period_sales"),
        F.min("place").alias("first_place"),
    )
    # Safe to broadcast: the totals have only one row per calendar period.
    return numbered_df.join(broadcast(period_totals), "period").select(
        "period",
        "productid",
        "product_sales",
        "period_sales",
        safe_divide("product_sales", "period_sales").alias("sales_pct"),
        expr("place - first_place + 1 AS sales_rank"),
    )


def get_top_products(
    sales: DataFrame, grains: Sequence[str] = GRAINS, top_n: int = 3
) -> DataFrame:
    """Return one row per period with its `top_n` products pivoted into columns: ID, sales and share of total sales."""
    sales_by_product = product_sales(sales, grains)
    period_totals = sales_by_product.groupBy(*PERIOD_COLUMNS).agg(
        F.sum("product_sales").alias("period_sales")
    )
    top_products = top_k_per_group(
        sales_by_product, PERIOD_COLUMNS, _product_rank_order(), top_n, "sales_rank"
    ).join(period_totals, list(PERIOD_COLUMNS))
    columns_by_suffix = {
        "product_id": "productid",
        "sales": "product_sales",
        "sales_pct": "share",
    }
    pivot_exprs = [
        expr(
            f"max({column_name}) FILTER (WHERE sales_rank = {rank}) AS top_{rank}_{suffix}"
        )
        for rank in range(1, top_n + 1)
        for suffix, column_name in columns_by_suffix.items()
    ]
    return (
        top_products.withColumn("share", safe_divide("product_sales", "period_sales"))
        .groupBy(*PERIOD_COLUMNS)
        .agg(*pivot_exprs)
    )


def store_top_products(
    warehouse: Warehouse,
    sales: DataFrame,
    grains: Sequence[str] = GRAINS,
    top_n: int = 3,
) -> DataFrame:
    """Store one mart per grain, such as `weekly_top_products`, from a single pass and return their union."""
    report = checkpoint(get_top_products(sales, grains, top_n))

    def store_mart(grain: str) -> DataFrame:
        return warehouse.store(
            MARTS_SCHEMA,
            f"{grain}ly_top_products",
            report.where(col("period_type") == grain),
        )

    return union_by_name(run_concurrently(warehouse.spark, store_mart, grains))


def _product_rank_order() -> list[Column]:
    return [desc_nulls_last("product_sales"), asc_nulls_last("productid")]


def _explode_periods(df: DataFrame, grains: Sequence[str]) -> DataFrame:
    period_structs = [
        struct(
            lit(grain).alias("period_type"),
            date_bucket("date_day", grain).alias("period"),
        )
        for grain in grains
    ]
    return df.where("date_day IS NOT NULL").select("*", inline(array(*period_structs)))
