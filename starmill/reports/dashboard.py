"""Sales dashboard queries. The input sales must include a `product_category_name` column."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc_nulls_last

from starmill.functions.aggregates import estimated_distinct, money_total
from starmill.functions.dates import date_bucket
from starmill.functions.text import like

CATEGORY_COLUMN = "product_category_name"
MATCH_ALL = "%"


def list_categories(sales: DataFrame) -> DataFrame:
    """Return the distinct values for the category filter, including null if any sale has no category."""
    return sales.select(col(CATEGORY_COLUMN).alias("category")).distinct()


def compute_monthly_totals(
    sales: DataFrame, category: str = MATCH_ALL, year: str = MATCH_ALL
) -> DataFrame:
    """Return `sales_usd` and `line_count` per month and category.

    The `category` and `year` filters are LIKE patterns, which never match null.
    """
    filtered_sales = sales.where(
        like(CATEGORY_COLUMN, category) & like(F.year("date_day"), year)
    )
    return _group_by_month_and_category(filtered_sales).agg(
        money_total("revenue").alias("sales_usd"), count("*").alias("line_count")
    )


def compute_monthly_sales(
    sales: DataFrame, category: str = MATCH_ALL, year: str = MATCH_ALL
) -> DataFrame:
    """Return the main chart's data: the sales from `compute_monthly_totals`, in descending order."""
    return (
        compute_monthly_totals(sales, category, year)
        .select("month", "sales_usd", "category")
        .orderBy(desc_nulls_last("sales_usd"))
    )


def count_monthly_customers(sales: DataFrame) -> DataFrame:
    """Return line counts and approximate distinct customer counts per month and category, excluding undated sales."""
    grouped = _group_by_month_and_category(sales.dropna(subset="date_day"))
    return grouped.agg(
        count("*").alias("line_count"),
        estimated_distinct("buyer_id").alias("customers"),
    )


def _group_by_month_and_category(sales: DataFrame) -> GroupedData:
    return sales.groupBy(
        date_bucket("date_day", "month").alias("month"),
        col(CATEGORY_COLUMN).alias("category"),
    )
