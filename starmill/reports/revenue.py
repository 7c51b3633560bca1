"""Revenue by customer, product and geography. Names are grouped by exact match and nulls form their own group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    expr,
    lit,
    percentile_approx,
    posexplode,
    year,
)

from starmill.functions.aggregates import money_total
from starmill.marts.facts import LINE_KEY, REVENUE_EXPR
from starmill.operators.ordering import add_row_numbers, top_k_per_group
from starmill.runtime import checkpoint, write_and_reload
from starmill.storage import Folder

GEOGRAPHY_COLUMNS = ("country_name", "state_name", "city_name")

# A double preserves 15 significant digits, and monetary values use four of them for decimal places.
_EXACT_DOUBLE_LIMIT = 10**11


def aggregate_revenue(sales: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute `revenue` and `line_count`, grouped by `group_cols`."""
    return sales.groupBy(*group_cols).agg(
        money_total("revenue").alias("revenue"), count("*").alias("line_count")
    )


def roll_up_revenue(
    order_sales: DataFrame, levels: Sequence[str] = GEOGRAPHY_COLUMNS
) -> DataFrame:
    """Roll up revenue and order count over the `levels` hierarchy, with the grand total at `depth` 0.

    Pre-aggregates at the finest level so that the rollup processes few rows.
    """
    pre_aggregated = order_sales.groupBy(*levels).agg(
        F.sum("revenue").alias("revenue"), count("*").alias("order_count")
    )
    rollup_df = pre_aggregated.rollup(*levels).agg(
        expr(f"{len(levels)} - bit_count(grouping_id()) AS depth"),
        money_total("revenue").alias("revenue"),
        F.sum("order_count").alias("order_count"),
    )
    return rollup_df.select("depth", *levels, "revenue", "order_count")


def get_top_customers(order_sales: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top customers by revenue per year and shipping country. Ties go to the lower customer ID."""
    group_cols = ["order_year", "country_name"]
    totals = (
        order_sales.dropna(subset=["date_day", "buyer_id"])
        .groupBy(
            year("date_day").alias("order_year"),
            "country_name",
            col("buyer_id").alias("customerid"),
        )
        .agg(money_total("revenue").alias("revenue"))
    )
    top_customers = top_k_per_group(
        totals,
        group_cols,
        [desc_nulls_last("revenue"), "customerid"],
        top_n,
        "sales_rank",
    )
    return top_customers.select(*group_cols, "sales_rank", "customerid", "revenue")


def find_repeat_purchases(sales: DataFrame) -> DataFrame:
    """Return customer-product pairs with more than one order line, within or across orders."""
    return (
        sales.dropna(subset=["buyer_id", "sold_productid"])
        .groupBy(
            col("buyer_id").alias("customerid"),
            col("sold_productid").alias("productid"),
        )
        .agg(
            count("*").alias("line_count"),
            money_total("revenue").alias("revenue"),
            F.max("orderqty").alias("max_orderqty"),
        )
        .where("line_count > 1")
    )


def estimate_revenue_quantiles(
    sales: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    relative_error: float = 0.001,
) -> DataFrame:
    """Estimate line revenue percentiles per category, each within `relative_error` of its true rank.

    Spark's quantile sketch stores doubles. If a quantile exceeds double precision, a second pass recovers the
    original decimal revenue.
    """
    revenues = sales.selectExpr("product_category_name AS category", "revenue").dropna(
        subset="revenue"
    )
    approx_percentiles = percentile_approx(
        "revenue",
        [percentile / 100 for percentile in percentiles],
        round(1 / relative_error),
    )
    quantiles = checkpoint(
        revenues.groupBy("category")
        .agg(count("*").alias("line_count"), approx_percentiles.alias("revenues"))
        .select(
            "category", "line_count", posexplode("revenues").alias("index", "revenue")
        )
        .select(
            "category",
            lit(list(percentiles))[col("index")].alias("percent"),
            "line_count",
            "revenue",
        )
    )
    exceeds_precision = F.abs("revenue") >= _EXACT_DOUBLE_LIMIT
    if quantiles.where(exceeds_precision).isEmpty():
        return quantiles
    join_key = expr("struct(category, double(revenue) AS rounded) AS as_sketched")
    exact_revenues = (
        revenues.where(exceeds_precision)
        .groupBy(join_key)
        .agg(F.min("revenue").alias("real"))
    )
    joined_df = quantiles.select("*", join_key).join(
        exact_revenues, "as_sketched", "left"
    )
    return joined_df.selectExpr(
        "category", "percent", "line_count", "coalesce(real, revenue) AS revenue"
    )


def export_by_revenue(
    order_lines: DataFrame, order_headers: DataFrame, folder: Folder
) -> DataFrame:
    """Write all sales to a new folder by descending revenue and read them back. File names follow the sort order.

    Exact duplicates have equal sort keys and would land in the same partition. An optional `copy_no` column on
    `order_lines`, such as each row's index in its file, breaks ties so that a skewed key can be split across tasks.
    """
    key_cols = [*LINE_KEY, "modifieddate"]
    tiebreak_cols = [name for name in order_lines.columns if name == "copy_no"]
    order_lines = order_lines.selectExpr(
        *key_cols, f"{REVENUE_EXPR} AS revenue", *tiebreak_cols
    )
    matched_lines = order_lines.join(order_headers, "salesorderid", "left_semi")
    ranked_lines = add_row_numbers(
        matched_lines,
        [desc_nulls_last("revenue"), *key_cols, *tiebreak_cols],
        "position",
    )
    return write_and_reload(
        ranked_lines.select("position", *key_cols, "revenue"), folder
    )
