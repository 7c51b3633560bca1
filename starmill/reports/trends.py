"""Time series reports: year-over-year comparisons and moving averages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, expr, lag, weekday, year

from starmill.functions.aggregates import money_total
from starmill.functions.casts import safe_divide
from starmill.marts.dimensions import YEAR_OVER_YEAR_DAYS
from starmill.operators.joins import join_aggregate
from starmill.operators.windows import add_moving_average, trailing_mean
from starmill.reports.periods import product_sales


def compute_year_over_year(sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Compare daily revenue with the same weekday a year earlier, and add year-to-date revenue.

    `dim_date` has no gaps, so the prior year is a fixed row offset within each weekday's window partition.
    """
    daily_revenue = join_aggregate(
        dim_date.select("date_day"),
        sales,
        "date_day",
        money_total("revenue").alias("revenue"),
    )
    weekday_window = Window.partitionBy(weekday("date_day")).orderBy("date_day")
    year_window = Window.partitionBy(year("date_day")).orderBy("date_day")
    return (
        daily_revenue.withColumn("revenue", expr("coalesce(revenue, 0)"))
        .withColumn(
            "prior_revenue",
            lag("revenue", YEAR_OVER_YEAR_DAYS // 7).over(weekday_window),
        )
        .withColumn(
            "growth", safe_divide(expr("revenue - prior_revenue"), "prior_revenue")
        )
        .withColumn("ytd_revenue", F.sum("revenue").over(year_window))
    )


def compute_product_trends(sales: DataFrame, preceding: int = 2) -> DataFrame:
    """Compute each product's monthly revenue and its average over the current and `preceding` months with sales."""
    monthly_sales = product_sales(sales.where("sold_productid IS NOT NULL"), ["month"])
    monthly_sales = monthly_sales.selectExpr(
        "productid", "period AS month", "product_sales AS revenue"
    )
    return monthly_sales.withColumn(
        "moving_avg", trailing_mean("revenue", ["productid"], ["month"], preceding)
    )


def compute_gdp_moving_average(gdp_df: DataFrame, preceding: int = 2) -> DataFrame:
    """Add a per-country moving average of `gdp` over the current and `preceding` rows. Gaps are ignored."""
    order_by = [asc_nulls_last("year"), asc_nulls_last("gdp")]
    return add_moving_average(
        gdp_df.select("country", "year", "gdp"),
        "gdp",
        ["country"],
        order_by,
        "moving_avg_gdp",
        preceding,
    )
