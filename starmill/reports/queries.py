"""Predefined reports over the source data in `data_dir`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starmill.functions.dates import GRAINS
from starmill.functions.keys import NULL_KEY
from starmill.landing.lake import unpack_lake
from starmill.marts.sales import aggregate_sales_by_order, sales
from starmill.marts.star import Star, publish_star
from starmill.operators.columns import cast_to_schema
from starmill.reports import dashboard, periods, revenue, trends
from starmill.runtime import parse_schema, create_scratch_folder
from starmill.sources.csv_blocks import CsvFormat
from starmill.sources.csv_scan import scan_csv
from starmill.tables.models import run_sql
from starmill.tables.warehouse import Warehouse

BREAKDOWN_COLUMNS = (
    "product_category_name",
    "product_subcategory_name",
    "customerid",
    "order_status_name",
    *revenue.GEOGRAPHY_COLUMNS,
)

PAYMENT_MIX_DIMENSIONS = ("dim_order_status", "dim_address", "dim_credit_card")
PAYMENT_MIX_SQL = f"""
    WITH chosen_orders AS (
        SELECT ship_address_key, creditcard_key, sum(revenue) AS revenue
        FROM fct_sales
        WHERE order_year = :year
          AND order_status_key IN (SELECT order_status_key FROM dim_order_status WHERE order_status_name = :status)
        GROUP BY salesorderid, ship_address_key, creditcard_key
    )
    SELECT country_name,
           if(creditcard_key = '{NULL_KEY}', 'cash', coalesce(cardtype, 'unknown')) AS payment,
           cast(sum(revenue) AS decimal(38,4)) AS revenue,
           count(*) AS order_count
    FROM chosen_orders
    LEFT JOIN dim_address ON ship_address_key = address_key
    LEFT JOIN dim_credit_card USING (creditcard_key)
    GROUP BY ALL
"""


def revenue_breakdown(
    spark: SparkSession,
    data_dir: str,
    year: int = 2011,
    by: Sequence[str] = BREAKDOWN_COLUMNS,
) -> DataFrame:
    """Aggregate one year's revenue by any product, customer, card, order status or shipping address attributes."""
    return revenue.aggregate_revenue(
        sales(Star.of_extracts(spark, data_dir), by, year), by
    )


def revenue_rollup(spark: SparkSession, data_dir: str, year: int = 2011) -> DataFrame:
    """Roll up one year's revenue and order count by shipping country, state and city, with a grand total."""
    return revenue.roll_up_revenue(
        aggregate_sales_by_order(
            Star.of_extracts(spark, data_dir), revenue.GEOGRAPHY_COLUMNS, year
        )
    )


def top_customers_by_country(
    spark: SparkSession, data_dir: str, top_n: int = 3
) -> DataFrame:
    """Return the top customers by revenue for each year and shipping country."""
    return revenue.get_top_customers(
        aggregate_sales_by_order(Star.of_extracts(spark, data_dir), ["country_name"]),
        top_n,
    )


def repeat_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals for the products that each customer bought more than once."""
    return revenue.find_repeat_purchases(sales(Star.of_extracts(spark, data_dir)))


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and upper percentiles of line revenue per product category."""
    return revenue.estimate_revenue_quantiles(
        _load_sales_with_category(spark, data_dir)
    )


def sorted_sales_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all sales sorted by descending revenue, with a global row number."""
    star = Star.of_extracts(spark, data_dir)
    order_lines = star["salesorderdetail"].selectExpr(
        "*", "_metadata.row_index AS copy_no"
    )
    return revenue.export_by_revenue(
        order_lines,
        star["salesorderheader"],
        create_scratch_folder(spark, "export") / "sales",
    )


def dashboard_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the product categories that have sales, for the dashboard filter."""
    return dashboard.list_categories(_load_sales_with_category(spark, data_dir))


def monthly_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales for the dashboard's main chart, covering all categories and years."""
    return dashboard.compute_monthly_sales(_load_sales_with_category(spark, data_dir))


def monthly_sales_filtered(
    spark: SparkSession, data_dir: str, category: str = "%Gear", year: str = "20_2"
) -> DataFrame:
    """Return monthly sales for the dashboard's main chart, filtered by LIKE patterns on category and year."""
    return dashboard.compute_monthly_sales(
        _load_sales_with_category(spark, data_dir), category, year
    )


def approx_customers_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct customer count per month and product category."""
    return dashboard.count_monthly_customers(_load_sales_with_category(spark, data_dir))


def sales_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly, monthly and quarterly sales metrics in one table."""
    return periods.compute_period_totals(
        aggregate_sales_by_order(Star.of_extracts(spark, data_dir))
    )


def period_sales_share(
    spark: SparkSession, data_dir: str, grain: str = "month"
) -> DataFrame:
    """Return each product's sales, share of sales and rank per period."""
    return periods.compute_product_shares(
        sales(Star.of_extracts(spark, data_dir)), grain
    )


def top_products_report(
    spark: SparkSession, data_dir: str, grains: Sequence[str] = GRAINS, top_n: int = 3
) -> DataFrame:
    """Write one mart per grain, with each period's top products and their sales shares pivoted into columns."""
    return periods.store_top_products(
        Warehouse.scratch(spark),
        sales(Star.of_extracts(spark, data_dir)),
        grains,
        top_n,
    )


def sales_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily revenue with the same weekday a year earlier, and add year-to-date revenue."""
    star = Star.of_extracts(spark, data_dir)
    return trends.compute_year_over_year(
        aggregate_sales_by_order(star), star["dim_date"]
    )


def product_sales_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's monthly revenue with a three-row moving average."""
    return trends.compute_product_trends(sales(Star.of_extracts(spark, data_dir)))


def series_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly GDP per country from the data lake, with a three-row moving average."""
    schema = parse_schema("country string, year int, gdp double")
    raw_df = scan_csv(
        unpack_lake(spark, data_dir, "series").files("series"),
        schema.names,
        CsvFormat(),
        carry=[],
    )
    return trends.compute_gdp_moving_average(cast_to_schema(raw_df, schema))


def sql_query(
    spark: SparkSession, data_dir: str, year: int = 2012, status: str = "shipped"
) -> DataFrame:
    """Run parameterized SQL on the star schema to get revenue and order count by country and payment method.

    The models are written first, with the fact table partitioned by year so that the query can prune partitions.
    """
    models = publish_star(
        Star.of_extracts(spark, data_dir),
        create_scratch_folder(spark, "star"),
        PAYMENT_MIX_DIMENSIONS,
    )
    return run_sql(spark, PAYMENT_MIX_SQL, models, {"year": year, "status": status})


def _load_sales_with_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales(Star.of_extracts(spark, data_dir), [dashboard.CATEGORY_COLUMN])
