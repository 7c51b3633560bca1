"""Dimensions of the sales star schema. Unmatched lookups produce nulls and never drop rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starmill.functions.keys import surrogate_key
from starmill.functions.text import case_label, full_name
from starmill.operators.joins import Lookup, join_lookups
from starmill.runtime import create_small_dataframe

# Labels for the order system's status codes.
ORDER_STATUSES = {
    1: "in_process",
    2: "approved",
    3: "backordered",
    4: "rejected",
    5: "shipped",
    6: "cancelled",
}
NO_STATUS = "no_status"

# 52 whole weeks: the same weekday a year earlier.
YEAR_OVER_YEAR_DAYS = 364

# SQL expressions for the calendar attributes derived from `date_day`. Monday is the first day of the week.
DAY_ATTRIBUTES = {
    "prior_date_day": "date_day - 1",
    "next_date_day": "date_day + 1",
    "prior_year_date_day": "add_months(date_day, -12)",
    "prior_year_over_year_date_day": f"date_day - {YEAR_OVER_YEAR_DAYS}",
    "day_of_week": "weekday(date_day) + 1",
    "day_of_week_name": "date_format(date_day, 'EEEE')",
    "day_of_month": "day(date_day)",
    "day_of_year": "dayofyear(date_day)",
}


def build_product_dimension(product: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Build the product dimension with subcategory and category names."""
    hierarchy = _flatten_code_hierarchy(
        code_lists,
        "productsubcategory",
        "productcategory",
        "product_subcategory_name",
        "product_category_name",
    )
    return product.join(hierarchy, F.expr("productsubcategoryid = id"), "left").select(
        surrogate_key("productid").alias("product_key"),
        "productid",
        col("name").alias("product_name"),
        "productnumber",
        "color",
        "class",
        "product_subcategory_name",
        "product_category_name",
    )


def build_address_dimension(address: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Build the address dimension with city, state and country names."""
    hierarchy = _flatten_code_hierarchy(
        code_lists, "stateprovince", "countryregion", "state_name", "country_name"
    )
    return address.join(hierarchy, F.expr("stateprovinceid = id"), "left").select(
        surrogate_key("addressid").alias("address_key"),
        "addressid",
        col("city").alias("city_name"),
        "state_name",
        "country_name",
    )


def build_customer_dimension(
    customer: DataFrame, person: DataFrame, store: DataFrame
) -> DataFrame:
    """Build the customer dimension. A customer may be a person, a store, both or neither."""
    people = person.select(
        col("businessentityid").alias("id"),
        "businessentityid",
        full_name("firstname", "middlename", "lastname").alias("fullname"),
    )
    stores = store.selectExpr(
        "businessentityid AS id",
        "businessentityid AS storebusinessentityid",
        "storename",
    )
    return join_lookups(
        customer, [Lookup(people, "personid", "id"), Lookup(stores, "storeid", "id")]
    ).select(
        surrogate_key("customerid").alias("customer_key"),
        "customerid",
        "businessentityid",
        "fullname",
        "storebusinessentityid",
        "storename",
    )


def build_credit_card_dimension(headers: DataFrame, cards: DataFrame) -> DataFrame:
    """Build the dimension of credit cards used on orders, including those missing from `cards`."""
    used_card_ids = headers.select("creditcardid").dropna().distinct()
    return used_card_ids.join(cards, "creditcardid", "left").select(
        surrogate_key("creditcardid").alias("creditcard_key"),
        "creditcardid",
        "cardtype",
    )


def build_order_status_dimension(headers: DataFrame) -> DataFrame:
    """Build the dimension of distinct order statuses, including null."""
    return (
        headers.select("status")
        .distinct()
        .select(
            surrogate_key("status").alias("order_status_key"),
            col("status").alias("order_status"),
            case_label("status", ORDER_STATUSES, NO_STATUS).alias("order_status_name"),
        )
    )


def build_date_dimension(headers: DataFrame) -> DataFrame:
    """Build a gapless date dimension covering full years, from the earliest order year to the latest."""
    date_range = headers.selectExpr(
        "trunc(date(min(orderdate)), 'year') AS first_day",
        "make_date(year(max(orderdate)), 12, 31) AS last_day",
    )
    return _build_calendar_from_range(date_range)


def build_calendar(spark: SparkSession, first_day: date, last_day: date) -> DataFrame:
    """Build the date dimension from `first_day` to `last_day`, inclusive."""
    return _build_calendar_from_range(
        create_small_dataframe(
            spark, [(first_day, last_day)], "first_day date, last_day date"
        )
    )


def _build_calendar_from_range(date_range: DataFrame) -> DataFrame:
    days = date_range.where("first_day <= last_day").selectExpr(
        "explode(sequence(first_day, last_day)) AS date_day"
    )
    with_key = days.select(surrogate_key("date_day").alias("date_key"), "date_day")
    return with_key.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in DAY_ATTRIBUTES.items())
    )


def _flatten_code_hierarchy(
    code_lists: DataFrame,
    child_list: str,
    parent_list: str,
    child_alias: str,
    parent_alias: str,
) -> DataFrame:
    """Return the `id` and name of each entry in `child_list`, with its parent's name from `parent_list`."""
    children = code_lists.where(col("list_name") == child_list).selectExpr(
        "id", "parent_id", f"name AS {child_alias}"
    )
    parents = code_lists.where(col("list_name") == parent_list).selectExpr(
        "id AS parent_id", f"name AS {parent_alias}"
    )
    return children.join(parents, "parent_id", "left").drop("parent_id")
