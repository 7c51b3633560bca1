"""Staging models that rename and cast raw string columns. Unparseable values become null and never fail the job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starmill.functions import casts

RAW_ORDERS_SCHEMA = """
    id string, store_id string, customer string, status string, order_total string, tax_paid string,
    is_fulfilled string, order_date string, ordered_at string"""

# Matches 0.5 to 5.0 in steps of 0.5, allowing leading and trailing zeros.
_VALID_RATING_PATTERN = r"0*(?:0\.50*|[1-4](?:\.[05]0*)?|5(?:\.0+)?)"


def build_staged_orders(raw_orders: DataFrame) -> DataFrame:
    """Rename and cast raw order columns, converting cents to currency units. All rows are preserved."""
    return raw_orders.select(
        col("id").alias("order_id"),
        col("store_id").alias("location_id"),
        col("customer").alias("customer_id"),
        col("status").alias("order_status"),
        casts.cents_to_units("order_total").alias("order_total"),
        casts.cents_to_units("tax_paid").alias("tax_paid"),
        casts.flag("is_fulfilled").alias("is_fulfilled"),
        casts.time_to_second("order_date").cast("date").alias("ordered_date"),
        casts.time_to_second("ordered_at").alias("ordered_at"),
    )


def build_staged_ratings(raw_ratings: DataFrame) -> DataFrame:
    """Cast merged ratings and drop rows with an invalid ID or rating. Unparseable timestamps become null."""
    typed_df = raw_ratings.select(
        casts.identifier("userid").alias("user_id"),
        casts.identifier("movieid").alias("movie_id"),
        casts.cast_if_matches("rating", _VALID_RATING_PATTERN, "double").alias(
            "rating"
        ),
        casts.epoch_time("ts").alias("rated_at"),
    )
    return typed_df.dropna(subset=["user_id", "movie_id", "rating"])
