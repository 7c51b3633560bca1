"""Predefined analytics queries over the source tables in `data_dir`."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from starmill.analytics.customers import (
    compute_rfm_features,
    group_customers_by_shared_card,
    segment_customers,
)
from starmill.analytics.forecast import forecast_orders
from starmill.analytics.ratings import backtest_bias_model
from starmill.marts.queries import stage_ratings
from starmill.sources.extracts import read_extract


def linked_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer accounts that are linked, directly or transitively, by a shared credit card."""
    return group_customers_by_shared_card(
        read_extract(spark, data_dir, "salesorderheader")
    )


def customer_segments(
    spark: SparkSession, data_dir: str, num_segments: int = 5
) -> DataFrame:
    """Return each customer's recency, frequency and monetary value (RFM) and their k-means segment."""
    return segment_customers(
        compute_rfm_features(read_extract(spark, data_dir, "salesorderheader")),
        num_segments,
    )


def rating_prediction(
    spark: SparkSession, data_dir: str, holdout_start: datetime = datetime(2025, 10, 1)
) -> DataFrame:
    """Return actual and predicted movie ratings for the holdout period, using a model fitted on earlier ratings."""
    return backtest_bias_model(stage_ratings(spark, data_dir), holdout_start)


def order_forecast(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2013, 1, 1),
    end_date: date = date(2013, 3, 31),
) -> DataFrame:
    """Return forecast and actual daily order counts per territory, training on orders before `start_date`."""
    return forecast_orders(
        read_extract(spark, data_dir, "salesorderheader"), start_date, end_date
    )
