"""Tests that validate estimates, segments and forecasts against exact results or holdout data."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import expr

from starmill.analytics.customers import compute_rfm_features, segment_customers
from starmill.analytics.forecast import forecast_orders
from starmill.analytics.queries import (
    customer_segments,
    order_forecast,
    rating_prediction,
)
from starmill.analytics.ratings import backtest_bias_model
from starmill.marts.queries import stage_ratings
from starmill.marts.sql import STAGE_RATINGS
from starmill.quality.queries import approx_raw_profile
from starmill.quality.sql import EXACT_RAW_PROFILE
from starmill.reports.queries import (
    approx_customers_by_period,
    approx_revenue_quantiles,
)
from starmill.reports.sql import EXACT_CUSTOMERS_BY_PERIOD, SALES
from starmill.sources.extracts import read_extract
from tests.support import assert_same_rows, run_duckdb_query, collect_rows


def rmse(errors):
    return math.sqrt(np.mean(np.square(list(errors))))


@pytest.mark.parametrize(
    ("query", "exact"),
    [
        (approx_customers_by_period, EXACT_CUSTOMERS_BY_PERIOD),
        (approx_raw_profile, EXACT_RAW_PROFILE),
    ],
    ids=["customers", "profile"],
)
def test_distinct_counts_are_within_tolerance_and_other_columns_are_exact(
    spark, data_dir, query, exact
):
    estimates, exact_counts = (
        {row[:-1]: row[-1] for row in collect_rows(table)}
        for table in (query(spark, data_dir), run_duckdb_query(data_dir, exact))
    )
    assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_quantiles_are_observed_revenues_within_rank_tolerance(spark, data_dir):
    revenues = dict(
        collect_rows(
            run_duckdb_query(
                data_dir,
                f"SELECT category, list(revenue) FROM ({SALES}) WHERE revenue IS NOT NULL GROUP BY ALL",
            )
        )
    )
    quantiles = collect_rows(approx_revenue_quantiles(spark, data_dir))
    assert len(quantiles) == 5 * len(revenues)
    for category, percentile, line_count, revenue in quantiles:
        values = revenues[category]
        assert line_count == len(values) and revenue in values
        assert (
            sum(value < revenue for value in values)
            <= (percentile + 0.5) / 100 * line_count + 1
        )
        assert (
            sum(value <= revenue for value in values)
            >= (percentile - 0.5) / 100 * line_count - 1
        )


def test_rfm_features_are_exact_and_within_segment_variance_is_low(spark, data_dir):
    rfm_sql = """
        SELECT customerid, max(max(orderdate)::DATE) OVER () - max(orderdate)::DATE,
               count(*), coalesce(sum(totaldue), 0)
        FROM salesorderheader WHERE customerid IS NOT NULL AND orderdate IS NOT NULL GROUP BY customerid"""
    customers = collect_rows(customer_segments(spark, data_dir))
    assert_same_rows(
        [row[:4] for row in customers], run_duckdb_query(data_dir, rfm_sql)
    )
    points = np.log1p(np.array([row[1:4] for row in customers], float).clip(0))
    points = (points - points.mean(0)) / points.std(0)
    segments = np.array([row[4] for row in customers])
    assert set(segments) <= {1, 2, 3, 4, 5}
    within_cluster_sse = sum(
        np.square(
            points[segments == segment] - points[segments == segment].mean(0)
        ).sum()
        for segment in set(segments)
    )
    assert within_cluster_sse <= 0.45 * np.square(points).sum()


@pytest.mark.parametrize(
    ("condition", "expected"), [("false", []), ("salesorderid = 1", [(1,)])]
)
def test_segmentation_handles_zero_or_one_customer(spark, odd_dir, condition, expected):
    orders_df = read_extract(spark, odd_dir, "salesorderheader").where(condition)
    assert (
        collect_rows(
            segment_customers(compute_rfm_features(orders_df)).select("segment")
        )
        == expected
    )


def test_rating_predictions_outperform_mean_baseline(spark, sample_dir):
    staged = collect_rows(
        run_duckdb_query(
            sample_dir,
            f"SELECT *, coalesce(rated_at >= '2025-10-01', false) FROM ({STAGE_RATINGS})",
        )
    )
    train_mean = np.mean([row[2] for row in staged if not row[-1]])
    predictions = collect_rows(rating_prediction(spark, sample_dir))
    assert_same_rows(
        [row[:3] for row in predictions], [row[:3] for row in staged if row[-1]]
    )
    assert all(0.5 <= row[3] <= 5 for row in predictions)
    assert rmse(row[2] - row[3] for row in predictions) <= 0.9 * rmse(
        row[2] - train_mean for row in predictions
    )


def test_holdout_ratings_do_not_leak_into_predictions(spark, sample_dir, odd_dir):
    ratings_df = stage_ratings(spark, sample_dir)
    cutoff = datetime(2025, 10, 1)
    perturbed_df = ratings_df.withColumn(
        "rating", expr("if(rated_at >= timestamp_ntz'2025-10-01', 0.5D, rating)")
    )
    assert_same_rows(
        backtest_bias_model(perturbed_df, cutoff).drop("rating"),
        backtest_bias_model(ratings_df, cutoff).drop("rating"),
    )
    cold_start_df = backtest_bias_model(
        stage_ratings(spark, odd_dir).dropna(), datetime(1970, 1, 1)
    )
    assert {row.predicted for row in cold_start_df.collect()} == {2.75}


def test_forecast_covers_every_territory_and_outperforms_seasonal_naive_baseline(
    spark, data_dir
):
    orders_sql = """
        SELECT territoryid, orderdate::DATE FROM salesorderheader
        WHERE territoryid IS NOT NULL AND orderdate IS NOT NULL"""
    counts = defaultdict(
        int, Counter(collect_rows(run_duckdb_query(data_dir, orders_sql)))
    )
    territories = {territory for territory, day in counts if day.year < 2013}
    days = [date(2013, 1, 1) + timedelta(offset) for offset in range(90)]
    forecast = collect_rows(order_forecast(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in forecast],
        [
            (territory, day, counts[territory, day])
            for territory in territories
            for day in days
        ],
    )
    assert all(0 <= row[3] < math.inf for row in forecast)
    baseline_rmse = rmse(
        actual - counts[territory, day - timedelta(364)]
        for territory, day, actual, _ in forecast
    )
    assert rmse(row[2] - row[3] for row in forecast) <= 0.85 * baseline_rmse


def test_future_orders_do_not_leak_into_forecast(spark, sample_dir):
    orders_df = read_extract(spark, sample_dir, "salesorderheader")
    date_range = (date(2013, 1, 1), date(2013, 1, 31))
    train_only_forecast, full_data_forecast = (
        forecast_orders(input_df, *date_range).drop("actual_orders")
        for input_df in (orders_df.where("year(orderdate) < 2013"), orders_df)
    )
    assert_same_rows(train_only_forecast, full_data_forecast)
