"""Forecast daily order counts per territory using Poisson regression on trend, seasonality and day of week."""

from __future__ import annotations

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, date_add, datediff, expr, lit, to_date

_YEAR = 365.25
# Sample weights halve every year. The L2 penalty shrinks coefficients towards zero when orders are sparse.
_HALF_LIFE_YEARS = 1.0
_L2_PENALTY = 10.0
_NEWTON_STEPS = 25


def forecast_orders(
    order_headers: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return `forecast_orders` and the `actual_orders` to date for each territory and day in the date range.

    Only orders before `start_date` are used for training. They are pre-aggregated by territory and day,
    so each model's input size is bounded by the number of days, regardless of order volume.
    """
    horizon = (end_date - start_date).days + 1
    daily_counts = (
        order_headers.dropna(subset=["territoryid", "orderdate"])
        .groupBy(
            "territoryid",
            datediff(to_date("orderdate"), lit(start_date)).alias("day_no"),
        )
        .agg(count("*").alias("orders"))
    )

    def forecast_territory(history: pa.Table) -> pa.Table:
        expected = _fit_and_forecast(
            history["day_no"].to_numpy(), history["orders"].to_numpy(), horizon
        )
        territory = pa.repeat(history["territoryid"][0], horizon)
        return pa.table(
            {
                "territoryid": territory,
                "day_no": np.arange(horizon, dtype=np.int32),
                "expected": expected,
            }
        )

    history = daily_counts.where("day_no < 0").groupBy("territoryid")
    forecasts = history.applyInArrow(
        forecast_territory, "territoryid bigint, day_no int, expected double"
    )
    return forecasts.join(
        daily_counts.where("day_no >= 0"), ["territoryid", "day_no"], "left"
    ).select(
        "territoryid",
        date_add(lit(start_date), "day_no").alias("day"),
        expr("coalesce(orders, 0) AS actual_orders"),
        col("expected").alias("forecast_orders"),
    )


def _fit_and_forecast(
    days_with_orders: np.ndarray, order_counts: np.ndarray, horizon: int
) -> np.ndarray:
    """Fit on daily counts since the first order (negative day offsets) and forecast days 0 to `horizon - 1`."""
    days = np.arange(days_with_orders.min(), 0)
    counts = np.zeros(len(days))
    counts[days_with_orders - days[0]] = order_counts
    weights = 0.5 ** (-days / _YEAR / _HALF_LIFE_YEARS)
    design_matrix = _build_design_matrix(days)
    penalty = np.diag([1e-9] + [_L2_PENALTY] * (design_matrix.shape[1] - 1))
    coefficients = np.zeros(design_matrix.shape[1])
    coefficients[0] = np.log(np.average(counts, weights=weights) + 1e-9)
    for _ in range(_NEWTON_STEPS):
        expected = _predict_counts(design_matrix, coefficients)
        gradient = (
            design_matrix.T @ (weights * (counts - expected)) - penalty @ coefficients
        )
        hessian = (design_matrix.T * (weights * expected)) @ design_matrix + penalty
        coefficients += np.clip(np.linalg.solve(hessian, gradient), -1, 1)
    return _predict_counts(_build_design_matrix(np.arange(horizon)), coefficients)


def _build_design_matrix(days: np.ndarray) -> np.ndarray:
    angle = 2 * np.pi * days / _YEAR
    return np.column_stack(
        [
            np.ones(len(days)),
            days / _YEAR,
            np.sin(angle),
            np.cos(angle),
            np.eye(7)[days % 7],
        ]
    )


def _predict_counts(design_matrix: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    return np.exp(np.clip(design_matrix @ coefficients, -50, 50))
