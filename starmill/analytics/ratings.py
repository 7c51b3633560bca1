"""Baseline rating prediction from movie and user biases (Koren, 2008)."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, expr, greatest, least, lit

from starmill.functions.dates import timestamp_ntz_literal
from starmill.operators.joins import join_summary
from starmill.runtime import create_scratch_folder, write_and_reload

LOWEST, HIGHEST = 0.5, 5.0


class RatingBiasModel(NamedTuple):
    """Baseline model that predicts a rating as `mean + movie_effect + user_effect`."""

    mean: float
    movies: DataFrame
    users: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add `predicted` to rows with `user_id` and `movie_id`. Unseen movies and users have zero bias."""
        with_biases = pairs
        for join_key, biases in (("movie_id", self.movies), ("user_id", self.users)):
            with_biases = join_summary(with_biases, biases, [join_key], "left")
        prediction = self.mean + expr(
            "coalesce(movie_effect, 0) + coalesce(user_effect, 0)"
        )
        return with_biases.select(
            *pairs.columns,
            least(greatest(prediction, lit(LOWEST)), lit(HIGHEST)).alias("predicted"),
        )


def fit_bias_model(ratings: DataFrame, damping: float = 3.0) -> RatingBiasModel:
    """Fit movie biases, then user biases. The `damping` pseudo-count shrinks biases with few ratings towards zero."""
    mean = ratings.agg(avg("rating")).first()[0] or (LOWEST + HIGHEST) / 2
    residual = col("rating") - mean
    damped_count = count("*") + damping
    movie_biases = ratings.groupBy("movie_id").agg(
        (F.sum(residual) / damped_count).alias("movie_effect")
    )
    user_biases = (
        join_summary(ratings, movie_biases, ["movie_id"])
        .groupBy("user_id")
        .agg(
            (F.sum(residual - col("movie_effect")) / damped_count).alias("user_effect")
        )
    )
    return RatingBiasModel(mean, movie_biases, user_biases)


def backtest_bias_model(ratings: DataFrame, holdout_start: datetime) -> DataFrame:
    """Predict staged ratings at or after `holdout_start`, training only on earlier and undated ratings."""
    is_holdout = coalesce(
        col("rated_at") >= timestamp_ntz_literal(holdout_start), lit(False)
    ).alias("held_out")
    folder = create_scratch_folder(ratings.sparkSession, "ratings") / "split"
    split = write_and_reload(
        ratings.select("user_id", "movie_id", "rating", is_holdout), folder
    )
    return fit_bias_model(split.where("NOT held_out")).predict(
        split.where("held_out").drop("held_out")
    )
