"""Data marts built from the film feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from starmill.functions.casts import identifier, whole_number
from starmill.functions.dates import compact_date
from starmill.operators.joins import join_aggregate
from starmill.operators.merge import current_records
from starmill.operators.windows import build_scd2_history
from starmill.sources.csv_blocks import CsvFormat
from starmill.sources.csv_scan import SOURCE_COLUMN, Field, scan_csv
from starmill.sources.listing import FileSet

# Schemas of the columns that the movie mart requires from each raw table.
RAW_FILM_TABLES = {
    "movies": "movieId string, title string",
    "links": "movieId string, imdbId string, tmdbId string",
    "tags": "movieId string, tag string",
}


def build_movie_mart(
    movies: DataFrame, links: DataFrame, tags: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return one typed row per raw movie with a valid id. `links` and `tags` are raw tables; `ratings` is staged."""
    with_links = (
        movies.withColumn("movie_id", identifier("movieId"))
        .dropna(subset="movie_id")
        .join(links, "movieId", "left")
    )
    with_tags = join_aggregate(
        with_links, tags, "movieId", expr("count(tag) AS tag_count")
    )
    with_ratings = join_aggregate(
        with_tags,
        ratings,
        "movie_id",
        expr("count(*) AS rating_count"),
        expr("avg(rating) AS avg_rating"),
    )
    return with_ratings.fillna({"rating_count": 0, "tag_count": 0}).select(
        "movie_id",
        "title",
        col("imdbId").alias("imdb_id"),
        whole_number("tmdbId").alias("tmdb_id"),
        "rating_count",
        "avg_rating",
        "tag_count",
    )


def build_movie_history(batches: FileSet, fmt: CsvFormat) -> DataFrame:
    """Build the SCD Type 2 history of each movie's title and genres from the feed's `list_batches` result.

    The last record per movie and run date is used. Batches without a valid run date are skipped.
    """
    dated_batches = batches.where("is_data").with_columns(
        run_day=compact_date("run_date")
    )
    columns = [Field("movieid", "movieId"), "title", "genres"]
    records = scan_csv(
        dated_batches.where("run_day IS NOT NULL"),
        columns,
        fmt,
        carry=["run_day", "batch_id", "name"],
    )
    daily_snapshots = current_records(
        records.withColumn("run_day", col(f"{SOURCE_COLUMN}.run_day")),
        ["movieid", "run_day"],
        [SOURCE_COLUMN],
    )
    return build_scd2_history(
        daily_snapshots, ["movieid"], ["title", "genres"], "run_day"
    )
