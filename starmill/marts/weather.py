"""Weather enrichment for orders. Cities are joined by exact name, and no time zone conversion is applied."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, max_by, to_date

from starmill.operators.joins import Lookup, join_lookups, join_summary
from starmill.operators.merge import deduplicate_latest


def aggregate_daily_weather(observations: DataFrame) -> DataFrame:
    """Aggregate flattened observations by city and local date, deduplicating readings fetched more than once."""
    valid_df = observations.where("rejection IS NULL AND city IS NOT NULL")
    readings_df = valid_df.select(
        "city", "time", "fetch_id", "temperature", "wind_speed", "weather_descriptions"
    )
    deduplicated_df = deduplicate_latest(readings_df, ["city", "time"], ["fetch_id"])
    return deduplicated_df.groupBy("city", to_date("time").alias("weather_date")).agg(
        count("*").alias("readings"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        avg("temperature").alias("avg_temperature"),
        F.max("wind_speed").alias("max_wind_speed"),
        max_by("weather_descriptions", "time").alias("description"),
    )


def join_order_weather(
    order_headers: DataFrame, addresses: DataFrame, daily_weather: DataFrame
) -> DataFrame:
    """Left join orders to daily weather on shipping city and order date."""
    city_lookup = Lookup(
        addresses.selectExpr("addressid", "city AS city_name"),
        "shiptoaddressid",
        "addressid",
    )
    orders_df = join_lookups(
        order_headers.selectExpr(
            "salesorderid", "date(orderdate) AS order_date", "shiptoaddressid"
        ),
        [city_lookup],
    )
    weather_cols = ("avg_temperature", "max_wind_speed", "description")
    weather_df = daily_weather.selectExpr(
        "city AS city_name", "weather_date AS order_date", *weather_cols
    )
    enriched_df = join_summary(
        orders_df, weather_df, ["city_name", "order_date"], "left"
    )
    return enriched_df.select("salesorderid", "order_date", "city_name", *weather_cols)
