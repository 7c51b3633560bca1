"""Tests that queries with a SQL equivalent return the same columns, types and rows as DuckDB."""

import pytest
from starmill.ingest import queries as ingest
from starmill.ingest import sql as ingest_sql
from starmill.marts import queries as marts
from starmill.marts import sql as marts_sql
from starmill.plans import queries as plans
from starmill.tables import queries as tables
from tests.support import assert_matches_sql


def test_weather_log_matches_sql_ignoring_inserted_at(spark, data_dir):
    log_df = ingest.weather_ingest(spark, data_dir)
    assert log_df.where("inserted_at IS NULL").isEmpty()
    assert_matches_sql(log_df.drop("inserted_at"), data_dir, ingest_sql.WEATHER_LOG)


def test_wide_table_built_from_materialized_star_schema_matches_sql(spark, data_dir):
    plans.warehouse_build(spark, data_dir)
    assert_matches_sql(spark.table("marts.obt_sales"), data_dir, marts_sql.OBT_SALES)
