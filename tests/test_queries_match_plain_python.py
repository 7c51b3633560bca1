"""Tests that file-based queries match a brute-force reference implementation in plain Python."""

import re

import pytest

from starmill.ingest import queries as ingest
from starmill.landing import queries as landing
from starmill.marts import queries as marts
from starmill.marts.sql import STAGE_RATINGS
from starmill.plans import queries as plans
from starmill.reports import queries as reports
from starmill.sources import queries as sources
from tests.plain_lake import PlainLake
from tests.support import assert_same_rows, run_duckdb_query, collect_rows

FILE_QUERIES = [
    sources.csv_text_scan,
    sources.csv_preamble_skip,
    sources.csv_union_aligned,
    sources.csv_encoded_scan,
    sources.csv_header_catalog,
    sources.csv_file_check,
    sources.csv_inferred_scan,
    sources.select_by_header,
    sources.safe_date,
    landing.download_repair,
    landing.manifest_verify,
    landing.batch_promote,
    landing.landing_clean,
    ingest.ingest_csv,
    ingest.raw_table_columns,
    ingest.schema_evolve,
    plans.ingest_flow,
    plans.ingest_auto,
    plans.ingest_all_tables,
    plans.ingest_incremental,
    plans.ingest_quarantine,
    plans.ingest_replace_mode,
    plans.daily_cycle,
    plans.replay_all,
    plans.replay_since,
    marts.stage_orders,
    marts.dimension_history,
    reports.series_moving_average,
]


@pytest.mark.parametrize("query", FILE_QUERIES, ids=lambda query: query.__name__)
def test_query_matches_plain_python(spark, data_dir, query):
    expected = getattr(PlainLake(data_dir), query.__name__)()
    assert expected
    assert_same_rows(query(spark, data_dir), expected)


def test_landed_batches_match_plain_python_ignoring_batch_id(spark, data_dir):
    landed_df = landing.land_batch(spark, data_dir)
    assert_same_rows(landed_df.drop("batch_id"), PlainLake(data_dir).land_batch())
    ((batch_id,),) = landed_df.select("batch_id").distinct().collect()
    assert re.fullmatch("[0-9]{8}T[0-9]{6}Z_[0-9a-f]{8}", batch_id)


def test_movie_mart_matches_plain_python(spark, data_dir):
    ratings = collect_rows(run_duckdb_query(data_dir, STAGE_RATINGS))
    assert_same_rows(
        marts.movie_rating_mart(spark, data_dir),
        PlainLake(data_dir).movie_rating_mart(ratings),
    )
