"""Tests that file-writing jobs are idempotent when each Python task fails once after finishing its work."""

import pytest
from pyspark import TaskContext

from starmill.landing import queries as landing
from starmill.landing.sql import PROMOTED_FILE_RETENTION
from starmill.plans.queries import ingest_flow
from tests.plain_lake import PlainLake
from tests.support import assert_matches_sql, assert_same_rows


@pytest.fixture(autouse=True)
def lose_every_python_task_once(spark, monkeypatch):
    dataframe_class = type(spark.range(0))
    original_map_in_arrow = dataframe_class.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("this loss is made up for the test")

        return original_map_in_arrow(df, fail_first_attempt, schema)

    monkeypatch.setattr(dataframe_class, "mapInArrow", flaky_map_in_arrow)


@pytest.mark.parametrize(
    "query",
    [ingest_flow, landing.landing_clean, landing.download_repair],
    ids=lambda query: query.__name__,
)
def test_file_writes_are_idempotent_on_task_retry(spark, odd_dir, query):
    assert_same_rows(
        query(spark, odd_dir), getattr(PlainLake(odd_dir), query.__name__)()
    )


def test_archiving_is_idempotent_on_task_retry(spark, odd_dir):
    assert_matches_sql(
        landing.promoted_file_retention(spark, odd_dir),
        odd_dir,
        PROMOTED_FILE_RETENTION,
    )
