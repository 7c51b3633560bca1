"""Shared pytest fixtures: a session-scoped local SparkSession and the sample tables."""

import os
from pathlib import Path

import pytest

from starmill.landing.lake import Lake
from starmill.session import build_session
from starmill.tables.warehouse import Warehouse
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(work_dir / "shared"),
        "spark.sql.warehouse.dir": str(work_dir / "catalog"),
        # Use a zone far from UTC that observes daylight saving time, to expose time-zone-dependent behavior.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.01 to run the tests on the sample tables"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["sample_dir", "odd_dir"], ids=["sample", "odd"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, tmp_path / "lake")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    previous_settings = []

    def apply_settings(settings):
        for name, value in settings.items():
            previous_settings.append((name, spark.conf.get(name, None)))
            spark.conf.set(name, value)

    yield apply_settings
    for name, previous_value in reversed(previous_settings):
        spark.conf.unset(name)
        if previous_value is not None:
            spark.conf.set(name, previous_value)
