"""Tests that streaming output matches a batch run, regardless of micro-batch boundaries or injected failures."""

import os
from contextlib import contextmanager

import pytest

from starmill.ingest.ratings import LOAD_ORDER, RATING_KEY, RATING_VALUES
from starmill.ingest.specs import TableSpec
from starmill.ingest.sql import DEDUPE_LAST_WINS, VALID_OBSERVATIONS
from starmill.marts.sql import FCT_SALES
from starmill.reports.sql import MONTHLY_TOTALS
from starmill.sources.errors import BadFileError
from starmill.sources.extracts import Extracts
from starmill.storage import Folder
from starmill.streaming.raw import stream_files, stream_records
from starmill.streaming.runner import read_inbox
from starmill.streaming.sales import SalesFactStream, stream_monthly_sales
from starmill.streaming.weather import stream_observations
from starmill.tables.table import ORIGIN_COLUMN
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    write_files,
    collect_rows,
)


@pytest.fixture
def deliver(spark, odd_dir, tmp_path):
    """Provide a helper that appends filtered rows of an edge-case table to its inbox and returns the inbox stream."""

    def append_to_inbox(table_name, condition):
        Extracts(spark, odd_dir)[table_name].where(condition).write.mode(
            "append"
        ).parquet(str(tmp_path / table_name))
        return read_inbox(spark, str(tmp_path / table_name), table_name)

    return append_to_inbox


@pytest.fixture
def progress(tmp_path):
    return str(tmp_path / "progress")


@contextmanager
def crash_after_writing(table):
    """Simulate a failure after the table write commits but before the stream checkpoints the batch."""
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="not callable"
    ):
        patch.setattr(table, "register", None)
        yield


def test_stream_records_handles_late_and_duplicate_records(
    warehouse, odd_dir, deliver, progress
):
    table = warehouse.table("raw", "streamed")

    def run_stream(condition):
        stream_records(
            deliver("rating_records", condition),
            table,
            RATING_KEY,
            LOAD_ORDER,
            progress,
        )

    with crash_after_writing(table):
        run_stream("run_date >= '20250831'")
    run_stream("run_date <= '20250831'")
    assert_matches_sql(
        table.read().select(*RATING_KEY, *RATING_VALUES, *LOAD_ORDER),
        odd_dir,
        DEDUPE_LAST_WINS,
    )


def test_each_payload_is_appended_or_rejected_exactly_once(
    spark, warehouse, odd_dir, deliver, progress
):
    observations = warehouse.table("logs", "seen")
    rejects = warehouse.table("logs", "rejected")
    with crash_after_writing(observations):
        stream_observations(
            deliver("weather_payloads", "fetch_id % 2 = 0"),
            observations,
            rejects,
            progress,
        )
    stream_observations(
        deliver("weather_payloads", "fetch_id % 2 = 1"), observations, rejects, progress
    )
    assert_matches_sql(
        observations.read(),
        odd_dir,
        f"SELECT * EXCLUDE (fetched_at) FROM ({VALID_OBSERVATIONS})",
    )
    processed_ids_df = (
        observations.read().select("fetch_id").union(rejects.read().select("fetch_id"))
    )
    assert_same_rows(
        processed_ids_df,
        Extracts(spark, odd_dir)["weather_payloads"].select("fetch_id"),
    )


@pytest.mark.parametrize("crashing", ["headers", "fact", "waiting"])
def test_order_lines_join_headers_regardless_of_arrival_order(
    warehouse, odd_dir, deliver, progress, crashing
):
    job = SalesFactStream.in_warehouse(warehouse)
    job.run(
        deliver("salesorderdetail", "salesorderdetailid % 2 = 1"),
        deliver("salesorderheader", "false"),
        progress,
    )
    with crash_after_writing(getattr(job, crashing)):
        job.run(
            deliver("salesorderdetail", "false"),
            deliver("salesorderheader", "salesorderid <= 3"),
            progress,
        )
    job.run(
        deliver("salesorderdetail", "salesorderdetailid % 2 = 0"),
        deliver("salesorderheader", "salesorderid >= 3"),
        progress,
    )
    assert_matches_sql(job.fact.read(), odd_dir, FCT_SALES)
    assert collect_rows(job.waiting.read().select("salesorderid")) == [(404,)]


def test_monthly_totals_do_not_double_count_replayed_batch(
    spark, warehouse, odd_dir, deliver, progress
):
    totals = warehouse.table("marts", "totals")

    def run_stream(condition):
        stream_monthly_sales(
            deliver("salesorderdetail", condition),
            Extracts(spark, odd_dir),
            totals,
            progress,
        )

    with crash_after_writing(totals):
        run_stream("salesorderdetailid % 2 = 0")
    run_stream("salesorderdetailid % 2 = 1")
    assert_matches_sql(totals.read(), odd_dir, MONTHLY_TOTALS)
    assert all("None" not in stream_key for stream_key in totals.version().properties)


def test_stream_files_ingests_each_file_once_and_matches_batch_merge(
    lake, warehouse, tmp_path, progress
):
    inbox = Folder(tmp_path / "in box")
    table = warehouse.table("raw", "files")
    spec = TableSpec("t", "", ["k"])
    write_files(
        inbox, {"m 5%.csv": "k,note\n1,middle\n2,middle\n", "skipped.txt": "k\n9\n"}
    )
    stream_files(lake, inbox, table, spec, progress)
    version_before = table.version()
    stream_files(lake, inbox, table, spec, progress)
    assert table.version() == version_before

    write_files(
        inbox,
        {
            "a%20[1].csv": "note,k,note\nlate,1,x\nlate,3,y\n",
            "_hidden.csv": "k\n3\n4\n",
            "day=1/z.csv": "k\n1\n",
        },
    )
    os.utime(tmp_path / "in box" / "a%20[1].csv", (1, 1))
    stream_files(lake, inbox, table, spec, progress)
    assert_same_rows(
        table.read(with_origin=True).select("k", "note_1", "note_2", ORIGIN_COLUMN),
        [
            ("1", "middle", None, "m 5%.csv"),
            ("2", "middle", None, "m 5%.csv"),
            ("3", "late", "y", "a%20[1].csv"),
            ("4", None, None, "_hidden.csv"),
        ],
    )

    version_before = table.version()
    stream_files(lake, inbox, table, spec, progress)
    assert table.version() == version_before

    write_files(inbox, {"keyless.csv": "note\nx\n", "sound.csv": "k\n5\n"})
    with pytest.raises(BadFileError, match="keyless.csv"):
        stream_files(lake, inbox, table, spec, progress)
    lake.withdraw(inbox / "keyless.csv")
    stream_files(lake, inbox, table, spec, progress)
    assert table.read().count() == 5
