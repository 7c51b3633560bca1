"""Tests for rerunning a job that fails while writing its index, using synthetic text and injected failures."""

from contextlib import contextmanager

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import crc32

from starmill.llm import frames, warc
from starmill.llm.token_files import read_token_files, write_token_files
from starmill.llm.tokenizer import Encoder
from starmill.runtime import create_small_dataframe
from tests.llm.brute_force import build_token_index
from tests.llm.corpus import documents, prose
from tests.support import assert_same_rows


@contextmanager
def stopping_halfway_through_a_table(monkeypatch, location):
    original_write = frames.write_table

    def write_or_fail(df, folder):
        if not folder.path.startswith(str(location)):
            return original_write(df, folder)
        folder.make_folder("_temporary")
        raise ConnectionError("this stop is made up for the test")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(frames, "write_table", write_or_fail)
        yield


def test_token_files_with_incomplete_index_are_unreadable_until_rewritten(
    spark, tmp_path, monkeypatch
):
    rows = [(i, prose(i, 20)) for i in range(9)]
    encoder = Encoder()
    with stopping_halfway_through_a_table(monkeypatch, tmp_path):
        write_token_files(documents(spark, rows), tmp_path, encoder, 2)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_token_files(spark, tmp_path)
    write_token_files(documents(spark, rows), tmp_path, encoder, 2)
    tokens_df = read_token_files(spark, tmp_path).select(
        "doc_id", "start", "n_tokens", crc32("ids")
    )
    assert_same_rows(tokens_df, build_token_index(rows))


def test_failed_warc_export_can_be_retried(spark, tmp_path, monkeypatch):
    rows = [(b"WARC/1.1\r\nContent-Length: 2\r\n\r\n", b"ab")]
    records_df = create_small_dataframe(spark, rows, "header binary, payload binary")
    with stopping_halfway_through_a_table(monkeypatch, tmp_path):
        warc.write_warc(records_df, tmp_path)
    assert_same_rows(
        warc.read_warc(warc.write_warc(records_df, tmp_path), tmp_path).select(
            "header", "payload"
        ),
        rows,
    )
