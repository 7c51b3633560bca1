"""Tests for byte-exact WARC round trips through the content-addressed archive. Pages and corruption are synthetic."""

import gzip
import hashlib
from datetime import datetime

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import count, lit, spark_partition_id

from starmill.llm import archive, queries, warc
from starmill.llm.archive import ContentArchive, DigestCollisionError, describe_pages
from starmill.llm.sql import ARCHIVED_PAGES
from starmill.runtime import create_small_dataframe
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, collect_rows

NOW = datetime(2025, 3, 9, 2, 30)
BODY = b"\x00\xff\r\n\r\nWARC/1.0\r\nContent-Length: 5\r\n\r\n"


def record(fields, block):
    return b"WARC/1.0\r\n%bcontent-length:  %d\r\n\r\n%b\r\n\r\n" % (
        fields,
        len(block),
        block,
    )


EXTERNAL_WARC_RECORDS = [
    record(b"WARC-Type: warcinfo\r\nX-Folded: a\r\n b\r\n", b"software: none\r\n"),
    record(
        b"WARC-Type: request\r\nContent-Type: application/http\r\n",
        b"GET / HTTP/1.1\r\n\r\n",
    ),
    record(
        b"WARC-Type: response\r\nContent-Type: application/http\r\n",
        b"HTTP/1.0 200 OK\nA: \xe9\n\n" + BODY,
    ),
    record(b"WARC-Type: resource\r\n", BODY),
    record(b"WARC-Type: resource\r\n", BODY),
    record(b"WARC-Type: metadata\r\n", b""),
]


def read(spark, directory, *paths):
    return warc.read_warc(
        create_small_dataframe(spark, zip(paths), "path string"), directory
    )


def pages(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "page_id long, url string, html string")
    ).repartition(3)


def test_external_records_round_trip_and_payloads_are_deduplicated(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(b"".join(EXTERNAL_WARC_RECORDS))
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, EXTERNAL_WARC_RECORDS))
    )
    store = ContentArchive(spark, tmp_path / "archive")
    for path in ("a.warc", "b.warc.gz"):
        store.add_records(read(spark, tmp_path, path))
    payloads = (BODY, b"software: none\r\n")
    assert_same_rows(
        store.table("payloads"),
        [(hashlib.sha256(payload).digest(), payload) for payload in payloads],
    )
    assert sorted(
        header + payload + b"\r\n\r\n"
        for header, payload in collect_rows(store.records())
    ) == sorted(EXTERNAL_WARC_RECORDS * 2)
    index_df = warc.write_warc(store.records(), tmp_path / "out", file_bytes=1)
    exported = [
        gzip.decompress((tmp_path / "out" / row.path).read_bytes())
        for row in index_df.collect()
    ]
    assert sorted(exported) == sorted(EXTERNAL_WARC_RECORDS * 2)


def test_archives_edge_case_pages_and_heavily_duplicated_payload(spark, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    huge_html = "<p>\r\n\r\n" * 1_000_000
    rows = [
        (i, "http://example.com/a b\r\nWARC-Type: forged", large_html)
        for i in range(1200)
    ]
    rows += [
        (1199, "http://example.com/tie", large_html),
        (None, None, large_html),
        (2001, "", small_html),
        (2002, "u", small_html),
    ]
    rows += [
        (2003, "u", None),
        (2004, "u", ""),
        (2005, "u", huge_html),
        (2005, "u", huge_html),
    ]
    store = ContentArchive(spark, tmp_path / "archive")
    store.add_pages(pages(spark, rows), NOW)
    records_df = warc.read_warc(
        warc.write_warc(store.records(), tmp_path / "out"), tmp_path / "out"
    )
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        type_and_reference = (
            ("revisit", 1199)
            if html == large_html and page_id != 1199
            else ("response", None)
        )
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                *type_and_reference,
            )
        )
    assert_same_rows(describe_pages(records_df), expected)
    assert store.table("payloads").count() == 3
    assert collect_rows(records_df.select(warc.field("WARC-Date")).distinct()) == [
        ("2025-03-09T02:30:00Z",)
    ]


@pytest.mark.parametrize("n_bytes", [999, 1000], ids=["responses", "revisits"])
def test_duplicated_payload_does_not_skew_partitions(
    spark, configure, tmp_path, n_bytes
):
    def max_partition_size(df, column):
        sizes = [
            size
            for _, size in df.groupBy(spark_partition_id()).agg(count(column)).collect()
        ]
        assert sum(sizes) == 15_000
        return max(sizes)

    store = ContentArchive(spark, tmp_path)
    html_expr = f"if(id % 3 = 0, repeat('x', {n_bytes}), string(id)) AS html"
    store.add_pages(
        spark.range(15_000).selectExpr("id AS page_id", "'u' AS url", html_expr), NOW
    )
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.files.maxPartitionBytes": "1m",
        }
    )
    if n_bytes < archive.MIN_REVISIT_BYTES:
        assert max_partition_size(store.records(), "payload") < 2500
    else:
        assert (
            max_partition_size(describe_pages(store.records()), "payload_digest") < 2500
        )


def test_empty_input_produces_empty_archive(spark, tmp_path):
    pages(spark, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert queries.archived_pages(spark, str(tmp_path)).count() == 0


def test_corrupted_payload_raises_on_read(spark, tmp_path):
    headers_df = create_small_dataframe(
        spark, [(b"address", b"header")], "address binary, header binary"
    )
    headers_df.write.parquet(str(tmp_path / "headers"))
    (tmp_path / "payloads").mkdir()
    pq.write_table(
        pa.table({"address": [b"address"], "payload": [b"altered"]}),
        tmp_path / "payloads" / "a.parquet",
    )
    with pytest.raises(Exception, match="lost or altered"):
        ContentArchive(spark, tmp_path).records().collect()


def test_rejects_digest_collision(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archive, "_address", lambda _: lit(b"weak").alias("address"))
    store = ContentArchive(spark, tmp_path)
    with pytest.raises(DigestCollisionError):
        store.add_records(
            create_small_dataframe(
                spark, [(b"h", b"one"), (b"h", b"two")], "header binary, payload binary"
            )
        )
    assert store.records().isEmpty()


@pytest.mark.parametrize(
    "content",
    [EXTERNAL_WARC_RECORDS[3][:-9], EXTERNAL_WARC_RECORDS[0][:20], b"<html>"],
    ids=["block", "header", "foreign"],
)
def test_error_for_truncated_or_non_warc_file_includes_filename(
    spark, tmp_path, content
):
    (tmp_path / "bad.warc").write_bytes(content)
    with pytest.raises(Exception, match="bad.warc: a record"):
        read(spark, tmp_path, "bad.warc").collect()


def test_archived_pages_match_reference_sql_on_sample(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/pages.parquet").create_view("pages")
        expected = conn.sql(ARCHIVED_PAGES).to_arrow_table()
    actual = queries.archived_pages(spark, sample_dir).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)
