"""Tests that shards respect the size limit and only oversized buckets are split, using synthetic text."""

from collections import Counter

import pytest

from starmill.llm import queries, sharding
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows


def compute_expected_buckets(rows, max_bytes, prefix=""):
    """Recursively split (hash bits, size) rows by hash prefix and return (depth, prefix, n_bytes) per bucket."""
    total_bytes = sum(size for _, size in rows)
    if total_bytes <= max_bytes or len({bits for bits, _ in rows}) == 1:
        return [(len(prefix), int(f"0{prefix}", 2), total_bytes)] if rows else []
    child_prefixes = (prefix + bit for bit in "01")
    return [
        leaf
        for child in child_prefixes
        for leaf in compute_expected_buckets(
            [r for r in rows if r[0].startswith(child)], max_bytes, child
        )
    ]


@pytest.mark.parametrize("limit", [1, 700, 10**9])
def test_bucket_directory_matches_reference_implementation(spark, limit):
    docs_df = documents(spark, [(i, "é" * (i % 90)) for i in range(400)])
    hashed_df = docs_df.selectExpr(
        "lpad(bin(xxhash64(string(doc_id))), 64, '0')", "octet_length(text)"
    )
    directory_df = sharding.build_directory(docs_df, limit)
    assert_same_rows(
        directory_df.select("depth", "prefix", "n_bytes"),
        compute_expected_buckets(collect_rows(hashed_df), limit),
    )
    assigned_df = sharding.assign_shards(docs_df, directory_df, limit)
    matches_hash_prefix = (
        "startswith('b' || lpad(bin(xxhash64(string(row.doc_id))), 64, '0'), shard)"
    )
    assert assigned_df.count() == assigned_df.where(matches_hash_prefix).count() == 400


def test_rows_are_written_once_and_only_single_row_shards_exceed_limit(spark, tmp_path):
    rows = (
        make_edge_case_rows()
        + [(i, prose(i, 30)) for i in range(100)]
        + [(5, prose("hot key", 30))] * 60
    )
    docs_df = with_conflicting_columns(documents(spark, rows))
    sharding.write_shards(docs_df, tmp_path, max_bytes=3000)
    written_df = sharding.read_shards(spark, tmp_path)
    assert written_df.columns == [*docs_df.columns, "shard_"]
    assert_same_rows(written_df.drop("shard_"), docs_df)
    shard_bytes, row_counts = Counter(), Counter()
    for shard, text in collect_rows(written_df.select("shard_", "text")):
        shard_bytes[shard] += len((text or "").encode())
        row_counts[shard] += 1
    assert [
        row_counts[shard] for shard in shard_bytes if shard_bytes[shard] > 3000
    ] == [1]
    assert len(list(tmp_path.glob("shards/*/*.parquet"))) == len(shard_bytes) and any(
        "-" in shard for shard in shard_bytes
    )


def test_adding_documents_only_reassigns_rows_in_split_buckets(spark):
    def get_shard_assignments(n_docs):
        docs_df = documents(spark, [(i, "x" * 10) for i in range(n_docs)])
        assigned_df = sharding.assign_shards(
            docs_df, sharding.build_directory(docs_df, 200), 200
        )
        return dict(assigned_df.select("row.doc_id", "shard").collect())

    before = get_shard_assignments(300)
    after = get_shard_assignments(330)
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())
    assert 0 < sum(after[doc_id] != shard for doc_id, shard in before.items()) < 150


def test_empty_input_produces_no_shards(spark, tmp_path):
    sharding.write_shards(documents(spark, []), tmp_path)
    assert sharding.read_shards(spark, tmp_path).count() == 0


def test_sample_fits_in_one_shard(spark, sample_dir):
    expected = [
        (doc_id, len(text.encode()), "b", 0)
        for doc_id, text, *_ in read_sample_rows(sample_dir)
    ]
    assert_same_rows(queries.document_shards(spark, sample_dir), expected)
