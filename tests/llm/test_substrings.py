"""Tests for suffix arrays and substring deduplication against brute-force references on synthetic texts."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmill.llm import queries, substrings, suffixes
from starmill.llm.arrays import lengths_to_offsets
from tests.llm.brute_force import without_repeats
from tests.llm.corpus import (
    documents,
    edited,
    make_edge_case_rows,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows


def assert_removes_duplicate_substrings(spark, rows, min_length, **options):
    result_df = substrings.remove_duplicate_substrings(
        with_conflicting_columns(documents(spark, rows)), min_length, **options
    )
    assert sorted(collect_rows(result_df), key=repr) == sorted(
        without_repeats(rows, min_length), key=repr
    )


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(st.integers(1, 3), max_size=40),
    st.integers(1, 5),
    st.sampled_from([1, 1 << 22]),
)
def test_suffix_array_matches_sorted_suffixes(symbols, repeats, scale):
    symbols = [symbol * scale for symbol in symbols] * repeats
    expected = sorted(range(len(symbols)), key=lambda i: symbols[i:])
    assert suffixes.build_suffix_array(np.array(symbols, np.int64)).tolist() == expected


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab", max_size=600).map(str.encode), max_size=5), st.integers(1, 9)
)
def test_runs_cover_each_window_once_and_equal_windows_share_an_anchor(
    texts, num_candidates
):
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = lengths_to_offsets(np.array([*map(len, texts)], np.int64))
    runs = suffixes.compute_anchor_runs(data, offsets, 9, num_candidates)
    anchor_by_window = {}
    covered_windows = []
    for text_index, anchor, start, num_windows, _ in zip(*runs.values()):
        for pos in range(start, start + num_windows):
            assert (
                anchor_by_window.setdefault(texts[text_index][pos : pos + 9], anchor)
                == anchor
            )
            covered_windows.append((text_index, pos))
    assert covered_windows == [
        (text_index, pos)
        for text_index, text in enumerate(texts)
        for pos in range(len(text) - 8)
    ]


def test_handles_boundaries_overlaps_and_edge_case_rows(spark):
    passage = prose("passage", 200)
    accented_text = prose("accents", 100, "cc")
    texts = [
        f"<{passage[:200]}>",
        f"[{passage[:200]}]",
        f"<{passage[300:499]}>",
        f"[{passage[300:499]}]",
        passage[600:750],
        passage[750:900],
        passage[600:900],
        "a" * 200,
        "b" * 201,
        "cd" * 50_000,
        f"{passage[1000:1250]} between {passage[1000:1250]}",
        f"é{accented_text}à",
        f"©{accented_text}á",
        "short copy",
        "short copy",
        edited(prose("long", 30_000), 3, 4000, 4010, 29_990),
        f"{prose('no id', 70)} and more",
        f"before {prose('one id', 60)}",
    ]
    assert_removes_duplicate_substrings(
        spark, make_edge_case_rows() + [*enumerate(texts)], 200
    )


@pytest.mark.parametrize("length", [1, 14])
def test_removes_dense_short_duplicates(spark, length):
    rng = random.Random(length)
    rows = [
        (i, "".join(rng.choices("ab", k=rng.randrange(120))) + chr(50 + i))
        for i in range(70)
    ]
    assert_removes_duplicate_substrings(spark, rows, length)


def test_skewed_buckets_are_split_to_fit_size_limit(spark, monkeypatch):
    original_sorted_buckets = substrings._sorted_buckets
    max_bucket_sizes = []

    def sorted_buckets_spy(pieces_df, length):
        bucket_sizes_df = (
            pieces_df.selectExpr("anchor", "length(text) AS n")
            .groupBy("anchor")
            .sum("n")
        )
        max_bucket_sizes.append(
            max((size for _, size in bucket_sizes_df.collect()), default=0)
        )
        return original_sorted_buckets(pieces_df, length)

    monkeypatch.setattr(substrings, "_sorted_buckets", sorted_buckets_spy)
    rows = [
        (i, f"{prose(i % 90, 20)} {prose('line', 25)} {prose(-i % 70, 20)}")
        for i in range(200)
    ]
    assert_removes_duplicate_substrings(spark, rows, 200, bucket_bytes=2000)
    assert len(max_bucket_sizes) > 1 and max(max_bucket_sizes) <= 2000


def test_duplicate_rows_do_not_cause_join_fanout(spark, monkeypatch):
    original_pieces = substrings._pieces
    input_row_counts = []

    def pieces_spy(texts_df, length):
        input_row_counts.append(texts_df.count())
        return original_pieces(texts_df, length)

    monkeypatch.setattr(substrings, "_pieces", pieces_spy)
    assert_removes_duplicate_substrings(
        spark, [(None, prose(1, 60))] * 100 + [(2, f"{prose(1, 60)} and more")], 200
    )
    assert input_row_counts == [101]


def test_empty_input_returns_no_rows(spark):
    assert_removes_duplicate_substrings(spark, [], 200)


def test_repeated_substrings_query_matches_brute_force_on_sample(spark, sample_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in without_repeats(
            read_sample_rows(sample_dir), 200
        )
    ]
    assert_same_rows(queries.repeated_substrings(spark, sample_dir), expected)
