"""Exact substring deduplication: remove long repeated strings from a corpus with suffix arrays (Lee et al., 2022).

Only suffixes that share their first `min_length` bytes need to be sorted together. Instead of building one suffix
array for the whole corpus, suffixes are bucketed by an anchor (a minimizer) that depends only on those bytes:

1. Split each text into runs of consecutive suffixes with the same anchor. A run with a unique anchor would be
   alone in its bucket, so its text is not shuffled.
2. Shuffle the remaining runs as text segments (`pieces`). Identical segments are counted and sent once.
3. Recursively repartition any bucket that is too large for a task, using longer anchors, until it fits.
4. Sort each bucket's suffixes with the difference cover algorithm and compare adjacent prefixes.

Anchor hashes only determine partitioning; duplicates are always confirmed on the bytes or their SHA-256.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from starmill.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    get_bytes_and_offsets,
    slice_batches,
    spread,
)
from starmill.llm.frames import (
    Workspace,
    digest,
    document_id,
    skew_join_with_counts,
    null_safe_join,
    keep,
    map_texts,
)
from starmill.llm.suffixes import compute_anchor_runs, find_duplicate_windows

MIN_LENGTH = 200
BUCKET_BYTES = 1 << 20

_ANCHOR_WIDTH_BYTES = 40
# Each repartitioning divides the candidate anchors per window by this. With one candidate, the anchor is the window.
_ANCHOR_NARROWING_FACTOR = 8
# Small buckets are sorted together, up to a size that fits in the CPU cache.
_SORT_BATCH_BYTES = 1 << 17
_RUNS_SCHEMA = "digest binary, doc_id long, n_bytes int, runs array<struct<anchor: long, start: int, windows: int, uses: int>>"
_SEGMENTS_SCHEMA = (
    "source binary, start int, anchor long, digest binary, n_bytes int, text binary"
)
_SPANS_SCHEMA = "spans array<struct<start: int, end: int>>"


def remove_duplicate_substrings(
    docs: DataFrame, min_length: int = MIN_LENGTH, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, maximal removed `spans` (`end` exclusive) and remaining bytes (`kept`).

    Texts are encoded as UTF-8, with null treated as empty. A byte is removed if it lies in a substring of
    `min_length` bytes that also occurs elsewhere in the input, including same-text and overlapping occurrences.
    All occurrences are removed, matches never cross texts, and a span boundary may split a multi-byte character.
    Every row counts as an occurrence, so duplicate rows match each other; ids may be null or duplicated. An empty
    table produces no rows, and other columns are ignored.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    content = coalesce(col("text").cast("string"), lit("")).cast("binary")
    texts = docs.select(
        digest(content).alias("digest"), document_id(), content.alias("text")
    )
    choices = max(min_length - _ANCHOR_WIDTH_BYTES, min_length // 2) + 1
    with Workspace(docs.sparkSession, "substrings") as workspace:
        runs = workspace.store(_compute_runs(texts, min_length, choices))
        spans = _repeats(texts, runs, min_length, choices, bucket_bytes, workspace)
        doc_spans = keep(
            skew_join_with_counts(
                runs.select("digest", "doc_id").distinct(), spans, "digest"
            ).drop("count")
        )
    texts_with_spans = null_safe_join(texts, doc_spans, ["digest", "doc_id"], "left")
    return map_texts(
        texts_with_spans,
        _remove_spans,
        f"doc_id long, n_bytes long, {_SPANS_SCHEMA}, kept binary",
    )


def _repeats(
    texts: DataFrame,
    runs: DataFrame,
    length: int,
    choices: int,
    bucket_bytes: int,
    workspace: Workspace,
) -> DataFrame:
    """Return `digest`, row `count` and duplicate `spans` for each distinct text that has any. Spans may overlap."""
    distinct_texts = runs.where(col("n_bytes") >= length).groupBy("digest", "n_bytes")
    distinct_texts = distinct_texts.agg(
        *map(
            expr, ["min(doc_id) AS doc_id", "count(*) AS count", "first(runs) AS runs"]
        )
    )
    distinct_texts = workspace.store(
        distinct_texts.withColumn("text_no", monotonically_increasing_id())
    )
    candidate_runs = workspace.store(
        _filter_shared_anchor_runs(distinct_texts, workspace)
    )
    segments = workspace.store(
        _pieces(null_safe_join(texts, candidate_runs, ["digest", "doc_id"]), length)
    )
    workspace.release(candidate_runs)

    segment_spans = _find_duplicates_in_segments(
        segments, length, choices, bucket_bytes, workspace
    )
    matched_segments = skew_join_with_counts(
        segments.select("digest", "source", col("start").alias("at")),
        segment_spans,
        "digest",
    )
    substring_spans = matched_segments.selectExpr(
        "source", "at", "inline(spans)"
    ).selectExpr("source", "at + start", "at + end", "1L")
    full_text_spans = distinct_texts.where("count > 1").selectExpr(
        "digest", "0", "n_bytes", "count"
    )
    spans = (
        substring_spans.union(full_text_spans)
        .toDF("digest", "start", "end", "count")
        .groupBy("digest")
    )
    spans = workspace.store(
        spans.agg(
            expr("max(count) AS count"),
            expr("collect_list(struct(start, end)) AS spans"),
        )
    )
    workspace.release(segments)
    return spans


def _filter_shared_anchor_runs(runs: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the runs whose anchor occurs at more than one position, grouped by text."""
    exploded_runs = runs.select("text_no", inline("runs"))
    shared_anchors = workspace.store(
        exploded_runs.groupBy("anchor")
        .agg(F.sum("uses").alias("count"))
        .where("count > 1")
    )
    candidate_runs = (
        skew_join_with_counts(exploded_runs.drop("uses"), shared_anchors, "anchor")
        .repartition("text_no")
        .groupBy("text_no")
    )
    candidate_runs = candidate_runs.agg(
        sort_array(collect_list(struct("start", "windows", "anchor"))).alias("runs")
    )
    return candidate_runs.join(
        runs.select("text_no", "digest", "doc_id"), "text_no"
    ).drop("text_no")


def _find_duplicates_in_segments(
    pieces: DataFrame,
    length: int,
    choices: int,
    bucket_bytes: int,
    workspace: Workspace,
) -> DataFrame:
    """Find duplicate spans in segments, returning the same columns as `_repeats`.

    Identical windows share an anchor, so each bucket can be processed independently.
    """
    bucket_sizes = (
        pieces.select("anchor", "digest", "n_bytes").distinct().groupBy("anchor")
    )
    bucket_sizes = bucket_sizes.agg(
        F.sum("n_bytes").alias("n_bytes"), count("*").alias("count")
    )
    oversized = workspace.store(
        bucket_sizes.where((col("n_bytes") > bucket_bytes) & lit(choices > 1)).drop(
            "n_bytes"
        )
    )
    segment_counts = pieces.groupBy("anchor", "text").agg(count("*").alias("copies"))
    if oversized.isEmpty():
        return workspace.store(_sorted_buckets(segment_counts, length))
    segment_counts = workspace.store(segment_counts)
    small_bucket_spans = _sorted_buckets(
        skew_join_with_counts(segment_counts, oversized, "anchor", "left_anti"), length
    )
    # Two rows are enough to mark a segment as duplicated, however many copies it has.
    to_split = skew_join_with_counts(
        segment_counts, oversized, "anchor", "left_semi"
    ).select(
        digest(col("text")).alias("digest"),
        expr("explode(sequence(1L, least(copies, 2)))").alias("doc_id"),
        "text",
    )
    to_split = workspace.store(to_split)
    next_choices = max(choices // _ANCHOR_NARROWING_FACTOR, 1)
    large_bucket_spans = _repeats(
        to_split,
        workspace.store(_compute_runs(to_split, length, next_choices)),
        length,
        next_choices,
        bucket_bytes,
        workspace,
    )
    return workspace.store(small_bucket_spans.unionByName(large_bucket_spans))


def _compute_runs(texts: DataFrame, length: int, choices: int) -> DataFrame:
    def compute_partition_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            data, offsets = get_bytes_and_offsets(batch["text"])
            runs = compute_anchor_runs(data, offsets, length, choices)
            run_offsets = lengths_to_offsets(
                np.bincount(runs.pop("owner"), minlength=len(batch))
            )
            run_lists = to_list_array(
                run_offsets, pa.StructArray.from_arrays([*runs.values()], [*runs])
            )
            columns = [
                batch["digest"],
                batch["doc_id"],
                np.diff(offsets).astype(np.int32),
                run_lists,
            ]
            yield pa.record_batch(columns, ["digest", "doc_id", "n_bytes", "runs"])

    return map_texts(texts, compute_partition_runs, _RUNS_SCHEMA)


def _pieces(texts: DataFrame, length: int) -> DataFrame:
    """Extract the segment covered by each run's windows, with its `source` text digest and `start` offset."""

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            data, offsets = get_bytes_and_offsets(batch["text"])
            content, all_runs = data.tobytes(), batch["runs"].flatten()
            all_row_indices = np.repeat(
                np.arange(len(batch)), batch["runs"].value_lengths().to_numpy()
            )
            for chunk_start in range(0, len(all_runs), 10_000):
                runs = all_runs[chunk_start : chunk_start + 10_000]
                row_indices = all_row_indices[chunk_start : chunk_start + 10_000]
                starts = offsets[row_indices] + runs.field("start").to_numpy()
                sizes = runs.field("windows").to_numpy() + np.int32(length - 1)
                segments = [
                    content[start:end]
                    for start, end in zip(starts.tolist(), (starts + sizes).tolist())
                ]
                yield pa.record_batch(
                    {
                        "source": batch["digest"].take(row_indices),
                        "start": runs.field("start"),
                        "anchor": runs.field("anchor"),
                        "digest": [
                            hashlib.sha256(segment).digest()[:16]
                            for segment in segments
                        ],
                        "n_bytes": sizes,
                        "text": segments,
                    }
                )

    return map_texts(texts, extract_segments, _SEGMENTS_SCHEMA)


def _sorted_buckets(pieces: DataFrame, length: int) -> DataFrame:
    """Return `digest`, `count` and duplicate `spans` for distinct segments, given their `anchor` and `copies`."""

    def find_duplicate_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_anchor(batches):
            data, offsets = get_bytes_and_offsets(batch["text"])
            is_duplicate = find_duplicate_windows(data, offsets, length)
            duplicate_rows = np.flatnonzero(batch["copies"].to_numpy() > 1)
            is_duplicate[
                spread(
                    offsets[duplicate_rows],
                    np.diff(offsets)[duplicate_rows] - length + 1,
                )
            ] = True
            starts = np.flatnonzero(is_duplicate)
            spans = _merge_spans(
                np.searchsorted(offsets, starts, "right") - 1,
                starts,
                starts + length,
                offsets,
            )
            matched_rows = np.flatnonzero(spans.value_lengths().to_numpy())
            digests = [
                hashlib.sha256(data[offsets[i] : offsets[i + 1]]).digest()[:16]
                for i in matched_rows.tolist()
            ]
            columns = [
                pa.array(digests, pa.binary()),
                batch["copies"].take(matched_rows),
                spans.take(matched_rows),
            ]
            yield pa.record_batch(columns, ["digest", "count", "spans"])

    buckets = (
        pieces.select("anchor", "text", "copies")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    return buckets.mapInArrow(
        find_duplicate_spans, f"digest binary, count long, {_SPANS_SCHEMA}"
    )


def _rebatch_by_anchor(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by anchor into small batches, keeping each anchor's rows in the same batch."""
    pending: list[pa.RecordBatch] = []
    for batch in slice_batches(batches, _SORT_BATCH_BYTES):
        anchors = batch["anchor"].to_numpy()
        last_bucket_start = int(np.searchsorted(anchors, anchors[-1]))
        if last_bucket_start or (
            pending and pending[-1]["anchor"][-1].as_py() != anchors[0]
        ):
            yield pa.concat_batches([*pending, batch[:last_bucket_start]])
            pending = []
        pending.append(batch[last_bucket_start:])
    if pending:
        yield pa.concat_batches(pending)


def _merge_spans(
    row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Merge overlapping or adjacent spans within each string.

    Input spans are sorted positions in the concatenated byte buffer. Output spans are relative to their string.
    """
    max_ends = np.maximum.accumulate(ends)
    is_span_start = np.ones(len(starts) + 1, bool)
    is_span_start[1:-1] = (starts[1:] > max_ends[:-1]) | (
        row_indices[1:] != row_indices[:-1]
    )
    first_indices = np.flatnonzero(is_span_start[:-1])
    last_indices = np.flatnonzero(is_span_start[1:])
    endpoints = [
        (positions - offsets[row_indices[first_indices]]).astype(np.int32)
        for positions in (starts[first_indices], max_ends[last_indices])
    ]
    span_offsets = lengths_to_offsets(
        np.bincount(row_indices[first_indices], minlength=len(offsets) - 1)
    )
    return to_list_array(
        span_offsets, pa.StructArray.from_arrays(endpoints, ["start", "end"])
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        data, offsets = get_bytes_and_offsets(batch["text"])
        row_indices, starts, ends = _flatten_spans(batch["spans"], offsets)
        order = np.argsort(starts)
        spans = _merge_spans(row_indices[order], starts[order], ends[order], offsets)
        row_indices, starts, ends = _flatten_spans(spans, offsets)
        interval_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
        )
        retained = data[
            np.repeat(np.arange(len(interval_lengths)) % 2 == 0, interval_lengths)
        ]
        retained_offsets = offsets - lengths_to_offsets(
            np.bincount(row_indices, ends - starts, len(batch)).astype(np.int64)
        )
        retained = pa.Array.from_buffers(
            pa.large_binary(),
            len(batch),
            [None, *map(pa.py_buffer, (retained_offsets, retained))],
        )
        columns = [batch["doc_id"], np.diff(offsets), spans, retained.cast(pa.binary())]
        yield pa.record_batch(columns, ["doc_id", "n_bytes", "spans", "kept"])


def _flatten_spans(
    spans: pa.ListArray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each span's row index and its start and end positions in the concatenated byte buffer."""
    row_indices = np.repeat(
        np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy()
    )
    return row_indices, *(
        offsets[row_indices] + spans.flatten().field(field_name).to_numpy()
        for field_name in ("start", "end")
    )
