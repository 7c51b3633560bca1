"""Word shingle sets for measuring document similarity."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from starmill.llm.arrays import (
    EncodedWords,
    lengths_to_offsets,
    to_list_array,
    mix64,
    release_memory,
    slice_batches,
    spread,
)
from starmill.llm.frames import map_texts
from starmill.llm.skip_lists import SkipLists

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_shingle_sets(texts: DataFrame, width: int, skip: SkipLists) -> DataFrame:
    """Return each document's `doc_id`, set `size`, distinct `shingles` as 64-bit hashes, and 128-bit set `digest`."""

    def shingle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(skip.unlisted(batches)):
            hashes, offsets = hash_shingles(batch["text"], width)
            digests = [
                hashlib.sha256(hashes[start:end]).digest()[:16]
                for start, end in pairwise(offsets.tolist())
            ]
            columns = [
                batch["doc_id"],
                np.diff(offsets),
                to_list_array(offsets, hashes.view(np.int64)),
                digests,
            ]
            yield pa.record_batch(columns, ["doc_id", "size", "shingles", "digest"])
        release_memory()

    return map_texts(
        texts,
        shingle_partition,
        "doc_id long, size long, shingles array<long>, digest binary",
    )


def sample_shingles(texts: DataFrame, width: int, fraction: float) -> DataFrame:
    """Sample the shingles whose hashes fall in the lowest `fraction` of the hash range.

    Returns `doc_id`, the `size` of the full set, the sampled `shingles`, and `task` (the input partition id).
    """
    max_hash = np.uint64(min(int(fraction * 2**64), 2**64 - 1))

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            hashes, offsets = hash_shingles(batch["text"], width)
            is_sampled = hashes <= max_hash
            columns = [
                batch["doc_id"],
                np.diff(offsets),
                to_list_array(
                    lengths_to_offsets(is_sampled)[offsets],
                    hashes[is_sampled].view(np.int64),
                ),
            ]
            yield pa.record_batch(columns, ["doc_id", "size", "shingles"])
        release_memory()

    sampled_sets = map_texts(
        texts, sample_partition, "doc_id long, size long, shingles array<long>"
    )
    return sampled_sets.withColumn("task", spark_partition_id())


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets.

    Only ASCII letters are lowercased. A text with fewer than `width` words yields one shingle, and a text with no
    words yields none.
    """
    words = EncodedWords.split(texts, pc.ascii_lower)
    starts = words.bounds[:-1] + (width - 1) * np.arange(len(texts))
    padded = np.zeros(len(words.codes) + (width - 1) * (len(texts) + 1), np.uint64)
    padded[spread(starts, words.counts)] = words.hashes()
    window_hashes = padded[: len(padded) - width + 1].copy()
    for position in range(1, width):
        window_hashes *= _HASH_MULTIPLIER
        window_hashes += padded[position : position + len(window_hashes)]
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    hashes = mix64(window_hashes.take(spread(starts, counts)))
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return hashes[is_first[:-1]], lengths_to_offsets(is_first[:-1])[offsets]
