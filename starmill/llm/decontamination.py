"""Detect benchmark contamination in training text, using spaced seeds to tolerate word substitutions.

Window positions are assigned round-robin to `substitutions + 2` buckets, and each mask selects two buckets.
Substituted words can affect at most `substitutions` buckets, so two windows within that Hamming distance have the
same hash, or seed, under at least one mask. Benchmark and training windows are joined on their seeds, and each
candidate match is then verified word by word. There are no false negatives within the tolerance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    collect_list,
    collect_set,
    expr,
    flatten,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from starmill.llm.arrays import (
    EncodedWords,
    to_list_array,
    mix64,
    release_memory,
    slice_batches,
    strip_characters,
)
from starmill.llm.frames import (
    Workspace,
    document_id,
    document_text,
    null_safe_join,
    keep,
    map_texts,
)

# The Bloom filter of benchmark seeds is capped at 32 MiB. Saturation only sends more false positives to the join.
_BLOOM_BITS_PER_SEED = 64
_MAX_FILTER_BITS = 1 << 28
_BLOOM_PROBES = 4
_SEED_SCHEMA = (
    "doc_id long, text_hash long, position long, seed long, words array<long>"
)


@dataclass(frozen=True)
class OverlapConfig:
    """Contamination criteria: `window` consecutive words of a benchmark item, with up to `substitutions` mismatches.

    Shorter items must match over their full length, with proportionally fewer mismatches. Items with fewer than
    `shortest` words are ignored. Words are compared by 64-bit hashes of their lower-cased letters and digits.
    """

    window: int = 13
    substitutions: int = 2
    shortest: int = 8

    def __post_init__(self) -> None:
        if not 2 <= self.substitutions + 2 <= self.shortest <= self.window:
            raise ValueError(
                "need 0 <= substitutions <= shortest - 2 and shortest <= window"
            )

    def seeds(self, hashes: np.ndarray, span: int) -> Iterator[np.ndarray]:
        """Yield one array per mask, containing the seed of each sliding window of `span` words."""
        n_windows = max(len(hashes) - span + 1, 0)
        bucket_hashes = np.zeros((self.substitutions + 2, n_windows), np.uint64)
        multipliers = mix64(
            np.arange(span, dtype=np.uint64) + np.uint64(span << 32)
        ) | np.uint64(1)
        for offset, multiplier in enumerate(multipliers):
            bucket_hashes[offset % len(bucket_hashes)] += (
                hashes[offset : offset + n_windows] * multiplier
            )
        return (first + second for first, second in combinations(bucket_hashes, 2))


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Find every window in `docs` that matches a benchmark item.

    The output columns are `doc_id`, `text_hash`, `position`, `n_words`, `item_id` and `substitutions`. If several
    items match a window, the one with the fewest substitutions is returned, breaking ties by smallest id.
    """
    items = benchmark.select(col("item_id").cast("long").alias("doc_id"), "text")
    with Workspace(docs.sparkSession, "decontamination") as work:
        # Deduplicate windows so that items sharing a template do not cause join fan-out.
        item_seeds = _extract_benchmark_seeds(items, config).groupBy(
            "seed", col("words").alias("item_words")
        )
        item_seeds = work.store(item_seeds.agg(F.min("doc_id").alias("item_id")))
        seeds_per_span = dict(item_seeds.groupBy(size("item_words")).count().collect())
        bloom = docs.sparkSession.sparkContext.broadcast(
            _build_bloom_filter(item_seeds, sum(seeds_per_span.values()))
        )
        doc_seeds = _extract_seeds(
            docs,
            config,
            sorted(seeds_per_span),
            lambda seeds, *_: _probe_bloom_filter(bloom.value, seeds),
        )
        n_mismatches = size(
            array_remove(zip_with("words", "item_words", lambda a, b: a == b), True)
        )
        matches = doc_seeds.join(item_seeds, "seed").withColumns(
            {"substitutions": n_mismatches, "n_words": size("words")}
        )
        matches = matches.where(
            col("substitutions") * config.window
            <= config.substitutions * col("n_words")
        )
        window_keys = ["doc_id", "text_hash", "position", "n_words"]
        best_matches = matches.groupBy(*window_keys).agg(
            F.min(struct("substitutions", "item_id")).alias("closest")
        )
        return keep(
            best_matches.select(
                *window_keys, "closest.item_id", "closest.substitutions"
            )
        )


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Report benchmark contamination for each row of `docs`.

    The output columns are `doc_id`, `contaminated`, `n_leaked_words`, `fewest_substitutions` and `item_ids`.

    `benchmark` must have `item_id` and `text`. Texts on either side that are null, empty or too short never match,
    so an empty benchmark flags no documents. Each row is evaluated on its own full text, even if its id is null or
    duplicated. Items with a null id can match but are omitted from `item_ids`. Other columns are ignored.
    """
    matched_positions = sequence("position", col("position") + col("n_words") - 1)
    overlap_stats = (
        find_overlaps(docs, benchmark, config)
        .groupBy("doc_id", "text_hash")
        .agg(
            size(array_distinct(flatten(collect_list(matched_positions))))
            .cast("long")
            .alias("n_leaked_words"),
            F.min("substitutions").alias("fewest_substitutions"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    return null_safe_join(
        docs.select(document_id(), _text_hash()),
        overlap_stats,
        ["doc_id", "text_hash"],
        "left",
    ).selectExpr(
        "doc_id",
        "n_leaked_words IS NOT NULL AS contaminated",
        "coalesce(n_leaked_words, 0) AS n_leaked_words",
        "fewest_substitutions",
        "coalesce(item_ids, array()) AS item_ids",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows that `detect_contamination` would flag, preserving all columns."""
    contaminated = keep(
        find_overlaps(docs, benchmark, config).select("doc_id", "text_hash").distinct()
    )
    join_condition = docs["doc_id"].eqNullSafe(contaminated["doc_id"]) & (
        _text_hash() == contaminated["text_hash"]
    )
    return docs.join(contaminated, join_condition, "left_anti")


def _text_hash() -> Column:
    """Hash the text to distinguish rows that share an id."""
    return xxhash64(col("text").cast("string")).alias("text_hash")


def _normalise(words: pa.Array) -> pa.Array:
    lowercased = pc.utf8_lower(words)
    return strip_characters(lowercased, pc.utf8_is_alnum(lowercased), r"[^\pL\pN]+")


def _extract_benchmark_seeds(items: DataFrame, config: OverlapConfig) -> DataFrame:
    def select_by_item_length(
        seeds: np.ndarray, words: EncodedWords, span: int
    ) -> np.ndarray:
        return np.flatnonzero(
            np.repeat(np.minimum(words.counts, config.window) == span, words.counts)[
                : len(seeds)
            ]
        )

    return _extract_seeds(
        items, config, range(config.shortest, config.window + 1), select_by_item_length
    )


def _extract_seeds(
    docs: DataFrame,
    config: OverlapConfig,
    spans: Sequence[int],
    selector: Callable[..., np.ndarray],
) -> DataFrame:
    """Extract the seed and word hashes of each window whose start is returned by `selector(seeds, words, span)`."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, 1 << 20):
            words = EncodedWords.split(batch["text"], _normalise)
            hashes = words.hashes()
            for span, seeds in (
                (span, seeds) for span in spans for seeds in config.seeds(hashes, span)
            ):
                starts = selector(seeds, words, span)
                row_indices = np.searchsorted(words.bounds, starts, "right") - 1
                in_bounds = starts + span <= words.bounds[row_indices + 1]
                starts = starts[in_bounds]
                row_indices = row_indices[in_bounds]
                windows = hashes[starts[:, None] + np.arange(span)].view(np.int64)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(row_indices),
                        "text_hash": batch["text_hash"].take(row_indices),
                        "position": starts - words.bounds[row_indices],
                        "seed": seeds[starts].view(np.int64),
                        "words": to_list_array(
                            np.arange(len(starts) + 1) * span, windows.ravel()
                        ),
                    }
                )
        release_memory()

    return map_texts(
        docs.select(document_id(), _text_hash(), document_text()),
        process_partition,
        _SEED_SCHEMA,
    )


def _build_bloom_filter(seeds: DataFrame, n_seeds: int) -> np.ndarray:
    n_bits = min(
        1 << (max(n_seeds, 1) * _BLOOM_BITS_PER_SEED).bit_length(), _MAX_FILTER_BITS
    )
    probe_exprs = (
        f"(shiftrightunsigned(seed, 32) + {probe} * (seed & 4294967295)) % {n_bits}"
        for probe in range(_BLOOM_PROBES)
    )
    set_bits = seeds.selectExpr(f"explode(array({', '.join(probe_exprs)})) AS bit")
    bitmasks = (
        set_bits.groupBy(expr("bit div 64"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))"))
        .toArrow()
    )
    bloom = np.zeros(n_bits // 64, "<i8")
    bloom[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()
    return bloom.view(np.uint8)


def _probe_bloom_filter(bloom: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that may be in the Bloom filter."""
    seed_halves = seeds.astype("<u8", copy=False).view("<u4").reshape(-1, 2)
    index_mask = np.uint32(8 * len(bloom) - 1)

    def is_set(bit_indices: np.ndarray) -> np.ndarray:
        return (
            bloom.take(bit_indices >> 3) >> (bit_indices & 7).astype(np.uint8) & 1
        ).view(bool)

    candidates = np.flatnonzero(is_set(seed_halves[:, 1] & index_mask))
    for probe in range(1, _BLOOM_PROBES):
        candidates = candidates[
            is_set(
                (seed_halves[candidates, 1] + probe * seed_halves[candidates, 0])
                & index_mask
            )
        ]
    return candidates
