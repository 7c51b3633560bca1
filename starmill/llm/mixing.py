"""Mix sources to target weights using systematic sampling (Madow, 1949).

Each document's expected number of copies is `target / source_size`. The cumulative sum of these values within a
source, shifted by one random offset, assigns each document an interval. The document is emitted once per integer
in that interval, so its copy count is the expected value rounded down or up. Documents are sorted by size, which
keeps each source's sampled word count within one document of its target.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    least,
    lit,
    monotonically_increasing_id,
    size,
    split,
    struct,
    when,
    xxhash64,
)

from starmill.llm.frames import (
    document_id,
    null_safe_join,
    keep,
    add_exclusive_prefix_sum,
)
from starmill.operators.ordering import add_row_numbers
from starmill.runtime import create_small_dataframe

# A transform that adds a `weight` column to a DataFrame with one row per `source`.
Weights = Callable[[DataFrame], DataFrame]

_DOCUMENT_KEY = ("source", "doc_id", "text_hash")
# Decimal sums are exact, so the sample does not depend on partitioning.
_COPIES_TYPE = "decimal(18, 12)"


def named_weights(weights: Mapping[str | None, float]) -> Weights:
    """Return a transform that assigns weights by source name. Unlisted sources get weight 0."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_lookup = create_small_dataframe(
            sources.sparkSession, weights.items(), "source string, weight double"
        )
        return null_safe_join(sources, weight_lookup, ["source"], "left").fillna(
            {"weight": 0.0}
        )

    return add_weights


def round_robin_weights(cycle: Sequence[float]) -> Weights:
    """Return a transform that assigns weights round-robin to sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = add_row_numbers(
            sources, [asc_nulls_last("source")], "weight", start=0
        )
        return numbered.withColumn(
            "weight",
            lit([*map(float, cycle)])[(col("weight") % len(cycle)).cast("int")],
        )

    return add_weights


def word_count() -> Column:
    """Count the words in `text`, split on ASCII whitespace. Null text counts as 0."""
    words = array_remove(
        split(coalesce(col("text").cast("string"), lit("")), r"[\x20\x09-\x0D]"), ""
    )
    return size(words).cast("long")


def compute_source_targets(
    sources: DataFrame, volume: float, max_repeats: float
) -> DataFrame:
    """Add a `target` word count per source, allocating `volume` times the total `source_size` by `weight`.

    Targets are capped at `max_repeats` times the source size, and the excess is redistributed until no target
    exceeds its cap. If all weighted sources reach the cap, the mix is smaller than requested.
    """
    sources = keep(sources)
    cap = max_repeats * col("source_size").cast("double")
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = col("weight") * words_per_weight >= cap
        n_capped, total_words, capped_words, uncapped_weight, min_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size"),
            F.sum(when(is_capped, col("source_size")).otherwise(0)),
            F.sum(when(~is_capped, col("weight").cast("decimal(28, 14)"))),
            F.min("weight"),
        ).first()
        if (min_weight or 0) < 0:
            raise ValueError("weights must not be negative")
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(col("weight") * words_per_weight, cap)
            )
        new_words_per_weight = (
            volume * total_words - max_repeats * capped_words
        ) / float(uncapped_weight)
        words_per_weight = max(words_per_weight, new_words_per_weight)
        prev_n_capped = n_capped


def plan_mix(
    docs: DataFrame, weights: Weights, volume: float, max_repeats: float, seed: int = 0
) -> DataFrame:
    """Return `doc_id`, `source`, `size` (in words), `source_size`, `target` and `copies` for each input row.

    The plan is deterministic for a given seed. Null is treated as its own source. Null or empty text has size 0,
    and a source with no words yields no copies. Duplicate rows and rows with a null id are all included; ties in
    size are broken by a seeded hash. Empty input returns no rows, and extra columns are ignored.
    """
    return _sample_copies(
        _compute_doc_sizes(docs), weights, volume, max_repeats, seed
    ).drop("text_hash")


def mix_sources(
    docs: DataFrame, weights: Weights, volume: float, max_repeats: float, seed: int = 0
) -> DataFrame:
    """Replicate each row by its copy count from `plan_mix`, preserving all columns.

    Rows with the same source, id and text are deduplicated, and the remaining row gets their combined copy count.
    """
    plan = _sample_copies(_compute_doc_sizes(docs), weights, volume, max_repeats, seed)
    copy_counts = (
        plan.where("copies > 0")
        .groupBy(struct(*_DOCUMENT_KEY).alias("key"))
        .agg(F.sum("copies").alias("copies"))
    )
    # Deduplicate and join on the same key so the text is shuffled only once.
    keyed_docs = docs.select(
        struct(*_document_key_columns()).alias("key"), struct("*").alias("row")
    )
    sampled_docs = keyed_docs.dropDuplicates(["key"]).join(copy_counts, "key")
    # Explode in two steps to keep array sizes bounded regardless of the copy count.
    batches = sampled_docs.selectExpr(
        "row", "copies", "explode(sequence(0, copies - 1, 10000)) AS done"
    )
    return batches.selectExpr(
        "row", "explode(sequence(1, least(copies - done, 10000)))"
    ).select("row.*")


def _document_key_columns() -> list[Column]:
    text_hash = xxhash64(col("text").cast("string")).alias("text_hash")
    return [col("source").cast("string").alias("source"), document_id(), text_hash]


def _compute_doc_sizes(docs: DataFrame) -> DataFrame:
    return keep(
        docs.select(
            *_document_key_columns(),
            word_count().alias("size"),
            monotonically_increasing_id().alias("serial"),
        )
    )


def _sample_copies(
    doc_sizes: DataFrame, weights: Weights, volume: float, max_repeats: float, seed: int
) -> DataFrame:
    sources = weights(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    sources = compute_source_targets(sources, volume, max_repeats).selectExpr(
        "source",
        "source_size",
        "target",
        f"cast(coalesce(try_divide(target, source_size), 0) AS {_COPIES_TYPE}) AS expected",
        f"cast(pmod(xxhash64({seed}L, source), 1000000000) / 1e9 AS {_COPIES_TYPE}) AS offset",
    )
    joined = null_safe_join(doc_sizes, sources, ["source"]).withColumn(
        "shuffled", xxhash64(lit(seed), "doc_id", "text_hash")
    )
    # `serial` only breaks ties between otherwise identical rows, so a large group of them can span several tasks.
    prefix_sums = add_exclusive_prefix_sum(
        joined, ["source"], ["size", "shuffled", "serial"], "expected", "before"
    )
    start_expr = "(cast(before AS decimal(32, 12)) + offset)"
    copies_expr = (
        f"cast(floor({start_expr} + expected) - floor({start_expr}) AS long) AS copies"
    )
    return prefix_sums.selectExpr(
        "doc_id", "text_hash", "source", "size", "source_size", "target", copies_expr
    )
