"""Quality filters with adaptive thresholds per language and source, using only built-in Spark functions.

Each signal is summarised by a quantile sketch with logarithmic buckets (DDSketch; Masson, Rim and Lee, 2019).
Sketches merge by adding counts, so thresholds do not depend on partitioning, and the sketches of a stored corpus
can be merged with those of a new batch. A document is kept if every signal is within its group's outer Tukey fences.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    expr,
    greatest,
    inline,
    inline_outer,
    lit,
    log,
    size,
    struct,
    when,
)

from starmill.llm.frames import document_id, null_safe_join, keep

GROUP = ("lang", "source")
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Ratio of a bucket's upper bound to its lower bound; keeps the relative quantile error within 1%.
BUCKET_GROWTH = 1.02
_ZERO_BUCKET = -(1 << 20)


@dataclass(frozen=True)
class Signal:
    """A quality signal, defined as a non-negative SQL expression over the count columns.

    `least_spread` is a lower bound on the interquartile range, so the fences stay apart when most values are equal.
    """

    name: str
    expression: str
    least_spread: float
    too_low_fails: bool = False


SIGNALS = (
    Signal("word_length", "word_chars / n_words", 0.4, too_low_fails=True),
    Signal("symbols", "n_symbols / n_words", 0.02),
    Signal("duplicate_lines", "n_dup_lines / n_lines", 0.08),
    Signal("repeated_words", "n_repeat_words / n_words", 0.08),
)


def measure(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `GROUP`, `COUNT_COLUMNS`, `n_lines` and `base_failed` for each row, using the full text.

    Words are split on ASCII whitespace. `word_chars` counts their code points and `n_symbols` counts the characters
    `#*$%&|<>`. `n_dup_lines` counts non-blank lines that duplicate an earlier line. `n_repeat_words` counts the
    words covered by word trigrams that occur more than once. Null text is treated as empty.
    """
    key_columns = ["doc_id", *GROUP]
    texts = docs.select(
        document_id(),
        *(col(name).cast("string") for name in GROUP),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )
    tokenized = texts.selectExpr(
        *key_columns,
        r"array_remove(split(text, '[\\x20\\x09-\\x0D]'), '') AS words",
        r"filter(split(text, '\\n'), line -> line RLIKE '[^\\x20\\x09-\\x0D]') AS lines",
        "octet_length(text) - octet_length(regexp_replace(text, '[#*$%&|<>]+', '')) AS n_symbols",
    )
    basic_count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_lines",
        "n_dup_lines",
    ]
    # Sorting makes equal trigrams adjacent, so finding repeats in a long text is O(n log n).
    trigrams = tokenized.selectExpr(
        *key_columns,
        "size(words) AS n_words",
        "length(concat_ws('', words)) AS word_chars",
        "n_symbols",
        "size(lines) AS n_lines",
        "size(lines) - size(array_distinct(lines)) AS n_dup_lines",
        """if(size(words) > 3, sort_array(transform(sequence(0, size(words) - 3), at ->
               named_struct('words', concat_ws(' ', words[at], words[at + 1], words[at + 2]), 'at', at))), NULL
           ) AS windows""",
    )
    metrics = trigrams.selectExpr(
        *key_columns,
        *basic_count_columns,
        """if(windows IS NULL, 0, size(array_distinct(flatten(transform(
               filter(sequence(1, size(windows) - 1), i -> windows[i].words = windows[i - 1].words),
               i -> sequence(windows[i].at, windows[i].at + 2) || sequence(windows[i - 1].at, windows[i - 1].at + 2)
           ))))) AS n_repeat_words""",
    )
    base_failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    counts_struct = struct(
        *(col(name).cast("long").alias(name) for name in (*COUNT_COLUMNS, "n_lines"))
    )
    # The generator blocks predicate pushdown into the lambdas, which would re-split the text for every word.
    return metrics.select(*key_columns, inline_outer(array(counts_struct))).withColumn(
        "base_failed", expr(base_failed)
    )


def build_sketches(
    metrics: DataFrame, signals: Sequence[Signal] = SIGNALS
) -> DataFrame:
    """Count the documents that pass the base rules by `GROUP`, `signal` and `bucket`."""
    buckets = (
        struct(lit(signal.name).alias("signal"), _bucket(signal).alias("bucket"))
        for signal in signals
    )
    signal_buckets = metrics.where("NOT base_failed").select(
        *GROUP, inline(array(*buckets))
    )
    return signal_buckets.groupBy(*GROUP, "signal", "bucket").count()


def merge_sketches(*sketches: DataFrame, by: Sequence[str] = GROUP) -> DataFrame:
    """Merge sketches by summing their bucket counts within each `by` group."""
    unioned = reduce(DataFrame.unionByName, sketches)
    return unioned.groupBy(*by, "signal", "bucket").agg(F.sum("count").alias("count"))


def compute_quartiles(sketches: DataFrame, by: Sequence[str] = GROUP) -> DataFrame:
    """Return `n_docs`, `q1` and `q3` for each `by` group and `signal`.

    Each window partition holds a single sketch, which has at most a few thousand buckets.
    """
    sketch_window = Window.partitionBy(*by, "signal")
    cumulative_counts = merge_sketches(sketches, by=by).withColumns(
        {
            "n_docs": F.sum("count").over(sketch_window),
            "up_to": F.sum("count").over(sketch_window.orderBy("bucket")),
        }
    )

    def estimate_quartile(quartile: int) -> Column:
        bucket = F.min(
            when(4 * col("up_to") >= quartile * col("n_docs"), col("bucket"))
        )
        return (F.pow(lit(BUCKET_GROWTH), bucket) * (2 / (1 + BUCKET_GROWTH))).alias(
            f"q{quartile}"
        )

    return cumulative_counts.groupBy(*by, "signal", "n_docs").agg(
        estimate_quartile(1), estimate_quartile(3)
    )


def compute_thresholds(
    sketches: DataFrame,
    signals: Sequence[Signal] = SIGNALS,
    fence: float = 3.0,
    min_docs: int = 100,
) -> DataFrame:
    """Return one row per group with `NAME_low` and `NAME_high` thresholds for each signal.

    Thresholds lie `fence` interquartile ranges beyond the quartiles. A group with fewer than `min_docs` documents
    falls back to the merged sketch of its language, or to the corpus-wide sketch if that is also too small.
    """
    levels = {"own": GROUP, "language": ("lang",), "corpus": ()}
    stats = sketches.select(*GROUP, "signal").distinct()
    for level, by in levels.items():
        quartiles = compute_quartiles(sketches, by).select(
            *by, "signal", struct("n_docs", "q1", "q3").alias(level)
        )
        stats = null_safe_join(stats, quartiles, [*by, "signal"])
    eligible_levels = (
        when(col(level)["n_docs"] >= min_docs, col(level))
        for level in ("own", "language")
    )
    stats = stats.select(
        *GROUP, "signal", coalesce(*eligible_levels, "corpus").alias("chosen")
    ).select("*", "chosen.*")
    thresholds = []
    for signal in signals:
        margin = fence * greatest(col("q3") - col("q1"), lit(signal.least_spread))
        lower_bound = col("q1") - margin if signal.too_low_fails else lit(0.0)
        for side, threshold in (("low", lower_bound), ("high", col("q3") + margin)):
            thresholds.append(
                F.max(when(col("signal") == signal.name, threshold)).alias(
                    f"{signal.name}_{side}"
                )
            )
    return stats.groupBy(*GROUP).agg(*thresholds)


def apply_thresholds(
    metrics: DataFrame, thresholds: DataFrame, signals: Sequence[Signal] = SIGNALS
) -> DataFrame:
    """Add a `kept` flag and an `outliers` array naming the signals outside their thresholds.

    Groups without thresholds are checked against the base rules only.
    """

    def label_outlier(signal: Signal) -> Column:
        in_range = expr(signal.expression).between(
            col(f"{signal.name}_low"), col(f"{signal.name}_high")
        )
        return when(col("base_failed"), None).when(~in_range, signal.name)

    outliers = array_compact(array(*map(label_outlier, signals)))
    passes_checks = ~col("base_failed") & (size(outliers) == 0)
    joined = null_safe_join(metrics, thresholds, GROUP, "left")
    return joined.select(
        *metrics.columns, passes_checks.alias("kept"), outliers.alias("outliers")
    )


def assess_quality(
    docs: DataFrame, fence: float = 3.0, min_docs: int = 100
) -> DataFrame:
    """Run `apply_thresholds` on every row, using thresholds computed from the same corpus.

    The text is read once and never shuffled. Null or empty text has zero counts and fails the base rules. A null
    language or source is a valid group key. Duplicate rows and rows with a null id are each counted and evaluated.
    Thresholds are inclusive. Empty input returns no rows, and extra columns are ignored.
    """
    metrics = keep(measure(docs))
    thresholds = compute_thresholds(
        keep(build_sketches(metrics)), fence=fence, min_docs=min_docs
    )
    return apply_thresholds(metrics, keep(thresholds.hint("rebalance")))


def _bucket(signal: Signal) -> Column:
    """Return the signal's bucket index. Zero has no logarithm, so it gets a sentinel whose value underflows to 0."""
    return coalesce(
        ceil(log(expr(signal.expression)) / math.log(BUCKET_GROWTH)), lit(_ZERO_BUCKET)
    )
