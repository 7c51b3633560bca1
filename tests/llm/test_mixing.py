"""Tests for source mixing targets, systematic sampling and the underlying prefix sums, using synthetic text."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from starmill.llm import mixing, queries
from starmill.llm.frames import skew_join_with_counts, add_exclusive_prefix_sum
from tests.llm.brute_force import compute_source_targets, split_words
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

SOURCES = ["Z", "a", "a", "a", "b", "b", "é", "￿", "😀", None]
ROWS = [(i, prose(i, i * 7 % 300), "aa", SOURCES[i % 10]) for i in range(600)] + [
    (700, None, "aa", "wordless")
]


def assert_meets_targets(plan, rows):
    """Check a plan of (doc_id, source, size, source_size, target, copies) rows against the reference targets."""
    targets = compute_source_targets(rows)
    expected = [
        (doc_id, source, len(split_words(text)), *targets[source])
        for doc_id, text, _, source in rows
    ]
    assert_same_rows([row[:5] for row in plan], expected)
    sampled_words = Counter()
    max_doc_size = defaultdict(int)
    for _, source, size, source_size, target, copies in plan:
        assert (
            copies in (math.floor(rate := target / (source_size or 1)), math.ceil(rate))
            and copies <= 2
        )
        sampled_words[source] += copies * size
        max_doc_size[source] = max(max_doc_size[source], size)
    assert all(
        abs(sampled_words[source] - target) <= max_doc_size[source]
        for source, (_, target) in targets.items()
    )


def test_plan_meets_targets_within_one_document_regardless_of_partitioning(
    spark, configure
):
    rows = ROWS + make_edge_case_rows()
    docs_df = with_conflicting_columns(documents(spark, rows))
    plan = collect_rows(mixing.plan_mix(docs_df, **queries.MIX_CONFIG))
    assert_meets_targets(plan, rows)
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "13",
        }
    )
    mixed_df = mixing.mix_sources(docs_df.repartition(7), **queries.MIX_CONFIG)
    assert mixed_df.columns == docs_df.columns
    expected = [
        (doc_id, size) for doc_id, _, size, *_, copies in plan for _ in range(copies)
    ]
    assert_same_rows(mixed_df.select("doc_id", mixing.word_count()), expected)


def test_plan_respects_named_weights_and_seed(spark):
    docs_df = documents(spark, ROWS)
    weights = mixing.named_weights({"a": 3, None: 1, "absent": 9})
    first_plan_df, second_plan_df = (
        mixing.plan_mix(docs_df, weights, 0.2, 4, seed).where("copies > 0")
        for seed in (1, 2)
    )
    targets = dict(first_plan_df.select("source", "target").collect())
    total_words = sum(len(split_words(row[1])) for row in ROWS)
    assert targets == pytest.approx({"a": 0.15 * total_words, None: 0.05 * total_words})
    assert sorted(collect_rows(first_plan_df.select("doc_id"))) != sorted(
        collect_rows(second_plan_df.select("doc_id"))
    )
    with pytest.raises(ValueError, match="negative"):
        mixing.plan_mix(docs_df, mixing.named_weights({"a": -1}), 1, 1)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]], ids=["empty", "wordless"])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    assert mixing.mix_sources(documents(spark, rows), **queries.MIX_CONFIG).count() == 0


def test_source_mix_meets_targets_on_sample(spark, sample_dir):
    mix_df = queries.source_mix(spark, sample_dir)
    assert mix_df.where("taken != size * copies").isEmpty()
    plan_df = mix_df.select(
        "doc_id", "source", "size", "source_size", "target", "copies"
    )
    assert_meets_targets(collect_rows(plan_df), read_sample_rows(sample_dir))


def test_prefix_sums_accumulate_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(300).selectExpr("if(id % 3 = 0, NULL, id % 2) AS key", "id")
    key_by_id = dict(df.select("id", "key").collect())
    expected = [
        (key, row_id, sum(i for i in range(row_id) if key_by_id[i] == key))
        for row_id, key in key_by_id.items()
    ]
    assert_same_rows(
        add_exclusive_prefix_sum(df, ["key"], ["id"], "id", "before"), expected
    )


def test_skew_join_spreads_hot_key_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    configure({"spark.sql.shuffle.partitions": "32"})
    df = spark.range(60_000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    counts_df = df.groupBy("key").count().where("key % 2 = 0")
    joined_df = skew_join_with_counts(df, counts_df, "key", "left")
    assert joined_df.exceptAll(df.join(counts_df, "key", "left")).isEmpty()
    sizes = [
        size
        for _, size in joined_df.groupBy(spark_partition_id())
        .agg(count(F.hash("count")))
        .collect()
    ]
    assert sum(sizes) == 60_000 and max(sizes) < 6000
