"""Tests for relational operators against brute-force results on skewed, multi-partition input."""

import random
from collections import Counter, defaultdict
from statistics import fmean

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from starmill.operators import components
from starmill.operators.columns import align_columns, unpivot_columns, union_by_name
from starmill.operators.joins import Lookup, join_lookups
from starmill.operators.merge import (
    current_records,
    deduplicate_latest,
    replace_by_keys,
    superseded,
)
from starmill.operators.ordering import (
    add_row_numbers,
    rank_within_groups,
    top_k_per_group,
)
from starmill.operators.windows import add_moving_average
from starmill.runtime import parse_schema, create_small_dataframe
from tests.support import assert_same_rows, get_executed_plan, collect_rows


@pytest.fixture(autouse=True)
def several_tasks(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def skewed(spark):
    rng = random.Random(7)
    rows = [
        (
            rng.choice(["hot"] * 5 + ["1", "01", " ", "", None]),
            position,
            rng.choice([None, 1.0, 2.5, 7.0]),
        )
        for position in range(600)
    ]
    return rows, create_small_dataframe(
        spark, rows, "key string, place int, value double"
    ).repartition(5)


def group_by_key(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[0]].append(row)
    return groups


def test_current_and_superseded_records_cover_all_keyed_rows(skewed):
    rows, df = skewed
    groups = [group for key, group in group_by_key(rows).items() if key]
    assert_same_rows(
        current_records(df, ["key"], ["place"]), [group[-1] for group in groups]
    )
    expected_superseded = [
        (*row, row[2] != group[-1][2]) for group in groups for row in group[:-1]
    ]
    assert_same_rows(superseded(df, ["key"], ["place"]), expected_superseded)
    assert deduplicate_latest(df, [], ["place"]) is df


def test_row_numbers_are_consecutive_across_partitions(skewed):
    rows, df = skewed
    numbered_df = add_row_numbers(df, [desc("place")], "n", start=11)
    assert collect_rows(numbered_df) == [
        (*row, number) for number, row in enumerate(reversed(rows), 11)
    ]
    assert numbered_df.select(spark_partition_id()).distinct().count() > 1
    assert add_row_numbers(df.where("place < 0"), ["place"], "n").count() == 0


@pytest.mark.parametrize("k", [0, 3, 5000])
def test_ranks_restart_in_each_group(skewed, k):
    rows, df = skewed
    expected = [
        (*row, rank)
        for group in group_by_key(rows).values()
        for rank, row in enumerate(group, 1)
    ]
    assert_same_rows(rank_within_groups(df, ["key"], ["place"], "rank"), expected)
    assert_same_rows(
        top_k_per_group(df, ["key"], ["place"], k, "rank"),
        [row for row in expected if row[-1] <= k],
    )


@pytest.mark.parametrize(("preceding", "block_rows"), [(2, 7), (5, 1), (0, 3)])
def test_moving_average_spans_block_boundaries(skewed, preceding, block_rows):
    rows, df = skewed
    expected = []
    for group in group_by_key(rows).values():
        for i, row in enumerate(group):
            non_null_values = [
                value
                for *_, value in group[max(i - preceding, 0) : i + 1]
                if value is not None
            ]
            expected.append((*row, fmean(non_null_values) if non_null_values else None))
    assert_same_rows(
        add_moving_average(
            df, "value", ["key"], ["place"], "mean", preceding, block_rows
        ),
        expected,
    )


def test_connected_components_are_exact_when_paths_span_tasks(
    spark, configure, monkeypatch
):
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
            "spark.sql.shuffle.partitions": "2",
        }
    )
    monkeypatch.setattr(components, "_BATCHES_PER_CONTRACTION", 1)
    shuffled_nodes = random.Random(3).sample(range(1000, 1100), 100)
    groups = [list(range(-20, 60)), shuffled_nodes, [2**62, 5000]]
    edges = [pair for group in groups for pair in zip(group, group[1:])] + [
        (7000, 7000),
        (5000, 2**62),
    ]
    edges += [(3999, neighbor) for neighbor in range(3000, 3050)]
    groups.append([3999, *range(3000, 3050)])
    components_df = components.connected_components(
        create_small_dataframe(spark, edges, "a bigint, b bigint")
    )
    assert_same_rows(
        components_df,
        [
            (node, min(group))
            for group in groups
            for node in group
            if node != min(group)
        ],
    )


def test_column_names_with_special_characters_match_exactly(spark):
    left_df = create_small_dataframe(
        spark, [("1", "a")], "k string, `run time.min` string"
    )
    right_df = create_small_dataframe(spark, [("b", "2")], "`x``y` string, k string")
    union_df = union_by_name([left_df, right_df, left_df])
    aligned_df = align_columns(
        union_df, parse_schema("`x``y` string, absent int, k string")
    )
    assert_same_rows(
        aligned_df, [(None, None, "1"), ("b", None, "2"), (None, None, "1")]
    )
    assert collect_rows(unpivot_columns(left_df, ["k"])) == [("1", "run time.min", "a")]
    assert collect_rows(unpivot_columns(left_df.select("k"), ["k"])) == []


@pytest.mark.parametrize(
    "join",
    [
        lambda df: superseded(df, ["key"], ["id"]),
        lambda df: replace_by_keys(df, df.where("id > 19000"), ["key"]),
    ],
    ids=["superseded", "replace_by_keys"],
)
def test_uses_skew_join_when_broadcast_is_disabled(spark, configure, join):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    df = spark.range(0, 20_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id", "md5(string(id)) AS value"
    )
    assert "skew=true" in get_executed_plan(join(df))


def test_lookup_join_splits_hot_key_across_partitions_and_preserves_rows(
    spark, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    key = "CASE id % 3 WHEN 0 THEN 8 WHEN 1 THEN id END AS key"
    df = spark.range(0, 9000, 1, 16).selectExpr(key, "md5(string(id)) AS text")
    lookup_df = spark.range(0, 9000, 2).selectExpr("id", "id * 10 AS value")
    joined_rows = collect_rows(
        join_lookups(df, [Lookup(lookup_df, "key", "id")]).withColumn(
            "task", spark_partition_id()
        )
    )
    expected = [
        (key, text, key * 10 if key and key % 2 == 0 else None)
        for key, text in collect_rows(df)
    ]
    assert_same_rows([row[:3] for row in joined_rows], expected)
    assert max(Counter(row[3] for row in joined_rows).values()) < 1000
