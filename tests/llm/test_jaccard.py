"""Tests that the grouped prefix join finds the same components as an all-pairs comparison, using synthetic text."""

import random

import pytest

from starmill.llm import jaccard, queries
from starmill.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from starmill.llm.shingles import sample_shingles, build_shingle_sets
from starmill.llm.skip_lists import SkipLists
from starmill.runtime import locate
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    edited,
    make_edge_case_rows,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def test_handles_threshold_boundaries_transitive_matches_and_edge_cases(spark):
    words = prose("base", 400).split()
    texts = [
        *(" ".join(words[:count]) for count in (104, 79, 58)),
        *(" ".join(words[start : start + 100]) for start in range(200, 300, 10)),
        "Two words",
        "two\nWORDS",
        "two words more",
        "Élan vital",
        "élan vital",
        "",
        edited(prose("long", 30_000), 7, 20_000),
        edited(prose("one id", 60), 59),
        prose("two texts", 90, "cc"),
        prose("no id", 70),
    ]
    rows = make_edge_case_rows() + [*enumerate(texts)]
    expected = brute_force.near_duplicate_classes(rows)
    assert [component for *_, component in expected[-len(texts) :]][:5] == [
        0,
        0,
        2,
        3,
        3,
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    assert_same_rows(cluster_near_duplicates(docs_df), expected)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        [(doc_id,) for doc_id, _, component in expected if doc_id == component],
    )


@pytest.mark.parametrize(("width", "percent"), [(1, 75), (2, 50), (5, 75), (1, 100)])
def test_random_borderline_pairs_match_brute_force(spark, monkeypatch, width, percent):
    monkeypatch.setattr(jaccard, "_POSTINGS_PER_TILE", 4)
    rng = random.Random(width)
    texts = [prose(seed, 10 * width + 5).split() for seed in range(3)]
    while len(texts) < 250:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 2)] = rng.choices(
                "abc", k=rng.randint(1, 2)
            )
        texts.append(words)
    rows = [*zip(rng.sample(range(1000), len(texts)), map(" ".join, texts))]
    clusters_df = cluster_near_duplicates(
        documents(spark, rows), SimilarityConfig(width, percent)
    )
    assert_same_rows(
        clusters_df, brute_force.near_duplicate_classes(rows, width, percent)
    )


def test_large_duplicate_clusters_avoid_all_pairs_comparison(spark, monkeypatch):
    original_verified = jaccard._verified
    pair_counts = []

    def spy_verified(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verified(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_verified", spy_verified)
    base_text = prose("near", 200)
    template = prose("template", 100)
    rng = random.Random(0)
    rows = [(i, edited(base_text, *rng.sample(range(200), 2))) for i in range(1000)]
    rows += [(1000 + i, f"{template} number{i}") for i in range(1000)]
    rows += [(2000 + i, prose("exact", 50)) for i in range(1000)]
    clusters_df = cluster_near_duplicates(documents(spark, rows)).select(
        "doc_id", "component_id"
    )
    assert_same_rows(
        clusters_df, [(doc_id, doc_id // 1000 * 1000) for doc_id, _ in rows]
    )
    assert sum(pair_counts) < 10 * len(rows)


def test_shared_template_below_threshold_generates_no_candidate_pairs(
    spark, monkeypatch
):
    original_contested = jaccard._contested
    pair_counts = []

    def spy_contested(*args):
        postings, n_postings, n_pairs = original_contested(*args)
        pair_counts.append(n_pairs or 0)
        return postings, n_postings, n_pairs

    monkeypatch.setattr(jaccard, "_contested", spy_contested)
    template = prose("template", 804)
    rows = [
        (i, " ".join([template, *(f"own{i}x{j}" for j in range(150 + i))]))
        for i in range(100)
    ]
    assert_same_rows(
        cluster_near_duplicates(documents(spark, rows)),
        [(i, 950 + i, i) for i in range(100)],
    )
    assert pair_counts == [0]


def test_empty_texts_with_duplicate_ids_do_not_merge_clusters(spark):
    rows = [
        (1, ""),
        (1, prose("a", 40)),
        (2, prose("a", 40)),
        (3, None),
        (3, prose("b", 40)),
        (4, prose("b", 40)),
    ]
    clusters_df = cluster_near_duplicates(documents(spark, rows)).select(
        "doc_id", "component_id"
    )
    assert_same_rows(clusters_df, [(1, 1), (1, 1), (2, 1), (3, 3), (3, 3), (4, 3)])


def test_skip_lists_avoid_shuffle_and_retain_unlisted_documents(spark, tmp_path):
    documents(spark, [(i, prose(i, 10)) for i in range(30)]).write.parquet(
        str(tmp_path / "texts")
    )
    texts_df = spark.read.parquet(str(tmp_path / "texts"))
    skip_lists = SkipLists(locate(spark, tmp_path / "lists"))
    skip_lists.write(sample_shingles(texts_df, 5, 0.5).where("doc_id >= 10"))
    shingles_df = build_shingle_sets(texts_df, 5, skip_lists)
    assert "Exchange" not in shingles_df._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(shingles_df.select("doc_id"), [*zip(range(10))])
    repartitioned_shingles_df = build_shingle_sets(
        texts_df.repartition(5, "text"), 5, skip_lists
    )
    assert {row.doc_id for row in repartitioned_shingles_df.collect()} >= set(range(10))


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, prose(2, 300))]], ids=["empty", "unrelated"]
)
def test_handles_input_without_duplicates(spark, rows):
    assert_same_rows(
        cluster_near_duplicates(documents(spark, rows)),
        brute_force.near_duplicate_classes(rows),
    )


def test_clusters_match_brute_force_on_sample(spark, sample_dir):
    expected = brute_force.near_duplicate_classes(read_sample_rows(sample_dir))
    assert_same_rows(queries.near_duplicates(spark, sample_dir), expected)
