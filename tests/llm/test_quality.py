"""Tests for quality metrics, quantile sketches and adaptive thresholds, using synthetic text."""

import re

import numpy as np
import pytest

from starmill.llm import quality, queries
from tests.llm.brute_force import compute_quality_counts
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_executed_plan, collect_rows

BASE_COLUMNS = ("doc_id", *quality.COUNT_COLUMNS, "base_failed")


def with_symbols(text, interval):
    return " ".join(
        word + "#" * (i % interval == 0) for i, word in enumerate(text.split())
    )


def test_counts_match_brute_force(spark):
    texts = [
        "a a a a",
        "a b c",
        "a b c x a b c y b c x",
        "a bc d ab c d",
        "one\none\n one\n \n \n\r\n\r\ntwo\r\ntwo\r\ntwo",
        "<b> 5% & $3 | #*",
        " ".join([prose(1, 13)] * 2 + [prose(2, 26)]),
        " ".join([prose(1, 13)] * 2 + [prose(2, 25)]),
        prose(3, 49),
        prose(3, 50),
        "spam and eggs\n" * 20_000,
    ]
    rows = make_edge_case_rows() + [*enumerate(texts)]
    assessed_df = quality.assess_quality(
        with_conflicting_columns(documents(spark, rows))
    )
    assert_same_rows(
        assessed_df.select(*BASE_COLUMNS),
        [(row[0], *compute_quality_counts(row[1])) for row in rows],
    )
    assert assessed_df.where("base_failed AND kept OR kept IS NULL").isEmpty()


def test_thresholds_are_per_source_with_language_fallback_for_small_groups(spark):
    rows = [(i, prose(i, 100), "aa", "prose") for i in range(120)]
    rows += [(200 + i, with_symbols(prose(i, 100), 3), "aa", None) for i in range(30)]
    symbol_text = with_symbols(prose("probe", 100), 3)
    long_word_text = " ".join(word * 3 for word in prose("probe", 100).split())
    probes = [
        (symbol_text, "aa", None),
        (symbol_text, "aa", "prose"),
        (symbol_text, "aa", "rare"),
        (long_word_text, None, "rare"),
    ]
    rows += [(-1 - i, *probe) for i, probe in enumerate(probes)]
    rejected_df = quality.assess_quality(documents(spark, rows), min_docs=25).where(
        "NOT kept"
    )
    expected = [(-2, ["symbols"]), (-3, ["symbols"]), (-4, ["word_length"])]
    assert_same_rows(rejected_df.select("doc_id", "outliers"), expected)


def test_sketches_merge_exactly_and_quartiles_are_within_one_percent(spark):
    rows = [(i, with_symbols(prose(i, 60 + i), 1 + i % 17)) for i in range(200)]
    metrics_df = quality.measure(documents(spark, rows))
    partial_sketches = (
        quality.build_sketches(metrics_df.where(predicate))
        for predicate in ("doc_id < 70", "doc_id >= 70")
    )
    merged_df = quality.merge_sketches(*partial_sketches)
    assert_same_rows(merged_df, quality.build_sketches(metrics_df))
    ratios = [
        counts[2] / counts[0]
        for counts in (compute_quality_counts(text) for _, text in rows)
    ]
    quartiles = {
        signal: pair
        for signal, *pair in collect_rows(
            quality.compute_quartiles(merged_df).select("signal", "q1", "q3")
        )
    }
    assert quartiles["symbols"] == pytest.approx(
        np.quantile(ratios, [0.25, 0.75], method="inverted_cdf"), rel=0.01
    )
    assert quartiles["duplicate_lines"] == [0, 0]


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "too short")]], ids=["empty", "all_failing"]
)
def test_keeps_nothing_without_valid_documents_to_fit_thresholds(spark, rows):
    assert collect_rows(
        quality.assess_quality(documents(spark, rows)).select("kept")
    ) == [(False,)] * len(rows)


def test_metrics_plan_has_no_python_udfs_shuffles_or_redundant_splits(
    spark, sample_dir
):
    plan = get_executed_plan(
        quality.measure(queries.read_table(spark, sample_dir, "documents")).where(
            "base_failed"
        )
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
    assert plan.count("split(") == 2


def test_quality_filtering_on_sample(spark, sample_dir):
    assessed_df = queries.quality_verdicts(spark, sample_dir)
    assert_same_rows(
        assessed_df.select(*BASE_COLUMNS),
        [
            (row[0], *compute_quality_counts(row[1]))
            for row in read_sample_rows(sample_dir)
        ],
    )
    clean_df = assessed_df.where(
        "NOT base_failed AND n_symbols = 0 AND n_dup_lines = 0 AND 10 * n_repeat_words < n_words"
    )
    assert clean_df.where("kept").count() >= 0.99 * clean_df.count() > 0
    assert assessed_df.where("kept AND 4 * n_symbols > n_words").isEmpty()
