"""Tests for exact and fuzzy detection of benchmark contamination, using synthetic items and documents."""

from itertools import combinations

import pytest

from starmill.llm import decontamination, queries
from starmill.llm.decontamination import (
    OverlapConfig,
    detect_contamination,
    drop_contaminated,
)
from starmill.runtime import create_small_dataframe
from tests.llm.brute_force import count_contaminated_words
from tests.llm.corpus import (
    documents,
    edited,
    make_edge_case_rows,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

BENCHMARK_ITEM = prose("item", 13)


def benchmark(spark, *items):
    return with_conflicting_columns(
        create_small_dataframe(spark, items, "item_id long, text string")
    )


def test_matches_up_to_two_substitutions_but_not_three(spark):
    position_sets = [
        positions for count in (1, 2, 3) for positions in combinations(range(13), count)
    ]
    rows = [
        (i, f"{prose(i, 5)} {edited(BENCHMARK_ITEM, *positions)} {prose(-i, 5)}")
        for i, positions in enumerate(position_sets)
    ]
    result_df = detect_contamination(
        documents(spark, rows), benchmark(spark, (7, BENCHMARK_ITEM))
    )
    no_match = (False, 0, None, [])
    expected = [
        (True, 13, len(positions), [7]) if len(positions) < 3 else no_match
        for positions in position_sets
    ]
    assert_same_rows(result_df, [(i, *values) for i, values in enumerate(expected)])


@pytest.mark.parametrize(
    "filter_bits", [64, 1 << 28], ids=["saturated_filter", "roomy_filter"]
)
def test_contamination_matches_brute_force(spark, monkeypatch, filter_bits):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_BITS", filter_bits)
    long_item = prose("long item", 60)
    short_item = prose("short item", 9)
    tiny_item = prose("tiny item", 5)
    items = [
        (1, long_item),
        (1, long_item),
        (2, short_item),
        (3, tiny_item),
        (4, None),
        (5, ""),
        (None, prose("two texts", 20, "cc")),
    ]
    items.append((6, prose("no id", 30)))
    texts = [
        f"{prose(1, 20_000)} {long_item}",
        edited(long_item, 5, 17, 29, 41, 53).upper().replace(" ", ", -\n"),
        edited(long_item, *range(0, 60, 3)),
        " ".join(long_item.split()[:7]),
        " ".join(long_item.split()[7:19]),
        f"{prose(2, 9)} {edited(short_item, 4)}",
        edited(short_item, 2, 4),
        tiny_item,
    ]
    rows = make_edge_case_rows() + [*enumerate(texts)]
    expected_counts = [
        *count_contaminated_words([row[1] for row in rows], [text for _, text in items])
    ]
    assert [bool(count) for count in expected_counts[-8:]] == [
        True,
        True,
        False,
        False,
        False,
        True,
        False,
        False,
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    benchmark_df = benchmark(spark, *items)
    result_df = detect_contamination(docs_df, benchmark_df).select(
        "doc_id", "n_leaked_words"
    )
    assert_same_rows(
        result_df, [(row[0], count) for row, count in zip(rows, expected_counts)]
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert_same_rows(
        clean_df.select("doc_id", "text"),
        [row[:2] for row, count in zip(rows, expected_counts) if not count],
    )


def test_empty_inputs_have_no_matches_and_invalid_config_raises(spark):
    assert (
        detect_contamination(
            documents(spark, []), benchmark(spark, (1, BENCHMARK_ITEM))
        ).count()
        == 0
    )
    assert collect_rows(
        detect_contamination(documents(spark, [(1, BENCHMARK_ITEM)]), benchmark(spark))
    ) == [(1, False, 0, None, [])]
    with pytest.raises(ValueError):
        OverlapConfig(substitutions=7)


def test_sample_contamination_includes_exact_matches_and_agrees_with_brute_force(
    spark, sample_dir
):
    items = read_sample_rows(sample_dir, "benchmark", ["item_id", "text"])
    texts = {doc_id: text for doc_id, text, *_ in read_sample_rows(sample_dir)}
    exact_matches = {
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id, item in items
        if item in text
    }
    contaminated_rows = (
        queries.benchmark_leaks(spark, sample_dir).where("contaminated").collect()
    )
    assert exact_matches and exact_matches <= {
        (row.doc_id, item_id) for row in contaminated_rows for item_id in row.item_ids
    }
    expected_counts = count_contaminated_words(
        [texts[row.doc_id] for row in contaminated_rows], [text for _, text in items]
    )
    assert [row.n_leaked_words for row in contaminated_rows] == [*expected_counts]
