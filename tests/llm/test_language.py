"""Tests for language identification on synthetic languages and for its accuracy on held-out documents."""

import zlib

import numpy as np
import pytest

from starmill.llm import language, queries
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    make_edge_case_rows,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, prose(i, 200, lang), lang) for i in range(10) for lang in SYLLABLES]
    return language.train(
        with_conflicting_columns(
            documents(spark, [*rows, *make_edge_case_rows(), (1, "123", "digits")])
        )
    )


def test_em_finds_maximum_likelihood_mixture_weights():
    likelihoods = (
        np.random.default_rng(0).random((2, 90)).astype(np.float32) ** 4 + 1e-3
    )
    weights, log_likelihoods = language.fit_mixture_weights(
        likelihoods, np.array([30, 60])
    )
    grid = np.linspace(0, 1, 1001)[:, None]
    for i, doc_likelihoods in enumerate([likelihoods[:, :30], likelihoods[:, 30:]]):
        grid_scores = np.log(
            grid * doc_likelihoods[0] + (1 - grid) * doc_likelihoods[1]
        ).sum(axis=1)
        assert (weights[0, i], log_likelihoods[i]) == pytest.approx(
            (grid_scores.argmax() / 1000, grid_scores.max()), abs=0.01
        )


def test_detects_language_mixtures_and_ignores_single_foreign_word(spark, model):
    mixtures = [
        {"aa": 100},
        {"bb": 70, "aa": 30},
        {"cc": 45, "aa": 35, "bb": 20},
        {"bb": 99, "cc": 1},
    ]
    rows = [
        (i, " ".join(prose("new", count, lang) for lang, count in mixture.items()))
        for i, mixture in enumerate(mixtures)
    ]
    predictions = (
        language.identify_languages(documents(spark, rows), model)
        .orderBy("doc_id")
        .collect()
    )
    for row, expected in zip(predictions, [*mixtures[:3], {"bb": 100}]):
        assert [component.lang for component in row.mixture] == [
            *expected
        ] and row.lang_pred == row.mixture[0].lang
        assert [100 * component.share for component in row.mixture] == pytest.approx(
            [*expected.values()], abs=1
        )
        assert row.score == pytest.approx(row.mixture[0].share)
    assert_same_rows(
        language.drop_unidentified(documents(spark, rows), model).select("doc_id"),
        [(0,), (1,), (3,)],
    )


def test_edge_case_predictions_depend_only_on_text(spark, model):
    rows = [row for row in make_edge_case_rows() if row[0] != 9005]
    docs_df = with_conflicting_columns(
        documents(spark, [(doc_id, text, "wrong") for doc_id, text, *_ in rows])
    )
    expected = [
        (doc_id, "und" if doc_id in range(9001, 9005) else lang)
        for doc_id, _, lang, _ in rows
    ]
    predictions_df = language.identify_languages(docs_df, model)
    assert_same_rows(predictions_df.select("doc_id", "lang_pred"), expected)
    assert predictions_df.where(
        "score NOT BETWEEN 0 AND 1 OR (lang_pred = 'und') != (score = 0)"
    ).isEmpty()
    identified_df = language.drop_unidentified(docs_df, model, min_score=0)
    assert (identified_df.columns, identified_df.count()) == (
        docs_df.columns,
        len(rows) - 4,
    )


def test_language_is_undetermined_without_training_data(spark, model):
    untrained_model = language.train(documents(spark, []))
    assert collect_rows(
        language.identify_languages(documents(spark, [(1, "word")]), untrained_model)
    ) == [(1, "und", 0.0, [])]
    assert language.identify_languages(documents(spark, []), model).count() == 0


def test_held_out_accuracy_on_sample(spark, sample_dir):
    labels = {doc_id: lang for doc_id, _, lang, _ in read_sample_rows(sample_dir)}
    predictions = queries.document_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in labels
    }
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.97
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (i, prose(i, 20), "secret" if zlib.crc32(b"%d" % i) % 3 == 1 else "aa")
        for i in range(30)
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert (
        collect_rows(
            queries.document_languages(spark, str(tmp_path)).select("lang_pred")
        )
        == [("aa",)] * 30
    )
