"""Language identification for multilingual documents (based on Lui, Lau and Baldwin, 2014).

Each document is modelled as a mixture: every word comes from one language, with a likelihood computed from its
byte n-grams. Expectation-maximisation (EM) fits the mixture weights. Languages are chosen by greedy forward
selection: start with the most likely one and add candidates while the log-likelihood gain exceeds a penalty.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from starmill.llm.arrays import (
    EncodedWords,
    lengths_to_offsets,
    to_list_array,
    get_bytes_and_offsets,
    release_memory,
    split_row_ranges,
    slice_batches,
    spread,
    strip_characters,
)
from starmill.llm.frames import (
    document_id,
    document_text,
    map_texts,
    limit_arrow_batch_size,
    share,
)

UNDETERMINED = "und"
# A model takes 1 MiB per language, so this limits the amount of data collected and broadcast.
MAX_LANGUAGES = 256

_FEATURE_BITS = 18
_NGRAM_ORDERS = 4
_HASH_FACTOR = np.uint32(0x9E3779B1)
_CHUNK_BYTES = 1 << 14
_SMOOTHING = 0.1
# Names and loanwords can occur in any language, so a single word must not rule a language out.
_MIN_RELATIVE_LIKELIHOOD = 1e-3
_MAX_ITERATIONS = 100
_TOLERANCE = 1e-3
# Approximate number of matrix cells (words x languages) a task processes at once.
_SLICE_CELLS = 1 << 19
_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, mixture: array<struct<lang: string, share: double>>>"


@dataclass(frozen=True)
class LanguageModel:
    """Byte n-gram model. `log_likelihoods[f, l]` is the log-likelihood of hashed n-gram `f` in `languages[l]`."""

    languages: tuple[str, ...]
    log_likelihoods: np.ndarray

    def word_likelihoods(self, vocabulary: pa.Array) -> np.ndarray:
        """Return a (languages, words) matrix of likelihoods relative to each word's most likely language.

        Each byte is scored once per n-gram order, so log-likelihoods are averaged over the orders.
        """
        sums = np.empty((len(self.languages), len(vocabulary)), np.float32)
        for chunk, features, offsets in _hash_ngrams(vocabulary):
            per_byte = self.log_likelihoods.take(features, axis=0).sum(axis=0)
            sums[:, chunk] = np.add.reduceat(per_byte, offsets[:-1]).T
        return (
            np.exp((sums - sums.max(axis=0)) / _NGRAM_ORDERS) + _MIN_RELATIVE_LIKELIHOOD
        )


@dataclass(frozen=True)
class SelectionConfig:
    """Language selection settings.

    Adding a language must improve the log-likelihood by more than `penalty + log(n_words) / 2` nats, as in BIC.
    """

    penalty: float = 10.0
    max_languages: int = 4


def train(docs: DataFrame) -> LanguageModel:
    """Train a model by counting the n-grams of each full `text` per `lang`.

    Rows with no label or no letters are ignored.
    """
    labelled = docs.select(col("lang").cast("string"), document_text()).where(
        "lang IS NOT NULL"
    )
    labels = sorted(
        lang for (lang,) in labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(labels) > MAX_LANGUAGES:
        raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = defaultdict(lambda: np.zeros(1 << _FEATURE_BITS, np.int64))
        for batch in slice_batches(batches, 8 << 20):
            label_ids = pc.index_in(
                batch["lang"], pa.array(labels, batch["lang"].type)
            ).to_numpy()
            for label_id in np.unique(label_ids).tolist():
                words = EncodedWords.split(
                    batch["text"].filter(label_ids == label_id), _normalise_words
                )
                word_frequencies = np.bincount(
                    words.codes, minlength=len(words.vocabulary)
                )
                for chunk, features, offsets in _hash_ngrams(words.vocabulary):
                    per_byte = np.repeat(word_frequencies[chunk], np.diff(offsets))
                    np.add.at(
                        counts[label_id],
                        features.ravel(),
                        np.tile(per_byte, _NGRAM_ORDERS),
                    )
        for label_id, feature_counts in counts.items():
            feature_ids = np.flatnonzero(feature_counts[1:]) + 1
            yield pa.record_batch(
                {
                    "cell": label_id << _FEATURE_BITS | feature_ids,
                    "count": feature_counts[feature_ids],
                }
            )
        release_memory()

    totals = (
        map_texts(labelled, count_ngrams, "cell long, count long")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros((len(labels), 1 << _FEATURE_BITS), np.float32)
    counts.put(totals[0].to_numpy(), totals[1].to_numpy())
    trained_label_ids = np.flatnonzero(counts.any(axis=1))
    counts = counts[trained_label_ids] + np.float32(_SMOOTHING)
    log_likelihoods = np.log(counts / counts.sum(axis=1, keepdims=True)).T.copy()
    log_likelihoods[0] = 0
    return LanguageModel(tuple(labels[i] for i in trained_label_ids), log_likelihoods)


def prediction(
    spark: SparkSession,
    model: LanguageModel,
    config: SelectionConfig = SelectionConfig(),
) -> Column:
    """Return a struct column of `lang_pred`, `score` and `mixture`, computed only from the full `text`.

    `mixture` lists the selected languages by descending share, and `lang_pred` is the first of them. `score` is
    its share times its probability relative to the unselected languages. Ties are broken by label in code point
    order. If the text has no letters or the model has no languages, the prediction is `und` with a score of 0.
    """
    limit_arrow_batch_size(spark)
    broadcast_model = share(spark, model)
    slice_bytes = 8 * _SLICE_CELLS // max(len(model.languages), 2)

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        row_ranges = split_row_ranges(texts, slice_bytes) or [slice(0)]
        return pa.concat_arrays(
            [
                _predict(texts[rows], broadcast_model.value, config)
                for rows in row_ranges
            ]
        )

    return predict(document_text())


def identify_languages(
    docs: DataFrame, model: LanguageModel, config: SelectionConfig = SelectionConfig()
) -> DataFrame:
    """Return only `doc_id` and the `prediction` fields for every row, including duplicates and null ids."""
    predictions = docs.select(
        document_id(), prediction(docs.sparkSession, model, config).alias("prediction")
    )
    return predictions.select("doc_id", "prediction.*")


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows with an identified primary language scoring at least `min_score`, preserving all columns."""
    score = prediction(docs.sparkSession, model)["score"]
    return docs.where(score >= max(min_score, np.finfo(float).tiny.item()))


def _normalise_words(words: pa.Array) -> pa.Array:
    return pc.utf8_lower(strip_characters(words, pc.utf8_is_alpha(words), r"\PL+"))


def _hash_ngrams(
    vocabulary: pa.Array,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Hash the byte n-grams of each word, padded with a space at both ends, in chunks that fit the CPU cache.

    Yields the vocabulary slice, its (orders, bytes) feature matrix and the byte offsets of its words. N-grams
    that cross a word boundary map to feature 0, which is ignored.
    """
    space, separator = (pa.scalar(text, vocabulary.type) for text in (" ", ""))
    padded = pc.binary_join_element_wise(space, vocabulary, space, separator)
    for chunk in split_row_ranges(padded, _CHUNK_BYTES):
        data, offsets = get_bytes_and_offsets(padded[chunk])
        features = np.zeros((_NGRAM_ORDERS, len(data)), np.uint32)
        packed = np.zeros(len(data), np.uint32)
        for order_idx in range(min(_NGRAM_ORDERS, len(data))):
            packed = packed[: len(data) - order_idx] << np.uint32(8) | data[order_idx:]
            features[order_idx, : len(packed)] = packed * _HASH_FACTOR >> np.uint32(
                32 - _FEATURE_BITS
            )
            features[
                order_idx + 1 :, np.maximum(offsets[1:] - order_idx - 1, offsets[:-1])
            ] = 0
        yield chunk, features, offsets


def _predict(
    texts: pa.Array, model: LanguageModel, config: SelectionConfig
) -> pa.StructArray:
    words = EncodedWords.split(texts, _normalise_words)
    n_languages = len(model.languages)
    # The last column represents the undetermined language.
    weights = np.zeros((len(texts), n_languages + 1))
    scores = np.zeros(len(texts))
    if n_languages and len(words.codes):
        nonempty_docs = np.flatnonzero(words.counts)
        likelihoods = model.word_likelihoods(words.vocabulary).take(words.codes, axis=1)
        weights[nonempty_docs, :-1], scores[nonempty_docs] = infer_mixtures(
            likelihoods, words.counts[nonempty_docs], config
        )
    labels = pa.array([*model.languages, UNDETERMINED])
    ranking = np.argsort(-weights, axis=1, kind="stable")
    sorted_weights = np.take_along_axis(weights, ranking, axis=1)
    selected = sorted_weights > 0
    components = pa.StructArray.from_arrays(
        [labels.take(ranking[selected]), sorted_weights[selected]], ["lang", "share"]
    )
    primary_lang = labels.take(np.where(selected[:, 0], ranking[:, 0], n_languages))
    mixtures = to_list_array(lengths_to_offsets(selected.sum(axis=1)), components)
    return pa.StructArray.from_arrays(
        [primary_lang, pa.array(scores), mixtures], ["lang_pred", "score", "mixture"]
    )


def infer_mixtures(
    likelihoods: np.ndarray, word_counts: np.ndarray, config: SelectionConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Select each document's languages and return the (documents, languages) mixture weights and the scores.

    `word_counts` gives the number of consecutive columns of `likelihoods` that belong to each document.
    """
    starts = lengths_to_offsets(word_counts)[:-1]
    doc_indices = np.arange(len(word_counts))
    monolingual_loglik = _sum_per_document(np.log(likelihoods), starts)
    initial_lang = monolingual_loglik.argmax(axis=0)
    # Start with the best single language, then rank the rest by expected word count under a uniform mixture.
    expected_counts = _sum_per_document(likelihoods / likelihoods.sum(axis=0), starts)
    expected_counts[initial_lang, doc_indices] = np.inf
    ranking = np.argsort(-expected_counts, axis=0, kind="stable")

    weights = np.zeros_like(monolingual_loglik)
    weights[initial_lang, doc_indices] = 1
    best_loglik = monolingual_loglik[initial_lang, doc_indices]
    active_docs = doc_indices
    for n_components in range(2, min(config.max_languages, len(likelihoods)) + 1):
        if not len(active_docs):
            break
        candidates = ranking[:n_components, active_docs]
        lengths = word_counts[active_docs]
        candidate_likelihoods = likelihoods[
            np.repeat(candidates, lengths, axis=1), spread(starts[active_docs], lengths)
        ]
        fitted_weights, loglik = fit_mixture_weights(candidate_likelihoods, lengths)
        improved = (
            loglik - best_loglik[active_docs] > config.penalty + np.log(lengths) / 2
        )
        active_docs = active_docs[improved]
        weights[candidates[:, improved], active_docs], best_loglik[active_docs] = (
            fitted_weights[:, improved],
            loglik[improved],
        )

    primary_lang = weights.argmax(axis=0)
    unselected_log_ratios = np.where(
        weights > 0,
        -np.inf,
        monolingual_loglik - monolingual_loglik[primary_lang, doc_indices],
    )
    confidence = np.exp(
        -np.logaddexp(0, np.logaddexp.reduce(unselected_log_ratios, axis=0))
    )
    return weights.T, weights[primary_lang, doc_indices] * confidence


def fit_mixture_weights(
    likelihoods: np.ndarray, word_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit mixtures with EM and return the (languages, documents) weights and per-document log-likelihoods.

    Convergence is checked per document, so a result does not depend on the other documents in the batch.
    """
    weights = np.full((len(likelihoods), len(word_counts)), 1 / len(likelihoods))
    active_docs = np.arange(len(word_counts))
    active_likelihoods = likelihoods
    lengths = word_counts
    for _ in range(_MAX_ITERATIONS):
        responsibilities = active_likelihoods * np.repeat(
            weights[:, active_docs].astype(np.float32), lengths, axis=1
        )
        responsibilities /= responsibilities.sum(axis=0)
        new_weights = _sum_per_document(
            responsibilities, lengths_to_offsets(lengths)[:-1]
        )
        new_weights /= new_weights.sum(axis=0)
        unconverged = (
            np.abs(new_weights - weights[:, active_docs]).max(axis=0) > _TOLERANCE
        )
        weights[:, active_docs] = new_weights
        if not unconverged.any():
            break
        if not unconverged.all():
            active_likelihoods = active_likelihoods.compress(
                np.repeat(unconverged, lengths), axis=1
            )
            active_docs = active_docs[unconverged]
            lengths = lengths[unconverged]
    mixture_likelihoods = (
        likelihoods * np.repeat(weights.astype(np.float32), word_counts, axis=1)
    ).sum(axis=0)
    return weights, _sum_per_document(
        np.log(mixture_likelihoods), lengths_to_offsets(word_counts)[:-1]
    )


def _sum_per_document(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, starts, axis=-1).astype(np.float64)
