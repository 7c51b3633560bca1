"""Tests for tokenization, the range coder, token files and token totals, using synthetic texts and corruption."""

import os
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import crc32
from tokenizers import Tokenizer

from starmill.llm import queries, range_coder, token_counts, tokenizer
from starmill.llm.token_counts import (
    TokenRollup,
    UnbalancedBatchError,
    build_delete_deltas,
    build_insert_deltas,
    build_update_deltas,
)
from starmill.llm.token_files import read_token_files, write_token_files
from starmill.runtime import create_small_dataframe
from starmill.storage import Folder
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r",
    "\t",
    "\xa0",
    "\x85",
    " ",
    "　",
    "\x1c",
    "a",
    "é",
    "à",
    "'s",
    "7",
    "!",
    "😀",
]


@pytest.fixture(scope="module")
def encoder():
    return tokenizer.Encoder()


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from([*TEXT_FRAGMENTS, "<|endoftext|>"])).map("".join),
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == [
        *map(brute_force.token_ids, texts)
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.text("aZsrlÑɏ×÷ǅя一1 \n!\"#'*,-./:;<?", max_size=30), max_size=4))
def test_splitting_before_punctuation_preserves_token_ids(encoder, texts):
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == [
        *map(brute_force.token_ids, texts)
    ]


def test_distinguishes_words_that_differ_only_in_suffix(encoder):
    texts = [
        char * length + suffix
        for char in "x\x00"
        for length in range(30)
        for suffix in ("", "y", "é", "\x00")
    ]
    for _ in range(2):
        assert encoder.encode(pa.array(texts)).to_pylist() == [
            *map(brute_force.token_ids, texts)
        ]


@pytest.mark.parametrize("token", ["MASK", "<a-b>", "<b>"])
def test_added_tokens_are_matched_at_any_position(tmp_path, token):
    extended_tokenizer = Tokenizer.from_str(brute_force.tokenizer().to_str())
    text = f"one {token} two{token}three."
    extended_tokenizer.add_tokens([token])
    extended_tokenizer.save(str(tmp_path / "extended.json"))
    actual = (
        tokenizer.Encoder(tmp_path / "extended.json")
        .encode(pa.array([text]))
        .to_pylist()
    )
    assert actual == [extended_tokenizer.encode(text, add_special_tokens=False).ids]


def test_cache_overflow_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizer, "_MEMO_BYTES", 500)
    encoder = tokenizer.Encoder()
    for text in (prose(seed % 3, 200) for seed in range(6)):
        assert encoder.encode(pa.array([text])).to_pylist() == [
            brute_force.token_ids(text)
        ]


def test_normalizing_tokenizer_encodes_full_texts():
    file_name = "word_bpe_49k.json"
    text = "Some  Made-up\nTEXT"
    encoder = tokenizer.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], file_name))
    expected = (
        brute_force.tokenizer(file_name).encode(text, add_special_tokens=False).ids
    )
    assert encoder.encode(pa.array([text, ""])).to_pylist() == [expected, []]


@pytest.mark.parametrize("count", [0, 1, 511, 513, 40_000])
@pytest.mark.parametrize("id_limit", [1, 3, 50_257, range_coder.MAX_IDS])
def test_range_coder_round_trips_ids(count, id_limit):
    rng = np.random.default_rng(count)
    skewed_ids = rng.zipf(1.5, count) % id_limit
    for ids in (
        rng.integers(id_limit, size=count),
        np.full(count, id_limit - 1),
        skewed_ids,
    ):
        assert np.array_equal(
            range_coder.decode(range_coder.encode(ids, id_limit), count, id_limit), ids
        )


def test_each_context_order_compresses_patterns_that_lower_orders_miss():
    def bits_per_id(ids):
        return 8 * len(range_coder.encode(np.resize(ids, 200_000), 1000)) / 200_000

    rng = np.random.default_rng(0)
    assert 9.9 < bits_per_id(rng.integers(1000, size=200_000)) < 10.3
    assert bits_per_id(rng.integers(16, size=200_000)) < 4.4
    assert bits_per_id(rng.permutation(999)) < 1
    # Each ID is determined by the previous two, but the previous ID alone has almost no predictive value.
    recurrence = [0, 1]
    while len(recurrence) < 200_000:
        recurrence.append((recurrence[-1] + 19 * recurrence[-2]) % 31)
    assert (
        len(set(zip(recurrence, recurrence[1:]))) > 400 and bits_per_id(recurrence) < 1
    )
    with pytest.raises(ValueError, match="below their limit"):
        range_coder.encode(np.array([5]), 5)


def test_token_files_preserve_rows_and_order_across_blocks_and_files(
    spark, configure, encoder, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = make_edge_case_rows() + [(i, prose(i, i % 40)) for i in range(150)]
    index_df = write_token_files(
        with_conflicting_columns(documents(spark, rows)),
        tmp_path,
        encoder,
        2,
        block_ids=500,
    )
    result_df = read_token_files(spark, tmp_path).select(
        "doc_id", "start", "n_tokens", crc32("ids")
    )
    assert_same_rows(result_df, brute_force.build_token_index(rows))
    assert index_df.count() > len(list(tmp_path.glob("*.tok"))) > 1
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), tmp_path, encoder, 2)


@pytest.mark.parametrize("place", [0, 9, 40, -1])
def test_corrupt_block_error_reports_file_and_offset(spark, encoder, tmp_path, place):
    write_token_files(documents(spark, [(1, prose(1, 50))]), tmp_path, encoder, 2)
    (token_file,) = tmp_path.glob("*.tok")
    content = bytearray(token_file.read_bytes())
    content[place] ^= 1
    token_file.write_bytes(content)
    with pytest.raises(
        Exception, match=f"{token_file.name} at byte 0: the bytes fail their checksum"
    ):
        read_token_files(spark, tmp_path).collect()


def test_empty_input_produces_no_token_files(spark):
    assert queries.tokenize_and_verify(documents(spark, [])).count() == 0


def test_token_ids_query_matches_brute_force_on_sample(spark, sample_dir):
    assert_same_rows(
        queries.token_ids(spark, sample_dir),
        brute_force.build_token_index(read_sample_rows(sample_dir)),
    )


def counts(spark, *rows):
    schema = "source string, lang string, tokenizer string, n_tokens int, n_bytes int"
    return with_conflicting_columns(create_small_dataframe(spark, rows, schema))


def test_inserts_deletes_and_updates_are_applied_exactly_once(spark, tmp_path):
    v1_row = ("web", "aa", "v1", 10, 40)
    null_row = (None, None, "v1", None, None)
    v2_row = ("web", "aa", "v2", 7, 40)
    batches = {
        "day/1": build_insert_deltas(counts(spark, v1_row, v1_row, null_row, v2_row)),
        "nothing": build_insert_deltas(counts(spark)),
        "recount": build_update_deltas(
            counts(spark, v1_row), counts(spark, ("web", "bb", "v1", 12, 41))
        ),
        "takedown": build_delete_deltas(counts(spark, v2_row)),
    }
    assert TokenRollup(spark, tmp_path).totals().isEmpty()
    for should_commit in (True, False):
        assert [
            TokenRollup(spark, tmp_path).commit(*batch) for batch in batches.items()
        ] == [should_commit] * 4
    rollup = TokenRollup(spark, tmp_path)
    expected = [
        ("web", "aa", "v1", 1, 10, 40),
        ("web", "bb", "v1", 1, 12, 41),
        (None, None, "v1", 1, 0, 0),
    ]
    assert_same_rows(rollup.totals(), expected)
    assert ("web", "aa", "v1", 2, 20, 80) in collect_rows(rollup.totals(as_of="day/1"))
    with pytest.raises(UnbalancedBatchError, match="again"):
        rollup.commit("again", build_delete_deltas(counts(spark, v2_row)))
    with pytest.raises(KeyError):
        rollup.totals(as_of="again")
    assert_same_rows(rollup.totals(), expected)


@pytest.mark.parametrize("failing_file", ["batches/one.json", "head"])
def test_retrying_interrupted_commit_is_idempotent(
    spark, tmp_path, monkeypatch, failing_file
):
    rollup = TokenRollup(spark, tmp_path)
    deltas_df = build_insert_deltas(counts(spark, ("web", "aa", "v1", 1, 2)))
    rollup.commit("one", deltas_df)
    original_write_bytes = Folder.write_bytes

    def write_or_fail(folder, name, content):
        if name == failing_file:
            raise ConnectionError("this stop is made up for the test")
        original_write_bytes(folder, name, content)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Folder, "write_bytes", write_or_fail)
        rollup.commit("two", deltas_df)
    assert [
        rollup.commit(batch_id, deltas_df) for batch_id in ("one", "two", "two")
    ] == [False, True, False]
    assert collect_rows(rollup.totals()) == [("web", "aa", "v1", 2, 2, 4)]


def test_token_counts_match_brute_force_on_edge_case_texts(spark, encoder):
    counts_df = documents(spark, make_edge_case_rows()).select(
        "doc_id", token_counts.count_tokens(spark, encoder)
    )
    assert_same_rows(
        counts_df,
        [
            (doc_id, len(brute_force.token_ids(text)))
            for doc_id, text, *_ in make_edge_case_rows()
        ],
    )


def test_token_totals_query_matches_brute_force_on_sample(spark, sample_dir, encoder):
    totals, occurrences = {}, Counter()
    for _, text, lang, source in sorted(read_sample_rows(sample_dir)):
        occurrences[text] += 1
        doc_metrics = np.array(
            [1, len(brute_force.token_ids(text)), len(text.encode())]
        )
        totals[source, lang] = totals.get((source, lang), 0) + np.append(
            doc_metrics, doc_metrics * (occurrences[text] == 1)
        )
    assert encoder.version.startswith(Path(tokenizer.DEFAULT_TOKENIZER_FILE).stem)
    expected = [
        (*key, encoder.version, *metrics.tolist()) for key, metrics in totals.items()
    ]
    assert_same_rows(queries.token_totals(spark, sample_dir), expected)
