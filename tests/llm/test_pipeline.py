"""End-to-end tests of each corpus pipeline stage, using synthetic documents and injected task failures."""

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, crc32

import corpus_pipeline
from starmill.llm.token_files import read_token_files
from starmill.llm.tokenizer import Encoder
from starmill.runtime import create_small_dataframe
from tests.llm.brute_force import build_token_index
from tests.llm.corpus import (
    documents,
    edited,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

BENCHMARK_ITEM = prose("item", 30)
CLEAN_ROWS = [
    (i, prose(i, 80, lang), lang, "web")
    for i, lang in enumerate(["aa", "bb", "cc"] * 8)
]
DIRTY_ROWS = [
    (100, "1234 5678 ...", "aa", "web"),
    (101, CLEAN_ROWS[0][1], "aa", "web"),
    (102, edited(CLEAN_ROWS[1][1], 40), "bb", "web"),
    (103, f"{prose(103, 60)} {edited(BENCHMARK_ITEM, 9, 21)}", "aa", "web"),
]


def write_corpus(spark, directory, rows):
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        str(directory / "documents.parquet")
    )
    create_small_dataframe(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(str(directory / "benchmark.parquet"))
    return spark.read.parquet(str(directory / "documents.parquet"))


def fail_every_python_task_once(spark, monkeypatch):
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("this loss is made up for the test")

        return original_map_in_arrow(df, fail_first_attempt, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", flaky_map_in_arrow)


def test_stages_drop_expected_rows_and_task_retries_preserve_output(
    spark, tmp_path, monkeypatch
):
    docs_df = write_corpus(
        spark, tmp_path, CLEAN_ROWS + DIRTY_ROWS + make_edge_case_rows()
    )
    removed_ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        previous_df, docs_df = docs_df, spark.read.parquet(str(tmp_path / name))
        assert docs_df.dtypes == previous_df.dtypes
        removed_ids.append(
            {
                doc_id
                for (doc_id,) in previous_df.select("doc_id")
                .subtract(docs_df.select("doc_id"))
                .collect()
            }
        )
    assert [ids - {9005} for ids in removed_ids] == [
        {100, 9001, 9002, 9003, 9004},
        {101, 102},
        {103},
        set(),
    ]
    assert docs_df.count() > 1.3 * previous_df.count()
    fail_every_python_task_once(spark, monkeypatch)
    assert_same_rows(
        corpus_pipeline.run(spark, str(tmp_path)),
        build_token_index(collect_rows(docs_df.select("doc_id", "text"))),
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None, None)]], ids=["empty", "only_nulls"]
)
def test_corpus_without_text_produces_no_tokens(spark, tmp_path, rows):
    write_corpus(spark, tmp_path, rows)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_failed_run_resumes_from_last_checkpoint(spark, tmp_path, monkeypatch):
    calls = []

    def make_drop_stage(doc_id):
        def stage(spark, docs_df, sf_dir):
            calls.append(doc_id)
            if calls == [0, 1]:
                raise ConnectionError("this stop is made up for the test")
            return docs_df.where(col("doc_id") != doc_id)

        return f"without_{doc_id}", stage

    write_corpus(spark, tmp_path, CLEAN_ROWS)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_drop_stage(0), make_drop_stage(1), corpus_pipeline.STAGES[-1]],
    )
    args = (spark, str(tmp_path), tmp_path / "prepared", Encoder())
    with pytest.raises(ConnectionError):
        corpus_pipeline.run_with_checkpoints(*args)
    for _ in range(2):
        tokens_df = read_token_files(spark, corpus_pipeline.run_with_checkpoints(*args))
    assert calls == [0, 1, 1]
    assert_same_rows(
        tokens_df.select("doc_id", "start", "n_tokens", crc32("ids")),
        build_token_index(CLEAN_ROWS[2:]),
    )
