"""Turn raw documents into token files: language ID, near-deduplication, decontamination, mixing and tokenization."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from starmill.llm import language
from starmill.llm.decontamination import drop_contaminated
from starmill.llm.frames import Workspace, keep
from starmill.llm.jaccard import drop_near_duplicates
from starmill.llm.mixing import mix_sources
from starmill.llm.queries import (
    EOS_TOKEN_ID,
    MIX_CONFIG,
    read_table,
    tokenize_and_verify,
)
from starmill.llm.token_files import write_token_files
from starmill.llm.tokenizer import Encoder
from starmill.runtime import locate
from starmill.session import build_session
from starmill.storage import Folder
from starmill.tables.table import Table


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop documents with no clear dominant language."""
    return language.drop_unidentified(docs, language.train(docs))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count."""
    return mix_sources(docs, **MIX_CONFIG)


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the mix as token files, then read back each document copy's position and checksum."""
    return tokenize_and_verify(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", keep_uncontaminated),
    ("source_mix", mix_to_target_weights),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = []
    with Workspace(spark, "pipeline") as workspace:
        for _, stage in STAGES[:-1]:
            docs = workspace.store(stage(spark, docs, sf_dir))
            workspace.release(*previous_outputs)
            previous_outputs = [docs]
        return keep(STAGES[-1][1](spark, docs, sf_dir))


def run_with_checkpoints(
    spark: SparkSession,
    sf_dir: str,
    location: Folder | str,
    encoder: Encoder,
    end_id: int = EOS_TOKEN_ID,
) -> Folder:
    """Like `run`, but checkpoint each stage under its name in `location`. Return the token file folder.

    An interrupted run resumes after the last completed stage, so use a new `location` if the input or settings change.
    """
    output_dir = locate(spark, location)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        stage_table = Table(spark, output_dir / name)
        if not stage_table.exists():
            stage_table.replace(stage(spark, docs, sf_dir))
        docs = stage_table.read()
    tokens_dir = output_dir / STAGES[-1][0]
    if not tokens_dir.exists("index"):
        write_token_files(docs, tokens_dir, encoder, end_id)
    return tokens_dir


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="where the results go; give it again to go on after a stop"
    )
    parser.add_argument(
        "--tokenizer",
        help="a tokenizers file; by default the byte-level BPE in TOKENIZER_DIR",
    )
    parser.add_argument(
        "--end-id",
        type=int,
        default=EOS_TOKEN_ID,
        help="the id that follows each document",
    )
    args = parser.parse_args()
    print(
        run_with_checkpoints(
            build_session(),
            args.data,
            args.output,
            Encoder(args.tokenizer),
            args.end_id,
        )
    )


if __name__ == "__main__":
    main()
