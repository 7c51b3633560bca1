"""Queries that run each corpus operator with production parameters on a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    expr,
    length,
    lit,
    octet_length,
    substring_index,
)

from starmill.llm import language, mixing, quality, sharding, token_counts, warc
from starmill.llm.archive import ContentArchive, describe_pages
from starmill.llm.decontamination import detect_contamination
from starmill.llm.frames import Workspace, digest, document_id, skew_join_with_counts
from starmill.llm.jaccard import cluster_near_duplicates
from starmill.llm.substrings import remove_duplicate_substrings
from starmill.llm.token_files import read_token_files, write_token_files
from starmill.llm.tokenizer import Encoder
from starmill.runtime import create_scratch_folder, utc_now

EOS_TOKEN_ID = 2
MIX_CONFIG = {
    "weights": mixing.round_robin_weights([5, 2, 1]),
    "volume": 1.5,
    "max_repeats": 2,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents, tokens and bytes per source, language and tokenizer, before and after exact deduplication.

    Commits three batches: inserts with token counts estimated from byte size, updates with the actual counts after
    tokenization, and deletes for documents whose text duplicates that of a document with a smaller id.
    """
    encoder = Encoder()
    rollup = token_counts.TokenRollup(
        spark, create_scratch_folder(spark, "token-totals")
    )
    counts = read_table(spark, data_dir, "documents").select(
        document_id(),
        "source",
        "lang",
        lit(encoder.version).alias("tokenizer"),
        token_counts.count_tokens(spark, encoder).alias("n_tokens"),
        octet_length("text").alias("n_bytes"),
        digest(col("text")).alias("digest"),
    )
    with Workspace(spark, "token-counts") as workspace:
        counts = workspace.store(counts)
        estimates = counts.withColumn("n_tokens", expr("n_bytes div 4"))
        digest_stats = counts.groupBy("digest").agg(
            F.min("doc_id").alias("first"), count("*").alias("count")
        )
        duplicates = skew_join_with_counts(
            counts, workspace.store(digest_stats.where("count > 1")), "digest"
        ).where("doc_id > first")
        rollup.commit("arrived", token_counts.build_insert_deltas(estimates))
        rollup.commit("tokenized", token_counts.build_update_deltas(estimates, counts))
        rollup.commit("deduplicated", token_counts.build_delete_deltas(duplicates))
    unique_totals = rollup.totals().toDF(
        *token_counts.KEYS, "unique_docs", "unique_tokens", "unique_bytes"
    )
    combined_totals = (
        rollup.totals("tokenized")
        .unionByName(unique_totals, allowMissingColumns=True)
        .fillna(0)
    )
    return combined_totals.groupBy(*token_counts.KEYS).agg(
        *(F.sum(name).alias(name) for name in combined_totals.columns[3:])
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it meets the thresholds for its language and source."""
    results = quality.assess_quality(read_table(spark, data_dir, "documents"))
    return results.select(
        "doc_id", *quality.COUNT_COLUMNS, "base_failed", "kept", "outliers"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, overlapping word count and matched benchmark items."""
    return detect_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to size-limited shards and read back each document's shard assignment."""
    scratch_dir = create_scratch_folder(spark, "shards")
    sharding.write_shards(read_table(spark, data_dir, "documents"), scratch_dir)
    sharded_docs = sharding.read_shards(spark, scratch_dir)
    shard = sharded_docs[sharded_docs.columns[-1]]
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    depth = length(substring_index(shard, "-", 1)) - 1
    return sharded_docs.select(
        "doc_id", n_bytes.alias("n_bytes"), shard.alias("shard"), depth.alias("depth")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster (five-word shingles, Jaccard similarity >= 0.75)."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's languages. One third of the documents, flagged `held_out`, are excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = language.identify_languages(
        docs, language.train(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "mixture"
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return per-document removal counts and a hash of the remaining text."""
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the pages in a content-addressed archive, export them as WARC files and summarise the exported records."""
    scratch_dir = create_scratch_folder(spark, "web-archive")
    archive = ContentArchive(spark, scratch_dir / "archive")
    archive.add_pages(read_table(spark, data_dir, "pages"), utc_now())
    warc_files = warc.write_warc(archive.records(), scratch_dir / "export")
    return describe_pages(warc.read_warc(warc_files, scratch_dir / "export"))


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to token files and read back each document's offset, token count and checksum."""
    return tokenize_and_verify(read_table(spark, data_dir, "documents"))


def tokenize_and_verify(docs: DataFrame) -> DataFrame:
    """Write token files to a scratch directory and read back `doc_id`, `start`, `n_tokens` and `ids_crc32` per row."""
    spark = docs.sparkSession
    scratch_dir = create_scratch_folder(spark, "tokens")
    write_token_files(docs, scratch_dir, Encoder(), EOS_TOKEN_ID)
    return read_token_files(spark, scratch_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count for a mix of 150% of the corpus, using each source at most twice."""
    plan = mixing.plan_mix(read_table(spark, data_dir, "documents"), **MIX_CONFIG)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "source",
    )
