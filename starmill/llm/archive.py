"""Content-addressed web archive that deduplicates payloads by SHA-256 and stores each record's header verbatim."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    length,
    lit,
    raise_error,
    sha1,
    sha2,
    struct,
    unhex,
    when,
)

from starmill.llm import warc
from starmill.llm.frames import (
    Workspace,
    skew_join_with_counts,
    skew_join,
    keep,
    write_table,
)
from starmill.runtime import locate, create_small_dataframe
from starmill.storage import Folder

MIN_REVISIT_BYTES = 1000
PAGE_ID_FIELD = "Page-ID"

_TABLE_SCHEMAS = {
    "payloads": "address binary, payload binary",
    "headers": "address binary, header binary",
}


class DigestCollisionError(ValueError):
    """Raised when two different payloads hash to the same content address."""


class ContentArchive:
    """An archive backed by two append-only Parquet tables. Concurrent writers are not supported.

    Payloads are committed before the headers that reference them, so an interrupted job leaves no dangling
    references. Empty payloads are not stored and have a null address.
    """

    def __init__(self, spark: SparkSession, location: Folder | str):
        self._spark = spark
        self._folder = locate(spark, location)

    def table(self, name: str) -> DataFrame:
        """Read the `payloads` or `headers` table, or return an empty DataFrame if it does not exist yet."""
        if not self._folder.exists(name):
            return create_small_dataframe(self._spark, [], _TABLE_SCHEMAS[name])
        return self._spark.read.schema(_TABLE_SCHEMAS[name]).parquet(
            str(self._folder / name)
        )

    def add_records(self, records: DataFrame) -> None:
        """Append rows with `header` and `payload`, such as the output of `read_warc`. Duplicates are preserved."""
        addressed = records.select(_address(col("payload")), "header", "payload")
        self._add(
            addressed.select("address", "header"),
            addressed.select("address", "payload"),
        )

    def add_pages(
        self,
        pages: DataFrame,
        captured_at: datetime,
        min_revisit_bytes: int = MIN_REVISIT_BYTES,
    ) -> None:
        """Append one record per row of `page_id`, `url` and `html`, using the UTF-8 encoded HTML as the payload.

        Among pages sharing a payload of at least `min_revisit_bytes`, the one with the largest id is written as a
        response and the rest as revisits of it. Ties for the largest id are all responses, and null ids sort first.
        Null HTML is treated as empty and a null URL becomes `about:blank`. Empty input adds no records, and other
        columns are ignored.
        """
        payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
        captures = pages.select(
            col("page_id").cast("long"),
            warc.encode_target_uri(col("url").cast("string")).alias("uri"),
            sha2(payload, 256).alias("sha256"),
            length(payload).cast("long").alias("n_bytes"),
        )
        record_id = warc.record_id(
            col("page_id"), col("uri"), col("sha256"), lit(str(captured_at))
        )
        with Workspace(self._spark, "archive") as work:
            captures = work.store(captures.withColumn("record_id", record_id))
            originals = captures.where(col("n_bytes") >= min_revisit_bytes).groupBy(
                "sha256"
            )
            latest_capture = F.max(struct("page_id", "record_id", "uri")).alias(
                "original"
            )
            originals = work.store(
                originals.agg(latest_capture, count("*").alias("count")).where(
                    "count > 1"
                )
            )
            is_revisit = col("original").isNotNull() & ~col("page_id").eqNullSafe(
                col("original.page_id")
            )
            fields = {
                "WARC-Record-ID": col("record_id"),
                "WARC-Target-URI": col("uri"),
                "WARC-Payload-Digest": concat(lit("sha256:"), "sha256"),
                "WARC-Refers-To": when(is_revisit, col("original.record_id")),
                "WARC-Refers-To-Target-URI": when(is_revisit, col("original.uri")),
                PAGE_ID_FIELD: col("page_id"),
            }
            headers = skew_join_with_counts(
                captures, originals, "sha256", "left"
            ).select(
                when(~is_revisit & (col("n_bytes") > 0), unhex("sha256")).alias(
                    "address"
                ),
                warc.build_html_capture_header(
                    fields, captured_at, col("n_bytes"), is_revisit
                ).alias("header"),
            )
            self._add(
                headers, pages.select(_address(payload), payload.alias("payload"))
            )

    def records(self) -> DataFrame:
        """`header` and `payload` of every record, byte for byte. A lost or altered payload fails the job."""
        headers = self.table("headers")
        with_payload = skew_join(
            headers.where("address IS NOT NULL"),
            self.table("payloads"),
            "address",
            "left",
        )
        integrity_error = raise_error(
            concat(
                lit("the archive has lost or altered the payload "), F.hex("address")
            )
        )
        verified_payload = when(
            unhex(sha2("payload", 256)) == col("address"), col("payload")
        ).otherwise(integrity_error)
        without_payload = headers.where("address IS NULL").select("header", lit(b""))
        return with_payload.select("header", verified_payload.alias("payload")).union(
            without_payload
        )

    def _add(self, headers: DataFrame, payloads: DataFrame) -> None:
        """Append new payloads, check for digest collisions, then append the headers.

        Payloads are deduplicated by their bytes, so a collision shows up as a duplicate address.
        """
        new_payloads = payloads.where(length("payload") > 0).distinct()
        if self._folder.exists("payloads"):
            existing_payloads = self.table("payloads").join(
                headers, "address", "left_semi"
            )
            new_payloads = new_payloads.join(
                existing_payloads, ["address", "payload"], "left_anti"
            )
        stored_payloads = write_table(new_payloads, self._folder / "payloads", "append")
        if (
            collision := stored_payloads.groupBy("address")
            .count()
            .where("count > 1")
            .first()
        ):
            raise DigestCollisionError(
                f"different payloads have the address {collision['address'].hex()}"
            )
        write_table(headers, self._folder / "headers", "append")


def describe_pages(records: DataFrame) -> DataFrame:
    """Return page metadata for each response and revisit record.

    The output columns are `page_id`, `payload_bytes`, `payload_digest` (SHA-1), `record_type` and `refers_to`.
    Size and digest describe the full payload. For a revisit they come from the referenced response, whose page id
    is `refers_to`. All three are null if that response is missing from `records`.
    """
    metadata = records.select(
        warc.field(PAGE_ID_FIELD).cast("long").alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        warc.field("WARC-Type").alias("record_type"),
        coalesce(warc.field("WARC-Refers-To"), warc.field("WARC-Record-ID")).alias(
            "response_id"
        ),
    )
    metadata = keep(metadata)
    responses = metadata.where("record_type = 'response'")
    targets = (
        responses.withColumnRenamed("page_id", "refers_to")
        .drop("record_type")
        .distinct()
    )
    revisits = metadata.where("record_type = 'revisit'").select(
        "page_id", "record_type", "response_id"
    )
    resolved_revisits = skew_join(revisits, keep(targets), "response_id", "left")
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).drop(
        "response_id"
    )


def _address(payload: Column) -> Column:
    return when(length(payload) > 0, unhex(sha2(payload, 256))).alias("address")
