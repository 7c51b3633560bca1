"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas."""

from __future__ import annotations

import json
import uuid
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from starmill.llm.arrays import split_row_ranges
from starmill.llm.frames import (
    document_text,
    limit_arrow_batch_size,
    share,
    write_table,
)
from starmill.llm.tokenizer import Encoder
from starmill.runtime import locate, create_small_dataframe
from starmill.storage import Folder

KEYS = ("source", "lang", "tokenizer")
MEASURES = ("n_docs", "n_tokens", "n_bytes")
_TOTALS_SCHEMA = "source string, lang string, tokenizer string, n_docs long, n_tokens long, n_bytes long"


class UnbalancedBatchError(ValueError):
    """Raised when a batch subtracts counts that were never added to the totals."""


def count_tokens(spark: SparkSession, encoder: Encoder) -> Column:
    """Return a column with the token count of the full `text`, or 0 if it is null or empty."""
    limit_arrow_batch_size(spark)
    shared_encoder = share(spark, encoder)

    @arrow_udf("long")
    def count_ids(texts: pa.Array) -> pa.Array:
        counts = [
            np.diff(shared_encoder.value.encode(texts[row_range]).offsets.to_numpy())
            for row_range in split_row_ranges(texts, 4 << 20)
        ]
        return pa.array(np.concatenate([np.empty(0, np.int64), *counts]))

    return count_ids(document_text())


def build_insert_deltas(counts: DataFrame) -> DataFrame:
    """Build deltas for inserted documents. `counts` has one row per document, with `KEYS`, `n_tokens` and `n_bytes`.

    Every row is counted, including duplicates. Null counts are treated as 0. Other columns are ignored.
    """
    return _build_signed_deltas(counts, 1)


def build_delete_deltas(counts: DataFrame) -> DataFrame:
    """Build deltas for deleted documents. `counts` must match the values previously committed for them."""
    return _build_signed_deltas(counts, -1)


def build_update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Build deltas that replace committed counts. A document's source, language or tokenizer version may change."""
    return build_delete_deltas(before).unionByName(build_insert_deltas(after))


def _build_signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    measure_cols = (
        coalesce(col(name).cast("long"), lit(0)) * sign
        for name in ("n_tokens", "n_bytes")
    )
    key_cols = (col(key).cast("string") for key in KEYS)
    return counts.select(*key_cols, lit(sign).cast("long"), *measure_cols).toDF(
        *KEYS, *MEASURES
    )


class TokenRollup:
    """Persistent totals to which a single writer commits batches of deltas, each exactly once.

    A commit reads only its deltas and the latest totals, regardless of history length. It writes the new totals to
    a new folder and then updates the `head` pointer, which is the commit point. `batches` holds a commit marker for
    every batch before the current `head`.
    """

    def __init__(self, spark: SparkSession, location: Folder | str):
        self._spark = spark
        self._folder = locate(spark, location)

    def commit(self, batch_id: str, deltas: DataFrame) -> bool:
        """Apply `deltas` to the totals unless `batch_id` is already committed. Returns whether they were applied.

        Null is treated as a regular key. A key is dropped once all its documents are deleted. An empty batch is
        committed without changing the totals. The entire batch is rejected if it would leave a negative total, or
        tokens without documents.
        """
        if self._commit_of(batch_id):
            return False
        sums = [F.sum(name).alias(name) for name in MEASURES]
        totals = (
            self.totals()
            .unionByName(deltas.select(*KEYS, *MEASURES))
            .groupBy(*KEYS)
            .agg(*sums)
        )
        totals_path = f"totals/{uuid.uuid4().hex}"
        totals = write_table(
            totals.where("n_docs != 0 OR n_tokens != 0 OR n_bytes != 0"),
            self._folder / totals_path,
        )
        if invalid_row := totals.where(
            "n_docs <= 0 OR n_tokens < 0 OR n_bytes < 0"
        ).first():
            raise UnbalancedBatchError(
                f"batch {batch_id} would leave {invalid_row.asDict()}; see {self._folder / totals_path}"
            )
        if head := self._read("head"):
            self._folder.write_bytes(
                _commit_marker_path(head["batch_id"]), json.dumps(head).encode()
            )
        self._folder.write_bytes(
            "head", json.dumps({"batch_id": batch_id, "totals": totals_path}).encode()
        )
        return True

    def totals(self, as_of: str | None = None) -> DataFrame:
        """Return the latest totals (`KEYS` and `MEASURES`), or the snapshot committed by batch `as_of`."""
        commit = self._read("head") if as_of is None else self._commit_of(as_of)
        if commit:
            return self._spark.read.schema(_TOTALS_SCHEMA).parquet(
                str(self._folder / commit["totals"])
            )
        if as_of is not None:
            raise KeyError(f"batch {as_of} was never committed")
        return create_small_dataframe(self._spark, [], _TOTALS_SCHEMA)

    def _commit_of(self, batch_id: str) -> dict | None:
        head = self._read("head")
        return (
            head
            if head and head["batch_id"] == batch_id
            else self._read(_commit_marker_path(batch_id))
        )

    def _read(self, path: str) -> dict | None:
        return (
            json.loads(self._folder.read_bytes(path))
            if self._folder.exists(path)
            else None
        )


def _commit_marker_path(batch_id: str) -> str:
    return f"batches/{quote(batch_id, safe='')}.json"
