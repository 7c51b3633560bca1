"""Store a corpus as compressed token ids in binary files with block-level random access.

A folder holds `part-NNNNNN.tok` files, whose names sort in document order, and `index`, a Parquet table with one
row per block. The index is written last and acts as the commit marker. A file is a sequence of little-endian blocks:

    header     "TOK1", documents (u32), tokens (u64), id limit (u32), body bytes (u64), CRC-32 of the token ids (u32)
    checksum   CRC-32 of the header and the body (u32)
    body       `doc_id` (i64), `has_id` (u8) and `n_tokens` (u32) per document; then the range-coded token ids

Blocks end on document boundaries, and the range coder is reset for each block.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from starmill.llm import range_coder
from starmill.llm.arrays import lengths_to_offsets, slice_batches
from starmill.llm.frames import (
    Workspace,
    document_id,
    document_text,
    map_texts,
    publish_table,
    share,
    add_exclusive_prefix_sum,
)
from starmill.llm.tokenizer import Encoder
from starmill.runtime import locate
from starmill.storage import Folder

TOKENS_PER_BLOCK = 1 << 21

_MAGIC = b"TOK1"
_HEADER_FORMAT = "<4sIQIQI"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_BLOCK_INDEX_SCHEMA = "file string, offset long, n_bytes long, first_doc_id long, last_doc_id long, n_tokens long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_TEXT_SLICE_BYTES = 4 << 20


class CorruptBlockError(ValueError):
    """Raised when a block fails an integrity check."""


def write_token_files(
    docs: DataFrame,
    location: Folder | str,
    encoder: Encoder,
    end_id: int,
    block_ids: int = TOKENS_PER_BLOCK,
) -> DataFrame:
    """Write the token ids of each `text`, followed by `end_id`, in ascending `doc_id` order. Returns the index.

    A null or empty text produces only `end_id`. A document longer than `block_ids` tokens extends its block. Rows
    with a null id sort first. Rows with duplicate ids are all written, ordered by text. An empty table produces an
    empty index. Other columns are ignored. Raises `FileExistsError` if the folder already has an index.
    """
    spark = docs.sparkSession
    folder = locate(spark, location)
    if folder.exists("index"):
        raise FileExistsError(f"{folder} holds token files already")
    shared_encoder = share(spark, encoder)
    id_limit = max(encoder.id_limit, end_id + 1)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = (
            _encode_with_end_ids(batch, shared_encoder.value, end_id)
            for batch in slice_batches(batches, _TEXT_SLICE_BYTES)
        )
        blocks = _group_into_blocks(encoded, block_ids)
        if first_block := next(blocks, None):
            file_name = f"part-{TaskContext.get().partitionId():06d}.tok"
            yield _write_file(folder, file_name, chain([first_block], blocks), id_limit)

    partitioned = (
        docs.select(document_id(), "text")
        .repartitionByRange("doc_id")
        .select("doc_id", document_text())
    )
    with Workspace(spark, "token-files") as workspace:
        blocks = workspace.store(
            map_texts(
                partitioned.sortWithinPartitions("doc_id", "text"),
                write_partition,
                _BLOCK_INDEX_SCHEMA,
            )
        )
        return publish_table(
            add_exclusive_prefix_sum(
                blocks, [], ["file", "offset"], "n_tokens", "start"
            ),
            folder,
            "index",
        )


def read_token_files(spark: SparkSession, location: Folder | str) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `ids` (little-endian u32).

    Both checksums of every block are verified. A corrupt block fails the job, reporting its file and offset.
    """
    folder = locate(spark, location)

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            with folder.open(block["file"]) as file:
                content = file.read_at(block["n_bytes"], block["offset"])
            documents, token_ids = unpack_block(
                content, f"{block['file']} at byte {block['offset']}"
            )
            offsets = lengths_to_offsets(documents["n_tokens"])
            buffers = [None, pa.py_buffer(4 * offsets), pa.py_buffer(token_ids)]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        documents["doc_id"].copy(), mask=~documents["has_id"]
                    ),
                    "start": block["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pa.Array.from_buffers(
                        pa.large_binary(), len(documents), buffers
                    ).cast(pa.binary()),
                }
            )

    index = spark.read.schema(f"{_BLOCK_INDEX_SCHEMA}, start long").parquet(
        str(folder / "index")
    )
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return index.repartitionByRange(n_partitions, "start").mapInArrow(
        read_blocks, _DOCUMENTS_SCHEMA
    )


def pack_block(documents: np.ndarray, token_ids: np.ndarray, id_limit: int) -> bytes:
    body = documents.tobytes() + range_coder.encode(token_ids, id_limit)
    header = struct.pack(
        _HEADER_FORMAT,
        _MAGIC,
        len(documents),
        len(token_ids),
        id_limit,
        len(body),
        zlib.crc32(token_ids),
    )
    return header + _checksum(header, body) + body


def unpack_block(block: bytes, block_label: str) -> tuple[np.ndarray, np.ndarray]:
    """Decode a block into its document table and token ids. `block_label` identifies it in error messages."""
    header_size = struct.calcsize(_HEADER_FORMAT)
    header = block[:header_size]
    checksum = block[header_size : header_size + 4]
    body = block[header_size + 4 :]
    if not header.startswith(_MAGIC) or checksum != _checksum(header, body):
        raise CorruptBlockError(f"{block_label}: the bytes fail their checksum")
    _, n_documents, n_tokens, id_limit, _, ids_checksum = struct.unpack(
        _HEADER_FORMAT, header
    )
    documents = np.frombuffer(body, _DOCUMENT_DTYPE, n_documents)
    token_ids = range_coder.decode(body[documents.nbytes :], n_tokens, id_limit)
    if zlib.crc32(token_ids) != ids_checksum:
        raise CorruptBlockError(f"{block_label}: the decoded ids fail their checksum")
    return documents, token_ids


def _checksum(header: bytes, body: bytes) -> bytes:
    return zlib.crc32(body, zlib.crc32(header)).to_bytes(4, "little")


def _encode_with_end_ids(
    batch: pa.RecordBatch, encoder: Encoder, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    token_lists = encoder.encode(batch["text"])
    offsets = token_lists.offsets.to_numpy()
    documents = np.empty(len(batch), _DOCUMENT_DTYPE)
    documents["doc_id"] = batch["doc_id"].fill_null(0).to_numpy()
    documents["has_id"] = batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
    documents["n_tokens"] = np.diff(offsets) + 1
    return documents, np.insert(
        token_lists.flatten().to_numpy(), offsets[1:], end_id
    ).astype("<u4", copy=False)


def _group_into_blocks(
    encoded_batches: Iterable[tuple[np.ndarray, np.ndarray]], block_ids: int
) -> Iterator[tuple]:
    """Group documents and token ids into blocks, ending each with the document that reaches `block_ids` tokens."""
    documents = np.empty(0, _DOCUMENT_DTYPE)
    token_ids = np.empty(0, "<u4")
    for batch_documents, batch_token_ids in encoded_batches:
        documents = np.concatenate([documents, batch_documents])
        token_ids = np.concatenate([token_ids, batch_token_ids])
        offsets = lengths_to_offsets(documents["n_tokens"])
        split_points = [0]
        while offsets[-1] - offsets[split_points[-1]] >= block_ids:
            split_points.append(
                np.searchsorted(offsets, offsets[split_points[-1]] + block_ids)
            )
        for start, end in pairwise(split_points):
            yield documents[start:end], token_ids[offsets[start] : offsets[end]]
        documents = documents[split_points[-1] :]
        token_ids = token_ids[offsets[split_points[-1]] :]
    if len(documents):
        yield documents, token_ids


def _write_file(
    folder: Folder, file_name: str, blocks: Iterable[tuple], id_limit: int
) -> pa.RecordBatch:
    """Write the blocks to a file atomically and return its index rows. A retried task writes the same bytes."""
    index_rows, offset = [], 0
    with folder.create(file_name) as file:
        for documents, token_ids in blocks:
            block = pack_block(documents, token_ids, id_limit)
            file.write(block)
            first_doc_id, last_doc_id = (
                int(doc["doc_id"]) if doc["has_id"] else None
                for doc in documents[[0, -1]]
            )
            index_rows.append(
                (offset, len(block), first_doc_id, last_doc_id, len(token_ids))
            )
            offset += len(block)
    columns = [
        pa.array([file_name] * len(index_rows)),
        *(pa.array(column, pa.int64()) for column in zip(*index_rows)),
    ]
    return pa.record_batch(
        columns, [field.split()[0] for field in _BLOCK_INDEX_SCHEMA.split(", ")]
    )
