"""Vectorised Arrow batch utilities: size-bounded slicing, tokenisation and 64-bit hashing."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `[start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the raw bytes and value offsets of a string or binary array, which must not contain nulls."""
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, strings.offset * 8
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_row_ranges(strings: pa.Array, max_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split the array into row ranges of about `max_bytes` each to limit a task's memory usage."""
    byte_offsets = get_bytes_and_offsets(strings)[1][:-1]
    start_rows = np.flatnonzero(np.diff(byte_offsets // max_bytes, prepend=-1)).tolist()
    return [slice(*pair) for pair in pairwise([*start_rows, len(strings)])]


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch into slices containing about `max_bytes` of `text`."""
    return (
        batch[row_range]
        for batch in batches
        for row_range in split_row_ranges(batch["text"], max_bytes)
    )


def release_memory() -> None:
    """Release unused memory to the operating system at the end of a task.

    Spark keeps idle Python workers alive. They would otherwise stay at peak memory usage while downstream joins
    fill the JVM heap.
    """
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        malloc_trim(0)


def strip_characters(words: pa.Array, is_clean: pa.Array, pattern: str) -> pa.Array:
    """Remove matches of `pattern` from `words`, skipping the regex where `is_clean` is true."""
    mask = pc.invert(is_clean)
    return pc.replace_with_mask(
        words, mask, pc.replace_substring_regex(words.filter(mask), pattern, "")
    )


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words for a batch of texts. Text `i` is `vocabulary[codes[bounds[i]:bounds[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, normalise: Callable[[pa.Array], pa.Array]
    ) -> EncodedWords:
        """Tokenise on ASCII whitespace, normalise each distinct word once and drop words that become empty."""
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        vocabulary = normalise(encoded.dictionary)
        codes = encoded.indices.to_numpy()
        is_nonempty = (pc.binary_length(vocabulary).to_numpy() > 0)[codes]
        return cls(
            vocabulary,
            codes[is_nonempty],
            lengths_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()],
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit tabulation hash for each word of each text. Hashes are deterministic across tasks."""
        data, offsets = get_bytes_and_offsets(self.vocabulary)
        byte_positions = spread(np.zeros(len(offsets) - 1, np.int64), np.diff(offsets))
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(
            mix64((byte_positions << 8 | data).view(np.uint64)), out=prefix_sums[1:]
        )
        return mix64(np.diff(prefix_sums[offsets]))[self.codes]
