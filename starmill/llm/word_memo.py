"""A per-worker cache from words to token ids, with batched lookups."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from starmill.llm.arrays import to_list_array, mix64, get_bytes_and_offsets

_KEY_BYTES = 24
_KEY_DTYPE = np.dtype(f"S{_KEY_BYTES}")
# One mask per word length. Keys are padded with 0xFF, which never occurs in UTF-8.
_PADDING_MASKS = np.triu(np.full((_KEY_BYTES + 1, _KEY_BYTES), 0xFF, np.uint8)).view(
    np.uint64
)


class WordCache:
    """An open-addressing hash table from words to token ids.

    Above `max_bytes`, the newer half of the entries is evicted, since words first seen later tend to be rarer.
    Entries are numbered from 1 in insertion order; 0 marks an empty slot. Words too long for a key are
    re-encoded in each batch.
    """

    def __init__(self, max_bytes: int):
        self._max_bytes, self._count = max_bytes, 1
        self._slots = np.zeros(2 * (max_bytes // _KEY_BYTES) + 1, np.int32)
        self._keys = np.zeros(1, _KEY_DTYPE)
        self._bounds = np.zeros(2, np.int32)
        self._ids = np.zeros(0, np.uint32)

    def recall(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        """Return the token ids of distinct `words`, calling `encode` for cache misses."""
        self._make_room()
        keys, is_cacheable = _build_cache_keys(words)
        slots = self._probe(keys)
        entries = self._slots[slots]
        misses = np.flatnonzero(entries == 0)
        entries[misses] = self._append(keys[misses], encode(words.take(misses)))
        # When new words collide on a slot, only one is cached. The others miss again on their next lookup.
        misses = misses[is_cacheable[misses]]
        self._slots[slots[misses]] = entries[misses]
        return to_list_array(self._bounds[: self._count + 1], self._ids).take(entries)

    def _probe(self, keys: np.ndarray) -> np.ndarray:
        """Find each key's slot by linear probing, or the first empty slot if the key is absent."""
        hashes = np.zeros(len(keys), np.uint64)
        for chunk in keys.view(np.uint64).reshape(-1, _KEY_BYTES // 8).T:
            hashes = mix64(hashes + chunk)
        slots = (hashes % np.uint64(len(self._slots))).view(np.int64)
        pending = np.arange(len(keys))
        while len(pending):
            entries = self._slots.take(slots[pending])
            pending = pending[
                (entries > 0) & (self._keys.take(entries) != keys.take(pending))
            ]
            slots[pending] = (slots[pending] + 1) % len(self._slots)
        return slots

    def _append(self, keys: np.ndarray, ids: pa.ListArray) -> np.ndarray:
        first_entry = self._count
        id_offset = self._bounds[self._count]
        self._keys = _write_to_buffer(self._keys, first_entry, keys)
        self._bounds = _write_to_buffer(
            self._bounds,
            first_entry + 1,
            id_offset + np.cumsum(ids.value_lengths().to_numpy()),
        )
        self._ids = _write_to_buffer(self._ids, id_offset, ids.flatten().to_numpy())
        self._count += len(keys)
        return np.arange(first_entry, self._count)

    def _make_room(self) -> None:
        """Evict the newest entries until the cache fits within its size limit.

        An entry's probe sequence only passes through older entries, so the remaining ones stay reachable.
        """
        previous_count = self._count
        while (
            self._count > 1
            and (_KEY_BYTES + 4) * self._count + 4 * int(self._bounds[self._count])
            > self._max_bytes
        ):
            self._count //= 2
        if self._count < previous_count:
            self._slots *= self._slots < self._count


def _build_cache_keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's fixed-width key and whether it is padded. Only padded keys uniquely identify a word."""
    data, offsets = get_bytes_and_offsets(words)
    lengths = np.diff(offsets)
    sliding_windows = np.ndarray(
        len(data) + 1, _KEY_DTYPE, np.pad(data, (0, _KEY_BYTES)), strides=1
    )
    keys = (
        sliding_windows[offsets[:-1]].view(np.uint64)
        | _PADDING_MASKS.take(lengths, axis=0, mode="clip").ravel()
    )
    return keys.view(_KEY_DTYPE), lengths < _KEY_BYTES


def _write_to_buffer(buffer: np.ndarray, offset: int, values: np.ndarray) -> np.ndarray:
    """Write `values` at `offset` and return the buffer, reallocating it if it is too small."""
    if offset + len(values) > len(buffer):
        buffer, existing = (
            np.empty(2 * offset + len(values), buffer.dtype),
            buffer[:offset],
        )
        buffer[:offset] = existing
    buffer[offset : offset + len(values)] = values
    return buffer
