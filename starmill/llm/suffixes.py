"""Executor-side helpers for finding duplicate substrings: split bytes into anchor runs and sort a bucket's suffixes."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from starmill.llm.arrays import mix64, spread

# Three symbols can be packed into one sort key if each is below this value.
_MAX_PACKED_ALPHABET_SIZE = 1 << 21
_CHUNK_SIZE = 1 << 15
_BYTE_HASHES = mix64(np.arange(256, dtype=np.uint64))
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
# Consecutive runs with the same anchor, as in "aaaa...", are merged up to about this many windows.
_MERGED_WINDOWS = 256


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array with DC3, using the difference cover {1, 2} modulo 3 (Kärkkäinen and Sanders, 2003).

    `symbols` must be positive integers.
    """
    n = len(symbols)
    if n < 2:
        return np.arange(n)
    text = np.concatenate([symbols, np.zeros(3, np.int64)])
    # A suffix's class is its position modulo 3. Class 1 must end with a triple that includes padding, so that
    # comparisons of its ranks never continue into those of class 2.
    sample = np.concatenate([np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)])

    # Sort and rank the sampled triples. If there are ties, recurse on the sequence of ranks.
    radix = int(text.max()) + 1
    pairs = text.take(sample) * radix + text.take(sample + 1)
    order, triple_ranks = _sort_and_rank(
        (pairs if radix <= _MAX_PACKED_ALPHABET_SIZE else _sort_and_rank(pairs)[1])
        * radix
        + text.take(sample + 2)
    )
    if triple_ranks[order[-1]] < len(triple_ranks):
        order = build_suffix_array(triple_ranks)
    sorted_sample = sample.take(order)[int(n % 3 == 1) :]
    rank = np.zeros(n + 3, np.int64)
    rank[sorted_sample] = np.arange(1, len(sorted_sample) + 1)

    def build_sort_keys(starts: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        return text.take(starts) * (n + 1) + ranks.take(starts + 1)

    # A class 0 or 1 suffix is one symbol plus a sampled suffix. Use that key to sort class 0 and merge it with class 1.
    class0 = np.arange(0, n, 3)
    class0 = class0.take(np.argsort(build_sort_keys(class0, rank)))
    is_class1 = sorted_sample % 3 == 1
    class1 = sorted_sample[is_class1]
    class2 = sorted_sample[~is_class1]
    insert_positions = np.searchsorted(
        build_sort_keys(class1, rank), build_sort_keys(class0, rank)
    )
    # A class 0 or 2 suffix is one symbol plus a suffix in that merged order, which ranks class 0 against class 2.
    rank[np.insert(class1, insert_positions, class0)] = np.arange(
        1, len(class1) + len(class0) + 1
    )
    insert_positions += np.searchsorted(
        build_sort_keys(class2, rank), build_sort_keys(class0, rank)
    )
    return np.insert(sorted_sample, insert_positions, class0)


def _sort_and_rank(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort `keys` and each key's 1-based dense rank."""
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(np.diff(keys.take(order), prepend=-1) != 0)
    return order, ranks


def find_duplicate_windows(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the start positions whose `length`-byte window lies within one string and occurs elsewhere."""
    is_window = np.zeros(len(data), bool)
    is_duplicate = np.zeros(len(data), bool)
    is_window[spread(offsets[:-1], np.maximum(np.diff(offsets) - length + 1, 0))] = True
    if not is_window.any():
        return is_duplicate
    starts = build_suffix_array(data.astype(np.int64) + 1)
    starts = starts[is_window[starts]]
    windows = sliding_window_view(data, length)
    # Identical windows are now adjacent. Most adjacent pairs differ in their last byte, so check that first to
    # avoid a full comparison.
    last_bytes = data.take(starts + length - 1)
    candidates = np.flatnonzero(last_bytes[:-1] == last_bytes[1:])
    for chunk_start in range(0, len(candidates), _CHUNK_SIZE):
        left, right = (
            starts.take(candidates[chunk_start : chunk_start + _CHUNK_SIZE] + step)
            for step in (0, 1)
        )
        is_equal = (windows[left] == windows[right]).all(axis=1)
        is_duplicate[left[is_equal]] = is_duplicate[right[is_equal]] = True
    return is_duplicate


def compute_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, length: int, n_candidates: int
) -> dict[str, np.ndarray]:
    """Group each string's `length`-byte windows into runs that share an anchor.

    A window's anchor is its minimizer: the minimum hash among its `n_candidates` equal-length substrings. Identical
    windows therefore have the same anchor regardless of position. For each run, returns `owner` (the string index),
    `anchor`, `start` (the offset in the string), the number of `windows`, and `uses` (the number of anchor
    occurrences selected within the run).
    """
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.int64)]
    for chunk_start in range(0, len(data) - length + 1, _CHUNK_SIZE):
        hashes = _hash_substrings(
            data[chunk_start : chunk_start + _CHUNK_SIZE + length - 1],
            length - n_candidates + 1,
        )
        minimizers = _sliding_minimum(
            hashes & ~_LOW_32_BITS_MASK | np.arange(len(hashes), dtype=np.uint64),
            n_candidates,
        )
        is_start = np.ones(len(minimizers), bool)
        is_start[1:] = minimizers[1:] != minimizers[:-1]
        is_start[
            offsets[
                slice(
                    *np.searchsorted(
                        offsets, [chunk_start, chunk_start + len(minimizers)]
                    )
                )
            ]
            - chunk_start
        ] = True
        run_starts = np.flatnonzero(is_start)
        starts.append(chunk_start + run_starts)
        anchors.append(
            hashes[minimizers[run_starts] & _LOW_32_BITS_MASK].view(np.int64)
        )
    start, anchor = np.concatenate(starts), np.concatenate(anchors)
    row_indices = np.searchsorted(offsets, start, "right") - 1
    n_windows = (
        np.minimum(
            np.append(start[1:], len(data)), offsets[row_indices + 1] - length + 1
        )
        - start
    )
    row_indices, anchor, start, n_windows = (
        values[n_windows > 0]
        for values in (row_indices, anchor, start - offsets[row_indices], n_windows)
    )

    is_new_run = np.ones(len(start), bool)
    is_new_run[1:] = (
        (anchor[1:] != anchor[:-1])
        | (np.diff(row_indices) != 0)
        | (np.diff(start // _MERGED_WINDOWS) != 0)
    )
    first_indices = np.flatnonzero(is_new_run)
    return {
        "owner": row_indices[first_indices],
        "anchor": anchor[first_indices],
        "start": start[first_indices].astype(np.int32),
        "windows": np.add.reduceat(n_windows, first_indices).astype(np.int32),
        "uses": np.diff(first_indices, append=len(start)).astype(np.int32),
    }


def _hash_substrings(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every `width`-byte substring by combining the hashes of its two, possibly overlapping, halves."""
    hashes, current_width = _BYTE_HASHES.take(data), 1
    while current_width < width:
        step = min(current_width, width - current_width)
        combined = hashes[:-step] * _HASH_MULTIPLIER
        combined ^= combined >> np.uint64(29)
        combined += hashes[step:]
        hashes = combined
        current_width = current_width + step
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
