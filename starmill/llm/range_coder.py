"""An adaptive context-mixing range coder for one block of token ids.

The next-token distribution mixes three predictors: the token frequencies so far (order 0), the usual successor of
the previous token (order 1) and the usual successor of the previous two (order 2). The mixing weights are learnt
from each predictor's hit rate at each confidence level.

A block is split into lanes that advance in lockstep, each with its own coder state and all sharing one model, so
each step is a few vectorised operations. The model and coders are reset for each block and use integer arithmetic,
so blocks can be decoded independently on any platform.
"""

from __future__ import annotations

import numpy as np

MAX_IDS = 1 << 19

# Avoid a power-of-two stride, which would make all lanes compete for the same CPU cache lines.
_IDS_PER_LANE = 500
_FREQUENCY_BITS = 20
_WEIGHT_BITS = 10
_TOTAL_WEIGHT = 1 << _WEIGHT_BITS
_PROBABILITY_BITS = np.uint64(_FREQUENCY_BITS + _WEIGHT_BITS)
_PAIR_SLOTS = 1 << 18
_WORD_BITS = np.uint64(32)
_WORD = np.uint64(1 << 32)
_FULL_RANGE = np.uint64((1 << 64) - 1)
# One set of weights per combination of order-1 confidence, order-2 confidence and whether the predictions agree.
_NUM_MIXER_CONTEXTS = 4 * 4 * 2
# Prior pseudocounts for which predictor is correct: neither, order 1 only, order 2 only, both.
_PRIOR_OUTCOMES = np.array([8, 1, 1, 0])
_WEIGHT_UPDATE_INTERVAL = 4
# Rebuild the order-0 distribution each time the number of observations quadruples.
_RECOUNT_STEPS = (1, 4, 16, 64, 256)


class _SuccessorTable:
    """Tracks the most common recent successor id of each context by majority vote.

    Each slot packs the id above a two-bit saturating confidence counter, which is incremented on a hit and
    decremented on a miss. A miss at zero confidence replaces the id.
    """

    def __init__(self, n_contexts: int):
        self._slots = np.zeros(n_contexts, np.int32)

    def predict(self, contexts: np.ndarray) -> None:
        self._contexts, entries = contexts, self._slots[contexts]
        self.ids, self.confidence = entries >> 2, entries.astype(np.int8) & 3

    def learn(self, ids: np.ndarray) -> np.ndarray:
        """Update the table and return 1 for each correct prediction. If lanes share a context, the last write wins."""
        is_hit = ids == self.ids
        retain_id = is_hit | (self.confidence > 0)
        confidence = (
            self.confidence
            + (is_hit & (self.confidence < 3)).view(np.int8)
            - (retain_id ^ is_hit).view(np.int8)
        )
        self._slots[self._contexts] = (
            ids + (self.ids - ids) * retain_id
        ) << 2 | confidence
        return is_hit.view(np.int8)


class _MixtureModel:
    """Adaptive context-mixing model. At each step, call `predict`, then `interval` or `locate`, then `learn`.

    Index arrays are 64-bit and all other arrays use the narrowest possible dtype, which halves the runtime.
    """

    def __init__(self, vocab_size: int, n_lanes: int):
        self._counts = np.zeros(vocab_size, np.int64)
        self._order1 = _SuccessorTable(vocab_size)
        self._order2 = _SuccessorTable(_PAIR_SLOTS)
        self._outcomes = np.zeros((_NUM_MIXER_CONTEXTS, 4), np.int64)
        self._last = self._second_last = np.zeros(n_lanes, np.int64)
        self._steps = 0
        self._recount()
        self._reweigh()

    def _recount(self) -> None:
        remaining_mass = (1 << _FREQUENCY_BITS) - len(self._counts)
        smoothed_counts = 16 * self._counts + 1
        self._widths = (
            1 + smoothed_counts * remaining_mass // smoothed_counts.sum()
        ).astype(np.int32)
        self._starts = np.cumsum(self._widths, dtype=np.int32) - self._widths
        self._id_at = None

    def _reweigh(self) -> None:
        """Recompute the mixing weights from the outcome counts, then halve the counts to favour recent outcomes."""
        outcomes = self._outcomes + _PRIOR_OUTCOMES
        _, only_order1, only_order2, both_orders = outcomes.T
        weights = (
            np.stack([only_order1, only_order2 + both_orders])
            * (_TOTAL_WEIGHT - 1)
            // outcomes.sum(axis=1)
        )
        self._weights = (weights[0] << _WEIGHT_BITS | weights[1]).astype(np.int32)
        self._outcomes >>= 1

    def predict(self) -> None:
        order1, order2 = self._order1, self._order2
        order1.predict(self._last)
        order2.predict(
            ((self._second_last * 0x9E3779B1 >> 14) + self._last) & (_PAIR_SLOTS - 1)
        )
        self._situations = (
            order1.confidence
            + 4 * order2.confidence
            + 16 * (order1.ids == order2.ids).view(np.int8)
        )
        weights = self._weights[self._situations.astype(np.int64)]
        weight1 = weights >> _WEIGHT_BITS
        weight2 = weights & (_TOTAL_WEIGHT - 1)
        self._scale = _TOTAL_WEIGHT - weight1 - weight2
        self._mass1, self._mass2 = (
            weight1 << _FREQUENCY_BITS,
            weight2 << _FREQUENCY_BITS,
        )

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of each id's interval in the cumulative mixture distribution."""
        start = self._scale * self._starts[ids]
        width = self._scale * self._widths[ids]
        ids_int32 = ids.astype(np.int32)
        for predicted_ids, mass in (
            (self._order1.ids, self._mass1),
            (self._order2.ids, self._mass2),
        ):
            start += mass * (predicted_ids < ids_int32)
            width += mass * (predicted_ids == ids_int32)
        return start.astype(np.uint64), width.astype(np.uint64)

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the ids whose intervals contain `points`.

        Subtracts the probability mass of the order-1 and order-2 predictions, then looks up the order-0 table.
        """
        if self._id_at is None:
            all_ids = np.arange(
                len(self._widths), dtype=np.min_scalar_type(len(self._widths))
            )
            self._id_at = np.repeat(all_ids, self._widths)
        ids1, ids2 = self._order1.ids, self._order2.ids
        start1 = self._scale * self._starts[ids1.astype(np.int64)] + self._mass2 * (
            ids2 < ids1
        )
        start2 = self._scale * self._starts[ids2.astype(np.int64)] + self._mass1 * (
            ids1 <= ids2
        )
        order0_points = points - np.minimum(
            np.maximum(points, start1) - start1, self._mass1
        )
        order0_points -= np.minimum(np.maximum(points, start2) - start2, self._mass2)
        # Both operands are far below 2 ** 53, so truncating the float64 quotient matches exact integer division.
        return self._id_at[(order0_points / self._scale).astype(np.int64)].astype(
            np.int64
        )

    def learn(self, ids: np.ndarray) -> None:
        ids_int32 = ids.astype(np.int32)
        hits1 = self._order1.learn(ids_int32)
        hits2 = self._order2.learn(ids_int32)
        self._second_last, self._last = self._last, ids
        self._steps += 1
        if self._steps <= _RECOUNT_STEPS[-1]:
            np.add.at(self._counts, ids, 1)
        if self._steps in _RECOUNT_STEPS:
            self._recount()
        if self._steps % _WEIGHT_UPDATE_INTERVAL == 0:
            outcomes = np.bincount(
                4 * self._situations + hits1 + 2 * hits2, minlength=self._outcomes.size
            )
            self._outcomes += _WEIGHT_UPDATE_INTERVAL * outcomes.reshape(
                self._outcomes.shape
            )
            self._reweigh()


def _compute_lane_shape(n_tokens: int) -> tuple[int, int]:
    n_lanes = max(-(-n_tokens // _IDS_PER_LANE), 1)
    return n_lanes, -(-n_tokens // n_lanes)


def encode(ids: np.ndarray, vocab_size: int) -> bytes:
    """Encode token ids below `vocab_size` as a header of per-lane word counts followed by each lane's 32-bit words."""
    if vocab_size > MAX_IDS or ids.max(initial=0) >= vocab_size:
        raise ValueError(
            f"ids must be below their limit of {vocab_size}, which may be {MAX_IDS} at most"
        )
    n_lanes, n_steps = _compute_lane_shape(len(ids))
    ids_by_step = np.ascontiguousarray(
        np.pad(ids, (0, n_lanes * n_steps - len(ids))).reshape(n_lanes, n_steps).T
    )
    model = _MixtureModel(vocab_size, n_lanes)
    low = np.zeros(n_lanes, np.uint64)
    range_size = np.full(n_lanes, _FULL_RANGE)
    # Each step emits at most one word per lane. The 64-bit slots hold carries, which are propagated at the end.
    words = np.zeros((n_steps + 2) * n_lanes, np.uint64)
    cursors = np.arange(n_lanes)
    for row in ids_by_step:
        step_ids = row.astype(np.int64)
        model.predict()
        start, width = model.interval(step_ids)
        model.learn(step_ids)
        unit = range_size >> _PROBABILITY_BITS
        start *= unit
        low += start
        range_size = unit * width
        words[cursors[np.flatnonzero(low < start)] - n_lanes] += np.uint64(1)
        renorm_lanes = np.flatnonzero(range_size < _WORD)
        renorm_low = low[renorm_lanes]
        renorm_cursors = cursors[renorm_lanes]
        words[renorm_cursors] = renorm_low >> _WORD_BITS
        cursors[renorm_lanes], low[renorm_lanes] = (
            renorm_cursors + n_lanes,
            renorm_low << _WORD_BITS,
        )
        range_size[renorm_lanes] <<= _WORD_BITS
    words[cursors], words[cursors + n_lanes] = low >> _WORD_BITS, low % _WORD
    lengths = cursors // n_lanes + 2
    words = words.reshape(-1, n_lanes)[: lengths.max()].T[
        np.arange(lengths.max()) < lengths[:, None]
    ]
    while len(carry_indices := np.flatnonzero(words >= _WORD)):
        words[carry_indices] -= _WORD
        words[carry_indices - 1] += np.uint64(1)
    return lengths.astype("<u2").tobytes() + words.astype("<u4").tobytes()


def decode(encoded: bytes, n_tokens: int, vocab_size: int) -> np.ndarray:
    """Decode `n_tokens` ids from the output of `encode`, as little-endian unsigned 32-bit integers."""
    n_lanes, n_steps = _compute_lane_shape(n_tokens)
    lengths = np.frombuffer(encoded, "<u2", n_lanes).astype(np.int64)
    words = np.frombuffer(encoded, "<u4", offset=2 * n_lanes).astype(np.uint64)
    cursors = np.cumsum(lengths) - lengths + 2
    model = _MixtureModel(vocab_size, n_lanes)
    code_offset = words[cursors - 2] << _WORD_BITS | words[cursors - 1]
    range_size = np.full(n_lanes, _FULL_RANGE)
    ids_by_step = np.empty((n_steps, n_lanes), "<u4")
    for row in ids_by_step:
        model.predict()
        unit = range_size >> _PROBABILITY_BITS
        row[:] = step_ids = model.locate((code_offset // unit).astype(np.int32))
        start, width = model.interval(step_ids)
        model.learn(step_ids)
        code_offset -= unit * start
        range_size = unit * width
        renorm_lanes = np.flatnonzero(range_size < _WORD)
        renorm_cursors = cursors[renorm_lanes]
        code_offset[renorm_lanes] = (
            code_offset[renorm_lanes] << _WORD_BITS | words[renorm_cursors]
        )
        cursors[renorm_lanes] = renorm_cursors + 1
        range_size[renorm_lanes] <<= _WORD_BITS
    return ids_by_step.T.ravel()[:n_tokens]
