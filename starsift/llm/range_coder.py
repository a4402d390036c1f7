"""An adaptive context-mixing range coder for one block of token ids.

Three models predict each id. The order-0 model tracks the frequency of every id seen so far. The
order-1 and order-2 models each predict, with a confidence, the majority successor of the previous
one or two ids. The models are mixed linearly, with weights learned from their hit rates for each
combination of confidences, and the mixture drives a 64-bit range coder (Martin 1979).

A block is split into lanes, which are coded in parallel with vectorized operations and update one
shared model. All arithmetic uses integers, so decoding is deterministic across machines. No state
is carried between blocks.
"""

import numpy as np

from starsift.session import register_pickle_by_value

register_pickle_by_value(__name__)

IDS_PER_LANE = 256
_FREQUENCY_BITS, _WEIGHT_BITS = 20, 10
# Every id needs a frequency of at least 1. This cap leaves at least half the total for learned counts.
MAX_VOCAB_SIZE = 1 << _FREQUENCY_BITS - 1

_TOTAL_BITS = _FREQUENCY_BITS + _WEIGHT_BITS
_CONFIDENCE_BITS = 3
_MAX_CONFIDENCE = (1 << _CONFIDENCE_BITS) - 1
_NUM_STATES = 2 << 2 * _CONFIDENCE_BITS
_PAIR_SLOTS = 1 << 18
_PAIR_MULTIPLIER = 162_013
_FULL_RANGE = np.uint64(2**64 - 1)
# The mixing weights converge quickly, so after warm-up they are only updated at this step interval.
_MIXER_PERIOD = 7


class _MajorityVotePredictor:
    """Tracks each context's running majority-vote id and its margin, packed into one integer.

    If several lanes share a context in one step, only the last lane's vote counts. The high 32 bits
    of an entry hold a sequence number, so the maximum entry is the latest regardless of write order.
    """

    def __init__(self, n_contexts: int, n_lanes: int):
        self._table = np.zeros(n_contexts, np.uint64)
        self._turns = np.arange(n_lanes, dtype=np.uint64) << 32

    def predict(self, contexts: np.ndarray) -> None:
        self._contexts, self._entries = contexts, self._table.take(contexts).astype(
            np.int32
        )
        self.guess, self.confidence = (
            self._entries >> _CONFIDENCE_BITS,
            self._entries & _MAX_CONFIDENCE,
        )

    def learn(self, replacements: np.ndarray, hits: np.ndarray) -> None:
        misses = ~hits
        votes = (hits & (self.confidence < _MAX_CONFIDENCE)).view(
            np.int8
        ) - misses.view(np.int8)
        entries = self._entries + votes
        entries += (misses & (self.confidence <= 1)) * (replacements - entries)
        self._turns += len(entries) << 32
        np.maximum.at(
            self._table, self._contexts, self._turns | entries.view(np.uint32)
        )


class _MixtureModel:
    """Models each lane's next-id distribution as intervals that partition ``2 ** _TOTAL_BITS``.

    An id's interval width is its order-0 frequency times the order-0 weight, plus the full
    probability mass of each higher-order model that predicts it.
    """

    def __init__(self, vocab_size: int, n_lanes: int):
        self._first = _MajorityVotePredictor(vocab_size, n_lanes)
        self._second = _MajorityVotePredictor(_PAIR_SLOTS, n_lanes)
        self._last = self._pair = np.zeros(n_lanes, np.int32)
        self._steps, self._uncounted = 0, []
        self._counts = np.zeros(vocab_size, np.int64)
        self._credits = np.tile([8, 1, 1], (_NUM_STATES, 1))
        self._rescale()
        self._reweigh()

    def predict(self) -> None:
        """Mix the three models' predictions for the next id in each lane."""
        order1, order2 = self._first, self._second
        order1.predict(self._last.astype(np.intp))
        order2.predict(self._pair.astype(np.intp))
        confidences = order1.confidence << _CONFIDENCE_BITS | order2.confidence
        self._states = confidences << 1 | (order1.guess == order2.guess)
        packed_weights = self._weights.take(self._states)
        order1_weight = packed_weights & (1 << _WEIGHT_BITS) - 1
        order2_weight = packed_weights >> _WEIGHT_BITS
        self._weight = (1 << _WEIGHT_BITS) - order1_weight - order2_weight
        self._first_mass = order1_weight << _FREQUENCY_BITS
        self._second_mass = order2_weight << _FREQUENCY_BITS

    def ids_at(self, targets: np.ndarray) -> np.ndarray:
        """Return the id whose interval contains each lane's target cumulative frequency."""
        if self._owners is None:
            ids = np.arange(
                len(self._counts), dtype=np.min_scalar_type(len(self._counts))
            )
            self._owners = ids.repeat(self._frequencies)
        order1_ids = self._first.guess
        order2_ids = self._second.guess
        order1_offset = targets - self._weight * self._below.take(order1_ids)
        order1_offset -= self._second_mass * (order2_ids < order1_ids)
        order2_offset = targets - self._weight * self._below.take(order2_ids)
        order2_offset -= self._first_mass * (order1_ids <= order2_ids)
        targets = targets - np.minimum(np.maximum(order1_offset, 0), self._first_mass)
        targets -= np.minimum(np.maximum(order2_offset, 0), self._second_mass)
        return self._owners.take(
            targets.view(np.uint32) // self._weight.view(np.uint32)
        )

    def observe(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute each id's interval start and width, then update the model with the ids."""
        order1_ids = self._first.guess
        order2_ids = self._second.guess
        indices = ids.astype(np.intp)
        order1_hits = order1_ids == ids
        order2_hits = order2_ids == ids
        starts = self._weight * self._below.take(indices)
        starts += self._first_mass * (order1_ids < ids) + self._second_mass * (
            order2_ids < ids
        )
        widths = self._weight * self._frequencies.take(indices)
        widths += self._first_mass * order1_hits + self._second_mass * order2_hits
        self._learn(ids, order1_hits, order2_hits)
        return starts.astype(np.uint64), widths.astype(np.uint64)

    def _learn(
        self, ids: np.ndarray, order1_hits: np.ndarray, order2_hits: np.ndarray
    ) -> None:
        replacements = ids << _CONFIDENCE_BITS | 1
        self._first.learn(replacements, order1_hits)
        self._second.learn(replacements, order2_hits)
        self._last, self._pair = ids, (self._last * _PAIR_MULTIPLIER + ids) & (
            _PAIR_SLOTS - 1
        )
        self._steps += 1
        if self._steps < _MIXER_PERIOD or self._steps % _MIXER_PERIOD == 0:
            best_orders = (order1_hits | order2_hits).view(np.int8) + order2_hits.view(
                np.int8
            )
            hit_counts = np.bincount(
                3 * self._states + best_orders, minlength=3 * _NUM_STATES
            )
            self._credits += hit_counts.reshape(-1, 3)
            self._reweigh()
        # Refresh the order-0 frequencies each time the number of observed ids doubles.
        self._uncounted.append(ids)
        if self._steps.bit_count() == 1 and self._steps < IDS_PER_LANE:
            pending_ids, self._uncounted = np.concatenate(self._uncounted), []
            self._counts += np.bincount(pending_ids, minlength=len(self._counts))
            self._rescale()

    def _reweigh(self) -> None:
        weights = (
            self._credits
            * ((1 << _WEIGHT_BITS) - 1)
            // self._credits.sum(1, keepdims=True)
        )
        self._weights = (weights[:, 2] << _WEIGHT_BITS | weights[:, 1]).astype(np.int32)

    def _rescale(self) -> None:
        total = 1 << _FREQUENCY_BITS
        vocab_size = len(self._counts)
        # Good-Turing-style smoothing: ids seen once estimate the mass to reserve for unseen ids.
        smoothed_total = self._counts.sum() + np.count_nonzero(self._counts == 1) + 1
        scaled_counts = self._counts * (total - vocab_size) // smoothed_total
        self._frequencies = (
            scaled_counts + (total - scaled_counts.sum()) // vocab_size
        ).astype(np.int32)
        self._below = self._frequencies.cumsum(dtype=np.int32) - self._frequencies
        self._owners = None


def encode_ids(ids: np.ndarray, vocab_size: int) -> bytes:
    """Encode ids below `vocab_size` as 64 bits per lane, followed by 32-bit words in decoding order.

    A lane's code is the lower bound of its final interval, which is the sum of every step's
    increment. The sum is accumulated in reverse, so a carry never propagates into an emitted word.
    """
    if not 0 < vocab_size <= MAX_VOCAB_SIZE or ids.max(initial=0) >= vocab_size:
        raise ValueError(
            f"ids must be below their number, {vocab_size}, and that at most {MAX_VOCAB_SIZE}"
        )
    n_lanes, n_steps = _lane_layout(len(ids))
    padded = np.zeros(n_lanes * n_steps, np.int32)
    padded[: len(ids)] = ids
    model = _MixtureModel(vocab_size, n_lanes)
    ranges = np.full(n_lanes, _FULL_RANGE)
    updates = []
    for step_ids in np.ascontiguousarray(padded.reshape(n_lanes, n_steps).T):
        model.predict()
        starts, widths = model.observe(step_ids)
        scales = ranges >> _TOTAL_BITS
        ranges = scales * widths
        updates.append((scales * starts, _renormalize(ranges)))

    lows, words = np.zeros(n_lanes, np.uint64), []
    for increment, shifted_lanes in reversed(updates):
        low = lows[shifted_lanes]
        words.append(low.astype("<u4"))
        lows[shifted_lanes] = low >> 32
        lows += increment
    return b"".join([lows.astype("<u8"), *reversed(words)])


def decode_ids(encoded: bytes, count: int, vocab_size: int) -> np.ndarray:
    """Decode `count` ids from the output of `encode_ids`."""
    n_lanes, n_steps = _lane_layout(count)
    code_offsets = np.frombuffer(encoded, "<u8", n_lanes).astype(np.uint64)
    words = np.frombuffer(encoded, "<u4", offset=8 * n_lanes)
    model = _MixtureModel(vocab_size, n_lanes)
    ranges = np.full(n_lanes, _FULL_RANGE)
    ids = np.empty((n_steps, n_lanes), np.int32)
    for step_ids in ids:
        model.predict()
        scales = ranges >> _TOTAL_BITS
        step_ids[:] = model.ids_at((code_offsets // scales).astype(np.int32))
        starts, widths = model.observe(step_ids)
        code_offsets -= scales * starts
        ranges = scales * widths
        shifted_lanes = _renormalize(ranges)
        code_offsets[shifted_lanes] = (
            code_offsets[shifted_lanes] << 32 | words[: len(shifted_lanes)]
        )
        words = words[len(shifted_lanes) :]
    return ids.T.astype("<u4", order="C").ravel()[:count]


def _lane_layout(count: int) -> tuple[int, int]:
    """Return the number of lanes and the number of ids per lane."""
    n_lanes = max(1, -(-count // IDS_PER_LANE))
    return n_lanes, -(-count // n_lanes)


def _renormalize(ranges: np.ndarray) -> np.ndarray:
    """Left-shift ranges below ``2 ** 32`` by one word, in place, and return their lane indices."""
    narrow_lanes = np.flatnonzero(ranges < 1 << 32)
    ranges[narrow_lanes] <<= 32
    return narrow_lanes
