"""Predict the next token id by interpolating order-0, order-1 and order-2 context models.

The most frequent ids form the *head* and the rest the *tail*. Each frequent context of order 1 or 2 keeps a count
per head id and a single count for the tail. These counts are interpolated with the lower-order prediction, whose
weight grows with the number of distinct ids seen in the context (Witten and Bell, 1991). Rarer contexts back off
to the lower order. The tail's probability mass is split by order-0 counts, and every id gets a nonzero share.

Probabilities are integer intervals, found by table lookup rather than search. All arithmetic is exact,
so data encoded on one machine decodes identically on any other.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

from recordferry.llm.arrays import lengths_to_offsets

MAX_ID_BITS = 21
# A context's intervals sum to 2**INTERVAL_BITS. The tail comes first, and the head gets the rest in whole slots.
INTERVAL_BITS, SLOT_BITS = 25, 12
SLOTS = 2 ** (INTERVAL_BITS - SLOT_BITS)
# Within a context, all tail ids share a single rank that follows the head ranks.
HEAD_IDS = 511
RANKS = HEAD_IDS + 1
# Maximum number of contexts per order that get their own counts, and the minimum occurrences to qualify.
CONTEXTS, LEAST_VISITS = 512, 16
# Fixed-point total of each prediction's probabilities during interpolation.
PROBABILITY_SCALE = 2**20


def _top_count_indices(counts: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` largest counts, largest first, breaking ties by index."""
    return np.sort(-counts << 32 | np.arange(len(counts)))[:k] & 2**32 - 1


def _mix_order_predictions(
    contexts: np.ndarray,
    ranks: np.ndarray,
    context_rows: np.ndarray,
    predictions: np.ndarray,
) -> np.ndarray:
    """Append interpolated predictions for the next order, given ``contexts`` and the ``ranks`` that followed them.

    ``context_rows`` maps each context to its lower-order prediction and is updated in place to point to the new rows.
    """
    context_counts = np.bincount(contexts.ravel())
    frequent = np.flatnonzero(context_counts >= LEAST_VISITS)
    top_contexts = frequent[_top_count_indices(context_counts[frequent], CONTEXTS)]
    offsets = np.full(len(context_rows), len(top_contexts) * RANKS, np.int32)
    offsets[top_contexts] = np.arange(len(top_contexts)) * RANKS
    counts = np.bincount(
        (offsets.take(contexts) + ranks).ravel(),
        minlength=(len(top_contexts) + 1) * RANKS,
    )
    counts = counts.reshape(-1, RANKS)[:-1]

    backoff_weights = np.count_nonzero(counts, axis=1, keepdims=True)
    scale = 2**40 // (context_counts[top_contexts, None] + backoff_weights)
    interpolated = (
        counts * PROBABILITY_SCALE
        + backoff_weights * predictions[context_rows[top_contexts]]
    ) * scale >> 40
    context_rows[top_contexts] = len(predictions) + np.arange(len(top_contexts))
    return np.vstack([predictions, interpolated])


class ContextMixture:
    """A next-token model for ids below ``2**id_bits``, fitted on the ids in ``history`` (indexed by step and lane)."""

    def __init__(self, history: np.ndarray, id_bits: int):
        counts = np.bincount(history.ravel(), minlength=max(2**id_bits, RANKS))
        self._head = _top_count_indices(counts, HEAD_IDS)
        self.ranks = np.full(len(counts), HEAD_IDS, np.int32)
        self.ranks[self._head] = np.arange(HEAD_IDS)
        self._tail_bits = min(max(id_bits, 16) + 3, INTERVAL_BITS - 2)

        ranks = self.ranks.take(history)
        order_0 = np.append(
            counts[self._head], history.size - counts[self._head].sum() + RANKS
        )
        predictions = order_0[None] * PROBABILITY_SCALE // order_0.sum()
        context_rows = np.zeros(RANKS, np.int32)
        predictions = _mix_order_predictions(
            ranks[:-1], ranks[1:], context_rows, predictions
        )
        self._rows = np.tile(context_rows, RANKS)
        self._divide_slots(
            _mix_order_predictions(
                ranks[:-2] * RANKS + ranks[1:-1], ranks[2:], self._rows, predictions
            )
        )
        self._divide_tail(counts)

    def _divide_slots(self, predictions: np.ndarray) -> None:
        """Quantize each prediction into a scale factor for the tail intervals and slot boundaries for the head."""
        slots_per_factor = 2 ** (self._tail_bits - SLOT_BITS)
        rounded_factors = (
            2 * SLOTS // slots_per_factor * predictions[:, -1:] // PROBABILITY_SCALE + 1
        ) // 2
        factors = np.clip(rounded_factors, 1, (SLOTS - HEAD_IDS) // slots_per_factor)
        edges = factors * slots_per_factor + np.arange(RANKS)
        cumulative = (predictions[:, :-1] + 1).cumsum(axis=1)
        edges[:, 1:] += (
            cumulative * ((SLOTS - edges[:, -1:] << 32) // cumulative[:, -1:]) >> 32
        )
        edges[:, -1] = SLOTS
        self._factors, self._edges = factors.ravel().astype(np.int32), edges.astype(
            np.int32
        )
        # Pack the start slot and slot count into one integer. Both are zero for the tail rank.
        self._slots = np.pad(
            self._edges[:, :-1] << 16 | np.diff(self._edges), ((0, 0), (0, 1))
        )

    def _divide_tail(self, counts: np.ndarray) -> None:
        in_tail = self.ranks == HEAD_IDS
        # Estimate the mass of unseen ids from the number of ids seen exactly once (Good-Turing).
        unseen_mass = np.count_nonzero(counts == 1) + 1
        min_width = max(
            2**self._tail_bits
            * unseen_mass
            // (counts @ in_tail + unseen_mass)
            // len(counts),
            1,
        )
        cumulative = lengths_to_offsets(
            counts * in_tail if counts @ in_tail else in_tail
        )
        edges = (
            min_width * lengths_to_offsets(in_tail)
            + cumulative
            * (2**self._tail_bits - min_width * in_tail.sum())
            // cumulative[-1]
        )
        self._tail_starts, self._tail_widths = (edges[:-1] * in_tail).astype(
            np.int32
        ), np.diff(edges).astype(np.int32)

    def predict(self, second_last: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Return the prediction row for each context, given the ranks of its last two ids."""
        return self._rows.take(second_last * RANKS + last)

    def intervals(
        self, prediction_rows: np.ndarray, ids: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of each id's interval, given its prediction row and rank."""
        slots = self._slots.take(prediction_rows * RANKS + ranks)
        in_tail = np.flatnonzero(ranks == HEAD_IDS)
        starts = slots >> 16 << SLOT_BITS
        widths = (slots & 0xFFFF) << SLOT_BITS
        factors = self._factors.take(prediction_rows[in_tail])
        tail_ids = ids[in_tail]
        starts[in_tail], widths[in_tail] = (
            factors * self._tail_starts[tail_ids],
            factors * self._tail_widths[tail_ids],
        )
        return starts, widths

    @cached_property
    def _slot_owners(self) -> np.ndarray:
        ranks = np.tile(np.roll(np.arange(RANKS, dtype=np.int16), 1), len(self._edges))
        return np.repeat(ranks, np.diff(self._edges, prepend=0).ravel())

    @cached_property
    def _unit_owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.ranks), dtype=np.int32), self._tail_widths)

    def find(self, prediction_rows: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Return the ids whose intervals contain ``points``."""
        ranks = self._slot_owners.take(prediction_rows * SLOTS + (points >> SLOT_BITS))
        ids = self._head.take(ranks, mode="clip")
        in_tail = np.flatnonzero(ranks == HEAD_IDS)
        ids[in_tail] = self._unit_owners.take(
            points[in_tail] // self._factors.take(prediction_rows[in_tail])
        )
        return ids
