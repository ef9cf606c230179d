"""Range coding (Martin, 1979) of token ids using the adaptive model in ``mixing``.

A block of ids is split into *lanes*, contiguous segments that each have their own range coder. Each *step*
codes one id from every lane, so it takes only a few vectorized operations. The lanes share one model that
starts empty and is updated at increasing intervals. The decoder replays these updates from the ids it has
already decoded, so no model is stored and blocks are independent.

Each coder keeps the low 64 bits of its interval and renormalises by emitting a 32-bit word when the interval
width falls below ``2**32``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

from recordferry.llm.mixing import INTERVAL_BITS, MAX_ID_BITS, ContextMixture

IDS_PER_LANE = 256
UPDATE_STEPS = (0, 1, 4, 16, 64)
WORD_BITS = 32
WORD_MODULUS = 2**WORD_BITS


def _lane_shape(n_ids: int) -> tuple[int, int]:
    """Return the number of steps and lanes needed for ``n_ids`` ids. The last lane is zero-padded."""
    lanes = -(-n_ids // IDS_PER_LANE)
    return -(-n_ids // max(lanes, 1)), lanes


def _intervals(
    ids_by_step: np.ndarray,
    id_bits: int,
    decode_step: Callable[[ContextMixture, np.ndarray], np.ndarray] | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the interval starts and widths for each step's ids.

    When decoding, ``decode_step`` supplies the ids, which are written to ``ids_by_step`` in place.
    """
    for step, ids in enumerate(ids_by_step):
        if step in UPDATE_STEPS:
            model = ContextMixture(ids_by_step[:step], id_bits)
            second_last, last = model.ranks.take(
                np.pad(ids_by_step[:step][-2:], ((2, 0), (0, 0)))[-2:]
            )
        predictions = model.predict(second_last, last)
        if decode_step:
            ids[:] = decode_step(model, predictions)
        second_last, last = last, model.ranks.take(ids)
        starts, widths = model.intervals(predictions, ids, last)
        yield starts.astype(np.uint64), widths.astype(np.uint64)


def encode_ids(ids: np.ndarray, id_bits: int) -> bytes:
    """Encode ids below ``2**id_bits`` as a header of per-lane word counts followed by each lane's words."""
    if not 0 < id_bits <= MAX_ID_BITS or (ids >> id_bits).any():
        raise ValueError(
            f"Ids must fit {id_bits} bits, and those must be at most {MAX_ID_BITS}"
        )
    steps, lanes = _lane_shape(len(ids))
    ids_by_step = (
        np.pad(ids, (0, steps * lanes - len(ids))).reshape(lanes, steps).T.copy()
    )
    words = np.zeros((steps + 1) * lanes, np.uint64)
    low = np.zeros(lanes, np.uint64)
    width = np.full(lanes, 2**64 - 1, np.uint64)
    write_pos = np.arange(lanes)

    def add_with_carry(offset: np.ndarray | int) -> None:
        np.add(low, offset, out=low)
        words[write_pos[low < offset] - lanes] += 1

    for starts, widths in _intervals(ids_by_step, id_bits):
        scale = width >> INTERVAL_BITS
        add_with_carry(scale * starts)
        width = scale * widths
        renorm_lanes = np.flatnonzero(width < WORD_MODULUS)
        words[write_pos[renorm_lanes]] = low[renorm_lanes] >> WORD_BITS
        write_pos[renorm_lanes] += lanes
        low[renorm_lanes] <<= WORD_BITS
        width[renorm_lanes] <<= WORD_BITS

    # The lower bound stays inside the interval when rounded up to a word boundary.
    add_with_carry(WORD_MODULUS - 1)
    words[write_pos] = low >> WORD_BITS
    lengths = write_pos // max(lanes, 1) + 1
    words = words.reshape(steps + 1, lanes)[: lengths.max(initial=0)]
    for i in range(len(words) - 1, 0, -1):
        words[i - 1] += words[i] >> WORD_BITS
    return (
        lengths.astype("<u2").tobytes()
        + words.T[np.arange(len(words)) < lengths[:, None]].astype("<u4").tobytes()
    )


def decode_ids(encoded: bytes, n_ids: int, id_bits: int) -> np.ndarray:
    """Decode ``n_ids`` ids from the output of ``encode_ids``."""
    steps, lanes = _lane_shape(n_ids)
    lengths = np.frombuffer(encoded, "<u2", lanes)
    words = np.zeros((lengths.max(initial=1) + 1, lanes), np.uint64)
    words.T[np.arange(len(words)) < lengths[:, None]] = np.frombuffer(
        encoded, "<u4", offset=lengths.nbytes
    )
    ids_by_step = np.zeros((steps, lanes), np.int32)
    offset, width = words[0] << WORD_BITS | words[1], np.full(
        lanes, 2**64 - 1, np.uint64
    )
    words = words.ravel()
    read_pos = np.arange(lanes) + 2 * lanes

    def decode_step(model: ContextMixture, predictions: np.ndarray) -> np.ndarray:
        return model.find(
            predictions, (offset // (width >> INTERVAL_BITS)).astype(np.int32)
        )

    for starts, widths in _intervals(ids_by_step, id_bits, decode_step):
        scale = width >> INTERVAL_BITS
        offset -= scale * starts
        width = scale * widths
        renorm_lanes = np.flatnonzero(width < WORD_MODULUS)
        offset[renorm_lanes] = (
            offset[renorm_lanes] << WORD_BITS | words[read_pos[renorm_lanes]]
        )
        read_pos[renorm_lanes] += lanes
        width[renorm_lanes] <<= WORD_BITS
    return ids_by_step.T.ravel()[:n_ids]
