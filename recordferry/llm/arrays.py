"""Vectorised building blocks for code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Working arrays take some tens of bytes per byte of text, so tasks handle text in slices of this size.
SLICE_BYTES = 2**20

# An odd 64-bit multiplier with well spread bits: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null texts, end to end, and the offsets at which each starts and the last ends."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``text_bytes``: the stretches of ``data`` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def uint64_windows(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """For every position, the eight bytes from there as one number."""
    return np.ndarray(
        len(data),
        f"{byte_order}u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )


def row_slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive stretches of rows that span at most ``size`` each, or hold one longer row."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """``row_slices`` by the bytes of the texts."""
    return row_slices(texts_to_bytes(texts)[1], size)


def split_batches(
    batches: Iterator[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows, in batches of about ``size`` bytes of ``text``."""
    for batch in batches:
        for rows in text_slices(batch["text"], size):
            yield batch[rows]


def lengths_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """For every element, the number of the run that holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """``arange(start, start + count)`` for every pair, end to end."""
    offsets = lengths_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the runs in which none of the keys changes."""
    changes = np.zeros(len(keys[0]), bool)
    changes[:1] = True
    for key in keys:
        changes[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(changes)
    return starts, np.diff(starts, append=len(changes))


def mix64(values: np.ndarray) -> np.ndarray:
    """A bijection on unsigned 64-bit values that lets every bit affect all others."""
    values = values ^ (values >> 32)
    for _ in range(2):
        values *= GOLDEN_RATIO_64
        values ^= values >> 32
    return values


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of the values between consecutive offsets; 0 for an empty run."""
    return np.diff(
        np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])[offsets]
    )


def isin_sorted(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Whether each hash value occurs in a sorted array. A table of low bits spares most values the search."""
    mask = (1 << max(16, min(24, (16 * len(ordered)).bit_length()))) - 1
    table = np.zeros(mask + 1, bool)
    table[ordered.view(np.int64) & mask] = True
    found = table[values.view(np.int64) & mask]
    possible = values[found]
    found[found] = ordered[np.searchsorted(ordered, possible, "right") - 1] == possible
    return found
