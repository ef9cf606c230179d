"""Substring deduplication using a depth-limited suffix sort.

Whether a suffix starts with a duplicate window of ``depth`` bytes depends only on its first ``depth`` bytes,
so suffixes are sorted only to that depth, using an MSD radix sort. The groups that are still tied at that
depth are exactly the duplicate windows. Equality is always checked on the raw bytes.

Suffixes are partitioned by the window's *anchor*: the minimum hash of its 16-byte substrings (a minimizer;
Roberts et al., 2004). Identical windows share an anchor, and adjacent windows usually do too, so they are
shuffled as one contiguous *piece* of text instead of as ``depth`` bytes each.

Skew is handled in three ways. Each slice of text is deduplicated locally before the shuffle, so only its
earliest copy of a window is sent. Windows with a hot anchor are partitioned by a hash of the full window.
Buckets that are still too large are sorted in chunks, retaining only pieces not yet known to be duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordferry.functions.lists import let
from recordferry.llm.arrays import (
    GOLDEN_RATIO_64,
    SLICE_BYTES,
    uint64_windows,
    isin_sorted,
    ranges,
    find_runs,
    mix64,
    texts_to_bytes,
)
from recordferry.llm.documents import (
    DOCUMENT_KEY,
    select_valid_documents,
    join_document_results,
)
from recordferry.llm.parcels import (
    BUCKET_BYTES,
    PARCEL_SCHEMA,
    bucket_count,
    find_hot_keys,
    run_in_waves,
    pack_parcels,
    probe_stride,
    unpack_parcels,
    assign_waves,
)
from recordferry.workspace import materialize_with_metric, save

ANCHOR_BYTES = 16
# Number of windows hashed at a time, sized so that the hashes fit in the CPU cache.
CACHED_WINDOWS = 2**14
SPAN_SCHEMA = "doc_id bigint, text_key int, span bigint"


def _hash_at(data: np.ndarray, starts: np.ndarray | slice, length: int) -> np.ndarray:
    """Hash the ``length`` bytes at each start offset."""
    digits = uint64_windows(data)
    hashes = GOLDEN_RATIO_64
    for offset in range(0, length, 8):
        hashes = hashes ^ (digits[offset:][starts] << 8 * max(0, offset + 8 - length))
        hashes *= GOLDEN_RATIO_64
        hashes ^= hashes >> 29
    return hashes


def group_equal_suffixes(
    data: np.ndarray, starts: np.ndarray, group_ids: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Radix sort the suffixes at ``starts`` by their first ``depth`` bytes, within ascending ``group_ids``.

    Returns the starts of the suffixes that are still tied, in sorted order, with their new group ids. Each pass
    packs as many bytes as fit alongside the group id into one sort key, then drops the suffixes that are unique.
    """
    digits, offset = uint64_windows(data, ">"), 0
    while offset < depth and len(starts):
        width = min((64 - int(group_ids[-1]).bit_length()) // 8, depth - offset, 7)
        keys = (group_ids.view(np.uint64) << 8 * width) | (
            digits[offset:][starts] >> 64 - 8 * width
        )
        order = np.argsort(keys, kind="stable")
        _, sizes = find_runs(keys[order])
        starts = starts[order[np.repeat(sizes > 1, sizes)]]
        group_ids = np.repeat(np.arange(np.count_nonzero(sizes > 1)), sizes[sizes > 1])
        offset += width
    return starts, group_ids


@dataclass(frozen=True)
class _SuffixSorter:
    """Executor-side steps of the suffix sort. A window is identified by its byte offset in an array of pieces."""

    depth: int
    waves: int
    bucket_bytes: int

    @property
    def anchor_bytes(self) -> int:
        return min(ANCHOR_BYTES, (self.depth + 1) // 2)

    @property
    def max_windows(self) -> int:
        return self.depth - self.anchor_bytes + 1

    @property
    def width(self) -> int:
        return self.max_windows + self.depth - 1

    @property
    def piece(self) -> np.dtype:
        location_fields = [
            ("doc_id", "<i8"),
            ("text_key", "<i4"),
            ("offset", "<i4"),
            ("windows", "<i4"),
        ]
        return np.dtype(
            [
                ("text", "u1", (self.width,)),
                ("is_settled", "?"),
                *location_fields,
                ("anchor", "<u8"),
            ]
        )

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """Compute each window's anchor with a sliding minimum whose span doubles until it covers the window."""
        min_hashes = _hash_at(
            data, slice(len(data) - self.anchor_bytes + 1), self.anchor_bytes
        )
        span = 1
        while span < self.max_windows:
            step = min(span, self.max_windows - span)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            span = span + step
        return min_hashes

    def _new_pieces(
        self, data: np.ndarray, starts: np.ndarray, windows: np.ndarray, **fields
    ) -> np.ndarray:
        pieces = np.zeros(len(starts), self.piece)
        rows = sliding_window_view(
            np.concatenate([data, np.zeros(self.width, np.uint8)]), self.width
        )
        length_masks = np.tri(self.width + 1, self.width, -1, np.uint8)
        pieces["text"] = rows[starts] * length_masks[windows + self.depth - 1]
        for name, values in {"windows": windows, **fields}.items():
            pieces[name] = values
        return pieces

    def _anchored_runs(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the start offsets, window counts and anchors of the pieces in each slice of a batch."""
        data, offsets = texts_to_bytes(batch["text"])
        for low in range(0, len(data) - self.depth + 1, SLICE_BYTES):
            high = min(low + SLICE_BYTES, len(data) - self.depth + 1)
            chunks = (
                data[pos : pos + CACHED_WINDOWS + self.depth - 1]
                for pos in range(low, high, CACHED_WINDOWS)
            )
            anchors = np.concatenate([self._anchors(chunk) for chunk in chunks])
            starts = np.sort(
                np.concatenate(
                    [
                        low + find_runs(anchors)[0],
                        offsets[(low < offsets) & (offsets < high)],
                    ]
                )
            )
            text_ends = offsets[np.searchsorted(offsets, starts, "right")]
            ends = np.minimum(np.append(starts[1:], high), text_ends - self.depth + 1)
            piece_counts = -(-np.maximum(ends - starts, 0) // self.max_windows)
            starts = np.repeat(starts, piece_counts) + self.max_windows * ranges(
                0, piece_counts
            )
            yield starts, np.minimum(
                np.repeat(ends, piece_counts) - starts, self.max_windows
            ), anchors[starts - low]

    def _cut(self, batch: pa.RecordBatch, wave: int) -> Iterator[np.ndarray]:
        data, offsets = texts_to_bytes(batch["text"])
        for run in self._anchored_runs(batch):
            selected = np.flatnonzero(assign_waves(run[-1], self.waves) == wave)
            if len(selected):
                starts, windows, anchors = (values[selected] for values in run)
                rows = np.searchsorted(offsets, starts, "right") - 1
                fields = {name: batch[name].to_numpy()[rows] for name in DOCUMENT_KEY}
                fields |= {"offset": starts - offsets[rows], "anchor": anchors}
                yield self._new_pieces(
                    data[starts[0] : starts[-1] + self.width],
                    starts - starts[0],
                    windows,
                    **fields,
                )

    def _later_copies(self, pieces: np.ndarray) -> np.ndarray:
        """Return a (piece, window) mask of the windows that also occur in an earlier document within ``pieces``."""
        anchor_order = np.argsort(pieces["anchor"])
        _, sizes = find_runs(pieces["anchor"][anchor_order])
        candidates = anchor_order[np.repeat(sizes > 1, sizes)]
        windows = pieces["windows"][candidates]
        group_ids = np.repeat(
            np.repeat(np.arange(np.count_nonzero(sizes > 1)), sizes[sizes > 1]), windows
        )
        starts = ranges(candidates * pieces.itemsize, windows)
        starts, group_ids = group_equal_suffixes(
            pieces.view(np.uint8), starts, group_ids, self.depth
        )

        piece_indices, window_indices = np.divmod(starts, pieces.itemsize)
        doc_ids, (group_starts, sizes) = pieces["doc_id"][piece_indices], find_runs(
            group_ids
        )
        is_duplicate = np.zeros((len(pieces), self.max_windows), bool)
        is_duplicate[piece_indices, window_indices] = doc_ids > np.repeat(
            np.minimum.reduceat(doc_ids, group_starts), sizes
        )
        return is_duplicate

    def _parts(
        self,
        pieces: np.ndarray,
        piece_indices: np.ndarray,
        window_starts: np.ndarray,
        windows: np.ndarray,
    ) -> np.ndarray:
        """Extract sub-pieces, each defined by a source piece index, a starting window and a window count."""
        fields = {
            name: pieces[name][piece_indices]
            for name in [*DOCUMENT_KEY, "offset", "anchor"]
        }
        fields["offset"] += window_starts
        return self._new_pieces(
            pieces.view(np.uint8),
            piece_indices * pieces.itemsize + window_starts,
            windows,
            **fields,
        )

    def _settle(self, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split pieces into confirmed duplicates of an earlier document and parts that are still unresolved."""
        is_duplicate = self._later_copies(pieces)
        has_duplicates = is_duplicate.any(axis=1)
        unchanged = _filter_pieces(pieces, ~has_duplicates)
        pieces = _filter_pieces(pieces, has_duplicates)
        is_duplicate = is_duplicate[has_duplicates]
        is_unresolved = ~is_duplicate & (
            np.arange(self.max_windows) < pieces["windows"][:, None]
        )
        duplicates = self._parts(pieces, *_true_runs(is_duplicate))
        duplicates["is_settled"], duplicates["text"] = True, 0
        return duplicates, _concat_records(
            unchanged, self._parts(pieces, *_true_runs(is_unresolved))
        )

    def _spread(self, pieces: np.ndarray, crowded: np.ndarray) -> np.ndarray:
        """Split pieces with a hot anchor (listed in ``crowded``) into single windows keyed by a full-window hash."""
        is_hot = isin_sorted(pieces["anchor"].copy(), crowded)
        if not is_hot.any():
            return pieces
        counts = pieces["windows"][is_hot]
        window_starts = ranges(0, counts)
        exploded = self._parts(
            pieces,
            np.repeat(np.flatnonzero(is_hot), counts),
            window_starts,
            np.ones_like(window_starts),
        )
        exploded["anchor"] = _hash_at(
            exploded.view(np.uint8),
            np.arange(len(exploded)) * exploded.itemsize,
            self.depth,
        )
        return _concat_records(_filter_pieces(pieces, ~is_hot), exploded)

    def probe(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stride = probe_stride(self.piece, self.bucket_bytes)
        for batch in batches:
            for _, _, anchors in self._anchored_runs(batch):
                samples = pa.array(
                    [anchors[stride // 2 :: stride].view(np.int64)],
                    pa.list_(pa.int64()),
                )
                yield pa.record_batch({"pieces": [len(anchors)], "probes": samples})

    def deal(
        self,
        batches: Iterator[pa.RecordBatch],
        wave: int,
        buckets: int,
        crowded: np.ndarray,
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pieces in self._cut(batch, wave):
                duplicates, unresolved = self._settle(pieces)
                duplicates["anchor"] = mix64(duplicates["doc_id"].view(np.uint64))
                pieces = _concat_records(duplicates, self._spread(unresolved, crowded))
                yield pack_parcels(pieces, pieces["anchor"], buckets)

    def sort(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unresolved = np.zeros(0, self.piece)
        for chunk in unpack_parcels(batches, self.piece, self.bucket_bytes):
            duplicates, unresolved = self._settle(
                _concat_records(unresolved, _filter_pieces(chunk, ~chunk["is_settled"]))
            )
            duplicates = _concat_records(
                duplicates, _filter_pieces(chunk, chunk["is_settled"])
            )
            starts = duplicates["offset"].astype(np.int64)
            spans = starts << 32 | (starts + duplicates["windows"] + self.depth - 1)
            yield pa.record_batch(
                {
                    **{name: duplicates[name].copy() for name in DOCUMENT_KEY},
                    "span": spans,
                }
            )


def _filter_pieces(pieces: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Filter pieces with ``take``, which copies whole records, whereas indexing copies field by field."""
    return pieces.take(np.flatnonzero(mask))


def _concat_records(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.concatenate([first.view(np.uint8), second.view(np.uint8)]).view(
        first.dtype
    )


def _true_runs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, start column and length of each run of true values."""
    edges = np.flatnonzero(
        np.diff(np.pad(matrix, ((0, 0), (0, 1))).ravel(), prepend=False)
    )
    return *np.divmod(edges[::2], matrix.shape[1] + 1), edges[1::2] - edges[::2]


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans, each packed with its start in the high 32 bits and its end in the low 32.

    With starts and ends sorted separately, a merged span ends wherever the next start exceeds the current end.
    """
    starts = F.sort_array(
        F.transform(spans, lambda span: F.shiftright(span, 32).cast("int"))
    )
    ends = F.sort_array(
        F.transform(spans, lambda span: span.bitwiseAND(0xFFFFFFFF).cast("int"))
    )

    def merge(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    return let(F.struct(starts.alias("starts"), ends.alias("ends")), merge)


def _remove_spans(data: Column, spans: Column) -> Column:
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(F.length(data)))
    # Only strings can be concatenated in linear time. Casting to string and back preserves the bytes.
    parts = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )
    return F.array_join(parts, "").cast("binary")


def remove_repeated_passages(
    docs: DataFrame,
    depth: int = 50,
    *,
    waves: int = 4,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove every byte covered by a ``depth``-byte window that also occurs in a document with a smaller id.

    Adds ``removed_spans``, the merged removed ranges as byte offsets ``start`` and ``end`` (exclusive), and
    ``kept``, the remaining bytes. ``kept`` is binary because a span may end inside a multi-byte character.
    Windows are compared on the original input and never cross document boundaries. ``waves`` and ``bucket_bytes``
    trade extra passes for lower disk and memory usage, and do not affect the result.

    Null text is treated as empty. Texts shorter than ``depth`` and rows with a null id are left unchanged and
    do not affect other rows. Duplicates within a document, or across rows with the same id, are kept. Texts are
    sorted in slices, so any length is supported. Empty input produces empty output; other columns are preserved
    as described in ``documents``.
    """
    if depth < 1 or waves < 1:
        raise ValueError("depth and waves must be positive")
    sorter = _SuffixSorter(depth, waves, bucket_bytes)
    texts = select_valid_documents(docs)
    samples = texts.select("text").mapInArrow(
        sorter.probe, "pieces bigint, probes array<bigint>"
    )
    samples, num_pieces = materialize_with_metric(save, samples, F.sum("pieces"))
    hot_keys = find_hot_keys(samples)
    buckets = bucket_count(
        docs.sparkSession,
        (num_pieces or 0) * sorter.piece.itemsize / waves,
        bucket_bytes,
    )

    def sort_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return sorter.sort(batches)

    def sort_wave(wave: int) -> DataFrame:
        partition_pieces = partial(
            sorter.deal, wave=wave, buckets=buckets, crowded=hot_keys
        )
        return (
            texts.mapInArrow(partition_pieces, PARCEL_SCHEMA)
            .groupBy("bucket")
            .applyInArrow(sort_bucket, SPAN_SCHEMA)
        )

    def build_result_columns(result: Column) -> dict[str, Column]:
        spans = F.coalesce(result["spans"], F.array())
        data = F.coalesce("text", F.lit("")).cast("binary")
        return {
            "removed_spans": spans,
            "kept": let(data, lambda data: _remove_spans(data, spans)),
        }

    duplicate_spans = run_in_waves(waves, sort_wave).repartition(*DOCUMENT_KEY)
    merged_spans = duplicate_spans.groupBy(*DOCUMENT_KEY).agg(
        _merge_spans(F.collect_set("span")).alias("spans")
    )
    return join_document_results(docs, merged_spans, build_result_columns)
