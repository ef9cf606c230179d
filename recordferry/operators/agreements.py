"""Agree sets for key discovery. An agree set holds all columns in which two rows match; no subset of it is a key."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

ColumnSet = frozenset[int]

WITNESS_SCHEMA = "agreement array<int>, one bigint, other bigint"
_WITNESS_ARROW_SCHEMA = pa.schema(
    {"agreement": pa.list_(pa.int32()), "one": pa.int64(), "other": pa.int64()}
)
# Maximum number of row pairs compared for each non-unique column set.
PAIRS_PER_SET = 512


def refine_candidates(
    candidates: set[ColumnSet], agree_set: ColumnSet, columns: Collection[int]
) -> set[ColumnSet]:
    """Return the minimal column sets that contain one of the ``candidates`` and are not subsets of ``agree_set``."""
    retained = {candidate for candidate in candidates if not candidate <= agree_set}
    extended = {
        candidate | {column}
        for candidate in candidates - retained
        for column in columns
        if column not in agree_set
    }
    return retained | {
        candidate
        for candidate in extended
        if not any(subset <= candidate for subset in retained)
    }


class BucketSearch(NamedTuple):
    """Extends ``candidates`` until each is unique within one task's bucket, and reports the violating row pairs.

    A bucket holds each row's id (``serial``), followed by a hash for each of the ``columns``, most selective first.
    """

    columns: Sequence[int]
    candidates: set[ColumnSet]

    def in_table(self, bucket: pa.Table) -> pa.Table:
        """Return a bucket's witnesses as ``WITNESS_SCHEMA``: hash-based agree sets, each with its pair of row ids."""
        row_ids, *hash_arrays = (column.to_numpy() for column in bucket.columns)
        hashes = dict(zip(self.columns, hash_arrays))
        column_ids = np.array(self.columns)

        @lru_cache(maxsize=len(column_ids) + 1)
        def find_duplicates(columns: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
            """Return the indices and fingerprints of rows duplicated on ``columns``, sorted by fingerprint."""
            if not columns:
                return np.arange(len(row_ids)), np.zeros(len(row_ids), np.int64)
            rows, fingerprints = find_duplicates(columns[:-1])
            fingerprints = fingerprints ^ hashes[columns[-1]][rows]
            order = np.argsort(fingerprints)
            rows, fingerprints, is_duplicate = (
                rows[order],
                fingerprints[order],
                np.zeros(len(rows), bool),
            )
            is_duplicate[1:] = fingerprints[1:] == fingerprints[:-1]
            is_duplicate[:-1] |= is_duplicate[1:]
            return rows[is_duplicate], fingerprints[is_duplicate]

        candidates = self.candidates
        unique_keys = set()
        witnesses = []
        while untested := candidates - unique_keys:
            for candidate in sorted(
                tuple(column for column in self.columns if column in column_set)
                for column_set in untested
            ):
                if frozenset(candidate) not in candidates:
                    continue
                rows, fingerprints = find_duplicates(candidate)
                if not len(rows):
                    unique_keys.add(frozenset(candidate))
                    continue
                positions = np.flatnonzero(fingerprints[1:] == fingerprints[:-1])[
                    :PAIRS_PER_SET
                ]
                left_rows, right_rows = rows[positions], rows[positions + 1]
                is_equal = np.stack(
                    [column[left_rows] == column[right_rows] for column in hash_arrays],
                    1,
                ) | np.isin(column_ids, candidate)
                best_pair = is_equal.sum(1).argmax()
                agree_set = sorted(column_ids[is_equal[best_pair]].tolist())
                witnesses.append(
                    {
                        "agreement": agree_set,
                        "one": row_ids[left_rows[best_pair]],
                        "other": row_ids[right_rows[best_pair]],
                    }
                )
                candidates = refine_candidates(
                    candidates, frozenset(agree_set), self.columns
                )
        find_duplicates.cache_clear()
        hashes.clear()
        return pa.Table.from_pylist(witnesses, _WITNESS_ARROW_SCHEMA)

    def in_batches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Run ``in_table`` on an entire partition as a single bucket."""
        if partition_batches := list(batches):
            yield from self.in_table(
                pa.Table.from_batches(partition_batches)
            ).to_batches()
