"""Byte-pair encoding (BPE): merge a word's lowest-rank adjacent pair, leftmost first, until no merge applies."""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa

from recordferry.llm.arrays import texts_to_bytes
from recordferry.llm.vocabulary import Vocabulary

# Vectorized merging is quadratic in word length, so longer words are merged individually with a heap.
MAX_VECTORIZED_WORD_LENGTH = 64
TOMBSTONE_ID = -1


class BpeMerger:
    """Encode words as token ids by applying BPE merges within a task."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        left, right, self.results = vocabulary.merges.T
        keys = left.astype(np.int64) << 32 | right
        self.no_rank = len(left)
        order = np.argsort(keys)
        self.keys, self.ranks = np.append(keys[order], 2**62), np.append(
            order, self.no_rank
        ).astype(np.int32)
        self.rank_of = dict(zip(keys.tolist(), range(len(keys))))

    def __call__(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each word's token count. Words must be non-empty."""
        data, offsets = texts_to_bytes(words)
        ids = self.vocabulary.byte_ids[data]
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        for token, token_id in self.vocabulary.special_ids.items():
            candidates = np.flatnonzero(lengths == len(token))
            for i in candidates[
                (
                    data[starts[candidates, None] + np.arange(len(token))]
                    == list(token)
                ).all(axis=1)
            ]:
                ids[offsets[i] : offsets[i + 1]], ids[starts[i]], lengths[i] = (
                    TOMBSTONE_ID,
                    token_id,
                    1,
                )
        self._merge_side_by_side(ids, starts, lengths)
        for i in np.flatnonzero(lengths > MAX_VECTORIZED_WORD_LENGTH):
            word_slice = slice(offsets[i], offsets[i + 1])
            ids[word_slice] = self._merge_alone(ids[word_slice].tolist())
        token_positions = np.flatnonzero(ids != TOMBSTONE_ID)
        return ids[token_positions], np.diff(np.searchsorted(token_positions, offsets))

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self.keys, keys)
        return np.where(self.keys[indices] == keys, self.ranks[indices], self.no_rank)

    def _merge_side_by_side(
        self, ids: np.ndarray, all_starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge equal-length words as a matrix, in place. After each merge, a word moves to the next shorter group."""
        starts = np.zeros(0, np.int64)
        symbols = np.zeros(0, np.int32)
        ranks = symbols
        for length in range(
            lengths[lengths <= MAX_VECTORIZED_WORD_LENGTH].max(initial=0), 0, -1
        ):
            positions = all_starts[lengths == length, None] + np.arange(length)
            new_symbols, ids[positions] = ids[positions], TOMBSTONE_ID
            # Each symbol stores the rank of the pair it starts, or -1 if that still needs to be looked up.
            starts = np.append(starts, positions[:, 0])
            symbols = np.append(symbols, new_symbols)
            ranks = np.append(ranks, np.full_like(new_symbols, -1))
            ranks[length - 1 :: length] = self.no_rank
            pending = np.flatnonzero(ranks < 0)
            ranks[pending] = self._ranks(symbols[pending], symbols[pending + 1])

            best = ranks.reshape(-1, length).argmin(axis=1) + np.arange(
                0, len(ranks), length
            )
            is_done = ranks[best] == self.no_rank
            ids[starts[is_done, None] + np.arange(length)] = symbols.reshape(
                -1, length
            )[is_done]
            best = best[~is_done]
            keep_mask = np.repeat(~is_done, length)
            symbols[best], keep_mask[best + 1] = self.results[ranks[best]], False
            ranks[best] = ranks[best - 1] = -1
            starts = starts[~is_done]
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]

    def _merge_alone(self, word: list[int]) -> list[int]:
        """Merge a single n-byte word in O(n log n), using a heap of pairs and a linked list of symbols."""
        symbols = [TOMBSTONE_ID, *word, TOMBSTONE_ID]
        heap = []
        prev_pos = list(range(-1, len(word) + 1))
        next_pos = list(range(1, len(word) + 3))

        def get_rank(pos: int) -> int | None:
            return self.rank_of.get(symbols[pos] << 32 | symbols[next_pos[pos]])

        def push_pair(pos: int) -> None:
            if (rank := get_rank(pos)) is not None:
                heapq.heappush(heap, (rank, pos))

        for pos in range(1, len(word)):
            push_pair(pos)
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank(pos) == rank:
                symbols[pos], symbols[next_pos[pos]] = (
                    int(self.results[rank]),
                    TOMBSTONE_ID,
                )
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_pair(prev_pos[pos])
                push_pair(pos)
        return symbols[1:-1]
