"""A minimal acyclic finite-state transducer (FST) from words to token ids (Mihov and Maurel, 2001).

Ids are emitted on the earliest arc that determines them, and equivalent states are merged,
so words share suffixes as well as prefixes. The FST is stored as one flat integer array,
which all workers on a machine can share through a memory map.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain, groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from recordferry.llm.arrays import lengths_to_offsets, ranges, texts_to_bytes

# Arc labels are the 256 byte values plus an end-of-word marker.
END, LABELS = 256, 257
CELL_DTYPE = np.dtype("<i8")

Entry = tuple[tuple[int, ...], tuple[int, ...]]


def compile_lexicon(words: Mapping[bytes, Sequence[int]]) -> np.ndarray:
    """Compile the FST into a flat array: start state, arc count, then arc keys, targets, output offsets and outputs."""
    states: dict[tuple, int] = {}

    def build_state(entries: list[Entry], depth: int, num_emitted: int) -> int:
        arcs = []
        for label, group in groupby(entries, key=lambda entry: entry[0][depth]):
            group = list(group)
            output_prefix = (
                commonprefix([ids for _, ids in group])
                if len(group) > 1
                else group[0][1]
            )
            target = build_state(
                [] if label == END else group, depth + 1, len(output_prefix)
            )
            arcs.append((label, target, output_prefix[num_emitted:]))
        return states.setdefault(tuple(arcs), len(states))

    start = build_state(
        sorted(((*word, END), tuple(ids)) for word, ids in words.items()), 0, 0
    )
    arcs = [
        (state * LABELS + label, target, ids)
        for arcs, state in states.items()
        for label, target, ids in arcs
    ]
    # Append an unreachable sentinel arc so that binary search results are always in bounds.
    keys, targets, outputs = zip(*arcs, (len(states) * LABELS, 0, ()))
    offsets = lengths_to_offsets([len(ids) for ids in outputs])
    return np.fromiter(
        chain([start, len(keys)], keys, targets, offsets, *outputs), CELL_DTYPE
    )


class Lexicon:
    """A zero-copy view of a compiled FST for word lookups."""

    def __init__(self, fst: np.ndarray):
        self.start, num_arcs = fst[:2]
        self.keys, self.targets, self.offsets, self.outputs = np.split(
            fst[2:], [num_arcs, 2 * num_arcs, 3 * num_arcs + 1]
        )

    @staticmethod
    def map_file(path: str) -> Lexicon:
        return Lexicon(np.asarray(np.memmap(path, CELL_DTYPE, "r")))

    def lookup(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of known words and each word's token count (0 if unknown).

        The traversal is vectorized across all words, advancing one byte per step.
        """
        data, offsets = texts_to_bytes(words)
        labels = np.insert(data.astype(np.int16), offsets[1:], END)
        active = np.arange(len(words))
        is_known = np.zeros(len(words), bool)
        positions = offsets[:-1] + active
        states = np.full(len(words), self.start)
        visited = [np.zeros((2, 0), np.int64)]
        while len(active):
            keys = states * LABELS + labels[positions]
            arcs = np.searchsorted(self.keys, keys)
            has_arc = self.keys[arcs] == keys
            is_end = labels[positions] == END
            is_known[active[has_arc & is_end]] = True
            visited.append(np.stack([active, arcs]))
            has_next = has_arc & ~is_end
            active = active[has_next]
            positions = positions[has_next] + 1
            states = self.targets[arcs[has_next]]

        word_indices, arcs = np.hstack(visited)
        lengths = (self.offsets[arcs + 1] - self.offsets[arcs]) * is_known[word_indices]
        output_steps = np.flatnonzero(lengths)
        output_steps = output_steps[
            np.argsort(word_indices[output_steps], kind="stable")
        ]
        ids = self.outputs[
            ranges(self.offsets[arcs[output_steps]], lengths[output_steps])
        ]
        return ids, np.bincount(word_indices, lengths, len(words)).astype(np.int64)
