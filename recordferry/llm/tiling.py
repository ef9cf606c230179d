"""Benchmark contamination detection using greedy string tiling (Wise, 1993).

A *tile* is a contiguous sequence of words shared by a benchmark item and a document. Tiles never overlap and
may appear in any order, so an item is still detected when its sentences are reordered or separated.

Documents and items are first joined on shared n-grams of ``min_match`` words; see ``seeds``. These give an
upper bound on coverage, so only pairs that could reach the threshold are tiled, and duplicates only once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from recordferry.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets, ranges
from recordferry.llm.documents import DOCUMENT_KEY, join_document_results
from recordferry.llm.seeds import BLOOM_FILTER_BYTES, SeedJoin, build_excerpt
from recordferry.llm.words import hash_ngrams
from recordferry.operators.frames import get_parallelism
from recordferry.operators.skew import salted_join
from recordferry.workspace import save

HASH_BASE_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))

TILE_TYPE = pa.struct(
    [(name, pa.int32()) for name in ("item_start", "doc_start", "length")]
)
MATCH_SCHEMA = pa.schema(
    {
        "excerpt": pa.binary(),
        "passage": pa.binary(),
        "coverage": pa.float64(),
        "tiles": pa.list_(TILE_TYPE),
    }
)


class _RollingHashSequence:
    """A word sequence that marks tiled words and uses Karp-Rabin prefix sums to hash any window in constant time."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.marked = np.zeros(len(words), bool)
        self._sums = np.concatenate(
            [
                np.zeros(1, np.uint64),
                np.cumsum(words * np.full(len(words), GOLDEN_RATIO_64).cumprod()),
            ]
        )
        self._unshift = np.full(len(words), HASH_BASE_INVERSE).cumprod()

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and hashes of the windows that contain no marked words."""
        marked_counts = lengths_to_offsets(self.marked)
        starts = np.flatnonzero(marked_counts[length:] == marked_counts[:-length])
        return (
            starts,
            (self._sums[starts + length] - self._sums[starts]) * self._unshift[starts],
        )


def _longest_match(
    item: _RollingHashSequence, document: _RollingHashSequence, low: int, high: int
) -> int:
    """Return the greatest length in ``[low, high]`` at which unmarked windows share a hash, or ``low - 1`` if none."""
    while low <= high:
        length = (low + high + 1) // 2
        if np.isin(
            item.free_windows(length)[1], document.free_windows(length)[1]
        ).any():
            low = length + 1
        else:
            high = length - 1
    return high


def greedy_tiles(
    item_words: np.ndarray, document_words: np.ndarray, min_match: int
) -> list[tuple[int, int, int]]:
    """Return ``(item_start, doc_start, length)`` for each tile, preferring longer matches, then earlier ones."""
    item = _RollingHashSequence(item_words)
    document = _RollingHashSequence(document_words)
    tiles = []
    length = min(len(item_words), len(document_words)) + 1
    while (
        length := _longest_match(item, document, min_match, length - 1)
    ) >= min_match:
        (item_starts, item_hashes), (doc_starts, doc_hashes) = item.free_windows(
            length
        ), document.free_windows(length)
        has_match = np.isin(item_hashes, doc_hashes)
        for item_start, window_hash in zip(
            item_starts[has_match].tolist(), item_hashes[has_match]
        ):
            item_slice = slice(item_start, item_start + length)
            if item.marked[item_slice].any():
                continue
            for doc_start in doc_starts[doc_hashes == window_hash]:
                doc_slice = slice(doc_start, doc_start + length)
                if not document.marked[doc_slice].any() and np.array_equal(
                    item.words[item_slice], document.words[doc_slice]
                ):
                    item.marked[item_slice] = document.marked[doc_slice] = True
                    tiles.append((item_start, int(doc_start), length))
                    break
    return tiles


def _seed_hashes(words: np.ndarray, width: int) -> np.ndarray:
    return hash_ngrams((words, np.array([0, len(words)])), width)[0]


def _sorted_seeds(words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    seeds = _seed_hashes(words, width)
    positions = np.argsort(seeds)
    return seeds[positions], positions


class _ExcerptIndex:
    """A sorted index of an excerpt's seed hashes, so the cost of tiling an item scales only with their overlap."""

    def __init__(self, words: np.ndarray, min_match: int):
        self.words, self.min_match = words, min_match
        self._sorted_seeds = cache(partial(_sorted_seeds, words))

    def tiles(self, item_words: np.ndarray) -> list[tuple[int, int, int]]:
        """Return the tiles shared with an item, in item order. Items shorter than ``min_match`` must match in full."""
        width = min(self.min_match, len(item_words))
        item_seeds, (excerpt_seeds, positions) = np.unique(
            _seed_hashes(item_words, width)
        ), self._sorted_seeds(width)
        low = np.searchsorted(excerpt_seeds, item_seeds)
        high = np.searchsorted(excerpt_seeds, item_seeds, "right")
        positions = positions[ranges(low, high - low)]
        shared_words, source_positions = build_excerpt(
            self.words, positions, np.full(len(positions), width)
        )
        tiles = greedy_tiles(item_words, shared_words, width)
        return sorted(
            (item_start, int(source_positions[position]), length)
            for item_start, position, length in tiles
        )


def _tile_passages(
    batches: Iterator[pa.RecordBatch], min_match: int, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Tile each passage row against the closest preceding excerpt row."""
    excerpt = None
    for batch in batches:
        matches = []
        for row in batch.to_pylist():
            words = np.frombuffer(row.pop("words"), np.uint64)
            if row["passage"] is None:
                excerpt = _ExcerptIndex(words, min_match)
                continue
            tiles = excerpt.tiles(words)
            coverage = sum(length for _, _, length in tiles) / len(words)
            if coverage >= threshold:
                matches.append(row | {"coverage": coverage, "tiles": tiles})
        yield pa.RecordBatch.from_pylist(matches, MATCH_SCHEMA)


def _find_matches(seed_join: SeedJoin) -> DataFrame:
    """Return candidate pairs that meet the threshold. An excerpt's pairs are split across tasks, each with one copy of it."""
    salt = F.pmod(
        F.hash("passage"), F.lit(get_parallelism(seed_join.items.sparkSession))
    )
    partition_cols = ["excerpt", "part"]
    pairs = save(seed_join.candidates().withColumn("part", salt))
    excerpts = (
        pairs.select(partition_cols)
        .distinct()
        .join(seed_join.excerpts.select("excerpt", "words"), "excerpt")
    )
    passages = salted_join(
        pairs,
        seed_join.passages.select("passage", "words"),
        ["passage"],
        "inner",
        ["excerpt"],
    )
    partitioned_df = excerpts.unionByName(
        passages, allowMissingColumns=True
    ).repartition(*partition_cols)
    tile_partition = partial(
        _tile_passages, min_match=seed_join.width, threshold=seed_join.threshold
    )
    sorted_df = partitioned_df.sortWithinPartitions(
        *partition_cols, F.asc_nulls_first("passage")
    )
    return save(sorted_df.mapInArrow(tile_partition, from_arrow_schema(MATCH_SCHEMA)))


def _expand_to_documents(seed_join: SeedJoin, matches: DataFrame) -> DataFrame:
    """Join each excerpt's matches to the documents containing it, converting tile offsets to document positions."""
    doc_matches = salted_join(
        seed_join.holders, save(matches), ["excerpt"], "inner", ["doc_id"]
    )
    tiles = F.transform(
        "tiles",
        lambda tile: tile.withField("doc_start", F.col("origins")[tile["doc_start"]]),
    )
    return doc_matches.withColumn("tiles", tiles).drop("excerpt", "origins")


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.5,
    min_match: int = 5,
    filter_bytes: int = BLOOM_FILTER_BYTES,
) -> DataFrame:
    """Return one row per document and ``item_id`` whose tiles cover at least ``threshold`` of the item's words.

    ``coverage`` is the covered fraction, and ``tiles`` holds each tile's ``item_start``, ``doc_start`` and ``length``,
    in words with zero-based offsets. ``filter_bytes`` caps the size of the benchmark's broadcast Bloom filter and
    affects only performance.
    """
    seed_join = SeedJoin(docs, benchmark, threshold, min_match, filter_bytes)
    item_matches = salted_join(
        _find_matches(seed_join), seed_join.items, ["passage"], "inner", ["excerpt"]
    )
    return _expand_to_documents(seed_join, item_matches).select(
        *DOCUMENT_KEY, "item_id", "coverage", "tiles"
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.5,
    min_match: int = 5,
    filter_bytes: int = BLOOM_FILTER_BYTES,
) -> DataFrame:
    """Add ``contaminated``, the match count ``n_items``, and the best match's ``item_id``, ``coverage`` and ``tiles``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Case, punctuation and whitespace are ignored, and in
    scripts without spaces each character is a word. An item with fewer than ``min_match`` words matches wherever it
    appears in full, so exclude short answers such as "yes". The threshold is inclusive, and ties in coverage are
    broken by the smallest item id, nulls first.

    Texts on either side that are null or contain no words never match, nor do rows with a null id. An empty
    benchmark flags no documents. The last three columns are null for uncontaminated documents.
    Texts are never truncated. Duplicate items count once, and duplicate rows get the same result.
    Empty input produces empty output, and other columns are preserved as described in ``documents``.
    """
    seed_join = SeedJoin(docs, benchmark, threshold, min_match, filter_bytes)
    passage_stats = seed_join.items.groupBy("passage").agg(
        F.count("*").alias("items"), F.min(F.struct("item_id")).alias("first")
    )
    matches = salted_join(
        _find_matches(seed_join), passage_stats, ["passage"], "inner", ["excerpt"]
    )
    best_match = F.min(
        F.struct(
            (-F.col("coverage")).alias("order"), "first.item_id", "coverage", "tiles"
        )
    ).alias("best")
    summaries = matches.groupBy("excerpt").agg(
        F.sum("items").alias("items"), best_match
    )
    doc_matches = _expand_to_documents(
        seed_join, summaries.select("excerpt", "items", "best.*")
    )

    def build_result_columns(result: Column) -> dict[str, Column]:
        summary = {
            "contaminated": result.isNotNull(),
            "n_items": F.coalesce(result["items"], F.lit(0)),
        }
        return summary | {
            name: result[name] for name in ("item_id", "coverage", "tiles")
        }

    return join_document_results(docs, save(doc_matches), build_result_columns)
