"""Seed join that generates candidate matches between documents and benchmark items.

A *seed* is a word n-gram, or the whole item if it has fewer than n words. The corpus is scanned once regardless
of benchmark size, and document text is never shuffled:

1. Items with identical words are deduplicated into one *passage*. Their seeds populate a Bloom filter of
   bounded size.
2. Each document is reduced to an *excerpt*, the words covered by seeds that pass the filter. Identical excerpts
   are deduplicated. A saturated filter makes excerpts longer but does not affect results.
3. Passages and excerpts are joined on their seeds. A passage's most frequent seeds are excluded from the join
   as long as they cannot produce a match on their own, so boilerplate does not pair every item with every document.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordferry.llm.arrays import (
    bytes_to_texts,
    lengths_to_offsets,
    offsets_to_run_ids,
    ranges,
    find_runs,
    split_batches,
)
from recordferry.llm.documents import DOCUMENT_KEY, select_valid_documents, valid_text
from recordferry.llm.words import WordHashes, hash_alphanumeric_words, hash_ngrams
from recordferry.operators.skew import salted_join
from recordferry.workspace import materialize_with_metric, save

BLOOM_FILTER_BYTES = 2**25
# Each seed sets a few bits in one 64-bit filter cell. Six hash bits select each bit, and the rest select the cell.
BITS_PER_SEED, CELLS_PER_SEED = 4, 4
# A seed is common if its excerpt frequency exceeds this multiple of that of the seeds a passage needs to match.
COMMON_FACTOR = 4
# Placeholder for words omitted from an excerpt.
GAP_MARKER = 0

EXCERPT_SCHEMA = pa.schema(
    {
        "words": pa.binary(),
        "seeds": pa.list_(pa.int64()),
        "origins": pa.list_(pa.int32()),
    }
)


def build_excerpt(
    words: np.ndarray, positions: np.ndarray, widths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the words covered by the given seeds, with ``GAP_MARKER`` between spans, and their source positions."""
    covered = np.unique(ranges(positions, widths))
    gaps = np.flatnonzero(np.diff(covered) > 1) + 1
    return np.insert(words[covered], gaps, GAP_MARKER), np.insert(covered, gaps, 0)


def _bloom_filter_bits(
    seeds: np.ndarray, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each seed's cell index and bitmask. ``n_cells`` must be a power of two."""
    seeds, masks = seeds.view(np.int64), np.zeros(len(seeds), np.int64)
    for i in range(BITS_PER_SEED):
        masks |= 1 << ((seeds >> 6 * i) & 63)
    return (seeds >> 6 * BITS_PER_SEED) & (n_cells - 1), masks


def _extract_item_seeds(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words, offsets = hash_alphanumeric_words(batch["text"])
        lengths = np.diff(offsets)
        widths = np.minimum(lengths, width)
        bounds = lengths_to_offsets(np.maximum(lengths - width + 1, lengths > 0))
        seeds = np.zeros(bounds[-1], np.uint64)
        for seed_width in np.unique(widths[widths > 0]):
            hashes, counts = hash_ngrams((words, offsets), seed_width)
            seeds[widths[offsets_to_run_ids(bounds)] == seed_width] = hashes[
                np.repeat(widths == seed_width, counts)
            ]
        packed = bytes_to_texts(words.view(np.uint8), offsets * words.itemsize).cast(
            pa.binary()
        )
        seed_lists = pa.ListArray.from_arrays(
            bounds.astype(np.int32), seeds.view(np.int64)
        )
        yield pa.record_batch(
            {
                "item_id": batch["item_id"],
                "words": packed,
                "seeds": seed_lists,
                "width": widths,
            }
        )


def _probe_bloom_filter(words: WordHashes, width: int, bloom: np.ndarray) -> np.ndarray:
    """Return the n-grams that pass the filter as a four-row array: text index, position, width and hash."""
    seeds, counts = hash_ngrams(words, width)
    cells, masks = _bloom_filter_bits(seeds, len(bloom))
    bounds = lengths_to_offsets(counts)
    hits = np.flatnonzero(bloom[cells] & masks == masks)
    rows = np.searchsorted(bounds, hits, "right") - 1
    return np.array(
        [
            rows,
            hits - bounds[rows],
            np.full(len(hits), width),
            seeds[hits].view(np.int64),
        ]
    )


def _extract_document_excerpts(
    batches: Iterator[pa.RecordBatch],
    bloom: Broadcast,
    widths: Sequence[int],
    least_words: int,
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words, offsets = hash_alphanumeric_words(batch["text"])
        hits = np.hstack(
            [
                _probe_bloom_filter((words, offsets), width, bloom.value)
                for width in widths
            ]
        )
        hits = hits[:, np.argsort(hits[0], kind="stable")]
        indices = []
        records = []
        for start, count in zip(*find_runs(hits[0])):
            rows, positions, seed_widths, seeds = hits[:, start : start + count]
            excerpt, source_positions = build_excerpt(
                words[offsets[rows[0]] :], positions, seed_widths
            )
            if len(excerpt) >= least_words:
                indices.append(rows[0])
                records.append(
                    {
                        "words": excerpt.tobytes(),
                        "seeds": np.unique(seeds),
                        "origins": source_positions.astype(np.int32),
                    }
                )
        if indices:
            columns = (
                batch.select(DOCUMENT_KEY).take(indices).columns
                + pa.RecordBatch.from_pylist(records, EXCERPT_SCHEMA).columns
            )
            yield pa.record_batch(columns, [*DOCUMENT_KEY, *EXCERPT_SCHEMA.names])


def _words_key() -> Column:
    return F.unhex(F.md5("words"))


class SeedJoin:
    """Join of a corpus and a benchmark on seeds of ``width`` words, materialized in the shared directory.

    ``items`` maps each item to its ``passage`` key. ``holders`` maps each document to its ``excerpt`` key and the
    source positions (``origins``) of the excerpt's words. ``passages`` and ``excerpts`` map those keys to the
    hashed ``words``.
    """

    def __init__(
        self,
        docs: DataFrame,
        benchmark: DataFrame,
        threshold: float,
        width: int,
        filter_bytes: int,
    ):
        if not 0 < threshold <= 1 or width < 1:
            raise ValueError(
                "The threshold must be in (0, 1] and a match at least one word long"
            )
        self.threshold, self.width = threshold, width
        metrics = F.struct(
            F.collect_set("width"), F.sum(F.size("seeds")), F.min("needed")
        )
        items, (widths, *stats) = materialize_with_metric(
            save, self._items(benchmark), metrics
        )
        self.items = items.select("item_id", "passage").distinct()
        self.passages = save(items.drop("item_id").dropDuplicates(["passage"]))

        n_seeds, min_words = (stat or 0 for stat in stats)
        bloom = docs.sparkSession.sparkContext.broadcast(
            self._bloom(min(n_seeds * CELLS_PER_SEED, filter_bytes // 8))
        )
        extract = partial(
            _extract_document_excerpts,
            bloom=bloom,
            widths=list(widths) or [width],
            least_words=min_words,
        )
        schema = "doc_id bigint, text_key int, words binary, seeds array<bigint>, origins array<int>"
        texts = select_valid_documents(docs).withColumn("text", valid_text())
        doc_excerpts = save(
            texts.mapInArrow(extract, schema).withColumn("excerpt", _words_key())
        )
        bloom.destroy()
        self.holders = doc_excerpts.select(
            *DOCUMENT_KEY, "excerpt", "origins"
        ).distinct()
        self.excerpts = save(
            doc_excerpts.select("excerpt", "words", "seeds").dropDuplicates(["excerpt"])
        )

    def _items(self, benchmark: DataFrame) -> DataFrame:
        """Return items with at least one word, with their seed ``width`` and the word count ``needed`` to match."""
        texts = benchmark.select(
            F.col("item_id").cast("bigint"), valid_text().alias("text")
        )
        schema = "item_id bigint, words binary, seeds array<bigint>, width bigint"
        item_seeds = texts.mapInArrow(
            partial(_extract_item_seeds, width=self.width), schema
        )
        # Lower the threshold slightly so floating-point error cannot round the word count up by one.
        min_words = F.greatest(
            "width",
            F.ceil(
                (F.size("seeds") + F.col("width") - 1) * (self.threshold * (1 - 1e-12))
            ),
        )
        return item_seeds.filter(F.size("seeds") > 0).withColumns(
            {"passage": _words_key(), "needed": min_words}
        )

    def _bloom(self, max_cells: int) -> np.ndarray:
        """Build the Bloom filter of all seeds. Cells are merged on the executors, so only the filter is collected."""
        n_cells = 1 << max(max_cells, 1).bit_length() - 1

        def compute_masks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch(
                    list(
                        _bloom_filter_bits(batch["seeds"].flatten().to_numpy(), n_cells)
                    ),
                    ["cell", "bits"],
                )

        masks = self.passages.select("seeds").mapInArrow(
            compute_masks, "cell bigint, bits bigint"
        )
        merged = masks.groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
        cells = np.zeros(n_cells, np.int64)
        cells[merged["cell"].to_numpy()] = merged["bits"].to_numpy()
        return cells

    def _held_seeds(self) -> DataFrame:
        return self.excerpts.select("excerpt", F.explode("seeds").alias("seed"))

    def probes(self) -> DataFrame:
        """Return each passage's join seeds and the number of words still ``missing`` after its common seeds.

        Seeds that occur in no document are dropped, as are passages that even the whole corpus cannot match.
        """
        seed_counts = save(
            self._held_seeds().groupBy("seed").agg(F.count("*").alias("holders"))
        )
        seeds = self.passages.select(
            "passage", "needed", "width", F.posexplode("seeds").alias("place", "seed")
        )
        matched_seeds = save(
            salted_join(seeds, seed_counts, ["seed"], "inner", ["passage", "place"])
        )

        words = matched_seeds.withColumn(
            "word", F.explode(F.sequence("place", F.col("place") + F.col("width") - 1))
        )
        max_freqs = words.groupBy("passage", "needed", "word").agg(
            F.max("holders").alias("holders")
        )
        ranked = max_freqs.groupBy("passage", "needed").agg(
            F.sort_array(F.collect_list("holders"), False).alias("all")
        )
        with_cutoff = ranked.withColumn(
            "most", COMMON_FACTOR * F.get("all", F.col("needed").cast("int") - 1)
        )
        n_common_words = F.size(F.filter("all", lambda freq: freq > F.col("most")))
        cutoffs = with_cutoff.select(
            "passage", "most", (F.col("needed") - n_common_words).alias("missing")
        )
        rare_seeds = matched_seeds.join(cutoffs, "passage").filter("holders <= most")
        return rare_seeds.groupBy("passage", "missing", "seed").agg(
            F.sum("width").alias("covers")
        )

    def candidates(self) -> DataFrame:
        """Return the (``excerpt``, ``passage``) pairs whose shared seeds may reach the coverage threshold."""
        shared_seeds = salted_join(
            self._held_seeds(), save(self.probes()), ["seed"], "inner", ["excerpt"]
        )
        coverage = shared_seeds.groupBy("excerpt", "passage", "missing").agg(
            F.sum("covers").alias("covers")
        )
        return coverage.filter("covers >= missing").select("excerpt", "passage")
