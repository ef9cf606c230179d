"""Exact top-k BM25 search over an index built by ``signatures``.

The bit slices of a query's terms give the candidate documents for each term and a maximum term frequency. Their
weighted sum is an upper bound on each document's score. A document is pruned only if its bound is below the kth
best exact score so far. All others are rescored from exact term frequencies, so false positives cost only time.

Each task keeps its top k hits per query, which are then merged. Queries are processed in passes of bounded size,
so peak memory depends on neither the corpus size nor the number of queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordferry.llm.arrays import (
    lengths_to_offsets,
    offsets_to_run_ids,
    ranges,
    row_slices,
    run_sums,
    find_runs,
    split_batches,
)
from recordferry.llm.signatures import (
    SignatureBlock,
    tokenize_terms,
    index_documents,
    term_hashes,
)
from recordferry.operators.frames import union_all
from recordferry.operators.skew import salted_join
from recordferry.session import overridden
from recordferry.workspace import materialize_with_metric, save

# Approximate amount of query text broadcast for each pass over the index.
PASS_BYTES = 2**22
# Upper bounds are summed in float32, PANEL_TERMS terms at a time. MARGIN covers the rounding error.
PANEL_TERMS, MARGIN = 2**10, 1 + 2**-10
MERGE_FAN_IN = 16
# Each block is a large row, so the Parquet writer must check the row group size after every row.
LARGE_ROW_WRITE_OPTIONS = {
    "parquet.page.size.row.check.min": 1,
    "parquet.block.size": 2**25,
    "parquet.enable.dictionary": False,
}
# For the same reason, keep Parquet reader batches and the Arrow batches sent to Python small.
SMALL_BATCH_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "2",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


@dataclass(frozen=True)
class BM25Scorer:
    """Fixed-point BM25. ``documents`` and ``terms`` are corpus totals; ``k1`` is in tenths and ``b`` in hundredths."""

    documents: int
    terms: int
    k1: int
    b: int

    def damping(self, doc_lengths: np.ndarray) -> np.ndarray:
        """Return each document's length normalisation term for the denominator of ``saturation``."""
        scaled_lengths = [
            self.b * length * self.documents // self.terms
            for length in doc_lengths.tolist()
        ]
        return self.k1 * (100 - self.b + np.array(scaled_lengths))

    @staticmethod
    def saturation(term_freqs: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return the saturated term frequency, from 0 to a million. It is non-decreasing in ``term_freqs``."""
        return 10**9 * term_freqs // np.maximum(1000 * term_freqs + norms, 1)


class TopKSearch:
    """Running top ``k`` documents per query. The term entries of query n span ``offsets[n]:offsets[n + 1]``."""

    def __init__(
        self,
        terms: pa.DictionaryArray,
        weights: np.ndarray,
        offsets: np.ndarray,
        scorer: BM25Scorer,
        k: int,
    ):
        self.terms = terms.dictionary
        self.entries = terms.indices.to_numpy()
        self.weights = weights
        self.hashes = term_hashes(self.terms)
        self.offsets = offsets
        self.scoring = scorer
        self.k = k
        self.scores, self.doc_ids = np.zeros((2, len(offsets) - 1, k), np.int64)
        self.rescored_pairs = 0

    def bounds(
        self, block: SignatureBlock, norms: np.ndarray, query_slice: slice
    ) -> np.ndarray:
        """Return an upper bound on the score for each query in ``query_slice`` and each document in the block."""
        offsets = self.offsets[query_slice.start : query_slice.stop + 1]
        doc_indices = np.arange(len(norms), dtype=np.int32)
        terms, columns = np.unique(
            self.entries[offsets[0] : offsets[-1]], return_inverse=True
        )
        weights = np.zeros((len(offsets) - 1, len(terms)), np.float32)
        weights[offsets_to_run_ids(offsets), columns] = self.weights[
            offsets[0] : offsets[-1]
        ]
        tf_bounds = self.scoring.saturation(block.most_occurrences(), norms).T.astype(
            np.float32, order="C"
        )
        sums = np.zeros((len(weights), len(doc_indices)))
        for start in range(0, len(terms), PANEL_TERMS):
            term_slice = slice(start, start + PANEL_TERMS)
            sums += weights[:, term_slice] @ tf_bounds.take(
                doc_indices * tf_bounds.shape[1]
                + block.tiers_reached(self.hashes[terms[term_slice]])
            )
        return sums * MARGIN

    def _rescore(
        self,
        block: SignatureBlock,
        norms: np.ndarray,
        term_indices: np.ndarray,
        queries: np.ndarray,
        doc_indices: np.ndarray,
    ) -> None:
        self.rescored_pairs += len(queries)
        query_lengths = self.offsets[queries + 1] - self.offsets[queries]
        for pairs in row_slices(lengths_to_offsets(query_lengths)):
            entries = ranges(self.offsets[queries[pairs]], query_lengths[pairs])
            entry_docs = np.repeat(doc_indices[pairs], query_lengths[pairs])
            tf_scores = self.scoring.saturation(
                block.occurrences(entry_docs, term_indices[self.entries[entries]]),
                norms[entry_docs],
            )
            scores = run_sums(
                self.weights[entries] * tf_scores,
                lengths_to_offsets(query_lengths[pairs]),
            )
            self._keep_best(queries[pairs], block.doc_ids[doc_indices[pairs]], scores)

    def _keep_best(
        self, queries: np.ndarray, doc_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        unique_queries = np.unique(queries)
        queries = np.append(np.repeat(unique_queries, self.k), queries)
        doc_ids = np.append(self.doc_ids[unique_queries], doc_ids)
        scores = np.append(self.scores[unique_queries], scores)
        order = np.lexsort([doc_ids, -scores, queries])
        top_k = order[find_runs(queries[order])[0][:, None] + np.arange(self.k)]
        self.doc_ids[unique_queries], self.scores[unique_queries] = (
            doc_ids[top_k],
            scores[top_k],
        )

    def visit(self, block: SignatureBlock) -> None:
        """Score a block's highest-bound documents first to raise the top-k threshold, then any that can still reach it."""
        norms = self.scoring.damping(block.lengths)
        term_indices = block.places_of(self.terms)
        for query_slice in row_slices(self.offsets, PANEL_TERMS):
            bounds = self.bounds(block, norms, query_slice)
            num_top = min(self.k, len(norms))
            has_top_bound = (
                bounds >= np.partition(bounds, -num_top, axis=1)[:, -num_top, None]
            )
            for is_candidate in (has_top_bound, ~has_top_bound):
                # Include ties with the kth score, since the document may win on a smaller id.
                doc_indices, queries = np.nonzero(
                    (
                        is_candidate
                        & (bounds >= np.maximum(self.scores[query_slice, -1:], 1))
                    ).T
                )
                self._rescore(
                    block, norms, term_indices, query_slice.start + queries, doc_indices
                )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        terms, offsets = tokenize_terms(batch["text"])
        tokens = pa.table(
            {
                "item_id": batch["item_id"].take(offsets_to_run_ids(offsets)),
                "term": terms.dictionary_decode(),
            }
        )
        yield from tokens.group_by(tokens.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        ).to_batches()


def _weighted_terms(index: DataFrame, queries: DataFrame, num_docs: int) -> DataFrame:
    """Return the query terms that can contribute to a score, with ``weight`` set to IDF times query term frequency."""
    texts_df = (
        queries.groupBy(F.col("item_id").cast("bigint").alias("item_id"))
        .agg(F.max("text").alias("text"))
        .dropna()
    )
    query_terms_df = save(
        texts_df.mapInArrow(
            _count_terms, "item_id bigint, term binary, count_all bigint"
        )
    )
    block_terms_df = index.select(F.inline(F.arrays_zip("terms", "holders"))).toDF(
        "term", "holders"
    )
    # Each block lists a term only once, so even the most frequent term does not skew this join.
    doc_freqs_df = save(
        block_terms_df.join(
            save(query_terms_df.select("term").distinct()), "term", "left_semi"
        )
        .groupBy("term")
        .sum("holders")
    )
    idf = F.floor(
        1000 * F.ln(F.lit(2.0 * num_docs + 2) / (2 * F.col("sum(holders)") + 1))
    )
    joined_df = salted_join(
        query_terms_df, doc_freqs_df, ["term"], "inner", ["item_id"]
    )
    return joined_df.select(
        "item_id", "term", (idf * F.col("count_all")).alias("weight")
    ).filter("weight > 0")


def _search_pass(
    index: DataFrame, terms: DataFrame, scorer: BM25Scorer, k: int
) -> DataFrame:
    """Return each task's top ``k`` hits for the queries in one pass."""
    broadcast_terms = index.sparkSession.sparkContext.broadcast(
        terms.toArrow().sort_by("item_id")
    )

    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, terms, weights = (
            column.combine_chunks() for column in broadcast_terms.value.columns
        )
        query_starts, query_lengths = find_runs(item_ids.to_numpy())
        search = TopKSearch(
            terms.dictionary_encode(),
            weights.to_numpy(),
            lengths_to_offsets(query_lengths),
            scorer,
            k,
        )
        for batch in batches:
            for row in range(len(batch)):
                search.visit(SignatureBlock.of_row(batch, row))
        hit_indices = np.nonzero(search.scores)
        hits = {
            "item_id": item_ids.take(query_starts[hit_indices[0]]),
            "doc_id": search.doc_ids[hit_indices],
            "score": search.scores[hit_indices],
        }
        yield pa.record_batch(hits)

    with overridden(index.sparkSession, SMALL_BATCH_CONF):
        hits_df = save(
            index.drop("holders").mapInArrow(
                search_blocks, "item_id bigint, doc_id bigint, score bigint"
            )
        )
    broadcast_terms.destroy()
    return hits_df


def _top_k_hits(hits_df: DataFrame, partition_cols: list[str], k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(F.desc("score"), "doc_id")
    )
    return hits_df.select("item_id", rank.alias("rank"), "doc_id", "score").filter(
        F.col("rank") <= k
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    *,
    k1: int = 12,
    b: int = 25,
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """Return each query's top ``k`` hits in a stored index: ``item_id``, 1-based ``rank``, ``doc_id`` and ``score``.

    For N documents with L terms in total, a term found in df documents has IDF floor(1000 ln((2N + 2) / (2df + 1))).
    For a document of length n with term frequency tf, each occurrence of the term in the query adds that IDF times
    10**9 tf // (1000 tf + ``k1`` (100 - ``b`` + ``b`` n N // L)). Only positive scores are returned, so a query may
    have fewer than ``k`` hits. Ties go to the smaller ``doc_id``.

    ``queries`` needs ``item_id`` and a ``text`` of any length; other columns are ignored. Rows are deduplicated by
    id, keeping the maximum text. Null ids, texts without terms and empty input on either side produce no rows.
    """
    if k < 1 or k1 < 0 or not 0 <= b <= 100:
        raise ValueError("k must be positive, k1 not negative, and b from 0 to 100")
    num_docs, num_terms = (
        total or 0
        for total in index.agg(F.sum("n_documents"), F.sum("n_terms")).first()
    )
    terms_df, query_bytes = materialize_with_metric(
        save, _weighted_terms(index, queries, num_docs), F.sum(F.length("term") + 8)
    )
    num_passes = math.ceil((query_bytes or 1) / pass_bytes)
    scorer = BM25Scorer(num_docs, num_terms, k1, b)
    pass_id = F.pmod(F.xxhash64("item_id"), F.lit(num_passes))
    hits_df = union_all(
        _search_pass(index, terms_df.filter(pass_id == i), scorer, k)
        for i in range(num_passes)
    )
    # Merge in two stages so that no single task receives a query's hits from every partition.
    salted_df = hits_df.withColumn(
        "way", F.pmod(F.spark_partition_id(), F.lit(MERGE_FAN_IN))
    )
    return _top_k_hits(_top_k_hits(salted_df, ["item_id", "way"], k), ["item_id"], k)


def rank_documents(
    docs: DataFrame, queries: DataFrame, k: int = 20, *, k1: int = 12, b: int = 25
) -> DataFrame:
    """Index a corpus and search it once. See ``signatures.index_documents`` and ``search_index`` for edge cases."""
    return search_index(
        save(index_documents(docs), **LARGE_ROW_WRITE_OPTIONS), queries, k, k1=k1, b=b
    )
