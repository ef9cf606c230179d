"""Exact top-k inner product search with the threshold algorithm (Fagin, Lotem and Naor, 2001).

Vectors are clustered into cells, and cells are split into shards of bounded size. Each task searches one shard for
a block of queries by sorting the shard on every dimension and scanning the sorted lists. The values at the current
depth give an upper bound on the score of any unseen vector, so a query terminates early once its kth best score
exceeds that bound.

Each query first probes one shard of its most promising cell. Its kth score is then used to prune the cells whose
upper bound is too low. If the vectors have no cluster structure, every cell may still have to be probed.

Components are quantised to integers, which makes scores and ties exact and independent of summation order.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordferry.llm.arrays import lengths_to_offsets, find_runs
from recordferry.llm.cells import (
    MATRIX_VALUES,
    ROUNDING_TOLERANCE,
    CellIndex,
    assign_cells,
    to_padded_matrix,
    iter_batch_matrices,
)
from recordferry.operators.skew import salted_join
from recordferry.workspace import materialize_with_metric, save

SHARD_VALUES = 2**20
SHARD_KEY = ["cell", "part"]
NO_SCORE = np.iinfo(np.int64).min
# Scores saturate at plus or minus this value, which signals an overflow.
OVERFLOW_SCORE = np.iinfo(np.int64).max


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute all pairwise inner products. Floating point is much faster, and exact while sums stay below 2**53."""
    queries, vectors = queries.astype(np.float64, copy=False), vectors.astype(
        np.float64, copy=False
    )
    bound = (
        math.prod(
            max(float(np.abs(side).max(initial=0)), 1) for side in (queries, vectors)
        )
        * queries.shape[1]
    )
    if bound < 2.0**62:
        exact_type = np.float64 if bound < 2.0**53 else np.int64
        return (queries.astype(exact_type) @ vectors.astype(exact_type).T).astype(
            np.int64
        )
    is_exact = np.abs(queries) @ np.abs(vectors).T < 2.0**52
    products = np.where(is_exact, queries @ vectors.T, 0).astype(np.int64)
    for query, row in zip(*np.nonzero(~is_exact)):
        score = sum(
            int(left) * int(right)
            for left, right in zip(queries[query].tolist(), vectors[row].tolist())
        )
        products[query, row] = max(-OVERFLOW_SCORE, min(score, OVERFLOW_SCORE))
    return products


class SortedLists:
    """A per-dimension sorted index over integer vectors. ``ids`` must be in ascending order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.order = np.argsort(vectors, axis=0)
        self.scored_pairs = 0

    def _bounds(self, queries: np.ndarray, depth: int) -> np.ndarray:
        """Return each query's upper bound on scores from ``depth`` on, with a margin for floating point error."""
        dimensions = np.arange(self.vectors.shape[1])
        lowest, highest = (
            self.vectors[self.order[position], dimensions]
            for position in (depth, -1 - depth)
        )
        terms = queries * np.where(queries > 0, highest, lowest).astype(np.float64)
        return terms.sum(axis=1) + ROUNDING_TOLERANCE * np.abs(terms).sum(axis=1)

    def _accessed(self, queries: np.ndarray, start: int, stop: int) -> np.ndarray:
        """Return the rows between two depths, scanning descending for positive weights and ascending for negative."""
        from_top = self.order[::-1][start:stop, (queries > 0).any(axis=0)]
        from_bottom = self.order[start:stop, (queries < 0).any(axis=0)]
        return np.concatenate([from_top.ravel(), from_bottom.ravel()])

    def search(
        self,
        query_ids: np.ndarray | None,
        queries: np.ndarray,
        k: int,
        min_scores: np.ndarray | int = NO_SCORE,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the scores and row indices of each query's top ``k``, padded with ``NO_SCORE``.

        The row with the query's own id and rows below its minimum score are excluded. Queries advance together,
        doubling the scan depth and sharing their random accesses, so each step needs only one matrix product.
        """
        scores = np.full((len(queries), k), NO_SCORE)
        rows = np.zeros((len(queries), k), np.int64)
        seen = np.zeros(len(self.ids), bool)
        active = np.arange(len(queries))
        depth = 0
        while len(active):
            stop = min(2 * depth + 1, len(self.ids))
            accessed = np.full(len(self.ids), stop == len(self.ids))
            accessed[self._accessed(queries[active], depth, stop)] = True
            new_rows = np.flatnonzero(accessed & ~seen)
            seen = seen | accessed
            depth = stop

            new_scores = _inner_products(queries[active], self.vectors[new_rows])
            self.scored_pairs += new_scores.size
            if query_ids is not None:
                new_scores[query_ids[active, None] == self.ids[new_rows]] = NO_SCORE
            candidate_rows = np.hstack(
                [rows[active], np.broadcast_to(new_rows, new_scores.shape)]
            )
            scores[active], rows[active] = _top_k_scores(
                np.hstack([scores[active], new_scores]), candidate_rows, k
            )
            if seen.all():
                break
            # Compare strictly: an unseen vector that ties with the kth score may still have a smaller id.
            thresholds = np.maximum(scores[:, -1], min_scores)[active]
            active = active[
                (thresholds == NO_SCORE)
                | ~(thresholds > self._bounds(queries[active], depth))
            ]
        return (
            np.where(scores >= np.reshape(min_scores, (-1, 1)), scores, NO_SCORE),
            rows,
        )


def _top_k_scores(
    scores: np.ndarray, rows: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's ``k`` highest scores and their row indices, breaking ties by the smaller index."""
    query_idx, candidate_idx = np.nonzero(
        scores >= np.partition(scores, -k, axis=1)[:, -k, None]
    )
    scores = scores[query_idx, candidate_idx]
    rows = rows[query_idx, candidate_idx]
    run_starts, _ = find_runs(query_idx)
    top_idx = np.lexsort([rows, ~scores, query_idx])[run_starts[:, None] + np.arange(k)]
    return scores[top_idx], rows[top_idx]


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, exclude_own: bool
) -> Iterator[list[np.ndarray]]:
    shard = shard.sort_by("vec_id")
    dimensions = max(
        pc.max(pc.list_value_length(side["vector"])).as_py() for side in (shard, block)
    )
    index = SortedLists(
        shard["vec_id"].to_numpy(), to_padded_matrix(shard["vector"], dimensions)
    )
    batch_size = max(1, MATRIX_VALUES // (len(shard) + k))
    for start in range(0, len(block), batch_size):
        queries = block.slice(start, batch_size)
        ids = queries["vec_id"].to_numpy()
        min_scores = queries["floor"].to_numpy()
        with np.errstate(over="ignore", invalid="ignore"):
            scores, rows = index.search(
                ids if exclude_own else None,
                to_padded_matrix(queries["vector"], dimensions),
                k,
                min_scores,
            )
        is_hit = scores != NO_SCORE
        yield [
            np.repeat(ids, is_hit.sum(axis=1)),
            index.ids[rows[is_hit]],
            scores[is_hit],
        ]


def _quantise_vectors(rows: DataFrame, scale: int) -> tuple[DataFrame, int, int]:
    """Quantise valid vectors to integer-valued doubles and deduplicate them by id.

    Returns the vectors, their count and their maximum length (at least 1).
    """

    def quantise(x: Column) -> Column:
        scaled = x.cast("double") * scale
        clamped = F.greatest(
            F.lit(-sys.float_info.max), F.least(scaled, F.lit(sys.float_info.max))
        )
        return F.when(
            F.abs(scaled) < 2.0**52, F.floor(scaled).cast("double")
        ).otherwise(clamped)

    # NaN compares as greater than any number, and a null component makes the condition null.
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    valid_rows = rows.filter(F.col("vec_id").isNotNull() & is_finite)
    vector = F.max(F.transform("embedding", quantise)).alias("vector")
    deduplicated = valid_rows.groupBy(
        F.col("vec_id").cast("bigint").alias("vec_id")
    ).agg(vector)
    vectors, (count, max_length) = materialize_with_metric(
        save, deduplicated, F.array(F.count("*"), F.max(F.size("vector")))
    )
    return vectors, count, max_length or 1


def _assign_first_cells(queries: DataFrame, cells: CellIndex) -> DataFrame:
    """Add a ``first_cell`` column with the cell that each query probes first."""

    def add_first_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, points in iter_batch_matrices(batches, cells.centres):
            yield batch.append_column(
                "first_cell", pa.array(cells.most_promising(points))
            )

    return save(
        queries.mapInArrow(
            add_first_cell, f"{queries.schema.toDDL()}, first_cell bigint"
        )
    )


def _explode_candidate_cells(queries: DataFrame, cells: CellIndex) -> DataFrame:
    """Explode each query into one row per ``cell`` that could meet its minimum score (``floor``)."""

    def add_candidate_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, points in iter_batch_matrices(batches, cells.centres):
            is_candidate = cells.within_reach(points, batch["floor"].to_numpy())
            cell_ids = pa.ListArray.from_arrays(
                lengths_to_offsets(is_candidate.sum(axis=1)).astype(np.int32),
                np.nonzero(is_candidate)[1],
            )
            yield batch.append_column("cell", cell_ids)

    candidates = save(
        queries.mapInArrow(
            add_candidate_cells, f"{queries.schema.toDDL()}, cell array<bigint>"
        )
    )
    return candidates.withColumn("cell", F.explode("cell"))


def _searched(
    vectors: DataFrame, visits: DataFrame, block_rows: int, k: int, exclude_own: bool
) -> DataFrame:
    """Return the top ``k`` hits for each (query, shard) pair in ``visits``.

    A shard is shuffled once per block of queries that probe it, so unprobed shards are not shuffled.
    """
    hit_schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
    )

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        hits = (
            _search_shard(shard, block, k, exclude_own)
            if len(shard) and len(block)
            else []
        )
        return pa.Table.from_batches(
            [pa.record_batch(columns, hit_schema) for columns in hits], hit_schema
        )

    block_counts = save(
        visits.groupBy(SHARD_KEY).agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
    )
    vectors, visits = (
        salted_join(side, block_counts, SHARD_KEY, "inner", ["vec_id"])
        for side in (vectors, visits)
    )
    all_block_ids = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    block_id = F.pmod(F.xxhash64("vec_id", "blocks"), F.col("blocks"))
    by_shard = vectors.select(
        *SHARD_KEY, all_block_ids.alias("block"), "vec_id", "vector"
    ).groupBy(*SHARD_KEY, "block")
    by_block = visits.select(
        *SHARD_KEY, block_id.alias("block"), "vec_id", "vector", "floor"
    ).groupBy(*SHARD_KEY, "block")
    return by_shard.cogroup(by_block).applyInArrow(
        search, "query_id bigint, vec_id bigint, score bigint"
    )


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    scale: int = 1024,
    exclude_own: bool = True,
    shard_values: int = SHARD_VALUES,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Each component x is quantised to
    floor(``scale`` * x). Ties are broken by the smaller id. ``exclude_own`` excludes matches on the query's own id.
    A shard or block holds about ``shard_values`` components, even if a vector is heavily duplicated.

    Rows with a null id or vector, or a null or non-finite component, are dropped. All others are scored exactly
    regardless of magnitude, and the job fails only if a score in the result overflows 64 bits.
    Shorter and empty vectors are zero-padded. Rows are deduplicated by id, keeping the greatest vector.
    A query with fewer than ``k`` candidates returns them all, so the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    vectors, count, vector_dims = _quantise_vectors(vectors, scale)
    queries, _, query_dims = _quantise_vectors(queries, scale)
    dimensions = max(vector_dims, query_dims)
    shard_rows = max(1, shard_values // (dimensions + 1))
    vectors, cells = assign_cells(
        vectors, count, dimensions, max(1, math.ceil(count / shard_rows))
    )
    num_shards = F.lit(
        [max(1, math.ceil(size / shard_rows)) for size in cells.sizes.tolist()]
    ).cast("array<bigint>")
    num_shards = num_shards[F.col("cell").cast("int")]
    shard_id = F.pmod(F.xxhash64("vec_id"), num_shards)
    vectors = vectors.withColumn("part", shard_id)
    queries = _assign_first_cells(queries, cells)

    probes = queries.withColumnRenamed("first_cell", "cell").withColumns(
        {"part": shard_id, "floor": F.lit(NO_SCORE)}
    )
    hits = save(_searched(vectors, probes, shard_rows, k, exclude_own))
    kth_score = F.when(F.count("*") == k, F.min("score")).alias("floor")
    min_scores = (
        hits.groupBy("query_id").agg(kth_score).withColumnRenamed("query_id", "vec_id")
    )
    queries = queries.join(min_scores, "vec_id", "left").withColumn(
        "floor", F.coalesce("floor", F.lit(NO_SCORE))
    )
    probes = _explode_candidate_cells(queries, cells).withColumn(
        "part", F.explode(F.sequence(F.lit(0), num_shards - 1))
    )
    probes = probes.filter(
        (F.col("cell") != F.col("first_cell")) | (F.col("part") != shard_id)
    )
    hits = hits.unionByName(_searched(vectors, probes, shard_rows, k, exclude_own))

    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    top_hits = hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
    error = F.raise_error(
        F.format_string(
            "The score of %d for query %d overflows; lower the scale",
            "vec_id",
            "query_id",
        )
    )
    return top_hits.withColumn(
        "score",
        F.when(F.abs("score") < OVERFLOW_SCORE, F.col("score")).otherwise(error),
    )
