"""Cluster vectors into cells and compute per-cell upper bounds on the inner product with a query.

Each vector is assigned to its nearest centroid, so vectors in a cell have similar norm and direction. Centroids
are fitted on a bounded sample and affect only performance. The bounds are computed from all vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordferry.llm.arrays import ranges, find_runs
from recordferry.workspace import save

# These limit driver memory: the number of components in the sample, and likewise in each ``CellIndex`` array.
SAMPLE_VALUES = 2**20
MAX_CELLS = 1024
KMEANS_ITERATIONS = 4
# Maximum number of components or scores that a task processes at once.
MATRIX_VALUES = 2**21
# Components are clipped to this magnitude during cell selection so that squared distances stay finite.
MAX_COORDINATE = 1e100
# Each bound is widened by this fraction of its terms, which exceeds the floating-point summation error.
ROUNDING_TOLERANCE = 1e-9


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Convert vectors to a zero-padded matrix with one row per vector."""
    lengths = pc.list_value_length(vectors).to_numpy()
    padded = np.zeros((len(vectors), dimensions))
    padded.ravel()[ranges(np.arange(len(vectors)) * dimensions, lengths)] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return padded


def iter_batch_matrices(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batch slices small enough to compare with all centroids, each with its ``vector`` column as a matrix."""
    chunk_size = max(1, MATRIX_VALUES // max(centroids.shape))
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            chunk = batch.slice(start, chunk_size)
            yield chunk, to_padded_matrix(chunk["vector"], centroids.shape[1])


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmax(
        2 * points.clip(-MAX_COORDINATE, MAX_COORDINATE) @ centroids.T
        - (centroids**2).sum(axis=1),
        axis=1,
    )


def _fit_centroids(sample: np.ndarray, max_centroids: int) -> np.ndarray:
    """Fit up to ``max_centroids`` centroids using k-means with farthest-first seeding (Gonzalez, 1985)."""
    sample = sample.clip(-MAX_COORDINATE, MAX_COORDINATE)
    seeds = []
    distances = np.full(len(sample), np.inf)
    while len(seeds) < max_centroids and distances.max() > 0:
        seeds.append(distances.argmax())
        distances = np.minimum(
            distances, ((sample - sample[seeds[-1]]) ** 2).sum(axis=1)
        )
    centroids = sample[seeds]
    for _ in range(KMEANS_ITERATIONS):
        assignments = _nearest_centroids(sample, centroids)
        for cell in np.unique(assignments):
            centroids[cell] = sample[assignments == cell].mean(axis=0)
    return centroids


@dataclass(frozen=True)
class CellIndex:
    """The centroid, vector count, bounding box and bounding ball of each cell."""

    centres: np.ndarray
    sizes: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray
    radii: np.ndarray

    def most_promising(self, queries: np.ndarray) -> np.ndarray:
        """Return, for each query, the non-empty cell whose centroid has the highest inner product with it."""
        return np.argmax(
            np.where(
                self.sizes > 0,
                queries.clip(-MAX_COORDINATE, MAX_COORDINATE) @ self.centres.T,
                -np.inf,
            ),
            axis=1,
        )

    def within_reach(self, queries: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return a mask of the cells that might meet each query's score threshold. Overflow never prunes a cell."""
        with np.errstate(over="ignore", invalid="ignore"):
            box_bound = (
                queries.clip(min=0) @ self.highest.T
                + queries.clip(max=0) @ self.lowest.T
            )
            box_bound += ROUNDING_TOLERANCE * (
                np.abs(queries) @ np.maximum(self.highest, -self.lowest).T
            )
            radius_term = np.outer(np.linalg.norm(queries, axis=1), self.radii)
            ball_bound = (
                queries @ self.centres.T
                + radius_term
                + ROUNDING_TOLERANCE
                * (np.abs(queries) @ np.abs(self.centres).T + radius_term)
            )
            return (self.sizes > 0) & ~(
                thresholds[:, None] > np.fmin(box_bound, ball_bound)
            )


def _compute_cell_bounds(
    assigned_vectors: DataFrame, centroids: np.ndarray
) -> CellIndex:
    """Compute each cell's size and bounds. Distance from the centroid is aggregated as an extra dimension."""
    width = centroids.shape[1] + 1

    def compute_partition_bounds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        minima = np.full((len(centroids), width), np.inf)
        maxima = np.full((len(centroids), width), -np.inf)
        sizes = np.zeros(len(centroids), np.int64)
        for chunk, points in iter_batch_matrices(
            (batch.sort_by("cell") for batch in batches), centroids
        ):
            cells = chunk["cell"].to_numpy()
            with np.errstate(over="ignore"):
                points = np.column_stack(
                    [points, np.linalg.norm(points - centroids[cells], axis=1)]
                )
            starts, counts = find_runs(cells)
            cells = cells[starts]
            minima[cells] = np.minimum(
                minima[cells], np.minimum.reduceat(points, starts)
            )
            maxima[cells] = np.maximum(
                maxima[cells], np.maximum.reduceat(points, starts)
            )
            sizes[cells] += counts
        cell, dimension = populated = np.nonzero(minima <= maxima)
        columns = {
            "low": minima[populated],
            "high": maxima[populated],
            "size": sizes[cell],
        }
        yield pa.record_batch({"cell": cell, "dimension": dimension} | columns)

    partial_bounds = assigned_vectors.mapInArrow(
        compute_partition_bounds,
        "cell bigint, dimension bigint, low double, high double, size bigint",
    )
    bounds = (
        partial_bounds.groupBy("cell", "dimension")
        .agg(F.min("low"), F.max("high"), F.sum("size"))
        .toArrow()
    )
    cell, dimension, *aggregates = (column.to_numpy() for column in bounds.columns)
    minima, maxima, sizes = cell_stats = np.zeros(
        (len(aggregates), len(centroids), width)
    )
    cell_stats[:, cell, dimension] = aggregates
    return CellIndex(
        centroids,
        sizes[:, -1].astype(np.int64),
        minima[:, :-1],
        maxima[:, :-1],
        maxima[:, -1],
    )


def assign_cells(
    vectors: DataFrame, num_vectors: int, dimensions: int, max_cells: int
) -> tuple[DataFrame, CellIndex]:
    """Assign each (``vec_id``, ``vector``) row to one of at most ``max_cells`` cells and build the cell index."""
    sample_size = max(1, SAMPLE_VALUES // dimensions)
    sample = (
        vectors.sample(min(1.0, sample_size / max(num_vectors, 1)), seed=0)
        .limit(sample_size)
        .toArrow()
    )
    points = (
        to_padded_matrix(sample.sort_by("vec_id")["vector"], dimensions)
        if len(sample)
        else np.zeros((1, dimensions))
    )
    centroids = _fit_centroids(points, min(max_cells, MAX_CELLS))

    def add_cell_column(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, points in iter_batch_matrices(batches, centroids):
            yield chunk.append_column(
                "cell", pa.array(_nearest_centroids(points, centroids))
            )

    assigned_vectors = save(
        vectors.mapInArrow(
            add_cell_column, "vec_id bigint, vector array<double>, cell bigint"
        )
    )
    return assigned_vectors, _compute_cell_bounds(assigned_vectors, centroids)
