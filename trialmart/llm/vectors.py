"""Shared utilities for embedding operators: vector validation, bounded sampling and k-means."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    col,
    lit,
    xxhash64,
)

from trialmart.sources.scratch import materialize

MAX_SAMPLE_VALUES = 2**24
# Maximum number of cells in a score or distance matrix that a task processes at once.
MAX_MATRIX_CELLS = 2**21


class VectorSet(NamedTuple):
    """A DataFrame of unique `vec_id` and `vector` rows, with its row count and common vector dimension."""

    rows: DataFrame
    size: int
    dimension: int


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Materialize the valid rows of `embeddings` (`vec_id`, `embedding`) as a scratch table of `vec_id` and `vector`.

    Drops rows with a null id, and vectors that are null, all zero, or contain a null or non-finite component.
    Rows with the same id are deduplicated by keeping the greatest vector.
    """
    min_value = array_min("embedding")
    max_value = array_max("embedding")
    is_finite = (
        ~array_contains("embedding", float("nan"))
        & (min_value > float("-inf"))
        & (max_value < float("inf"))
    )
    valid_df = embeddings.filter(
        col("vec_id").isNotNull() & is_finite & ((min_value != 0) | (max_value != 0))
    )
    return materialize(
        valid_df.groupBy(col("vec_id").cast("long")).agg(
            F.max("embedding").alias("vector")
        )
    )


def split_by_dimension(df: DataFrame) -> list[VectorSet]:
    """Split the rows into one set per `vector` dimension, since dot products require equal dimensions."""
    dimension_counts = sorted(df.groupBy(F.size("vector")).count().collect())
    return [
        VectorSet(df.filter(F.size("vector") == dimension), size, dimension)
        for dimension, size in dimension_counts
    ]


def sample_vectors(vectors: VectorSet, max_rows: int, seed: int) -> pa.Table:
    """Sample by id hash, returning at most `max_rows` rows and `MAX_SAMPLE_VALUES` vector components."""
    sample_size = max(1, min(max_rows, MAX_SAMPLE_VALUES // vectors.dimension))
    uniform_hash = xxhash64(lit(seed), "vec_id") / 2.0**64 + 0.5
    return (
        vectors.rows.filter(uniform_hash < (1.1 * sample_size + 50) / vectors.size)
        .orderBy(uniform_hash, "vec_id")
        .limit(sample_size)
        .toArrow()
    )


def iter_row_chunks(num_rows: int, cells_per_row: int) -> Iterator[slice]:
    """Yield row slices sized to stay within `MAX_MATRIX_CELLS`."""
    chunk_size = max(1, MAX_MATRIX_CELLS // cells_per_row)
    return (
        slice(start, min(start + chunk_size, num_rows))
        for start in range(0, num_rows, chunk_size)
    )


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distance matrix, with one row per point and one column per centroid."""
    distances = points @ (-2 * centroids.T)
    distances += (centroids**2).sum(axis=1)
    distances += (points**2).sum(axis=1, keepdims=True)
    return distances


def find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centroid."""
    chunks = iter_row_chunks(len(points), len(centroids))
    return np.concatenate(
        [squared_distances(points[chunk], centroids).argmin(axis=1) for chunk in chunks]
    )


def fit_k_means(points: np.ndarray, k: int, steps: int = 8) -> np.ndarray:
    """Fit up to `k` centroids with Lloyd's algorithm. `points` must be shuffled, as the first `k` initialize them."""
    centroids = points[:k]
    for _ in range(steps):
        labels = find_nearest_centroids(points, centroids)
        order = np.argsort(labels, kind="stable")
        _, starts, sizes = np.unique(
            labels[order], return_index=True, return_counts=True
        )
        centroids = np.add.reduceat(points[order], starts) / sizes[:, None]
    return centroids
