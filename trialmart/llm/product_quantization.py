"""Near-duplicate embedding search by product quantisation over inverted lists (Jégou, Douze and Schmid, 2011).

Vectors are L2-normalised, which turns a cosine threshold into a radius. Each vector is assigned to the list of its
nearest coarse centroid, with one short code per subspace of its residual, and probes the lists that may contain a
neighbour. Within a list, a lookup table of distances from the query residual to all codewords gives the approximate
distance to every entry, and candidates are verified by exact cosine similarity. Each entry stores its quantisation
error, so the lookups never discard a true neighbour. Pairs are counted and merged into components within each task
and are never emitted.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, nvl

from trialmart.llm.arrays import from_matrix, union_components, to_matrix
from trialmart.llm.components import find_connected_components
from trialmart.llm.inverted_lists import (
    MAX_VALUES_PER_BLOCK,
    Probes,
    get_precomputed_probes,
    count_entries_per_list,
    probe_inverted_lists,
    iter_probed_lists,
)
from trialmart.llm.vectors import (
    VectorSet,
    split_by_dimension,
    fit_k_means,
    find_nearest_centroids,
    iter_row_chunks,
    sample_vectors,
    squared_distances,
    filter_valid_vectors,
)
from trialmart.llm.workers import Columns, map_batches
from trialmart.operators.joins import lookup_join
from trialmart.operators.rows import union_all
from trialmart.sources.scratch import materialize

SUBSPACE_WIDTH = 4
CODEBOOK_SIZE = 64

_SAMPLES_PER_CENTROID = 16
_MIN_SAMPLE_SIZE = 32_768
_CALIBRATION_PAIRS = 20_000
# Allows for rounding error in the single-precision distance lookups.
_LOOKUP_TOLERANCE = 1e-4
_MATCH_SCHEMA = "node BIGINT, links BIGINT, leader BIGINT"


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    # Scale by a power of two to keep the norm from overflowing without introducing rounding error.
    scaled = np.ldexp(
        vectors.astype(np.float64),
        -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1],
    )
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _split_into_subspaces(vectors: np.ndarray) -> np.ndarray:
    """Reshape vectors to (subspace, vector, component), zero-padding the last subspace."""
    padded = np.zeros(
        (len(vectors), math.ceil(vectors.shape[1] / SUBSPACE_WIDTH), SUBSPACE_WIDTH),
        vectors.dtype,
    )
    padded.reshape(len(vectors), -1)[:, : vectors.shape[1]] = vectors
    return padded.swapaxes(0, 1)


def _compute_boundary_distances(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's assigned list and its distance to the decision boundary with every other centroid."""
    distances = squared_distances(points, centroids)
    assigned_lists = distances.argmin(axis=1)
    unique_lists, inverse = np.unique(assigned_lists, return_inverse=True)
    distances -= distances.min(axis=1, keepdims=True)
    distances *= (
        0.5 / np.sqrt(squared_distances(centroids[unique_lists], centroids).clip(1e-12))
    )[inverse]
    return assigned_lists, distances


def _calibrate_probe_margin(
    sample: np.ndarray,
    centroids: np.ndarray,
    threshold: float,
    recall: float,
    seed: int,
) -> float:
    """Estimate the boundary distance within which to probe lists to reach `recall` for pairs exactly at `threshold`.

    Pairs are simulated by rotating sampled vectors by that angle, in random directions with the data's covariance.
    """
    rng = np.random.default_rng(seed)
    boundary_distances = []
    cholesky_factor = np.linalg.cholesky(
        sample.T @ sample / len(sample) + 1e-8 * np.eye(sample.shape[1])
    )
    for chunk in iter_row_chunks(_CALIBRATION_PAIRS, max(centroids.shape)):
        points = rng.choice(sample, chunk.stop - chunk.start)
        directions = rng.normal(size=points.shape) @ cholesky_factor.T
        directions -= (directions * points).sum(axis=1, keepdims=True) * points
        directions /= np.linalg.norm(directions, axis=1, keepdims=True).clip(1e-12)
        neighbours = threshold * points + math.sqrt(1 - threshold**2) * directions
        boundary_distances.append(
            _compute_boundary_distances(points, centroids)[1][
                np.arange(len(points)), find_nearest_centroids(neighbours, centroids)
            ]
        )
    return float(np.quantile(np.concatenate(boundary_distances), recall)) + 1e-6


@dataclass(frozen=True)
class Quantizer:
    """Coarse centroids, one codebook per residual subspace, the cosine threshold and the probe margin (`reach`)."""

    centroids: np.ndarray
    codebooks: np.ndarray
    threshold: float
    reach: float

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        num_lists: int,
        threshold: float,
        recall: float,
        seed: int,
    ) -> "Quantizer":
        sample = _l2_normalize(sample)
        centroids = fit_k_means(sample, num_lists)
        codebook_sample = sample[-128 * CODEBOOK_SIZE :]
        residuals = _split_into_subspaces(
            codebook_sample
            - centroids[find_nearest_centroids(codebook_sample, centroids)]
        )
        codebooks = [
            np.resize(
                fit_k_means(subspace, CODEBOOK_SIZE), (CODEBOOK_SIZE, SUBSPACE_WIDTH)
            )
            for subspace in residuals
        ]
        radius = math.sqrt(2 - 2 * threshold)
        probe_margin = (
            radius + 1e-6
            if recall == 1
            else _calibrate_probe_margin(sample, centroids, threshold, recall, seed)
        )
        return cls(centroids, np.array(codebooks, np.float32), threshold, probe_margin)

    def encode(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        """Yield each vector's `list`, `codes` and `limit` (max squared distance from reconstruction to a match)."""
        points = _l2_normalize(to_matrix(batch["vector"]))
        list_ids = find_nearest_centroids(points, self.centroids)
        residuals = _split_into_subspaces(points - self.centroids[list_ids])
        codes = np.array(
            [
                find_nearest_centroids(subspace, codebook)
                for subspace, codebook in zip(residuals, self.codebooks)
            ]
        )
        errors = np.sqrt(
            (
                (residuals - np.take_along_axis(self.codebooks, codes[:, :, None], 1))
                ** 2
            ).sum(axis=(0, 2))
        )
        limits = (math.sqrt(2 - 2 * self.threshold) + errors) ** 2 + _LOOKUP_TOLERANCE
        yield {
            "list": list_ids,
            "codes": from_matrix(codes.T.astype(np.int8)),
            "limit": limits.astype(np.float32),
        }

    def choose_lists(self, queries: pa.RecordBatch) -> Probes:
        """Select lists within the probe margin. Lists below the query's own are skipped so pairs are counted once."""
        assigned_lists, boundary_distances = _compute_boundary_distances(
            _l2_normalize(to_matrix(queries["vector"])), self.centroids
        )
        return np.nonzero(
            (boundary_distances <= self.reach)
            & (np.arange(len(self.centroids)) >= assigned_lists[:, None])
        )

    def lookup_distances(
        self, list_id: int, codes: np.ndarray, points: np.ndarray
    ) -> np.ndarray:
        """Return squared distances between the encoded entries of one list (rows) and exact points (columns)."""
        residuals = (points - self.centroids[list_id]).astype(np.float32)
        lookup_tables = (-2 * self.codebooks) @ np.ascontiguousarray(
            _split_into_subspaces(residuals).swapaxes(1, 2)
        )
        lookup_tables += (self.codebooks**2).sum(axis=2, keepdims=True)
        distances = np.tile((residuals**2).sum(axis=1), (len(codes), 1))
        for table, subspace_codes in zip(lookup_tables, codes.T):
            distances += table[subspace_codes]
        return distances

    def compare(self, entries: pa.Table, queries: pa.Table) -> Columns:
        """Return the link count (including duplicates) and lowest connected id of each vector matched in this block."""
        entry_vectors = _l2_normalize(to_matrix(entries["vector"]))
        query_vectors = _l2_normalize(to_matrix(queries["vector"]))
        codes = entries["codes"]
        codes = to_matrix(codes)
        limits = entries["limit"].to_numpy()
        query_lists = queries["list"].to_numpy()
        combined = pa.concat_tables(
            side.select(["vec_id", "copies"]) for side in (entries, queries)
        )
        nodes, first_indices, node_indices = np.unique(
            combined["vec_id"].to_numpy(), return_index=True, return_inverse=True
        )
        copy_counts = combined["copies"].to_numpy()[first_indices]
        link_counts = np.zeros_like(nodes)
        roots = np.arange(len(nodes))

        for list_id, entry_slice, all_query_indices in iter_probed_lists(
            entries, get_precomputed_probes(queries)
        ):
            for chunk in iter_row_chunks(
                len(all_query_indices),
                max(entry_slice.stop - entry_slice.start, self.codebooks.size),
            ):
                query_indices = all_query_indices[chunk]
                left = node_indices[entry_slice]
                right = node_indices[len(entries) + query_indices]
                is_candidate = (
                    self.lookup_distances(
                        list_id, codes[entry_slice], query_vectors[query_indices]
                    )
                    <= limits[entry_slice, None]
                )
                is_candidate &= (query_lists[query_indices] != list_id) | (
                    right < left[:, None]
                )
                rows = np.flatnonzero(is_candidate.any(axis=1))
                columns = np.flatnonzero(is_candidate.any(axis=0))
                left = left[rows]
                right = right[columns]
                cosines = (
                    entry_vectors[entry_slice][rows]
                    @ query_vectors[query_indices[columns]].T
                )
                is_linked = is_candidate[np.ix_(rows, columns)] & (
                    cosines >= self.threshold
                )
                link_counts[left] += is_linked @ copy_counts[right]
                link_counts[right] += copy_counts[left] @ is_linked
                rows, columns = np.nonzero(
                    is_linked & (roots[left, None] != roots[right])
                )
                union_components(roots, left[rows], right[columns])
        return {
            "node": nodes[link_counts > 0],
            "links": link_counts[link_counts > 0],
            "leader": nodes[roots[link_counts > 0]],
        }


def _search_similar_vectors(
    distinct_vectors: VectorSet,
    threshold: float,
    recall: float,
    sample_size: int,
    block_rows: int | None,
    seed: int,
) -> DataFrame:
    target_num_lists = 2 * math.sqrt(distinct_vectors.size)
    sample_rows = min(
        max(math.ceil(target_num_lists * _SAMPLES_PER_CENTROID), _MIN_SAMPLE_SIZE),
        sample_size,
    )
    sample = to_matrix(sample_vectors(distinct_vectors, sample_rows, seed)["vector"])
    num_lists = math.ceil(min(target_num_lists, len(sample) / _SAMPLES_PER_CENTROID))
    quantizer = Quantizer.fit(sample, num_lists, threshold, recall, seed)
    encoded_schema = "list BIGINT, codes ARRAY<TINYINT>, limit FLOAT"
    entries = materialize(
        map_batches(
            distinct_vectors.rows,
            quantizer.encode,
            encoded_schema,
            keep=distinct_vectors.rows.columns,
        )
    )
    list_sizes = count_entries_per_list(entries, len(quantizer.centroids))
    queries = entries.drop("codes", "limit")
    block_rows = block_rows or math.ceil(
        MAX_VALUES_PER_BLOCK / distinct_vectors.dimension
    )
    select_probes = quantizer.choose_lists
    compare = quantizer.compare
    return materialize(
        probe_inverted_lists(
            entries,
            list_sizes,
            queries,
            select_probes,
            compare,
            _MATCH_SCHEMA,
            block_rows,
            carry_lists=True,
        )
    )


def find_similar_embeddings(
    embeddings: DataFrame,
    *,
    threshold: float = 0.9,
    recall: float = 0.999,
    sample_size: int = 262_144,
    block_rows: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Link `embeddings` (`vec_id`, `embedding`) whose double-precision cosine similarity is at least `threshold`.

    Returns one row per input row: `vec_id`, `n_links` (number of directly linked vectors), `component_id` (the lowest
    id in the connected component) and `kept` (whether `vec_id` is that id). Pairs below the threshold are never linked
    and exact duplicates always are. Enough lists are probed to reach `recall` for pairs exactly at the threshold, with
    higher recall for closer pairs; a recall of 1 is exact. The number of lists grows with the square root of the row
    count, as does the training sample, at 16 vectors per list up to `sample_size`.

    Vectors are compared only with others of the same dimension. Rows rejected by `filter_valid_vectors` have no links
    and are kept. Rows with the same id get the same result.
    """
    if not 0 < threshold < 1 or not 0 < recall <= 1:
        raise ValueError("need 0 < threshold < 1 and 0 < recall <= 1")
    vectors = filter_valid_vectors(embeddings)
    grouped = vectors.groupBy("vector").agg(
        F.min("vec_id").alias("vec_id"), count("*").alias("copies")
    )
    distinct_vectors = materialize(grouped)
    empty_matches = embeddings.sparkSession.createDataFrame([], _MATCH_SCHEMA).limit(0)
    vector_sets = [
        vector_set
        for vector_set in split_by_dimension(distinct_vectors)
        if vector_set.size > 1
    ]
    matches_per_dimension = [
        _search_similar_vectors(
            vector_set, threshold, recall, sample_size, block_rows, seed
        )
        for vector_set in vector_sets
    ]
    matches = union_all([empty_matches, *matches_per_dimension])

    components = find_connected_components(
        matches.filter("node != leader").selectExpr("node AS src", "leader AS dst")
    )
    linked_nodes = (
        matches.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(components, "node")
    )
    duplicated_vectors = distinct_vectors.filter("copies > 1").withColumnRenamed(
        "vec_id", "node"
    )
    canonical_ids = lookup_join(vectors, duplicated_vectors, ["vector"]).drop("vector")
    nodes = (
        embeddings.select("vec_id")
        .join(canonical_ids, "vec_id", "left")
        .withColumn("node", nvl("node", "vec_id"))
    )
    return lookup_join(nodes, linked_nodes, ["node"], "left").selectExpr(
        "vec_id",
        "nvl(links, 0) + nvl(copies, 1) - 1 AS n_links",
        "nvl(component_id, node) AS component_id",
        "vec_id <=> nvl(component_id, node) AS kept",
    )
