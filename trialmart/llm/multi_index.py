"""Nearest-neighbour search by inner product with an inverted multi-index (Babenko and Lempitsky, 2012).

The two halves of a vector are quantised separately, so two codebooks of K centroids give K^2 cells. A query's
distance to a cell, here the negative inner product, is the sum of its distances to the cell's two centroids,
and a heap yields the cells in that order without sorting them all. The entries of the nearest cells are then
reranked exactly. The number of cells to probe depends on the data, so it is calibrated against brute force.
Each query is sent to the entries with only its distance cutoff, rather than a list of cells to probe.
"""

import heapq
import logging
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, collect_list, desc, row_number

from trialmart.llm.arrays import rank_in_runs, to_matrix
from trialmart.llm.inverted_lists import (
    MAX_VALUES_PER_BLOCK,
    Probes,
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
    filter_valid_vectors,
)
from trialmart.llm.workers import Columns, map_batches
from trialmart.operators.rows import union_all
from trialmart.sources.scratch import materialize

logger = logging.getLogger(__name__)

MAX_CENTROIDS = 1024
_ENTRIES_PER_CELL = 16
_MATCH_SCHEMA = "query_id BIGINT, vec_id BIGINT, list BIGINT, score DOUBLE"


class Codebooks(NamedTuple):
    """Centroids for the front and back halves of a vector. Centroid pair (i, j) maps to cell `i * len(back) + j`."""

    front: np.ndarray
    back: np.ndarray

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        front, back = np.hsplit(vectors, [self.front.shape[1]])
        return find_nearest_centroids(front, self.front) * len(
            self.back
        ) + find_nearest_centroids(back, self.back)

    def distances(self, queries: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return the distance matrix with one row per query and one column per cell."""
        (front, back), (i, j) = np.hsplit(-queries, [self.front.shape[1]]), np.divmod(
            cells, len(self.back)
        )
        return (front @ self.front.T)[:, i] + (back @ self.back.T)[:, j]

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells, nearest first. A pair is pushed when its predecessor in its row, or column 0, is popped."""
        front, back = np.split(-query, [self.front.shape[1]])
        front_distances = self.front @ front
        back_distances = self.back @ back
        sorted_front, row_offsets = zip(
            *sorted(zip(front_distances.tolist(), count(step=len(back_distances))))
        )
        sorted_back, columns = zip(*sorted(zip(back_distances.tolist(), count())))
        heap = [(sorted_front[0] + sorted_back[0], 0, 0)]
        while heap:
            _, i, j = heapq.heappop(heap)
            yield row_offsets[i] + columns[j]
            if j + 1 < len(columns):
                heapq.heappush(heap, (sorted_front[i] + sorted_back[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(row_offsets):
                heapq.heappush(heap, (sorted_front[i + 1] + sorted_back[0], i + 1, 0))


@dataclass(frozen=True)
class MultiIndex:
    """Indexed `entries` (`vec_id`, `vector`, and the cell id as `list`), their codebooks and entry counts per cell."""

    entries: VectorSet
    codebooks: Codebooks
    cell_sizes: np.ndarray


class SearchResult(NamedTuple):
    """Search results, the number of cells probed per query, and the recall measured on the sampled queries."""

    rows: DataFrame
    cells_visited: int
    measured_recall: float


def _to_float64_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return to_matrix(rows["vector"]).astype(np.float64)


def _build_index(vectors: VectorSet, sample_size: int, seed: int) -> MultiIndex:
    num_centroids = min(
        math.ceil(math.sqrt(vectors.size / _ENTRIES_PER_CELL)), MAX_CENTROIDS
    )
    halves = np.hsplit(
        _to_float64_matrix(sample_vectors(vectors, sample_size, seed)),
        [vectors.dimension // 2],
    )
    codebooks = Codebooks(*(fit_k_means(half, num_centroids) for half in halves))

    def assign_cells(batch: pa.RecordBatch) -> Iterator[Columns]:
        yield {"list": codebooks.cells_of(_to_float64_matrix(batch))}

    entries = materialize(
        map_batches(
            vectors.rows, assign_cells, "list BIGINT", keep=vectors.rows.columns
        )
    )
    cell_sizes = count_entries_per_list(
        entries, len(codebooks.front) * len(codebooks.back)
    )
    return MultiIndex(vectors._replace(rows=entries), codebooks, cell_sizes)


def build_multi_index(
    embeddings: DataFrame, *, sample_size: int = 32_768, seed: int = 0
) -> dict[int, MultiIndex]:
    """Build one index per dimension from the `embeddings` (`vec_id`, `embedding`) that pass `filter_valid_vectors`.

    The codebooks are fitted on at most `sample_size` vectors. They grow with the square root of the row count, up to
    `MAX_CENTROIDS` each, which limits the collected and broadcast cell counts to about a million values.
    """
    return {
        vector_set.dimension: _build_index(vector_set, sample_size, seed)
        for vector_set in split_by_dimension(filter_valid_vectors(embeddings))
    }


def _select_probes_within_cutoff(
    queries: pa.Table | pa.RecordBatch, codebooks: Codebooks, cells: np.ndarray
) -> Probes:
    rows, columns = np.nonzero(
        codebooks.distances(_to_float64_matrix(queries), cells)
        <= queries["cutoff"].to_numpy()[:, None]
    )
    return rows, cells[columns]


def _rerank(
    entries: pa.Table, queries: pa.Table, k: int, codebooks: Codebooks | None = None
) -> Columns:
    """Return the top `k` entries per query, searching only cells within its `cutoff` if `codebooks` is given."""
    # Duplicate vectors tie and are already sorted by id, so only the first k + 1 of each can be selected.
    duplicate_groups = np.unique(
        _to_float64_matrix(entries), axis=0, return_inverse=True
    )[1]
    order = np.argsort(duplicate_groups, kind="stable")
    entries = entries.take(np.sort(order[rank_in_runs(duplicate_groups[order]) <= k]))
    vectors = _to_float64_matrix(entries)
    ids = entries["vec_id"].to_numpy()

    chunk_results = []
    for chunk in iter_row_chunks(len(queries), len(entries)):
        query_vectors = _to_float64_matrix(queries[chunk])
        chunk_query_ids = queries[chunk]["vec_id"].to_numpy()
        if codebooks:
            scores = np.full((len(query_vectors), len(vectors)), -np.inf)
            probes = _select_probes_within_cutoff(
                queries[chunk], codebooks, np.unique(entries["list"])
            )
            for _, entry_slice, query_indices in iter_probed_lists(entries, probes):
                scores[query_indices, entry_slice] = (
                    query_vectors[query_indices] @ vectors[entry_slice].T
                )
        else:
            scores = query_vectors @ vectors.T
        scores[chunk_query_ids[:, None] == ids] = -np.inf

        # Rounding in a matrix product depends on row position, so rescore the top candidates pairwise.
        kth_index = max(len(vectors) - k, 0)
        min_scores = (
            np.partition(scores, kth_index)[:, kth_index]
            - 1e-12 * np.abs(query_vectors).sum(axis=1) * np.abs(vectors).max()
        )
        rows, columns = np.nonzero((scores >= min_scores[:, None]) & (scores > -np.inf))
        exact_scores = np.zeros(len(rows))
        for pairs in iter_row_chunks(len(rows), vectors.shape[1]):
            exact_scores[pairs] = (
                query_vectors[rows[pairs]] * vectors[columns[pairs]]
            ).sum(axis=1)
        top_k = np.lexsort((ids[columns], -exact_scores, rows))[rank_in_runs(rows) < k]
        chunk_results.append(
            (chunk_query_ids[rows[top_k]], columns[top_k], exact_scores[top_k])
        )
    query_ids, entry_indices, scores = map(np.concatenate, zip(*chunk_results))
    return {
        "query_id": query_ids,
        "vec_id": ids[entry_indices],
        "list": entries["list"].to_numpy()[entry_indices],
        "score": scores,
    }


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.withColumn("rank", rank).filter(col("rank") <= k)


def _calibrate_probe_count(
    index: MultiIndex, sample: pa.Table, k: int, recall: float
) -> tuple[int, float]:
    """Return the minimum number of cells to probe to reach `recall` on the sample, and the recall achieved."""

    def search_brute_force(batch: pa.RecordBatch) -> Iterator[Columns]:
        yield _rerank(pa.table(batch).sort_by("vec_id"), sample, k)

    def count_steps(batch: pa.RecordBatch) -> Iterator[Columns]:
        query_by_id = dict(
            zip(sample["vec_id"].to_pylist(), _to_float64_matrix(sample))
        )
        for query_id, cells in zip(
            batch["query_id"].to_pylist(), batch["cells"].to_pylist()
        ):
            target_cells, traversal = set(cells), enumerate(
                codebooks.traverse(query_by_id[query_id]), start=1
            )
            step_by_cell = dict(
                islice(
                    ((cell, step) for step, cell in traversal if cell in target_cells),
                    len(target_cells),
                )
            )
            yield {"steps": [step_by_cell[cell] for cell in cells]}

    codebooks = index.codebooks
    parallelism = index.entries.rows.sparkSession.sparkContext.defaultParallelism
    ground_truth = _select_top_k(
        map_batches(index.entries.rows, search_brute_force, _MATCH_SCHEMA), k
    )
    true_cells = (
        ground_truth.groupBy("query_id")
        .agg(collect_list("list").alias("cells"))
        .repartition(parallelism, "query_id")
    )
    steps = np.array(
        [
            row.steps
            for row in map_batches(true_cells, count_steps, "steps BIGINT").collect()
        ]
        or [1]
    )
    probe_count = int(np.quantile(steps, recall, method="inverted_cdf"))
    return probe_count, float(np.mean(steps <= probe_count))


def _compute_distance_cutoffs(
    queries: pa.RecordBatch,
    codebooks: Codebooks,
    cell_sizes: np.ndarray,
    min_cells: int,
    min_entries: int,
) -> Iterator[Columns]:
    """Yield each query's distance to the last cell needed to cover both `min_cells` and `min_entries`."""
    cutoffs = []
    max_abs_component = max(np.abs(half).max(initial=0) for half in codebooks)
    for query in _to_float64_matrix(queries):
        cells = codebooks.traverse(query)
        visited = np.fromiter(cells, np.int64, min_cells)
        last_cell = visited[-1]
        entry_count = cell_sizes[visited].sum()
        while entry_count < min_entries and (cell := next(cells, None)) is not None:
            last_cell = cell
            entry_count = entry_count + cell_sizes[cell]
        tolerance = 1e-12 * max_abs_component * np.abs(query).sum()
        cutoffs.append(
            codebooks.distances(query[None], np.array([last_cell])).item() + tolerance
        )
    yield {"cutoff": cutoffs}


def _search_cells(
    index: MultiIndex, query_set: VectorSet, k: int, cells: int, block_rows: int | None
) -> DataFrame:
    codebooks = index.codebooks
    cell_sizes = index.cell_sizes
    block_rows = block_rows or math.ceil(MAX_VALUES_PER_BLOCK / query_set.dimension)
    # Repartition explicitly: Spark sizes tasks by bytes, but queries are small and expensive to traverse.
    num_partitions = max(
        math.ceil(query_set.size / block_rows),
        query_set.rows.sparkSession.sparkContext.defaultParallelism,
    )
    compute_cutoffs = partial(
        _compute_distance_cutoffs,
        codebooks=codebooks,
        cell_sizes=cell_sizes,
        min_cells=cells,
        min_entries=k + 1,
    )
    queries = map_batches(
        query_set.rows.repartition(num_partitions, "vec_id"),
        compute_cutoffs,
        "cutoff DOUBLE",
        keep=query_set.rows.columns,
    )
    select_probes = partial(
        _select_probes_within_cutoff,
        codebooks=codebooks,
        cells=np.flatnonzero(cell_sizes),
    )
    rerank = partial(_rerank, k=k, codebooks=codebooks)
    return probe_inverted_lists(
        index.entries.rows,
        cell_sizes,
        queries,
        select_probes,
        rerank,
        _MATCH_SCHEMA,
        block_rows,
        carry_lists=False,
    )


def search_multi_index(
    indexes: Mapping[int, MultiIndex],
    queries: DataFrame,
    k: int,
    *,
    recall: float = 0.97,
    calibration_queries: int = 256,
    block_rows: int | None = None,
    seed: int = 0,
) -> SearchResult:
    """Find the approximate `k` nearest entries for each of `queries` (`vec_id`, `embedding`), excluding its own id.

    The output columns are `query_id`, `rank` (1-based), `vec_id` and `score`, the double-precision inner product of
    the original vectors. Ties are broken by lowest id. Up to `calibration_queries` queries are first run by brute
    force to find how many cells must be probed to reach `recall`. Every query probes that many, or more until it has
    `k` candidates, so all entries are returned if the index has fewer than `k`. Queries are compared only with
    entries of the same dimension, and invalid queries return no rows. With multiple dimensions, the result reports
    the highest cell count and the lowest recall.
    """
    matches = [queries.sparkSession.createDataFrame([], _MATCH_SCHEMA).limit(0)]
    max_probe_count = 0
    min_recall = 1.0
    for query_set in split_by_dimension(filter_valid_vectors(queries)):
        if index := indexes.get(query_set.dimension):
            probe_count, measured_recall = _calibrate_probe_count(
                index, sample_vectors(query_set, calibration_queries, seed), k, recall
            )
            logger.info(
                "visiting %d of %d cells gives a recall of %.3f",
                probe_count,
                len(index.cell_sizes),
                measured_recall,
            )
            matches.append(_search_cells(index, query_set, k, probe_count, block_rows))
            max_probe_count = max(max_probe_count, probe_count)
            min_recall = min(min_recall, measured_recall)
    neighbours = _select_top_k(union_all(matches), k).select(
        "query_id", "rank", "vec_id", "score"
    )
    return SearchResult(neighbours, max_probe_count, min_recall)
