"""Cogroup queries with the inverted lists they probe, in blocks of bounded size.

The lists are concatenated and split into equal-sized shards, so short lists share a shard and a skewed list (say,
a third of the corpus) spans many. A query is replicated once per shard in which it probes a list. Each shard's
queries are hash-partitioned into blocks, and each task compares one block with one shard.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, count, expr, pmod, xxhash64

from trialmart.llm.arrays import (
    expand_ranges,
    build_list_array,
    counts_to_offsets,
    flatten_list_array,
)
from trialmart.llm.vectors import iter_row_chunks
from trialmart.llm.workers import Columns, map_batches, map_cogroups
from trialmart.operators.joins import lookup_join
from trialmart.sources.scratch import materialize

# Approximate number of vector components per shard or block: 8,192 vectors of dimension 64, or 512 of 1,024.
MAX_VALUES_PER_BLOCK = 2**19

# Parallel arrays of query row indices and probed list IDs, sorted by row and then by list.
Probes = tuple[np.ndarray, np.ndarray]


def count_entries_per_list(entries: DataFrame, num_lists: int) -> np.ndarray:
    """Return the number of entries in each `list`."""
    counts = entries.groupBy("list").count().toArrow()
    list_sizes = np.zeros(num_lists, np.int64)
    list_sizes[counts["list"].to_numpy()] = counts["count"].to_numpy()
    return list_sizes


def get_precomputed_probes(queries: pa.Table) -> Probes:
    """Return the probes stored in the `lists` column of `queries`."""
    offsets, list_ids = flatten_list_array(queries["lists"])
    return np.repeat(np.arange(len(queries)), np.diff(offsets)), list_ids


def iter_probed_lists(
    entries: pa.Table, probes: Probes
) -> Iterator[tuple[int, slice, np.ndarray]]:
    """Yield the list ID, entry row slice and query row indices for each probed list within a task."""
    query_rows, probed_ids = probes
    order = np.argsort(probed_ids, kind="stable")
    list_ids, group_starts = np.unique(probed_ids[order], return_index=True)
    rows_by_list = np.split(query_rows[order], group_starts[1:])
    entry_lists = entries["list"].to_numpy()
    for list_id, start, end, rows in zip(
        list_ids,
        entry_lists.searchsorted(list_ids),
        entry_lists.searchsorted(list_ids, "right"),
        rows_by_list,
    ):
        if start < end:
            yield list_id, slice(start, end), rows


def probe_inverted_lists(
    entries: DataFrame,
    list_sizes: np.ndarray,
    queries: DataFrame,
    select_probes: Callable[[pa.RecordBatch], Probes],
    compare: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
    block_rows: int,
    *,
    carry_lists: bool,
) -> DataFrame:
    """Call `compare` on each shard of `entries`, sorted by `list` and `vec_id`, with each block of its `queries`.

    If `carry_lists` is set, each query includes a `lists` column with the lists it probes in that shard.
    """
    offsets_bc = entries.sparkSession.sparkContext.broadcast(
        counts_to_offsets(list_sizes)
    )
    num_lists = len(list_sizes)
    shard_rows = math.ceil(list_sizes.sum() / math.ceil(list_sizes.sum() / block_rows))

    def assign_shards(batch: pa.RecordBatch) -> Iterator[Columns]:
        list_ids = batch["list"].to_numpy()
        start = offsets_bc.value[list_ids]
        end = offsets_bc.value[list_ids + 1]
        yield {
            "shard": (start + batch["draw"].to_numpy() % (end - start)) // shard_rows
        }

    def route_queries(batch: pa.RecordBatch) -> Iterator[Columns]:
        for chunk in iter_row_chunks(len(batch), num_lists):
            rows, list_ids = select_probes(batch[chunk])
            probe_indices, shard_ids = expand_ranges(
                offsets_bc.value[list_ids] // shard_rows,
                -(-offsets_bc.value[list_ids + 1] // shard_rows),
            )
            rows = rows[probe_indices]
            list_ids = list_ids[probe_indices].astype(np.int32)
            group_starts = np.flatnonzero(
                np.diff(rows, prepend=-1) | np.diff(shard_ids, prepend=-1)
            )
            lists_by_group = build_list_array(
                np.append(group_starts, len(list_ids)), list_ids
            )
            for start in range(0, len(group_starts), block_rows):
                group_slice = slice(start, start + block_rows)
                replicas = batch[chunk].take(rows[group_starts[group_slice]])
                columns = dict(zip(replicas.column_names, replicas.columns))
                yield columns | {
                    "shard": shard_ids[group_starts[group_slice]],
                    "lists": lists_by_group[group_slice],
                }

    routing_schema = "shard BIGINT, lists ARRAY<INT>" if carry_lists else "shard BIGINT"
    routed_queries = materialize(
        map_batches(queries, route_queries, routing_schema, keep=queries.columns)
    )
    block_counts = materialize(
        routed_queries.groupBy("shard").agg(
            ceil(count("*") / block_rows).alias("blocks")
        )
    )
    sharded_entries = map_batches(
        entries.withColumn("draw", xxhash64("vec_id")),
        assign_shards,
        "shard BIGINT",
        keep=entries.columns,
    )
    entry_shards = lookup_join(sharded_entries, block_counts, ["shard"]).withColumn(
        "block", expr("explode(sequence(0, blocks - 1))")
    )
    query_blocks = lookup_join(routed_queries, block_counts, ["shard"]).withColumn(
        "block", pmod(xxhash64("shard", "vec_id"), "blocks")
    )

    def compare_sorted(shard: pa.Table, block: pa.Table) -> Columns:
        return compare(
            shard.sort_by([("list", "ascending"), ("vec_id", "ascending")]),
            block.sort_by("vec_id"),
        )

    return map_cogroups(
        entry_shards, query_blocks, ["shard", "block"], compare_sorted, schema
    )
