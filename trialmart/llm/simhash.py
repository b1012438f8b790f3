"""Near-duplicate detection with SimHash (Charikar, 2002) and exact search over sharded BK-trees.

Fingerprints are deduplicated first, so exact copies add no search cost. They are split into shards of a few hundred,
each indexed by a BK-tree. Every fingerprint queries its own tree and the broadcast trees of its sibling shards.

Searching all trees would take quadratic time, so only the few shards in the same bucket are siblings. If the bits are
split into radius + 1 blocks, two fingerprints within the radius match on at least one whole block (Manku et al., 2007).
Fingerprints are therefore bucketed by a prefix of each block, with the prefix length chosen from the corpus size.
A bucket that is still too large because of many near duplicates is split again on the bits that vary within it.
"""

import math
import re
from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    lit,
    lower,
    lpad,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from trialmart.llm import bk_trees
from trialmart.llm.arrays import union_components, build_list_array, flatten_list_array
from trialmart.llm.components import find_connected_components
from trialmart.llm.workers import Columns, map_batches
from trialmart.operators.joins import lookup_join
from trialmart.sources.scratch import materialize, materialize_with_metric

HASH_SEED = 42
# Larger buckets are split, so a fingerprint searches at most this many trees per bucket.
MAX_SHARDS_PER_BUCKET = 8

_BYTES_PER_STEP = 2**20
_WHITE_SPACE = re.compile(rb"[\x09-\x0D\x20]|\Z")


def _iter_shingle_hashes(text: bytes, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the hashes of all shingles, processing about one megabyte of text at a time."""
    words, start, has_shingles = [], 0, False
    while start < len(text):
        end = _WHITE_SPACE.search(text, min(start + _BYTES_PER_STEP, len(text))).end()
        words += text[start:end].lower().split()
        if (count := len(words) - shingle_words + 1) > 0:
            shingles = map(
                b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
            )
            yield np.fromiter(
                map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", count
            )
            words, has_shingles = words[count:], True
        start = end
    if words and not has_shingles:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)], "<u8")


def _compute_simhash(text: bytes | None, shingle_words: int) -> int:
    bit_weights = np.zeros(64, np.int64)
    for hashes in _iter_shingle_hashes(text or b"", shingle_words):
        bit_weights += 2 * np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(
            axis=0, dtype=np.int32
        ) - len(hashes)
    return int.from_bytes(np.packbits(bit_weights > 0), "little", signed=True)


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's `doc_id` and the 64-bit SimHash of its `text` as `bits`.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A bit is set if it is set in the XXH64 hash
    of more than half of the shingles, including duplicates. A text shorter than `shingle_words` is a single shingle.
    A null text or a text without words has the fingerprint 0.
    """

    def hash_texts(batch: pa.RecordBatch) -> Iterator[Columns]:
        yield {
            "bits": [
                _compute_simhash(text.as_py(), shingle_words) for text in batch["text"]
            ]
        }

    return map_batches(
        docs.select("doc_id", col("text").cast("binary")),
        hash_texts,
        "bits BIGINT",
        keep=["doc_id"],
    )


def _build_block_masks(bits: str, num_blocks: int) -> Column:
    """Distribute the set bits of the column named by `bits` round-robin across `num_blocks` masks."""
    set_positions = f"filter(sequence(0, 63), place -> bit_get({bits}, place) = 1)"
    block_positions = (
        f"filter({set_positions}, (place, turn) -> turn % {num_blocks} = block)"
    )
    mask = f"aggregate({block_positions}, 0L, (mask, place) -> mask | shiftleft(1L, place))"
    return expr(f"transform(sequence(0, {num_blocks - 1}), block -> {mask})")


def _shard_fingerprints(
    unique_fingerprints: DataFrame, count: int, radius: int, shard_size: int
) -> DataFrame:
    """Return rows of `bucket`, `shard`, `shards`, `bits` and `node`. Any two fingerprints within `radius` share a bucket."""
    max_bucket_size = shard_size * MAX_SHARDS_PER_BUCKET
    # Size the initial buckets to be between a quarter and half full, unless everything fits in one.
    prefix_bits = (
        0
        if count <= max_bucket_size
        else min(math.ceil(math.log2(2 * count / max_bucket_size)) * (radius + 1), 64)
    )
    block_masks = [
        sum(1 << position for position in range(block, 64, radius + 1))
        for block in range(radius + 1)
    ]
    *masks, prefix_mask = (
        np.array(
            [*(block_masks if prefix_bits else [0]), 2**prefix_bits - 1], np.uint64
        )
        .view(np.int64)
        .tolist()
    )
    pending = unique_fingerprints.withColumns(
        {"bucket": lit(0), "masks": lit(masks).cast("array<bigint>")}
    )
    completed = []
    while True:
        members = pending.select(
            "bits", "node", "bucket", explode(array_distinct("masks")).alias("mask")
        )
        members = members.withColumn(
            "bucket", expr(f"xxhash64(bucket, mask, bits & mask & {prefix_mask}L)")
        )
        next_masks = (
            _build_block_masks("varying", radius + 1)
            if prefix_mask == -1
            else array("mask")
        )
        buckets = (
            members.groupBy("bucket", "mask")
            .agg(
                F.count("*").alias("size"),
                expr("bit_or(bits) ^ bit_and(bits) AS varying"),
            )
            .filter("size > 1")
            .select(
                "bucket",
                "mask",
                "size",
                when(col("size") > max_bucket_size, next_masks).alias("masks"),
            )
        )
        bucketed, largest_size = materialize_with_metric(
            lookup_join(members, buckets, ["bucket", "mask"]).drop("mask"),
            F.max("size"),
        )
        completed.append(bucketed.filter(col("size") <= max_bucket_size))
        if (largest_size or 0) <= max_bucket_size:
            break
        pending = bucketed.filter(col("size") > max_bucket_size)
        prefix_mask = -1

    num_shards = ceil(col("size") / shard_size)
    shard = pmod(xxhash64("bits"), num_shards).alias("shard")
    return reduce(DataFrame.union, completed).select(
        "bucket", shard, num_shards.alias("shards"), "bits", "node"
    )


def _build_trees(batch: pa.RecordBatch) -> Iterator[Columns]:
    offsets, bits = flatten_list_array(batch["bits"])
    yield {
        "parents": build_list_array(
            offsets, bk_trees.build_trees(bits, offsets).astype(np.int32)
        )
    }


def _search_trees(batch: pa.RecordBatch, radius: int) -> Iterator[Columns]:
    """Search each row's tree with the row's probes and yield a minimal set of edges connecting the matches."""
    (offsets, bits), (probe_offsets, probes) = flatten_list_array(
        batch["bits"]
    ), flatten_list_array(batch["probes"])
    forest = bk_trees.BKForest(bits, flatten_list_array(batch["parents"])[1], offsets)
    node_ids = np.concatenate(
        [
            flatten_list_array(batch["nodes"])[1],
            flatten_list_array(batch["probe_nodes"])[1],
        ]
    )
    nodes, node_indices = np.unique(node_ids, return_inverse=True)
    roots = np.arange(len(nodes))
    for probe_indices, match_indices in forest.search(
        probes, np.repeat(offsets[:-1], np.diff(probe_offsets)), radius
    ):
        union_components(
            roots, node_indices[len(bits) + probe_indices], node_indices[match_indices]
        )
    is_non_root = roots != np.arange(len(nodes))
    yield {"src": nodes[is_non_root], "dst": nodes[roots[is_non_root]]}


def _find_near_duplicate_edges(
    unique_fingerprints: DataFrame,
    count: int,
    radius: int,
    shard_size: int,
    max_broadcast_nodes: int,
) -> DataFrame:
    shards = (
        _shard_fingerprints(unique_fingerprints, count, radius, shard_size)
        .groupBy("bucket", "shard", "shards")
        .agg(collect_list(struct("bits", "node")).alias("members"))
        .selectExpr(
            "bucket", "shard", "shards", "members.bits AS bits", "members.node AS nodes"
        )
    )
    has_later_sibling = col("shard") < col("shards") - 1
    trees, shared_node_count = materialize_with_metric(
        map_batches(shards, _build_trees, "parents ARRAY<INT>", keep=shards.columns),
        F.sum(when(has_later_sibling, size("bits"))),
    )
    probe_columns = ["bits AS probes", "nodes AS probe_nodes"]
    searches = trees.selectExpr("bits", "nodes", "parents", *probe_columns)
    if shared_node_count:
        shared_trees = trees.filter(has_later_sibling).hint(
            "broadcast" if shared_node_count <= max_broadcast_nodes else "merge"
        )
        sibling_probes = trees.filter("shard > 0").selectExpr(
            "bucket", "explode(sequence(0, shard - 1)) AS shard", *probe_columns
        )
        searches = searches.union(
            sibling_probes.join(shared_trees, ["bucket", "shard"]).select(
                *searches.columns
            )
        )
    return materialize(
        map_batches(
            searches, partial(_search_trees, radius=radius), "src BIGINT, dst BIGINT"
        )
    )


def group_fingerprints(
    fingerprints: DataFrame,
    *,
    radius: int = 3,
    shard_size: int = 256,
    max_broadcast_nodes: int = 500_000,
) -> DataFrame:
    """Add `component_id` to `fingerprints` (`doc_id`, `bits`): the lowest id in each row's connected component.

    Fingerprints within Hamming distance `radius` are connected, and the search is exact. Shards hold about `shard_size`
    fingerprints. Trees searched by sibling shards are broadcast if they total at most `max_broadcast_nodes` nodes
    (about 20 bytes each), and shuffled otherwise. Neither of these two settings affects the result.

    Every row is returned, and rows with equal fingerprints share a component. Each fingerprint is identified by its
    lowest `doc_id`, so fingerprints that share that id are connected. A fingerprint that occurs only in rows with a
    null id has no edges and gets a null `component_id`.
    """
    if not 0 <= radius < 64 or shard_size * MAX_SHARDS_PER_BUCKET < 2**radius:
        raise ValueError(
            f"need 0 <= radius < 64 and 2**radius <= {MAX_SHARDS_PER_BUCKET} * shard_size"
        )
    fingerprints = materialize(fingerprints.select("doc_id", "bits"))
    rows_with_id = fingerprints.filter(col("doc_id").isNotNull())
    representatives = rows_with_id.groupBy("bits").agg(
        F.min("doc_id").cast("long").alias("node")
    )
    unique_fingerprints, count = materialize_with_metric(representatives, F.count("*"))
    components = find_connected_components(
        _find_near_duplicate_edges(
            unique_fingerprints, count, radius, shard_size, max_broadcast_nodes
        )
    )
    labels = unique_fingerprints.join(components, "node", "left").selectExpr(
        "bits", "coalesce(component_id, node) AS component_id"
    )
    return lookup_join(fingerprints, labels, ["bits"], "left")


def find_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (16 hex digits) and `component_id` for each row of `docs` (`doc_id`, `text`).

    See `compute_fingerprints` for empty and short texts, and `group_fingerprints` for components and null or duplicate ids.
    """
    grouped = group_fingerprints(
        compute_fingerprints(docs, shingle_words), radius=radius
    )
    return grouped.select(
        "doc_id",
        lower(lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
