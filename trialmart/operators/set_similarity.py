"""Find each set's most similar other set by Jaccard similarity, without comparing all pairs.

`near_sets` is approximate: it does linear work and may miss the best match. It sorts MinHash signatures under many
permutations and compares each set with its neighbours in each sort order (an LSH forest; Bawa et al., 2005).
Neighbours share the longest hash prefix, so a skewed bucket is split by as many further hashes as needed and is never
self-joined or truncated. A full signature is included in a sort only when its leading hashes tie, and neighbours that
are provably below the threshold are pruned in the task that sorted them.

`nearest_sets` is exact, and suits sets that have rare members. Members are ranked by ascending frequency, and two sets
are compared only through the rarest member they share (prefix and positional filtering; Xiao et al., 2008). `tail` is
the length of the suffix starting at that member. The overlap is at most the shorter suffix, which gives an upper bound
on similarity. A cheap initial match then gives each set a lower bound. If all members are common, the work is quadratic.
"""

import math
import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    from_json,
    inline,
    least,
    lit,
    posexplode,
    spark_partition_id,
    stack,
    struct,
    xxhash64,
)

from trialmart.operators.joins import lookup_join, salted_join
from trialmart.operators.ordering import with_running_totals_per_key
from trialmart.operators.rows import top_n_per_key
from trialmart.sources.scratch import materialize
from trialmart.sources.tables import repartition_small_scan

NUM_PERMUTATIONS = 64
_NUM_HASHES = 96
_HASH_BITS = 15
_HASHES_IN_KEY = 4
_NEIGHBOUR_WINDOW_SIZE = 2


def _jaccard(intersection_size: Column) -> Column:
    return intersection_size / (col("size") + col("peer_size") - intersection_size)


def _rank_members(members: DataFrame, set_sizes: DataFrame) -> DataFrame:
    """Add each member's set `size`, its suffix length (`tail`), and a `fingerprint` of that suffix."""
    frequencies = members.groupBy("member").agg(count("*").alias("owners"))
    enriched = lookup_join(
        lookup_join(members, frequencies, ["member"]), set_sizes, ["owner"]
    )
    return with_running_totals_per_key(
        enriched,
        ["owner"],
        [desc("owners"), "member"],
        tail=lit(1),
        fingerprint=xxhash64("member").cast("decimal(20,0)"),
    ).drop("owners")


def _find_initial_matches(prefixes: DataFrame) -> DataFrame:
    """Match each set to the smallest `peer` with the same suffix, giving a lower bound (`floor`) on similarity."""
    suffix_keys = ["tail", "fingerprint"]
    smallest_two = (
        top_n_per_key(prefixes, suffix_keys, ["size", "owner"], 2, "size_rank")
        .groupBy(*suffix_keys)
        .agg(
            collect_list(
                struct(col("owner").alias("peer"), col("size").alias("peer_size"))
            ).alias("peers")
        )
        .filter(F.size("peers") == 2)
    )
    pairs = lookup_join(prefixes, smallest_two, suffix_keys).select(
        "owner", "size", "tail", inline("peers")
    )
    best_match = F.max(struct(_jaccard(col("tail")).alias("floor"), "peer"))
    return (
        pairs.filter("peer != owner")
        .groupBy("owner")
        .agg(best_match.alias("best"))
        .select("owner", "best.*")
    )


def _generate_candidate_pairs(
    prefixes: DataFrame, initial_matches: DataFrame, threshold: float
) -> DataFrame:
    """Return `(owner, peer)` pairs whose upper bound meets the threshold and exceeds the owner's lower bound."""
    # Identical sets are equally good matches, so index only one representative.
    whole_sets = prefixes.filter(col("tail") == col("size"))
    representatives = whole_sets.groupBy("size", "fingerprint").agg(
        F.min("owner").alias("owner")
    )
    index = lookup_join(prefixes, representatives, ["owner"], "left_semi").select(
        "member",
        col("size").alias("peer_size"),
        col("tail").alias("peer_tail"),
        col("owner").alias("peer"),
    )

    # The upper bound depends on a peer only through these keys, so prune whole buckets before joining to peers.
    bucket_keys = ["member", "peer_size", "peer_tail"]
    lower_bound = coalesce("floor", lit(0.0))
    upper_bound = _jaccard(least("tail", "peer_tail"))
    probes = lookup_join(
        prefixes, initial_matches.drop("peer"), ["owner"], "left"
    ).filter(col("tail") / col("size") > lower_bound)
    candidate_buckets = probes.join(
        index.select(*bucket_keys).distinct(), "member"
    ).filter((upper_bound >= threshold) & (upper_bound > lower_bound))
    pairs = salted_join(
        index, candidate_buckets.select("owner", *bucket_keys), bucket_keys
    )
    return pairs.filter(col("peer") != col("owner")).select("owner", "peer")


def _compute_set_sizes(
    members: DataFrame, threshold: float, min_size: int
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return (
        members.groupBy("owner")
        .agg(count("*").alias("size"))
        .filter(col("size") >= min_size)
    )


def _verify_and_select_best(
    candidates: DataFrame, members: DataFrame, set_sizes: DataFrame, threshold: float
) -> DataFrame:
    """Compute exact similarity once per unordered candidate pair and return the best match for each set."""
    pairs = candidates.selectExpr(
        "least(owner, peer) AS owner", "greatest(owner, peer) AS peer"
    ).distinct()
    overlaps = (
        salted_join(members, pairs, ["owner"])
        .join(members.withColumnRenamed("owner", "peer"), ["peer", "member"])
        .groupBy("owner", "peer")
        .count()
    )
    scored = lookup_join(
        lookup_join(overlaps, set_sizes, ["owner"]),
        set_sizes.toDF("peer", "peer_size"),
        ["peer"],
    ).select(
        stack(lit(2), "owner", "peer", "peer", "owner").alias("owner", "peer"),
        _jaccard(col("count")).alias("similarity"),
    )
    match = F.max(struct("similarity", "peer")).alias("match")
    best_matches = (
        scored.filter(col("similarity") >= threshold).groupBy("owner").agg(match)
    )
    return set_sizes.join(best_matches, "owner", "left").select(
        "owner", "size", "match.peer", "match.similarity"
    )


def nearest_sets(members: DataFrame, threshold: float, min_size: int = 1) -> DataFrame:
    """Return each owner's set `size`, best `peer` and their `similarity`, given distinct `(owner, member)` rows.

    Sets smaller than `min_size` are excluded. Peer and similarity are null if no other set reaches `threshold`.
    """
    members = materialize(members)
    set_sizes = _compute_set_sizes(members, threshold, min_size)
    prefixes = materialize(
        _rank_members(members, set_sizes).filter(col("tail") / col("size") >= threshold)
    )
    initial_matches = materialize(_find_initial_matches(prefixes))
    candidates = _generate_candidate_pairs(
        prefixes, initial_matches, threshold
    ).unionByName(initial_matches.select("owner", "peer"))
    return _verify_and_select_best(candidates, members, set_sizes, threshold)


def compute_minhash_signatures(members: DataFrame, min_size: int = 1) -> DataFrame:
    """Materialize the `size` and MinHash signature (`hashes`) of each `owner` with at least `min_size` members.

    Each member also flips one bit of the set's `parity` bitmap. The Hamming distance between two bitmaps is therefore
    a lower bound on the size of the sets' symmetric difference (bitmap filtering; Sandes et al., 2020).
    """
    hash_exprs = (
        f"smallint(min(xxhash64({seed}, member)) & {2**_HASH_BITS - 1})"
        for seed in range(_NUM_HASHES)
    )
    # Co-locate each set's members. Otherwise every task holding one of them would shuffle a full signature.
    repartitioned = members.repartitionByRange("owner", "member")
    signatures = repartitioned.groupBy("owner").agg(
        count("*").alias("size"),
        expr("bit_xor(shiftleft(1L, int(xxhash64(member) & 63))) AS parity"),
        expr(f"array({', '.join(hash_exprs)}) AS hashes"),
    )
    return materialize(signatures.filter(col("size") >= min_size))


def _explode_permutations(signatures: DataFrame, orders: int) -> DataFrame:
    """Emit each row once per permutation (`order`), with its hash indices (`places`) and an eight-byte sort `key`.

    The key packs the permutation index and the leading bits of the permuted signature, preserving their sort order.
    """
    permutations_json = str(
        [
            random.Random(seed).sample(range(_NUM_HASHES), _NUM_HASHES)
            for seed in range(orders)
        ]
    )
    permutations = posexplode(
        from_json(lit(permutations_json), "ARRAY<ARRAY<INT>>")
    ).alias("order", "places")
    prefix_exprs = (
        f"shiftleft(bigint(hashes[places[{n}]]), {63 - _HASH_BITS * (n + 1)})"
        for n in range(_HASHES_IN_KEY)
    )
    order_bits = (orders - 1).bit_length()
    key_expr = f"shiftleft(bigint(`order`), {63 - order_bits}) | shiftright({' | '.join(prefix_exprs)}, {order_bits})"
    return signatures.select("*", permutations).withColumn("key", expr(key_expr))


def _sort_permuted_signatures(signatures: DataFrame, orders: int) -> DataFrame:
    """Return `(order, owner, size, parity)` rows, globally sorted by permutation, permuted signature and owner."""
    signatures = repartition_small_scan(signatures, "owner")
    keyed = _explode_permutations(signatures, orders).select("key", "owner", "order")
    duplicate_keys = keyed.groupBy("key").count().filter("count > 1").select("key")
    ties = (
        lookup_join(keyed, duplicate_keys, ["key"], "left_semi")
        .groupBy("owner")
        .agg(collect_list("order").alias("tied"))
    )
    tie_breaker = "if(array_contains(tied, `order`), transform(places, place -> hashes[place]), NULL) AS hashes"
    return (
        _explode_permutations(lookup_join(signatures, ties, ["owner"], "left"), orders)
        .select("key", expr(tie_breaker), "order", "owner", "size", "parity")
        .repartitionByRange("key", "hashes", "owner")
        .sortWithinPartitions("key", "hashes", "owner")
        .drop("key", "hashes")
    )


def _pair_within_partitions(
    sorted_signatures: DataFrame, threshold: float
) -> DataFrame:
    """Return the neighbouring `(owner, peer)` pairs in each partition (`slice`) that pass the bitmap filter.

    Rows at a partition boundary have neighbours in other partitions, so they are also emitted with their position
    (`place`) and a null peer.
    """

    def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def to_output_batches(
            rows: pa.Table, peers: pa.ChunkedArray | None = None
        ) -> list[pa.RecordBatch]:
            positions = (
                rows["place"] if peers is None else pa.nulls(len(rows), pa.int64())
            )
            peers = pa.nulls(len(rows), rows["owner"].type) if peers is None else peers
            return pa.table(
                dict(
                    order=rows["order"],
                    owner=rows["owner"],
                    peer=peers,
                    place=positions,
                )
            ).to_batches()

        offset, carryover = 0, None
        for batch in batches:
            new_rows = pa.table(batch).append_column(
                "place", pa.array(np.arange(offset, offset + len(batch)))
            )
            yield from to_output_batches(
                new_rows.slice(0, max(_NEIGHBOUR_WINDOW_SIZE - offset, 0))
            )
            rows = (
                new_rows
                if carryover is None
                else pa.concat_tables([carryover, new_rows])
            )
            order, size, parity = (
                rows[name].to_numpy() for name in ("order", "size", "parity")
            )
            for lag in range(1, _NEIGHBOUR_WINDOW_SIZE + 1):
                right_idx = np.arange(max(lag, len(rows) - len(new_rows)), len(rows))
                left_idx = right_idx - lag
                size_sum = size[left_idx] + size[right_idx]
                hamming = np.bitwise_count(
                    (parity[left_idx] ^ parity[right_idx]).view(np.uint64)
                )
                is_candidate = (order[left_idx] == order[right_idx]) & (
                    (size_sum - hamming) / (size_sum + hamming) >= threshold
                )
                yield from to_output_batches(
                    rows.take(left_idx[is_candidate]),
                    rows["owner"].take(right_idx[is_candidate]),
                )
            offset = offset + len(batch)
            carryover = rows.slice(max(len(rows) - _NEIGHBOUR_WINDOW_SIZE, 0))
        if carryover is not None:
            yield from to_output_batches(
                carryover.filter(
                    carryover["place"].to_numpy() >= _NEIGHBOUR_WINDOW_SIZE
                )
            )

    owner_type = sorted_signatures.schema["owner"].dataType.simpleString()
    pairs = sorted_signatures.mapInArrow(
        generate_pairs,
        f"`order` INT, owner {owner_type}, peer {owner_type}, place BIGINT",
    )
    return pairs.withColumn("slice", spark_partition_id())


def signature_neighbours(
    signatures: DataFrame, orders: int = NUM_PERMUTATIONS, threshold: float = 0.0
) -> DataFrame:
    """Return `(owner, peer)` pairs, lower id first, once for each permutation in which they are neighbours.

    Pairs whose similarity is provably below `threshold` may be omitted.
    """
    # Range partition boundaries are sampled, so both branches below must read the same materialized result.
    local_pairs = materialize(
        _pair_within_partitions(
            _sort_permuted_signatures(signatures, orders), threshold
        )
    )
    window = Window.partitionBy("order").orderBy("slice", "place")
    preceding = [
        F.lag(struct("owner", "slice"), lag).over(window)
        for lag in range(1, _NEIGHBOUR_WINDOW_SIZE + 1)
    ]
    boundary_rows = local_pairs.filter("place IS NOT NULL").withColumn(
        "before", array(*preceding)
    )
    boundary_pairs = (
        boundary_rows.withColumn("other", explode("before"))
        .filter("other.slice != slice")
        .select("owner", "other.owner")
    )
    pairs = (
        local_pairs.filter("place IS NULL")
        .select("owner", "peer")
        .union(boundary_pairs)
    )
    return pairs.selectExpr(
        "least(owner, peer) AS owner", "greatest(owner, peer) AS peer"
    )


def near_sets(
    members: DataFrame,
    threshold: float,
    min_size: int = 1,
    orders: int = NUM_PERMUTATIONS,
) -> DataFrame:
    """Approximate `nearest_sets` with MinHash LSH. Reported similarities are exact; more `orders` improve recall."""
    members = materialize(members)
    set_sizes = _compute_set_sizes(members, threshold, min_size)
    signatures = compute_minhash_signatures(members, min_size)
    pairs = signature_neighbours(signatures, orders, threshold).distinct()
    hashes = signatures.select("owner", "hashes")
    pairs_with_hashes = pairs.join(hashes, "owner").join(
        hashes.toDF("peer", "peer_hashes"), "peer"
    )
    estimate = F.size(array_intersect("hashes", "peer_hashes")) / _NUM_HASHES
    margin = 3 * math.sqrt(0.25 / _NUM_HASHES)
    return _verify_and_select_best(
        pairs_with_hashes.filter(estimate >= threshold - margin),
        members,
        set_sizes,
        threshold,
    )
