"""Test the generic operators against plain Python references, using a hot key that spans several partitions."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id, xxhash64

from tests.builders import make_df, collect_sorted, settings, sort_rows
from trialmart.operators import joins, set_similarity
from trialmart.operators.cooccurrence import (
    find_frequent_itemsets,
    generate_pair_occurrences,
)
from trialmart.operators.joins import lookup_join, salted_join
from trialmart.operators.ordering import (
    PARTITION_ID_COLUMN,
    explode_with_row_numbers,
    with_row_numbers,
    with_running_total,
    with_running_totals_per_key,
    range_partition_and_sort,
)
from trialmart.operators.runs import number_runs
from trialmart.operators.set_similarity import (
    compute_minhash_signatures,
    near_sets,
    nearest_sets,
    signature_neighbours,
)

pytestmark = pytest.mark.usefixtures("like_a_cluster")

OBSERVATIONS_SCHEMA = "key STRING, at BIGINT, value INT"


@pytest.fixture(scope="module")
def observations():
    """Return rows sorted by `at`. The hot key has about half of the rows, including a long run of null values."""
    rng = random.Random(1)
    keys = ["hot"] * 6 + ["a", "b", "c", "z", "", None]
    return [
        (
            rng.choice(keys),
            at * at,
            None if 200 < at < 450 else rng.choice([1, 1, 2, None]),
        )
        for at in range(600)
    ]


def scattered(spark, schema, rows):
    return make_df(spark, schema, random.Random(2).sample(rows, len(rows)))


def members(spark, sets, columns):
    pairs = [(owner, member) for owner, items in enumerate(sets) for member in items]
    return scattered(spark, ", ".join(f"{name} BIGINT" for name in columns), pairs)


def test_row_numbers_are_consecutive_across_partitions(spark, observations):
    result_df = with_row_numbers(
        scattered(spark, OBSERVATIONS_SCHEMA, observations), [desc("at")], "number"
    )
    assert collect_sorted(result_df) == sort_rows(
        (*row, number) for number, row in enumerate(reversed(observations), 1)
    )


def test_exploded_elements_are_numbered_across_partitions(spark, observations):
    rows = [
        ({"name": key or "é\n", "at": at}, [at] * (value or 0))
        for key, at, value in observations
    ]
    df = scattered(
        spark, "key STRUCT<name: STRING, at: BIGINT>, items ARRAY<BIGINT>", rows
    )
    result_df = explode_with_row_numbers(
        df.withColumn("size", F.size("items")), "key", "items", "size", "number"
    )
    entries = [
        entry
        for _, items in sorted(rows, key=lambda row: tuple(row[0].values()))
        for entry in items
    ]
    assert collect_sorted(result_df.select("number", "entry")) == list(
        enumerate(entries, 1)
    )
    assert collect_sorted(
        result_df.filter(col("entry") == entries[-1]).agg(F.max("number"))
    ) == [(len(entries),)]


def test_range_partitioning_splits_hot_key(spark, observations):
    partitioned = range_partition_and_sort(
        scattered(spark, OBSERVATIONS_SCHEMA, observations), ["key", "at"]
    )
    sizes = Counter(
        collect_sorted(
            partitioned.one_per_task().select(PARTITION_ID_COLUMN, spark_partition_id())
        )
    )
    assert max(sizes.values()) < len(observations) / 5
    assert sorted(sizes) == [
        (partition_id, partition_id) for partition_id in range(partitioned.slice_count)
    ]


def test_running_total(spark, observations):
    amounts = [(key, at, value or 0) for key, at, value in observations]
    result_df = with_running_total(
        scattered(spark, OBSERVATIONS_SCHEMA, amounts), ["at"], "value", "so_far"
    )
    totals = itertools.accumulate(value for _, _, value in amounts)
    assert collect_sorted(result_df) == sort_rows(
        (*row, total) for row, total in zip(amounts, totals, strict=True)
    )


def test_running_totals_per_key(spark, observations):
    df = scattered(spark, OBSERVATIONS_SCHEMA, observations)
    result_df = with_running_totals_per_key(
        df, ["key"], ["at"], seen=lit(1), elapsed=col("at")
    )

    seen, elapsed, expected = Counter(), Counter(), []
    for key, at, value in observations:
        seen[key] += 1
        elapsed[key] += at
        expected.append((key, at, value, seen[key], elapsed[key]))
    assert collect_sorted(result_df) == sort_rows(expected)


def test_number_runs_merges_runs_across_partition_boundaries(spark, observations):
    result_df = number_runs(
        scattered(spark, OBSERVATIONS_SCHEMA, observations),
        "key",
        ["at"],
        "value",
        "run",
    )
    expected = [
        (*row, number)
        for _, key_rows in itertools.groupby(
            sort_rows(observations), key=lambda row: row[0]
        )
        for number, (_, run) in enumerate(
            itertools.groupby(key_rows, key=lambda row: row[2]), 1
        )
        for row in run
    ]
    assert collect_sorted(result_df) == sort_rows(expected)


def test_salted_join_returns_all_rows_when_salting_limits_are_exceeded(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 1)
    monkeypatch.setattr(joins, "MAX_PARTS", 12)
    left = [
        (key, n)
        for key, size in {"hot": 2000, "warm": 200, "cold": 2, None: 100}.items()
        for n in range(size)
    ]
    right = [
        (key, n) for key in ("hot", "warm", "cold", "other", None) for n in range(3)
    ]

    joined_df = salted_join(
        make_df(spark, "key STRING, a INT", left),
        make_df(spark, "key STRING, b INT", right),
        ["key"],
    )
    actual = joined_df.withColumn("task", spark_partition_id()).collect()

    expected = [
        (key, a, b)
        for key, a in left
        for right_key, b in right
        if key is not None and key == right_key
    ]
    assert sorted(row[:3] for row in actual) == sorted(expected)
    assert len({row.task for row in actual if row.key == "hot"}) > 3


def test_lookup_join_on_aggregate_allows_aqe_skew_join(spark):
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "md5(string(id)) AS payload"
    )
    joined_df = (
        lookup_join(df, df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .agg(F.max("payload"), F.max("count"))
    )
    low_skew_threshold_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, low_skew_threshold_conf):
        assert joined_df.toArrow().num_rows == 40_001
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def baskets():
    """Return many small baskets, plus large ones that partially overlap or are exact duplicates."""
    rng = random.Random(3)
    small = [
        set(rng.sample(range(rng.choice([8, 250])), rng.randint(1, 6)))
        for _ in range(150)
    ]
    large = [
        set(range(100)),
        set(range(90, 170)),
        {*range(12), *range(160, 228)},
        set(range(0, 250, 3)),
    ]
    return [*small, *small[:5], *large, *[set(range(245, 315))] * 2]


def count_itemsets(baskets, size):
    return Counter(
        itemset
        for basket in baskets
        for itemset in itertools.combinations(sorted(basket), size)
    )


@pytest.mark.parametrize("min_count", [1, 2, 3])
def test_pair_counts_are_exact_with_large_baskets(spark, baskets, min_count):
    pairs_df = generate_pair_occurrences(
        members(spark, baskets, ["basket", "item"]), min_count
    )
    counts_df = (
        pairs_df.groupBy("item_a", "item_b")
        .agg(F.sum("copies").alias("n"))
        .filter(col("n") >= min_count)
    )
    expected = [
        (*pair, count)
        for pair, count in count_itemsets(baskets, 2).items()
        if count >= min_count
    ]
    assert collect_sorted(counts_df) == sorted(expected)


def test_large_basket_does_not_cause_pair_explosion(spark):
    large_basket = range(3000)
    adjacent_pairs = [[item, item + 1] for item in range(2999)]
    pairs_df = generate_pair_occurrences(
        members(spark, [large_basket, *adjacent_pairs], ["basket", "item"]), min_count=2
    )
    assert pairs_df.count() == 2 * 2999


def test_baskets_are_deduplicated_before_generating_pairs(spark):
    pairs_df = generate_pair_occurrences(
        members(spark, [range(3)] * 500, ["basket", "item"]), min_count=2
    )
    assert collect_sorted(pairs_df.select("item_a", "item_b", "copies")) == [
        (0, 1, 500),
        (0, 2, 500),
        (1, 2, 500),
    ]


def test_distinct_baskets_with_xor_hash_collision_are_not_merged(spark):
    # With more hashes than hash bits, Gaussian elimination over GF(2) finds an even-sized subset that XORs to zero.
    basis = {}
    for item, high, low in (
        spark.range(140).select("id", xxhash64("id"), xxhash64(lit(1), "id")).collect()
    ):
        bits = 1 << 128 | high % 2**64 << 64 | low % 2**64
        subset = {item}
        while pivot := basis.get(bits.bit_length()):
            bits, subset = bits ^ pivot[0], subset ^ pivot[1]
        if not bits:
            break
        basis[bits.bit_length()] = bits, subset
    colliding = [sorted(subset)[::2], sorted(subset)[1::2]] * 2
    counts_df = (
        generate_pair_occurrences(members(spark, colliding, ["basket", "item"]), 2)
        .groupBy("item_a", "item_b")
        .sum("copies")
    )
    assert collect_sorted(counts_df) == sorted(
        (*pair, count) for pair, count in count_itemsets(colliding, 2).items()
    )


def test_frequent_itemsets_match_reference(spark, baskets):
    actual = find_frequent_itemsets(
        members(spark, baskets, ["basket", "item"]), min_count=3, max_size=4
    ).collect()

    def support(itemset):
        return sum(basket.issuperset(itemset) for basket in baskets)

    expected, level = {}, [(item,) for item in range(315)]
    for _ in range(3):
        level = [
            (*prefix, item)
            for prefix in level
            for item in range(prefix[-1] + 1, 315)
            if support((*prefix, item)) >= 3
        ]
        expected |= {itemset: support(itemset) for itemset in level}
    assert level
    assert sorted((tuple(items), n) for items, n in actual) == sorted(expected.items())


@pytest.mark.parametrize("threshold", [0.5, 0.3])
def test_nearest_sets_matches_brute_force_jaccard(spark, threshold):
    rng = random.Random(4)
    sets = [
        set(rng.sample(range(rng.choice([14, 60])), rng.randint(2, 12)))
        for _ in range(200)
    ]
    sets += (
        [set(range(5))] * 40
        + [{*range(20, 25), 1000 + n} for n in range(40)]
        + [set(range(400)), set(range(200))]
    )

    def jaccard(a, b):
        return len(sets[a] & sets[b]) / len(sets[a] | sets[b])

    eligible = [owner for owner, items in enumerate(sets) if len(items) >= 4]
    actual = collect_sorted(
        nearest_sets(members(spark, sets, ["owner", "member"]), threshold, min_size=4)
    )
    assert [(owner, size) for owner, size, _, _ in actual] == [
        (owner, len(sets[owner])) for owner in eligible
    ]
    for owner, _, peer, score in actual:
        best_score = max(jaccard(owner, other) for other in eligible if other != owner)
        if best_score >= threshold:
            assert peer != owner and score == jaccard(owner, peer) == best_score
        else:
            assert peer is None and score is None


def make_overlapping_sets(count):
    """Generate sets of up to 10 members out of 200. Every fourth is the previous set with up to three replaced."""
    rng, sets = random.Random(5), []
    for index in range(count):
        shared = (
            rng.sample(sorted(sets[-1]), rng.choice([7, 7, 8, 10]))
            if index % 4 == 3
            else []
        )
        sets.append({*shared, *rng.sample(range(200), 10 - len(shared))})
    return sets


def test_near_sets_approximates_exact_nearest_neighbours_with_high_recall(spark):
    sets = (
        make_overlapping_sets(3000)
        + [set(range(10))] * 1000
        + [{*range(20, 28), 200 + n} for n in range(200)]
    )
    incidence = np.zeros((len(sets), 400), np.float32)
    for owner, items in enumerate(sets):
        incidence[owner, list(items)] = 1
    intersections = (incidence @ incidence.T).astype(float)
    sizes = incidence.sum(axis=1)
    similarity = intersections / (sizes[:, None] + sizes - intersections) - np.eye(
        len(sets)
    )

    actual = collect_sorted(near_sets(members(spark, sets, ["owner", "member"]), 0.5))

    assert all(
        score == similarity[owner, peer] >= 0.5
        for owner, _, peer, score in actual
        if peer is not None
    )
    best = similarity.max(axis=1)
    assert (
        np.mean(
            [
                (row[3] or 0) >= best[row[0]] - 0.1
                for row in actual[:3000]
                if best[row[0]] >= 0.5
            ]
        )
        >= 0.97
    )
    assert [row[3] for row in actual[3000:]] == best[3000:].tolist()


def test_near_sets_candidate_pairs_scale_linearly(spark):
    small_df, large_df = (
        members(spark, make_overlapping_sets(count), ["owner", "member"])
        for count in (2_000, 16_000)
    )
    small_df = compute_minhash_signatures(small_df)
    large_df = compute_minhash_signatures(large_df)
    assert (
        signature_neighbours(large_df, orders=4).count()
        <= 8.1 * signature_neighbours(small_df, orders=4).count()
    )


def test_near_sets_prunes_dissimilar_candidates_before_joining_signatures(
    spark, monkeypatch
):
    captured_dfs = []

    def spy(*args):
        captured_dfs.append(signature_neighbours(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(set_similarity, "signature_neighbours", spy)
    sets = make_overlapping_sets(1000)
    df = members(spark, sets, ["owner", "member"])

    near_sets(df, 0.5)

    retained, candidates = (
        set(collect_sorted(pairs_df.distinct()))
        for pairs_df in (
            *captured_dfs,
            signature_neighbours(compute_minhash_signatures(df)),
        )
    )
    similar = {
        (a, b)
        for a, b in candidates
        if 2 * len(sets[a] & sets[b]) >= len(sets[a] | sets[b])
    }
    assert len(similar) > 200 and similar <= retained
    assert len(retained) < len(candidates) / 10


@pytest.mark.parametrize(
    ("count", "orders", "batch_size"),
    [(1, 2, 1), (3, 2, 1), (200, 5, 1), (200, 64, 50)],
)
def test_signature_neighbours_sorts_by_full_signature_across_partitions_and_batches(
    spark, count, orders, batch_size
):
    # Duplicates and near-duplicates share their leading hashes, so only later hashes or the owner can break ties.
    near_duplicates = [{*range(30), 100 + index // 2} for index in range(60)]
    signatures_df = compute_minhash_signatures(
        members(
            spark,
            (near_duplicates + make_overlapping_sets(140))[:count],
            ["owner", "member"],
        )
    )
    hashes = dict(signatures_df.select("owner", "hashes").collect())
    expected = []
    for seed in range(orders):
        permutation = random.Random(seed).sample(range(96), 96)
        ordered = [
            owner
            for _, owner in sorted(
                ([sig[n] for n in permutation], owner) for owner, sig in hashes.items()
            )
        ]
        expected += [
            tuple(sorted(pair))
            for offset in (1, 2)
            for pair in zip(ordered, ordered[offset:], strict=False)
        ]

    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_size)}
    ):
        assert collect_sorted(signature_neighbours(signatures_df, orders)) == sort_rows(
            expected
        )
