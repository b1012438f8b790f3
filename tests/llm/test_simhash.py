import random
import re
import string
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.builders import make_df, get_physical_plan
from tests.llm.corpus import documents, reference_connected_components, make_paragraph
from trialmart.llm import bk_trees, queries, simhash
from trialmart.llm.simhash import (
    find_near_duplicates,
    compute_fingerprints,
    group_fingerprints,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def reference_clusters(fingerprints: dict[int, int]) -> dict[int, int]:
    edges = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= 3
    )
    return reference_connected_components(fingerprints, edges)


def make_clustered_fingerprints() -> list[int]:
    """Return signed fingerprints: a dense cluster, a long chain of neighbours, exact duplicates and random values."""
    rng = random.Random(0)

    def make_random_mask(num_bits: int) -> int:
        return sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for step in range(60):
        chain.append(chain[-1] ^ make_random_mask(4 if step == 30 else 3))
    cluster = [centre ^ make_random_mask(rng.randint(1, 5)) for _ in range(500)]
    values = [
        *cluster,
        *chain,
        *[chain[7]] * 300,
        *(rng.getrandbits(64) for _ in range(100)),
    ]
    rng.shuffle(values)
    return [value - 2**63 for value in values]


def test_bk_tree_search_returns_exactly_the_nodes_within_radius():
    values = np.unique(make_clustered_fingerprints())
    offsets = np.array([0, 1, 200, len(values)])
    parents = bk_trees.build_trees(values, offsets)
    roots = np.repeat(offsets[:-1], np.diff(offsets))
    matches = bk_trees.BKForest(values, parents, offsets).search(values, roots, 3)
    within_radius = (bk_trees.hamming(values[:, None], values) <= 3) & (
        roots[:, None] == roots
    )
    assert sorted(pair for chunk in matches for pair in zip(*chunk)) == list(
        zip(*np.nonzero(within_radius))
    )

    children = np.flatnonzero(parents >= 0)
    parent_indices = (parents + roots)[children]
    assert (
        len(
            set(
                zip(
                    parent_indices,
                    bk_trees.hamming(values[children], values[parent_indices]),
                )
            )
        )
        == len(values) - 3
    )


def test_bk_tree_search_prunes_most_edges(monkeypatch):
    values = np.random.default_rng(0).integers(-(2**63), 2**63, 4096)
    offsets = np.array([0, len(values)])
    comparison_counts = []
    original_hamming = bk_trees.hamming
    tree = bk_trees.BKForest(values, bk_trees.build_trees(values, offsets), offsets)
    monkeypatch.setattr(
        bk_trees,
        "hamming",
        lambda left, right: comparison_counts.append(len(left))
        or original_hamming(left, right),
    )
    matches = [
        node
        for _, nodes in tree.search(values[:100] ^ 7, np.zeros(100, int), 3)
        for node in nodes
    ]
    assert sorted(matches) == list(range(100))
    assert sum(comparison_counts) < 0.25 * 100 * len(values)


@pytest.mark.parametrize("count", [1500, 9000])
def test_sparse_fingerprints_are_searched_in_large_broadcast_trees(
    spark, monkeypatch, count
):
    def spy_map_batches(df, *args, **kwargs):
        captured_dfs.append(df)
        return original_map_batches(df, *args, **kwargs)

    captured_dfs = []
    original_map_batches = simhash.map_batches
    monkeypatch.setattr(simhash, "map_batches", spy_map_batches)
    paired_bits_expr = "xxhash64(id div 2) ^ shiftleft(7L * (id % 2), id % 61) AS bits"
    fingerprints_df = spark.range(count).selectExpr("id AS doc_id", paired_bits_expr)

    assert (
        group_fingerprints(fingerprints_df)
        .filter("component_id != doc_id - doc_id % 2")
        .isEmpty()
    )
    assert "BroadcastHashJoin" in get_physical_plan(captured_dfs[-1])
    assert captured_dfs[-1].filter("size(bits) < 150").isEmpty()


@pytest.mark.parametrize("max_broadcast_nodes", [0, 1_000_000])
def test_splitting_and_sharding_buckets_preserves_all_links(spark, max_broadcast_nodes):
    fingerprints = dict(enumerate(make_clustered_fingerprints()))
    fingerprints_df = make_df(
        spark, "doc_id BIGINT, bits BIGINT", list(fingerprints.items())
    )
    grouped_df = group_fingerprints(
        fingerprints_df, shard_size=10, max_broadcast_nodes=max_broadcast_nodes
    )
    assert sorted(grouped_df.select("doc_id", "component_id").collect()) == sorted(
        reference_clusters(fingerprints).items()
    )


def test_fingerprints_match_reference_for_edge_case_and_very_long_texts(spark):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one\x0btwo",
        "A b C d",
        "a b a b a b",
        "ÉÉ\xa0x y\x1cz w",
    ]
    texts += ["x" * 2**21, make_paragraph(random.Random(1), 45_000)]
    actual = (
        compute_fingerprints(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.bits % 2**64 for row in actual] == [
        reference_simhash(text) for text in texts
    ]


def test_handles_empty_texts_and_null_or_duplicate_ids(spark):
    rows = [
        (5, None),
        (4, ""),
        (7, "a b c"),
        (7, "a b c"),
        (None, "A  B  C"),
        (None, "other words"),
    ]
    actual = (
        find_near_duplicates(documents(spark, rows))
        .orderBy("doc_id", "component_id")
        .collect()
    )
    components = [(row.doc_id, row.component_id) for row in actual]
    assert components == [(None, None), (None, 7), (4, 4), (5, 4), (7, 7), (7, 7)]
    assert actual[2].fingerprint == "0" * 16


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents").collect()
    fingerprints = {doc.doc_id: reference_simhash(doc.text) for doc in docs}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in reference_clusters(fingerprints).items()
    ]
    assert sorted(queries.simhash_duplicates(spark, sample_dir).collect()) == sorted(
        expected
    )
