import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import embeddings, reference_connected_components
from trialmart.llm import queries
from trialmart.llm.arrays import from_matrix, to_matrix
from trialmart.llm.product_quantization import Quantizer, find_similar_embeddings


def make_test_vectors() -> np.ndarray:
    """Return random vectors, neighbours on both sides of the threshold, and clusters of near and exact duplicates."""
    rng = np.random.default_rng(2)
    base_vectors = rng.normal(size=(600, 30))
    neighbours = base_vectors[:300] + rng.normal(scale=0.48, size=(300, 30))
    near_duplicates = base_vectors[-1] + rng.normal(scale=0.25, size=(500, 30))
    vectors = np.concatenate(
        [
            base_vectors,
            neighbours * 7,
            near_duplicates,
            np.tile(neighbours[:2], (50, 1)),
        ]
    )
    return rng.permutation(vectors)


def brute_force_clusters(vectors: np.ndarray) -> tuple[list[int], dict[int, int]]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    return adjacency.sum(axis=1).tolist(), reference_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )


def test_lookup_distances_match_distances_to_decoded_vectors():
    vectors = np.random.default_rng(3).normal(size=(400, 10))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    quantizer = Quantizer.fit(vectors, 4, 0.9, 0.999, seed=0)
    [encoded] = quantizer.encode(pa.record_batch({"vector": from_matrix(vectors)}))
    codes = to_matrix(encoded["codes"])[encoded["list"] == 2]
    decoded = (
        quantizer.centroids[2]
        + quantizer.codebooks[np.arange(3), codes].reshape(len(codes), -1)[:, :10]
    )
    expected = ((decoded[:, None] - unit_vectors) ** 2).sum(axis=2)
    assert quantizer.lookup_distances(2, codes, unit_vectors) == pytest.approx(
        expected, abs=1e-5
    )


def test_full_recall_matches_brute_force_across_many_blocks(spark, like_a_cluster):
    vectors = make_test_vectors()
    link_counts, components = brute_force_clusters(vectors)
    result_df = find_similar_embeddings(
        embeddings(spark, enumerate(vectors.tolist())), recall=1, block_rows=200
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (i, link_counts[i], components[i], components[i] == i) for i in components
    ]


def test_default_probes_find_nearly_all_links_without_false_positives(spark):
    vectors = make_test_vectors()
    link_counts, components = brute_force_clusters(vectors)
    rows = sorted(
        find_similar_embeddings(
            embeddings(spark, enumerate(vectors.tolist())), sample_size=800
        ).collect()
    )
    assert all(row.n_links <= link_counts[row.vec_id] for row in rows)
    assert (
        np.mean(
            [
                (row.n_links, row.component_id)
                == (link_counts[row.vec_id], components[row.vec_id])
                for row in rows
            ]
        )
        > 0.99
    )


def test_invalid_rows_have_no_links(spark):
    edge_cases = [
        None,
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        [1.0] * 3,
    ]
    valid_rows = [
        (1, [1.0, 1.0]),
        (2, [1e200, 1e200]),
        (2, [1e200, 1e200]),
        (3, [1.0, 1.0]),
        (4, [-1.0, -1.0]),
    ]
    result_df = find_similar_embeddings(
        embeddings(
            spark, [*valid_rows, (None, [1.0, 1.0]), *enumerate(edge_cases, start=10)]
        )
    )
    assert [tuple(row) for row in result_df.orderBy("vec_id").collect()] == [
        (None, 0, None, True),
        (1, 2, 1, True),
        (2, 2, 1, False),
        (2, 2, 1, False),
        (3, 2, 1, False),
        *((vec_id, 0, vec_id, True) for vec_id in (4, *range(10, 19))),
    ]


def test_vectors_of_different_dimensions_are_linked_separately(spark):
    vectors = [
        [1.0, 0.0],
        [0.0, 1.0],
        [-1.0, 0.0],
        [0.0, -1.0],
        [1.0, 2.0, 3.0],
        [1.0, 2.0, 3.0],
        [1.0, 2.0, 3.1],
    ]
    rows = (
        find_similar_embeddings(embeddings(spark, enumerate(vectors)))
        .orderBy("vec_id")
        .collect()
    )
    assert [(row.n_links, row.component_id) for row in rows] == [
        (0, 0),
        (0, 1),
        (0, 2),
        (0, 3),
        *[(2, 4)] * 3,
    ]


def test_cosine_threshold_is_inclusive(spark):
    vectors = [[1.0, 0.0, 0.0, 0.0], [9.0, 3.0, 3.0, 1.0], [9.0, -3.0, -3.0, -1.000001]]
    rows = (
        find_similar_embeddings(embeddings(spark, enumerate(vectors)), threshold=0.9)
        .orderBy("vec_id")
        .collect()
    )
    assert [row.n_links for row in rows] == [1, 1, 0]


def test_empty_input(spark):
    assert find_similar_embeddings(embeddings(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_data(spark, small_dir):
    table = (
        queries.read_table(spark, small_dir, "embeddings").orderBy("vec_id").toArrow()
    )
    result_df = queries.embedding_duplicates(spark, small_dir)
    assert (
        result_df.schema.simpleString()
        == "struct<vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean>"
    )
    assert [row.n_links for row in sorted(result_df.collect())] == brute_force_clusters(
        to_matrix(table["embedding"])
    )[0]
