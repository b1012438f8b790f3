from importlib import resources

import duckdb
import numpy as np
import pytest

from tests.llm.corpus import embeddings
from trialmart.llm import queries
from trialmart.llm.multi_index import Codebooks, build_multi_index, search_multi_index

NAN, INF = float("nan"), float("inf")


def test_traverse_yields_all_cells_ordered_by_summed_distance():
    rng = np.random.default_rng(0)
    codebooks = Codebooks(rng.normal(size=(7, 2)), rng.normal(size=(5, 3)))
    query = rng.normal(size=5)
    similarity = (codebooks.front @ query[:2])[:, None] + codebooks.back @ query[2:]
    assert list(codebooks.traverse(query)) == np.argsort(-similarity.ravel()).tolist()


def test_recall_against_brute_force_on_sample_data(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW embeddings AS FROM '{sample_dir}/embeddings.parquet'"
        )
        statement = (
            resources.files("trialmart.llm") / "sql" / "exact_neighbours.sql"
        ).read_text()
        expected = {
            (query_id, vec_id): score
            for query_id, vec_id, score in connection.sql(statement).fetchall()
        }
    result_df = queries.nearest_neighbours(spark, sample_dir)
    actual = {(row.query_id, row.vec_id): row.score for row in result_df.collect()}
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert len(actual) == len(expected)
    assert len(actual.keys() & expected.keys()) >= 0.95 * len(expected)
    assert all(
        score == pytest.approx(expected.get(pair, score), abs=1e-12)
        for pair, score in actual.items()
    )


def test_recall_on_clustered_vectors_with_varying_norms_and_duplicates(
    spark, like_a_cluster
):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(12, 9))[rng.integers(12, size=1500)] + rng.normal(
        scale=0.2, size=(1500, 9)
    )
    vectors *= rng.uniform(0.5, 2, size=(1500, 1))
    vectors[::3] = vectors[0] * 3
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))
    index = build_multi_index(embeddings_df, sample_size=600)
    result = search_multi_index(
        index,
        embeddings_df.filter("vec_id % 10 = 0"),
        5,
        calibration_queries=80,
        block_rows=100,
    )

    scores = np.round(vectors @ vectors.T, 9)
    np.fill_diagonal(scores, -INF)
    expected = {
        query: np.argsort(-scores[query], kind="stable")[:5].tolist()
        for query in range(0, 1500, 10)
    }
    rows = sorted(result.rows.collect())
    assert [row[:2] for row in rows] == [
        (query, rank) for query in expected for rank in range(1, 6)
    ]
    assert np.mean([row.vec_id in expected[row.query_id] for row in rows]) >= 0.9
    assert [row.vec_id for row in rows if row.query_id == 30] == [0, 3, 6, 9, 12]
    assert index[9].cell_sizes.sum() == 1500
    assert result.cells_visited < len(index[9].cell_sizes) / 2
    assert result.measured_recall >= 0.97


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    edge_cases = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [NAN, 1.0],
        [INF, 1.0],
        [-INF, 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (3, [2.0, -1.0]),
        (4, [-1.0, 0.0]),
    ]
    embeddings_df = embeddings(
        spark, [*valid_rows, (None, [9.0, 9.0]), *enumerate(edge_cases, start=10)]
    )
    rows = sorted(
        search_multi_index(
            build_multi_index(embeddings_df), embeddings_df, 20
        ).rows.collect()
    )
    assert [tuple(row) for row in rows[:3]] == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
    ]
    assert [row.query_id for row in rows] == [
        query for query in (1, 2, 3, 4) for _ in range(3)
    ]


def test_vectors_of_different_dimensions_are_searched_separately(spark):
    embeddings_df = embeddings(
        spark,
        enumerate(
            [[1.0, 0.0], [2.0, 0.0], [3.0, 0.0], [1.0, 1.0, 1.0], [0.0, 0.0, -2.0]]
        ),
    )
    result_df = search_multi_index(
        build_multi_index(embeddings_df), embeddings_df, 1
    ).rows.select("query_id", "vec_id", "score")
    assert sorted(result_df.collect()) == [
        (0, 2, 3.0),
        (1, 2, 6.0),
        (2, 1, 6.0),
        (3, 4, -2.0),
        (4, 3, -2.0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, [3.0])]])
def test_empty_or_single_row_input_has_no_neighbours(spark, rows):
    embeddings_df = embeddings(spark, rows)
    assert (
        search_multi_index(
            build_multi_index(embeddings_df), embeddings_df, 3
        ).rows.collect()
        == []
    )
