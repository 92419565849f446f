"""Test nearest-neighbour search against brute-force results."""

import math

import numpy as np
import pytest

from tests.llm.corpus import add_conflicting_columns
from tollkeep.llm import neighbours
from tollkeep.llm.kmeans_tree import KMeansTree
from tollkeep.llm.nearest import TopKNeighbours
from tollkeep.llm.neighbours import VectorIndex, nearest_neighbours
from tollkeep.llm.queries import nearest_vectors, read_table
from tollkeep.runtime import create_small_dataframe


def table(spark, rows):
    return create_small_dataframe(
        spark, list(rows), "vec_id long, embedding array<double>"
    )


def brute_force_knn(rows, query_ids, k):
    vectors = dict(rows)
    return {
        query_id: sorted(
            (math.dist(vectors[query_id], vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )[:k]
        for query_id in query_ids
    }


def collect_neighbours(result_df):
    neighbours_by_query = {}
    for row in sorted(result_df.collect()):
        neighbours_by_query.setdefault(row.query_id, []).append((row.score, row.vec_id))
        assert row.rank == len(neighbours_by_query[row.query_id])
    return neighbours_by_query


def compute_recall(actual, expected):
    hits = sum(
        len(
            {vec_id for _, vec_id in actual[query_id]}
            & {vec_id for _, vec_id in nearest}
        )
        for query_id, nearest in expected.items()
    )
    return hits / sum(map(len, expected.values()))


def test_query_meets_recall_target_with_exact_scores(spark, sample_tables):
    rows = (
        read_table(spark, sample_tables, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    result_df = nearest_vectors(spark, sample_tables)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    actual = collect_neighbours(result_df)
    vectors = dict(rows)
    assert (
        compute_recall(
            actual,
            brute_force_knn(
                rows, [vec_id for vec_id in vectors if vec_id % 100 == 0], 10
            ),
        )
        >= 0.9
    )
    for query_id, nearest in actual.items():
        assert len(nearest) == 10 and nearest == sorted(nearest)
        assert all(
            math.isclose(
                score, math.dist(vectors[query_id], vectors[vec_id]), rel_tol=1e-14
            )
            for score, vec_id in nearest
        )


def test_clustered_data_needs_few_leaf_visits_and_uncalibrated_queries_meet_recall(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "_VALUES_PER_TASK", 1)
    rng = np.random.default_rng(1)
    vectors = rng.normal(0, 10, (40, 8))[rng.integers(40, size=3000)] + rng.normal(
        size=(3000, 8)
    )
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    index = VectorIndex.build(table(spark, rows), leaf_rows=16, sample_values=8000)
    queries = table(spark, rows[:1000])

    assert index.rows.count() == len(rows)
    assert index.calibrate(queries).leaf_visits < index.tree.value.leaf_count / 4
    actual = collect_neighbours(index.search(queries))
    expected = brute_force_knn(rows, range(1000), 10)
    assert compute_recall(actual, expected) >= 0.9
    assert actual[3] == expected[3] and actual[999] == expected[999]


def test_ignores_invalid_rows_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (4, [0.0, 1.0]),
        (2, [0.0, -1.0]),
        (2, [0.0, -1.0]),
        (0, [1.0, 0.0]),
        (3, [1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 0.0, 0.0],
    ]
    df = table(
        spark, [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    )
    df = add_conflicting_columns(df, "leaf", "rank", "score", "query_id", "block")
    assert collect_neighbours(nearest_neighbours(df, df)) == brute_force_knn(
        valid_rows, [0, 2, 3, 4], 10
    )


@pytest.mark.parametrize(("row_count", "query_count"), [(0, 1), (1, 0), (1, 1)])
def test_returns_no_rows_without_candidates_or_queries(spark, row_count, query_count):
    rows = [(1, [1.0])]
    result_df = nearest_neighbours(
        table(spark, rows[:row_count]), table(spark, rows[:query_count])
    )
    assert (result_df.columns, result_df.collect()) == (
        ["query_id", "rank", "vec_id", "score"],
        [],
    )


def test_traversal_starts_at_assigned_leaf_and_visits_every_leaf():
    vectors = np.random.default_rng(2).normal(size=(500, 6))
    tree = KMeansTree.fit(vectors, branching=4, leaf_rows=10)
    leaf_order = list(tree.best_bins(vectors[7]))
    assert (
        leaf_order[0] == tree.leaves_of(vectors)[7]
        and len(set(leaf_order)) == len(leaf_order) == tree.leaf_count
    )


def test_ranking_is_exact_for_distances_below_matmul_rounding_error():
    vectors = 1e9 + np.arange(50.0)[::-1, None] * np.array([1e-3, 0])
    top_k = TopKNeighbours(np.array([49]), vectors[49:], 3)
    top_k.offer(np.array([0]), np.arange(50), vectors, np.zeros(50, np.int32))
    assert top_k.to_batch()["vec_id"].to_pylist() == [48, 47, 46]
