"""Tests for projection forest nearest neighbor search against brute force."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from starcast.llm import queries
from starcast.llm.nearest_neighbors import SearchSettings, nearest_neighbors
from starcast.llm.projection_forest import Forest
from tests.llm.corpus import pairwise_cosines, embeddings, make_invalid_vectors
from tests.support import assert_same_rows


def recall(neighbors, vectors, query_ids, k=5):
    """Return recall@k, asserting that each query has k results in rank order with exact scores."""
    cosines, hits = pairwise_cosines(vectors), 0
    np.fill_diagonal(cosines, -np.inf)
    assert len(neighbors) == k * len(query_ids)
    for query_id in query_ids:
        _, ranks, ids, scores = zip(
            *sorted(row for row in neighbors if row.query_id == query_id)
        )
        assert list(ranks) == list(range(1, k + 1))
        assert list(scores) == sorted(scores, reverse=True)
        assert scores == pytest.approx(cosines[query_id, list(ids)], abs=1e-12)
        hits += len({*ids} & {*np.argsort(-cosines[query_id])[:k]})
    return hits / len(neighbors)


def test_traversal_starts_at_query_leaves_and_visits_every_leaf():
    points = np.random.default_rng(0).normal(size=(512, 6))
    forest = Forest.grow(points, trees=3, depth=4, seed=0)
    leaves = forest.leaves_of(points)
    assert set(np.bincount(leaves.ravel())) == {32}
    visit_order = list(forest.leaves_near(points[0]))
    assert visit_order[:3] == leaves[0].tolist()
    assert sorted(visit_order) == list(range(forest.leaf_count))


def test_forest_neighbors_query_has_at_least_90_percent_recall(spark, large):
    embeddings_table = pq.read_table(f"{large}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(embeddings_table["embedding"].to_pylist())
    result = queries.forest_neighbors(spark, large)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert recall(result.collect(), vectors, range(0, len(vectors), 50)) >= 0.9


def test_finds_unsampled_and_clustered_neighbors_across_tiles(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 16))
    vectors[::3] = vectors[0] + rng.normal(scale=1e-3, size=(500, 16))
    vectors_df = embeddings(spark, enumerate(vectors.tolist()))
    settings = SearchSettings(sample_rows=200, tile_rows=16)
    neighbors = nearest_neighbors(
        vectors_df, vectors_df.filter("vec_id % 10 = 0"), 5, settings
    ).collect()
    assert recall(neighbors, vectors, range(0, 1500, 10)) >= 0.9


def test_breaks_ties_by_smallest_id_and_ignores_invalid_vectors(spark):
    duplicate_rows = [(n, [1.0, 0.0]) for n in range(10, 40)]
    edge_case_rows = [
        (1, [0.0, 1e300]),
        (2, [0.0, 1e-300]),
        (2, [0.0, 1e-300]),
        (None, [0.0, 1.0]),
    ]
    vectors_df = embeddings(
        spark, duplicate_rows + edge_case_rows + make_invalid_vectors(2, 50)
    )
    neighbors = nearest_neighbors(
        vectors_df, vectors_df.filter("vec_id IN (2, 11) OR vec_id > 38"), 2
    ).collect()
    assert sorted(neighbors) == [
        *((2, 1, 1, 1.0), (2, 2, 10, 0.0)),
        *((11, 1, 10, 1.0), (11, 2, 12, 1.0)),
        *((39, 1, 10, 1.0), (39, 2, 11, 1.0)),
    ]


def test_returns_all_candidates_when_fewer_than_k(spark):
    vectors_df = embeddings(spark, [(0, [1.0, 0.0]), (1, [-1.0, 0.0]), (2, [3.0, 4.0])])
    neighbors = nearest_neighbors(
        vectors_df, vectors_df.filter("vec_id = 0"), 5
    ).collect()
    assert_same_rows(neighbors, [(0, 1, 2, 0.6), (0, 2, 1, -1.0)])


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_empty_corpus_or_query_set_returns_no_rows(spark, rows):
    assert (
        nearest_neighbors(embeddings(spark, rows), embeddings(spark, []), 5).collect()
        == []
    )
