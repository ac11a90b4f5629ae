"""Tests that tiling long user histories yields the same neighbors as the untiled path."""

import numpy as np
import pytest

from starcast.functions import array_similarity, similarity
from starcast.operators import pearson
from starcast.operators.co_ratings import SUM_TERMS
from starcast.operators.matrix import RatingMatrix
from starcast.plans import neighbors_sql
from starcast.plans.common import read_pairs
from starcast.sources.inputs import read_table
from tests.support import assert_matches_sql


@pytest.fixture(scope="module")
def matrix(spark, odd):
    return RatingMatrix.from_ratings(read_table(spark, odd, "ratings"), long_history=9)


def test_tile_keeps_top_k_and_breaks_ties_by_smaller_id(spark, odd, matrix):
    top_k_query = (
        f"FROM ({neighbors_sql.PAIR_NEIGHBORS_SIGNED}) WHERE neighbor_rank <= 2"
    )
    assert_matches_sql(
        pearson.neighbors(matrix, read_pairs(spark, odd), k=2), odd, top_k_query
    )


def test_numpy_and_spark_similarities_match_exactly(spark):
    rng = np.random.default_rng(3)
    stars = (rng.choice([1, 2.5, 3.3, 5], (2, i % 5 + 1)) for i in range(300))
    sums = np.stack(
        [array_similarity.terms(x, y).sum(axis=1) for x, y in stars], axis=1
    )
    mean_a, mean_b = rng.uniform(1, 5, (2, 300))
    sums_df = spark.createDataFrame(
        np.vstack([sums, mean_a, mean_b]).T.tolist(), [*SUM_TERMS, "a", "b"]
    )
    similarities_df = sums_df.select(
        similarity.pearson(),
        similarity.centered_cosine("a", "b"),
        similarity.mean_closeness("a", "b"),
        similarity.mean_ratio("a", "b"),
    )
    numpy_similarities = zip(
        array_similarity.pearson(sums),
        array_similarity.centered_cosine(sums, mean_a, mean_b),
        array_similarity.mean_closeness(mean_a, mean_b),
        array_similarity.mean_ratio(mean_a, mean_b),
    )
    assert similarities_df.collect() == list(numpy_similarities)
