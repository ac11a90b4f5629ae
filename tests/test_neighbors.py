"""Tests for neighbour prediction: hand-computed cases and the code paths for large inputs."""

import math

import pytest

from starcast.operators import pearson
from starcast.operators.matrix import RatingMatrix
from starcast.sources.inputs import read_table
from tests.support import (
    create_input_df,
    numbered,
    sql,
)


def create_rating_matrix(spark, stars_by_business):
    """Build a RatingMatrix from a {business_id: {user_id: stars}} mapping."""
    rows = (
        (user, business, float(stars))
        for business, stars_by_user in stars_by_business.items()
        for user, stars in stars_by_user.items()
    )
    return RatingMatrix.from_ratings(create_input_df(spark, "ratings", numbered(rows)))


def create_pairs_df(spark, pairs):
    return spark.createDataFrame(list(pairs), "user_id string, business_id string")


@pytest.fixture(scope="module", params=[14, 9], ids=["few_long", "many_long"])
def long_matrix(request, spark, odd):
    """Build a matrix of the edge-case ratings with a much lower long-history threshold."""
    matrix = RatingMatrix.from_ratings(
        read_table(spark, odd, "ratings"), None, request.param
    )
    assert matrix.long_user_count > 0
    return matrix


def test_pearson_predictions_match_hand_computed_values(spark):
    matrix = create_rating_matrix(
        spark,
        {
            "target": {"a": 1, "b": 2, "c": 3},
            "alike": {"a": 2, "b": 3, "c": 4, "agrees": 5, "mixed": 5},
            "inverse": {"a": 3, "b": 2, "c": 1, "disagrees": 4},
            "constant": {"a": 3, "b": 3, "indifferent": 1},
            "apart": {"mixed": 2, "d": 4},
        },
    )
    expected = {
        ("agrees", "target"): 5.0,
        ("disagrees", "target"): -4.0,
        ("indifferent", "target"): 3.5,
        ("mixed", "target"): (1 * 5 + 0.8 * 2) / 1.8,
        ("c", "target"): (3 + 4 - 1) / 3,
        ("stranger", "target"): 3.0,
        ("a", "unseen"): 3.0,
    }
    rows = pearson.predict(matrix, create_pairs_df(spark, expected)).collect()
    assert {row[:2]: row.prediction for row in rows} == pytest.approx(expected)


def test_user_who_rated_every_business_does_not_cause_quadratic_work(spark):
    bot_ratings_df = spark.range(100_000).selectExpr(
        "id AS line_no",
        "'bot' AS user_id",
        "string(id) AS business_id",
        "1D + id % 5 AS stars",
    )
    other_ratings = [("u", "0", 3.0), ("u", "5", 4.0), ("v", "5", 2.0)]
    matrix = RatingMatrix.from_ratings(
        bot_ratings_df.union(
            create_input_df(spark, "ratings", numbered(other_ratings, -3))
        )
    )
    assert sorted(pearson.top_similar(matrix).collect()) == [
        ("0", 1, "5", 2, 1.0),
        ("5", 1, "0", 2, 1.0),
    ]
    rows = pearson.predict(
        matrix, create_pairs_df(spark, [("v", "0"), ("bot", "7")])
    ).collect()
    assert {row.user_id: row.prediction for row in rows} == {"v": 2.0, "bot": 3.0}
