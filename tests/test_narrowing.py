"""Tests that the rating matrix is filtered for a batch only when doing so saves work."""

from starcast.operators import co_ratings, pearson
from starcast.operators.matrix import RatingMatrix
from tests.support import NO_BROADCASTS, create_input_df, numbered, settings


def test_matrix_is_filtered_only_for_small_batches(spark, monkeypatch):
    monkeypatch.setattr(co_ratings, "MAX_NARROWED_USERS", 1)
    ratings_df = create_input_df(
        spark, "ratings", numbered([(user, "b", 3.0) for user in "uvw"])
    )
    matrix = pearson.prepare(RatingMatrix.from_ratings(ratings_df))
    assert (
        co_ratings.filter_matrix_for_pairs(
            matrix, ratings_df.filter("user_id = 'u'")
        ).ratings.count()
        == 1
    )
    assert (
        co_ratings.filter_matrix_for_pairs(matrix, ratings_df.filter("user_id != 'u'"))
        is matrix
    )


def test_matrix_is_not_filtered_when_batch_ids_exceed_broadcast_threshold(spark):
    ratings_df = spark.range(2_000).selectExpr(
        "id AS line_no",
        "md5(string(id)) AS user_id",
        "'b' AS business_id",
        "3D AS stars",
    )
    matrix = pearson.prepare(RatingMatrix.from_ratings(ratings_df))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        assert (
            co_ratings.filter_matrix_for_pairs(
                matrix, ratings_df.filter("line_no < 5")
            ).ratings.count()
            == 5
        )
        assert (
            co_ratings.filter_matrix_for_pairs(
                matrix, ratings_df.filter("line_no >= 5")
            )
            is matrix
        )


def test_matrix_with_long_histories_is_filtered_even_with_broadcast_disabled(spark):
    rows = [("busy", "a", 3.0), *((user, "b", 3.0) for user in ("busy", "u", "v"))]
    ratings_df = create_input_df(spark, "ratings", numbered(rows))
    matrix = pearson.prepare(RatingMatrix.from_ratings(ratings_df, long_history=1))
    with settings(spark, NO_BROADCASTS):
        assert (
            co_ratings.filter_matrix_for_pairs(
                matrix, ratings_df.filter("user_id = 'u'")
            ).ratings.count()
            == 3
        )
