"""Tests that a long rating history adds work only for the business pairs it contains."""

import pytest

from starcast.operators import co_ratings, pearson
from starcast.operators.co_ratings import BUSINESS_PAIR
from starcast.operators.matrix import RatingMatrix
from tests.support import create_input_df, numbered


@pytest.fixture(scope="module")
def matrix(spark):
    histories = {"busy": "abcd", "inside": "ab", "across": "cx", "outside": "xyz"}
    rows = [
        (user, business, 1.0 + ord(business) % 5)
        for user in histories
        for business in histories[user]
    ]
    return RatingMatrix.from_ratings(
        create_input_df(spark, "ratings", numbered(rows)), long_history=3
    )


def collect_non_self_pairs(matrix, df):
    business_ids = dict(
        matrix.businesses.select("business_no", "business_id").collect()
    )
    return {
        business_ids[a] + business_ids[b]
        for a, b in df.select(BUSINESS_PAIR).collect()
        if a != b
    }


def test_probes_only_candidates_that_long_history_may_contain(
    spark, matrix, monkeypatch
):
    probed_dfs = []
    original_probe = co_ratings.probed_terms
    monkeypatch.setattr(
        co_ratings,
        "probed_terms",
        lambda *args: probed_dfs.append(args[1]) or original_probe(*args),
    )
    targets = [("across", "a"), ("outside", "b")]
    pearson.neighbors(
        matrix, spark.createDataFrame(targets, "user_id string, business_id string")
    )
    assert [collect_non_self_pairs(matrix, df) for df in probed_dfs] == [{"ac"}]


def test_single_co_rater_sums_are_stored_only_if_long_history_may_contribute(matrix):
    assert collect_non_self_pairs(matrix, pearson.prepare(matrix).pair_sums) == {"ab"}


def test_probes_shuffle_only_ratings_of_businesses_in_long_history(
    spark, matrix, monkeypatch, capsys
):
    probed_dfs = []
    original_probe = co_ratings.probed_terms
    monkeypatch.setattr(
        co_ratings,
        "probed_terms",
        lambda *args: probed_dfs.append(args[1]) or original_probe(*args),
    )
    pairs_df = spark.createDataFrame(
        [("across", "a")], "user_id string, business_id string"
    )
    pearson.predict(pearson.prepare(matrix), pairs_df)
    [candidates_df] = probed_dfs
    candidates_df.explain("formatted")
    assert "Not(EqualTo(business_marks,0))" in capsys.readouterr().out


def test_stored_sums_unaffected_by_long_history_are_not_reaggregated(
    spark, monkeypatch
):
    histories = {
        "busy": "abcd",
        "inside": "ab",
        "first": "xy",
        "second": "xy",
        "asking": "y",
    }
    rows = [
        (user, business, 1.0 + len(user) % 5)
        for user in histories
        for business in histories[user]
    ]
    matrix = RatingMatrix.from_ratings(
        create_input_df(spark, "ratings", numbered(rows)), long_history=3
    )
    aggregation_inputs = []
    original_add_up = co_ratings.add_up
    monkeypatch.setattr(
        co_ratings,
        "add_up",
        lambda *args: aggregation_inputs.append(args[0]) or original_add_up(*args),
    )
    pairs_df = spark.createDataFrame(
        [("asking", "x")], "user_id string, business_id string"
    )
    neighbors_df = pearson.neighbors(pearson.prepare(matrix), pairs_df).select(
        "neighbor_id", "similarity"
    )
    assert neighbors_df.collect() == [("y", 1.0)]
    assert [collect_non_self_pairs(matrix, df) for df in aggregation_inputs] == [{"ab"}]
