"""Tests that building the rating matrix shuffles and materializes the ratings only once."""

from statistics import fmean

from pyspark.sql import DataFrameWriter

from starcast.operators import matrix
from starcast.sources.inputs import read_table
from tests.support import assert_same_rows, get_latest_ratings


def test_ratings_are_shuffled_and_written_once_when_business_spans_many_blocks(
    spark, odd, monkeypatch, capsys
):
    writers = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda *args: writers.append(args[0]) or original_write(*args),
    )
    monkeypatch.setattr(matrix, "BLOCK_RATINGS", 7, raising=False)
    rating_matrix = matrix.RatingMatrix.from_ratings(
        read_table(spark, odd, "ratings"), long_history=9
    )
    [written_df] = (writer._df for writer in writers if "stars" in writer._df.columns)
    written_df.collect()
    written_df.explain()
    final_plan = capsys.readouterr().out.partition("Initial Plan")[0].splitlines()
    assert any("ReusedExchange" in node and "line_no" in node for node in final_plan)

    ratings = get_latest_ratings(odd)
    assert {row[:2]: row.stars for row in rating_matrix.ratings.collect()} == ratings
    business_ids = sorted({business for _, business in ratings}, key=str.encode)
    business_ratings = [
        [ratings[pair] for pair in ratings if pair[1] == business_id]
        for business_id in business_ids
    ]
    profiles = rating_matrix.businesses.orderBy("business_no").collect()
    assert [row.business_id for row in profiles] == business_ids
    expected = list(
        zip(business_ids, map(len, business_ratings), map(fmean, business_ratings))
    )
    assert_same_rows([row[:3] for row in profiles], expected)
    users = [user for user, _ in ratings]
    long_history_counts = {
        user: users.count(user) for user in users if users.count(user) > 9
    }
    assert dict(rating_matrix.long_users.collect()) == long_history_counts
