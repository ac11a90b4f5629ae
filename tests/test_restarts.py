"""Tests that interrupted or repeated jobs produce the same results as a single clean run."""

from dataclasses import replace

import pytest

from starcast.operators import pearson
from starcast.plans import loads_sql, restartable, upserts_sql
from starcast.plans.common import read_matrix
from starcast.plans.neighbors_sql import CO_RATING_STATS
from starcast.plans.restartable_sql import PAIR_SCORING_RESUME
from tests.support import (
    NO_BROADCASTS,
    assert_matches_sql,
    assert_same_rows,
    with_read_counter,
    for_each,
    get_modification_times,
    read_input_tables,
    settings,
    sql,
    stopping,
    write_input_tables,
)


@pytest.fixture(scope="module")
def merged(odd, tmp_path_factory):
    """Merge all deliveries into the edge-case tables in SQL and return the output directory."""
    output_dir = tmp_path_factory.mktemp("merged")
    rating_cols = "user_id, business_id, stars"
    vote_cols = "business_id, useful, funny, cool"
    profiles_sql = f"""(SELECT * REPLACE (if(isfinite(stars), stars, NULL) AS stars)
        FROM ({upserts_sql.PROFILE_STATS_UPSERT}))"""
    statements = {
        "ratings.parquet": f"""SELECT line_no, {rating_cols} FROM ratings UNION ALL
            SELECT line_no + {2**40}, {rating_cols} FROM ({loads_sql.RATINGS_CSV_LOAD})""",
        "test_pairs.parquet": f"FROM ({loads_sql.PAIRS_CSV_LOAD}) WHERE status != 'rejected'",
        "review.json": f"""SELECT {vote_cols} FROM reviews UNION ALL
            SELECT {vote_cols} FROM ({loads_sql.REVIEWS_JSON_LOAD})""",
        "user.json": f"""SELECT entity_id AS user_id, stars AS average_stars, review_count, fans
            FROM {profiles_sql} WHERE kind = 'user'""",
        "business.json": f"""SELECT entity_id AS business_id, stars, review_count
            FROM {profiles_sql} WHERE kind = 'business'""",
    }
    for file_name, statement in statements.items():
        sql(odd, f"COPY ({statement}) TO '{output_dir}/{file_name}'")
    return str(output_dir)


def test_scoring_resumes_without_recomputing_or_exposing_uncommitted_output(
    spark, odd, tmp_path, monkeypatch
):
    work_dir = str(tmp_path)
    partial_df = restartable.score_pair_files(
        spark, odd, work_dir, parts=3, max_parts=1
    )
    committed_mtimes = get_modification_times(tmp_path)
    partial_count = partial_df.count()
    assert 0 < partial_count < len(sql(odd, PAIR_SCORING_RESUME))

    with stopping(monkeypatch, restartable.files, "_rename"):
        restartable.score_pair_files(spark, odd, work_dir, parts=3)
    assert (
        restartable.score_pair_files(spark, odd, work_dir, max_parts=0).count()
        == partial_count
    )

    completed_df = restartable.score_pair_files(spark, odd, work_dir, parts=1)
    assert_matches_sql(completed_df, odd, PAIR_SCORING_RESUME)
    assert committed_mtimes.items() <= get_modification_times(tmp_path).items()


def test_stored_pair_sums_are_reused_without_reading_ratings(spark, odd):
    matrix = read_matrix(spark, odd)
    initial_df = pearson.prepare(matrix).pair_sums
    ratings_df, read_counter = with_read_counter(matrix.ratings)
    resumed_df = pearson.prepare(replace(matrix, ratings=ratings_df)).pair_sums
    assert resumed_df.schema == initial_df.schema
    assert_same_rows(resumed_df.collect(), initial_df.collect())
    assert read_counter.value == 0


def test_resume_with_full_matrix_handles_edge_case_and_empty_ratings(
    spark, odd, tmp_path
):
    no_ratings_dir = write_input_tables(
        tmp_path, pair_lines=read_input_tables(odd)["pair_lines"]
    )

    def assert_resume_matches_sql(input_dir):
        scored_df = restartable.pair_scoring_resume(spark, input_dir)
        assert_matches_sql(scored_df, input_dir, PAIR_SCORING_RESUME)

    with settings(spark, NO_BROADCASTS):
        for_each(spark, assert_resume_matches_sql, [odd, no_ratings_dir])
