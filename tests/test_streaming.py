"""Tests that streaming results are independent of batching, arrival order, restarts and replays."""

import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from starcast.plans import models
from starcast.sources import files
from starcast.streaming import feed, feed_sql, scoring, scoring_sql, tables, tables_sql
from starcast.streaming.runner import StreamOptions
from tests.support import (
    FAST_SETTINGS,
    SimulatedCrash,
    create_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    collect_by_line_number,
    for_each,
    read_input_tables,
    sql,
    write_lines,
)


@pytest.fixture
def bumpy_run(spark, odd, tmp_path, monkeypatch):
    """Return a function that runs a job on the edge-case tables with a crash and a restart.

    Each streamed table arrives in three files. The crash occurs after the first batch is
    published but before Spark commits it to the checkpoint, so the batch is replayed.
    """
    rows_by_table = read_input_tables(odd)
    original_rename = files._rename
    options = StreamOptions(f"{tmp_path}/state", files_per_batch=1)

    def write_part_files(streamed_tables, part_index):
        for name in streamed_tables:
            (tmp_path / f"{name}.parquet").mkdir(exist_ok=True)
            part = create_arrow_table(name, rows_by_table[name][part_index::3])
            pq.write_table(part, tmp_path / f"{name}.parquet/{part_index}.parquet")

    def publish_and_crash(fs, source, target):
        original_rename(fs, source, target)
        if target.getName() in ("version-000000000001", "batch-000000000000"):
            raise SimulatedCrash("stopped on purpose")

    def run_with_restart(job, *streamed_tables, **job_kwargs):
        for name in rows_by_table.keys() - set(streamed_tables):
            pq.write_table(
                create_arrow_table(name, rows_by_table[name]),
                tmp_path / f"{name}.parquet",
            )
        write_part_files(streamed_tables, 0)
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(files, "_rename", publish_and_crash)
            job(spark, str(tmp_path), options=options, **job_kwargs)
        write_part_files(streamed_tables, 1)
        write_part_files(streamed_tables, 2)
        return job(spark, str(tmp_path), options=options, **job_kwargs)

    return run_with_restart


@pytest.mark.parametrize(
    "job, streamed, statement",
    [
        (tables.stream_ratings_upsert, ["ratings"], tables_sql.STREAM_RATINGS_UPSERT),
        (
            tables.stream_business_profiles,
            ["rating_lines"],
            tables_sql.STREAM_BUSINESS_PROFILES,
        ),
        (tables.stream_review_votes, ["reviews"], tables_sql.STREAM_REVIEW_VOTES),
        (
            tables.stream_engagement_counts,
            ["tips", "photos"],
            tables_sql.STREAM_ENGAGEMENT_COUNTS,
        ),
        (feed.stream_feed_cold_users, ["user_feed"], feed_sql.STREAM_FEED_COLD_USERS),
        (scoring.stream_pair_scoring, ["test_pairs"], scoring_sql.STREAM_PAIR_SCORING),
    ],
    ids=["ratings", "profiles", "votes", "engagement", "cold_users", "pair_scoring"],
)
def test_every_row_is_processed_exactly_once(bumpy_run, odd, job, streamed, statement):
    assert_matches_sql(bumpy_run(job, *streamed), odd, statement)


def test_interval_trigger_processes_new_files_until_stopped(spark, tmp_path):
    source_dir = tmp_path / "reviews.parquet"
    source_dir.mkdir()
    options = StreamOptions(f"{tmp_path}/state", interval="1 second")

    def write_and_await_commit(file_number):
        pq.write_table(
            create_arrow_table("reviews", [("u", "b", file_number, 0, None)]),
            tmp_path / "upload",
        )
        (tmp_path / "upload").rename(source_dir / f"{file_number}.parquet")
        deadline = time.monotonic() + 120
        while not (tmp_path / f"state/checkpoint/commits/{file_number - 1}").exists():
            assert time.monotonic() < deadline
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            tables.stream_review_votes, spark, str(tmp_path), options=options
        )
        try:
            write_and_await_commit(1)
            write_and_await_commit(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert future.result().collect() == [("b", 2, 1.5, 0.0, None)]


def test_all_batches_are_scored_with_the_same_model(spark, odd, bumpy_run):
    streamed_df = bumpy_run(
        scoring.stream_model_scoring, "test_pairs", settings=FAST_SETTINGS
    )
    batch_df = models.model_rating_job(spark, odd, settings=FAST_SETTINGS)
    assert collect_by_line_number(streamed_df) == pytest.approx(
        collect_by_line_number(batch_df)
    )


def test_approx_daily_distinct_users_are_within_two_percent(
    spark, odd, large, bumpy_run
):
    results = {
        odd: bumpy_run(feed.stream_feed_distinct_users, "user_feed"),
        large: feed.stream_feed_distinct_users(spark, large),
    }
    exact_counts_sql = """SELECT seen_at::DATE, count(*), count(DISTINCT user_id) FROM user_feed
        WHERE user_id IS NOT NULL AND seen_at IS NOT NULL GROUP BY ALL ORDER BY ALL"""
    for input_dir, result_df in results.items():
        daily_rows = sorted(result_df.collect())
        for row, (*date_and_count, exact_users) in zip(
            daily_rows, sql(input_dir, exact_counts_sql), strict=True
        ):
            assert list(row[:2]) == date_and_count
            assert abs(row.approx_users - exact_users) <= 0.02 * exact_users


@pytest.mark.parametrize("size", [40, 1000])
def test_sample_is_independent_of_batching(spark, odd, bumpy_run, size):
    sample = bumpy_run(feed.stream_feed_sample, "user_feed", size=size).collect()
    assert len(sample) == min(size, 300)
    assert_same_rows(sample, feed.stream_feed_sample(spark, odd, size=size).collect())


def test_sample_is_uniform_over_lines(spark, large):
    lines = sql(large, "SELECT line_no, user_id FROM user_feed ORDER BY line_no")
    decile_by_line = {
        line: 10 * index // len(lines) for index, line in enumerate(lines)
    }
    sample = {tuple(row) for row in feed.stream_feed_sample(spark, large).collect()}
    decile_counts = Counter(decile_by_line[line] for line in sample)
    assert len(sample) == 1000
    assert all(55 <= decile_counts[decile] <= 145 for decile in range(10))


def test_stream_raises_on_missing_source(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match=r"reviews\.parquet nor"):
        tables.stream_review_votes(spark, f"{tmp_path}/absent")


def test_streams_read_text_formats(spark, tmp_path):
    write_lines(tmp_path / "review.json", ['{"business_id": "b", "useful": 3}', ""])
    write_lines(tmp_path / "user.json", ['{"user_id": "new"}'])
    write_lines(tmp_path / "user_feed.txt", ["u", "new", "new"])
    write_lines(tmp_path / "ratings.csv", ["user_id,business_id,stars", "u,b,2"])
    write_lines(tmp_path / "deliveries/ratings/monday.csv", ["v,b,5", "v,b,4"])
    expected = {
        tables.stream_review_votes: [("b", 1, 3.0, None, None)],
        tables.stream_business_profiles: [("b", 2, 3.0, False)],
        feed.stream_feed_sample: [(1, "u"), (2, "new"), (3, "new")],
        feed.stream_feed_cold_users: [("new", 2, None, True)],
    }
    actual = for_each(
        spark, lambda job: sorted(job(spark, str(tmp_path)).collect()), expected
    )
    assert actual == list(expected.values())
    with pytest.raises(ValueError, match="no times"):
        feed.stream_feed_distinct_users(spark, str(tmp_path))


def test_upsert_keeps_rating_from_latest_text_file(spark, tmp_path):
    options = StreamOptions(f"{tmp_path}/state")
    write_lines(tmp_path / "ratings.csv", ["header", "u,c,1", "u,b,1", "u,b,2"])
    tables.stream_ratings_upsert(spark, str(tmp_path), options=options)
    write_lines(tmp_path / "more_train.csv", ["header", "u,b,5"])
    upserted_df = tables.stream_ratings_upsert(spark, str(tmp_path), options=options)
    assert sorted(upserted_df.drop("line_no").collect()) == [
        ("u", "b", 5.0),
        ("u", "c", 1.0),
    ]
