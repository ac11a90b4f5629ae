"""Tests for tiled aggregation over all business pairs."""

import re
from itertools import groupby

import pytest
from pyspark.sql.functions import spark_partition_id

from starcast.operators import stripes
from starcast.operators.co_ratings import co_rating_stats
from starcast.operators.matrix import RatingMatrix
from starcast.plans import neighbors_sql
from starcast.sources.inputs import read_table
from tests.support import assert_matches_sql, numbered, write_input_tables


def test_long_histories_are_paired_within_tiles_and_output_is_clustered(
    spark, tmp_path, monkeypatch
):
    histories = {"busy": range(30), "other": range(28, 50), "brief": (28, 29)}
    rows = [
        (user, f"b{n:02}", 1.0 + n % 5) for user in histories for n in histories[user]
    ]
    input_dir = write_input_tables(tmp_path, ratings=numbered(rows))
    matrix = RatingMatrix.from_ratings(
        read_table(spark, input_dir, "ratings"), long_history=9
    )
    stripe_dfs, original_packed = [], stripes.packed
    monkeypatch.setattr(
        stripes,
        "packed",
        lambda *args: stripe_dfs.append(args[0]) or original_packed(*args),
    )
    monkeypatch.setattr(stripes, "task_count", lambda *_: 9)
    monkeypatch.setattr(stripes, "PAIRS_PER_TASK", 10)
    stats_df = co_rating_stats(matrix)
    assert (
        sum(len(stripe.partners) for df in stripe_dfs for stripe in df.collect()) == 1
    )
    assert_matches_sql(stats_df, input_dir, neighbors_sql.CO_RATING_STATS)
    single_rater_df = stats_df.filter("common_raters = 1").select(
        spark_partition_id(), "sum_x", "sum_y"
    )
    run_keys = [row for row, _ in groupby(single_rater_df.collect())]
    assert len(run_keys) == len(set(run_keys))
    assert len({row[0] for row in run_keys}) == 9
