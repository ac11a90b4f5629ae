"""Tests comparing feed samples and approximate deciles with their exact distributions."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from starcast.operators.features import BASIC_FEATURES
from starcast.operators.sampling import sample_with_replacement
from starcast.plans import features, ratings
from starcast.plans.features_sql import BASIC_TRAINING_FEATURES
from tests.support import sql


@pytest.mark.parametrize("tables", ["odd", "large"])
def test_draws_are_uniform_and_independent(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    feed_rows = sql(
        input_dir, "SELECT line_no, user_id FROM user_feed ORDER BY line_no"
    )
    draws = ratings.user_feed_sample(spark, input_dir).collect()
    sample_size, num_lines = 10_000, len(feed_rows)
    assert sorted(row.draw_no for row in draws) == list(range(1, sample_size + 1))

    decile_by_line = {
        line: 10 * index // num_lines for index, line in enumerate(feed_rows)
    }
    decile_counts = Counter(decile_by_line[row[1:]] for row in draws)
    assert all(abs(decile_counts[decile] - 1000) < 5 * 30 for decile in range(10))

    p_miss = (1 - 1 / num_lines) ** sample_size
    p_miss_both = (1 - 2 / num_lines) ** sample_size
    variance = (
        num_lines * p_miss
        + num_lines * (num_lines - 1) * p_miss_both
        - (num_lines * p_miss) ** 2
    )
    distinct_count = len({row.line_no for row in draws})
    assert abs(distinct_count - num_lines * (1 - p_miss)) <= 5 * math.sqrt(variance)


def test_sample_depends_on_seed_but_not_partitioning(spark):
    def collect_sample(df, seed):
        return sorted(sample_with_replacement(df, "id", 50, seed).collect())

    df = spark.range(2000)
    assert (
        collect_sample(df, 1)
        == collect_sample(df.repartition(5), 1)
        != collect_sample(df, 2)
    )


def test_empty_feed_returns_empty_sample(spark, empty):
    assert ratings.user_feed_sample(spark, empty).isEmpty()


@pytest.mark.parametrize("tables", ["medium", "odd", "empty"])
def test_deciles_are_observed_values_within_one_percent_rank_error(
    spark, request, tables
):
    input_dir = request.getfixturevalue(tables)
    quantiles = sorted(features.feature_quantiles(spark, input_dir).collect())
    rows = sql(
        input_dir,
        f"SELECT {', '.join(BASIC_FEATURES)} FROM ({BASIC_TRAINING_FEATURES})",
    )
    for col_index, feature_name in enumerate(BASIC_FEATURES):
        values = sorted(row[col_index] for row in rows if row[col_index] is not None)
        feature_deciles = [q for q in quantiles if q.feature == feature_name]
        assert [q.decile for q in feature_deciles] == (
            list(range(1, 10)) if values else []
        )
        for _, decile, value in feature_deciles:
            lower_rank = bisect_left(values, value)
            upper_rank = bisect_right(values, value)
            assert lower_rank < upper_rank
            assert (
                lower_rank / len(values) - 0.01
                <= decile / 10
                <= upper_rank / len(values) + 0.01
            )
