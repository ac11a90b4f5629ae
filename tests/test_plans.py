"""Tests for physical plan properties that matter on large inputs."""

import re

import pytest

from starcast.operators import co_ratings, pearson
from starcast.plans import features, ratings
from starcast.plans.common import read_matrix, read_pairs
from tests.support import settings, write_lines

# Disable auto-broadcast and partition coalescing so small tables are planned like large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def make_test_pairs_job(operator):
    return lambda spark, input_dir: operator(
        read_matrix(spark, input_dir), read_pairs(spark, input_dir)
    )


def test_single_pair_aggregates_stats_only_for_its_neighbors(spark, small):
    matrix = read_matrix(spark, small)
    pair_df = matrix.ratings.orderBy("raters", "user_id", "business_id").limit(1)
    history_size = matrix.ratings.join(pair_df, "user_id", "left_semi").count()
    assert (
        co_ratings.compute_stats_for_pairs(matrix, pair_df, None, 1).count()
        == history_size
    )


def test_rating_validity_filters_are_pushed_down(spark, small, capsys):
    plan = get_query_plan(ratings.ratings_latest(spark, small), capsys)
    [pushed_filters] = re.findall("PushedFilters: .*", plan)
    assert (
        "GreaterThanOrEqual(stars,1.0)" in pushed_filters
        and "IsNotNull(user_id)" in pushed_filters
    )


def test_unused_attributes_are_pruned_from_read_schema(spark, small, capsys):
    plan = get_query_plan(features.business_feature_table(spark, small), capsys)
    read_schemas = " ".join(re.findall("ReadSchema: .*", plan))
    assert "parking:struct<lot:string>" in read_schemas
    assert "wifi" not in read_schemas and "line_no" not in read_schemas


def test_json_line_is_parsed_once_despite_filters(spark, tmp_path, capsys):
    write_lines(tmp_path / "review.json", ["{}"])
    plan = get_query_plan(features.business_review_votes(spark, str(tmp_path)), capsys)
    assert plan.count("from_json") == 1


@pytest.mark.parametrize(
    "job",
    [
        features.extended_training_features,
    ],
)
def test_plan_has_no_cartesian_product_forced_broadcast_or_python_udf(
    spark, small, capsys, job
):
    with settings(spark, LARGE_DATA_CONF):
        plan = get_query_plan(job(spark, small), capsys)
    assert not re.search("Cartesian|Broadcast|Python", plan)


@pytest.mark.parametrize("operator", [pearson.neighbors])
def test_candidate_shuffle_excludes_user_and_business_ids(
    spark, small, capsys, operator
):
    with settings(spark, LARGE_DATA_CONF):
        plan = get_query_plan(make_test_pairs_job(operator)(spark, small), capsys)
    exchanges = re.findall(r"\) Exchange\nInput .*", plan)
    [candidate_exchange] = (
        x for x in exchanges if "neighbor_id" in x and "business_a" in x
    )
    assert (
        "user_id" not in candidate_exchange and "business_id" not in candidate_exchange
    )
