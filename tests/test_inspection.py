"""Tests for tree export, prediction explanations and the cold-start report."""

from collections import defaultdict
from dataclasses import replace
from statistics import correlation, fmean

import numpy as np
import pytest
from starcast.operators.boosting import TUNED_SETTINGS, StarModel, TrainingSet
from starcast.operators.features import BASIC_FEATURES
from starcast.plans import features, models
from tests.support import (
    FAST_SETTINGS,
    collect_by_line_number,
    compute_test_rmse,
    compute_relative_rmse,
)


def route_rows_to_nodes(exported_nodes, features_pdf):
    """Yield the (node, row mask) pairs for each boosting round, using only the exported nodes."""
    trees = defaultdict(list)
    for node in sorted(exported_nodes):
        trees[node.round_no].append(node)
    for nodes in trees.values():
        masks = {1: np.ones(len(features_pdf), bool)}
        for node in (node for node in nodes if node.feature):
            values = features_pdf[node.feature].to_numpy(float)
            goes_left = np.where(
                np.isnan(values), node.missing_left, values <= node.threshold
            )
            masks[2 * node.node_no] = masks[node.node_no] & goes_left
            masks[2 * node.node_no + 1] = masks[node.node_no] & ~goes_left
        yield [(node, masks[node.node_no]) for node in nodes]


def output(tree):
    return sum(node.leaf_value * mask for node, mask in tree if not node.feature)


def test_tuned_model_is_single_ensemble_of_1000_trees(spark):
    df = spark.range(40).selectExpr(
        "id AS line_no", "double(id % 2) AS x", "1 + 4 * x AS stars"
    )
    model = StarModel.train(TrainingSet.store(df, ["x"]), TUNED_SETTINGS)
    gbt_model = model.boosted
    assert (len(model.trees), gbt_model.getMaxDepth(), gbt_model.getSeed()) == (
        1000,
        5,
        51,
    )
    assert (gbt_model.getSubsamplingRate(), gbt_model.getMinInstancesPerNode()) == (
        0.9,
        5,
    )
    assert model.score(df).where("prediction != stars").isEmpty()


def test_each_exported_tree_fits_residuals_of_previous_trees(spark, medium):
    exported_nodes = models.tuned_model_export(
        spark, medium, settings=replace(TUNED_SETTINGS, rounds=30)
    ).collect()
    assert {node.round_no for node in exported_nodes} == set(range(1, 31))
    assert max(node.node_no for node in exported_nodes) == 63

    train_pdf = features.extended_training_features(spark, medium).toPandas()
    residuals = train_pdf["stars"].to_numpy()
    within_tolerance = []
    for tree in route_rows_to_nodes(exported_nodes, train_pdf):
        for node, mask in tree:
            assert node.row_count == mask.sum()
            if node.round_no > 1 and not node.feature and node.row_count >= 100:
                error = node.leaf_value / 0.07 - residuals[mask].mean()
                within_tolerance.append(abs(error) <= 1.5 / node.row_count**0.5)
        residuals = residuals - output(tree)
    assert fmean(within_tolerance) > 0.99

    test_pdf = features.extended_test_features(spark, medium).toPandas()
    predictions = sum(map(output, route_rows_to_nodes(exported_nodes, test_pdf)))
    assert (
        compute_relative_rmse(medium, dict(zip(test_pdf["line_no"], predictions)))
        < 0.95
    )


def test_base_value_plus_contributions_equals_prediction_for_edge_case_pairs(
    spark, odd
):
    predictions = collect_by_line_number(
        models.model_rating_job(spark, odd, settings=FAST_SETTINGS)
    )
    explanations_by_line = defaultdict(list)
    for row in models.model_prediction_explanations(
        spark, odd, settings=FAST_SETTINGS
    ).collect():
        explanations_by_line[row.line_no].append(row)
    assert explanations_by_line.keys() == predictions.keys()
    for line_no, rows in explanations_by_line.items():
        assert [row.feature for row in rows] == list(BASIC_FEATURES)
        total = rows[0].base_value + sum(row.contribution for row in rows)
        assert (total, rows[0].prediction) == pytest.approx(
            (predictions[line_no],) * 2, abs=1e-9
        )

    report_df = models.model_cold_start_report(spark, odd, settings=FAST_SETTINGS)
    [all_features] = report_df.where("withheld = 'none'").collect()
    assert (
        all_features.rmse_missing
        == all_features.rmse_zero
        == pytest.approx(compute_test_rmse(odd, predictions))
    )


def test_mean_rating_features_correlate_with_their_contributions(spark, medium):
    explanations_df = models.model_prediction_explanations(spark, medium)
    rows = explanations_df.dropna(subset="feature_value").collect()
    for feature in ("user_average_stars", "business_stars"):
        points = [
            (row.feature_value, row.contribution)
            for row in rows
            if row.feature == feature
        ]
        assert correlation(*zip(*points)) > 0.8


def test_basic_model_beats_baseline_by_10_percent_and_nulls_beat_zero_fill(
    spark, large
):
    report = {
        row.withheld: row
        for row in models.model_cold_start_report(spark, large).collect()
    }
    all_features = report.pop("none")
    assert all_features.rmse_missing < 0.9 * all_features.baseline_rmse
    assert report.keys() == {"user", "business", "both"}
    assert all(
        all_features.rmse_missing < row.rmse_missing < row.rmse_zero
        for row in report.values()
    )
    assert report["user"].rmse_missing < all_features.baseline_rmse
