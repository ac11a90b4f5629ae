"""Tests for the bias baseline and latent factor models."""

import random
from statistics import fmean

import numpy as np
import pytest
from starcast.plans import models
from tests.support import (
    assert_same_rows,
    collect_by_line_number,
    for_each,
    compute_relative_rmse,
    get_latest_ratings,
    numbered,
    write_input_tables,
)


def solve_biases_directly(input_dir):
    """Return the global mean, and the rating count and ridge-fitted bias per user and business."""
    ratings = get_latest_ratings(input_dir)
    rated_pairs = [
        {("user", user), ("business", business)} for user, business in ratings
    ]
    entities = sorted(set().union(*rated_pairs))
    design_matrix = np.array(
        [[entity in pair for entity in entities] for pair in rated_pairs], float
    )
    labels = np.array(list(ratings.values()))
    normal_matrix = design_matrix.T @ design_matrix + 10 * np.eye(len(entities))
    biases = np.linalg.solve(
        normal_matrix, design_matrix.T @ (labels - labels.mean())
    ).tolist()
    counts = design_matrix.sum(axis=0).astype(int).tolist()
    return (
        float(labels.mean()),
        dict(zip(entities, counts)),
        dict(zip(entities, biases)),
    )


def test_biases_match_direct_least_squares_solution(spark, odd):
    mean, counts, biases = solve_biases_directly(odd)
    expected = [(*entity, counts[entity], mean + biases[entity]) for entity in biases]
    assert_same_rows(models.rating_bias_fit(spark, odd).collect(), expected)


def test_baseline_adds_known_biases_and_clamps_predictions(spark, tmp_path):
    ratings = [
        (f"u{user}", f"b{business}", 5.0 if min(user, business) < 2 else 1.0)
        for user in range(40)
        for business in range(40)
    ]
    pairs = [
        (u, b, None)
        for u in ("u0", "u9", "new", None)
        for b in ("b0", "b9", "new", None)
    ]
    input_dir = write_input_tables(
        tmp_path, ratings=numbered(ratings), test_pairs=numbered(pairs)
    )
    mean, _, biases = solve_biases_directly(input_dir)
    unclamped = {
        line_no: mean
        + biases.get(("user", user), 0)
        + biases.get(("business", business), 0)
        for line_no, user, business, _ in numbered(pairs)
    }
    assert max(unclamped.values()) > 5
    expected = {line_no: min(5, max(1, total)) for line_no, total in unclamped.items()}
    predictions = collect_by_line_number(
        models.bias_baseline_predictions(spark, input_dir)
    )
    assert predictions == pytest.approx(expected, abs=2e-3)


def test_bias_and_factor_models_outperform_global_mean(spark, medium):
    jobs = [models.bias_baseline_predictions, models.latent_factor_predictions]
    rmse_ratios = for_each(
        spark,
        lambda job: compute_relative_rmse(
            medium, collect_by_line_number(job(spark, medium))
        ),
        jobs,
    )
    assert max(rmse_ratios) < 0.97


def test_cold_start_pairs_use_global_mean_and_predictions_stay_in_range(spark, odd):
    ratings = get_latest_ratings(odd)
    users, businesses = map(set, zip(*ratings))
    rows = models.latent_factor_predictions(spark, odd).collect()
    assert len(rows) == 400
    for row in rows:
        assert row.is_cold == (
            row.user_id not in users or row.business_id not in businesses
        )
        assert 1 <= row.prediction <= 5
        assert not row.is_cold or row.prediction == pytest.approx(
            fmean(ratings.values())
        )


def test_factors_learn_interactions_that_biases_cannot(spark, tmp_path):
    rows = [
        (f"u{user}", f"b{business}", 5.0 if (user + business) % 2 else 1.0)
        for user in range(120)
        for business in range(20)
    ]
    random.Random(2).shuffle(rows)
    input_dir = write_input_tables(
        tmp_path, ratings=numbered(rows[200:]), test_pairs=numbered(rows[:200])
    )
    assert (
        compute_relative_rmse(
            input_dir,
            collect_by_line_number(models.latent_factor_predictions(spark, input_dir)),
        )
        < 0.3
    )


def test_empty_input_produces_empty_results(spark, empty):
    assert models.rating_bias_fit(spark, empty).isEmpty()
    assert models.latent_factor_predictions(spark, empty).isEmpty()
