"""Tests for the columns retained in the basic model's training set."""

from dataclasses import replace

import pytest

from starcast.operators.boosting import BASIC_SETTINGS, StarModel
from starcast.operators.ratings import PAIR_KEY
from starcast.plans.models import train_basic_model
from tests.support import numbered, write_input_tables


@pytest.mark.parametrize("stopping_share, ids", [(0.0, set()), (0.2, set(PAIR_KEY))])
def test_ids_are_stored_only_for_early_stopping(
    spark, tmp_path, monkeypatch, stopping_share, ids
):
    training_sets = []
    monkeypatch.setattr(
        StarModel, "train", lambda training_set, _: training_sets.append(training_set)
    )
    input_dir = write_input_tables(
        tmp_path, ratings=numbered([("u", "b", 2.0), ("u", "b", 4.0)])
    )
    train_basic_model(
        spark, input_dir, replace(BASIC_SETTINGS, stopping_share=stopping_share)
    )
    [training_set] = training_sets
    assert (
        training_set.size == 2 and set(PAIR_KEY) & set(training_set.rows.columns) == ids
    )
