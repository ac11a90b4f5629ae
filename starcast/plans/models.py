"""Training and scoring jobs for rating models: boosted trees, latent factors and bias baselines."""

from collections.abc import Sequence
from contextlib import closing
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starcast.functions.numeric import clamp_stars
from starcast.operators import factors, inspection, tuning
from starcast.operators.basic_model import BasicModel
from starcast.operators.biases import PENALTY, fit_biases
from starcast.operators.boosting import (
    BASIC_SETTINGS,
    TUNED_SETTINGS,
    BoostingSettings,
    StarModel,
)
from starcast.operators.features import (
    AS_OF,
    BASIC_FEATURES,
    BUSINESS_FIELDS,
    USER_FIELDS,
)
from starcast.operators.rating_blocks import RatingBlocks
from starcast.operators.ratings import PAIR_KEY, latest_ratings, valid_ratings
from starcast.plans.common import (
    basic_training_set,
    export_predictions,
    extended_training_set,
    read_basic_lookups,
    read_extended_features,
    read_held_out,
    read_pairs,
)
from starcast.sources import files
from starcast.sources.inputs import read_table
from starcast.sources.scratch import new_scratch_path, materialize, short_lived

# Grid search uses the tuned settings with early stopping, so low learning rates are not evaluated
# before they converge, nor high ones after they overfit.
SEARCH_SETTINGS = replace(TUNED_SETTINGS, stopping_share=0.2)


def train_basic_model(
    spark: SparkSession, folder: str, settings: BoostingSettings = BASIC_SETTINGS
) -> BasicModel:
    """Train boosted trees on the ratings and basic features in ``folder``."""
    ratings = read_table(spark, folder, "ratings")
    return BasicModel.train(ratings, read_basic_lookups(spark, folder), settings)


def model_rating_job(
    spark: SparkSession,
    folder: str,
    *,
    test_file: str | None = None,
    output: str | None = None,
    settings: BoostingSettings = BASIC_SETTINGS,
) -> DataFrame:
    """Score each test pair with boosted trees trained on review, user and business features."""

    def train_and_score() -> DataFrame:
        pairs = read_pairs(spark, folder, test_file)
        return train_basic_model(spark, folder, settings).predict(pairs)

    return export_predictions(spark, train_and_score, output)


def tuned_model_job(
    spark: SparkSession,
    folder: str,
    *,
    test_file: str | None = None,
    settings: BoostingSettings = TUNED_SETTINGS,
    user_fields: Sequence[str] = USER_FIELDS,
    business_fields: Sequence[str] = BUSINESS_FIELDS,
    as_of: date = AS_OF,
) -> DataFrame:
    """Score each test pair with tuned boosted trees trained on the extended features."""
    pairs = read_pairs(spark, folder, test_file)
    extended_features = read_extended_features(
        spark, folder, user_fields, business_fields, as_of
    )
    model = StarModel.train(
        extended_training_set(spark, folder, extended_features), settings
    )
    return model.score(extended_features.for_scoring(pairs))


def tuned_model_export(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    settings: BoostingSettings = TUNED_SETTINGS,
    user_fields: Sequence[str] = USER_FIELDS,
    business_fields: Sequence[str] = BUSINESS_FIELDS,
    as_of: date = AS_OF,
) -> DataFrame:
    """Train the tuned model and publish its trees as a table for auditing or external scoring.

    To score a row, traverse each round's tree from node 1. From node n, go to 2n if the feature is
    missing or at most the threshold, otherwise to 2n + 1. Sum the values of the leaves reached.
    """
    output = output or new_scratch_path(spark, "trees")
    with short_lived(spark):
        extended_features = read_extended_features(
            spark, folder, user_fields, business_fields, as_of
        )
        training_set = extended_training_set(spark, folder, extended_features)
        nodes = inspection.tree_table(
            StarModel.train(training_set, settings), training_set
        )
        return files.publish_table(nodes, output)


def train_and_store_model(
    spark: SparkSession,
    folder: str,
    model_path: str,
    *,
    settings: BoostingSettings = BASIC_SETTINGS,
) -> BasicModel:
    """Train the basic model and save it with its feature order and lookups to a new directory."""
    files.check_output_path(spark, model_path)
    model = train_basic_model(spark, folder, settings)
    model.save(model_path)
    return model


def score_with_stored_model(
    spark: SparkSession, model_path: str, test_file: str, output: str | None = None
) -> DataFrame:
    """Score the pairs in ``test_file`` using only a saved model and its lookup tables."""
    pairs = read_pairs(spark, None, test_file)
    model = BasicModel.load(spark, model_path)
    return export_predictions(spark, lambda: model.predict(pairs), output)


def model_store_and_rescore(
    spark: SparkSession,
    folder: str,
    *,
    model_path: str | None = None,
    output: str | None = None,
    settings: BoostingSettings = BASIC_SETTINGS,
) -> DataFrame:
    """Train and save a model, then score the test pairs with the original and reloaded models."""
    model_path = model_path or new_scratch_path(spark, "model")

    def train_and_score() -> DataFrame:
        trained_model = train_and_store_model(
            spark, folder, model_path, settings=settings
        )
        scored = trained_model.predict(read_pairs(spark, folder), "trained_prediction")
        return BasicModel.load(spark, model_path).predict(scored)

    return export_predictions(spark, train_and_score, output)


def model_param_search(
    spark: SparkSession,
    folder: str,
    *,
    depths: Sequence[int] = (3, 5, 7),
    rates: Sequence[float] = (0.03, 0.07, 0.3),
    settings: BoostingSettings = SEARCH_SETTINGS,
) -> DataFrame:
    """Grid search tree depth and learning rate near the tuned values and flag the best by RMSE."""
    extended_features = read_extended_features(spark, folder)
    training_set = extended_training_set(spark, folder, extended_features)
    holdout_set = materialize(
        extended_features.for_scoring(read_held_out(spark, folder))
    )
    return tuning.grid_search(training_set, holdout_set, settings, depths, rates)


def model_cross_validation(
    spark: SparkSession,
    folder: str,
    *,
    folds: int = 5,
    settings: BoostingSettings = BASIC_SETTINGS,
) -> DataFrame:
    """Cross-validate the basic model and return an out-of-fold prediction for every rating."""
    training_set = basic_training_set(spark, folder, read_basic_lookups(spark, folder))
    return tuning.out_of_fold_predictions(training_set, settings, folds)


def model_feature_importance(
    spark: SparkSession, folder: str, *, settings: BoostingSettings = BASIC_SETTINGS
) -> DataFrame:
    """Rank the basic features by their share of the total gain (error reduction)."""
    training_set = basic_training_set(spark, folder, read_basic_lookups(spark, folder))
    return tuning.ranked_importances(
        StarModel.train(training_set, settings), training_set
    )


def model_round_curve(
    spark: SparkSession, folder: str, *, settings: BoostingSettings = BASIC_SETTINGS
) -> DataFrame:
    """Return training and holdout error per boosting round, for tuning the number of rounds."""
    lookups = read_basic_lookups(spark, folder).stored()
    training_set = basic_training_set(spark, folder, lookups)
    holdout_set = materialize(lookups.attach(read_held_out(spark, folder)))
    return tuning.round_curve(
        StarModel.train(training_set, settings), training_set, holdout_set
    )


def model_prediction_explanations(
    spark: SparkSession, folder: str, *, settings: BoostingSettings = BASIC_SETTINGS
) -> DataFrame:
    """Return each basic feature's signed contribution, in stars, to each test pair's prediction."""
    lookups = read_basic_lookups(spark, folder).stored()
    training_set = basic_training_set(spark, folder, lookups)
    pairs = lookups.attach(read_pairs(spark, folder))
    return inspection.explain(
        StarModel.train(training_set, settings), training_set, pairs
    )


def model_cold_start_report(
    spark: SparkSession, folder: str, *, settings: BoostingSettings = BASIC_SETTINGS
) -> DataFrame:
    """Report the basic model's holdout error with user features, business features or both masked.

    This measures the cold-start penalty and compares leaving unknown features missing with
    imputing zeros.
    """
    lookups = read_basic_lookups(spark, folder).stored()
    training_set = basic_training_set(spark, folder, lookups)
    user_features = [name for name in BASIC_FEATURES if name in lookups.users.columns]
    business_features = [name for name in BASIC_FEATURES if name not in user_features]
    return inspection.errors_without(
        StarModel.train(training_set, settings),
        training_set,
        lookups.attach(read_held_out(spark, folder)),
        {
            "none": [],
            "user": user_features,
            "business": business_features,
            "both": BASIC_FEATURES,
        },
    )


def latent_factor_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Score test pairs with user and business latent factors learned from ratings only."""
    return factors.predict(
        _materialize_latest_ratings(spark, folder), read_pairs(spark, folder)
    )


def rating_bias_fit(
    spark: SparkSession, folder: str, *, penalty: float = PENALTY
) -> DataFrame:
    """Jointly fit user and business biases and return each entity's adjusted mean rating.

    Regularisation shrinks entities with few ratings towards the global mean.
    """
    biases = fit_biases(_materialize_latest_ratings(spark, folder), penalty)
    users, businesses = (
        offsets.select(
            lit(kind).alias("kind"),
            col(f"{kind}_id").alias("entity_id"),
            "rating_count",
            (col(f"{kind}_offset") + biases.mean).alias("adjusted_mean"),
        )
        for kind, offsets in (("user", biases.users), ("business", biases.businesses))
    )
    return users.unionByName(businesses)


def bias_baseline_predictions(
    spark: SparkSession, folder: str, *, penalty: float = PENALTY
) -> DataFrame:
    """Score test pairs as the global mean plus the user and business biases.

    This is a cheap baseline for comparing other models. It also handles pairs with an unseen user
    or business, since an ID with no ratings contributes no bias.
    """
    ratings = valid_ratings(read_table(spark, folder, "ratings"))
    with closing(RatingBlocks(ratings, "stars", latest_ratings)) as blocks:
        biases = fit_biases(blocks, penalty, tolerance=1e-3)
    pairs = biases.attach(read_pairs(spark, folder))
    return pairs.withColumn("prediction", clamp_stars(biases.baseline()))


def _materialize_latest_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(
        latest_ratings(read_table(spark, folder, "ratings")).select(*PAIR_KEY, "stars")
    )
