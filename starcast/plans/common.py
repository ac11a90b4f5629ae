"""Input and output helpers shared by several jobs."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import features
from starcast.operators.boosting import TrainingSet
from starcast.operators.features import BasicLookups, ExtendedFeatures
from starcast.operators.matrix import RatingMatrix
from starcast.operators.ratings import labelled, valid_ratings
from starcast.sources.inputs import read_table
from starcast.sources.predictions import write_predictions
from starcast.sources.scratch import new_scratch_path, materialize_and_clean_up

PAIR_ROW_COLUMNS = ["line_no", "user_id", "business_id"]


def read_matrix(
    spark: SparkSession, folder: str | None, file: str | None = None
) -> RatingMatrix:
    """Build the rating matrix from the ratings in ``folder``, or from ``file`` if given."""
    return RatingMatrix.from_ratings(read_table(spark, folder, "ratings", file=file))


def read_pairs(
    spark: SparkSession, folder: str | None, file: str | None = None
) -> DataFrame:
    """Read the test pairs without ``stars`` to prevent label leakage."""
    return read_table(spark, folder, "test_pairs", file=file).select(PAIR_ROW_COLUMNS)


def read_held_out(spark: SparkSession, folder: str) -> DataFrame:
    """Read the test pairs that have a valid label."""
    return labelled(read_table(spark, folder, "test_pairs"))


def read_basic_lookups(spark: SparkSession, folder: str) -> BasicLookups:
    """Build lazily evaluated lookups of the basic user and business features."""
    table_names = ("reviews", "user_profiles", "businesses")
    return BasicLookups.from_records(
        *(read_table(spark, folder, name) for name in table_names)
    )


def read_extended_features(
    spark: SparkSession,
    folder: str,
    user_fields: Sequence[str] = features.USER_FIELDS,
    business_fields: Sequence[str] = features.BUSINESS_FIELDS,
    as_of: date = features.AS_OF,
) -> ExtendedFeatures:
    """Build the extended user and business features from the tables in ``folder``."""
    return ExtendedFeatures(
        read_table(spark, folder, "user_profiles", fields=user_fields),
        read_table(spark, folder, "businesses", fields=business_fields),
        read_table(spark, folder, "tips"),
        read_table(spark, folder, "photos"),
        user_fields,
        business_fields,
        as_of,
    )


def basic_training_set(
    spark: SparkSession, folder: str, lookups: BasicLookups
) -> TrainingSet:
    """Build a training set of all valid ratings joined to the basic features."""
    ratings = valid_ratings(read_table(spark, folder, "ratings"))
    return TrainingSet.store(lookups.attach(ratings), features.BASIC_FEATURES)


def extended_training_set(
    spark: SparkSession, folder: str, extended: ExtendedFeatures
) -> TrainingSet:
    """Build an extended-feature training set from valid ratings with user and business records."""
    ratings = valid_ratings(read_table(spark, folder, "ratings"))
    return TrainingSet.store(extended.for_training(ratings), extended.names)


def export_predictions(
    spark: SparkSession, score_fn: Callable[[], DataFrame], output_path: str | None
) -> DataFrame:
    """Write the prediction file and return the scored rows, with all columns, without rescoring.

    Intermediate tables written during scoring are cleaned up. If no ``output_path`` is given, the
    file is written to the application's scratch folder.
    """
    predictions = materialize_and_clean_up(spark, score_fn)
    write_predictions(
        predictions, output_path or new_scratch_path(spark, "predictions")
    )
    return predictions
