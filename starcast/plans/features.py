"""Feature lookup tables, training and scoring matrices, and feature profiling reports."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, col, count, lit

from starcast.operators import features, profiling
from starcast.operators.features import (
    AS_OF,
    BASIC_FEATURES,
    BUSINESS_FIELDS,
    USER_FIELDS,
)
from starcast.operators.ratings import valid_ratings
from starcast.plans.common import (
    PAIR_ROW_COLUMNS,
    read_basic_lookups,
    read_extended_features,
    read_pairs,
)
from starcast.sources.inputs import read_table

ATTRIBUTE_PATHS = (
    "price_range",
    "takes_cards",
    "takeout",
    "wifi",
    "parking.lot",
    "parking.street",
)


def business_review_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean useful, funny and cool review votes per business."""
    return features.review_votes(read_table(spark, folder, "reviews"))


def user_stats_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Return average stars, review count and fans from each user's latest record."""
    users = read_table(spark, folder, "user_profiles")
    return features.get_latest_metrics(users, "user_id", features.USER_METRICS)


def business_stats_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Return stars and review count from each business's latest record."""
    businesses = read_table(spark, folder, "businesses")
    return features.get_latest_metrics(
        businesses, "business_id", features.BUSINESS_METRICS
    )


def engagement_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count tips per user, tips per business and photos per business, with each measure's mean."""
    tips = read_table(spark, folder, "tips")
    photos = read_table(spark, folder, "photos")
    measures = {
        "user_tips": (tips, "user_id"),
        "business_tips": (tips, "business_id"),
        "business_photos": (photos, "business_id"),
    }
    events = (
        df.select(lit(measure).alias("measure"), col(key).alias("entity_id"))
        for measure, (df, key) in measures.items()
    )
    counts = (
        reduce(DataFrame.unionByName, events)
        .filter("entity_id IS NOT NULL")
        .groupBy("measure", "entity_id")
        .agg(count("*").alias("row_count"))
    )
    mean_counts = counts.groupBy("measure").agg(avg("row_count").alias("mean_count"))
    return counts.join(broadcast(mean_counts), "measure")


def user_feature_table(
    spark: SparkSession,
    folder: str,
    *,
    fields: Sequence[str] = USER_FIELDS,
    as_of: date = AS_OF,
) -> DataFrame:
    """Build the tuned model's user features: field means, membership age and tip count."""
    users = read_table(spark, folder, "user_profiles", fields=fields)
    means = features.average_fields(users, "user_id", fields, as_of)
    return features.with_counts(
        means, read_table(spark, folder, "tips"), "user_id", "tip_count"
    )


def business_feature_table(
    spark: SparkSession, folder: str, *, fields: Sequence[str] = BUSINESS_FIELDS
) -> DataFrame:
    """Build the tuned model's business features: dotted-path field means, tip and photo counts."""
    businesses = read_table(spark, folder, "businesses", fields=fields)
    df = features.average_fields(businesses, "business_id", fields)
    for source, count_col in (("tips", "tip_count"), ("photos", "photo_count")):
        df = features.with_counts(
            df, read_table(spark, folder, source), "business_id", count_col
        )
    return df


def basic_training_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the eight basic features and the ``stars`` label for every valid rating."""
    ratings = valid_ratings(read_table(spark, folder, "ratings"))
    enriched = read_basic_lookups(spark, folder).attach(ratings)
    return enriched.select(*PAIR_ROW_COLUMNS, *BASIC_FEATURES, "stars")


def basic_test_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the eight basic features and the nullable ``stars`` label for every test pair."""
    enriched = read_basic_lookups(spark, folder).attach(
        read_table(spark, folder, "test_pairs")
    )
    return enriched.select(*PAIR_ROW_COLUMNS, *BASIC_FEATURES, "stars")


def extended_training_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the twelve extended features and ``stars`` for every valid rating with known ids."""
    extended = read_extended_features(spark, folder)
    ratings = valid_ratings(read_table(spark, folder, "ratings"))
    return extended.for_training(ratings).select(
        *PAIR_ROW_COLUMNS, *extended.names, "stars"
    )


def extended_test_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the twelve extended features for every test pair, with defaults for unknown ids."""
    return read_extended_features(spark, folder).for_scoring(read_pairs(spark, folder))


def business_attribute_coverage(
    spark: SparkSession, folder: str, *, paths: Sequence[str] = ATTRIBUTE_PATHS
) -> DataFrame:
    """Report how often each business attribute converts to a number, for feature selection."""
    fields = [f"attributes.{path}" for path in paths]
    businesses = read_table(spark, folder, "businesses", fields=fields)
    return profiling.attribute_coverage(businesses, paths)


def feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate deciles of each basic feature over the training set."""
    return profiling.deciles(basic_training_features(spark, folder), BASIC_FEATURES)


def feature_rating_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Report how often each basic feature is missing and its correlation with the label."""
    return profiling.label_correlations(
        basic_training_features(spark, folder), BASIC_FEATURES
    )


def feature_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each extended feature's drift from the tuned model's training set to the test pairs.

    Large drift indicates that the model is extrapolating, for example when many ids have no record.
    """
    extended = read_extended_features(spark, folder)
    training = extended.for_training(
        valid_ratings(read_table(spark, folder, "ratings"))
    )
    scoring = extended.for_scoring(read_pairs(spark, folder))
    return profiling.feature_drift(training, scoring, extended.names)
