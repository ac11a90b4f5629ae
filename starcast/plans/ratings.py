"""Jobs for rating deduplication and aggregation, input data quality checks and sampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from starcast.operators import centered, profiling, ratings, sampling
from starcast.operators.ratings import MIN_SUPPORT
from starcast.plans.common import PAIR_ROW_COLUMNS, read_pairs
from starcast.sources.inputs import read_table


def ratings_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest valid rating and the version count for each user-business pair."""
    return ratings.latest_ratings(read_table(spark, folder, "ratings"))


def business_rating_profiles(
    spark: SparkSession, folder: str, *, min_raters: int = MIN_SUPPORT
) -> DataFrame:
    """Return the rater count, mean rating and minimum-support flag for each business.

    ``catalogue_size`` is the number of businesses with at least ``min_raters`` raters.
    """
    profiles = ratings.business_profiles(ratings_latest(spark, folder))
    has_min_support = col("raters") >= min_raters
    return profiles.select(
        "business_id",
        "raters",
        col("business_mean").alias("mean_stars"),
        has_min_support.alias("supported"),
        # Count business_mean so the scalar subquery reuses the main query's shuffle.
        profiles.filter(has_min_support)
        .agg(count("business_mean"))
        .scalar()
        .alias("catalogue_size"),
    )


def user_rating_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's mean rating and full history as arrays of business IDs and stars."""
    return ratings.user_histories(ratings_latest(spark, folder))


def supported_ratings(
    spark: SparkSession, folder: str, *, min_raters: int = MIN_SUPPORT
) -> DataFrame:
    """Return ratings of businesses that meet ``min_raters``, centred on each business's mean."""
    return ratings.centered_ratings(ratings_latest(spark, folder), min_raters)


def cold_start_pairs(
    spark: SparkSession, folder: str, *, min_raters: int = MIN_SUPPORT
) -> DataFrame:
    """Return the test pairs that mean-centred collaborative filtering cannot score.

    Each row includes the reason and the fallback prediction.
    """
    latest = ratings_latest(spark, folder)
    users = ratings.user_means(latest)
    businesses = ratings.business_profiles(latest)
    return (
        centered.with_fallbacks(
            read_pairs(spark, folder), users, businesses, min_raters
        )
        .filter("fallback IS NOT NULL")
        .select(*PAIR_ROW_COLUMNS, "user_known", "business_state", "fallback")
    )


def input_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count null IDs, orphaned user and business IDs, and duplicate pairs per source table."""
    sources = ("ratings", "test_pairs", "reviews", "tips", "photos")
    return profiling.integrity_report(
        {name: read_table(spark, folder, name) for name in sources},
        read_table(spark, folder, "user_profiles"),
        read_table(spark, folder, "businesses"),
    )


def user_feed_sample(
    spark: SparkSession, folder: str, *, size: int = 10_000, seed: int = 51
) -> DataFrame:
    """Sample exactly ``size`` rows from the user feed, uniformly and with replacement."""
    feed = read_table(spark, folder, "user_feed").select("line_no", "user_id")
    return sampling.sample_with_replacement(feed, "line_no", size, seed)
