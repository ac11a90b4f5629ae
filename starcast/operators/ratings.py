"""Rating validation, deduplication and per-user and per-business aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    expr,
    max_by,
    sort_array,
    struct,
)

from starcast.functions.numeric import on_star_scale, round_to
from starcast.operators.skew import skew_safe_join

PAIR_KEY = ["user_id", "business_id"]

# Minimum number of raters for a business's mean and correlations to be considered reliable.
MIN_SUPPORT = 23


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Filter to rows with non-null ids and stars between 1 and 5. Duplicates are kept."""
    return labelled(ratings).filter("user_id IS NOT NULL AND business_id IS NOT NULL")


def labelled(pairs: DataFrame) -> DataFrame:
    """Filter to rows whose ``stars`` value is a valid label."""
    return pairs.filter(on_star_scale(col("stars")))


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest valid rating per user and business, with line number and version count."""
    return (
        valid_ratings(ratings)
        .groupBy(PAIR_KEY)
        .agg(
            max_by("stars", "line_no").alias("stars"),
            F.max("line_no").alias("line_no"),
            count("*").alias("versions"),
        )
    )


def rater_sets(ratings: DataFrame) -> DataFrame:
    """Return the distinct (user, business) pairs that have a valid rating."""
    return valid_ratings(ratings).select(PAIR_KEY).distinct()


def business_profiles(ratings: DataFrame) -> DataFrame:
    """Compute ``raters`` and ``business_mean`` per business from deduplicated ratings."""
    return ratings.groupBy("business_id").agg(
        count("*").alias("raters"), avg("stars").alias("business_mean")
    )


def user_means(ratings: DataFrame) -> DataFrame:
    """Compute ``rated`` and ``user_mean`` per user from deduplicated ratings."""
    return ratings.groupBy("user_id").agg(
        count("*").alias("rated"), avg("stars").alias("user_mean")
    )


def user_histories(ratings: DataFrame) -> DataFrame:
    """Collect each user's deduplicated ratings into one row for export, sorted by business id.

    Each user's full history must fit in a single row. The predictors don't use this format, so they
    have no limit on history length.
    """
    history = sort_array(collect_list(struct("business_id", "stars")))
    return (
        ratings.groupBy("user_id")
        .agg(
            count("*").alias("rated"),
            avg("stars").alias("mean_stars"),
            history.alias("all"),
        )
        .selectExpr("* EXCEPT (all)", "all.business_id AS business_ids", "all.stars")
    )


def centered_ratings(ratings: DataFrame, min_raters: int = MIN_SUPPORT) -> DataFrame:
    """Mean-centre deduplicated ratings by business, dropping businesses below ``min_raters``."""
    supported = business_profiles(ratings).filter(col("raters") >= min_raters)
    return skew_safe_join(ratings, supported, "business_id", "inner").select(
        *PAIR_KEY,
        "stars",
        "business_mean",
        round_to(expr("stars - business_mean")).alias("deviation"),
    )
