"""Metrics for evaluating predictions and recommendations against held-out ratings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, floor, lit, try_divide

from starcast.functions.numeric import MAX_STARS, rmse, round_to
from starcast.operators.co_ratings import compute_frequent_pair_stats
from starcast.operators.matrix import RatingMatrix
from starcast.operators.profiling import summary_rows
from starcast.operators.ratings import PAIR_KEY
from starcast.operators.skew import skew_safe_join

# Minimum rating for a business to count as liked by a user.
LIKED_STARS = 4.0


def rmse_by_warmth(predictions: DataFrame) -> DataFrame:
    """Return the row count and RMSE for each non-empty segment: "warm", "cold" and "all"."""
    return (
        predictions.withColumn(
            "segment", expr("explode(array('all', if(is_warm, 'warm', 'cold')))")
        )
        .groupBy("segment")
        .agg(count("*").alias("row_count"), rmse(col("prediction")).alias("rmse"))
    )


def error_bands(predictions: DataFrame) -> DataFrame:
    """Count labelled predictions by absolute error band: 0 to 1 stars, 1 to 2, and so on."""
    band = floor(round_to(expr("abs(prediction - stars)"), 6)).cast("int")
    return predictions.groupBy(band.alias("error_band")).agg(
        count("*").alias("row_count")
    )


def fit_blend_weight(predictions: DataFrame, fixed_weight: float) -> DataFrame:
    """Fit the least-squares weight of ``cf_prediction`` in a blend with ``model_prediction``.

    The squared error is quadratic in the weight, so one pass gives its minimum and every RMSE.
    """
    delta = "(cf_prediction - model_prediction)"
    residual = "(stars - model_prediction)"
    coefficients = predictions.selectExpr(
        "count(*) AS row_count",
        f"avg({delta} * {delta}) AS a",
        f"avg({delta} * {residual}) AS b",
        f"avg({residual} * {residual}) AS c",
    )
    weights = {"cf": "1", "model": "0", "fixed": f"{fixed_weight}D", "fitted": "weight"}
    rmse_exprs = (
        f"sqrt(greatest(0, a * {weight} * {weight} - 2 * b * {weight} + c)) AS rmse_{name}"
        for name, weight in weights.items()
    )
    return (
        coefficients.filter("row_count > 0")
        .withColumn("weight", expr("if(a > 0, least(1D, greatest(0D, b / a)), 0D)"))
        .selectExpr("row_count", "weight", *rmse_exprs)
    )


def liked_pairs(held_out: DataFrame, latest_ratings: DataFrame) -> DataFrame:
    """Return the distinct liked pairs in ``held_out`` that are not in ``latest_ratings``."""
    liked = held_out.filter(col("stars").between(LIKED_STARS, MAX_STARS))
    return (
        liked.select(PAIR_KEY)
        .dropna()
        .distinct()
        .join(latest_ratings, PAIR_KEY, "left_anti")
    )


def hit_rates(
    recommendations: DataFrame, liked: DataFrame, k_values: Sequence[int]
) -> DataFrame:
    """For each k, return the fraction of ``liked_pairs`` found in the top-k recommendations."""
    ranked = liked.join(recommendations.hint("merge"), PAIR_KEY, "left")

    def build_metrics(k: int) -> dict[str, Column]:
        hits = count_if(col("recommendation_rank") <= k)
        return {
            "k": lit(k),
            "liked_pairs": count("*"),
            "hits": hits,
            "hit_rate": try_divide(hits, count("*")),
        }

    return summary_rows(ranked, map(build_metrics, k_values))


def catalogue_coverage(recommendations: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return recommendation coverage by business popularity: 1 to 9 raters, 10 to 99, and so on."""
    recommendation_counts = recommendations.groupBy("business_id").agg(
        count("*").alias("listings")
    )
    return (
        profiles.join(recommendation_counts, "business_id", "left")
        .groupBy(expr("bigint(pow(10, floor(log10(raters)))) AS min_raters"))
        .agg(
            expr("count(*) AS businesses"),
            expr("sum(raters) AS ratings"),
            expr("coalesce(sum(listings), 0) AS recommendations"),
            expr("count(listings) / count(*) AS recommended_share"),
        )
    )


def support_sweep(
    matrix: RatingMatrix, pairs: DataFrame, thresholds: Sequence[int]
) -> DataFrame:
    """Count the businesses, ratings, business pairs and ``pairs`` retained at each minimum support.

    Each item is tagged with the highest threshold it meets, so one pass covers all thresholds.
    """
    rater_counts = matrix.businesses.select("business_id", "raters")
    user_support = matrix.ratings.groupBy("user_id").agg(
        F.max("raters").alias("user_level")
    )
    warm_pairs = skew_safe_join(
        skew_safe_join(pairs, rater_counts, "business_id", "inner"),
        user_support,
        "user_id",
        "inner",
    )
    pair_stats = compute_frequent_pair_stats(matrix, min(thresholds))
    count_cols = ("kept_businesses", "kept_ratings", "correlated_pairs", "served_rows")
    support_levels = (
        rater_counts.selectExpr("raters", "1", "raters", "0", "0")
        .union(pair_stats.selectExpr("common_raters", "0", "0", "1", "0"))
        .union(warm_pairs.selectExpr("least(raters, user_level)", "0", "0", "0", "1"))
        .toDF("level", *count_cols)
    )

    def build_metrics(threshold: int) -> dict[str, Column]:
        filter_clause = f"FILTER (WHERE level >= {threshold})"
        totals = {
            name: expr(f"coalesce(sum({name}) {filter_clause}, 0)")
            for name in count_cols
        }
        return {"min_raters": lit(threshold), **totals}

    return summary_rows(support_levels, map(build_metrics, thresholds))
