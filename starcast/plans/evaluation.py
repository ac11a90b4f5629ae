"""Reports that evaluate and tune the predictors on the labelled test pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, count, lit

from starcast.concurrency import run_concurrently
from starcast.functions.numeric import rmse
from starcast.operators import centered, evaluation, pearson
from starcast.operators.blending import CF_WEIGHT, with_blend
from starcast.operators.boosting import BASIC_SETTINGS, BoostingSettings
from starcast.operators.profiling import summary_rows
from starcast.operators.ratings import user_means
from starcast.operators.skew import skew_safe_join
from starcast.plans.common import read_held_out, read_matrix, read_pairs
from starcast.plans.hybrid import predict_both_ways
from starcast.plans.models import train_basic_model
from starcast.sources.scratch import materialize


def cf_rmse_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Pearson predictor's RMSE overall and for warm and cold-start pairs."""
    scored = pearson.predict(read_matrix(spark, folder), read_held_out(spark, folder))
    return evaluation.rmse_by_warmth(scored)


def cf_error_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Count the mean-centred predictor's absolute errors in one-star buckets."""
    scored = centered.predict(read_matrix(spark, folder), read_held_out(spark, folder))
    return evaluation.error_bands(scored)


def neighbor_count_sweep(
    spark: SparkSession, folder: str, *, counts: Sequence[int] = (5, 10, 15, 25, 50)
) -> DataFrame:
    """Compute the Pearson predictor's RMSE for each neighbour count in ``counts``."""
    k_by_column = {f"prediction_{k}": k for k in counts}
    matrix = read_matrix(spark, folder)
    held_out = read_held_out(spark, folder)
    summaries = (
        {"k": lit(k), "row_count": count("*"), "rmse": rmse(col(name))}
        for name, k in k_by_column.items()
    )
    return summary_rows(
        pearson.predict_for_counts(matrix, held_out, k_by_column), summaries
    )


def support_threshold_sweep(
    spark: SparkSession,
    folder: str,
    *,
    thresholds: Sequence[int] = (5, 10, 23, 50, 100),
) -> DataFrame:
    """Count the businesses, ratings, correlated pairs and test pairs kept per support threshold."""
    matrix = read_matrix(spark, folder)
    pairs = read_pairs(spark, folder)
    return evaluation.support_sweep(matrix, pairs, thresholds)


def blend_weight_fit(
    spark: SparkSession, folder: str, *, settings: BoostingSettings = BASIC_SETTINGS
) -> DataFrame:
    """Fit the weight that blends CF and model predictions, and compare it with ``CF_WEIGHT``."""
    scored = predict_both_ways(spark, folder, read_held_out(spark, folder), settings)
    return evaluation.fit_blend_weight(scored, CF_WEIGHT)


def predictor_rmse_report(
    spark: SparkSession, folder: str, *, settings: BoostingSettings = BASIC_SETTINGS
) -> DataFrame:
    """Compare the RMSE of the mean baselines, both CF predictors, the model and the blend."""
    cf_scored, model = run_concurrently(
        spark,
        [
            lambda: _predict_from_ratings(spark, folder),
            lambda: train_basic_model(spark, folder, settings),
        ],
    )
    predictors = {
        "global_mean": col("global_mean"),
        "user_mean": coalesce("user_mean", "global_mean"),
        "business_mean": coalesce("business_mean", "global_mean"),
        "pearson": col("cf_prediction"),
        "centered": col("centered_prediction"),
        "model": col("model_prediction"),
        "hybrid": col("prediction"),
    }
    rmse_cols = (
        rmse(prediction).alias(f"rmse_{name}")
        for name, prediction in predictors.items()
    )
    return (
        with_blend(model.predict(cf_scored, "model_prediction"))
        .agg(count("*").alias("row_count"), *rmse_cols)
        .filter("row_count > 0")
    )


def _predict_from_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Score the labelled pairs with the mean baselines and both CF predictors."""
    matrix = pearson.prepare(read_matrix(spark, folder))
    scored = materialize(pearson.predict(matrix, read_held_out(spark, folder)))
    scored = centered.predict(
        matrix, scored.withColumnRenamed("prediction", "cf_prediction")
    )
    scored = skew_safe_join(scored, user_means(matrix.ratings), "user_id")
    scored = skew_safe_join(scored, matrix.businesses, "business_id")
    return materialize(
        scored.withColumnRenamed("prediction", "centered_prediction").withColumn(
            "global_mean", matrix.ratings.agg(avg("stars")).scalar()
        )
    )
