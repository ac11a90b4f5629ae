"""Streaming pair scoring. The predictor is saved on the first run and reused after restarts."""

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import centered, co_ratings
from starcast.operators.basic_model import BasicModel
from starcast.operators.boosting import BASIC_SETTINGS, BoostingSettings
from starcast.operators.matrix import RatingMatrix
from starcast.plans.common import PAIR_ROW_COLUMNS
from starcast.plans.models import train_basic_model
from starcast.sources.inputs import read_table
from starcast.streaming.runner import ONE_OFF, StreamOptions, StreamRun

SCORED_PAIRS_SCHEMA = (
    "line_no bigint, user_id string, business_id string, prediction double"
)


def stream_pair_scoring(
    spark: SparkSession, folder: str, *, options: StreamOptions = ONE_OFF
) -> DataFrame:
    """Score incoming pairs with the mean-centred neighbour predictor, using static ratings."""
    run = StreamRun(spark, folder, options)
    ratings = read_table(spark, folder, "ratings")
    matrix = centered.prepare(RatingMatrix.from_ratings(ratings, f"{run.state}/matrix"))

    def score_batch(batch: DataFrame) -> DataFrame:
        pairs = batch.select(PAIR_ROW_COLUMNS)
        return centered.predict(
            co_ratings.filter_matrix_for_pairs(matrix, pairs), pairs
        ).drop("alpha")

    return run.append_batches(
        run.source("test_pairs"), score_batch, SCORED_PAIRS_SCHEMA
    )


def stream_model_scoring(
    spark: SparkSession,
    folder: str,
    *,
    options: StreamOptions = ONE_OFF,
    settings: BoostingSettings = BASIC_SETTINGS,
) -> DataFrame:
    """Score incoming pairs with boosted trees, loaded or trained before the stream starts."""
    run = StreamRun(spark, folder, options)
    model = BasicModel.load_or_train(
        spark, f"{run.state}/model", lambda: train_basic_model(spark, folder, settings)
    )

    def score_batch(batch: DataFrame) -> DataFrame:
        return model.predict(batch.select(PAIR_ROW_COLUMNS))

    return run.append_batches(
        run.source("test_pairs"), score_batch, SCORED_PAIRS_SCHEMA
    )
