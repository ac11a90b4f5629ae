"""Long-running jobs that checkpoint to a ``work`` directory and resume after an interruption."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit, pmod, when

from starcast.concurrency import run_concurrently
from starcast.operators import co_ratings, features, pearson
from starcast.operators.basic_model import BasicModel
from starcast.operators.blending import with_blend
from starcast.operators.boosting import BASIC_SETTINGS, BoostingSettings
from starcast.operators.features import BasicLookups
from starcast.operators.matrix import RatingMatrix
from starcast.operators.skew import skew_safe_join
from starcast.sources import deliveries, files
from starcast.sources.inputs import read_table
from starcast.sources.predictions import write_predictions
from starcast.sources.scratch import (
    new_scratch_path,
    materialize_with_metrics,
    short_lived,
)

_DELIVERED_PAIR_COLUMNS = ["line_no", "file_name", "user_id", "business_id"]
_SCORED_PAIRS_SCHEMA = "line_no bigint, file_name string, user_id string, business_id string, prediction double"


def score_pair_files(
    spark: SparkSession,
    folder: str,
    work: str,
    *,
    parts: int = 8,
    max_parts: int | None = None,
) -> DataFrame:
    """Score unprocessed pair files and return all predictions committed so far.

    Files are hash-partitioned by name into ``parts`` batches. Each batch's predictions and input
    file names are committed together to ``<work>/scored/part-<n>``, so an interruption loses at
    most the batch in progress. ``max_parts`` limits the batches per run, for example to fit a
    scheduling window.
    """
    pairs = deliveries.parse_pair_lines(read_table(spark, folder, "pair_lines"))
    processed_files = _read_completed_outputs(spark, work, "files", "file_name string")
    pending_pairs, metrics = materialize_with_metrics(
        skew_safe_join(
            pairs.filter("status != 'rejected'"),
            processed_files,
            "file_name",
            "left_anti",
        )
        .select(_DELIVERED_PAIR_COLUMNS)
        .withColumn("part", pmod(F.hash("file_name"), lit(parts))),
        parts=collect_set("part"),
    )
    pending_parts = sorted(metrics["parts"])[:max_parts]
    if pending_parts:
        ratings = read_table(spark, folder, "ratings")
        matrix = pearson.prepare(RatingMatrix.from_ratings(ratings, f"{work}/matrix"))
        start_index = len(files.glob_paths(spark, f"{work}/scored/part-*"))
        for output_index, part in enumerate(pending_parts, start=start_index):
            batch = pending_pairs.filter(col("part") == part).drop("part")
            path = f"{work}/scored/part-{output_index:06d}"
            with short_lived(spark), files.staged(spark, path) as staging_path:
                scored = pearson.predict(
                    co_ratings.filter_matrix_for_pairs(matrix, batch), batch
                )
                scored.drop("is_warm").write.parquet(f"{staging_path}/predictions")
                batch.select("file_name").distinct().write.parquet(
                    f"{staging_path}/files"
                )
    return _read_completed_outputs(spark, work, "predictions", _SCORED_PAIRS_SCHEMA)


def pair_scoring_resume(
    spark: SparkSession, folder: str, *, work: str | None = None
) -> DataFrame:
    """Score the pair files in two runs: process one of two batches, then resume for the rest."""
    work = work or new_scratch_path(spark, "scoring")
    score_pair_files(spark, folder, work, parts=2, max_parts=1)
    return score_pair_files(spark, folder, work, parts=2)


def delivery_refresh_job(
    spark: SparkSession,
    folder: str,
    *,
    work: str | None = None,
    output: str | None = None,
    settings: BoostingSettings = BASIC_SETTINGS,
) -> DataFrame:
    """Merge all incoming data, retrain, and publish blended predictions for the incoming pairs.

    Each step checkpoints to ``work`` and is skipped if its output exists, so use a separate work
    directory per refresh. ``checked`` holds each input line with its status and, if rejected, its
    raw text; ``matrix`` holds the merged ratings and co-rating sums; ``model`` holds the trees and
    lookup tables. The prediction file replaces the previous one only after all pairs are scored.
    """
    work = work or new_scratch_path(spark, "refresh")
    incoming = _validate_deliveries(spark, folder, f"{work}/checked")
    ratings = _append_delivered(
        read_table(spark, folder, "ratings"), incoming["rating"]
    )

    def predict_from_neighbors() -> DataFrame:
        matrix = pearson.prepare(RatingMatrix.from_ratings(ratings, f"{work}/matrix"))
        scored = pearson.predict(
            matrix, incoming["pair"].select(_DELIVERED_PAIR_COLUMNS)
        )
        renamed = scored.select(
            *_DELIVERED_PAIR_COLUMNS, col("prediction").alias("cf_prediction")
        )
        return files.write_once(renamed, f"{work}/cf_predictions")

    def train_model() -> BasicModel:
        reviews = read_table(spark, folder, "reviews").select(
            "business_id", *features.VOTES
        )
        lookups = BasicLookups.from_records(
            reviews.unionByName(incoming["review"].select(reviews.columns)),
            _append_delivered(
                read_table(spark, folder, "user_profiles"), incoming["user"]
            ),
            _append_delivered(
                read_table(spark, folder, "businesses"), incoming["business"]
            ),
        )
        return BasicModel.train(ratings, lookups, settings)

    load_or_train_model = partial(
        BasicModel.load_or_train, spark, f"{work}/model", train_model
    )
    cf_predictions, model = run_concurrently(
        spark, [predict_from_neighbors, load_or_train_model]
    )
    blended = with_blend(model.predict(cf_predictions, "model_prediction"))
    predictions = files.write_once(blended, f"{work}/predictions")
    write_predictions(predictions, output or f"{work}/published")
    return predictions


def _read_completed_outputs(
    spark: SparkSession, work: str, table: str, schema: str
) -> DataFrame:
    paths = files.glob_paths(spark, f"{work}/scored/part-*/{table}")
    return spark.read.schema(schema).parquet(*paths)


def _validate_deliveries(
    spark: SparkSession, folder: str, path: str
) -> dict[str, DataFrame]:
    """Validate and checkpoint the incoming lines, and return the valid rows by record type."""
    json_lines = read_table(spark, folder, "json_lines")
    parsed = {
        "rating": deliveries.parse_rating_lines(
            read_table(spark, folder, "rating_lines")
        ),
        "pair": deliveries.parse_pair_lines(read_table(spark, folder, "pair_lines")),
        **{
            kind: deliveries.parse_json_lines(json_lines, kind)
            for kind in deliveries.RECORD_KINDS
        },
    }
    is_valid = col("status").isin("ok", "labelled", "unlabelled")

    def validate(kind: str) -> DataFrame:
        lines = parsed[kind].withColumn("raw_line", when(~is_valid, col("raw_line")))
        return files.write_once(lines, f"{path}/{kind}").filter(is_valid)

    return dict(
        zip(
            parsed,
            run_concurrently(spark, (partial(validate, kind) for kind in parsed)),
        )
    )


def _append_delivered(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union both tables on their common columns, numbering incoming lines after existing ones."""
    common_columns = [name for name in existing.columns if name in incoming.columns]
    max_existing_line_no = existing.agg(coalesce(F.max("line_no"), lit(0))).scalar()
    min_incoming_line_no = incoming.agg(F.min("line_no")).scalar()
    line_no = col("line_no") - min_incoming_line_no + max_existing_line_no + 1
    renumbered = incoming.withColumn("line_no", line_no)
    return existing.select(common_columns).unionByName(
        renumbered.select(common_columns)
    )
