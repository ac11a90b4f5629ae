"""Streaming updates to ratings and business features. No watermark drops late data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from starcast.operators.features import review_votes
from starcast.operators.ratings import MIN_SUPPORT, PAIR_KEY, latest_ratings
from starcast.operators.upserts import differences
from starcast.sources.deliveries import accepted_ratings
from starcast.sources.inputs import read_table
from starcast.sources.store import Commit, Table, TableStore
from starcast.streaming.runner import ONE_OFF, StreamOptions, StreamRun

RATINGS = Table(
    "ratings",
    "user_id string, business_id string, stars double, line_no bigint",
    tuple(PAIR_KEY),
)
PROFILES = Table(
    "business_profiles",
    "business_id string, raters bigint, star_sum double, mean_stars double, supported boolean",
    ("business_id",),
)
REVIEW_VOTES = Table(
    "review_votes",
    "business_id string, review_rows bigint, mean_useful double, mean_funny double,"
    " mean_cool double",
    ("business_id",),
)
ENGAGEMENT = Table(
    "engagement",
    "business_id string, tip_count bigint, photo_count bigint",
    ("business_id",),
)


def stream_ratings_upsert(
    spark: SparkSession, folder: str, *, options: StreamOptions = ONE_OFF
) -> DataFrame:
    """Upsert the latest rating for each user-business pair from the ratings stream."""
    run = StreamRun(spark, folder, options)

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        commit.upsert(RATINGS, _get_newer_ratings(run.store, batch))

    run.commit_batches(run.source("ratings"), process_batch)
    return run.store.read(RATINGS)


def stream_business_profiles(
    spark: SparkSession, folder: str, *, options: StreamOptions = ONE_OFF
) -> DataFrame:
    """Maintain rater counts, mean ratings and support flags from a stream of raw rating lines.

    Each batch applies deltas to the stored totals, which avoids a full recomputation.
    """
    run = StreamRun(spark, folder, options)
    if not run.store.has(PROFILES):
        initial_ratings = latest_ratings(read_table(spark, folder, "ratings"))
        with run.store.commit(0) as commit:
            # A null line number lets any incoming rating overwrite the initial one.
            commit.replace(
                RATINGS, initial_ratings.withColumn("line_no", lit(None).cast("long"))
            )
            commit.replace(
                PROFILES,
                _build_profiles(_sum_by_business(initial_ratings, "1", "stars")),
            )

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        updates = _get_newer_ratings(run.store, accepted_ratings(batch))
        deltas = _sum_by_business(
            updates, "bigint(previous IS NULL)", "stars - coalesce(previous.stars, 0)"
        )
        existing = run.store.read_matching(PROFILES, deltas).select(deltas.columns)
        commit.upsert(
            PROFILES,
            _build_profiles(
                _sum_by_business(existing.union(deltas), "raters", "star_sum")
            ),
        )
        commit.upsert(RATINGS, updates)

    run.commit_batches(run.source("rating_lines"), process_batch)
    return run.store.read(PROFILES).drop("star_sum")


def stream_review_votes(
    spark: SparkSession, folder: str, *, options: StreamOptions = ONE_OFF
) -> DataFrame:
    """Maintain mean review votes per business, matching the features computed for training."""
    run = StreamRun(spark, folder, options)
    return run.keep_current(review_votes(run.source("reviews").rows()), REVIEW_VOTES)


def stream_engagement_counts(
    spark: SparkSession, folder: str, *, options: StreamOptions = ONE_OFF
) -> DataFrame:
    """Maintain tip and photo counts per business from the two input streams."""
    run = StreamRun(spark, folder, options)
    tips = run.source("tips").rows().selectExpr("business_id", "true AS is_tip")
    photos = run.source("photos").rows().selectExpr("business_id", "false AS is_tip")
    counts = (
        tips.unionByName(photos)
        .filter("business_id IS NOT NULL")
        .groupBy("business_id")
        .agg(
            expr("count_if(is_tip) AS tip_count"),
            expr("count_if(NOT is_tip) AS photo_count"),
        )
    )
    return run.keep_current(counts, ENGAGEMENT)


def _get_newer_ratings(store: TableStore, batch: DataFrame) -> DataFrame:
    """Return the batch's latest ratings that supersede any stored row, included as ``previous``."""
    changes, _ = differences(store, RATINGS, latest_ratings(batch))
    return changes.filter("previous.line_no IS NULL OR line_no > previous.line_no")


def _sum_by_business(rows: DataFrame, raters_expr: str, stars_expr: str) -> DataFrame:
    """Sum two SQL expressions per business as ``raters`` and ``star_sum``."""
    return rows.groupBy("business_id").agg(
        expr(f"sum({raters_expr}) AS raters"), expr(f"sum({stars_expr}) AS star_sum")
    )


def _build_profiles(totals: DataFrame) -> DataFrame:
    return totals.selectExpr(
        "*", "star_sum / raters AS mean_stars", f"raters >= {MIN_SUPPORT} AS supported"
    )
