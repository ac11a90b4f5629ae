"""Streaming aggregations and sampling over the user visit feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    xxhash64,
)

from starcast.operators.ratings import valid_ratings
from starcast.operators.sampling import bottom_k_sample
from starcast.operators.skew import skew_safe_join
from starcast.sources.files import write_once
from starcast.sources.inputs import read_table
from starcast.sources.store import Commit, Table
from starcast.streaming.runner import ONE_OFF, StreamOptions, StreamRun

# A HyperLogLog sketch of 2^15 registers takes 32 KiB per day and has a standard error of 0.6%.
SKETCH_BITS = 15

DAILY_USERS = Table(
    "daily_users", "seen_on date, row_count bigint, approx_users bigint", ("seen_on",)
)
SAMPLE = Table("sample", "line_no bigint, user_id string", ("line_no",))
COLD_USERS = Table(
    "cold_users",
    "user_id string, visits bigint, first_seen_at timestamp_ntz, has_profile boolean",
    ("user_id",),
)


def stream_feed_distinct_users(
    spark: SparkSession, folder: str, *, options: StreamOptions = ONE_OFF
) -> DataFrame:
    """Count visits and estimate distinct users per day with a fixed-size HyperLogLog sketch."""
    run = StreamRun(spark, folder, options)
    feed = run.source("user_feed")
    if feed.is_text:
        raise ValueError(
            "a feed in text form has no times, so its users can't be counted by day"
        )
    # Hash the id first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("user_id"), SKETCH_BITS)
    daily_counts = (
        feed.rows()
        .filter("user_id IS NOT NULL AND seen_at IS NOT NULL")
        .groupBy(col("seen_at").cast("date").alias("seen_on"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_estimate(sketch).alias("approx_users"),
        )
    )
    return run.keep_current(daily_counts, DAILY_USERS)


def stream_feed_sample(
    spark: SparkSession,
    folder: str,
    *,
    options: StreamOptions = ONE_OFF,
    size: int = 1_000,
    seed: int = 51,
) -> DataFrame:
    """Maintain a uniform sample of ``size`` feed lines, independent of batch boundaries."""
    run = StreamRun(spark, folder, options)

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        candidates = batch.select(SAMPLE.columns).unionByName(run.store.read(SAMPLE))
        commit.replace(SAMPLE, bottom_k_sample(candidates, "line_no", size, seed))

    run.commit_batches(run.source("user_feed"), process_batch)
    return run.store.read(SAMPLE)


def stream_feed_cold_users(
    spark: SparkSession, folder: str, *, options: StreamOptions = ONE_OFF
) -> DataFrame:
    """Track the visitors who have no ratings and so would get cold-start predictions."""
    run = StreamRun(spark, folder, options)
    ratings = valid_ratings(read_table(spark, folder, "ratings"))
    raters = ratings.selectExpr("user_id", "true AS rates")
    profiles = read_table(spark, folder, "user_profiles").selectExpr(
        "user_id", "false AS rates"
    )
    known_users = write_once(
        raters.unionByName(profiles)
        .groupBy("user_id")
        .agg(bool_or("rates").alias("rates")),
        f"{run.state}/users_on_file",
    )

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        cold_users = skew_safe_join(batch, known_users, "user_id").filter(
            "rates IS NOT true"
        )
        commit.upsert(
            COLD_USERS, cold_users.withColumn("has_profile", col("rates").isNotNull())
        )

    visitors = (
        run.source("user_feed")
        .rows()
        .filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(count("*").alias("visits"), F.min("seen_at").alias("first_seen_at"))
    )
    run.commit_changes(visitors, process_batch)
    return run.store.read(COLD_USERS)
