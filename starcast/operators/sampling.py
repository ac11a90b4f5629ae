"""Deterministic uniform sampling by seed and unique key, independent of partitioning and order."""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    pmod,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from starcast.sources.scratch import materialize

# Number of sort key ranges used to rank candidate rows. Each bucket is sorted independently.
_SORT_KEY_BUCKETS = 256


def ticket(key: str, seed: int) -> Column:
    """Hash ``key`` to a pseudo-random sort key in [0, 1). The lowest values form a sample."""
    return shiftrightunsigned(xxhash64(lit(seed), key), 11) / float(2**53)


def bottom_k_sample(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Sample without replacement. Resampling merged samples equals sampling the merged inputs."""
    candidates = df.filter(ticket(key, seed) < _oversampling_fraction(size, df.count()))
    return candidates.orderBy(ticket(key, seed), key).limit(size)


def sample_with_replacement(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Return exactly ``size`` independent uniform draws, numbered by ``draw_no``.

    Each draw picks a row index, which only determines which draws are duplicates. The distinct
    indices are then mapped to the rows with the lowest random sort keys, so the input is scanned
    but never shuffled. An empty input gives an empty result.
    """
    row_count = df.count()
    row_index = pmod(
        xxhash64(lit(seed), lit("draw"), "draw_no"), lit(max(row_count, 1))
    )
    draws = (
        df.sparkSession.range(1, size + 1).toDF("draw_no").withColumn("pick", row_index)
    )
    first_draw_no = F.min("draw_no").over(Window.partitionBy("pick"))
    rank = col("pick") + 1 if row_count <= size else first_draw_no
    return (
        draws.withColumn("place", rank)
        .join(
            _rank_by_random_key(df, key, seed, _oversampling_fraction(size, row_count)),
            "place",
        )
        .select("draw_no", *df.columns)
    )


def _oversampling_fraction(size: int, row_count: int) -> float:
    """Return a sort key cutoff that keeps at least ``size`` rows (failure probability < 1e-21)."""
    return min(1.0, (size + 10 * math.sqrt(size) + 100) / max(row_count, 1))


def _rank_by_random_key(
    df: DataFrame, key: str, seed: int, fraction: float
) -> DataFrame:
    """Keep rows with a random sort key below ``fraction`` and add a 1-based rank as ``place``."""
    candidates = materialize(
        df.withColumn("ticket", ticket(key, seed))
        .filter(col("ticket") < fraction)
        .withColumn(
            "range_no", (col("ticket") / fraction * _SORT_KEY_BUCKETS).cast("int")
        )
    )
    sizes = dict(candidates.groupBy("range_no").count().collect())
    offsets = accumulate(
        (sizes.get(bucket, 0) for bucket in range(_SORT_KEY_BUCKETS)), initial=0
    )
    bucket_offset = expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[range_no]"
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("range_no").orderBy("ticket", key)
    )
    return candidates.withColumn("place", bucket_offset + rank_in_bucket)
