"""The stripes pattern: co-locate a business pair's co-ratings without shuffling a row for each.

A stripe is one rating ``a`` plus ``partners``, the same user's ratings of businesses with more
raters. Stripes are partitioned by ``a``'s business, so one task sees all co-ratings of a pair.
Businesses with more raters have shorter stripes, so popular businesses don't cause skew.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    collect_list,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

# Target co-ratings per task, chosen so that the aggregation state fits in memory.
PAIRS_PER_TASK = 1_000_000

# Maps each rating column to the prefix of its ``_a`` and ``_b`` columns in a rating pair.
COLUMN_PREFIXES = {"business_id": "business", "stars": "stars", "business_mean": "mean"}

_COUNT_SAMPLE_INTERVAL = 16
# Writing stripes takes less memory than aggregating them, by about this factor.
_REDUCERS_PER_WRITER = 4


def entry(facts: Sequence[str]) -> Column:
    """Build a rating struct that sorts by rater count. ``facts`` must list the business first."""
    return struct("raters", *facts)


def task_count(ratings: DataFrame, extra_pairs: float = 0) -> int:
    """Estimate the tasks needed for all per-user rating pairs, based on a sample of users."""
    sample = ratings.filter(pmod(xxhash64("user_id"), lit(_COUNT_SAMPLE_INTERVAL)) == 0)
    [num_pairs] = (
        sample.groupBy("user_id").count().agg(expr("sum(count * count / 2)")).first()
    )
    estimate = math.ceil(
        (_COUNT_SAMPLE_INTERVAL * (num_pairs or 0) + extra_pairs) / PAIRS_PER_TASK
    )
    return max(estimate, ratings.sparkSession.sparkContext.defaultParallelism)


def from_histories(
    ratings: DataFrame, facts: Sequence[str], num_tasks: int, *, with_self: bool
) -> DataFrame:
    """Build stripes from bounded user histories. Each pair of a user's ratings appears once."""
    return (
        ratings.repartition(
            max(
                num_tasks // _REDUCERS_PER_WRITER,
                ratings.sparkSession.sparkContext.defaultParallelism,
            ),
            "user_id",
        )
        .groupBy("user_id")
        .agg(sort_array(collect_list(entry(facts))).alias("history"))
        .selectExpr("history", "posexplode(history) AS (place, a)")
        .selectExpr(
            "a", f"slice(history, place + {2 - with_self}, size(history)) AS partners"
        )
    )


def packed(stripes: DataFrame, facts: Sequence[str]) -> DataFrame:
    """Pack stripes for the shuffle: a scalar ``<prefix>_a`` and array ``<prefix>_b`` per field."""
    return stripes.selectExpr(
        *(f"a.{name} AS {COLUMN_PREFIXES[name]}_a" for name in facts),
        *(f"partners.{name} AS {COLUMN_PREFIXES[name]}_b" for name in facts),
    )


def shuffle_and_unpack(stripes: DataFrame, num_tasks: int) -> DataFrame:
    """Repartition ``packed`` stripes and explode them to one row per co-rating.

    Grouping the result by business pair needs no further shuffle.
    """
    a_cols, b_cols = (
        [c for c in stripes.columns if c.endswith(suffix)] for suffix in ("_a", "_b")
    )
    return (
        stripes.repartition(num_tasks, "business_a")
        .selectExpr("*", "posexplode(stars_b) AS (place, unused)")
        .selectExpr(*a_cols, *(f"{name}[place] AS {name}" for name in b_cols))
    )
