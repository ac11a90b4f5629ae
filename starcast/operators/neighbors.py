"""Shared neighbour prediction helpers. A pair's candidates are the businesses its user rated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    greatest,
    least,
    monotonically_increasing_id,
)

from starcast.operators.co_ratings import BUSINESS_PAIR
from starcast.operators.matrix import RatingMatrix
from starcast.operators.ratings import PAIR_KEY
from starcast.operators.skew import skew_safe_join
from starcast.sources.scratch import materialize

# Surrogate key for ranking and aggregating candidates without shuffling user and business ids.
PAIR_INDEX_KEY = ["pair_no"]

# Size of each target's partner bitmap, in 64-bit words. Does not affect results.
_PARTNER_BITMAP_WORDS = 4


def index_targets(matrix: RatingMatrix, pairs: DataFrame) -> DataFrame:
    """Materialize the distinct pairs with a known business, adding its profile and a pair index."""
    profiles = matrix.businesses.select(
        "business_id", *_alias_profile_columns(matrix, "target")
    )
    targets = skew_safe_join(
        pairs.select(PAIR_KEY).distinct(), profiles, "business_id", "inner"
    )
    return materialize(targets.withColumn("pair_no", monotonically_increasing_id()))


def get_candidate_neighbors(matrix: RatingMatrix, targets: DataFrame) -> DataFrame:
    """Join each target from ``index_targets`` to every business that its user rated.

    Each row has the pair, ``neighbor_id``, the user's ``stars`` for that neighbour, and the two
    business indices in ascending order as ``business_a`` and ``business_b``. Profile columns are
    aliased by role, so ``business_mean`` becomes ``target_mean`` and ``neighbor_mean``.
    """
    histories = matrix.ratings.select(
        "user_id", "stars", *_alias_profile_columns(matrix, "neighbor")
    )
    return matrix.join_by_user(targets, histories, "neighbor_no").withColumns(
        {
            "business_a": least("target_no", "neighbor_no"),
            "business_b": greatest("target_no", "neighbor_no"),
        }
    )


def with_stats(candidates: DataFrame, stats: DataFrame) -> DataFrame:
    """Join business pair stats to the candidates, shuffling only one copy of each index."""
    oriented = candidates.withColumn("target_is_a", expr("target_no = business_a"))
    return skew_safe_join(oriented, stats, BUSINESS_PAIR).withColumns(
        {
            "target_no": expr("if(target_is_a, business_a, business_b)"),
            "neighbor_no": expr("if(target_is_a, business_b, business_a)"),
        }
    )


def candidates_with_sparse_stats(
    matrix: RatingMatrix, targets: DataFrame, stats: DataFrame
) -> DataFrame:
    """Combine ``get_candidate_neighbors`` and ``with_stats`` when few candidates have stats.

    Each target gets a Bloom-style bitmap of the businesses it has stats with. Only candidates whose
    bit is set are shuffled for the join; the rest cannot match and stay in their partition.
    """

    def word_index_sql(index_col: str) -> str:
        return f"pmod(shiftright(hash({index_col}), 6), {_PARTNER_BITMAP_WORDS})"

    def bit_mask_sql(index_col: str) -> str:
        return f"shiftleft(1L, pmod(hash({index_col}), 64))"

    stats = materialize(stats)
    partners = stats.selectExpr(
        "stack(2, business_a, business_b, business_b, business_a) AS (target_no, partner)"
    )
    bitmap_words = (
        expr(
            f"bit_or(if({word_index_sql('partner')} = {word_index}, {bit_mask_sql('partner')}, 0L))"
        )
        for word_index in range(_PARTNER_BITMAP_WORDS)
    )
    bitmaps = partners.groupBy("target_no").agg(array(*bitmap_words).alias("partners"))
    candidates = get_candidate_neighbors(
        matrix, materialize(skew_safe_join(targets, bitmaps, "target_no"))
    )
    partner_bit = f"coalesce(partners[{word_index_sql('neighbor_no')}] & {bit_mask_sql('neighbor_no')}, 0)"
    possible_matches, non_matches = (
        candidates.filter(f"{partner_bit} {op} 0").drop("partners")
        for op in ("!=", "=")
    )
    return with_stats(possible_matches, stats).unionByName(
        non_matches, allowMissingColumns=True
    )


def aggregate_per_pair(
    targets: DataFrame, candidates: DataFrame, *aggregates: Column
) -> DataFrame:
    """Aggregate the candidates to one row per ``user_id`` and ``business_id``."""
    return with_pair_ids(targets, candidates.groupBy(PAIR_INDEX_KEY).agg(*aggregates))


def with_pair_ids(targets: DataFrame, df: DataFrame) -> DataFrame:
    """Replace each row's pair index with ``user_id`` and ``business_id``."""
    id_lookup = targets.select(*PAIR_INDEX_KEY, *PAIR_KEY)
    return df.drop(*PAIR_KEY).join(id_lookup, PAIR_INDEX_KEY).drop(*PAIR_INDEX_KEY)


def _alias_profile_columns(matrix: RatingMatrix, role: str) -> list[Column]:
    profile_cols = (
        name for name in matrix.businesses.columns if name.startswith("business_")
    )
    return [col(name).alias(name.replace("business", role, 1)) for name in profile_cols]
