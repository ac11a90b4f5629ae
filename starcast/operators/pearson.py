"""Item-based collaborative filtering using Pearson correlation between businesses."""

from collections.abc import Mapping
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, greatest, lit, when

from starcast.functions import array_similarity
from starcast.functions.numeric import round_to
from starcast.functions.similarity import mean_closeness, pearson
from starcast.operators import co_ratings, history_tiles
from starcast.operators.co_ratings import BUSINESS_PAIR
from starcast.operators.history_tiles import Comparison
from starcast.operators.matrix import RatingMatrix
from starcast.operators.neighbors import (
    PAIR_INDEX_KEY,
    get_candidate_neighbors,
    index_targets,
    aggregate_per_pair,
    with_pair_ids,
    with_stats,
)
from starcast.operators.ratings import PAIR_KEY
from starcast.operators.skew import skew_safe_join, top_k

# Default number of neighbours per prediction, and minimum common raters for a correlation.
NEIGHBOR_COUNT = 15
MIN_COMMON_RATERS = 2

# Fallback predictions for a user or business with no ratings, and for all-zero neighbour weights.
COLD_START_STARS = 3.0
ZERO_WEIGHT_STARS = 3.5

_CANDIDATE_SCHEMA = "target_no long, neighbor_no long, neighbor_id string, stars double, similarity double"


def prepare(matrix: RatingMatrix) -> RatingMatrix:
    """Precompute the pair sums for a matrix that will score several batches."""
    return co_ratings.with_pair_sums(matrix, MIN_COMMON_RATERS)


def compute_similarities(matrix: RatingMatrix) -> DataFrame:
    """Compute the similarity of every pair of businesses with a common rater."""
    stats = co_ratings.compute_stats_with_means(matrix)
    similarity = when(col("common_raters") >= MIN_COMMON_RATERS, pearson()).otherwise(
        mean_closeness("mean_a", "mean_b")
    )
    return stats.select(*BUSINESS_PAIR, "common_raters", similarity.alias("similarity"))


def top_similar(matrix: RatingMatrix, k: int = NEIGHBOR_COUNT) -> DataFrame:
    """Return each business's ``k`` most correlated neighbours with enough common raters."""
    return matrix.with_ids(
        top_similar_by_index(matrix, k), "business", "neighbor"
    ).select(
        "business_id", "neighbor_rank", "neighbor_id", "common_raters", "similarity"
    )


def top_similar_by_index(matrix: RatingMatrix, k: int = NEIGHBOR_COUNT) -> DataFrame:
    """Like ``top_similar``, but return ``business_no`` and ``neighbor_no`` instead of ids."""
    order_by = [desc("similarity"), "neighbor_no"]
    return top_k(
        compute_correlations(matrix), ["business_no"], order_by, k, "neighbor_rank"
    )


def compute_correlations(matrix: RatingMatrix) -> DataFrame:
    """Correlate businesses with enough common raters, keyed by index and in both directions."""
    stats = co_ratings.compute_frequent_pair_stats(matrix, MIN_COMMON_RATERS)
    return stats.withColumn("similarity", pearson()).selectExpr(
        "stack(2, business_a, business_b, business_b, business_a) AS (business_no, neighbor_no)",
        "common_raters",
        "similarity",
    )


def neighbors(
    matrix: RatingMatrix, pairs: DataFrame, k: int = NEIGHBOR_COUNT
) -> DataFrame:
    """Return the user's ``k`` rated businesses most similar to the target, per distinct pair."""
    targets = index_targets(matrix, pairs)
    return with_pair_ids(targets, _find_nearest_neighbors(matrix, targets, k)).select(
        *PAIR_KEY, "neighbor_rank", "neighbor_id", "similarity", "stars"
    )


def predict(
    matrix: RatingMatrix, pairs: DataFrame, k: int = NEIGHBOR_COUNT
) -> DataFrame:
    """Add ``prediction`` and ``is_warm`` (both user and business have ratings) to each pair.

    The prediction is not clamped: negative similarities can take it below one star.
    """
    return predict_for_counts(matrix, pairs, {"prediction": k})


def prediction_upper_bound(max_stars: Column) -> Column:
    """Return an upper bound on a user's predictions, given their highest rating."""
    return greatest(round_to(max_stars), lit(max(COLD_START_STARS, ZERO_WEIGHT_STARS)))


def predict_for_counts(
    matrix: RatingMatrix, pairs: DataFrame, neighbor_counts: Mapping[str, int]
) -> DataFrame:
    """Like ``predict``, with one named column per neighbour count, all from a single ranking."""
    targets = index_targets(matrix, pairs)
    warm_predictions = aggregate_per_pair(
        targets,
        _find_nearest_neighbors(matrix, targets, max(neighbor_counts.values())),
        lit(True).alias("is_warm"),
        *(
            _weighted_stars(f"neighbor_rank <= {k}").alias(name)
            for name, k in neighbor_counts.items()
        ),
    )
    return skew_safe_join(pairs, warm_predictions, PAIR_KEY).fillna(
        {"is_warm": False, **dict.fromkeys(neighbor_counts, COLD_START_STARS)}
    )


def predict_without_self(
    matrix: RatingMatrix, pairs: DataFrame, k: int = NEIGHBOR_COUNT
) -> DataFrame:
    """Add ``in_training`` and a ``prediction`` that excludes the target from its own neighbours."""
    # Rank the target itself first, so it can be detected without using one of the k slots.
    order_by = [desc("is_self"), desc("similarity"), "neighbor_no"]
    targets = index_targets(matrix, pairs)
    candidates = _shortlist_candidates(matrix, targets, k + 1).withColumn(
        "is_self", expr("neighbor_no = target_no")
    )
    nearest = top_k(
        candidates, PAIR_INDEX_KEY, order_by, k + 1, "neighbor_rank"
    ).withColumn(
        "in_training", F.max("is_self").over(Window.partitionBy(PAIR_INDEX_KEY))
    )
    neighbor_filter = f"NOT is_self AND neighbor_rank <= {k} + int(in_training)"
    warm_predictions = aggregate_per_pair(
        targets,
        nearest,
        _weighted_stars(neighbor_filter).alias("prediction"),
        F.max("in_training").alias("in_training"),
    )
    return skew_safe_join(pairs, warm_predictions, PAIR_KEY).fillna(
        {"prediction": COLD_START_STARS, "in_training": False}
    )


def _find_nearest_neighbors(
    matrix: RatingMatrix, targets: DataFrame, k: int
) -> DataFrame:
    order_by = [desc("similarity"), "neighbor_no"]
    return top_k(
        _shortlist_candidates(matrix, targets, k),
        PAIR_INDEX_KEY,
        order_by,
        k,
        "neighbor_rank",
    )


def _shortlist_candidates(
    matrix: RatingMatrix, targets: DataFrame, k: int
) -> DataFrame:
    """Return scored candidates, including each target's top ``k`` and, if rated, the target."""
    if matrix.long_users is None:
        return _score_candidates(matrix, targets)
    matrix = co_ratings.prepare_for_long_histories(matrix, MIN_COMMON_RATERS)
    shortlist_fn = partial(_shortlist_slice_candidates, k)
    long_history_candidates = history_tiles.summaries(
        matrix, targets, MIN_COMMON_RATERS, shortlist_fn, _CANDIDATE_SCHEMA
    )
    short_history_targets = skew_safe_join(
        targets, matrix.long_users, "user_id", "left_anti"
    )
    return (
        _score_candidates(matrix, short_history_targets)
        .select(long_history_candidates.columns)
        .union(long_history_candidates)
    )


def _shortlist_slice_candidates(k: int, met: Comparison) -> dict[str, np.ndarray]:
    similarity = array_similarity.mean_closeness(met.target_mean, met.neighbor_mean)
    similarity[met.correlated] = array_similarity.pearson(met.sums)
    cutoff_index = np.clip(len(similarity) - k, 0, len(similarity) - 1)
    candidate_indices = np.flatnonzero(
        similarity >= np.partition(similarity, cutoff_index)[cutoff_index]
    )
    top_indices = candidate_indices[
        np.argsort(-similarity[candidate_indices], kind="stable")[:k]
    ]
    selected_indices = np.union1d(
        top_indices, np.flatnonzero(met.neighbor_no == met.target_no)
    )
    return {
        "target_no": np.full(len(selected_indices), met.target_no),
        "neighbor_no": met.neighbor_no[selected_indices],
        "neighbor_id": met.neighbor_id[selected_indices],
        "stars": met.stars[selected_indices],
        "similarity": similarity[selected_indices],
    }


def _score_candidates(matrix: RatingMatrix, targets: DataFrame) -> DataFrame:
    candidates = get_candidate_neighbors(matrix, targets)
    stats = co_ratings.compute_stats_for_pairs(
        matrix, targets, candidates, MIN_COMMON_RATERS
    )
    correlations = stats.select(*BUSINESS_PAIR, pearson().alias("correlation"))
    candidates = candidates.withColumn(
        "closeness", mean_closeness("target_mean", "neighbor_mean")
    )
    similarity = coalesce("correlation", "closeness")
    return with_stats(candidates, correlations).withColumn("similarity", similarity)


def _weighted_stars(neighbor_filter: str) -> Column:
    """Aggregate the neighbours matching ``neighbor_filter`` into a similarity-weighted rating."""
    weighted_mean = expr(
        f"try_divide(sum(similarity * stars) FILTER (WHERE {neighbor_filter}),"
        f" sum(abs(similarity)) FILTER (WHERE {neighbor_filter}))"
    )
    return coalesce(round_to(weighted_mean), lit(ZERO_WEIGHT_STARS))
