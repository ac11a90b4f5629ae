"""An approximate predictor that selects and weights neighbours with MinHash LSH.

It skips the aggregation over common raters, which dominates the cost of the exact predictors.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, count, desc, expr, size

from starcast.functions.numeric import clamp_stars
from starcast.operators.matrix import RatingMatrix
from starcast.operators.minhash import Banding, signatures
from starcast.operators.neighbors import (
    PAIR_INDEX_KEY,
    get_candidate_neighbors,
    index_targets,
    aggregate_per_pair,
)
from starcast.operators.pearson import COLD_START_STARS, NEIGHBOR_COUNT
from starcast.operators.ratings import PAIR_KEY, user_means
from starcast.operators.skew import skew_safe_join, top_k
from starcast.sources.scratch import materialize

# Useful neighbours overlap far less than duplicates do. With one hash per band, about 80% of the
# pairs with a Jaccard similarity of 0.1 become candidates.
NEIGHBOR_BANDING = Banding(bands=16, band_size=1)

# Weight of the target's mean, in units of similarity. Regularizes predictions with few neighbours.
PRIOR_WEIGHT = 0.3


def predict(
    matrix: RatingMatrix,
    pairs: DataFrame,
    banding: Banding = NEIGHBOR_BANDING,
    k: int = NEIGHBOR_COUNT,
) -> DataFrame:
    """Add a ``prediction``, clamped to 1 to 5, and its ``neighbors`` count to each pair.

    Neighbours are the ``k`` businesses rated by the user that share the most LSH buckets (at least
    one) with the target, weighted by the Jaccard similarity estimated from those buckets.
    The prediction is the target's mean plus the user's weighted deviations from the neighbours'
    means. Targets without ratings fall back to the user's mean.
    """
    buckets = signatures(matrix.ratings, banding.hashes).select(
        "business_id", banding.buckets().alias("business_buckets")
    )
    profiles = materialize(matrix.businesses.join(buckets, "business_id"))
    hashed_ratings = skew_safe_join(
        matrix.ratings, profiles.select(buckets.columns), "business_id"
    )
    shared_bucket_count = size(array_intersect("target_buckets", "neighbor_buckets"))
    hashed_matrix = replace(matrix, ratings=hashed_ratings, businesses=profiles)
    targets = index_targets(hashed_matrix, pairs)
    candidates = (
        get_candidate_neighbors(hashed_matrix, targets)
        .filter("arrays_overlap(target_buckets, neighbor_buckets)")
        .withColumn(
            "similarity",
            F.pow(shared_bucket_count / banding.bands, 1 / banding.band_size),
        )
    )
    offset_expr = f"sum(similarity * (stars - neighbor_mean)) / (sum(similarity) + {PRIOR_WEIGHT}D)"
    # Candidates are already partitioned by user, so ranking by these keys avoids a shuffle.
    partition_keys = ["user_id", *PAIR_INDEX_KEY]
    offsets = aggregate_per_pair(
        targets,
        top_k(
            candidates,
            partition_keys,
            [desc("similarity"), "neighbor_no"],
            k,
            "neighbor_rank",
        ),
        expr(offset_expr).alias("shift"),
        count("*").alias("neighbors"),
    )
    pairs_with_means = skew_safe_join(pairs, user_means(matrix.ratings), "user_id")
    pairs_with_means = skew_safe_join(
        pairs_with_means, matrix.businesses, "business_id"
    )
    stars = expr(
        f"coalesce(business_mean + coalesce(shift, 0), user_mean, {COLD_START_STARS}D)"
    )
    return skew_safe_join(pairs_with_means, offsets, PAIR_KEY).select(
        *pairs.columns,
        clamp_stars(stars).alias("prediction"),
        expr("coalesce(neighbors, 0) AS neighbors"),
    )
