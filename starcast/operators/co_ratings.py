"""Sufficient statistics for correlation, summed over the common raters of each business pair.

Short user histories are bounded in length, so each generates a bounded number of rows. Long
histories are self-joined only when those pairs are the output. Otherwise they are probed for the
requested business pairs, which yields the same sums.

Co-ratings are shuffled using the matrix's business numbers as keys. Sums returned as final output
are then mapped back to business IDs.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from starcast.operators import long_raters, pair_tiles, stripes
from starcast.operators.matrix import (
    RATER_BITMAP_COL,
    RatingMatrix,
    may_share_long_rater,
)
from starcast.operators.ratings import PAIR_KEY
from starcast.operators.skew import skew_safe_join, salted_join, top_k
from starcast.sources.files import exists, write_once
from starcast.sources.scratch import (
    fits_broadcast,
    materialize,
    materialize_with_metrics,
)

BUSINESS_PAIR = ["business_a", "business_b"]

# One common rater's contribution to each sum; x and y are their stars for business_a and business_b.
SUM_TERMS = {
    "common_raters": "1L",
    "sum_x": "{x}",
    "sum_y": "{y}",
    "sum_xx": "{x} * {x}",
    "sum_yy": "{y} * {y}",
    "sum_xy": "{x} * {y}",
}

# Skip matrix filtering for batches with more users, since their IDs may be too large to broadcast.
MAX_NARROWED_USERS = 100_000

# Flags short-history sums that long histories may add to. Only present if long histories exist.
_MAY_GAIN_COL = "may_gain"
_IS_COMPLETE = f"{_MAY_GAIN_COL} IS false"

_RATING_COLUMNS = ["business_id", "stars"]
_PAIRED_COLUMNS = [BUSINESS_PAIR, ["sum_x", "sum_y"], ["sum_xx", "sum_yy"]]
_SWAPPED_COLUMNS = dict(_PAIRED_COLUMNS) | {
    second: first for first, second in _PAIRED_COLUMNS
}


def co_rating_stats(matrix: RatingMatrix) -> DataFrame:
    """Compute sums for every pair of distinct businesses with a common rater, keyed by ID."""
    return _compute_all_sums(matrix, ["business_id"])


def compute_stats_with_means(matrix: RatingMatrix) -> DataFrame:
    """Compute ``co_rating_stats`` plus the business means ``mean_a`` and ``mean_b``.

    The means are attached along with the IDs, avoiding a join on the much larger pair table.
    """
    return _compute_all_sums(matrix, ["business_id", "business_mean"])


def map_pair_stats(
    matrix: RatingMatrix, mapper: pair_tiles.TileMapper, schema: str
) -> DataFrame:
    """Apply ``mapper`` to the ``compute_stats_with_means`` results within the aggregation tasks."""
    packed, businesses, num_tasks = _prepare_co_rating_inputs(matrix)
    business_cols = ["business_id", "business_mean"]
    return pair_tiles.map_pair_sums(
        packed, businesses, business_cols, num_tasks, mapper, schema
    )


def compute_frequent_pair_stats(matrix: RatingMatrix, min_common: int) -> DataFrame:
    """Compute sums for pairs of distinct businesses with at least ``min_common`` common raters.

    Results are keyed by business number. When ``min_common >= 2``, a qualifying pair shares either
    a short-history rater or several long-history raters. A single long history therefore generates
    no candidate pairs, regardless of its length.
    """
    short_sums = _get_short_history_sums(matrix, min_common).filter(
        "business_a != business_b"
    )
    if matrix.long_users is None:
        return short_sums
    short_sums = materialize(short_sums.drop(_MAY_GAIN_COL))
    long_ratings = _materialize_long_histories(matrix)
    pruned_matrix = replace(
        matrix, ratings=_drop_most_active_raters(long_ratings, min_common - 1)
    )
    candidates = short_sums.select(BUSINESS_PAIR).unionByName(
        _compute_all_terms(pruned_matrix).select(BUSINESS_PAIR)
    )
    return add_up(
        short_sums.unionByName(probed_terms(long_ratings, candidates)), min_common
    )


def compute_stats_for_pairs(
    matrix: RatingMatrix, pairs: DataFrame, wanted: DataFrame, min_common: int
) -> DataFrame:
    """Build a lookup table of sums for the ``wanted`` pairs, keyed by business number.

    Each ``wanted`` pair has ``business_a <= business_b`` and combines a target from ``pairs`` with
    a business that its user rated, as returned by ``get_candidate_neighbors``. Pairs with fewer
    than ``min_common`` common raters are omitted. The result may include additional pairs, whose
    sums can be incomplete.
    """
    long_terms = None
    if matrix.long_users is not None:
        # Separate per-side predicates can be pushed down to the scans, ahead of any shuffle.
        candidates = wanted.filter("target_marks != 0 AND neighbor_marks != 0")
        candidates = candidates.filter(
            may_share_long_rater("target_marks", "neighbor_marks")
        )
        long_terms = probed_terms(_materialize_long_histories(matrix), candidates)
    if matrix.pair_sums is not None:
        sums = _get_short_history_sums(matrix, min_common)
        if long_terms is None:
            return sums
        complete, partial = (
            sums.filter(f"{x} ({_IS_COMPLETE})").drop(_MAY_GAIN_COL)
            for x in ("", "NOT")
        )
        return complete.unionByName(add_up(partial.unionByName(long_terms), min_common))
    num_tasks = stripes.task_count(matrix.short_histories())
    packed = stripes.packed(
        _build_short_history_stripes(matrix, pairs, num_tasks), _RATING_COLUMNS
    )
    if long_terms is not None:
        packed = packed.unionByName(
            stripes.packed(_terms_to_stripes(matrix, long_terms), _RATING_COLUMNS)
        )
    return _aggregate_stripes(packed, num_tasks, min_common)


def with_pair_sums(matrix: RatingMatrix, min_common: int) -> RatingMatrix:
    """Persist and attach the short-history sums for a matrix that will be reused.

    The sums are valid for any query requiring at least ``min_common`` common raters.
    """
    spark = matrix.ratings.sparkSession
    path = f"{matrix.folder}/pair_sums_{min_common}"
    # Even building the query plan scans the ratings, so check for persisted sums first.
    if exists(spark, path):
        sums = spark.read.parquet(path)
    else:
        sums = write_once(_get_short_history_sums(matrix, min_common), path)
    return replace(matrix, pair_sums=sums, pair_sums_min_common=min_common)


def prepare_for_long_histories(matrix: RatingMatrix, min_common: int) -> RatingMatrix:
    """Ensure the matrix has short-history sums, used to score both long and short histories."""
    if matrix.pair_sums is not None:
        return matrix
    sums = materialize(_get_short_history_sums(matrix, min_common))
    return replace(matrix, pair_sums=sums, pair_sums_min_common=min_common)


def get_directed_short_history_sums(matrix: RatingMatrix, min_common: int) -> DataFrame:
    """Return short-history sums in both directions for pairs that can reach ``min_common``."""
    sums = _get_short_history_sums(matrix, min_common).select(
        *BUSINESS_PAIR, *SUM_TERMS
    )
    swapped = sums.toDF(*(_SWAPPED_COLUMNS.get(name, name) for name in sums.columns))
    return sums.unionByName(swapped.filter("business_a != business_b"))


def filter_matrix_for_pairs(matrix: RatingMatrix, pairs: DataFrame) -> RatingMatrix:
    """Filter a matrix from ``with_pair_sums`` to the rows needed to score ``pairs``.

    The IDs are materialized first so Spark knows whether it can broadcast them. For a small batch,
    the matrix is then scanned without a shuffle. Larger batches get the full matrix, because
    filtering would shuffle as much data as scoring does.
    """
    users = pairs.select("user_id")
    if matrix.long_users is not None:
        users = users.unionByName(matrix.long_users.select("user_id"))
    users, metrics = materialize_with_metrics(users.distinct(), users=F.count("*"))
    # With long histories, scoring rereads the ratings often enough to justify a shuffle here.
    should_filter = fits_broadcast(users) or matrix.long_users is not None
    if metrics["users"] > MAX_NARROWED_USERS or not should_filter:
        return matrix
    ratings = materialize(skew_safe_join(matrix.ratings, users, "user_id", "left_semi"))
    targets = matrix.businesses.join(
        pairs.select("business_id").distinct(), "business_id"
    )
    relevant_businesses = targets.select("business_no").union(
        ratings.select("business_no")
    )
    business_numbers = materialize(relevant_businesses.distinct())
    pair_sums = matrix.pair_sums
    for join_key in BUSINESS_PAIR:
        pair_sums = skew_safe_join(
            pair_sums, business_numbers.toDF(join_key), join_key, "left_semi"
        )
    return replace(matrix, ratings=ratings, pair_sums=pair_sums)


def probed_terms(ratings: DataFrame, wanted: DataFrame) -> DataFrame:
    """Compute terms for only the ``wanted`` pairs, probing from the business with fewer raters."""
    counts = ratings.groupBy("business_id").count()
    pairs = wanted.select(BUSINESS_PAIR)
    for side in "ab":
        rater_counts = counts.toDF(f"business_{side}", f"raters_{side}")
        pairs = skew_safe_join(pairs, rater_counts, f"business_{side}", "inner")
    probe_pairs = pairs.distinct().selectExpr(
        "if(raters_a <= raters_b, business_a, business_b) AS business_a",
        "if(raters_a <= raters_b, business_b, business_a) AS business_b",
        "least(raters_a, raters_b) AS key_rows",
    )
    entries = ratings.select(*PAIR_KEY, "stars")
    entries_with_counts = skew_safe_join(
        entries, counts.toDF("business_id", "key_rows"), "business_id"
    )
    probe_ratings = salted_join(
        probe_pairs, _rename_for_side(entries_with_counts, "a"), "business_a", "user_id"
    )
    co_ratings = skew_safe_join(
        probe_ratings,
        _rename_for_side(entries, "b"),
        ["user_id", "business_b"],
        "inner",
    )
    return _with_terms(_canonicalize_pairs(co_ratings))


def compute_delta_terms(histories: RatingMatrix) -> DataFrame:
    """Compute deltas to the pair sums affected by new or updated ratings.

    ``histories`` holds the current ratings of every user with a change, with ``previous_stars``
    (null for a new rating). Cost is O(changes * history length), independent of table size.
    """
    entries = histories.ratings.selectExpr(
        "user_id",
        "business_id",
        "struct(business_id, stars, previous_stars) AS entry",
        "NOT stars <=> previous_stars AS changed",
    )
    changes = entries.filter("changed").selectExpr("user_id", "entry AS change")
    pairs = (
        histories.join_by_user(changes, entries, "business_id")
        .filter("NOT changed OR change.business_id < business_id")
        .selectExpr(
            "if(change.business_id < business_id, change, entry) AS a",
            "if(change.business_id < business_id, entry, change) AS b",
        )
    )
    rated_both_before = "a.previous_stars IS NOT NULL AND b.previous_stars IS NOT NULL"
    delta_exprs = (
        f"{term.format(x='a.stars', y='b.stars')}"
        f" - if({rated_both_before}, {term.format(x='a.previous_stars', y='b.previous_stars')}, 0)"
        f" AS {name}"
        for name, term in SUM_TERMS.items()
    )
    return pairs.selectExpr(
        "a.business_id AS business_a", "b.business_id AS business_b", *delta_exprs
    )


def add_up(terms: DataFrame, min_common: int = 1) -> DataFrame:
    """Aggregate terms or partial sums by business pair."""
    agg_exprs = (expr(f"sum({name}) AS {name}") for name in SUM_TERMS)
    sums = terms.groupBy(BUSINESS_PAIR).agg(*agg_exprs)
    return sums.filter(col("common_raters") >= min_common) if min_common > 1 else sums


def _compute_all_terms(matrix: RatingMatrix) -> DataFrame:
    """Compute terms for every pair of distinct businesses rated by the same user."""
    ratings_a, ratings_b = (_rename_for_side(matrix.ratings, side) for side in "ab")
    pairs = matrix.join_by_user(ratings_a, ratings_b, "business_b")
    return _with_terms(pairs.filter("business_a < business_b"))


def _compute_all_sums(matrix: RatingMatrix, business_cols: Sequence[str]) -> DataFrame:
    """Compute sums for all co-rated pairs of distinct businesses and attach ``business_cols``."""
    packed, businesses, num_tasks = _prepare_co_rating_inputs(matrix)
    return pair_tiles.aggregate_pair_sums(packed, businesses, business_cols, num_tasks)


def _prepare_co_rating_inputs(matrix: RatingMatrix) -> tuple[DataFrame, DataFrame, int]:
    """Return packed short-history stripes, businesses with long-history raters, and a task count."""
    matrix = matrix.numbered()
    short_ratings = matrix.short_histories()
    businesses = matrix.businesses
    num_long_pairs = 0
    if matrix.long_users is not None:
        [num_long_pairs] = matrix.long_users.agg(
            expr("sum(key_rows * key_rows / 2)")
        ).first()
        raters = long_raters.group_by_business(matrix.long_histories())
        businesses = skew_safe_join(businesses, raters, "business_no")
    num_tasks = stripes.task_count(short_ratings, num_long_pairs)
    packed = stripes.packed(
        stripes.from_histories(
            short_ratings, _RATING_COLUMNS, num_tasks, with_self=False
        ),
        _RATING_COLUMNS,
    )
    return packed, businesses, num_tasks


def _aggregate_stripes(
    packed: DataFrame, num_tasks: int, min_common: int = 1
) -> DataFrame:
    """Aggregate packed stripes by pair, then canonicalize to ``business_a <= business_b``."""
    sums = add_up(
        _with_terms(stripes.shuffle_and_unpack(packed, num_tasks)), min_common
    )
    return sums.selectExpr(
        *(
            (
                f"if(business_a <= business_b, {name}, {_SWAPPED_COLUMNS[name]}) AS {name}"
                if name in _SWAPPED_COLUMNS
                else name
            )
            for name in sums.columns
        )
    )


def _terms_to_stripes(matrix: RatingMatrix, terms: DataFrame) -> DataFrame:
    """Convert each row of terms, keyed by business number, to a single-partner stripe."""
    for side, stars_col in zip("ab", ("sum_x", "sum_y")):
        join_key = f"business_{side}"
        rater_counts = matrix.businesses.select("business_no", "raters").toDF(
            join_key, "raters"
        )
        rating = expr(
            f"struct(raters, {join_key} AS business_id, {stars_col} AS stars)"
        )
        terms = (
            skew_safe_join(terms, rater_counts, join_key)
            .withColumn(side, rating)
            .drop("raters")
        )
    return terms.selectExpr("least(a, b) AS a", "array(greatest(a, b)) AS partners")


def _build_short_history_stripes(
    matrix: RatingMatrix, pairs: DataFrame, num_tasks: int
) -> DataFrame:
    """Build short-history stripes linking targets in ``pairs`` to businesses their users rated.

    Both sides are filtered before pairing, so a small batch costs little more than a scan. If the
    targets account for most ratings, filtering is skipped as it would shuffle more than it saves.
    """
    targets = matrix.businesses.join(
        pairs.select("business_id").distinct(), "business_id"
    )
    num_target_ratings, num_ratings = (
        df.agg(F.sum("raters")).first()[0] for df in (targets, matrix.businesses)
    )
    if num_target_ratings and 2 * num_target_ratings > num_ratings:
        short_ratings = matrix.numbered().short_histories()
        return stripes.from_histories(
            short_ratings, _RATING_COLUMNS, num_tasks, with_self=True
        )
    user_ratings = skew_safe_join(
        matrix.ratings, pairs.select("user_id").distinct(), "user_id", "left_semi"
    )
    business_roles = materialize(
        targets.selectExpr("business_no", "true AS wanted")
        .union(user_ratings.selectExpr("business_no", "false"))
        .groupBy(col("business_no").alias("business_id"))
        .agg(
            expr("bool_or(wanted) AS is_target"),
            expr("bool_or(NOT wanted) AS is_neighbor"),
        )
    )
    relevant_ratings = skew_safe_join(
        matrix.numbered().short_histories(), business_roles, "business_id", "inner"
    )
    stripe_cols = [*_RATING_COLUMNS, "is_target", "is_neighbor"]
    predicate = (
        "b -> (a.is_target AND b.is_neighbor) OR (a.is_neighbor AND b.is_target)"
    )
    return stripes.from_histories(
        relevant_ratings, stripe_cols, num_tasks, with_self=True
    ).selectExpr(
        "a",
        f"if(a.is_target AND a.is_neighbor, partners, filter(partners, {predicate})) AS partners",
    )


def _get_short_history_sums(matrix: RatingMatrix, min_common: int) -> DataFrame:
    """Return short-history sums for pairs that can reach ``min_common`` common raters."""
    min_short_raters = min_common - matrix.long_user_count
    may_qualify = f"common_raters >= {min_common} OR NOT ({_IS_COMPLETE})"
    if matrix.pair_sums is None:
        short_ratings = matrix.numbered().short_histories()
        num_tasks = stripes.task_count(short_ratings)
        packed = stripes.packed(
            stripes.from_histories(
                short_ratings, _RATING_COLUMNS, num_tasks, with_self=True
            ),
            _RATING_COLUMNS,
        )
        businesses = matrix.businesses.withColumn("business_id", col("business_no"))
        if matrix.long_users is None:
            return pair_tiles.aggregate_pair_sums(
                packed, businesses, ["business_id"], num_tasks, min_short_raters
            )
        sums = pair_tiles.aggregate_pair_sums(
            packed,
            businesses,
            ["business_id", RATER_BITMAP_COL],
            num_tasks,
            min_short_raters,
        )
        sums = sums.withColumn(
            _MAY_GAIN_COL, expr(may_share_long_rater("marks_a", "marks_b"))
        )
        return sums.filter(may_qualify).drop("marks_a", "marks_b")
    if min_common < matrix.pair_sums_min_common:
        raise ValueError(
            f"the stored sums start at {matrix.pair_sums_min_common} common raters"
        )
    sums = matrix.pair_sums.filter(col("common_raters") >= min_short_raters)
    return sums if matrix.long_users is None else sums.filter(may_qualify)


def _materialize_long_histories(matrix: RatingMatrix) -> DataFrame:
    """Materialize long histories, keyed by business number, as probing reads them repeatedly."""
    return materialize(
        matrix.numbered().long_histories().select(*PAIR_KEY, "stars", "key_rows")
    )


def _drop_most_active_raters(long_ratings: DataFrame, count: int) -> DataFrame:
    """For each business, drop the ``count`` raters with the longest histories.

    Two businesses with more than ``count`` common raters still share the least active one.
    """
    top_raters = top_k(
        long_ratings, ["business_id"], [desc("key_rows"), "user_id"], count, "rank"
    )
    return skew_safe_join(
        long_ratings.drop("key_rows"),
        top_raters.select(PAIR_KEY),
        PAIR_KEY,
        "left_anti",
    )


def _rename_for_side(ratings: DataFrame, side: str) -> DataFrame:
    renames = {
        name: f"{prefix}_{side}" for name, prefix in stripes.COLUMN_PREFIXES.items()
    }
    return ratings.drop("business_no", "raters", RATER_BITMAP_COL).withColumnsRenamed(
        renames
    )


def _canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "least(business_a, business_b) AS business_a",
        "greatest(business_a, business_b) AS business_b",
        "if(business_a < business_b, stars_a, stars_b) AS stars_a",
        "if(business_a < business_b, stars_b, stars_a) AS stars_b",
    )


def _with_terms(pairs: DataFrame) -> DataFrame:
    terms = {
        name: expr(term.format(x="stars_a", y="stars_b"))
        for name, term in SUM_TERMS.items()
    }
    return pairs.withColumns(terms).drop("stars_a", "stars_b")
