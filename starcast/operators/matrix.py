"""The rating matrix, materialized because neighbour prediction reads it several times."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    first,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
)

from starcast.operators.ratings import PAIR_KEY, business_profiles, valid_ratings
from starcast.operators.skew import skew_safe_join, salted_join
from starcast.sources.files import exists, write_once
from starcast.sources.scratch import new_scratch_path, materialize, short_lived

# User histories longer than this are never collected in a single task. Does not affect results.
LONG_HISTORY_THRESHOLD = 2_000

# Per-business bitmap column, with a hashed bit set for each long-history user who rated it.
RATER_BITMAP_COL = "business_marks"

# A business's ratings are salted into blocks of about this size. Does not affect results.
BLOCK_RATINGS = 20_000

_BLOCK_KEY = ["business_id", "block"]


@dataclass(frozen=True)
class RatingMatrix:
    """Ratings deduplicated by user and business, with business profiles and long-history users.

    ``businesses`` has ``raters``, ``business_mean`` and an index, ``business_no``, that preserves
    id order. All three are denormalized into ``ratings`` to avoid joins on the skewed business
    key. ``long_users`` has ``user_id`` and the history length as ``key_rows``, or is None if there
    are no long-history users. When it is set, businesses and ratings also have
    ``RATER_BITMAP_COL``. ``longest_history`` is an upper bound on history length.
    ``co_ratings.with_pair_sums`` sets the last two fields.
    """

    folder: str
    ratings: DataFrame
    businesses: DataFrame
    longest_history: int
    long_users: DataFrame | None = None
    long_user_count: int = 0
    pair_sums: DataFrame | None = None
    pair_sums_min_common: int = 0

    @classmethod
    def from_ratings(
        cls,
        ratings: DataFrame,
        folder: str | None = None,
        long_history: int = LONG_HISTORY_THRESHOLD,
    ) -> "RatingMatrix":
        """Build the matrix from the latest valid rating for each user and business."""
        valid_df = valid_ratings(ratings).select(*PAIR_KEY, "stars", "line_no")
        latest_stars = max_by("stars", "line_no").alias("stars")
        folder = folder or new_scratch_path(ratings.sparkSession, "matrix")
        return cls._of_rows(valid_df, [latest_stars], folder, long_history)

    @classmethod
    def store(
        cls,
        latest_ratings: DataFrame,
        folder: str | None = None,
        long_history: int = LONG_HISTORY_THRESHOLD,
    ) -> "RatingMatrix":
        """Write already deduplicated ratings under ``folder``, or reuse the existing output."""
        spark = latest_ratings.sparkSession
        folder = folder or new_scratch_path(spark, "matrix")
        aggregates = [
            first(name).alias(name)
            for name in latest_ratings.columns
            if name not in PAIR_KEY
        ]
        with short_lived(spark):
            if not exists(spark, f"{folder}/profiled_ratings"):
                latest_ratings = materialize(latest_ratings)
            return cls._of_rows(latest_ratings, aggregates, folder, long_history)

    @classmethod
    def _of_rows(
        cls,
        rows: DataFrame,
        aggregates: Sequence[Column],
        folder: str,
        long_history: int,
    ) -> "RatingMatrix":
        """Reduce ``rows`` to one rating per pair using ``aggregates``, and write the matrix."""
        hot_keys = write_once(
            _estimate_hot_key_counts(rows, long_history), f"{folder}/frequent_ids"
        )
        hot_user_pairs = (
            _with_key_counts(rows, hot_keys, "user_id", "inner")
            .select(PAIR_KEY)
            .distinct()
        )
        long_users, long_user_count, longest_history = _store_long_history_users(
            hot_user_pairs, long_history, f"{folder}/long_users"
        )

        salt = coalesce(pmod(F.hash("user_id"), "blocks"), lit(0))
        salted_ratings = _with_block_counts(rows, hot_keys).select(
            *rows.columns, salt.alias("block")
        )
        latest_ratings = (
            salted_ratings.repartition(*_BLOCK_KEY)
            .groupBy(*_BLOCK_KEY, "user_id")
            .agg(*aggregates)
        )
        profiles = _build_indexed_profiles(
            latest_ratings, hot_user_pairs, long_users if long_user_count else None
        )
        # Replicate each profile across its blocks so the ratings are shuffled only once.
        replicated_profiles = _with_block_counts(profiles, hot_keys).selectExpr(
            *profiles.columns, "explode(sequence(0, blocks - 1)) AS block"
        )
        profiled_ratings = latest_ratings.join(
            replicated_profiles, _BLOCK_KEY, "left"
        ).selectExpr("user_id", "* EXCEPT (user_id, block)")
        ratings = write_once(profiled_ratings, f"{folder}/profiled_ratings")
        businesses = write_once(
            ratings.select(profiles.columns).distinct(), f"{folder}/profiles"
        )
        if not long_user_count:
            return cls(folder, ratings, businesses, long_history)
        return cls(
            folder, ratings, businesses, longest_history, long_users, long_user_count
        )

    def supported(self, min_raters: int) -> "RatingMatrix":
        """Filter the matrix to businesses with at least ``min_raters`` raters."""
        has_min_raters = col("raters") >= min_raters
        return replace(
            self,
            ratings=self.ratings.filter(has_min_raters),
            businesses=self.businesses.filter(has_min_raters),
        )

    def numbered(self) -> "RatingMatrix":
        """Return a copy whose ratings use indices as business ids, which are cheaper to pair."""
        return replace(
            self, ratings=self.ratings.withColumn("business_id", col("business_no"))
        )

    def with_ids(self, rows: DataFrame, *roles: str) -> DataFrame:
        """For each role, replace the business index ``<role>_no`` with the id ``<role>_id``."""
        for role in roles:
            index_col = f"{role}_no"
            id_lookup = self.businesses.select("business_no", "business_id").toDF(
                index_col, f"{role}_id"
            )
            rows = skew_safe_join(rows, id_lookup, index_col).drop(index_col)
        return rows

    def short_histories(self) -> DataFrame:
        """Return the ratings of users who are not in ``long_users``."""
        if self.long_users is None:
            return self.ratings
        return skew_safe_join(self.ratings, self.long_users, "user_id", "left_anti")

    def long_histories(self) -> DataFrame:
        """Return the ratings of ``long_users``, with the history length as ``key_rows``."""
        return skew_safe_join(self.ratings, self.long_users, "user_id", "inner")

    def join_by_user(
        self, rows: DataFrame, histories: DataFrame, salt_col: str
    ) -> DataFrame:
        """Join ``rows`` on ``user_id`` to ``histories``, a projection of this matrix's ratings.

        Long histories are salted by ``salt_col`` to spread them across tasks.
        """
        if self.long_users is None:
            return rows.join(histories.hint("merge"), "user_id")
        sides_with_counts = (
            skew_safe_join(side, self.long_users, "user_id")
            for side in (rows, histories)
        )
        return salted_join(*sides_with_counts, "user_id", salt_col)


def may_share_long_rater(bitmap_a: str, bitmap_b: str) -> str:
    """Build a SQL predicate testing two ``RATER_BITMAP_COL`` values for a possible common rater."""
    return f"(({bitmap_a} & {bitmap_b}) = 0) IS NOT true"


def _estimate_hot_key_counts(rows: DataFrame, long_history: int) -> DataFrame:
    """Return upper bounds on row counts for hot keys, grouping by hash to avoid shuffling ids."""
    hashes = posexplode(array(*map(F.hash, PAIR_KEY))).alias("side", "id_hash")
    counts = (
        rows.select(hashes).groupBy("side", "id_hash").agg(count("*").alias("id_rows"))
    )
    return counts.filter(f"id_rows > if(side = 0, {long_history}, {BLOCK_RATINGS})")


def _with_key_counts(
    rows: DataFrame, hot_keys: DataFrame, key: str, how: str
) -> DataFrame:
    counts = hot_keys.filter(col("side") == PAIR_KEY.index(key)).drop("side")
    return skew_safe_join(
        rows.withColumn("id_hash", F.hash(key)), counts, "id_hash", how
    ).drop("id_hash")


def _with_block_counts(rows: DataFrame, hot_keys: DataFrame) -> DataFrame:
    num_blocks = expr(f"int(coalesce(ceil(id_rows / {BLOCK_RATINGS}), 1))")
    return _with_key_counts(rows, hot_keys, "business_id", "left").withColumn(
        "blocks", num_blocks
    )


def _build_indexed_profiles(
    ratings: DataFrame, busy: DataFrame, long_users: DataFrame | None
) -> DataFrame:
    profiles = business_profiles(ratings)
    if long_users is not None:
        rater_bitmap = expr("bit_or(shiftleft(1L, pmod(hash(user_id), 64)))").alias(
            RATER_BITMAP_COL
        )
        raters_by_business = skew_safe_join(
            busy, long_users, "user_id", "left_semi"
        ).groupBy("business_id")
        profiles = profiles.join(
            raters_by_business.agg(rater_bitmap), "business_id", "left"
        ).fillna({RATER_BITMAP_COL: 0})
    sorted_profiles = profiles.orderBy("business_id")
    return sorted_profiles.withColumn("business_no", monotonically_increasing_id())


def _store_long_history_users(
    ratings: DataFrame, long_history: int, path: str
) -> tuple[DataFrame, int, int | None]:
    """Write the long-history users and return them with their count and maximum history length."""
    history_lengths = ratings.groupBy("user_id").agg(count("*").alias("key_rows"))
    long_users = write_once(
        history_lengths.filter(col("key_rows") > long_history), path
    )
    return long_users, *long_users.agg(count("*"), F.max("key_rows")).first()
