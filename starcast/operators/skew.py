"""Skew-resistant joins, top-k ranking and pair generation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, pmod, sequence, struct

# Target rows per salt bucket: how many rows of one key a single task joins to the other side.
BLOCK_ROWS = 500


def skew_safe_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a ``lookup`` table with unique join keys.

    Spark broadcasts the lookup table if its measured size is small, and otherwise splits the skewed
    partitions. Splitting requires the join to have its own shuffles, which it would not have next
    to an aggregation on the same keys. To force those shuffles, the keys are compared in an
    equivalent form: strings cast to binary and integers by their bitwise complement.
    """
    keys = [on] if isinstance(on, str) else on
    aliases = {key: f"looked_up_{key}" for key in keys}
    ops = {
        name: "binary" if dtype == "string" else "~" for name, dtype in lookup.dtypes
    }
    condition = " AND ".join(
        f"{ops[key]}({key}) = {ops[key]}({aliases[key]})" for key in keys
    )
    joined = rows.join(lookup.withColumnsRenamed(aliases), expr(condition), how)
    return joined.drop(*aliases.values())


def salted_join(
    left: DataFrame, right: DataFrame, key: str, salt_col: str
) -> DataFrame:
    """Run a many-to-many inner join, salting hot keys to spread their matches across tasks.

    Both sides need a ``key_rows`` column: an upper bound on the key's row count in ``right``, or
    null if that count is small. ``right`` is hashed into salt buckets by ``salt_col``, and ``left``
    is replicated to every bucket.
    """
    num_buckets = expr(f"int(coalesce(ceil(key_rows / {BLOCK_ROWS}), 1))")
    replicated = left.withColumn("block", explode(sequence(lit(0), num_buckets - 1)))
    salted = right.withColumn("block", pmod(F.hash(salt_col), num_buckets))
    # Force a sort-merge join: a broadcast would skip the shuffle that spreads a hot key's buckets.
    return (
        replicated.drop("key_rows")
        .join(salted.drop("key_rows").hint("merge"), [key, "block"])
        .drop("block")
    )


def self_join_pairs(
    rows: DataFrame, key: str, id_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Self-join materialized rows on ``key`` into structs ``a`` and ``b``, ``a.id_col < b.id_col``.

    The output is quadratic in the rows per key, so callers should keep groups small. ``key_rows``
    is an upper bound on each key's row count, used to spread hot keys across tasks.
    """
    left, right = (
        rows.select(key, "key_rows", struct(id_col, *value_cols).alias(side))
        for side in "ab"
    )
    return salted_join(left, right, key, f"b.{id_col}").filter(
        f"a.{id_col} < b.{id_col}"
    )


def top_k(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str,
    salt: Column | None = None,
) -> DataFrame:
    """Return the top ``k`` rows per key, with their 1-based rank in ``rank_col``.

    For ``k`` up to 1,000, Spark applies the per-key limit before the shuffle automatically. For
    larger ``k``, pass a ``salt`` to take the top ``k`` within each salt bucket first.
    """
    if salt is not None:
        salted = rows.withColumn("slice", salt)
        rows = top_k(salted, [*keys, "slice"], order, k, rank_col).drop(
            "slice", rank_col
        )
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= k)
