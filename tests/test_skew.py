"""Tests that skew handling distributes hot keys across tasks without dropping rows."""

from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, pmod, spark_partition_id

from starcast.operators import skew
from tests.support import settings

SMALL_PARTITION_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 10_000,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 10_000,
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("key_type", ["string", "bigint"])
def test_skew_safe_join_splits_hot_key_when_joining_an_aggregate(spark, key_type):
    df = spark.range(0, 90_000, 1, 8).selectExpr(
        "id", f"{key_type}(if(id % 3 = 0, 0, id % 5000)) AS key"
    )
    with settings(spark, SMALL_PARTITION_CONF):
        joined_df = skew.skew_safe_join(
            df, df.groupBy("key").agg(F.min("id").alias("first")), "key"
        )
        joined_df = joined_df.filter("coalesce(first, id + 1) <= id")
        assert get_max_partition_fraction(joined_df) < 0.2
        assert joined_df.count() == 90_000


def test_skew_safe_join_compares_keys_exactly_and_never_matches_nulls(spark):
    df = spark.createDataFrame([("a",), ("A",), ("a ",), ("",), (None,)], "key string")
    lookup_df = spark.createDataFrame(
        [("a", 1), ("", 2), (None, 3)], "key string, n int"
    )
    actual = dict(skew.skew_safe_join(df, lookup_df, "key").collect())
    assert actual == {"a": 1, "A": None, "a ": None, "": 2, None: None}


def test_self_join_returns_all_pairs_and_distributes_hot_key(spark, monkeypatch):
    monkeypatch.setattr(skew, "BLOCK_ROWS", 4)
    df = spark.range(123).selectExpr(
        "id", "id < 120 AS key", "if(id < 120, 120, 3) AS key_rows"
    )
    pairs_df = skew.self_join_pairs(df, "key", "id", []).select("a.id", "b.id")
    with settings(spark, SMALL_PARTITION_CONF):
        assert get_max_partition_fraction(pairs_df) < 0.4
    expected = [*combinations(range(120), 2), *combinations(range(120, 123), 2)]
    assert sorted(pairs_df.collect()) == expected


@pytest.mark.parametrize("slices", [None, 7])
def test_top_k_is_the_same_with_and_without_salting(spark, slices):
    df = spark.range(200).selectExpr("id", "id % 2 AS key")
    salt = pmod(F.hash("id"), lit(slices)) if slices else None
    top_k_df = skew.top_k(df, ["key"], [desc("id")], 2, "place", salt)
    assert sorted(top_k_df.collect()) == [
        (196, 0, 2),
        (197, 1, 2),
        (198, 0, 1),
        (199, 1, 1),
    ]
