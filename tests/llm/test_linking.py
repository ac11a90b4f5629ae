"""Tests for connected components against brute-force verification of all pairs in each bucket."""

import random
from itertools import combinations

import numpy as np

from starcast.llm import linking
from tests.llm.corpus import find_component_roots
from tests.support import settings


def test_finds_all_links_in_large_buckets_of_mostly_dissimilar_items(
    spark, monkeypatch
):
    class NumericDistanceIndex:
        def __init__(self, payloads):
            self.numbers = np.array([int(payload) for payload in payloads])

        def candidates(self, payload):
            return np.flatnonzero(abs(self.numbers - int(payload)) < 20)

        def confirms(self, position, payload):
            return abs(self.numbers[position] - int(payload)) < 6

    monkeypatch.setattr(linking, "STREAMED_ITEMS", 40)
    rng = random.Random(0)
    rows = [
        (n, bytes([rng.randrange(3), rng.randrange(200)]), b"%d" % rng.randrange(900))
        for n in range(400)
    ]
    items_df = spark.createDataFrame(rows, "id long, signature binary, payload binary")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 30}):
        buckets = linking.find_signature_collisions(items_df, len(rows), parts=2)
        result = linking.find_components(
            buckets, items_df.drop("signature"), NumericDistanceIndex, 25
        )

    links = [
        (a[0], b[0])
        for a, b in combinations(rows, 2)
        if (a[1][0] == b[1][0] or a[1][1] == b[1][1]) and abs(int(a[2]) - int(b[2])) < 6
    ]
    assert sorted(result.collect()) == sorted(
        find_component_roots(set(sum(links, ())), links).items()
    )
