"""Tests for business similarity search against a brute-force all-pairs baseline."""

import math
import random
from collections import defaultdict
from itertools import combinations

import pytest
from starcast.operators.components import find_connected_components
from starcast.sources.inputs import read_table
from tests.support import (
    numbered,
    settings,
    sql,
    write_input_tables,
)


def build_rater_sets(user_business_pairs):
    rater_sets = defaultdict(set)
    for user, business in user_business_pairs:
        rater_sets[business].add(user)
    return rater_sets


def compute_exact_similar_pairs(rater_sets, threshold=0.5):
    """Return all pairs whose Jaccard similarity is at least `threshold`.

    Each pair is a (business_a, business_b, common rater count, similarity) tuple.
    """
    scored_pairs = (
        (
            a,
            b,
            len(rater_sets[a] & rater_sets[b]),
            len(rater_sets[a] & rater_sets[b]) / len(rater_sets[a] | rater_sets[b]),
        )
        for a, b in combinations(sorted(rater_sets), 2)
    )
    return {pair for pair in scored_pairs if pair[3] >= threshold}


def assert_high_recall(actual_df, expected):
    rows = [tuple(row) for row in actual_df.collect()]
    assert expected and len(rows) == len(set(rows)) and set(rows) <= expected
    assert len(expected) - len(rows) <= math.ceil(0.05 * len(expected))


@pytest.fixture(scope="module")
def overlapping(tmp_path_factory):
    """Write ratings for clusters of businesses with identical or near-identical rater sets.

    One user rates about a third of all businesses.
    """
    rng, rows = random.Random(11), []
    for cluster in range(25):
        base_raters = rng.sample(range(60), rng.choice([1, 2, 3, 6, 15, 30]))
        for member in range(6):
            raters = {user for user in base_raters if member < 2 or rng.random() < 0.8}
            raters |= {"busy"} if rng.random() < 0.33 else set()
            rows += [(f"u{user}", f"b{member}-{cluster}", 3.0) for user in raters]
    return write_input_tables(
        tmp_path_factory.mktemp("overlapping"), ratings=numbered(rows)
    )


@pytest.fixture(scope="module")
def odd_deliveries(tmp_path_factory):
    """Write deliveries that add, remove and preserve matches. The invalid lines are synthetic."""
    raters = {
        "": "abc",
        "Grows": "a",
        "grows": "xy",
        "was alike": "xy",
        "same": "pq",
        "é": "pq",
    }
    lines = [
        "b,Grows,4",
        "b,Grows,1",
        "a,new, 5 ",
        "c,new,2.5",
        "p,same,1",
        "r,same,7",
        ",é,3",
        "",
    ]
    lines += [f"{user},grows,3" for user in "uvw"]
    return write_input_tables(
        tmp_path_factory.mktemp("deliveries"),
        ratings=numbered(
            (user, business, 3.0)
            for business, users in raters.items()
            for user in users
        ),
        rating_lines=numbered(("file", line) for line in lines),
    )


def test_connected_components_handle_long_randomly_ordered_chain(spark):
    chain = random.Random(5).sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), (401, 400), (400, 401), (402, 402)]
    components_df = find_connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    assert sorted(components_df.collect()) == [
        *((node, 0) for node in range(1, 300)),
        (401, 400),
    ]
