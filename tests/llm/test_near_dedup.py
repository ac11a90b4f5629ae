"""Tests for DartMinHash and near-duplicate grouping against exact pairwise similarity."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from starcast.llm.dart_minhash import compute_signatures
from starcast.llm.near_dedup import find_near_duplicate_groups, remove_near_duplicates
from tests.llm.corpus import documents, generate_text, find_component_roots
from tests.support import assert_same_rows


def shingles(text):
    words = text.lower().split()
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
    )


def replace_random_words(text, n_changes, seed):
    words, rng = text.split(), random.Random(seed)
    for pos in rng.sample(range(len(words)), n_changes):
        words[pos] = generate_text(rng.random(), 1)
    return " ".join(words)


@pytest.mark.parametrize("scale, elements", [(1e-4, 30), (1, 1), (1, 5000), (1e5, 30)])
def test_signature_match_rate_approximates_weighted_jaccard(scale, elements):
    weights = scale * np.random.default_rng(elements).exponential(size=(2, elements))
    element_ids = np.tile(np.arange(elements, dtype=np.uint64), 2)
    first, second = compute_signatures(
        element_ids, weights.ravel(), np.array([0, elements, 2 * elements]), 2048
    )
    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert (first == second).mean() == pytest.approx(similarity, abs=0.04)
    assert len(set(first)) == 2048


def test_signature_is_independent_of_element_order_and_batching():
    element_ids = np.arange(9, dtype=np.uint64)
    weights = np.arange(9.0)
    batched = compute_signatures(element_ids, weights, np.array([0, 1, 1, 4, 9]), 64)
    single = compute_signatures(
        element_ids[:3:-1], weights[:3:-1], np.array([0, 5]), 64
    )
    assert (batched[3] == single[0]).all()
    assert not batched[:2].any()


def test_groups_match_brute_force(spark):
    chain = [generate_text("chain", 200)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], 3, step))
    common_text = generate_text("popular", 150)
    repeated_phrase = generate_text("refrain", 10)
    boundary_text = generate_text("edge", 54)
    texts = [
        *chain,
        *(replace_random_words(common_text, n % 7, n) for n in range(120)),
        *(f"{repeated_phrase} " * repeats for repeats in (2, 20, 21)),
        *(" ".join(boundary_text.split()[:n_words]) for n_words in (54, 44, 35)),
        *(generate_text(n, 60) for n in range(30)),
    ]
    random.Random(0).shuffle(texts)
    links = [
        (a, b)
        for (a, first), (b, second) in combinations(enumerate(map(shingles, texts)), 2)
        if 5 * (first & second).total() >= 4 * (first | second).total()
    ]
    expected = find_component_roots(range(len(texts)), links)
    result = find_near_duplicate_groups(
        documents(spark, enumerate(texts)), held_items=8
    )
    assert_same_rows(
        result.collect(), [(n, root, n == root) for n, root in expected.items()]
    )


def test_keeps_one_row_per_group_for_edge_case_documents(spark):
    long_text = generate_text("long", 50_000)
    retained_rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "Two words"),
        (7, "two"),
        (8, long_text),
    ]
    retained_rows += [(None, "two words"), (None, "two words")]
    duplicate_rows = [
        (6, "two\tWORDS "),
        (5, "Two words"),
        (9, replace_random_words(long_text, 100, 0)),
    ]
    docs_df = documents(spark, retained_rows + duplicate_rows)
    result = remove_near_duplicates(docs_df)
    assert result.columns == docs_df.columns
    actual = result.select("doc_id", "text", "row").collect()
    assert_same_rows(actual, [(*row, "extra") for row in retained_rows])


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
