"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

import numpy as np
import pytest

from starcast.llm.binary_codes import learn_rotation
from starcast.llm.embedding_dedup import LinkSettings, find_embedding_groups
from tests.llm.corpus import (
    pairwise_cosines,
    embeddings,
    find_component_roots,
    make_invalid_vectors,
)
from tests.support import assert_same_rows


def make_vectors_at_cosine(vectors, cosine, rng):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(vectors):
    adjacency = pairwise_cosines(vectors) >= 0.9
    roots = find_component_roots(range(len(vectors)), np.argwhere(adjacency).tolist())
    return [
        (n, int(adjacency[n].sum()) - 1, root, n == root) for n, root in roots.items()
    ]


def test_learned_rotation_reduces_quantization_error():
    rng = np.random.default_rng(0)
    random_rotation = np.linalg.qr(rng.normal(size=(8, 8)))[0]
    data = rng.choice([-1.0, 1.0], (500, 8)) @ random_rotation
    rotation = learn_rotation(data, rng)
    error_before, error_after = (
        np.square(np.sign(x) - x).mean() for x in (data, data @ rotation)
    )
    assert rotation @ rotation.T == pytest.approx(np.eye(8))
    assert error_after < 0.9 * error_before


def test_links_are_counted_once_in_clusters_chains_and_duplicates(spark):
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(600, 64))
    cluster = make_vectors_at_cosine(np.tile(base_vectors[0], (300, 1)), 0.99, rng)
    chain = [base_vectors[1:2]]
    for _ in range(20):
        chain.append(make_vectors_at_cosine(chain[-1], 0.935, rng))
    near_misses = make_vectors_at_cosine(base_vectors[10:60], 0.895, rng)
    vectors = np.vstack(
        [
            base_vectors,
            cluster,
            *chain,
            near_misses,
            cluster[:5],
            base_vectors[[2, 2, 2, 3]],
        ]
    )
    vectors_df = embeddings(spark, enumerate(vectors.tolist()))
    result = find_embedding_groups(vectors_df, LinkSettings(recall=0.999, tile_rows=64))
    assert_same_rows(result.collect(), brute_force_dedup(vectors))


@pytest.mark.parametrize("size, shift", [(64, 0.0), (24, 1.0), (3, 0.0)])
def test_link_recall_is_at_least_90_percent_just_above_threshold(spark, size, shift):
    rng = np.random.default_rng(size)
    originals = rng.normal(shift, size=(400, size))
    vectors = np.vstack([originals, make_vectors_at_cosine(originals, 0.901, rng)])
    actual = sorted(
        find_embedding_groups(embeddings(spark, enumerate(vectors.tolist()))).collect()
    )
    link_counts = np.array(
        [[row[1] for row in rows] for rows in (actual, brute_force_dedup(vectors))]
    )
    assert (link_counts[0] <= link_counts[1]).all()
    assert link_counts[0].sum() >= 0.9 * link_counts[1].sum()


def test_invalid_vectors_are_not_linked(spark):
    invalid_rows = make_invalid_vectors(2, 10) + make_invalid_vectors(2, 20)
    valid_rows = [
        (3, [1.0, 1.0]),
        (3, [1.0, 1.0]),
        (2, [1e300, 1e300]),
        (None, [1.0, 1.0]),
    ]
    assert_same_rows(
        find_embedding_groups(embeddings(spark, valid_rows + invalid_rows)).collect(),
        [
            (2, 1, 2, True),
            (3, 1, 2, False),
            *((n, 0, n, True) for n, _ in invalid_rows),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_groups(embeddings(spark, [])).collect() == []
