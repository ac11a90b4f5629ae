"""Single-pass statistics for all trees in a model. Feature columns must not contain nulls."""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from starcast.operators.binned_rows import BinnedTree
from starcast.operators.trees import Node
from starcast.shipping import ship_library

_BATCH_SIZE = 4096


def count_rows_per_node(
    trees: Sequence[Sequence[Node]], df: DataFrame, features: Sequence[str]
) -> list[Counter]:
    """Return each tree's row counts by node id. Only one count per node is collected."""
    ship_library(df.sparkSession)
    tests: dict[tuple[int, float], int] = {}
    by_node: dict[int, dict[int, int]] = {}
    for tree_id, tree in enumerate(trees):
        for node in (node for node in tree if not node.is_leaf):
            test_id = tests.setdefault(
                (features.index(node.feature), node.threshold), len(tests)
            )
            by_node.setdefault(node.number, {})[tree_id] = test_id
    splits = {
        node_id: np.array(list(by_node[node_id].items())).T
        for node_id in sorted(by_node)
    }
    partial_counts = _cast_to_double(df, features).mapInArrow(
        partial(_count_nodes, len(trees), list(tests), splits),
        "tree long, node long, rows long",
    )
    counts = [Counter() for _ in trees]
    for tree_id, node_id, total in (
        partial_counts.groupBy("tree", "node").sum("rows").collect()
    ):
        counts[tree_id][node_id] = total
    return counts


def compute_staged_mse(
    trees: Sequence[Sequence[Node]], df: DataFrame, features: Sequence[str]
) -> list[float | None]:
    """Return the MSE against ``stars`` after each boosting stage; all None if ``df`` is empty."""
    ship_library(df.sparkSession)
    steps = [_to_binned_tree(tree, features) for tree in trees]
    sums = _cast_to_double(df, [*features, "stars"]).mapInArrow(
        partial(_sum_errors, steps), "tree long, error double, rows long"
    )
    mse = dict(
        sums.groupBy("tree").agg(expr("try_divide(sum(error), sum(rows))")).collect()
    )
    return [mse.get(tree_id) for tree_id in range(len(trees))]


def _to_binned_tree(tree: Sequence[Node], features: Sequence[str]) -> BinnedTree:
    binned_tree = BinnedTree({}, np.zeros(max(node.number for node in tree) + 1))
    for node in tree:
        if node.is_leaf:
            binned_tree.values[node.number] = node.leaf_value
        else:
            binned_tree.splits[node.number] = (
                features.index(node.feature),
                node.threshold,
            )
    return binned_tree


def _sum_errors(
    steps: Sequence[BinnedTree], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    errors = np.zeros(len(steps))
    row_counts = np.zeros(len(steps), np.int64)
    for batch in batches:
        columns = np.array([column.to_numpy() for column in batch.columns])
        residuals = columns[-1]
        for tree_id, tree in enumerate(steps):
            residuals -= tree.predict(columns)
            errors[tree_id] += np.square(residuals).sum()
        row_counts += len(batch)
    yield pa.record_batch(
        {"tree": np.arange(len(steps)), "error": errors, "rows": row_counts}
    )


def _cast_to_double(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*(col(name).cast("double") for name in columns))


def _count_nodes(
    trees: int,
    tests: Sequence[tuple[int, float]],
    splits: Mapping[int, np.ndarray],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count rows per node using bitsets, vectorised across trees that split at the same node id.

    ``splits`` maps each node id to the indices of those trees and the indices of their
    (feature, threshold) split conditions in ``tests``.
    """
    num_rows = 0
    n_left = {node_id: np.zeros(trees, np.int64) for node_id in splits}
    for batch in batches:
        num_rows += len(batch)
        for start in range(0, len(batch), _BATCH_SIZE):
            columns = [c.to_numpy() for c in batch[start : start + _BATCH_SIZE].columns]
            masks = _pack_bitsets(
                [columns[feature] <= threshold for feature, threshold in tests]
            )
            node_masks = {
                1: _pack_bitsets([np.ones(len(columns[0]), bool)]).repeat(trees, axis=0)
            }
            for node_id, (tree_ids, test_ids) in splits.items():
                parent_tree_ids = (
                    splits[node_id // 2][0] if node_id > 1 else np.arange(trees)
                )
                node_mask = node_masks.pop(node_id)[
                    np.searchsorted(parent_tree_ids, tree_ids)
                ]
                left_mask = node_mask & masks[test_ids]
                n_left[node_id][tree_ids] += np.bitwise_count(left_mask).sum(
                    axis=1, dtype=np.int64
                )
                child_masks = enumerate((left_mask, node_mask ^ left_mask), 2 * node_id)
                node_masks |= {
                    child: mask for child, mask in child_masks if child in splits
                }
    counts = {1: np.full(trees, num_rows)}
    yield _build_count_batch(1, np.arange(trees), counts[1])
    for node_id, (tree_ids, _) in splits.items():
        for child, n in enumerate(
            (n_left[node_id], counts[node_id] - n_left[node_id]), 2 * node_id
        ):
            counts[child] = n
            yield _build_count_batch(child, tree_ids, n[tree_ids])


def _build_count_batch(
    node_id: int, tree_ids: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {"tree": tree_ids, "node": np.full(len(counts), node_id), "rows": counts}
    )


def _pack_bitsets(masks: Sequence[np.ndarray]) -> np.ndarray:
    packed = np.packbits(np.array(masks, bool, ndmin=2), axis=1)
    padded = np.pad(packed, [(0, 0), (0, -packed.shape[1] % 8)])
    return np.ascontiguousarray(padded).view(np.uint64)
