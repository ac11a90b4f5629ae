"""Histogram-based regression tree training that follows MLlib's split rules.

Each level takes one pass over the rows. Only the smaller child of each split is aggregated; its
sibling's histogram is derived by subtraction from the parent's.
"""

import math
from collections.abc import Generator
from typing import NamedTuple

import numpy as np

from starcast.operators.binned_rows import (
    RowSample,
    LevelRequest,
    BinnedTree,
    LevelHistograms,
)
from starcast.operators.trees import FittedNode

# Per-row gains below this are floating-point noise.
_EPSILON = np.finfo(float).eps


class SplitConstraints(NamedTuple):
    """Constraints on splits. ``min_gain`` is the minimum squared error reduction per node row."""

    max_depth: int
    feature_share: float
    min_leaf_rows: int
    min_gain: float


def compute_bin_thresholds(sample: np.ndarray, max_bins: int) -> np.ndarray:
    """Return midpoints between a feature's values that form roughly equal-frequency bins."""
    values, counts = np.unique(sample, return_counts=True)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= max_bins:
        return midpoints
    indices = []
    cum_counts = np.cumsum(counts).tolist()
    for i, (current_count, next_count) in enumerate(zip(cum_counts, cum_counts[1:])):
        target = (len(indices) + 1) * len(sample) / max_bins
        if abs(current_count - target) < abs(next_count - target):
            indices.append(i)
    return midpoints[indices]


def grow_tree(
    resolution: float,
    root_histogram: np.ndarray,
    row_sample: RowSample,
    learning_rate: float,
    constraints: SplitConstraints,
    rng: np.random.Generator,
) -> Generator[LevelRequest, LevelHistograms, tuple[dict[int, FittedNode], BinnedTree]]:
    """Fit a tree from its root histogram, yielding a request for each deeper level's histograms.

    The caller sends the histograms back. Returns the fitted nodes and a ``BinnedTree``, with values
    scaled by ``learning_rate`` and rounded to a multiple of ``resolution``.
    """

    def make_leaf(total: complex) -> FittedNode:
        value = round(learning_rate * total.real / total.imag / resolution) * resolution
        return FittedNode(int(total.imag), value)

    nodes, splits, level = (
        {1: make_leaf(root_histogram[0].sum())},
        {},
        {1: root_histogram},
    )
    for depth in range(1, constraints.max_depth + 1):
        smaller_children = []
        for node_id, histogram in level.items():
            gain, feature, split_bin = _find_best_split(histogram, constraints, rng)
            if gain < max(constraints.min_gain, _EPSILON):
                continue
            left, right = (
                side.sum() for side in np.split(histogram[feature], [split_bin + 1])
            )
            splits[node_id] = feature, split_bin
            nodes[node_id] = nodes[node_id]._replace(gain=gain, split=splits[node_id])
            nodes |= {2 * node_id: make_leaf(left), 2 * node_id + 1: make_leaf(right)}
            smaller_children.append(2 * node_id + int(right.imag < left.imag))
        if not smaller_children or depth == constraints.max_depth:
            break
        response = yield LevelRequest(splits, smaller_children, row_sample)
        hists = dict(zip(smaller_children, response.histograms))
        level = hists | {
            child ^ 1: level[child // 2] - hist for child, hist in hists.items()
        }
    values = np.zeros(max(nodes) + 1)
    values[list(nodes)] = [node.value for node in nodes.values()]
    return nodes, BinnedTree(splits, values)


def _find_best_split(
    histogram: np.ndarray, constraints: SplitConstraints, rng: np.random.Generator
) -> tuple[float, int, int]:
    """Return the best split in a random feature subset: (gain per row, feature, last left bin)."""
    num_features = math.ceil(constraints.feature_share * len(histogram))
    features = np.sort(rng.permutation(len(histogram))[:num_features])
    cum_sums = histogram[features].cumsum(axis=1)
    left = cum_sums[:, :-1]
    right = cum_sums[:, -1:] - cum_sums[:, :-1]
    mean_diff = left.real / np.maximum(left.imag, 1) - right.real / np.maximum(
        right.imag, 1
    )
    gains = left.imag * right.imag * (mean_diff / cum_sums[0, -1].imag) ** 2
    gains[np.minimum(left.imag, right.imag) < constraints.min_leaf_rows] = 0
    feature, split_bin = np.unravel_index(gains.argmax(), gains.shape)
    return float(gains[feature, split_bin]), int(features[feature]), int(split_bin)
