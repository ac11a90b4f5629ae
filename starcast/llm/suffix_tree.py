"""Find maximal repeats in one subtree of a sparse word-level suffix tree.

The subtree is represented as a suffix array and a longest common prefix (LCP) array. Each internal
node corresponds to an LCP interval, and its path label is a right-maximal repeat. Extending it to
the left for as long as two of its suffixes match gives a maximal repeat.
"""

from collections.abc import Iterator

import numpy as np

_END_SENTINEL = -1


def find_maximal_repeats(
    words: np.ndarray,
    bounds: np.ndarray,
    anchors: np.ndarray,
    min_depth: int,
    min_words: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of repeated words before each anchor and from the anchor onward.

    Excerpt ``i`` is ``words[bounds[i]:bounds[i + 1]]`` and its suffix starts at ``anchors[i]``. A
    repeat must be aligned on two anchors and span at least ``min_words`` words, with at least
    ``min_depth`` of them from the anchor onward.
    """
    right_labels = _labels(
        words, anchors, bounds[1:] - anchors, np.arange(min_words + 1)
    )
    left_labels = _labels(
        words, anchors - 1, anchors - bounds[:-1], -np.arange(min_words)
    )
    suffix_array = _argsort_labels(right_labels)
    lcp = _common_prefix_length(
        right_labels[suffix_array[:-1]], right_labels[suffix_array[1:]]
    )
    left_ranks = np.argsort(_argsort_labels(left_labels))

    words_before, words_after = np.zeros((2, len(anchors)), np.int64)
    for depth, nodes, leaf_idx in _nodes_by_depth(lcp, min_depth):
        # Sort each node's leaves by left context so that the longest left matches are adjacent.
        leaves = suffix_array[leaf_idx][
            np.lexsort((left_ranks[suffix_array[leaf_idx]], nodes))
        ]
        same_node = nodes[:-1] == nodes[1:]
        first = leaves[:-1][same_node]
        second = leaves[1:][same_node]
        extension = _common_prefix_length(left_labels[first], left_labels[second])
        is_long_enough = extension + depth >= min_words
        for occurrence in (first[is_long_enough], second[is_long_enough]):
            words_before[occurrence] = np.maximum(
                words_before[occurrence], extension[is_long_enough]
            )
            words_after[occurrence] = depth
    return words_before, words_after


def _nodes_by_depth(
    lcp: np.ndarray, min_depth: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (depth, node id per leaf, leaf positions) for internal nodes, by increasing depth."""
    for depth in np.unique(lcp[lcp >= min_depth]).tolist():
        intervals = np.append(0, np.cumsum(lcp < depth))
        is_branching = np.zeros(intervals[-1] + 1, bool)
        is_branching[intervals[1:][lcp == depth]] = True
        leaf_idx = np.flatnonzero(is_branching[intervals])
        yield depth, intervals[leaf_idx], leaf_idx


def _labels(
    words: np.ndarray, starts: np.ndarray, lengths: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    labels = words.take(starts[:, None] + offsets, mode="clip")
    labels[np.arange(len(offsets)) >= lengths[:, None]] = _END_SENTINEL
    return labels


def _argsort_labels(labels: np.ndarray) -> np.ndarray:
    return np.argsort(labels.view(f"V{labels.strides[0]}").ravel())


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.argmax((first != second) | (first == _END_SENTINEL), axis=1)
