"""Weighted MinHash signatures for sparse sets, using the DartMinHash algorithm.

See Christiani, "DartMinHash: fast sketching for weighted sets", 2020. Each element has a
weight-rank plane, shared by all sets, with one pseudo-random point (a dart) per unit area. A dart
hits a set if it lies below that element's weight in the set. Each dart hashes to one signature
slot, which stores the lowest-ranked hit. The probability that two sets match in a slot equals their
weighted Jaccard similarity.
"""

import math
from collections.abc import Iterator

import numpy as np

from starcast.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    segment_ids,
    slices_by_size,
    concat_ranges,
)

_DART_BATCH_SIZE = 1 << 16
_UINT32_SCALE = 2.0**-32
# CDF of the Poisson distribution with mean 1, scaled to 32 bits.
_POISSON_CDF = np.cumsum(
    [2**32 / math.e / math.factorial(n) for n in range(12)]
).astype(np.uint64)


def compute_signatures(
    elements: np.ndarray, weights: np.ndarray, offsets: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return a row of ``num_hashes`` hashes per set, or all zeros for a set with no weight.

    Set ``i`` holds the distinct 64-bit ``elements[offsets[i]:offsets[i + 1]]`` and their ``weights``.
    """
    counts = np.diff(offsets)
    total_weights = np.bincount(segment_ids(counts), weights, len(counts))
    signatures = np.zeros((len(counts), num_hashes), np.uint64)
    min_ranks = np.full((len(counts), num_hashes), np.inf)
    # Enough hits to fill every slot for most sets. The rest are retried, doubling the hits each time.
    target_hits = num_hashes * (math.log(num_hashes) + 2)
    pending = np.flatnonzero(total_weights > 0)
    while len(pending):
        for batch in slices_by_size(
            counts[pending] + int(target_hits), _DART_BATCH_SIZE
        ):
            set_ids = np.repeat(pending[batch], counts[pending[batch]])
            indices = concat_ranges(offsets[pending[batch]], counts[pending[batch]])
            for idx, rank, dart in _generate_darts(
                elements[indices],
                weights[indices],
                target_hits / total_weights[set_ids],
            ):
                slot = set_ids[idx] * num_hashes + (
                    dart % np.uint64(num_hashes)
                ).astype(np.int64)
                np.minimum.at(min_ranks.reshape(-1), slot, rank)
                is_min = rank == min_ranks.reshape(-1)[slot]
                signatures.reshape(-1)[slot[is_min]] = dart[is_min]
        pending = pending[np.isinf(min_ranks[pending]).any(axis=1)]
        target_hits *= 2
    return signatures


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the element indices, ranks and hashes of darts below the weights and rank limits.

    Regions double in size along both axes. Each is divided into unit-area cells, shaped so that any
    rectangle anchored at the origin intersects few cells beyond those it fully covers.
    """
    for weight_level in range(math.ceil(math.log2(1 + weights.max())) or 1):
        min_weight = 2.0**weight_level - 1
        candidates = np.flatnonzero(weights > min_weight)
        for rank_level in range(
            math.ceil(math.log2(1 + rank_limits[candidates].max(initial=0))) or 1
        ):
            min_rank = 2.0**rank_level - 1
            active = candidates[rank_limits[candidates] > min_rank]
            cell_width = 2.0 ** (weight_level - rank_level)
            widths = np.minimum(
                (weights[active] - min_weight) / cell_width, 2.0**rank_level
            )
            heights = np.minimum(
                (rank_limits[active] - min_rank) * cell_width, 2.0**weight_level
            )
            seeds = mix64(
                elements[active] + np.uint64(weight_level << 48 | rank_level << 32)
            )
            rect_ids, y, darts = _darts_in_rectangles(seeds, widths, heights)
            yield active[rect_ids], min_rank + y / cell_width, darts


def _darts_in_rectangles(
    seeds: np.ndarray, widths: np.ndarray, heights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (rectangle index, y, hash) for darts inside rectangles on seeded unit-cell grids."""
    row_counts = np.ceil(heights).astype(np.int64)
    cell_counts = np.ceil(widths).astype(np.int64) * row_counts
    rect_ids = segment_ids(cell_counts)
    column, row = np.divmod(concat_ranges(0, cell_counts), row_counts[rect_ids])
    cell_hashes = mix64(
        seeds[rect_ids] + (column << 32 | row).view(np.uint64) * GOLDEN_GAMMA
    )

    dart_counts = np.searchsorted(_POISSON_CDF, cell_hashes >> np.uint64(32))
    cell_ids = segment_ids(dart_counts)
    darts = mix64(
        cell_hashes[cell_ids]
        + concat_ranges(1, dart_counts).view(np.uint64) * GOLDEN_GAMMA
    )
    local_coords = mix64(darts).view("<u4").reshape(-1, 2) * _UINT32_SCALE
    rect_ids = rect_ids[cell_ids]
    y = row[cell_ids] + local_coords[:, 1]
    x = column[cell_ids] + local_coords[:, 0]
    hits = np.flatnonzero((x < widths[rect_ids]) & (y < heights[rect_ids]))
    return rect_ids[hits], y[hits], darts[hits]
