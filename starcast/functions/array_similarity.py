"""NumPy versions of the ``similarity`` metrics for use inside tasks, with bit-identical results.

``sums`` has one column per business pair and the rows ``common_raters``, ``sum_x``, ``sum_y``,
``sum_xx``, ``sum_yy`` and ``sum_xy``.
"""

import numpy as np

from starcast.functions.numeric import MAX_STARS
from starcast.functions.similarity import EPSILON

Means = np.ndarray | float


def terms(x: np.ndarray | float, y: np.ndarray) -> np.ndarray:
    """Return each common rater's contribution to ``sums``, given ratings ``x`` and ``y``."""
    return np.stack(np.broadcast_arrays(1.0, x, y, x * x, y * y, x * y))


def pearson(sums: np.ndarray) -> np.ndarray:
    """Compute Pearson correlation over common raters, or 0 if either side has zero variance."""
    return _correlation(sums, 0.0, 0.0)


def centered_cosine(sums: np.ndarray, mean_x: Means, mean_y: Means) -> np.ndarray:
    """Compute cosine similarity centered on the overall means, or 0 if either norm is zero."""
    common_raters, sum_x, sum_y = sums[:3]
    return _correlation(
        sums, sum_x - common_raters * mean_x, sum_y - common_raters * mean_y
    )


def mean_closeness(mean_x: Means, mean_y: Means) -> np.ndarray:
    """Compute the fallback for ``pearson`` when there are too few common raters."""
    return _round_similarity((MAX_STARS - np.abs(mean_x - mean_y)) / MAX_STARS)


def mean_ratio(target_mean: Means, neighbor_mean: Means) -> np.ndarray:
    """Compute the fallback for ``centered_cosine`` when there are too few common raters."""
    return _round_similarity(target_mean / neighbor_mean)


def _correlation(sums: np.ndarray, sum_dev_x: Means, sum_dev_y: Means) -> np.ndarray:
    common_raters, sum_x, sum_y, sum_xx, sum_yy, sum_xy = sums
    cov_xy = common_raters * sum_xy - sum_x * sum_y + sum_dev_x * sum_dev_y
    var_x = common_raters * sum_xx - sum_x * sum_x + sum_dev_x * sum_dev_x
    var_y = common_raters * sum_yy - sum_y * sum_y + sum_dev_y * sum_dev_y
    tolerance = EPSILON * common_raters
    has_variance = (var_x > tolerance * sum_xx) & (var_y > tolerance * sum_yy)
    return _round_similarity(
        cov_xy / np.sqrt(np.where(has_variance, var_x * var_y, np.inf))
    )


def _round_similarity(values: np.ndarray) -> np.ndarray:
    return (values * 1e9 + np.sign(values) * 0.5).astype(np.int64) / 1e9
