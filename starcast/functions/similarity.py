"""Business similarity metrics, rounded to nine decimals to keep rankings deterministic.

The correlations read the co-rating columns ``common_raters``, ``sum_x``, ``sum_y``, ``sum_xx``,
``sum_yy`` and ``sum_xy``. These sums are exact for whole- and half-star ratings.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from starcast.functions.numeric import MAX_STARS, round_to

# Variance below this fraction of the mean squared rating is floating-point error; treat it as zero.
EPSILON = 1e-12


def pearson() -> Column:
    """Compute Pearson correlation over common raters, or 0 if either side has zero variance."""
    return _correlation("0", "0")


def centered_cosine(mean_x: str, mean_y: str) -> Column:
    """Compute cosine similarity centered on the overall means in the named columns.

    Returns 0 if either centered vector has zero norm.
    """
    return _correlation(
        f"(sum_x - common_raters * {mean_x})", f"(sum_y - common_raters * {mean_y})"
    )


def mean_closeness(mean_x: str, mean_y: str) -> Column:
    """Compute the fallback for ``pearson`` when there are too few common raters.

    The score is 1 for equal means and decreases as they diverge.
    """
    return round_to(expr(f"({MAX_STARS}D - abs({mean_x} - {mean_y})) / {MAX_STARS}D"))


def mean_ratio(target_mean: str, neighbor_mean: str) -> Column:
    """Compute the asymmetric fallback for ``centered_cosine`` with too few common raters."""
    return round_to(expr(f"{target_mean} / {neighbor_mean}"))


def _correlation(sum_dev_x: str, sum_dev_y: str) -> Column:
    """Compute correlation around arbitrary centers, given each side's sum of deviations."""
    cov_xy = f"(common_raters * sum_xy - sum_x * sum_y + {sum_dev_x} * {sum_dev_y})"
    var_x = f"(common_raters * sum_xx - sum_x * sum_x + {sum_dev_x} * {sum_dev_x})"
    var_y = f"(common_raters * sum_yy - sum_y * sum_y + {sum_dev_y} * {sum_dev_y})"
    has_variance = (
        f"{var_x} > {EPSILON} * common_raters * sum_xx"
        f" AND {var_y} > {EPSILON} * common_raters * sum_yy"
    )
    return round_to(expr(f"if({has_variance}, {cov_xy} / sqrt({var_x} * {var_y}), 0D)"))
