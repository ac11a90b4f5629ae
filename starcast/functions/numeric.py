"""Numeric column expressions for ratings and predictions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, signum, sqrt, when

MIN_STARS = 1.0
MAX_STARS = 5.0


def on_star_scale(stars: Column) -> Column:
    """Check whether a rating is in [1, 5]. Return false for NaN and null for null."""
    return stars.between(MIN_STARS, MAX_STARS)


def clamp_stars(stars: Column) -> Column:
    """Clamp a rating to [1, 5], preserving nulls."""
    return (
        when(stars < MIN_STARS, MIN_STARS)
        .when(stars > MAX_STARS, MAX_STARS)
        .otherwise(stars)
    )


def finite(value: Column) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    number = value.cast("double")
    return when(F.abs(number) < float("inf"), number)


def round_to(value: Column, decimals: int = 9) -> Column:
    """Round half away from zero. Intended for values of similar magnitude to star ratings.

    The built-in ``round`` converts every value to a decimal string, which is too slow for
    business-pair tables.
    """
    scale = 10.0**decimals
    return (value * scale + signum(value) * 0.5).cast("long") / scale


def blend(first: Column, second: Column, weight: Column | float = 0.5) -> Column:
    """Return the weighted average of two predictions, with ``weight`` applied to the first."""
    return first * weight + second * (1 - weight)


def rmse(prediction: Column, label_col: str = "stars") -> Column:
    """Return an aggregate expression for root mean squared error (null for empty input)."""
    return sqrt(avg(F.pow(prediction - col(label_col), 2)))
