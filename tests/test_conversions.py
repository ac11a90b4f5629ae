"""Tests for strict text and JSON conversions. The malformed values are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from starcast.functions import numeric, text_values
from tests.support import numbered

NAN, INF = float("nan"), float("inf")


def apply_conversion(spark, convert, values, dtype):
    """Apply a column function to literals cast to ``dtype`` and return the results."""
    return list(
        spark.range(1).select(*(convert(lit(v).cast(dtype)) for v in values)).first()
    )


@pytest.mark.parametrize(
    "convert, accepted, refused",
    [
        (
            text_values.numeral,
            {"7": 7.0, "-2.50": -2.5},
            ["", " 3", "3\n", "1e2", "+1", "٤", ".5"],
        ),
        (
            text_values.stars_numeral,
            {" 4.0 ": 4.0, "04": 4.0},
            ["-3", "\t4", "4.", "NaN", "4d"],
        ),
        (
            text_values.flag_or_numeral,
            {"True": 1.0, "False": 0.0, "2": 2.0},
            ["true", "True "],
        ),
        (
            text_values.iso_date,
            {"2020-02-29": date(2020, 2, 29)},
            ["2021-02-29", "2016-3-7", "2013-06-09 17:42:05", "0000-01-01"],
        ),
    ],
)
def test_parses_only_strictly_valid_text(spark, convert, accepted, refused):
    expected = {**accepted, **dict.fromkeys([*refused, None])}
    assert apply_conversion(spark, convert, expected, "string") == list(
        expected.values()
    )


@pytest.mark.parametrize(
    "convert, expected",
    [
        (numeric.clamp_stars, {0.2: 1.0, 3.3: 3.3, 5.8: 5.0, None: None}),
        (
            numeric.on_star_scale,
            {1.0: True, 5.0: True, 0.99: False, NAN: False, None: None},
        ),
        (numeric.finite, {-2.0: -2.0, NAN: None, INF: None, -INF: None}),
        (
            numeric.round_to,
            {2 / 3: 0.666666667, -2 / 3: -0.666666667, 4e-10: 0.0, None: None},
        ),
    ],
)
def test_numeric_column_functions(spark, convert, expected):
    assert apply_conversion(spark, convert, expected, "double") == list(
        expected.values()
    )


def test_age_counts_whole_days_across_dst_transition(spark):
    def compute_age_seconds(date_col):
        return text_values.seconds_until(date_col, date(2025, 1, 1))

    assert apply_conversion(
        spark, compute_age_seconds, ["2024-07-01", "2025-01-03"], "date"
    ) == [184 * 86_400, -172_800]
