"""Strict parsing of strings to numbers and dates. Invalid input returns null."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import datediff, lit, when

SECONDS_PER_DAY = 86_400

_NUMERAL = r"\A-?[0-9]+(\.[0-9]+)?\z"
_STARS = r"\A *[0-9]+(\.[0-9]+)? *\z"
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def numeral(text: Column) -> Column:
    """Parse ASCII digits with an optional minus sign and fractional part as a double."""
    return when(text.rlike(_NUMERAL), text.try_cast("double"))


def stars_numeral(text: Column) -> Column:
    """Parse a CSV stars field as an unsigned number, allowing leading and trailing spaces."""
    return when(text.rlike(_STARS), text.try_cast("double"))


def flag_or_numeral(text: Column) -> Column:
    """Map the exact strings "True" and "False" to 1 and 0; parse anything else as a number."""
    return when(text == "True", 1.0).when(text == "False", 0.0).otherwise(numeral(text))


def iso_date(text: Column) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def seconds_until(start: Column, as_of: date) -> Column:
    """Return the number of seconds from the ``start`` date to ``as_of``.

    Counts whole days, so the result is independent of time of day and time zone.
    """
    return (
        datediff(lit(as_of.isoformat()).cast("date"), start).cast("double")
        * SECONDS_PER_DAY
    )
