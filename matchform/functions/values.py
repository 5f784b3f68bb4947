"""Parse dates and numbers in the feeds' formats. Unparseable values become null."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FIRST_DATE = r"\A *[0-9]{1,2}/[0-9]{1,2}/((?!0000)[0-9]{4}|[0-9]{2}) *\z"
DECIMAL_NUMBER = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"

# Two-digit years at or above this value are interpreted as 19xx.
TWO_DIGIT_YEAR_PIVOT = "69"

# Differences within this tolerance come from floating-point summation order, not from the data.
FLOAT_TOLERANCE = 1e-12


def parse_day_first(text: Column) -> Column:
    """Parse a day-first date: `5/8/2022`, `05/08/2022` and `05/08/22` are all 5 August 2022."""
    trimmed = F.trim(text)
    day = F.substring_index(trimmed, "/", 1)
    month = F.substring_index(F.substring_index(trimmed, "/", 2), "/", -1)
    year = F.substring_index(trimmed, "/", -1)
    century = F.when(year >= TWO_DIGIT_YEAR_PIVOT, "19").otherwise("20")
    iso_date = F.concat_ws("-", F.lpad(year, 4, century), month, day)
    return F.when(text.rlike(DAY_FIRST_DATE), iso_date.try_cast("date"))


def parse_price(text: Column) -> Column:
    """Parse a finite decimal number. A plain cast would also accept `2d` and `NaN`."""
    return F.when(text.rlike(DECIMAL_NUMBER), finite_or_null(text.try_cast("double")))


def match_day(kickoff: Column) -> Column:
    """Return the calendar date of a local kickoff time."""
    return kickoff.cast("date")


def is_finite(value: Column) -> Column:
    """Return whether the value is finite. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null so they do not propagate into averages."""
    return F.when(is_finite(value), value)


def non_negative_or_null(value: Column) -> Column:
    """Replace negative and non-finite values with null. Feeds use -1 or NaN for unknown values."""
    return F.when((value >= 0) & (value < math.inf), value)


def subtract_with_tolerance(left: Column, right: Column) -> Column:
    """Return `left - right`, or exactly zero if the difference is within `FLOAT_TOLERANCE`."""
    diff = left - right
    return F.when(F.abs(diff) <= FLOAT_TOLERANCE, 0.0).otherwise(diff)
