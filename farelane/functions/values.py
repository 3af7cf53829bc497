"""Strict parsers for trip string columns. Invalid input yields null and never raises an error."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(19,4)"
AMOUNT_LIMIT = 1e14

# Spark's casts alone would also accept NaN, hexadecimal, type suffixes and non-ASCII digits.
_DECIMAL_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)"
_SMALL_NUMBER_PATTERN = r"\A\d{1,14}+(?:\.\d*+)?+\z"
_NUMBER_PATTERN = rf"\A\s*+{_DECIMAL_PATTERN}(?:[eE][+-]?+\d++)?+\s*+\z"


def parse_amount(text: Column) -> Column:
    """Parse a number of magnitude below 10^14 to four decimals, rounding half away from zero.

    Amounts are decimals so that their sums do not depend on row order.
    """
    rounded = text.try_cast(AMOUNT_TYPE)
    magnitude = F.abs(text.try_cast("double"))
    # Only a number with leading nines can be below the limit and still round up to it.
    in_range = (magnitude < AMOUNT_LIMIT) | (
        (magnitude == AMOUNT_LIMIT) & text.rlike(r"\A[^1-9]*+9")
    )
    # Short-circuit tiny values to zero: rescaling 1e-999999999 would take a billion digits.
    validated = F.when(magnitude < 1e-5, F.lit(0).cast(AMOUNT_TYPE)).when(
        in_range, rounded
    )
    return F.when(text.rlike(_SMALL_NUMBER_PATTERN), rounded).when(
        text.rlike(_NUMBER_PATTERN), validated
    )


def fare() -> Column:
    """Return a trip's fare, or null if its ``fare_amount`` is not numeric."""
    return parse_amount(F.col("fare_amount"))


def is_numeric(text: Column) -> Column:
    """Return whether a string is a decimal number of magnitude below 10^14."""
    return parse_amount(text).isNotNull()


def number(text: Column) -> Column:
    """Parse a decimal number of any magnitude to the nearest double."""
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def parse_unsigned_int(text: Column) -> Column:
    """Parse a string consisting solely of one to nine ASCII digits as an integer."""
    return F.when(text.rlike(r"\A\d{1,9}\z"), text.try_cast("int"))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, in the given order."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
