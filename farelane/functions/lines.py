"""Expressions that validate a raw trip line and extract its fields without splitting it.

A *record* is the first eight fields of a line whose parsed row is complete. Two lines parse to
the same trip if and only if their records are equal, so one short string can replace all
thirteen columns in shuffles and in streaming state.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelane.schema import HEADER, RAW_FIELDS

# Eight fields. The third needs a space before any colon so that the pickup hour can be parsed.
_RECORD_PATTERN = r"\A[^,]*,[^,]*,[^,: ]* [^,]*(?:,[^,]*){5}"
_EIGHT_FIELDS_PATTERN = r"\A(?:[^,]*,){7}"


def extract_record(line: Column) -> Column:
    """Return a line's record, or null if the line does not contain a complete trip."""
    return F.regexp_substr(line, F.lit(_RECORD_PATTERN))


def field(line: Column, name: str) -> Column:
    """Extract one raw field from a record, or from a line that is known to be complete."""
    return F.substring_index(
        F.substring_index(line, ",", RAW_FIELDS.index(name) + 1), ",", -1
    )


def rejection_reason(line: Column) -> Column:
    """Return ``header``, ``too_few_fields`` or ``no_hour`` for a rejected line, otherwise null."""
    return (
        F.when(line.rlike(_RECORD_PATTERN), None)
        .when(line == HEADER, "header")
        .when(line.rlike(_EIGHT_FIELDS_PATTERN), "no_hour")
        .otherwise("too_few_fields")
    )
