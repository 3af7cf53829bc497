"""Data quality suites: lists of checks, defined in JSON or in code.

A suite file has the form ``{"expectations": [{"expectation_type": ..., "kwargs": {...}}]}``. Other
keys are ignored. Parsing never raises: an invalid suite or check is reported as a failed check.
"""

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from importlib import resources
from typing import Any, NoReturn

from pyspark.sql import SparkSession

from farelane.filesystem import Location

# Supported expectation types.
COLUMN_SET = "expect_table_columns_to_match_set"
NOT_NULL = "expect_column_values_to_not_be_null"
UNIQUE = "expect_column_values_to_be_unique"


@dataclass(frozen=True)
class Check:
    """A single expectation in a suite. An argument that is missing or of the wrong type is None."""

    kind: str | None
    column: str | None = None
    column_set: frozenset[str] | None = None

    def obstacle(self, columns: Sequence[str]) -> str | None:
        """Return an error message if this check cannot run on the given columns, otherwise None."""
        if self.kind == COLUMN_SET:
            return (
                "column_set must be a list of names"
                if self.column_set is None
                else None
            )
        if self.kind not in (NOT_NULL, UNIQUE):
            return f"unknown expectation_type {self.kind!r}"
        if self.column is None:
            return "column must be given as a name"
        return (
            None
            if self.column in columns
            else f"the table has no column {self.column!r}"
        )


@dataclass(frozen=True)
class Suite:
    """An ordered list of checks, or an error message if the suite could not be parsed."""

    checks: Sequence[Check] = ()
    error: str | None = None


def expect_table_columns_to_match_set(column_set: Iterable[str]) -> Check:
    """Expect the table to have exactly these columns, in any order."""
    return Check(COLUMN_SET, column_set=frozenset(column_set))


def expect_column_values_to_not_be_null(column: str) -> Check:
    """Expect the column to have no nulls. Empty strings do not count as null."""
    return Check(NOT_NULL, column)


def expect_column_values_to_be_unique(column: str) -> Check:
    """Expect unique values, ignoring nulls. Every row with a duplicated value is a violation."""
    return Check(UNIQUE, column)


def parse_suite(suite_json: str) -> Suite:
    """Parse a suite from a JSON string."""
    try:
        document = json.loads(suite_json, parse_constant=_reject_constant)
    except (ValueError, RecursionError) as error:
        return Suite(error=f"the suite is not JSON: {error}")
    expectations = _get_typed_field(document, "expectations", list)
    if expectations is None:
        return Suite(error="the suite has no list of expectations")
    return Suite(tuple(_parse_check(expectation) for expectation in expectations))


def default_suite() -> Suite:
    """Return the 15 checks in ``default_suite.json``, which must pass before publishing."""
    return parse_suite(
        resources.files(__package__).joinpath("default_suite.json").read_text()
    )


def load_suite(spark: SparkSession, path: str | None = None) -> Suite:
    """Load a suite from any filesystem Spark can access, or the default if no path is given."""
    return (
        default_suite()
        if path is None
        else parse_suite(Location(spark, path).read_text())
    )


def _parse_check(expectation: Any) -> Check:
    kwargs = _get_typed_field(expectation, "kwargs", dict)
    column_names = _get_typed_field(kwargs, "column_set", list)
    all_strings = column_names is not None and all(
        isinstance(name, str) for name in column_names
    )
    return Check(
        kind=_name(expectation, "expectation_type"),
        column=_name(kwargs, "column"),
        column_set=frozenset(column_names) if all_strings else None,
    )


def _get_typed_field(container: Any, name: str, expected_type: type) -> Any:
    value = container.get(name) if isinstance(container, dict) else None
    return value if isinstance(value, expected_type) else None


def _name(container: Any, key: str) -> str | None:
    """Get a string field, replacing lone surrogates, which JSON allows but reports cannot store."""
    value = _get_typed_field(container, key, str)
    return value and value.encode(errors="replace").decode()


def _reject_constant(name: str) -> NoReturn:
    raise ValueError(f"{name} is not a JSON value")
