"""Transformations that parse messages into lines and trip rows, for both batch and streaming."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.functions.lines import extract_record
from farelane.functions.wire import decode_payload
from farelane.operators.readings import with_pushdown_barrier, with_non_null_columns
from farelane.schema import RAW_FIELDS


def filter_topics(messages: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Filter messages to the given topics, using an exact, case-sensitive match."""
    return messages.filter(F.col("topic").isin(list(topics)))


def select_payloads(messages: DataFrame) -> DataFrame:
    """Select each message's ``value`` as a string, or null if it is not valid UTF-8."""
    return messages.select(
        F.try_validate_utf8(F.col("value").cast("string")).alias("value")
    )


def unwrap_messages(messages: DataFrame) -> DataFrame:
    """Replace ``value`` with the decoded ``line``, which is null if decoding fails."""
    return with_pushdown_barrier(messages, line=decode_payload(F.col("value"))).drop(
        "value"
    )


def split_fields(
    lines: DataFrame,
    names: Sequence[str] = RAW_FIELDS,
    sep: str = ",",
    column: str = "line",
) -> DataFrame:
    """Replace a delimited string column with its fields, without quote handling or trimming.

    Missing fields are null, empty fields stay empty and extra fields are ignored.
    """
    tokens = F.split(column, re.escape(sep), len(names) + 1)
    fields = {name: F.get("_pieces", position) for position, name in enumerate(names)}
    return (
        with_pushdown_barrier(lines, _pieces=tokens)
        .drop(column)
        .withColumns(fields)
        .drop("_pieces")
    )


def with_calendar_keys(df: DataFrame, column: str = "pickup_datetime") -> DataFrame:
    """Add year, month and date columns as prefixes of a timestamp string, without validation."""
    prefix_lengths = {"pickup_year": 4, "pickup_year_month": 7, "pickup_date": 10}
    return df.withColumns(
        {name: F.substring(column, 1, n) for name, n in prefix_lengths.items()}
    )


def with_hour_keys(df: DataFrame, column: str = "pickup_datetime") -> DataFrame:
    """Add ``hour``, the substring before the first colon, and ``pickup_hour``, its second token."""
    with_hour = df.withColumn("hour", F.substring_index(column, ":", 1))
    return with_hour.withColumn("pickup_hour", F.get(F.split("hour", " ", 3), 1))


def parse_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """Parse a line or record column, replacing it with the thirteen trip columns."""
    return with_hour_keys(with_calendar_keys(split_fields(lines, column=column)))


def parse_records(records: DataFrame) -> DataFrame:
    """Parse ``record``, replacing it with the thirteen trip columns."""
    return parse_lines(records, "record")


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a null in any column: headers, short lines and timestamps without an hour."""
    return df.dropna(how="any")


def deduplicate(df: DataFrame) -> DataFrame:
    """Drop exact duplicates. Rows that share a key but differ in other columns are all kept."""
    return df.distinct()


def clean_rows(df: DataFrame) -> DataFrame:
    """Drop incomplete rows and deduplicate the rest."""
    return deduplicate(drop_incomplete(df))


def line_records(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with its extracted ``record``, dropping lines without a complete trip."""
    return with_non_null_columns(lines, record=extract_record(F.col("line"))).drop(
        "line"
    )


def message_records(messages: DataFrame, *keep: str) -> DataFrame:
    """Return the ``record`` and the ``keep`` columns of each message with a complete trip."""
    return line_records(unwrap_messages(messages.select("value", *keep)))


def trips_from_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into clean trips, deduplicating first to shuffle one column instead of thirteen."""
    return parse_records(deduplicate(line_records(lines.select("line"))))
