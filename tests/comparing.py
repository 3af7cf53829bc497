"""Helpers for comparing query results regardless of row order."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb

from farelane.sources.archive import DATASETS, dataset_path


def collect_rows(df):
    """Collect a DataFrame as a list of dicts, with timestamps in UTC."""
    return [_convert_timestamps_to_utc(row) for row in df.toArrow().to_pylist()]


def run_duckdb_query(sql, data_dir):
    with duckdb.connect() as conn:
        for name in DATASETS:
            conn.read_parquet(dataset_path(data_dir, name)).create_view(name)
        result = conn.sql(sql)
        return [
            _convert_timestamps_to_utc(dict(zip(result.columns, row, strict=True)))
            for row in result.fetchall()
        ]


def assert_same_rows(actual, expected):
    """Assert that column order and values match, comparing doubles to nine significant digits."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert list(actual_row) == list(expected_row)
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} != {expected_row}"


def get_parquet_mtimes(root):
    """Map each Parquet file under ``root`` to its modification time."""
    return {
        path: path.stat().st_mtime_ns for path in Path(root).rglob("part-*.parquet")
    }


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _convert_timestamps_to_utc(row):
    def to_utc(value):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)

    return {k: to_utc(v) if isinstance(v, datetime) else v for k, v in row.items()}


def _sort_key(row):
    return [
        f"{value:.6e}" if isinstance(value, float) else repr(value)
        for value in row.values()
    ]


def _values_match(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b
