import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from farelane.frames import create_small_df
from farelane.quality import queries, suites
from farelane.quality.suites import (
    COLUMN_SET,
    NOT_NULL,
    UNIQUE,
    Suite,
    default_suite,
    parse_suite,
)
from farelane.quality.validation import run_suite, validate_table
from farelane.schema import TRIP_COLUMNS
from farelane.sources.tables import save_table
from tests.builders import read_dataset, make_trip, make_trip_df


def failures(df, suite=None):
    suite_result = run_suite(df, suite or default_suite())
    return {
        result.check_index: result.unexpected_count for result in suite_result.failures
    }


def make_suite_json(*expectations):
    return json.dumps({"expectations": expectations})


def test_default_suite_checks_column_set_nulls_and_key_uniqueness():
    assert list(default_suite().checks) == [
        suites.expect_table_columns_to_match_set(TRIP_COLUMNS),
        *map(suites.expect_column_values_to_not_be_null, TRIP_COLUMNS),
        suites.expect_column_values_to_be_unique("key"),
    ]


def test_column_set_check_requires_exact_names_in_any_order(spark):
    trips_df = make_trip_df(spark, [make_trip("a", "")])
    assert failures(trips_df.select(*reversed(TRIP_COLUMNS))) == {}
    assert failures(trips_df.withColumn("tip", F.lit(1))) == {0: 1}
    assert failures(trips_df.withColumnRenamed("hour", "Hour")) == {0: 2, 12: None}


def test_unique_check_counts_all_duplicate_rows_and_ignores_nulls(spark):
    keys = ["a", "a", "a", "A", "", "", None, None]
    trips_df = make_trip_df(spark, [{**make_trip("x"), "key": key} for key in keys])
    assert failures(trips_df) == {1: 2, 14: 5}


def test_checks_support_special_column_names_and_numeric_types(spark):
    df = create_small_df(spark, [(1, 1.5), (1, None)], "`a.b` int, `c``d` double")
    checks = [suites.Check(UNIQUE, "a.b"), suites.Check(NOT_NULL, "c`d")]
    assert failures(df, Suite(checks)) == {0: 2, 1: 1}


def test_invalid_checks_fail_without_aborting_suite(spark):
    suite_json = make_suite_json(
        {"expectation_type": "expect_miracles", "kwargs": {"column": "key"}},
        {"expectation_type": UNIQUE},
        {"expectation_type": UNIQUE, "kwargs": {"column": 7}},
        {"expectation_type": COLUMN_SET, "kwargs": {"column_set": "key"}},
        "not a check",
        {"expectation_type": NOT_NULL, "kwargs": {"column": "key"}},
    )
    results = run_suite(
        make_trip_df(spark, [make_trip("a")]), parse_suite(suite_json)
    ).results
    assert [(r.success, r.element_count, r.error is None) for r in results] == [
        *[(False, None, False)] * 5,
        (True, 1, True),
    ]


@pytest.mark.parametrize(
    "text", ["", "[]", '{"expectations": {}}', '{"expectations": [NaN]}']
)
def test_malformed_suite_reports_suite_level_failure(spark, text):
    assert failures(make_trip_df(spark, []), parse_suite(text)) == {-1: None}


def test_empty_suite_passes(spark):
    suite_result = run_suite(
        make_trip_df(spark, [make_trip("a")]), parse_suite(make_suite_json())
    )
    assert suite_result.success and not suite_result.results


def test_validate_table_uses_suite_file(spark, table, tmp_path):
    save_table(make_trip_df(spark, [make_trip("a"), make_trip("b")]), table)
    path = tmp_path / "suite.json"
    path.write_text(
        make_suite_json({"expectation_type": UNIQUE, "kwargs": {"column": "hour"}})
    )
    assert validate_table(spark, table)
    assert not validate_table(spark, table, str(path))


def test_user_suite_counts_match_python_reference(spark, sample_data):
    staged = read_dataset(sample_data, "staged_trips")

    def compute_counts(kind, kwargs):
        if kind == COLUMN_SET and "column_set" in kwargs:
            return len(TRIP_COLUMNS), len(set(kwargs["column_set"]) ^ set(TRIP_COLUMNS))
        if kind not in (NOT_NULL, UNIQUE) or kwargs.get("column") not in TRIP_COLUMNS:
            return None, None
        counts = Counter(row[kwargs["column"]] for row in staged)
        nulls = counts.pop(None, 0)
        return len(staged), (
            nulls if kind == NOT_NULL else sum(n for n in counts.values() if n > 1)
        )

    expected = {}
    for name, suite_json in (
        row.values() for row in read_dataset(sample_data, "quality_suites")
    ):
        try:
            for index, entry in enumerate(json.loads(suite_json)["expectations"]):
                expected[name, index] = compute_counts(
                    entry["expectation_type"], entry["kwargs"]
                )
        except json.JSONDecodeError:
            expected[name, -1] = (None, None)

    report = queries.run_quality_suites(spark, sample_data).collect()
    assert {
        row[:2]: (row.element_count, row.unexpected_count) for row in report
    } == expected
    assert all(row.success == (row.unexpected_count == 0) for row in report)
    assert all((row.error is None) == (row.element_count is not None) for row in report)
