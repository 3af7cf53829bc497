"""Table validation against data quality suites.

Regardless of the number of checks and suites, all null checks share a single scan, and each column
with a uniqueness check is aggregated once.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from farelane.frames import create_small_df, union_by_name
from farelane.quality.suites import (
    COLUMN_SET,
    NOT_NULL,
    UNIQUE,
    Check,
    Suite,
    load_suite,
)
from farelane.sources.tables import read_table

REPORT_SCHEMA = (
    "check_index bigint, expectation_type string, column_name string, success boolean, "
    "element_count bigint, unexpected_count bigint, error string"
)


@dataclass(frozen=True)
class ValidationResult:
    """The result of running a suite on a table, with one :data:`REPORT_SCHEMA` row per check."""

    results: Sequence[Row]

    @property
    def failures(self) -> list[Row]:
        return [result for result in self.results if not result.success]

    @property
    def success(self) -> bool:
        return not self.failures

    def __bool__(self) -> bool:
        return self.success

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return create_small_df(spark, self.results, REPORT_SCHEMA)


def validate(df: DataFrame, suite: Suite, by: Sequence[str] = ()) -> DataFrame:
    """Return the result of each check in a suite, for the whole table or per ``by`` group.

    A check that cannot run fails with a message in ``error`` and does not stop the others.
    """
    return validate_suites(df, {"": suite}, by).drop("suite_name")


def validate_suites(
    df: DataFrame, suites: Mapping[str, Suite], by: Sequence[str] = ()
) -> DataFrame:
    """Validate against multiple named suites. An unparsable suite gets a failed row at index -1."""
    result_type = f"struct<suite_name string, {REPORT_SCHEMA}>"
    results = [
        F.struct(*map(F.lit, (name, *result))).cast(result_type)
        for name, suite in suites.items()
        for result in _iter_check_results(suite, df.columns)
    ]
    checks = (check for suite in suites.values() for check in suite.checks)
    report = F.inline(F.array(*results).cast(f"array<{result_type}>"))
    return _count_violations(df, checks, by).select(*by, report)


def run_suite(df: DataFrame, suite: Suite) -> ValidationResult:
    """Run a suite and collect its results to the driver."""
    return ValidationResult(validate(df, suite).collect())


def validate_table(
    spark: SparkSession, table: str, suite_path: str | None = None
) -> ValidationResult:
    """Validate a catalog table against a suite file, or against the default suite."""
    return run_suite(read_table(spark, table), load_suite(spark, suite_path))


def _count_violations(
    df: DataFrame, checks: Iterable[Check], by: Sequence[str]
) -> DataFrame:
    """Return each group's row count (``_rows``) and one violation count per column check."""
    runnable_checks = [check for check in checks if check.obstacle(df.columns) is None]

    def get_columns(check_type: str) -> dict[str, Column]:
        return {
            _violation_column_name(check, df.columns): F.col(
                "`" + check.column.replace("`", "``") + "`"
            )
            for check in runnable_checks
            if check.kind == check_type
        }

    null_counts = [
        F.count_if(col.isNull()).alias(name)
        for name, col in get_columns(NOT_NULL).items()
    ]
    aggregates = [df.groupBy(*by).agg(F.count("*").alias("_rows"), *null_counts)]
    for name, col in get_columns(UNIQUE).items():
        value_counts = df.groupBy(*by, col.alias("_value")).agg(
            F.count(col).alias("_copies")
        )
        duplicates = value_counts.filter(F.col("_copies") > 1)
        aggregates.append(duplicates.groupBy(*by).agg(F.sum("_copies").alias(name)))

    counts = union_by_name(*aggregates)
    count_columns = counts.drop(*by).columns
    return (
        counts.groupBy(*by)
        .agg(*(F.sum(name).alias(name) for name in count_columns))
        .fillna(0, count_columns)
    )


def _violation_column_name(check: Check, columns: Sequence[str]) -> str:
    return f"_{check.kind}_{columns.index(check.column)}"


def _iter_check_results(suite: Suite, columns: Sequence[str]) -> Iterator[tuple]:
    """Yield report rows as tuples of literals and expressions over the violation counts."""
    if suite.error is not None:
        yield -1, None, None, False, None, None, suite.error
    for index, check in enumerate(suite.checks):
        error = check.obstacle(columns)
        if error is not None:
            element_count, unexpected_count = None, None
        elif check.kind == COLUMN_SET:
            element_count = len(columns)
            unexpected_count = len(check.column_set.symmetric_difference(columns))
        else:
            element_count = F.col("_rows")
            unexpected_count = F.col(_violation_column_name(check, columns))
        yield index, check.kind, check.column, unexpected_count == 0, element_count, unexpected_count, error
