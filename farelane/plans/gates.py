"""Data quality gates that publish only validated trips to the reports.

Each gate reads a single table snapshot, so the reports reflect exactly the validated rows.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.operators.months import MonthSet
from farelane.plans.reports import catch_up_reports, write_reports
from farelane.quality.diagnostics import find_key_conflicts
from farelane.quality.suites import Suite
from farelane.quality.validation import ValidationResult, run_suite, validate
from farelane.schema import MONTH_COLUMNS
from farelane.session import run_in_parallel
from farelane.sources.tables import save_table, snapshot_table, table_location
from farelane.workspace import materialize, scratch_scope

log = logging.getLogger(__name__)


def publish_if_valid(
    spark: SparkSession, table: str, suite: Suite, root: str, incremental: bool = False
) -> ValidationResult:
    """Overwrite the four reports if the table passes the suite; otherwise leave them unchanged.

    Args:
        incremental: assume the table is append-only and rewrite only the months with new trips.
            Validation still covers the whole table.
    """
    trips = snapshot_table(spark, table)
    publish = catch_up_reports if incremental else write_reports
    return _apply_verdict(run_suite(trips, suite), trips, root, publish)


def publish_valid_months(
    spark: SparkSession, table: str, suite: Suite, root: str
) -> DataFrame:
    """Validate each month independently and overwrite the passing months in all four reports.

    Existing output for a failing month is kept. Returns each month's ``row_count``, the
    ``unexpected_count`` summed over its checks and whether it was ``published``.
    """
    trips = snapshot_table(spark, table)
    row_counts = trips.groupBy(*MONTH_COLUMNS).agg(
        F.count("*").alias("row_count"), F.lit(True).alias("success")
    )
    monthly_results = materialize(
        validate(trips, suite, by=MONTH_COLUMNS)
        .unionByName(row_counts, allowMissingColumns=True)
        .groupBy(*MONTH_COLUMNS)
        .agg(
            F.max("row_count").alias("row_count"),
            F.coalesce(F.sum("unexpected_count"), F.lit(0)).alias("unexpected_count"),
            F.bool_and("success").alias("published"),
        )
    )
    with scratch_scope():
        valid_months = MonthSet(monthly_results.filter("published"))
        write_reports(valid_months.rows_within(trips), root, keep_other_months=True)
    return monthly_results


@scratch_scope()
def quarantine_and_publish(
    spark: SparkSession, table: str, quarantine_table: str, suite: Suite, root: str
) -> ValidationResult:
    """Quarantine rows with duplicate keys, then publish the rest if they pass validation.

    All rows that share a key are quarantined. The trip table itself is not modified.
    """
    if table_location(spark, quarantine_table) == table_location(spark, table):
        raise ValueError(f"the quarantine would replace the trip table {table}")
    trips = snapshot_table(spark, table)
    conflicts = find_key_conflicts(trips)
    quarantined_trips = conflicts.join(trips, "semi").select(trips.columns)
    remaining_trips = conflicts.join(trips, "anti").select(trips.columns)
    if not conflicts.is_broadcast:
        # Materialize to avoid repeating the shuffle for validation and for each report.
        remaining_trips = materialize(remaining_trips)
    _, result = run_in_parallel(
        spark,
        [
            lambda: save_table(quarantined_trips, quarantine_table),
            lambda: run_suite(remaining_trips, suite),
        ],
    )
    return _apply_verdict(result, remaining_trips, root, write_reports)


def _apply_verdict(
    result: ValidationResult,
    trips: DataFrame,
    root: str,
    publish: Callable[[DataFrame, str], None],
) -> ValidationResult:
    if result.success:
        publish(trips, root)
    for failure in result.failures:
        log.warning("not publishing to %s: %s", root, failure.asDict())
    return result
