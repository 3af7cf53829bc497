"""Data quality queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.quality import audits, diagnostics, suites
from farelane.quality.validation import validate, validate_suites, validate_table
from farelane.schema import TRIP_COLUMNS
from farelane.sources import archive


def validate_trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 15 default checks on the stored trips and add the suite's result to each row."""
    result = validate_table(
        spark, archive.register_dataset(spark, data_dir, "stored_trips")
    )
    return (
        result.to_frame(spark)
        .drop("error")
        .withColumn("suite_success", F.lit(result.success))
    )


def run_quality_suites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every user-defined suite on the staged trips, reporting invalid checks as failed."""
    # Safe to collect: suites are a few configuration files, regardless of the number of trips.
    suite_rows = archive.quality_suites(spark, data_dir).collect()
    suites_by_name = {
        row.suite_name: suites.parse_suite(row.suite_json) for row in suite_rows
    }
    return validate_suites(archive.staged_trips(spark, data_dir), suites_by_name)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the staged trips, before cleaning drops those rows."""
    checks = [suites.expect_column_values_to_not_be_null(name) for name in TRIP_COLUMNS]
    return validate(archive.staged_trips(spark, data_dir), suites.Suite(checks))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged rows that have a duplicate key."""
    check = suites.expect_column_values_to_be_unique("key")
    return validate(archive.staged_trips(spark, data_dir), suites.Suite([check]))


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate keys in the stored trips and their conflicting fields."""
    return diagnostics.describe_duplicate_keys(archive.stored_trips(spark, data_dir))


def diff_staged_against_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the staged trips as new, replayed or changed before they are merged."""
    staged = archive.staged_trips(spark, data_dir)
    stored = archive.stored_trips(spark, data_dir)
    return diagnostics.diff_delivery(staged, stored)


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the staged trips."""
    return diagnostics.profile_columns(archive.staged_trips(spark, data_dir))


def value_checks_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the implausible values in the stored trips by month."""
    return diagnostics.count_implausible_values_by_month(
        archive.stored_trips(spark, data_dir)
    )


def file_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rejected, duplicate and kept lines in each trip file."""
    return audits.audit_file_load(archive.trip_lines(spark, data_dir))


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the archive for missing, duplicate and out-of-order messages."""
    return audits.audit_topic_offsets(archive.trip_messages(spark, data_dir))


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long trips take to reach the topic, as a guide for choosing a watermark."""
    return audits.compute_arrival_delays(archive.trip_messages(spark, data_dir))
