"""Batch jobs that load trips from files and staged batches into topics, tables and reports."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession

from farelane.operators.months import MonthSet
from farelane.operators.novelty import unstored_trips
from farelane.operators.records import clean_rows, trips_from_lines
from farelane.plans.reports import write_reports
from farelane.schema import MONTH_COLUMNS, TRIP_COLUMNS
from farelane.sources.lines import read_lines
from farelane.sources.tables import append_table, read_table, save_table, snapshot_table
from farelane.sources.topics import Broker, publish_lines
from farelane.workspace import materialize, scratch_scope


def publish_file(
    spark: SparkSession, path: str, topic: str, target: str | Broker
) -> None:
    """Publish every line of a trip file, or a directory of trip files, to a topic."""
    publish_lines(read_lines(spark, path), topic, target)


def backfill(spark: SparkSession, folder: str, table: str) -> None:
    """Overwrite a trip table from a directory of trip files, bypassing the topic."""
    save_table(
        trips_from_lines(read_lines(spark, folder)), table, partition_by=MONTH_COLUMNS
    )


def rebuild_clean_table(spark: SparkSession, staging_table: str, table: str) -> None:
    """Overwrite a trip table with the complete, deduplicated rows of the staging table.

    The staging table is scanned once, so the snapshot is consistent even during streaming writes.
    """
    save_table(clean_rows(read_table(spark, staging_table)), table)


def find_new_trips(staged: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the cleaned staged rows that have no exact match in ``stored``.

    Only the months present in the staged batch are compared.
    """
    return unstored_trips(
        stored, clean_rows(staged.select(*TRIP_COLUMNS)), TRIP_COLUMNS
    )


@scratch_scope()
def merge_new_trips(
    staged: DataFrame, table: str, labels: Mapping[str, Column] | None = None
) -> None:
    """Append the staged trips that are not already in the table. The merge is idempotent.

    ``labels`` supplies values for any table columns outside the trip schema.
    """
    new_trips = find_new_trips(staged, snapshot_table(staged.sparkSession, table))
    append_table(new_trips.withColumns(dict(labels or {})), table)


def refresh_touched_months(staged: DataFrame, stored: DataFrame, root: str) -> MonthSet:
    """Rewrite all four reports for the months with new staged trips, and return those months.

    Run this before merging the batch: until it is merged, a rerun finds the same months
    and writes the same rows.
    """
    return publish_additions(materialize(find_new_trips(staged, stored)), stored, root)


def publish_additions(new_trips: DataFrame, stored: DataFrame, root: str) -> MonthSet:
    """Rewrite the four reports for the months affected by trips that are not yet stored."""
    affected_months = MonthSet(new_trips)
    trips = affected_months.rows_within(stored.select(*TRIP_COLUMNS)).unionByName(
        new_trips
    )
    write_reports(trips, root, keep_other_months=True)
    return affected_months


@scratch_scope()
def apply_delivery(
    spark: SparkSession, staging_table: str, table: str, root: str | None = None
) -> None:
    """Merge a staged batch into a trip table, refreshing affected report months if ``root`` is set."""
    stored = snapshot_table(spark, table)
    new_trips = materialize(find_new_trips(read_table(spark, staging_table), stored))
    if root is not None:
        publish_additions(new_trips, stored, root)
    append_table(new_trips, table)
