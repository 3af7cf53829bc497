from collections import defaultdict
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from farelane.plans import maintenance, queries
from farelane.plans.loading import find_new_trips, rebuild_clean_table
from farelane.schema import MONTH_COLUMNS, TRIP_COLUMNS
from farelane.sources import archive
from farelane.sources.tables import (
    read_table,
    rewrite_table,
    save_table,
    snapshot_table,
    table_layout,
)
from tests.builders import read_dataset, make_trip, make_trip_df
from tests.comparing import assert_same_rows, collect_rows

CORRUPTED_TRIPS = [
    make_trip("a", passengers="1n"),
    make_trip("a"),
    make_trip("b", passengers="ten"),
]
REPAIRED_TRIPS = CORRUPTED_TRIPS[1:]


def read_trip_rows(spark, table):
    return collect_rows(read_table(spark, table).select(*TRIP_COLUMNS))


@pytest.mark.parametrize("partition_by", [(), MONTH_COLUMNS])
def test_repair_is_idempotent_and_preserves_partitioning_and_backup(
    spark, table, partition_by
):
    save_table(make_trip_df(spark, CORRUPTED_TRIPS), table, partition_by)
    backup_table = maintenance.repair_passenger_counts(spark, table)
    maintenance.repair_passenger_counts(spark, table)
    assert_same_rows(read_trip_rows(spark, table), REPAIRED_TRIPS)
    assert_same_rows(read_trip_rows(spark, backup_table), CORRUPTED_TRIPS)
    assert table_layout(spark, table).partition_columns == partition_by


def test_failed_rewrite_preserves_original_rows(spark, table):
    save_table(make_trip_df(spark, CORRUPTED_TRIPS), table)
    with pytest.raises(Exception, match="disk full"):
        rewrite_table(
            spark, table, lambda df: df.filter(F.raise_error("disk full").isNull())
        )
    assert_same_rows(read_trip_rows(spark, table), CORRUPTED_TRIPS)


@pytest.mark.parametrize("stop_at", ["RENAME TO {}_before", "{}_successor RENAME"])
def test_rerun_completes_repair_interrupted_during_table_swap(spark, table, stop_at):
    save_table(make_trip_df(spark, CORRUPTED_TRIPS), table)
    original_sql = spark.sql

    def run_sql_or_interrupt(statement):
        if stop_at.format(table) in statement:
            raise InterruptedError
        return original_sql(statement)

    with patch.object(spark, "sql", run_sql_or_interrupt), pytest.raises(
        InterruptedError
    ):
        maintenance.repair_passenger_counts(spark, table)
    maintenance.repair_passenger_counts(spark, table)
    assert_same_rows(read_trip_rows(spark, table), REPAIRED_TRIPS)


def test_monthly_partitioning_preserves_rows_and_produces_correct_manifest(
    spark, awkward_data, table
):
    stored_trips = read_dataset(awkward_data, "stored_trips")
    source_table = archive.register_dataset(spark, awkward_data, "stored_trips")
    maintenance.partition_by_month(spark, source_table, table)
    assert_same_rows(read_trip_rows(spark, table), stored_trips)

    rows_by_month = defaultdict(list)
    for row in stored_trips:
        rows_by_month[row["pickup_year"], row["pickup_year_month"]].append(row)
    expected = {}
    for month, rows in rows_by_month.items():
        times = [row["pickup_datetime"] for row in rows]
        expected[month] = (
            len(rows),
            len({row["key"] for row in rows}),
            min(times),
            max(times),
            1,
        )
    manifest = queries.partition_trip_table(spark, awkward_data).collect()
    assert {row[:2]: row[2:] for row in manifest} == expected


@pytest.mark.parametrize(
    "job",
    [
        rebuild_clean_table,
        maintenance.write_typed_table,
        maintenance.partition_by_month,
    ],
)
def test_job_cannot_overwrite_its_source_table(spark, table, job):
    save_table(make_trip_df(spark, CORRUPTED_TRIPS), table)
    with pytest.raises(AnalysisException, match="UNSUPPORTED_OVERWRITE"):
        job(spark, table, table)
    assert_same_rows(read_trip_rows(spark, table), CORRUPTED_TRIPS)


def test_merge_reads_only_month_partitions_of_incoming_trips(spark, table):
    stored_trips = [make_trip("a"), make_trip("b", time="2011-01-01 00:00:00")]
    save_table(make_trip_df(spark, stored_trips), table, MONTH_COLUMNS)
    # Deliberately corrupt the other month's file so the job fails if it is read.
    other_month_file = next(
        path for path in spark.table(table).inputFiles() if "=2011-01" in path
    )
    Path(urlparse(other_month_file).path).write_bytes(b"not Parquet")

    new_trips_df = find_new_trips(
        make_trip_df(spark, [make_trip("a"), make_trip("c")]),
        snapshot_table(spark, table),
    )
    assert collect_rows(new_trips_df) == [make_trip("c")]
