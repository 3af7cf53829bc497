from pathlib import Path

import pyarrow.parquet as pq
import pytest

from farelane.plans import end_to_end, gates, loading, reports
from farelane.quality.suites import default_suite, parse_suite
from farelane.schema import MONTH_COLUMNS
from farelane.sources.tables import read_table, save_table
from farelane.sources.topics import FolderBroker
from tests.builders import line, make_message, make_message_df, make_trip, make_trip_df
from tests.comparing import assert_same_rows, get_parquet_mtimes, collect_rows

MAY, JUNE, JULY = (f"2012-0{month}-04 07:08:09 UTC" for month in (5, 6, 7))


@pytest.fixture
def root(spark, folder):
    """Return an output root with one published ride in each of May and June."""
    trips_df = make_trip_df(
        spark, [make_trip("may", time=MAY), make_trip("june", time=JUNE)]
    )
    reports.write_reports(trips_df, folder("output"))
    return folder("output")


def read_published_ride_counts(spark, root):
    """Return ride counts by month, asserting that they match across all four reports."""
    totals = reports.control_totals(reports.read_reports(spark, root)).collect()
    first_counts, *other_counts = (
        {
            row.pickup_year_month: row.total_ride
            for row in totals
            if row.report == report.name
        }
        for report in reports.MAIN_REPORTS
    )
    assert all(counts == first_counts for counts in other_counts)
    return first_counts


def get_month_file_mtimes(root, month):
    return {
        path: mtime
        for path, mtime in get_parquet_mtimes(root).items()
        if month in path.parent.name
    }


def test_reports_are_partitioned_by_month_and_sorted_by_ride_count_desc(
    spark, sample_data, folder
):
    trips_df = spark.read.parquet(f"{sample_data}/stored_trips.parquet")
    reports.write_reports(trips_df, folder("output"))
    analytics_dir = Path(folder("output/analytics"))
    partition_dirs = analytics_dir.glob("*/pickup_year=2012/pickup_year_month=2012-03")
    assert sorted(
        path.relative_to(analytics_dir).parts[0] for path in partition_dirs
    ) == [
        "taxi_fare_amount.parquet",
        "taxi_fare_amount_per_hour.parquet",
        "taxi_ride_local.parquet",
        "taxi_ride_local_per_hour.parquet",
    ]
    for path in get_parquet_mtimes(analytics_dir):
        ride_counts = pq.ParquetFile(path).read()["total_ride"].to_pylist()
        assert ride_counts == sorted(ride_counts, reverse=True)


def test_successful_publish_replaces_all_partitions_regardless_of_overwrite_mode(
    contrary_spark, root, table
):
    save_table(make_trip_df(contrary_spark, [make_trip("july", time=JULY)]), table)
    assert gates.publish_if_valid(contrary_spark, table, default_suite(), root).success
    assert read_published_ride_counts(contrary_spark, root) == {"2012-07": 1}


def test_failed_validation_leaves_reports_unchanged(spark, root, table):
    mtimes_before = get_parquet_mtimes(root)
    save_table(make_trip_df(spark, [make_trip("a", 1), make_trip("a", 2)]), table)
    result = gates.publish_if_valid(spark, table, default_suite(), root)
    assert [(f.check_index, f.unexpected_count) for f in result.failures] == [(14, 2)]
    assert not gates.publish_if_valid(spark, table, parse_suite("{broken"), root)
    assert get_parquet_mtimes(root) == mtimes_before


def test_incremental_publish_rewrites_only_months_with_new_rows_after_interruption(
    spark, root, table
):
    may_mtimes = get_month_file_mtimes(root, "2012-05")
    times = {"may": MAY, "june": JUNE, "late": JUNE, "july": JULY}
    trips_df = make_trip_df(
        spark, [make_trip(key, time=time) for key, time in times.items()]
    )
    save_table(trips_df, table, partition_by=MONTH_COLUMNS)
    # Simulate a run interrupted between writing the fare reports and the route reports.
    reports.write_fare_reports(
        trips_df.filter("key != 'may'"), root, keep_other_months=True
    )

    assert gates.publish_if_valid(spark, table, default_suite(), root, incremental=True)
    assert read_published_ride_counts(spark, root) == {
        "2012-05": 1,
        "2012-06": 2,
        "2012-07": 1,
    }
    assert get_month_file_mtimes(root, "2012-05") == may_mtimes
    mtimes_before_rerun = get_parquet_mtimes(root)
    assert gates.publish_if_valid(spark, table, default_suite(), root, incremental=True)
    assert get_parquet_mtimes(root) == mtimes_before_rerun


def test_catch_up_falls_back_to_full_refresh_if_month_loses_rows_or_is_null(
    contrary_spark, root
):
    june_trip = make_trip("june", time=JUNE)
    reports.catch_up_reports(make_trip_df(contrary_spark, [june_trip]), root)
    assert read_published_ride_counts(contrary_spark, root) == {"2012-06": 1}
    reports.catch_up_reports(
        make_trip_df(contrary_spark, [june_trip, {"key": "timeless"}]), root
    )
    assert read_published_ride_counts(contrary_spark, root) == {"2012-06": 1, "": 1}


def test_invalid_month_keeps_previous_output(spark, root, table):
    may_mtimes = get_month_file_mtimes(root, "2012-05")
    trips = [
        make_trip("a", 1, MAY),
        make_trip("a", 2, MAY),
        make_trip("a", 3, JUNE),
        make_trip("b", 3, JUNE),
    ]
    save_table(make_trip_df(spark, trips), table)
    month_results = gates.publish_valid_months(
        spark, table, default_suite(), root
    ).collect()
    assert sorted(row[1:] for row in month_results) == [
        ("2012-05", 2, 2, False),
        ("2012-06", 2, 0, True),
    ]
    assert read_published_ride_counts(spark, root) == {"2012-05": 1, "2012-06": 2}
    assert get_month_file_mtimes(root, "2012-05") == may_mtimes


def test_quarantined_rows_are_stored_unchanged(spark, root, table):
    conflicts = [make_trip("a", 1, MAY), make_trip("a", 2, JULY)]
    save_table(make_trip_df(spark, [*conflicts, make_trip("b", 3, JULY)]), table)
    assert gates.quarantine_and_publish(
        spark, table, f"{table}_aside", default_suite(), root
    )
    assert_same_rows(collect_rows(read_table(spark, f"{table}_aside")), conflicts)
    assert read_published_ride_counts(spark, root) == {"2012-07": 1}


def test_quarantine_table_must_differ_from_source_table(spark, folder, table):
    save_table(make_trip_df(spark, [make_trip("a")]), table)
    with pytest.raises(ValueError, match="would replace"):
        gates.quarantine_and_publish(
            spark, table, f"default.{table}", default_suite(), folder("x")
        )
    assert read_table(spark, table).count() == 1


def test_apply_delivery_rewrites_only_affected_months_after_interruption(
    spark, root, table
):
    may_mtimes = get_month_file_mtimes(root, "2012-05")
    stored_df = make_trip_df(
        spark, [make_trip("may", time=MAY), make_trip("june", time=JUNE)]
    )
    staged_df = make_trip_df(
        spark, [make_trip("may", time=MAY), *[make_trip("late", time=JUNE)] * 2]
    )
    save_table(stored_df, table)
    save_table(staged_df, f"{table}_staged")

    loading.refresh_touched_months(staged_df, stored_df, root)
    for _ in range(2):
        loading.apply_delivery(spark, f"{table}_staged", table, root)
        assert read_published_ride_counts(spark, root) == {"2012-05": 1, "2012-06": 2}
        assert read_table(spark, table).count() == 3
    assert get_month_file_mtimes(root, "2012-05") == may_mtimes


def test_consumer_preserves_table_and_reports_on_duplicate_key(
    spark, root, table, folder
):
    mtimes_before = get_parquet_mtimes(root)
    broker = FolderBroker(folder("topics"))
    broker.deliver(
        make_message_df(
            spark, [make_message(0, line("a", 1)), make_message(1, line("a", 2))]
        )
    )
    result = end_to_end.consume_validate_publish(
        spark, source=broker, checkpoint=folder("checkpoint"), table=table, root=root
    )
    assert [failure.column_name for failure in result.failures] == ["key"]
    assert read_table(spark, table).count() == 2
    assert get_parquet_mtimes(root) == mtimes_before
