from unittest.mock import DEFAULT, MagicMock, patch

import pyarrow.parquet as pq

from farelane.frames import create_small_df
from farelane.operators import rollups
from farelane.operators.records import parse_lines
from farelane.plans import reports
from farelane.schema import TRIP_TOPIC
from farelane.streaming.replay import replay_in_order
from farelane.workspace import materialize


def make_monthly_trips_df(spark, trip_specs):
    """Build a trips DataFrame from (month, fare, route) tuples."""
    lines = [
        (
            f"k{fare},{fare},2012-{month:02}-01 0{route % 2}:00:00 UTC,-73.{route},40.7,-74,40.8,1",
        )
        for month, fare, route in trip_specs
    ]
    return materialize(parse_lines(create_small_df(spark, lines, "line string")))


def test_late_trips_recompute_only_affected_routes(spark, folder):
    stored_df = make_monthly_trips_df(
        spark, [(3, n, n % 10) for n in range(20)] + [(3, "none", 1), (2, 50, 1)]
    )
    added_df = make_monthly_trips_df(spark, [(3, 30.1, 1), (3, 31, 99), (4, 32, 1)])
    reports.write_reports(stored_df.union(added_df), folder("whole"))
    reports.write_reports(stored_df, folder("live"))
    expected = sorted(reports.read_reports(spark, folder("whole")).collect(), key=str)

    def extend_and_count_rollup_inputs():
        with patch.object(
            rollups, "fare_rollup", wraps=rollups.fare_rollup
        ) as rollup_spy:
            counts = []
            rollup_spy.side_effect = lambda df, _: counts.append(df.count()) or DEFAULT
            reports.extend_reports(
                added_df, stored_df, folder("live"), large_month_trips=10
            )
        assert (
            sorted(reports.read_reports(spark, folder("live")).collect(), key=str)
            == expected
        )
        return counts

    assert extend_and_count_rollup_inputs() == [6, 6]
    # Simulate a retry: the reports already include the added trips, so their months are rebuilt.
    assert extend_and_count_rollup_inputs() == [24, 24]


def test_replay_writes_multiple_row_groups_for_parallel_reads(spark, tmp_path):
    messages_df = spark.range(100_000, numPartitions=1).selectExpr(
        f"'{TRIP_TOPIC}' AS topic",
        "unhex(sha2(string(id), 512)) AS value",
        "timestamp_seconds(id) AS msg_time",
    )
    replay_in_order(messages_df, str(tmp_path / "periods"), MagicMock())
    footers = [pq.read_metadata(file) for file in tmp_path.rglob("*.parquet")]
    row_group_sizes = [
        footer.row_group(n).num_rows
        for footer in footers
        for n in range(footer.num_row_groups)
    ]
    assert sum(row_group_sizes) == 100_000 and max(row_group_sizes) < 40_000
