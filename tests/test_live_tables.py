import random
from collections import Counter, defaultdict
from datetime import UTC, datetime
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from farelane.filesystem import Location
from farelane.frames import create_small_df
from farelane.plans.reports import MAIN_REPORTS
from farelane.quality.suites import default_suite
from farelane.schema import TRIP_COLUMNS, TRIP_TOPIC
from farelane.statements import get_query_sql
from farelane.streaming import live_reports, queries
from farelane.streaming.corrections import (
    CURRENT_TRIPS,
    FareChanges,
    match_fare_changes,
)
from farelane.streaming.gate import StreamingQualityGate
from farelane.streaming.tables import LiveTable
from tests import plain
from tests.builders import (
    make_timestamp,
    line,
    make_message,
    read_dataset,
    write_datasets,
)
from tests.comparing import (
    assert_same_rows,
    get_parquet_mtimes,
    get_executed_plan,
    collect_rows,
    run_duckdb_query,
)
from tests.streams import StreamHarness


def run_with_fault_injection(feed, start_query, messages):
    """Deliver messages out of order in overlapping batches, simulating a crash between runs."""
    random.Random(5).shuffle(messages)
    batch_size = len(messages) // 3
    feed.deliver(messages[:batch_size])
    start_query().awaitTermination()
    feed.forget_last_commit()
    feed.deliver(messages[batch_size - 50 : 2 * batch_size])
    feed.deliver(messages[2 * batch_size :] + messages[:50])
    start_query().awaitTermination()


def test_pickup_burst_spans_month_boundary(spark, tmp_path):
    feed = StreamHarness(spark, tmp_path)
    times = [
        "2012-03-31 23:10:00",
        "2012-03-31 23:40:00",
        "2012-04-01 00:10:00",
        "2012-04-01 00:41:00",
    ]
    feed.deliver([make_message(0, line("a", time=time)) for time in times])
    live_reports.PICKUP_BURSTS.start(
        feed.messages, feed.output, feed.checkpoint
    ).awaitTermination()
    bursts = (
        live_reports.PICKUP_BURSTS.read(spark, feed.output)
        .orderBy("first_pickup")
        .collect()
    )
    assert [row.total_ride for row in bursts] == [3, 1]


def test_corrections_take_precedence_regardless_of_arrival_order(
    spark, awkward_data, tmp_path
):
    feed = StreamHarness(spark, tmp_path, queries.BOTH_TOPICS)
    run_with_fault_injection(
        feed,
        lambda: CURRENT_TRIPS.start(feed.messages, feed.output, feed.checkpoint),
        read_dataset(awkward_data, "trip_messages"),
    )
    current_df = CURRENT_TRIPS.read(spark, feed.output).select(
        *TRIP_COLUMNS, "source_topic"
    )
    expected = run_duckdb_query(get_query_sql(queries.upsert_corrections), awkward_data)
    assert_same_rows(collect_rows(current_df), expected)


@pytest.mark.parametrize("data", ["sample_data", "awkward_data"])
def test_corrections_are_matched_across_batches(request, spark, tmp_path, data):
    data_dir = request.getfixturevalue(data)
    feed = StreamHarness(spark, tmp_path, queries.BOTH_TOPICS)
    changes = FareChanges(spark, feed.output)
    messages = read_dataset(data_dir, "trip_messages")
    run_with_fault_injection(
        feed, lambda: changes.start(feed.messages, feed.checkpoint), messages
    )
    expected = run_duckdb_query(
        get_query_sql(queries.stream_match_corrections), data_dir
    )
    assert_same_rows(collect_rows(changes.read()), expected)


def test_hot_key_pairs_are_distributed_across_partitions(spark):
    spans_df = spark.range(2000).selectExpr(
        *(
            "'hot' AS key",
            "0L AS week",
            "id >= 1000 AS is_correction",
            "string(id) AS fare_amount",
        ),
        *("id AS first_sent", "id AS last_sent"),
    )
    pair_id = F.col("old_fare_amount").cast("bigint") * 2000 + F.col(
        "new_fare_amount"
    ).cast("bigint")
    pairs_df = match_fare_changes(spans_df).select(
        F.spark_partition_id().alias("task"), pair_id.alias("pair")
    )
    pairs = pairs_df.toArrow()
    assert len(pairs) == len(pairs["pair"].unique()) == 1_000_000
    assert max(pairs["task"].value_counts().field("counts").to_pylist()) <= 250_000


def make_running_sum_updater(spark, path):
    """Return a function that merges a batch into a table of running sums by id.

    The table is partitioned by floor(id / 10) and reopened on each call to simulate a new run.
    """
    schema = "id bigint, value bigint"

    def update(batch_id, *rows):
        table = LiveTable(
            spark,
            str(path),
            schema,
            lambda merged_df: merged_df.groupBy("id").agg(
                F.sum("value").alias("value")
            ),
            lambda: F.floor(F.col("id") / 10),
        )
        table.update(create_small_df(spark, rows, schema), batch_id)
        return table.read()

    return update


def test_update_rewrites_only_affected_partitions_and_removes_old_versions(
    spark, tmp_path
):
    update = make_running_sum_updater(spark, tmp_path)
    update(0, (25, 7))
    initial_mtimes = get_parquet_mtimes(tmp_path)
    for batch_id in (1, 2, 3, 3, 4):
        current_df = update(batch_id, (1, 1), (batch_id, 10))
    assert dict(current_df.collect()) == {1: 14, 2: 10, 3: 10, 4: 10, 25: 7}
    assert "Exchange" not in get_executed_plan(current_df)
    assert initial_mtimes.items() <= get_parquet_mtimes(tmp_path).items()
    assert len(get_parquet_mtimes(tmp_path)) == 3


def test_partially_written_batch_is_not_visible_and_is_replaced_on_retry(
    spark, tmp_path
):
    update = make_running_sum_updater(spark, tmp_path)
    update(0, (1, 1))
    original_write = Location.write_bytes
    with patch.object(
        Location,
        "write_bytes",
        lambda file, content: original_write(file, content[:20]),
    ):
        assert dict(update(1, (1, 1), (30, 5)).collect()) == {1: 1}
    assert dict(update(1, (1, 1), (2, 2)).collect()) == {1: 2, 2: 2}


def test_gate_quarantines_batches_with_duplicate_keys_and_releases_valid_trips(
    spark, tmp_path
):
    feed = StreamHarness(spark, tmp_path, [TRIP_TOPIC])
    gate = StreamingQualityGate(spark, feed.output, default_suite())

    def run_batch_and_get_mtimes(*lines):
        feed.deliver([make_message(0, text) for text in lines])
        gate.start(feed.messages, feed.checkpoint).awaitTermination()
        feed.forget_last_commit()
        return get_parquet_mtimes(f"{feed.output}/analytics")

    initial_mtimes = run_batch_and_get_mtimes(line("a", 1), line("b", 2))
    assert run_batch_and_get_mtimes(line("c", 4), line("c", 8)) == initial_mtimes
    assert (
        run_batch_and_get_mtimes(line("a", 16), line("d", 32, make_timestamp(days=31)))
        == initial_mtimes
    )
    march_mtimes = run_batch_and_get_mtimes(line("a", 1), line("c", 64))

    failed_checks = gate.results.read().filter("not success").collect()
    assert sorted((row.batch_id, row.unexpected_count) for row in failed_checks) == [
        (1, 2),
        (2, 2),
    ]
    assert sorted(row.key for row in gate.accepted().collect()) == ["a", "b", "c"]
    assert sorted(row.key for row in gate.set_aside().collect()) == ["a", "c", "c", "d"]

    failing_append = patch(
        "farelane.streaming.gate.append_partitioned", side_effect=InterruptedError
    )
    with failing_append, pytest.raises(InterruptedError):
        gate.release()
    assert Counter(row.outcome for row in gate.release().collect()) == {
        "key_published": 3,
        "released": 1,
    }
    released_mtimes = get_parquet_mtimes(feed.output)
    assert sorted(row.key for row in gate.release().collect()) == ["a", "c", "c"]
    assert (
        march_mtimes.items()
        <= released_mtimes.items()
        == get_parquet_mtimes(feed.output).items()
    )
    for report in MAIN_REPORTS:
        measures = sorted(row[-3:] for row in report.read(spark, feed.output).collect())
        assert measures == [(1, 32.0, 32.0), (3, 67 / 3, 67.0)]


def split_by_quarterly_validation(messages):
    """Return the expected (accepted, quarantined) trips, validating one batch per quarter."""
    trips_by_quarter, accepted = defaultdict(set), set()
    for message, row in plain.extract_complete_trips(messages):
        trips_by_quarter[
            message["msg_time"].year, (message["msg_time"].month - 1) // 3
        ].add(plain.raw(row))
    for _, trips in sorted(trips_by_quarter.items()):
        if len({trip[0] for trip in accepted | trips}) == len(accepted | trips):
            accepted |= trips
    return accepted, set().union(*trips_by_quarter.values()) - accepted


@pytest.fixture(scope="module")
def conflicts(awkward_data):
    """Return the edge-case messages and conflicting messages from a second producer.

    The latter fail validation in two quarters and resend one quarantined trip in a valid quarter.
    """
    timestamped_lines = [
        (line("o1", 999), make_timestamp(days=100)),
        (line("second_chance"), make_timestamp(days=100)),
        (line("second_chance"), make_timestamp(days=200)),
        (line("m0", 999), make_timestamp(days=250)),
        *((line("twice", fare), make_timestamp(days=250)) for fare in (1, 2)),
        (line("reset"), datetime(1970, 1, 1, tzinfo=UTC)),
    ]
    resent_messages = [
        make_message(n, *content, partition=7)
        for n, content in enumerate(timestamped_lines)
    ]
    return read_dataset(awkward_data, "trip_messages"), resent_messages


def test_gate_counts_every_trip_as_accepted_or_quarantined(
    contrary_spark, conflicts, tmp_path
):
    messages = [*conflicts[0], *conflicts[1]]
    accepted, quarantined = split_by_quarterly_validation(messages)
    data_dir = write_datasets(tmp_path, trip_messages=messages)
    monthly_rows = queries.stream_gated_publish(contrary_spark, data_dir).collect()
    for column, trips in (("total_ride", accepted), ("set_aside_rows", quarantined)):
        counts = Counter({row.pickup_year_month: row[column] for row in monthly_rows})
        assert counts == Counter(trip[2][:7] for trip in trips) != Counter()
    expected_fare_total = sum(
        plain.fare({"fare_amount": trip[1]}) or 0 for trip in accepted
    )
    assert sum(row.total_fare_amount or 0 for row in monthly_rows) == pytest.approx(
        float(expected_fare_total)
    )


def test_release_reports_outcome_for_each_quarantined_trip(spark, conflicts, tmp_path):
    accepted, quarantined = split_by_quarterly_validation(
        [*conflicts[0], *conflicts[1]]
    )
    published_keys = {trip[0] for trip in accepted}
    key_counts = Counter(trip[0] for trip in quarantined)
    outcomes = {
        trip: "key_repeated" if key_counts[trip[0]] > 1 else "released"
        for trip in quarantined
    }
    outcomes |= {
        trip: "key_published" for trip in quarantined if trip[0] in published_keys
    }
    monthly_counts = Counter(
        t[2][:7]
        for t in accepted | {t for t in quarantined if outcomes[t] == "released"}
    )

    data_dir = write_datasets(
        tmp_path, trip_messages=conflicts[0], resent_messages=conflicts[1]
    )
    actual = queries.release_set_aside_trips(spark, data_dir).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (*t, outcomes[t], monthly_counts[t[2][:7]]) for t in quarantined
    )
    assert len(set(outcomes.values())) == 3
