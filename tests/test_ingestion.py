import os
from datetime import UTC, datetime, timedelta
from unittest.mock import patch
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from farelane.models.tariff import Tariff
from farelane.sources.lines import stream_lines
from farelane.sources.tables import (
    append_table,
    read_table,
    rewrite_table,
    save_table,
    table_location,
)
from farelane.streaming import ingestion, queries
from farelane.streaming.live_reports import MONTHLY_FARES
from farelane.streaming.replay import replay_in_order
from farelane.streaming.scoring import alert_on_fares, score_fares
from tests import plain
from tests.builders import (
    make_timestamp,
    line,
    make_message,
    make_message_df,
    read_dataset,
    make_trip,
    make_trip_df,
)
from tests.comparing import get_parquet_mtimes, collect_rows
from tests.streams import StreamHarness


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def keys(spark, table):
    return sorted(row.key for row in read_table(spark, table).collect())


def ingest(feed, table, **options):
    query = ingestion.ingest(feed.messages, table, feed.checkpoint, **options)
    query.awaitTermination()
    return query


def test_restarts_and_redeliveries_add_only_new_trips_regardless_of_age(
    spark, feed, table
):
    feed.deliver([make_message(0, line("a"))])
    ingest(feed, table)
    feed.forget_last_commit()
    ingest(feed, table)
    feed.deliver(
        [
            make_message(1, line("a")),
            make_message(2, line("old", time="1970-01-01 00:00:00")),
        ]
    )
    resumed_query = ingest(feed, table)
    assert [progress["numInputRows"] for progress in resumed_query.recentProgress] == [
        2
    ]
    assert keys(spark, table) == ["a", "old"]


def test_ingestion_resumes_after_table_is_dropped_from_catalog(spark, feed, table):
    feed.deliver([make_message(0, line("a"))])
    ingest(feed, table)
    spark.sql(f"DROP TABLE {table}")
    feed.deliver([make_message(1, line("b"))])
    ingest(feed, table)
    assert keys(spark, table) == ["a", "b"]


def test_ingestion_is_stateless_prunes_partitions_and_recovers_partial_batch(
    spark, feed, table
):
    feed.deliver(
        [make_message(n, line(n, time=make_timestamp(days=31 * n))) for n in range(2)]
    )
    ingest(feed, table)
    files = sorted(get_parquet_mtimes(urlparse(table_location(spark, table)).path))
    feed.forget_last_commit()
    files[1].unlink()
    assert ingest(feed, table).lastProgress["stateOperators"] == []

    # Deliberately corrupt the other month's file so the batch fails if it is read.
    original_bytes = files[0].read_bytes()
    files[0].write_bytes(b"x" * len(original_bytes))
    feed.deliver(
        [make_message(n, line(n, time=make_timestamp(days=31))) for n in (1, 2, 2)]
    )
    ingest(feed, table)
    files[0].write_bytes(original_bytes)
    assert keys(spark, table) == ["0", "1", "2"]


def test_ingestion_appends_to_existing_table_but_rejects_mismatched_checkpoint(
    spark, feed, table
):
    save_table(make_trip_df(spark, [make_trip("a")]), table)
    feed.deliver([make_message(0, line("a")), make_message(1, line("b"))])
    ingest(feed, table)
    ingestion.ingest(feed.messages, table, f"{feed.checkpoint}_new").awaitTermination()
    assert keys(spark, table) == ["a", "b"]
    with pytest.raises(ValueError, match="lacks the rows"):
        ingest(feed, f"{table}_new")


def test_streaming_sink_table_rejects_other_writers_and_checkpoints(spark, feed, table):
    feed.deliver([make_message(0, line("a"))])
    ingestion.stage_messages(feed.messages, table, feed.checkpoint).awaitTermination()
    with pytest.raises(ValueError, match="did not write"):
        ingestion.stage_messages(feed.messages, table, f"{feed.checkpoint}_new")
    with pytest.raises(ValueError, match="lacks the rows"):
        ingestion.stage_messages(feed.messages, f"{table}_new", feed.checkpoint)
    for write in (
        lambda: append_table(make_trip_df(spark, [make_trip("b")]), table),
        lambda: rewrite_table(spark, table, lambda df: df),
        lambda: ingest(feed, table),
    ):
        with pytest.raises(ValueError, match="written by a stream"):
            write()

    save_table(make_trip_df(spark, [make_trip("b")]), f"{table}_batch")
    with pytest.raises(ValueError, match="did not write"):
        ingestion.stage_messages(
            feed.messages, f"{table}_batch", f"{feed.checkpoint}_new"
        )


def test_each_message_is_either_ingested_or_quarantined(
    spark, feed, table, awkward_data
):
    messages = [
        m
        for m in read_dataset(awkward_data, "trip_messages")
        if m["topic"] == "transactions"
    ]
    feed.deliver(messages)
    ingest(feed, table)
    quarantine_query = ingestion.quarantine(
        feed.messages, f"{table}_bad", f"{feed.checkpoint}_bad"
    )
    quarantine_query.awaitTermination()
    trips = set(map(plain.raw, collect_rows(read_table(spark, table))))
    quarantined_offsets = {
        (r.partition_id, r.msg_offset)
        for r in read_table(spark, f"{table}_bad").collect()
    }
    for message in messages:
        is_stored = plain.raw(plain.parse_trip(plain.decode(message["value"]))) in trips
        assert is_stored != (
            (message["partition_id"], message["msg_offset"]) in quarantined_offsets
        )


def test_scoring_resumes_with_saved_model(spark, feed, table, folder):
    Tariff.fit(make_trip_df(spark, [make_trip("only", 12)])).save(
        spark, folder("model")
    )
    for batch_keys in ("ab", "bc"):
        feed.deliver([make_message(0, line(key, 99)) for key in batch_keys])
        score_fares(
            feed.messages, folder("model"), table, feed.checkpoint
        ).awaitTermination()
        feed.forget_last_commit()
    scored_rows = read_table(spark, table).select("key", "expected_fare").collect()
    assert sorted(map(tuple, scored_rows)) == [("a", 12), ("b", 12), ("c", 12)]


def test_staging_table_is_queryable_while_stream_runs(spark, feed, table):
    query = ingestion.stage_messages(
        feed.messages, table, feed.checkpoint, interval="0 seconds"
    )
    try:
        for count in (1, 2):
            feed.deliver([make_message(0, line("a"))])
            query.processAllAvailable()
            assert keys(spark, table) == ["a"] * count
    finally:
        query.stop()


def test_quarantine_stores_each_original_payload_once(spark, feed, table):
    # The first payload is deliberately corrupt.
    messages = [make_message(0, b"\xff\x00"), make_message(1, line("a"))]
    for _ in range(2):
        feed.deliver(messages)
        ingestion.quarantine(feed.messages, table, feed.checkpoint).awaitTermination()
    quarantined_rows = collect_rows(read_table(spark, table))
    assert [(row["reason"], row["payload"]) for row in quarantined_rows] == [
        ("undecodable", b"\xff\x00")
    ]


def test_lines_are_exported_exactly_once_after_crash(spark, feed):
    for offsets in ([0, 1], [1, 2]):
        feed.deliver([make_message(offset, "same line") for offset in offsets])
        ingestion.export_lines(
            feed.messages, feed.output, feed.checkpoint
        ).awaitTermination()
        feed.forget_last_commit()
    assert sorted(
        row.msg_offset for row in spark.read.parquet(feed.output).collect()
    ) == [0, 1, 2]


def test_alerts_once_per_fare_above_three_times_median(spark, feed, table):
    history_df = make_trip_df(
        spark, [make_trip(fare, fare) for fare in (0, 8, 9, 10, 11, 12, 13)]
    )
    for new_key in ("c", "d"):
        feed.deliver(
            [
                make_message(0, line(*fields))
                for fields in [("a", 30), ("b", 30.0001), (new_key, 99)]
            ]
        )
        alert_on_fares(
            feed.messages, history_df, table, feed.checkpoint
        ).awaitTermination()
        feed.forget_last_commit()
    assert keys(spark, table) == ["b", "c", "d"]


def test_file_stream_reads_files_with_old_mtimes_after_restart(spark, tmp_path, folder):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    lines_df = stream_lines(spark, str(input_dir))
    for filename, trip_keys, mtime in (("new", "a", 2e9), ("old", "ab", 1e9)):
        (input_dir / filename).write_text("\n".join(map(line, trip_keys)))
        os.utime(input_dir / filename, (mtime, mtime))
        MONTHLY_FARES.start(
            lines_df, folder("report"), folder("checkpoint")
        ).awaitTermination()
    assert [
        row.total_ride for row in MONTHLY_FARES.read(spark, folder("report")).collect()
    ] == [2]


def test_watermark_evicts_state_without_reingesting_duplicates(spark, feed, table):
    def make_trip_message(key, pickup_hour, sent_hour):
        return make_message(
            0,
            line(key, time=make_timestamp(hours=pickup_hour)),
            make_timestamp(hours=sent_hour),
        )

    evicted_count = 0
    for messages in (
        [make_trip_message("first", 0, 1), make_trip_message("wrong_clock", 9000, 1)],
        [make_trip_message("newer", 48, 48)],
        [
            make_trip_message("first", 0, 49),
            make_trip_message("just_in_time", 25.5, 49),
        ],
        [make_trip_message("first", 0, 50), make_trip_message("too_late", 1, 50)],
    ):
        feed.deliver(messages)
        batches = ingest(feed, table, watermark="24 hours").recentProgress
        evicted_count += sum(
            batch["stateOperators"][0]["numRowsRemoved"] for batch in batches
        )
    assert keys(spark, table) == ["first", "just_in_time", "newer"]
    assert evicted_count == 1


def test_watermark_keeps_on_time_trips_at_unix_epoch(spark, feed, table):
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    feed.deliver(
        [make_message(0, line("a", time=epoch), epoch + timedelta(minutes=10))]
    )
    ingest(feed, table, watermark="24 hours")
    assert keys(spark, table) == ["a"]


@pytest.mark.parametrize("data", ["sample_data", "awkward_data"])
def test_bounded_ingest_stores_on_time_trips_once_without_spurious_rows(
    request, spark, data
):
    data_dir = request.getfixturevalue(data)
    allowed, required = set(), set()
    for message, row in plain.extract_complete_trips(
        read_dataset(data_dir, "trip_messages")
    ):
        if (pickup_time := plain.parse_pickup_time(row)) and pickup_time <= message[
            "msg_time"
        ]:
            allowed.add(plain.raw(row))
            if message["msg_time"] - pickup_time < timedelta(days=1):
                required.add(plain.raw(row))
    actual = [
        plain.raw(row)
        for row in collect_rows(queries.stream_bounded_ingest(spark, data_dir))
    ]
    assert len(actual) == len(set(actual))
    assert required <= set(actual) <= allowed


def test_replay_batches_by_calendar_quarter_and_retains_one_day_of_state(
    spark, folder, table
):
    days = [0, 1, 20, 30, 300, 300.5, 301.2]
    messages = [
        make_message(
            n, line(n, time=make_timestamp(days=day)), make_timestamp(days=day)
        )
        for n, day in enumerate(days)
    ]
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    messages += [
        make_message(90, line("stray"), epoch),
        make_message(91, "", make_timestamp(days=900), "foreign"),
    ]
    runs = []

    def start_query(messages_df):
        runs.append(
            ingestion.ingest(messages_df, table, folder("checkpoint"), "24 hours")
        )
        return runs[-1]

    with patch("farelane.sources.folders.BATCH_BYTES_PER_CORE", 1):
        replay_in_order(make_message_df(spark, messages), folder("topics"), start_query)
    assert [run.recentProgress[0]["numInputRows"] for run in runs] == [1, 3, 1, 3]
    assert runs[-1].lastProgress["stateOperators"][0]["numRowsTotal"] == 2
    assert len(keys(spark, table)) == len(days)


def test_local_deduplication_reduces_rows_before_shuffle(spark):
    key = F.when(F.col("id") % 1000 == 0, F.col("id")).alias("key")
    deduplicated_rows = ingestion.drop_local_duplicates(
        spark.range(100_000, numPartitions=2).select(key)
    ).collect()
    assert {row.key for row in deduplicated_rows} == {None, *range(0, 100_000, 1000)}
    assert len(deduplicated_rows) <= 110
