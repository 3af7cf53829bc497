from collections import defaultdict
from unittest.mock import MagicMock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from farelane.filesystem import Location
from farelane.frames import create_empty_df, create_small_df
from farelane.schema import MESSAGE_SCHEMA, MONTH_COLUMNS, TRIP_COLUMNS
from farelane.session import default_settings
from farelane.sources import tables
from farelane.sources.datasets import read_partitioned, write_partitioned
from farelane.sources.lines import read_lines, write_lines
from farelane.sources.topics import (
    FolderBroker,
    parse_broker_address,
    publish_lines,
    read_topic,
)
from farelane.workspace import Workspace
from tests.builders import START_TIME, make_single_column_df, make_trip, make_trip_df
from tests.comparing import assert_same_rows, get_parquet_mtimes, collect_rows


def test_text_files_round_trip_exactly(spark, folder):
    lines = [
        "\ufeffmarked",
        "",
        " padded ",
        "\u2028\x0b\x00",
        "\ufeffagain",
        "x" * 100_000,
        "",
    ]
    write_lines(
        make_single_column_df(spark, "line", lines).coalesce(1), folder("files")
    )
    assert [row.line for row in read_lines(spark, folder("files")).collect()] == lines


def test_read_lines_strips_crlf_line_endings(spark, tmp_path):
    (tmp_path / "trips.csv").write_bytes(b"a,1\r\nb,2")
    assert [row.line for row in read_lines(spark, str(tmp_path)).collect()] == [
        "a,1",
        "b,2",
    ]


def test_folder_broker_offsets_are_contiguous_across_sends(spark, folder):
    broker = FolderBroker(folder("topics"))
    for _ in range(2):
        publish_lines(
            make_single_column_df(spark, "line", list("abcdefghij")), "trips", broker
        )
    offsets_by_partition = defaultdict(list)
    for message in broker.messages(spark).collect():
        offsets_by_partition[message.partition_id].append(message.msg_offset)
    assert sum(map(len, offsets_by_partition.values())) == 20
    assert all(
        sorted(offsets) == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )


def test_read_topic_raises_on_missing_folder(spark, folder):
    with pytest.raises(FileNotFoundError):
        read_topic(spark, folder("mistyped"))


def make_fluent_mock():
    """Return a chainable mock of a Spark reader or writer that records its options."""
    mock = MagicMock()
    mock.format.return_value = mock.option.return_value = mock.options.return_value = (
        mock
    )
    return mock


def get_recorded_options(mock):
    return (
        dict(call.args for call in mock.option.call_args_list)
        | mock.options.call_args.kwargs
    )


def test_kafka_subscription_options_and_message_schema(spark):
    reader = make_fluent_mock()
    reader.load.return_value = create_small_df(
        spark,
        [(b"", b"x", topic, 3, 9, START_TIME, 0) for topic in ("a", "c")],
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, timestampType int",
    )
    session = MagicMock(readStream=reader, sparkContext=spark.sparkContext)
    messages_df = read_topic(
        session, "kafka://broker.invalid:9092?security.protocol=SSL", ["a", "b"]
    )

    options = get_recorded_options(reader)
    reader.format.assert_called_once_with("kafka")
    assert options["kafka.bootstrap.servers"] == "broker.invalid:9092"
    assert options["kafka.security.protocol"] == "SSL"
    assert (options["subscribe"], options["startingOffsets"]) == ("a,b", "earliest")
    assert messages_df.dtypes == create_empty_df(spark, MESSAGE_SCHEMA).dtypes
    assert [row[:3] for row in messages_df.collect()] == [("a", 3, 9)]


def test_kafka_writer_sets_bootstrap_servers_and_topic():
    writer = make_fluent_mock()
    parse_broker_address("kafka://broker.invalid:9092?linger.ms=10").send(
        MagicMock(write=writer), "trips"
    )
    assert get_recorded_options(writer) == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "kafka.linger.ms": "10",
        "topic": "trips",
    }
    writer.save.assert_called_once_with()


def test_partition_values_round_trip_as_strings(spark, folder):
    values = [
        "0012",
        "1e5",
        " ",
        "",
        "a/b",
        "%2F",
        "..",
        "null",
        "\t\n",
        "\u8def",
        "A",
        "a",
        "\0:",
    ]
    df = make_single_column_df(spark, "part", values).withColumn("copy", F.col("part"))
    write_partitioned(df, folder("data"), ["part"])
    stored_df = read_partitioned(spark, folder("data"), df.schema, ["part"])
    assert_same_rows(collect_rows(stored_df), collect_rows(df))


def test_write_partitioned_sorts_files_and_splits_only_large_partitions(spark, folder):
    partition_column = (
        F.when(F.col("id") % 1000 == 0, "small").otherwise("large").alias("part")
    )
    df = spark.range(100_000, numPartitions=8).select(
        partition_column, F.xxhash64("id").alias("value")
    )
    with default_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "300k"}
    ):
        write_partitioned(df, folder("data"), ["part"], order=[F.desc("value")])
    assert len(get_parquet_mtimes(folder("data/part=small"))) == 1
    assert len(get_parquet_mtimes(folder("data/part=large"))) > 1
    for path in get_parquet_mtimes(folder("data")):
        values = pq.ParquetFile(path).read()["value"].to_pylist()
        assert values == sorted(values, reverse=True)


@pytest.mark.parametrize("partition_by", [(), MONTH_COLUMNS])
def test_snapshot_ignores_later_appends(spark, table, partition_by):
    tables.save_table(make_trip_df(spark, [make_trip("a")]), table, partition_by)
    snapshot_df = tables.snapshot_table(spark, table)
    tables.append_table(make_trip_df(spark, [make_trip("b")]), table)
    assert [row.key for row in snapshot_df.collect()] == ["a"]
    assert sorted(row.key for row in tables.read_table(spark, table).collect()) == [
        "a",
        "b",
    ]


def test_snapshot_supports_temp_views(spark, table):
    spark.range(5).createTempView(table)
    assert tables.snapshot_table(spark, table).count() == 5


def test_partitioned_files_can_be_registered(spark, table, folder):
    write_partitioned(
        make_trip_df(spark, [make_trip("a", time="0012-03-04 07")]), folder("data")
    )
    tables.register_table(spark, table, folder("data"))
    assert tables.read_table(spark, table).first().pickup_year == "0012"


def test_overwriting_external_table_preserves_location(spark, table, folder):
    make_trip_df(spark, [make_trip("old")]).write.parquet(folder("data"))
    tables.register_table(spark, table, folder("data"))
    tables.save_table(make_trip_df(spark, [make_trip("new")]), table)
    assert [row.key for row in spark.read.parquet(folder("data")).collect()] == ["new"]


def test_save_table_replaces_all_partitions_regardless_of_overwrite_mode(
    contrary_spark,
):
    workspace = Workspace(contrary_spark)
    for row in (make_trip("old", time="2011-01-01 00"), make_trip("new")):
        workspace.reopen()
        tables.save_table(
            make_trip_df(contrary_spark, [row]), workspace.table("trips"), MONTH_COLUMNS
        )
    stored_df = tables.snapshot_table(contrary_spark, workspace.table("trips"))
    assert [row.key for row in stored_df.collect()] == ["new"]


@pytest.mark.parametrize("rows", [[], [make_trip("a", time="0012-03-04 07")]])
def test_empty_catalog_rediscovers_table_even_after_relocation(spark, rows):
    workspace = Workspace(spark)
    Location(spark, workspace.path("tables/trips/_temporary")).make_folder()
    assert not tables.table_exists(spark, workspace.table("trips"))
    tables.save_table(
        make_trip_df(spark, rows), workspace.table("trips"), MONTH_COLUMNS
    )
    for copies in (1, 2, 4):
        workspace.reopen()
        stored_df = tables.read_table(spark, workspace.table("trips"))
        assert collect_rows(stored_df.select(*TRIP_COLUMNS)) == rows * copies
        backup_table = tables.rewrite_table(
            spark, workspace.table("trips"), lambda df: df.union(df)
        )
    workspace.reopen()
    assert tables.read_table(
        spark, workspace.table(backup_table.split(".")[1])
    ).count() == 4 * len(rows)
