"""Streaming sinks with exactly-once write semantics."""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from farelane.filesystem import Location
from farelane.frames import create_empty_df
from farelane.session import default_settings, is_local
from farelane.sources.tables import (
    STREAM_METADATA_DIR,
    append_table,
    prepare_table_for_append,
    read_table,
    table_location,
)
from farelane.workspace import scratch_scope

STREAM_SETTINGS = {
    # Watermarked state can hold a full day of trips, so store it on disk with RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def append_stream(
    stream: DataFrame, table: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Append a stream to a catalog table that remains queryable while the stream runs."""
    spark = stream.sparkSession
    table_path = table_location(stream.sparkSession, table)
    _require_checkpoint_for_output(spark, checkpoint, table_path)
    _require_output_for_checkpoint(
        spark, checkpoint, f"{table_path}/{STREAM_METADATA_DIR}"
    )
    Location(spark, table_path).make_folder()
    writer = (
        _build_stream_writer(stream, checkpoint, interval)
        .format("parquet")
        .option("path", table_path)
    )
    with _stream_defaults(spark):
        return writer.toTable(table)


def append_missing(
    stream: DataFrame,
    table: str,
    checkpoint: str,
    interval: str | None = None,
    *,
    rows_of: Callable[[DataFrame], DataFrame],
    missing: Callable[[DataFrame, DataFrame], DataFrame],
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append each micro-batch to a regular catalog table, skipping rows that already exist.

    The table is the stream's only state, so a replayed batch appends only its unwritten rows.

    Args:
        rows_of: transforms a batch into deduplicated rows with the table's schema.
        missing: takes the existing rows and the batch rows, and returns the new ones.
    """
    spark = stream.sparkSession
    _require_output_for_checkpoint(spark, checkpoint, table_location(spark, table))
    prepare_table_for_append(
        spark,
        table,
        rows_of(create_empty_df(spark, stream.schema)).schema,
        partition_by,
    )
    table_path = table_location(spark, table)

    def append_batch(batch_df: DataFrame, _: int) -> None:
        new_df = rows_of(batch_df)
        if Location(spark, table_path).has_data():
            new_df = missing(read_table(spark, table), new_df)
        append_table(new_df, table)

    return _start_foreach_batch(stream, append_batch, checkpoint, interval)


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    output_path: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch and its ID to a handler that writes to a dedicated output directory.

    The last batch may be replayed after a restart, so the handler must be idempotent.
    """
    _require_checkpoint_for_output(stream.sparkSession, checkpoint, output_path)
    _require_output_for_checkpoint(stream.sparkSession, checkpoint, output_path)
    return _start_foreach_batch(stream, handler, checkpoint, interval)


def _start_foreach_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    empty_df = create_empty_df(stream.sparkSession, stream.schema)

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The union rebinds the batch to the caller's session, where AQE is still enabled.
        with scratch_scope():
            handler(empty_df.union(batch_df), batch_id)

    return (
        _build_stream_writer(stream, checkpoint, interval)
        .foreachBatch(handle_batch)
        .start()
    )


def _build_stream_writer(
    stream: DataFrame, checkpoint: str, interval: str | None
) -> DataStreamWriter:
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    if interval is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval)


def _stream_defaults(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that applies streaming defaults, which a query copies at startup."""
    settings = dict(STREAM_SETTINGS)
    if is_local(spark):
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return default_settings(spark, settings)


def _require_checkpoint_for_output(
    spark: SparkSession, checkpoint: str, output_path: str
) -> None:
    """Reject a new checkpoint for existing output: batch IDs restart at 0 and would be skipped as committed."""
    has_started = Location(spark, f"{checkpoint}/offsets").has_data()
    if Location(spark, output_path).has_data() and not has_started:
        raise ValueError(
            f"{output_path} holds rows that the checkpoint {checkpoint} did not write"
        )


def _require_output_for_checkpoint(
    spark: SparkSession, checkpoint: str, output_path: str
) -> None:
    """Reject a checkpoint whose output is missing: its committed batches would be silently skipped."""
    has_commits = Location(spark, f"{checkpoint}/commits").has_data()
    if has_commits and not Location(spark, output_path).exists():
        raise ValueError(
            f"{output_path} lacks the rows that the checkpoint {checkpoint} has written"
        )
