"""Streaming ingestion from message topics into tables."""

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelane.functions.lines import field, rejection_reason
from farelane.functions.times import DAY
from farelane.operators.novelty import anti_join_stored, unstored_trips
from farelane.operators.readings import with_non_null_columns, filter_valid_pickup_times
from farelane.operators.records import (
    message_records,
    parse_lines,
    parse_records,
    unwrap_messages,
)
from farelane.schema import MESSAGE_ID_COLUMNS, MESSAGE_ID_SCHEMA, MONTH_COLUMNS
from farelane.sources.topics import Broker, read_topic
from farelane.streaming.sinks import append_missing, append_stream, for_each_batch
from farelane.streaming.tables import BatchLog, Transform
from farelane.workspace import materialize

# Spark's watermark starts at the Unix epoch, so events at or before it would count as late, even
# from a producer whose clock was reset to 1970. Event time is therefore pickup time + 2,000 years.
_EVENT_TIME_SHIFT = 730_485 * DAY
_OFFSET_RANGE_BITS = 24


def consume(
    spark: SparkSession,
    checkpoint: str,
    source: str | Broker,
    topics: Sequence[str],
    table: str,
    watermark: str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Subscribe to topics from their earliest offset and :func:`ingest` them."""
    return ingest(
        read_topic(spark, source, topics), table, checkpoint, watermark, interval
    )


def ingest(
    messages: DataFrame,
    table: str,
    checkpoint: str,
    watermark: str | None = None,
    interval: str | None = None,
    labels: Mapping[str, Column] | None = None,
) -> StreamingQuery:
    """Deduplicate the complete trips in a message stream and append them to a table.

    Each batch is deduplicated against the table's matching month partitions. Late trips are
    therefore never dropped, the stream is stateless, and the table may be backfilled, merged into
    or repaired while the stream is stopped.

    Args:
        watermark: deduplicate against streaming state instead of reading the table, retaining
            trips for this long in pickup time, such as ``1 day``. Trips that arrive later are
            dropped, and the stream must be the table's only writer.
        labels: extra columns to add to the rows written by this run.
    """

    def add_labels(trips: DataFrame) -> DataFrame:
        return trips.withColumns(dict(labels or {}))

    if watermark is None:
        return append_trips(messages, add_labels, table, checkpoint, interval)
    return append_stream(
        add_labels(_deduplicate_with_watermark(messages, watermark)),
        table,
        checkpoint,
        interval,
    )


def append_trips(
    messages: DataFrame,
    transform: Transform,
    table: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append to a month-partitioned table, writing at most one row per distinct trip.

    ``transform`` may filter trips and add columns, but must preserve the raw and month columns.
    """
    return append_missing(
        message_records(messages),
        table,
        checkpoint,
        interval,
        rows_of=lambda records: transform(parse_records(records.distinct())),
        missing=unstored_trips,
        partition_by=MONTH_COLUMNS,
    )


def _deduplicate_with_watermark(messages: DataFrame, watermark: str) -> DataFrame:
    records = message_records(messages, "msg_time")
    candidates = (
        filter_valid_pickup_times(
            records.withColumn(
                "pickup_datetime", field(F.col("record"), "pickup_datetime")
            )
        )
        # A pickup after its message time is a clock error and would advance the watermark too far.
        .filter(F.col("pickup_second") <= F.unix_seconds("msg_time")).select(
            "record",
            F.timestamp_seconds(F.col("pickup_second") + _EVENT_TIME_SHIFT).alias(
                "event_time"
            ),
        )
    )
    watermarked = drop_local_duplicates(candidates).withWatermark(
        "event_time", watermark
    )
    return parse_records(watermarked.dropDuplicates().select("record"))


def drop_local_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch, before any shuffle.

    Unlike a batch ``distinct``, stateful deduplication has no map-side step, so every copy of a
    heavily duplicated row would otherwise be shuffled to the same task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)


def stage_messages(
    messages: DataFrame, table: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Append every message to a staging table, parsed but not cleaned. The query is stateless."""
    parsed = parse_lines(unwrap_messages(messages.select("value")))
    return append_stream(parsed, table, checkpoint, interval)


def export_lines(
    messages: DataFrame, folder: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Write each message's ID columns and decoded ``line``, deduplicated by message ID."""
    output_table = exported_lines_table(messages.sparkSession, folder)

    def write_batch(lines: DataFrame, batch_id: int) -> None:
        output_table.add_new(lines, batch_id, MESSAGE_ID_COLUMNS)

    lines = unwrap_messages(messages.select(*MESSAGE_ID_COLUMNS, "value"))
    return for_each_batch(lines, write_batch, folder, checkpoint, interval)


def exported_lines_table(spark: SparkSession, folder: str) -> BatchLog:
    """Return the table that :func:`export_lines` writes to ``folder``."""
    return BatchLog(spark, folder, f"{MESSAGE_ID_SCHEMA}, line string", offset_range)


def offset_range() -> Column:
    """Return the high-order offset bits, which bucket messages sent at about the same time."""
    return F.shiftright("msg_offset", _OFFSET_RANGE_BITS)


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Return messages that yield no trip, with ``reason``, ``line`` and original ``payload``."""
    decoded = unwrap_messages(messages.withColumn("payload", F.col("value")))
    reason = (
        F.when(F.col("payload").isNull(), "no_payload")
        .when(F.col("line").isNull(), "undecodable")
        .otherwise(rejection_reason(F.col("line")))
    )
    return with_non_null_columns(decoded, reason=reason).select(
        *MESSAGE_ID_COLUMNS, "reason", "line", "payload"
    )


def quarantine(
    messages: DataFrame, table: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Write the messages that :func:`ingest` rejects to a dead-letter table. Run alongside it."""
    return append_missing(
        rejected_messages(messages),
        table,
        checkpoint,
        interval,
        rows_of=lambda rejected: rejected.distinct(),
        missing=lambda stored, incoming: anti_join_stored(
            stored, materialize(incoming), MESSAGE_ID_COLUMNS
        ),
    )
