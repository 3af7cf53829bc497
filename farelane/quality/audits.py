"""Ingestion audits for file lines, message offsets and arrival delays."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.frames import union_by_name
from farelane.functions.lines import rejection_reason
from farelane.functions.times import DAY, month_label, month_number
from farelane.operators.ordering import exact_percentiles, with_previous_row
from farelane.operators.readings import filter_valid_pickup_times
from farelane.operators.records import (
    filter_topics,
    line_records,
    message_records,
    split_fields,
)
from farelane.schema import RAW_FIELDS, TRIP_TOPIC

_DROP_REASON_COLUMNS = {
    "header": "header_lines",
    "too_few_fields": "short_lines",
    "no_hour": "no_hour_lines",
}


def audit_file_load(lines: DataFrame) -> DataFrame:
    """Count the rejected (by reason), duplicate and kept lines for each ``file_id``.

    A trip is attributed to the first file that contains it. Line order within a file does not
    affect the counts, so no sort is needed.
    """
    line_counts = (
        lines.withColumn("fault", rejection_reason(F.col("line")))
        .groupBy("file_id", "fault")
        .agg(F.count("*").alias("lines"))
    )
    kept_counts = (
        line_records(lines.select("file_id", "line"))
        .groupBy("record")
        .agg(F.min("file_id").alias("file_id"))
        .groupBy("file_id")
        .agg(F.count("*").alias("kept"))
    )

    def count_lines(reason: str | None) -> Column:
        return F.sum(
            F.when(F.col("fault").eqNullSafe(reason), F.col("lines")).otherwise(0)
        )

    return (
        union_by_name(line_counts, kept_counts)
        .fillna(0, ["lines", "kept"])
        .groupBy("file_id")
        .agg(
            F.sum("lines").alias("line_count"),
            *(
                count_lines(reason).alias(name)
                for reason, name in _DROP_REASON_COLUMNS.items()
            ),
            (count_lines(None) - F.sum("kept")).alias("repeated_lines"),
            F.sum("kept").alias("kept_lines"),
        )
    )


def audit_topic_offsets(messages: DataFrame) -> DataFrame:
    """Count duplicate messages, missing offsets and out-of-order timestamps per topic partition."""
    partition_columns = ["topic", "partition_id"]
    offsets = messages.groupBy(*partition_columns, "msg_offset").agg(
        F.min("msg_time").alias("msg_time"), F.count("*").alias("copies")
    )
    min_offset = F.min("msg_offset")
    max_offset = F.max("msg_offset")
    offset_count = F.count("*")
    return (
        with_previous_row(offsets, partition_columns, "msg_offset")
        .groupBy(*partition_columns)
        .agg(
            offset_count.alias("message_count"),
            (F.sum("copies") - offset_count).alias("extra_copies"),
            min_offset.alias("first_offset"),
            max_offset.alias("last_offset"),
            (max_offset - min_offset - (offset_count - 1)).alias("missing_offsets"),
            F.count_if(F.col("msg_offset") - 1 > F.col("previous.msg_offset")).alias(
                "gap_count"
            ),
            F.count_if(F.col("msg_time") < F.col("previous.msg_time")).alias(
                "time_reversals"
            ),
        )
    )


def compute_arrival_delays(messages: DataFrame) -> DataFrame:
    """Compute exact percentiles of the seconds from pickup to first message, by arrival month.

    A trip is early if it was sent before its pickup, and late if sent a day or more after it.
    """
    first_arrivals = (
        message_records(filter_topics(messages, [TRIP_TOPIC]), "msg_time")
        .groupBy("record")
        .agg(F.unix_seconds(F.min("msg_time")).alias("arrival"))
    )
    delays = filter_valid_pickup_times(
        split_fields(first_arrivals, RAW_FIELDS[:3], column="record")
    ).select(
        month_number(F.col("arrival")).alias("arrival_month"),
        (F.col("arrival") - F.col("pickup_second")).alias("delay"),
    )

    def count_trips_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("frequency")).otherwise(0))

    return exact_percentiles(
        delays,
        ["arrival_month"],
        "delay",
        {"p50_seconds": 50, "p95_seconds": 95, "p99_seconds": 99, "max_seconds": 100},
        F.sum("frequency").alias("trip_count"),
        count_trips_where(F.col("delay") < 0).alias("early_trips"),
        count_trips_where(F.col("delay") >= DAY).alias("late_trips"),
    ).withColumn("arrival_month", month_label(F.col("arrival_month")))
