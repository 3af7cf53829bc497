"""Streaming jobs exposed as queries over a data directory.

Each streams the whole archive into a fresh workspace and returns the final table.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.models.tariff import Tariff
from farelane.operators.joins import Lookup
from farelane.plans.reports import FARES_BY_MONTH
from farelane.quality.suites import default_suite
from farelane.schema import (
    CORRECTION_TOPIC,
    MONTH_COLUMNS,
    RAW_FIELDS,
    TRIP_COLUMNS,
    TRIP_TOPIC,
)
from farelane.sources import archive
from farelane.sources.lines import stream_lines, write_lines
from farelane.sources.tables import read_table
from farelane.sources.topics import read_topic
from farelane.streaming import corrections, ingestion, live_reports, scoring
from farelane.streaming.gate import StreamingQualityGate
from farelane.streaming.replay import replay_in_order
from farelane.streaming.tables import LiveReport
from farelane.workspace import Workspace

BOTH_TOPICS = (TRIP_TOPIC, CORRECTION_TOPIC)
FILE_BATCHES = 3


def ingest_topic_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of distinct complete trips from the trip topic."""
    table, checkpoint = _new_table_and_checkpoint(spark)
    source = archive.get_broker(data_dir)
    ingestion.consume(spark, checkpoint, source, [TRIP_TOPIC], table).awaitTermination()
    return read_table(spark, table).select(*TRIP_COLUMNS)


def stream_bounded_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archive in time order, deduplicating with a 24-hour watermark."""
    table, checkpoint = _new_table_and_checkpoint(spark)
    replay_in_order(
        archive.trip_messages(spark, data_dir),
        Workspace(spark).path("topics"),
        lambda messages: ingestion.ingest(messages, table, checkpoint, "24 hours"),
    )
    return read_table(spark, table)


def stream_parsed_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage one parsed row per message in the trip topic, including invalid messages."""
    table, checkpoint = _new_table_and_checkpoint(spark)
    ingestion.stage_messages(
        _stream_archived_messages(spark, data_dir), table, checkpoint
    ).awaitTermination()
    return read_table(spark, table)


def decode_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the trip and correction topics as decoded lines."""
    folder, checkpoint = _new_folder_and_checkpoint(spark)
    messages = _stream_archived_messages(spark, data_dir, BOTH_TOPICS)
    ingestion.export_lines(messages, folder, checkpoint).awaitTermination()
    return ingestion.exported_lines_table(spark, folder).read().drop("batch_id")


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the trip topic and return the rejected messages with their rejection reasons."""
    messages = _stream_archived_messages(spark, data_dir)
    quarantine_table, checkpoint = _new_table_and_checkpoint(spark)
    queries = [
        ingestion.ingest(messages, *_new_table_and_checkpoint(spark)),
        ingestion.quarantine(messages, quarantine_table, checkpoint),
    ]
    for query in queries:
        query.awaitTermination()
    return read_table(spark, quarantine_table).select(
        "partition_id", "msg_offset", "reason", "line"
    )


def upsert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert originals and corrections by key, and return the current version of every trip."""
    current = _run_live_report(
        corrections.CURRENT_TRIPS,
        _stream_archived_messages(spark, data_dir, BOTH_TOPICS),
    )
    return current.select(*TRIP_COLUMNS, "source_topic")


def stream_match_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fare changes from corrections sent within a week after the original trip message."""
    folder, checkpoint = _new_folder_and_checkpoint(spark)
    changes = corrections.FareChanges(spark, folder)
    changes.start(
        _stream_archived_messages(spark, data_dir, BOTH_TOPICS), checkpoint
    ).awaitTermination()
    return changes.read()


def stream_files_to_monthly_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build the monthly fare report from trip files over several micro-batches."""
    input_dir = Workspace(spark).path("inbox")
    lines = archive.trip_lines(spark, data_dir)
    num_files = max(
        len(lines.inputFiles()), spark.sparkContext.defaultParallelism, FILE_BATCHES
    )
    write_lines(lines.repartition(num_files, "file_id", "line_no"), input_dir)
    stream = stream_lines(
        spark, input_dir, files_per_batch=math.ceil(num_files / FILE_BATCHES)
    )
    return _run_live_report(live_reports.MONTHLY_FARES, stream)


def stream_fares_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build the hourly fare report from the trip topic."""
    return _run_live_report(
        live_reports.HOURLY_FARES, _stream_archived_messages(spark, data_dir)
    )


def stream_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten routes by ride count."""
    return _run_live_report(
        live_reports.TOP_ROUTES, _stream_archived_messages(spark, data_dir)
    )


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and invalid messages per day and flag days above the error rate threshold."""
    return _run_live_report(
        live_reports.TOPIC_HEALTH, _stream_archived_messages(spark, data_dir)
    )


def stream_sliding_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand per pickup cell over a one-hour window that slides every 15 minutes."""
    return _run_live_report(
        live_reports.SLIDING_DEMAND, _stream_archived_messages(spark, data_dir)
    )


def stream_pickup_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each cell's pickups into bursts."""
    return _run_live_report(
        live_reports.PICKUP_BURSTS, _stream_archived_messages(spark, data_dir)
    )


def stream_fare_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag incoming trips that cost far more than historical trips between the same cells."""
    table, checkpoint = _new_table_and_checkpoint(spark)
    messages = _stream_archived_messages(spark, data_dir)
    history = archive.stored_trips(spark, data_dir)
    scoring.alert_on_fares(messages, history, table, checkpoint).awaitTermination()
    return read_table(spark, table).drop(*MONTH_COLUMNS)


def stream_score_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a tariff model on the stored trips, save it, and use it to score every incoming trip."""
    model_path = Workspace(spark).path("tariff")
    Tariff.fit(archive.stored_trips(spark, data_dir)).save(spark, model_path)
    table, checkpoint = _new_table_and_checkpoint(spark)
    messages = _stream_archived_messages(spark, data_dir)
    scoring.score_fares(messages, model_path, table, checkpoint).awaitTermination()
    return read_table(spark, table).drop(*MONTH_COLUMNS)


def stream_gated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the trip topic by quarter and summarize published and quarantined trips by month."""
    gate, root = _replay_through_gate(archive.trip_messages(spark, data_dir))
    return (
        FARES_BY_MONTH.read(spark, root)
        .join(
            gate.set_aside().groupBy(*MONTH_COLUMNS).count(),
            list(MONTH_COLUMNS),
            "full",
        )
        .withColumnRenamed("count", "set_aside_rows")
        .fillna(0, ["total_ride", "set_aside_rows"])
    )


def release_set_aside_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate original and resent trips, then release quarantined trips that have no conflicts.

    The ``outcome`` column gives the reason for each trip that remains quarantined.
    """
    messages = archive.trip_messages(spark, data_dir).union(
        archive.resent_messages(spark, data_dir)
    )
    gate, root = _replay_through_gate(messages)
    outcomes = gate.release()
    monthly_totals = Lookup(
        FARES_BY_MONTH.read(spark, root).select(*MONTH_COLUMNS, "total_ride"),
        MONTH_COLUMNS,
    )
    month_rides = F.coalesce("total_ride", F.lit(0)).alias("month_rides")
    return monthly_totals.join(outcomes, "left").select(
        *RAW_FIELDS, "outcome", month_rides
    )


def _replay_through_gate(messages: DataFrame) -> tuple[StreamingQualityGate, str]:
    """Replay an archive through a new quality gate, and return the gate and its output root."""
    spark = messages.sparkSession
    root, checkpoint = _new_folder_and_checkpoint(spark)
    gate = StreamingQualityGate(spark, root, default_suite())
    folder = Workspace(spark).path("topics")
    replay_in_order(messages, folder, lambda stream: gate.start(stream, checkpoint))
    return gate, root


def _stream_archived_messages(
    spark: SparkSession, data_dir: str, topics: tuple[str, ...] = (TRIP_TOPIC,)
) -> DataFrame:
    return read_topic(spark, archive.get_broker(data_dir), topics)


def _new_table_and_checkpoint(spark: SparkSession) -> tuple[str, str]:
    """Return an unused output table name and checkpoint directory for a streaming query."""
    workspace = Workspace(spark)
    return workspace.table("output"), workspace.path("checkpoint")


def _new_folder_and_checkpoint(spark: SparkSession) -> tuple[str, str]:
    """Return unused output and checkpoint directories for a streaming query."""
    workspace = Workspace(spark)
    return workspace.path("output"), workspace.path("checkpoint")


def _run_live_report(report: LiveReport, stream: DataFrame) -> DataFrame:
    path, checkpoint = _new_folder_and_checkpoint(stream.sparkSession)
    report.start(stream, path, checkpoint).awaitTermination()
    return report.read(stream.sparkSession, path)
