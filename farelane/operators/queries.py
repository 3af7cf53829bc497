"""Each pipeline stage from raw payload to clean trip, exposed as a query over a data directory.

Use these to find the stage at which rows are dropped or corrupted.
"""

from pyspark.sql import DataFrame, SparkSession

from farelane.operators import records
from farelane.schema import MESSAGE_ID_COLUMNS, TRIP_TOPIC
from farelane.sources import archive
from farelane.sources.lines import read_lines


def scan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all lines from the file reader, including headers and blank lines."""
    return read_lines(spark, archive.restore_files(spark, data_dir))


def filter_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID and time of each archived message in the trip topic."""
    messages = archive.trip_messages(spark, data_dir)
    return records.filter_topics(messages, [TRIP_TOPIC]).select(
        *MESSAGE_ID_COLUMNS, "msg_time"
    )


def project_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every archived payload as a string, still encoded."""
    return records.select_payloads(archive.trip_messages(spark, data_dir))


def unwrap_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decoded line of every archived message, or null if it cannot be decoded."""
    messages = archive.trip_messages(spark, data_dir)
    return records.unwrap_messages(messages.select(*MESSAGE_ID_COLUMNS, "value"))


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight raw fields of every file line."""
    return records.split_fields(archive.trip_lines(spark, data_dir))


def calendar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year, month and date reporting keys of every file line."""
    return records.with_calendar_keys(_raw_pickup_times(spark, data_dir))


def hour_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour reporting key of every file line."""
    return records.with_hour_keys(_raw_pickup_times(spark, data_dir))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows with all thirteen columns populated, including duplicates."""
    return records.drop_incomplete(archive.staged_trips(spark, data_dir))


def deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct staged rows, including incomplete ones."""
    return records.deduplicate(archive.staged_trips(spark, data_dir))


def _raw_pickup_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_fields(spark, data_dir).select("file_id", "line_no", "pickup_datetime")
