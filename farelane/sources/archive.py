"""Readers for the named queries' data directory, which has one Parquet dataset per stage."""

from pyspark.sql import DataFrame, SparkSession

from farelane.schema import TRIP_SCHEMA
from farelane.sources.lines import write_lines
from farelane.sources.tables import register_table
from farelane.sources.topics import FolderBroker
from farelane.workspace import Workspace

DATASETS = (
    "trip_lines",
    "trip_messages",
    "resent_messages",
    "staged_trips",
    "stored_trips",
    "quality_suites",
)

LINE_SCHEMA = "file_id bigint, line_no bigint, line string"
SUITE_SCHEMA = "suite_name string, suite_json string"


def dataset_path(data_dir: str, name: str) -> str:
    """Return the file or directory path for one of the :data:`DATASETS`."""
    return f"{data_dir}/{name}.parquet"


def trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw trip lines with their file IDs and line numbers."""
    return spark.read.schema(LINE_SCHEMA).parquet(dataset_path(data_dir, "trip_lines"))


def get_broker(data_dir: str) -> FolderBroker:
    """Return a broker that exposes the archived topics as a streaming source."""
    return FolderBroker(dataset_path(data_dir, "trip_messages"))


def trip_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived messages of all topics as a batch."""
    return get_broker(data_dir).messages(spark)


def resent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the additional topic partitions, which hold trips resent by a second producer."""
    return FolderBroker(dataset_path(data_dir, "resent_messages")).messages(spark)


def staged_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest staged batch of trips, parsed but not cleaned."""
    return spark.read.schema(TRIP_SCHEMA).parquet(
        dataset_path(data_dir, "staged_trips")
    )


def stored_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the historical trips, which are complete and deduplicated."""
    return spark.read.schema(TRIP_SCHEMA).parquet(
        dataset_path(data_dir, "stored_trips")
    )


def quality_suites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the name and JSON definition of each user-defined suite."""
    return spark.read.schema(SUITE_SCHEMA).parquet(
        dataset_path(data_dir, "quality_suites")
    )


def register_dataset(spark: SparkSession, data_dir: str, name: str) -> str:
    """Register a dataset in the catalog, for jobs that read tables, and return its table name."""
    table = Workspace(spark).table(name)
    register_table(spark, table, dataset_path(data_dir, name))
    return table


def restore_files(spark: SparkSession, data_dir: str) -> str:
    """Write the archived lines back to text files and return the output directory."""
    output_dir = Workspace(spark).path("files")
    write_lines(trip_lines(spark, data_dir), output_dir)
    return output_dir
