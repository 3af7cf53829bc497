"""End-to-end pipelines from a topic or files to validated reports."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from farelane.plans.gates import publish_if_valid
from farelane.plans.loading import publish_file
from farelane.quality.suites import load_suite
from farelane.quality.validation import ValidationResult
from farelane.schema import TRIP_TOPIC
from farelane.sources.topics import Broker
from farelane.streaming.ingestion import consume


def consume_validate_publish(
    spark: SparkSession,
    *,
    source: str | Broker,
    checkpoint: str,
    table: str,
    root: str,
    topics: Sequence[str] = (TRIP_TOPIC,),
    suite_path: str | None = None,
    incremental: bool = False,
) -> ValidationResult:
    """Ingest new messages from the topics, then overwrite the four reports if the table is valid.

    If validation fails, the table is kept for debugging and the last good reports stay in place.
    """
    suite = load_suite(spark, suite_path)
    consume(spark, checkpoint, source, topics, table).awaitTermination()
    return publish_if_valid(spark, table, suite, root, incremental)


def file_to_reports(
    spark: SparkSession,
    *,
    path: str,
    broker: str | Broker,
    checkpoint: str,
    table: str,
    root: str,
    topic: str = TRIP_TOPIC,
    suite_path: str | None = None,
    incremental: bool = False,
) -> ValidationResult:
    """Publish trip files to a topic and run the consumer. Reruns resend messages but add no trips."""
    publish_file(spark, path, topic, broker)
    return consume_validate_publish(
        spark,
        source=broker,
        checkpoint=checkpoint,
        table=table,
        root=root,
        topics=[topic],
        suite_path=suite_path,
        incremental=incremental,
    )
