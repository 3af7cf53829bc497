"""Message topics backed by a Kafka cluster or a directory of Parquet files.

Both backends return messages with the columns of :data:`farelane.schema.MESSAGE_SCHEMA`.
"""

import posixpath
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.filesystem import Location
from farelane.functions.wire import encode_line
from farelane.operators.joins import Lookup
from farelane.operators.records import filter_topics
from farelane.schema import MESSAGE_SCHEMA, TRIP_TOPIC
from farelane.sources.folders import row_index_in_partition, file_stream_reader

KAFKA_SCHEME = "kafka://"
BATCH_MESSAGES_PER_CORE = 4_000_000


def messages_per_batch(spark: SparkSession) -> int:
    """Return the maximum number of messages per micro-batch, scaled to the cluster size."""
    return BATCH_MESSAGES_PER_CORE * spark.sparkContext.defaultParallelism


@dataclass(frozen=True)
class KafkaBroker:
    """Topics on a Kafka cluster. Requires Spark's Kafka connector on the classpath.

    Attributes:
        client_options: producer or consumer settings, such as ``linger.ms``.
    """

    servers: str
    client_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def subscribe(
        self, spark: SparkSession, topics: Sequence[str], offsets: str
    ) -> DataFrame:
        records = (
            spark.readStream.format("kafka")
            .options(**self._client_settings())
            .option("subscribe", ",".join(topics))
            .option("startingOffsets", offsets)
            .option("maxOffsetsPerTrigger", messages_per_batch(spark))
            # Split skewed topic partitions across multiple tasks.
            .option("minPartitions", spark.sparkContext.defaultParallelism)
            .load()
        )
        return records.select(
            "topic",
            F.col("partition").cast("bigint").alias("partition_id"),
            F.col("offset").alias("msg_offset"),
            "key",
            "value",
            F.col("timestamp").alias("msg_time"),
            F.col("timestampType").alias("time_type"),
        )

    def send(self, payloads: DataFrame, topic: str) -> None:
        writer = payloads.write.format("kafka").options(**self._client_settings())
        writer.option("topic", topic).save()

    def _client_settings(self) -> dict[str, str]:
        settings = {**self.client_options, "bootstrap.servers": self.servers}
        return {f"kafka.{name}": value for name, value in settings.items()}


@dataclass(frozen=True)
class FolderBroker:
    """Topics stored as Parquet files, for replaying an archive or running without Kafka."""

    path: str
    files_per_batch: int | None = None

    def subscribe(
        self, spark: SparkSession, topics: Sequence[str], offsets: str
    ) -> DataFrame:
        if offsets != "earliest":
            raise ValueError("a folder can only be read from its earliest message")
        path = self.path
        location = Location(spark, self.path)
        if location.is_file():
            # The file stream source rejects a single file path but accepts a glob matching it.
            folder, name = posixpath.split(path)
            path = posixpath.join(folder, f"{{{name}}}")
        elif not location.exists():
            raise FileNotFoundError(f"no topic folder at {path}")
        return (
            file_stream_reader(spark, self.files_per_batch)
            .schema(MESSAGE_SCHEMA)
            .parquet(path)
        )

    def messages(self, spark: SparkSession) -> DataFrame:
        """Read all stored messages as a batch DataFrame."""
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)

    def deliver(self, messages: DataFrame) -> None:
        """Append fully formed messages, preserving their offsets and timestamps."""
        messages.write.mode("append").parquet(self.path)

    def send(self, payloads: DataFrame, topic: str) -> None:
        """Append payloads. Each task writes one topic partition, starting at its end offset."""
        spark = payloads.sparkSession
        messages = payloads.select(
            F.lit(topic).alias("topic"),
            F.spark_partition_id().cast("bigint").alias("partition_id"),
            row_index_in_partition().alias("msg_offset"),
            F.lit(None).cast("binary").alias("key"),
            "value",
            F.current_timestamp().alias("msg_time"),
            F.lit(0).alias("time_type"),
        )
        if Location(spark, self.path).exists():
            existing = filter_topics(self.messages(spark), [topic])
            end_offsets = existing.groupBy("partition_id").agg(
                (F.max("msg_offset") + 1).alias("end")
            )
            messages = (
                Lookup(end_offsets, ["partition_id"])
                .join(messages, "left")
                .withColumn(
                    "msg_offset", F.col("msg_offset") + F.coalesce("end", F.lit(0))
                )
                .select(messages.columns)
            )
        self.deliver(messages)


Broker = KafkaBroker | FolderBroker


def parse_broker_address(address: str | Broker) -> Broker:
    """Parse ``kafka://host:port[,host:port]`` as a cluster and any other string as a directory.

    Client options go in the query string: ``kafka://host:9092?linger.ms=10&security.protocol=SSL``.
    """
    if not isinstance(address, str):
        return address
    if address.startswith(KAFKA_SCHEME):
        servers, _, options = address.removeprefix(KAFKA_SCHEME).partition("?")
        return KafkaBroker(servers, dict(parse_qsl(options, keep_blank_values=True)))
    return FolderBroker(address)


def publish_lines(lines: DataFrame, topic: str, target: str | Broker) -> None:
    """Send every ``line`` to a topic as a keyless message in the wire format, without a shuffle."""
    payloads = lines.select(encode_line(F.col("line")).cast("binary").alias("value"))
    parse_broker_address(target).send(payloads, topic)


def read_topic(
    spark: SparkSession,
    source: str | Broker,
    topics: Sequence[str] = (TRIP_TOPIC,),
    starting_offsets: str = "earliest",
) -> DataFrame:
    """Stream messages from ``topics``, which sets both the subscription and the topic filter."""
    return filter_topics(
        parse_broker_address(source).subscribe(spark, topics, starting_offsets), topics
    )
