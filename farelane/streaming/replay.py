"""Replay a message archive in chronological order."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelane.functions.times import month_number
from farelane.operators.records import filter_topics
from farelane.schema import MESSAGE_SCHEMA, TRIP_TOPIC
from farelane.sources.datasets import repartition_for_write
from farelane.sources.folders import file_stream_reader

MONTHS_PER_QUARTER = 3

_UNLIMITED_FILES = 2**31 - 1
# Row groups are not splittable, so keep them small to decode each period's file in parallel.
_ROW_GROUP_BYTES = 2 << 20


def replay_in_order(
    messages: DataFrame,
    folder: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    topics: Sequence[str] = (TRIP_TOPIC,),
    months_per_batch: int = MONTHS_PER_QUARTER,
) -> None:
    """Replay ``topics`` through a streaming job, one UTC calendar period of ``msg_time`` at a time.

    The file stream source does not read files in message order, so use this to backfill jobs that
    expect time to advance. The archive is partitioned by period into the new ``folder`` in one
    pass. Each non-empty period then becomes one micro-batch, oldest first, regardless of archive
    or cluster size. ``start_query`` must use the same checkpoint on every call.
    """
    spark = messages.sparkSession
    observation = Observation()
    period = F.floor(month_number(F.unix_seconds("msg_time")) / months_per_batch)
    partitioned = repartition_for_write(
        filter_topics(messages, topics).withColumn("period", period), ["period"]
    )
    observed = partitioned.observe(
        observation, F.collect_set("period").alias("periods")
    )
    writer = observed.write.option("parquet.block.size", _ROW_GROUP_BYTES)
    writer.partitionBy("period").parquet(folder)

    periods = [str(number) for number in sorted(observation.get["periods"])] or ["none"]
    for count in range(1, len(periods) + 1):
        path_glob = f"{folder}/period={{{','.join(periods[:count])}}}"
        start_query(
            file_stream_reader(spark, _UNLIMITED_FILES)
            .schema(MESSAGE_SCHEMA)
            .parquet(path_glob)
        ).awaitTermination()
