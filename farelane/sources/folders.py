"""Shared helpers for file-based sources and sinks."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

BATCH_BYTES_PER_CORE = 512 << 20

_ROW_BITS = 33


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a file stream reader that processes a backlog in bounded micro-batches.

    Overrides ``maxFileAge``, since by default Spark skips files over a week older than the newest.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch is not None:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    num_cores = spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", BATCH_BYTES_PER_CORE * num_cores)


def row_index_in_partition() -> Column:
    """Return each row's zero-based index within its partition, and so within its output file."""
    return F.monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)
