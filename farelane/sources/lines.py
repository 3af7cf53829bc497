"""Plain-text trip file I/O, with one trip per line and no special handling of headers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.sources.folders import row_index_in_partition, file_stream_reader

_BYTE_ORDER_MARK = "\ufeff"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or directory as one ``line`` per row, including blank lines."""
    return spark.read.text(path).toDF("line")


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from text files as they arrive in a directory."""
    return file_stream_reader(spark, files_per_batch).text(path).toDF("line")


def write_lines(lines: DataFrame, path: str) -> None:
    """Append the ``line`` column to a directory as text files that round-trip exactly."""
    line = F.col("line")
    # Readers strip a byte order mark (BOM) at the start of a file, so double it if it is data.
    has_leading_bom = (row_index_in_partition() == 0) & line.startswith(
        _BYTE_ORDER_MARK
    )
    escaped_line = F.when(
        has_leading_bom, F.concat(F.lit(_BYTE_ORDER_MARK), line)
    ).otherwise(line)
    lines.select(escaped_line.alias("line")).write.mode("append").text(path)
