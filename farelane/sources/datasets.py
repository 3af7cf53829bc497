"""Parquet datasets partitioned by string columns, usually the month."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelane.filesystem import Location
from farelane.frames import create_empty_df
from farelane.schema import MONTH_COLUMNS

# High enough that a small month rarely shares a shuffle partition with a skewed month and gets
# split with it, but low enough that Spark still tracks the size of each shuffle partition.
_NUM_BUCKETS = 1000

# NUL is the only invalid path character that Spark does not escape. The placeholder is longer than
# any year or month string, so it cannot collide with one.
_NUL, _NUL_STAND_IN = "\x00", "(NUL byte)"


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = MONTH_COLUMNS,
    *,
    order: Sequence[Column] = (),
    keep_other_partitions: bool = False,
) -> None:
    """Overwrite a partitioned dataset, or with ``keep_other_partitions`` only partitions in ``df``.

    Rows are sorted by ``order`` within each file, which does not require a global sort.
    """
    (
        repartition_for_write(df, partition_by)
        .sortWithinPartitions(*partition_by, *order)
        .write.mode("overwrite")
        .option(
            "partitionOverwriteMode", "dynamic" if keep_other_partitions else "static"
        )
        .partitionBy(*partition_by)
        .parquet(path)
    )


def append_partitioned(
    df: DataFrame, path: str, partition_by: Sequence[str] = MONTH_COLUMNS
) -> None:
    """Append rows to a partitioned dataset, creating it if it does not exist."""
    repartition_for_write(df, partition_by).write.mode("append").partitionBy(
        *partition_by
    ).parquet(path)


def read_partitioned(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partition_by: Sequence[str] = MONTH_COLUMNS,
) -> DataFrame:
    """Read a partitioned dataset with columns in schema order and partition values as strings.

    The explicit schema prevents ``2012`` from being inferred as a number and allows reading an
    empty dataset. Returns an empty DataFrame if the path does not exist.
    """
    if not Location(spark, path).exists():
        return create_empty_df(spark, schema)
    return restore_partition_values(
        spark.read.schema(schema).parquet(path), partition_by
    ).select(schema.names)


def repartition_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance rows so a small partition is written by one task and a large one by many."""
    if not partition_by:
        return df
    escaped = {
        n: F.replace(n, F.lit(_NUL), F.lit(_NUL_STAND_IN))
        for n in _texts(df, partition_by)
    }
    return df.withColumns(escaped).hint("rebalance", _NUM_BUCKETS, *partition_by)


def restore_partition_values(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Unescape NULs in partition values and restore empty strings, which are read back as null."""
    restored = {
        name: F.coalesce(F.replace(name, F.lit(_NUL_STAND_IN), F.lit(_NUL)), F.lit(""))
        for name in _texts(df, partition_by)
    }
    return df.withColumns(restored)


def _texts(df: DataFrame, columns: Sequence[str]) -> list[str]:
    return [name for name, dtype in df.dtypes if name in columns and dtype == "string"]
