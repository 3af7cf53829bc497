"""Contiguous, size-balanced sharding using a distributed prefix sum, without Python UDFs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelane.llm.corpus import text_or_empty
from farelane.workspace import materialize

# Per-record storage overhead in bytes: a 64-bit length field.
RECORD_OVERHEAD = 8


def record_size() -> Column:
    """Return a document's size in a shard, in bytes. A null text is treated as empty."""
    return F.octet_length(text_or_empty()).cast("bigint") + RECORD_OVERHEAD


def assign_shards(
    df: DataFrame, shards: int, size: Column, order_by: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add ``shard`` and ``slot``, splitting the sorted rows into ranges of similar byte size.

    Rows are range-partitioned, and a prefix sum of the partition totals gives each its global byte
    offset. A row is assigned to the shard whose byte range contains its midpoint, so no shard
    misses its target size by more than the largest row. Slots are zero-based within each shard.

    Null keys sort first. Ties and duplicate rows each get a slot, in no particular order, and are
    distributed across partitions like other rows. A null or negative size is treated as 0. A row
    larger than the target size can leave an adjacent shard empty. Empty input produces empty
    output. Existing ``shard`` and ``slot`` columns are replaced and all others are preserved.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    keyed = df.withColumn("slot", F.greatest(size.cast("bigint"), F.lit(0))).select(
        F.struct(*order_by).alias("key"),
        F.monotonically_increasing_id().alias("tie_break"),
        F.col("slot").alias("bytes"),
        F.struct("*").dropFields("shard", "slot").alias("row"),
    )
    # Range bounds come from a sample, so materialize the partition ids to keep them stable.
    partitioned = materialize(
        keyed.repartitionByRange("key", "tie_break").withColumn(
            "part", F.spark_partition_id()
        )
    )

    partition_window = Window.partitionBy("part").orderBy("key", "tie_break")
    running_bytes = F.sum("bytes").over(
        partition_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    twice_midpoint = (
        2 * (F.col("bytes_before") + running_bytes) - F.col("bytes")
    ).cast("decimal(20,0)")
    twice_total = F.greatest(2 * F.col("all_bytes"), F.lit(1))
    shard_id = F.call_function("div", twice_midpoint * shards, twice_total)
    sharded = partitioned.join(
        F.broadcast(_compute_partition_offsets(partitioned)), "part"
    ).select(
        "row",
        F.least(shard_id, F.lit(shards - 1)).cast("int").alias("shard"),
        (F.col("rows_before") + F.row_number().over(partition_window)).alias("number"),
    )

    shard_starts = sharded.groupBy("shard").agg(F.min("number").alias("first"))
    slot = (F.col("number") - F.col("first")).alias("slot")
    return sharded.join(F.broadcast(shard_starts), "shard").select(
        "row.*", "shard", slot
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of :func:`assign_shards` to a new directory, partitioned by shard.

    A large shard is written by several tasks; sorting its files by name gives slot order.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _compute_partition_offsets(partitioned: DataFrame) -> DataFrame:
    """Return one row per partition with its byte offset, row offset and the overall byte total."""
    totals = partitioned.groupBy("part").agg(
        F.sum("bytes").alias("bytes"), F.count("*").alias("rows")
    )
    running_window = Window.orderBy("part")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return totals.select(
        "part",
        (F.sum("bytes").over(running_window) - F.col("bytes")).alias("bytes_before"),
        (F.sum("rows").over(running_window) - F.col("rows")).alias("rows_before"),
        F.sum("bytes").over(full_window).alias("all_bytes"),
    )
