"""Parquet tables for streaming appends and upserts.

Tables are hash-partitioned, usually by month, and each micro-batch reads and writes only the
partitions it affects. This keeps streaming state on shared storage rather than on the executors.
"""

import json
from collections.abc import Callable, Iterable, Sequence
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from farelane.filesystem import Location
from farelane.frames import create_empty_df
from farelane.operators.joins import Lookup
from farelane.operators.novelty import anti_join_stored
from farelane.sources.datasets import append_partitioned, write_partitioned
from farelane.streaming.sinks import for_each_batch
from farelane.workspace import materialize, materialize_with_metrics

Transform = Callable[[DataFrame], DataFrame]
# Returns the partition key expression, such as the month.
PartitionExpression = Callable[[], Column]

_NUM_PARTITIONS = 4096


class BatchLog:
    """An append-only table with idempotent writes, so replayed batches are not duplicated."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        locality: PartitionExpression = lambda: F.lit(0),
    ):
        self._spark = spark
        self._path = path
        self._locality = locality
        self._columns = StructType.fromDDL(schema).names
        self._schema = f"{schema}, part int, batch_id bigint"

    def read(self, partition_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given partitions (all by default), including the ``batch_id`` column."""
        return _read_partitions(self._spark, self._path, partition_ids, self._schema)

    def has(self, batch_id: int) -> bool:
        """Return whether any rows have been written for the batch."""
        return bool(
            Location(self._spark, f"{self._path}/part=*/batch_id={batch_id}").matches()
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch, overwriting any partial output from an interrupted attempt."""
        partition_cols = [
            _get_partition_id(self._locality()).alias("part"),
            F.lit(batch_id).alias("batch_id"),
        ]
        output_df = df.select(*self._columns, *partition_cols)
        write_partitioned(
            output_df, self._path, ["part", "batch_id"], keep_other_partitions=True
        )

    def add_new(
        self, df: DataFrame, batch_id: int, keys: Sequence[str] = ()
    ) -> DataFrame:
        """Append and return the distinct rows whose keys do not appear in an earlier batch.

        The keys default to all of the log's columns and must determine a row's partition.
        """
        df, partition_ids = materialize_with_partitions(df.distinct(), self._locality())
        existing_df = self.read(partition_ids).filter(F.col("batch_id") < batch_id)
        if not existing_df.isEmpty():
            df = materialize(anti_join_stored(existing_df, df, keys or self._columns))
        self.write(df, batch_id)
        return df


class KeyIndex:
    """An index of trip keys, partitioned by key prefix. Duplicate inserts are harmless."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def add(self, trips: DataFrame) -> None:
        keys = trips.select("key", _get_partition_id(key_prefix()).alias("part"))
        append_partitioned(keys, self._path, ["part"])

    def known(self, trips: DataFrame) -> DataFrame:
        """Return the distinct keys in ``trips`` that already exist in the index."""
        partition_ids = F.collect_set(_get_partition_id(key_prefix()))
        key_lookup = Lookup(
            trips.select("key").distinct(), ["key"], parts=partition_ids
        )
        index_df = _read_partitions(
            self._spark,
            self._path,
            key_lookup.metrics["parts"] or (),
            "key string, part int",
        )
        return key_lookup.join(index_df, "semi").distinct()


class LiveTable:
    """A table maintained by streaming upserts.

    Each partition is double-buffered across two slots. A batch merges its changes into the affected
    partitions, writes them to their inactive slots, and commits by switching slots in a small
    manifest. An interrupted batch therefore leaves the table unchanged, reads are plain scans, and
    storage never exceeds twice the table size. A reader's files remain until the batch after next.

    Args:
        merge: reduces existing rows and changes, which have the same columns, to the current rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Transform,
        locality: PartitionExpression,
    ):
        self._spark = spark
        self._path = path
        self._merge = merge
        self._locality = locality
        self._schema = f"{schema}, part int, slot int"

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self._rows(self._manifest()[1])

    def update(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert a batch of changes, skipping it if already committed."""
        last_batch_id, slots = self._manifest()
        if batch_id <= last_batch_id:
            return
        changes, partition_ids = materialize_with_partitions(changes, self._locality())
        existing_df = self._rows(
            {
                partition: slots[partition]
                for partition in partition_ids
                if partition in slots
            }
        )
        slots |= {partition: 1 - slots.get(partition, 1) for partition in partition_ids}
        merged_df = (
            self._merge(existing_df.unionByName(changes))
            .to(existing_df.schema)
            .withColumn("part", _get_partition_id(self._locality()))
            .withColumn(
                "slot",
                F.col("part").isin([p for p in partition_ids if slots[p]]).cast("int"),
            )
        )
        write_partitioned(
            merged_df, self._path, ["part", "slot"], keep_other_partitions=True
        )
        manifest = json.dumps({"batch_id": batch_id, "slots": sorted(slots.items())})
        self._manifest_file(batch_id).write_bytes(manifest.encode())

    def _manifest(self) -> tuple[int, dict[int, int]]:
        """Return the batch ID and partition-to-slot mapping from the latest complete manifest."""
        manifests = [{"batch_id": -1, "slots": []}]
        for file in filter(Location.exists, map(self._manifest_file, range(2))):
            with suppress(json.JSONDecodeError):
                manifests.append(json.loads(file.read_text()))
        latest = max(manifests, key=lambda manifest: manifest["batch_id"])
        return latest["batch_id"], dict(latest["slots"])

    def _manifest_file(self, batch_id: int) -> Location:
        return Location(self._spark, f"{self._path}/_manifest_{batch_id % 2}.json")

    def _rows(self, slots: dict[int, int]) -> DataFrame:
        paths = [
            f"{self._path}/part={partition}/slot={slot}"
            for partition, slot in slots.items()
        ]
        return _read_parquet(self._spark, self._path, paths, self._schema).drop(
            "part", "slot"
        )


@dataclass(frozen=True)
class DeduplicationKey:
    """The columns that identify duplicate rows and the partition expression used to store them."""

    schema: str
    locality: PartitionExpression


@dataclass(frozen=True)
class LiveReport:
    """A stateless streaming query and the table that holds its current result.

    Attributes:
        rows: transforms the input stream into the rows to aggregate.
        identity: optional deduplication key; only a row's first occurrence is counted.
        summarize: aggregates one batch of those rows into table rows.
        merge: combines table rows with the same partition key (``locality``).
        present: transforms the table into the final report.
    """

    rows: Transform
    identity: DeduplicationKey | None
    schema: str
    locality: PartitionExpression
    summarize: Transform
    merge: Transform
    present: Transform = lambda df: df

    def start(
        self, stream: DataFrame, path: str, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that incrementally updates the report at ``path``."""
        spark = stream.sparkSession

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if self.identity is not None:
                dedup_log = BatchLog(
                    spark, f"{path}/seen", self.identity.schema, self.identity.locality
                )
                batch_df = dedup_log.add_new(batch_df, batch_id)
            self._table(spark, path).update(self.summarize(batch_df), batch_id)

        return for_each_batch(
            self.rows(stream), process_batch, path, checkpoint, interval
        )

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Return the current rows, whether or not the stream is running."""
        return self.present(self._table(spark, path).read())

    def _table(self, spark: SparkSession, path: str) -> LiveTable:
        return LiveTable(spark, f"{path}/table", self.schema, self.merge, self.locality)


def key_prefix() -> Column:
    """Return the trip key prefix. It is usually the pickup month, so cardinality per batch is low."""
    return F.left("key", F.lit(len("yyyy-MM")))


def materialize_with_partitions(
    df: DataFrame, locality: Column
) -> tuple[DataFrame, list[int]]:
    """Materialize a DataFrame and return it with the distinct partition IDs of its rows."""
    df, metrics = materialize_with_metrics(
        df, parts=F.collect_set(_get_partition_id(locality))
    )
    return df, metrics["parts"] or []


def _get_partition_id(locality: Column) -> Column:
    """Hash a value to a partition ID. This caps the partition count, as dirty data can span any number of months."""
    return F.pmod(F.xxhash64(locality), F.lit(_NUM_PARTITIONS)).cast("int")


def _read_partitions(
    spark: SparkSession, root: str, partition_ids: Iterable[int] | None, schema: str
) -> DataFrame:
    pattern = (
        "*" if partition_ids is None else f"{{{','.join(map(str, partition_ids))}}}"
    )
    paths = Location(spark, f"{root}/part={pattern}").matches()
    return _read_parquet(spark, root, paths, schema).drop("part")


def _read_parquet(
    spark: SparkSession, root: str, paths: list[str], schema: str
) -> DataFrame:
    if not paths:
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*paths)
