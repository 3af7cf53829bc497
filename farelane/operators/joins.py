"""Joins that handle skewed keys by broadcasting or salting."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, AtomicType, BinaryType, NumericType, StringType

from farelane.frames import create_small_df
from farelane.session import shuffle_partitions
from farelane.workspace import materialize_with_metrics

BROADCAST_SETTING = "spark.farelane.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20

_FIELD_BYTES = 16
_SAMPLE_FRACTION = 0.01
# A key is hot above this fraction of the average rows per partition. Its shards are far smaller,
# since they are hash partitioned and several may land in the same partition.
_HOT_KEY_FRACTION = 1 / 4
_SHARD_FRACTION = 1 / 32
# In a stream any key can become hot later, so each gets at least this many shards.
_STREAM_SHARDS = 32


class Lookup:
    """A lookup table with one row per key, to be joined to a large DataFrame.

    It is materialized once and its size is estimated during the write. If it fits within
    ``spark.farelane.broadcastBytes`` it is broadcast. Otherwise a shuffle join is used, with each
    hot key salted into several shards and its lookup row replicated for each.

    Args:
        weight: a column with the expected number of matching rows for each key; keys missing from
            the lookup must then be rare. If omitted, hot keys are detected by sampling the left
            side, which affects only partitioning.
        metrics: additional aggregates over the lookup's rows, exposed as ``metrics``.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        weight: str | None = None,
        **metrics: Column,
    ):
        self._keys, self._weight = list(keys), weight
        self.frame, self.metrics = materialize_with_metrics(
            df, _rows=F.count("*"), _bytes=F.sum(_estimate_row_bytes(df)), **metrics
        )
        self.row_count: int = self.metrics.pop("_rows")
        broadcast_threshold = int(
            df.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
        )
        self.is_broadcast = (self.metrics.pop("_bytes") or 0) <= broadcast_threshold

    def join(
        self, df: DataFrame, how: str = "inner", *, names: Sequence[str] | None = None
    ) -> DataFrame:
        """Join ``df``, as the left side, to the lookup. Streaming input requires a ``weight``.

        Args:
            how: ``inner``, ``left``, ``semi`` or ``anti``.
            names: aliases for all the lookup's columns, in order.
        """
        aliases = dict(
            zip(self.frame.columns, names or self.frame.columns, strict=True)
        )
        lookup = self.frame.toDF(*aliases.values())
        keys = [aliases[key] for key in self._keys]
        if self.is_broadcast:
            return df.join(F.broadcast(lookup), keys, how)
        if self._weight is None:
            key_counts = (
                df.sample(_SAMPLE_FRACTION, seed=0).groupBy(F.xxhash64(*keys)).count()
            )
        else:
            key_counts = lookup.select(F.xxhash64(*keys), aliases[self._weight])
        return _salted_join(df, lookup, keys, how, _hot_key_shard_counts(key_counts))


def semi_join_by_hash(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi join ``left`` to ``right`` on the key hash. Collisions cause rare false positives.

    Only hashes are compared, so far more keys can be broadcast than with an exact semi join.
    """
    key_hash = F.xxhash64(*keys).alias("_wanted")
    hash_lookup = Lookup(right.select(key_hash).distinct(), ["_wanted"])
    return hash_lookup.join(left.select("*", key_hash), "semi").drop("_wanted")


def _hot_key_shard_counts(key_counts: DataFrame) -> dict[int, int]:
    """Map each hot key's hash to its shard count, given row counts per key hash.

    There are at most four hot keys for each shuffle partition.
    """
    key_counts, metrics = materialize_with_metrics(
        key_counts.toDF("key_hash", "rows"), total=F.sum("rows")
    )
    rows_per_task = (metrics["total"] or 0) / shuffle_partitions(
        key_counts.sparkSession
    )
    hot_keys = key_counts.filter(
        F.col("rows") > max(rows_per_task * _HOT_KEY_FRACTION, 1)
    ).collect()
    return {
        key_hash: math.ceil(count / (rows_per_task * _SHARD_FRACTION))
        for key_hash, count in hot_keys
    }


def _salted_join(
    left: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str,
    shard_counts: dict[int, int],
) -> DataFrame:
    # The merge hints stop Spark from broadcasting an oversized lookup based on its compressed size.
    if not shard_counts and not left.isStreaming:
        return left.join(lookup.hint("merge"), keys, how)
    hot_keys = create_small_df(
        left.sparkSession,
        list(shard_counts.items()),
        "_key_hash bigint, _shards bigint",
    )
    shard_count = F.greatest(
        "_shards", F.lit(_STREAM_SHARDS if left.isStreaming else 1)
    )

    def with_shard(df: DataFrame, shard: Column) -> DataFrame:
        joined = df.join(
            F.broadcast(hot_keys), F.xxhash64(*keys) == F.col("_key_hash"), "left"
        )
        return joined.select(*df.columns, shard.alias("_shard"))

    # The partition ID spreads even identical rows across shards and is stable across task retries.
    salt = F.xxhash64(F.spark_partition_id(), *left.columns)
    salted_left = with_shard(left, F.pmod(salt, shard_count))
    replicated_lookup = with_shard(
        lookup, F.explode(F.sequence(F.lit(0), shard_count - 1))
    )
    return salted_left.join(
        replicated_lookup.hint("merge"), [*keys, "_shard"], how
    ).drop("_shard")


def _estimate_row_bytes(df: DataFrame) -> Column:
    size = F.lit(_FIELD_BYTES * len(df.columns)).cast("bigint")
    for field in df.schema:
        data_type = field.dataType
        if isinstance(data_type, StringType | BinaryType):
            size += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, NumericType
        ):
            size += F.coalesce(F.array_size(field.name), F.lit(0)) * _FIELD_BYTES
        elif not isinstance(data_type, AtomicType):
            raise TypeError(f"cannot measure the nested column {field.name}")
    return size
