"""Process corrections: trips republished with the same key on a separate topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelane.functions.lines import field
from farelane.functions.times import WEEK, period_number
from farelane.functions.values import parse_amount
from farelane.operators.joins import Lookup, semi_join_by_hash
from farelane.operators.records import message_records, parse_records, split_fields
from farelane.schema import CORRECTION_TOPIC, RAW_FIELDS, TRIP_SCHEMA
from farelane.session import shuffle_partitions
from farelane.streaming.sinks import for_each_batch
from farelane.streaming.tables import (
    BatchLog,
    LiveReport,
    key_prefix,
    materialize_with_partitions,
)
from farelane.workspace import materialize

MATCH_MICROS = WEEK * 1_000_000

_PRECEDENCE = ("is_correction", "msg_time", "partition_id", "msg_offset")
_FARES_PER_SLICE = 128
_MATCH_COLUMNS = ["key", "old_fare_amount", "new_fare_amount"]


def _parse_trip_versions(messages: DataFrame) -> DataFrame:
    return message_records(messages, "topic", *_PRECEDENCE[1:]).select(
        field(F.col("record"), "key").alias("key"),
        (F.col("topic") == CORRECTION_TOPIC).alias("is_correction"),
        *_PRECEDENCE[1:],
        F.col("topic").alias("source_topic"),
        "record",
    )


def _deduplicate_by_precedence(versions: DataFrame) -> DataFrame:
    """Keep the highest-precedence version per key. Using an aggregate allows a map-side combine."""
    value_columns = versions.drop("key", *_PRECEDENCE).columns
    top_version = F.max(F.struct(*_PRECEDENCE, *value_columns)).alias("winner")
    return versions.groupBy("key").agg(top_version).select("key", "winner.*")


#: One row per trip key. Corrections take precedence over originals, then the latest message does.
#: The table stores the precedence columns, so the stream is stateless and order-independent.
CURRENT_TRIPS = LiveReport(
    rows=_parse_trip_versions,
    identity=None,
    schema=f"{TRIP_SCHEMA}, source_topic string, is_correction boolean, msg_time timestamp, "
    "partition_id bigint, msg_offset bigint",
    locality=key_prefix,
    summarize=lambda versions: parse_records(_deduplicate_by_precedence(versions)),
    merge=_deduplicate_by_precedence,
)


class FareChanges:
    """Tracks fare changes from corrections sent within a week after the original trip message.

    A stream-stream join would need a watermark, dropping pairs that arrive out of order, and
    would cross join all messages of a hot key. Instead, each batch is aggregated into *spans*: the
    first and last message time per key, fare and calendar week. Spans determine exactly whether
    any two messages match, and are only compared within the same or adjacent weeks.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spans = BatchLog(
            spark,
            f"{path}/spans",
            "key string, week bigint, is_correction boolean, fare_amount string, "
            "first_sent bigint, last_sent bigint",
            key_prefix,
        )
        self._matches = BatchLog(
            spark,
            f"{path}/matches",
            "key string, old_fare_amount string, new_fare_amount string, fare_change double",
            key_prefix,
        )

    def start(
        self, messages: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start matching corrections to trips in a stream containing both topics."""
        records = message_records(messages, "topic", "msg_time")
        fares = split_fields(records, RAW_FIELDS[:2], column="record")
        return for_each_batch(fares, self._add_batch, self.path, checkpoint, interval)

    def read(self) -> DataFrame:
        """Return each distinct key and raw old and new fare, with the change if both are numeric."""
        return self._matches.read().drop("batch_id")

    def _add_batch(self, fares: DataFrame, batch_id: int) -> None:
        """Match a batch's spans, shuffling only the history of the keys in the batch."""
        spans, partitions = materialize_with_partitions(
            _build_weekly_spans(fares), key_prefix()
        )
        history = (
            self._spans.read(partitions)
            .filter(F.col("batch_id") < batch_id)
            .drop("batch_id")
        )
        merged = materialize(
            _merge_spans(spans.union(semi_join_by_hash(history, spans, ["key"])))
        )
        change = parse_amount(F.col("new_fare_amount")) - parse_amount(
            F.col("old_fare_amount")
        )
        matches = match_fare_changes(merged).withColumn(
            "fare_change", change.cast("double")
        )
        self._matches.add_new(matches, batch_id, _MATCH_COLUMNS)
        self._spans.write(spans, batch_id)


def _build_weekly_spans(fares: DataFrame) -> DataFrame:
    span_columns = {
        "week": period_number(F.unix_seconds("msg_time"), WEEK),
        "is_correction": F.col("topic") == CORRECTION_TOPIC,
        "first_sent": F.unix_micros("msg_time"),
        "last_sent": F.unix_micros("msg_time"),
    }
    return _merge_spans(fares.withColumns(span_columns))


def _merge_spans(spans: DataFrame) -> DataFrame:
    return spans.groupBy("key", "week", "is_correction", "fare_amount").agg(
        F.min("first_sent").alias("first_sent"), F.max("last_sent").alias("last_sent")
    )


def match_fare_changes(spans: DataFrame) -> DataFrame:
    """Join each key's original fares to the corrected fares sent up to a week later.

    The number of pairs is quadratic in a key's fare count. To mitigate skew, the join is salted:
    fares are hashed into slices, and the pairs of slices are distributed across tasks.
    """
    week_offsets = F.when(F.col("is_correction"), F.lit([0])).otherwise(F.lit([0, 1]))
    candidates = spans.withColumn("weeks_apart", F.explode(week_offsets))
    candidates = candidates.withColumn("week", F.col("week") + F.col("weeks_apart"))
    sides = {"new": F.col("is_correction"), "old": ~F.col("is_correction")}
    slices = [
        F.ceil(F.count_if(sides[s]) / _FARES_PER_SLICE).alias(f"{s}_slices")
        for s in sides
    ]
    slice_counts = candidates.groupBy("key", "week").agg(*slices)
    skewed_keys = Lookup(
        slice_counts.filter("new_slices * old_slices > 1"), ["key", "week"]
    )
    with_slice_counts = skewed_keys.join(candidates, "left").fillna(
        1, ["new_slices", "old_slices"]
    )
    join_keys = ["key", "week", "old_slice", "new_slice"]

    def salt_side(side: str, other_side: str) -> DataFrame:
        other_slice_ids = F.explode(
            F.sequence(F.lit(0), F.col(f"{other_side}_slices") - 1)
        )
        return (
            with_slice_counts.filter(sides[side])
            .withColumn(
                f"{side}_slice", F.pmod(F.xxhash64("fare_amount"), f"{side}_slices")
            )
            .withColumn(f"{other_side}_slice", other_slice_ids)
            # AQE would coalesce these small partitions without accounting for join fan-out.
            .repartition(shuffle_partitions(spans.sparkSession), *join_keys)
            .alias(side)
        )

    # Same-week spans only need the order check; adjacent-week spans only need the time gap check.
    in_order = F.col("old.first_sent") <= F.col("new.last_sent")
    within_window = F.col("new.first_sent") - F.col("old.last_sent") <= MATCH_MICROS
    return (
        salt_side("old", "new")
        .join(salt_side("new", "old"), join_keys)
        .filter(
            F.when(F.col("old.weeks_apart") == 0, in_order).otherwise(within_window)
        )
        .select("key", "old.fare_amount", "new.fare_amount")
        .toDF(*_MATCH_COLUMNS)
    )
