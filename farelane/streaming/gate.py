"""Data quality gate applied to each micro-batch of a stream."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from farelane.frames import union_by_name
from farelane.operators.joins import Lookup
from farelane.operators.novelty import unstored_trips
from farelane.operators.records import message_records, parse_records
from farelane.plans.reports import extend_reports
from farelane.quality.suites import UNIQUE, Suite
from farelane.quality.validation import REPORT_SCHEMA, ValidationResult, run_suite
from farelane.schema import TRIP_COLUMNS, TRIP_SCHEMA
from farelane.session import run_in_parallel
from farelane.sources.datasets import append_partitioned, read_partitioned
from farelane.streaming.sinks import for_each_batch
from farelane.streaming.tables import BatchLog, KeyIndex
from farelane.workspace import materialize

RELEASED = "released"


class StreamingQualityGate:
    """Publishes batches of trips that pass a suite and quarantines failing batches in full.

    A batch's new trips are validated together with the accepted trips they conflict with, so the
    accepted dataset as a whole always satisfies the suite. A quarantined trip is revalidated when
    it is resent, or through :meth:`release`.

    The four main reports are stored under the root, and a passing batch rewrites the affected
    month partitions. Keys are looked up in an index; any other unique column requires a scan.

    Attributes:
        results: the outcome of every check on every batch.
    """

    def __init__(self, spark: SparkSession, root: str, suite: Suite):
        self._spark = spark
        self._root = root
        self._suite = suite
        self._accepted_path = f"{root}/accepted"
        self._keys = KeyIndex(spark, f"{root}/accepted_keys")
        self._failed = BatchLog(spark, f"{root}/set_aside", TRIP_SCHEMA)
        self.results = BatchLog(spark, f"{root}/results", REPORT_SCHEMA)

    def start(
        self, messages: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start validating and publishing a stream of trip messages."""
        records = message_records(messages)
        return for_each_batch(
            records, self._add_batch, self._root, checkpoint, interval
        )

    def accepted(self) -> DataFrame:
        """Return the accepted trips, which the reports are built from."""
        return read_partitioned(
            self._spark, self._accepted_path, StructType.fromDDL(TRIP_SCHEMA)
        )

    def set_aside(self) -> DataFrame:
        """Return the quarantined trips: those from failed batches that are still not accepted."""
        failed = self._failed.read().drop("batch_id").distinct()
        return unstored_trips(self.accepted(), failed)

    def release(self) -> DataFrame:
        """Publish quarantined trips that have no conflicts. Call only while the stream is stopped.

        Returns every quarantined trip with its ``outcome``: ``key_published`` if an accepted trip
        has the same key, or ``key_repeated`` if another quarantined trip does. The rest are
        ``released``, or ``checks_failed`` if together they still fail the suite. Trips that are
        not released remain quarantined.
        """
        quarantined = materialize(self.set_aside())
        accepted = self.accepted()
        published_keys = self._sharing("key", quarantined, accepted.select("key"))
        keys = union_by_name(
            quarantined.select("key"),
            published_keys.withColumn("published", F.lit(True)),
        )
        is_published = F.count("published") > 0
        is_duplicate = F.count("*") > 1
        reason = F.when(is_published, "key_published").when(
            is_duplicate, "key_repeated"
        )
        conflicts = Lookup(
            keys.groupBy("key").agg(reason.alias("outcome")).dropna(), ["key"]
        )

        validation = self._admit(
            materialize(conflicts.join(quarantined, "anti")), accepted
        )
        outcomes = conflicts.join(quarantined, "left")
        return outcomes.fillna(
            {"outcome": RELEASED if validation.success else "checks_failed"}
        )

    def _add_batch(self, records: DataFrame, batch_id: int) -> None:
        if self.results.has(batch_id):
            return
        accepted = self.accepted()
        trips = materialize(unstored_trips(accepted, parse_records(records.distinct())))
        validation = self._admit(trips, accepted)
        if not validation.success:
            self._failed.write(trips, batch_id)
        self.results.write(validation.to_frame(self._spark), batch_id)

    def _admit(self, trips: DataFrame, accepted: DataFrame) -> ValidationResult:
        """Validate new trips and publish them if they pass.

        The reports and index are written first: until a trip is stored as accepted, a retry after
        an interruption still treats it as new and rewrites its month partition.
        """
        validation = run_suite(self._with_collisions(trips, accepted), self._suite)
        if validation.success and not trips.isEmpty():
            publish = partial(extend_reports, trips, accepted, self._root)
            run_in_parallel(self._spark, [publish, partial(self._keys.add, trips)])
            append_partitioned(trips, self._accepted_path)
        return validation

    def _with_collisions(self, trips: DataFrame, accepted: DataFrame) -> DataFrame:
        """Union the new trips with accepted trips that have the same value in a unique column."""
        unique_columns = {
            check.column for check in self._suite.checks if check.kind == UNIQUE
        }
        conflicts = [
            self._sharing(column, trips, accepted)
            for column in TRIP_COLUMNS
            if column in unique_columns
        ]
        return (
            trips.unionByName(union_by_name(*conflicts).distinct())
            if conflicts
            else trips
        )

    def _sharing(self, column: str, trips: DataFrame, accepted: DataFrame) -> DataFrame:
        """Semi-join ``accepted`` to ``trips`` on ``column``, reading full rows only if any match."""
        if column == "key":
            shared_values = self._keys.known(trips)
        else:
            shared_values = Lookup(trips.select(column).distinct(), [column]).join(
                accepted.select(column)
            )
        lookup = Lookup(shared_values, [column])
        return (
            materialize(lookup.join(accepted, "semi"))
            if lookup.row_count
            else accepted.limit(0)
        )
