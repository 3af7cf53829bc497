"""Batch jobs exposed as queries over a data directory.

Each query runs its job in a fresh workspace and returns the output read back from that workspace.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.frames import create_empty_df, create_small_df
from farelane.operators.records import trips_from_lines
from farelane.operators.rollups import fares_by_hour as hourly_fares
from farelane.plans import end_to_end, gates, loading, maintenance, reports
from farelane.plans.reports import FARE_REPORTS, ROUTE_REPORTS
from farelane.quality.suites import default_suite
from farelane.quality.validation import ValidationResult, validate_table
from farelane.schema import MONTH_COLUMNS, TRIP_COLUMNS, TRIP_TOPIC
from farelane.sources import archive
from farelane.sources.tables import read_table, save_table, table_exists
from farelane.sources.topics import FolderBroker
from farelane.streaming.ingestion import consume
from farelane.workspace import Workspace


def publish_file_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the trip files to a topic and return the messages as a consumer receives them."""
    broker = FolderBroker(Workspace(spark).path("topics"))
    loading.publish_file(
        spark, archive.restore_files(spark, data_dir), TRIP_TOPIC, broker
    )
    string_columns = [F.col(name).cast("string") for name in ("key", "value")]
    return broker.messages(spark).select("topic", *string_columns)


def backfill_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trip files into a trip table in one batch."""
    table = Workspace(spark).table("trips")
    loading.backfill(spark, archive.restore_files(spark, data_dir), table)
    return read_table(spark, table).select(*TRIP_COLUMNS)


def rebuild_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a copy of the stored trips with the cleaned staging table."""
    table = _copy_to_scratch_table(archive.stored_trips(spark, data_dir))
    loading.rebuild_clean_table(
        spark, archive.register_dataset(spark, data_dir, "staged_trips"), table
    )
    return read_table(spark, table)


def merge_new_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged batch into a copy of the stored trips, flagging the inserted rows."""
    table = _copy_to_scratch_table(
        archive.stored_trips(spark, data_dir).withColumn("is_new", F.lit(False))
    )
    loading.merge_new_trips(
        archive.staged_trips(spark, data_dir), table, {"is_new": F.lit(True)}
    )
    return read_table(spark, table)


def repair_passenger_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the trailing ``n`` from passenger counts in a copy of the stored trips."""
    table = _copy_to_scratch_table(archive.stored_trips(spark, data_dir))
    maintenance.repair_passenger_counts(spark, table)
    return read_table(spark, table)


def typed_trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored trips to a table with numeric and timestamp types."""
    table = Workspace(spark).table("typed_trips")
    maintenance.write_typed_table(spark, _stored_table(spark, data_dir), table)
    return read_table(spark, table)


def partition_trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the stored trips by month and return statistics for each partition."""
    table = Workspace(spark).table("trips_by_month")
    maintenance.partition_by_month(spark, _stored_table(spark, data_dir), table)
    return maintenance.build_month_manifest(spark, table)


def fares_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fare reports and return rides and fares by month."""
    return _publish_and_read_report(
        spark, data_dir, reports.publish_fare_reports, reports.FARES_BY_MONTH
    )


def fares_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fare reports and return rides and fares by date and hour."""
    return _publish_and_read_report(
        spark, data_dir, reports.publish_fare_reports, reports.FARES_BY_HOUR
    )


def routes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the route reports and return rides and fares by month and route."""
    return _publish_and_read_report(
        spark, data_dir, reports.publish_route_reports, reports.ROUTES_BY_MONTH
    )


def routes_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the route reports and return rides and fares by date, hour and route."""
    return _publish_and_read_report(
        spark, data_dir, reports.publish_route_reports, reports.ROUTES_BY_HOUR
    )


def route_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each month's routes ranked by ride count."""
    return _publish_and_read_report(
        spark, data_dir, reports.publish_route_ranking, reports.ROUTE_RANKING
    )


def cell_routes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish monthly rides and fares between 1 km grid cells."""
    return _publish_and_read_report(
        spark, data_dir, reports.publish_cell_routes, reports.CELL_ROUTES
    )


def daily_peaks_from_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each date's totals and peak hour from the published hourly fare report."""
    root = Workspace(spark).path("output")
    reports.FARES_BY_HOUR.write(
        hourly_fares(archive.stored_trips(spark, data_dir)), root
    )
    return reports.daily_peaks(reports.FARES_BY_HOUR.read(spark, root))


def refresh_touched_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored trips, refresh months with new staged trips and return monthly routes."""
    root = Workspace(spark).path("output")
    staged = archive.staged_trips(spark, data_dir)
    stored = archive.stored_trips(spark, data_dir)
    reports.write_reports(stored, root)
    affected_months = loading.refresh_touched_months(staged, stored, root)
    routes = reports.ROUTES_BY_MONTH.read(spark, root)
    refreshed = affected_months.rows_within(routes).withColumn("refreshed", F.lit(True))
    return refreshed.unionByName(
        affected_months.rows_outside(routes).withColumn("refreshed", F.lit(False))
    )


def gated_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish file trips, then stored trips, each if valid; return monthly fares and their source run."""
    workspace = Workspace(spark)
    root = workspace.path("output")
    file_trips_table = workspace.table("file_trips")
    save_table(trips_from_lines(archive.trip_lines(spark, data_dir)), file_trips_table)

    source_run = None
    for run, table in enumerate(
        [file_trips_table, _stored_table(spark, data_dir)], start=1
    ):
        if gates.publish_if_valid(spark, table, default_suite(), root).success:
            source_run = run
    published = reports.FARES_BY_MONTH.read(spark, root)
    return published.withColumn("source_run", F.lit(source_run).cast("int"))


def publish_valid_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid months of stored trips; return monthly validation results and published fares."""
    root = Workspace(spark).path("output")
    table = _stored_table(spark, data_dir)
    monthly_results = gates.publish_valid_months(spark, table, default_suite(), root)
    fare_totals = reports.FARES_BY_MONTH.read(spark, root).select(
        *MONTH_COLUMNS, "total_fare_amount"
    )
    return monthly_results.join(fare_totals, list(MONTH_COLUMNS), "left")


def quarantine_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine stored trips with duplicate keys, publish the rest and summarize both by month."""
    workspace = Workspace(spark)
    root = workspace.path("output")
    quarantine_table = workspace.table("quarantined_trips")
    table = _stored_table(spark, data_dir)
    gates.quarantine_and_publish(spark, table, quarantine_table, default_suite(), root)
    published = reports.FARES_BY_MONTH.read(spark, root)
    quarantined_counts = (
        read_table(spark, quarantine_table).groupBy(*MONTH_COLUMNS).count()
    )
    return (
        published.join(quarantined_counts, list(MONTH_COLUMNS), "full")
        .withColumnRenamed("count", "quarantined_rows")
        .fillna(0, ["total_ride", "quarantined_rows"])
    )


def consume_validate_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived topic, apply the quality gate and return all four reports."""
    workspace = Workspace(spark)
    root = workspace.path("output")
    result = end_to_end.consume_validate_publish(
        spark,
        source=archive.get_broker(data_dir),
        checkpoint=workspace.path("checkpoint"),
        table=workspace.table("trips"),
        root=root,
    )
    return _read_reports_if_published(spark, result, root)


def file_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on the trip files and return each report's control totals."""
    workspace = Workspace(spark)
    root = workspace.path("output")
    result = end_to_end.file_to_reports(
        spark,
        path=archive.restore_files(spark, data_dir),
        broker=workspace.path("topics"),
        checkpoint=workspace.path("checkpoint"),
        table=workspace.table("trips"),
        root=root,
    )
    return reports.control_totals(_read_reports_if_published(spark, result, root))


def run_stages_separately(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill twice, ingest, validate and publish, each from an empty catalog; return the run log."""
    workspace = Workspace(spark)
    input_dir = archive.restore_files(spark, data_dir)
    root = workspace.path("output")
    checkpoint = workspace.path("checkpoint")

    def reopen_table() -> str:
        workspace.reopen()
        return workspace.table("trips")

    def count_stored_rows() -> int:
        table = reopen_table()
        return read_table(spark, table).count() if table_exists(spark, table) else 0

    def ingest(table: str) -> None:
        consume(
            spark, checkpoint, archive.get_broker(data_dir), [TRIP_TOPIC], table
        ).awaitTermination()

    stages = [
        *[("backfill", partial(loading.backfill, spark, input_dir), ())] * 2,
        ("ingest", ingest, ()),
        ("validate", partial(validate_table, spark), ()),
        (
            "fare_reports",
            partial(reports.publish_fare_reports, spark, root=root),
            FARE_REPORTS,
        ),
        (
            "route_reports",
            partial(reports.publish_route_reports, spark, root=root),
            ROUTE_REPORTS,
        ),
    ]
    run_log = []
    status = "done"
    rows_before = count_stored_rows()
    for stage_no, (name, run_stage, output_reports) in enumerate(stages, start=1):
        if status != "done":
            run_log.append((stage_no, name, "skipped", rows_before, 0))
            continue
        result = run_stage(reopen_table())
        rows_after = count_stored_rows()
        status = "done" if result is None or result.success else "failed"
        rows_added = rows_after if name == "backfill" else rows_after - rows_before
        rows_written = (
            reports.read_reports(spark, root, output_reports).count()
            if output_reports
            else rows_added
        )
        run_log.append((stage_no, name, status, rows_before, rows_written))
        rows_before = rows_after
    schema = "stage_no int, stage string, status string, rows_found bigint, rows_written bigint"
    return create_small_df(spark, run_log, schema)


def _stored_table(spark: SparkSession, data_dir: str) -> str:
    return archive.register_dataset(spark, data_dir, "stored_trips")


def _copy_to_scratch_table(trips: DataFrame) -> str:
    """Copy trips to a scratch table that a job can modify; the data directory is read-only."""
    table = Workspace(trips.sparkSession).table("trips")
    save_table(trips, table)
    return table


def _publish_and_read_report(
    spark: SparkSession,
    data_dir: str,
    job: Callable[[SparkSession, str, str], None],
    report: reports.Report,
) -> DataFrame:
    root = Workspace(spark).path("output")
    job(spark, _stored_table(spark, data_dir), root)
    return report.read(spark, root)


def _read_reports_if_published(
    spark: SparkSession, verdict: ValidationResult, root: str
) -> DataFrame:
    if verdict.success:
        return reports.read_reports(spark, root)
    empty_df = create_empty_df(spark, reports.ROUTES_BY_HOUR.schema())
    return empty_df.select(F.lit("").alias("report"), "*")
