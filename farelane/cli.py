"""Ingest, validate and report on taxi trips.

A command that runs a quality suite exits with status 3 if validation fails, so that a scheduler
can distinguish bad data from a crash.
"""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from farelane.plans import audit, end_to_end, gates, loading, maintenance, reports
from farelane.quality.suites import load_suite
from farelane.quality.validation import ValidationResult, validate_table
from farelane.queries import discover_queries
from farelane.schema import TRIP_TOPIC
from farelane.session import build_session
from farelane.sources.tables import register_table
from farelane.sources.topics import read_topic
from farelane.streaming import corrections, ingestion, live_reports
from farelane.streaming.gate import RELEASED, StreamingQualityGate
from farelane.workspace import materialize

EXIT_CHECKS_FAILED = 3

LIVE_REPORTS = {
    "hourly-fares": live_reports.HOURLY_FARES,
    "top-routes": live_reports.TOP_ROUTES,
    "topic-health": live_reports.TOPIC_HEALTH,
    "sliding-demand": live_reports.SLIDING_DEMAND,
    "pickup-bursts": live_reports.PICKUP_BURSTS,
    "current-trips": corrections.CURRENT_TRIPS,
}

_BROKER_HELP = (
    "kafka://host:port[?client.option=value&...], or a folder that stands in for it"
)

# argparse settings by parameter name. Each command's options come from its function signature.
OPTIONS: dict[str, dict] = {
    "path": {"help": "a trip file, or a folder of them"},
    "folder": {"help": "a folder of trip files"},
    "source": {"help": _BROKER_HELP},
    "target": {"help": _BROKER_HELP},
    "broker": {"help": _BROKER_HELP},
    "topic": {"help": "the topic to use", "default": TRIP_TOPIC},
    "topics": {"help": "the topics to read", "nargs": "+", "default": [TRIP_TOPIC]},
    "checkpoint": {
        "help": "the folder from which the stream resumes; created if absent"
    },
    "watermark": {
        "help": "forget trips this much older than the newest, such as '1 day'"
    },
    "interval": {"help": "keep running, with a batch this often, such as '1 minute'"},
    "table": {"help": "the trip table", "default": "taxi_transactions"},
    "staging_table": {"help": "the table of parsed but uncleaned trips"},
    "quarantine_table": {"help": "the table for what is set aside"},
    "typed_table": {"help": "the table to write"},
    "partitioned_table": {"help": "the table to write"},
    "suite_path": {"help": "a JSON quality suite; by default the 15 standard checks"},
    "root": {"help": "the output root; reports go to its analytics folder"},
    "incremental": {
        "help": "rewrite only the months that gained trips",
        "action": "store_true",
    },
    "report": {"help": "the report to keep current", "choices": list(LIVE_REPORTS)},
    "destination": {"help": "the folder that the stream keeps its tables in"},
    "name": {"help": "the query; list-queries shows them all"},
    "data_dir": {"help": "the data folder"},
    "output": {
        "help": "a new folder for the result as Parquet; by default its top is printed"
    },
}


def ingest(
    spark: SparkSession,
    source: str,
    topics: Sequence[str],
    checkpoint: str,
    table: str,
    watermark: str | None = None,
    interval: str | None = None,
) -> None:
    """Stream topics into a deduplicated table of complete trips."""
    query = ingestion.consume(
        spark, checkpoint, source, topics, table, watermark, interval
    )
    query.awaitTermination()


def stage(
    spark: SparkSession,
    source: str,
    topics: Sequence[str],
    checkpoint: str,
    staging_table: str,
    interval: str | None = None,
) -> None:
    """Stream topics into a staging table, parsed but not cleaned."""
    messages_df = read_topic(spark, source, topics)
    ingestion.stage_messages(
        messages_df, staging_table, checkpoint, interval
    ).awaitTermination()


def quarantine(
    spark: SparkSession,
    source: str,
    topics: Sequence[str],
    checkpoint: str,
    quarantine_table: str,
    interval: str | None = None,
) -> None:
    """Stream invalid messages into a quarantine table with their rejection reasons."""
    messages_df = read_topic(spark, source, topics)
    ingestion.quarantine(
        messages_df, quarantine_table, checkpoint, interval
    ).awaitTermination()


def live(
    spark: SparkSession,
    report: str,
    source: str,
    topics: Sequence[str],
    checkpoint: str,
    destination: str,
    interval: str | None = None,
) -> None:
    """Keep a live report up to date. For current-trips, include the corrections topic as well."""
    messages_df = read_topic(spark, source, topics)
    LIVE_REPORTS[report].start(
        messages_df, destination, checkpoint, interval
    ).awaitTermination()


def gate_stream(
    spark: SparkSession,
    source: str,
    topics: Sequence[str],
    checkpoint: str,
    destination: str,
    suite_path: str | None = None,
    interval: str | None = None,
) -> None:
    """Validate each micro-batch, publishing those that pass and quarantining the rest."""
    gate = StreamingQualityGate(spark, destination, load_suite(spark, suite_path))
    gate.start(
        read_topic(spark, source, topics), checkpoint, interval
    ).awaitTermination()


def release(
    spark: SparkSession, destination: str, suite_path: str | None = None
) -> bool:
    """Publish valid trips quarantined by gate-stream and list those still in quarantine."""
    outcomes_df = StreamingQualityGate(
        spark, destination, load_suite(spark, suite_path)
    ).release()
    return _report_and_check_empty(outcomes_df.filter(outcomes_df.outcome != RELEASED))


def audit_reports(spark: SparkSession, table: str, root: str) -> bool:
    """Reconcile the four reports with the trip table and list mismatched groups."""
    return _report_and_check_empty(audit.audit_reports(spark, table, root))


def publish(
    spark: SparkSession,
    table: str,
    root: str,
    suite_path: str | None = None,
    quarantine_table: str | None = None,
    incremental: bool = False,
) -> ValidationResult:
    """Overwrite the four reports if the table is valid, optionally quarantining duplicate keys."""
    suite = load_suite(spark, suite_path)
    if quarantine_table is None:
        return gates.publish_if_valid(spark, table, suite, root, incremental)
    if incremental:
        raise SystemExit(
            "a quarantine can withdraw published trips, so it cannot be incremental"
        )
    return gates.quarantine_and_publish(spark, table, quarantine_table, suite, root)


def publish_months(
    spark: SparkSession, table: str, root: str, suite_path: str | None = None
) -> bool:
    """Overwrite the valid months of the four reports and list the months that were skipped."""
    months_df = gates.publish_valid_months(
        spark, table, load_suite(spark, suite_path), root
    )
    return _report_and_check_empty(months_df.filter(~months_df.published))


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a named query on a data directory."""
    queries = discover_queries()
    if name not in queries:
        raise SystemExit(f"there is no query {name!r}; list-queries shows them all")
    result_df = queries[name](spark, data_dir)
    if output is None:
        result_df.show(truncate=40)
    else:
        result_df.write.parquet(output)


COMMANDS: dict[str, Callable] = {
    "publish-file": loading.publish_file,
    "ingest": ingest,
    "validate": validate_table,
    "fare-reports": reports.publish_fare_reports,
    "route-reports": reports.publish_route_reports,
    "route-ranking": reports.publish_route_ranking,
    "cell-routes": reports.publish_cell_routes,
    "publish": publish,
    "publish-months": publish_months,
    "consume": end_to_end.consume_validate_publish,
    "run-all": end_to_end.file_to_reports,
    "stage": stage,
    "quarantine": quarantine,
    "live": live,
    "gate-stream": gate_stream,
    "release": release,
    "audit": audit_reports,
    "backfill": loading.backfill,
    "rebuild": loading.rebuild_clean_table,
    "merge": loading.apply_delivery,
    "repair": maintenance.repair_passenger_counts,
    "convert": maintenance.write_typed_table,
    "partition": maintenance.partition_by_month,
    "query": run_query,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    attachments = options.pop("attach")
    if command == "list-queries":
        for name, query in discover_queries().items():
            print(f"{name}: {_get_docstring_summary(query)}")
        return 0

    spark = build_session(f"farelane {command}")
    for table, path in attachments:
        register_table(spark, table, path)
    outcome = COMMANDS[command](spark, **options)

    if isinstance(outcome, ValidationResult):
        for result in outcome.results:
            print(json.dumps(result.asDict()))
    elif isinstance(outcome, str):
        print(outcome)
    return 0 if outcome is None or outcome else EXIT_CHECKS_FAILED


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="farelane", description=__doc__)
    parser.add_argument(
        "--attach",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "PATH"),
        help="first enter Parquet files in the catalog, for sessions without a metastore",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, func in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=_get_docstring_summary(func), description=func.__doc__
        )
        for parameter in list(inspect.signature(func).parameters.values())[1:]:
            option = OPTIONS[parameter.name]
            required = parameter.default is parameter.empty and "default" not in option
            flag = f"--{parameter.name.replace('_', '-')}"
            subparser.add_argument(flag, required=required, **option)
    subparsers.add_parser("list-queries", help="List the named queries.")
    return parser


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _report_and_check_empty(findings_df: DataFrame) -> bool:
    """Print the first findings and return True if there are none."""
    findings_df = materialize(findings_df)
    findings_df.show(truncate=False)
    return findings_df.isEmpty()
