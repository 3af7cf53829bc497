import json

import pyarrow.parquet as pq
import pytest

from farelane.cli import COMMANDS, EXIT_CHECKS_FAILED, main
from farelane.plans.reports import FARES_BY_MONTH
from farelane.queries import discover_queries
from farelane.schema import HEADER
from farelane.sources.tables import read_table
from farelane.streaming.live_reports import TOP_ROUTES
from farelane.workspace import Workspace
from tests.builders import line
from tests.comparing import get_parquet_mtimes


def run(command, *global_args, **options):
    flags = [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]
    return main([*global_args, command, *flags])


@pytest.fixture
def trip_file(tmp_path):
    path = tmp_path / "trips.csv"
    path.write_text(
        "\n".join([HEADER, line("a", 4), line("b", 6), line("a", 4), "short"])
    )
    return path


def test_run_all_is_idempotent(spark, trip_file, table, folder):
    paths = {name: folder(name) for name in ("broker", "checkpoint", "root")}
    for _ in range(2):
        assert run("run-all", path=trip_file, table=table, **paths) == 0
        monthly_fares = FARES_BY_MONTH.read(spark, paths["root"]).collect()
        assert [tuple(row) for row in monthly_fares] == [
            ("2012", "2012-03", 2, 5.0, 10.0)
        ]


def test_incremental_rerun_does_not_rewrite_reports(spark, trip_file, table, folder):
    flags = [f"--{name}={folder(name)}" for name in ("broker", "checkpoint", "root")]
    arguments = [
        "run-all",
        "--incremental",
        f"--path={trip_file}",
        f"--table={table}",
        *flags,
    ]
    assert main(arguments) == 0
    initial_mtimes = get_parquet_mtimes(folder("root"))
    assert main(arguments) == 0
    assert (
        len(initial_mtimes) == 4
        and get_parquet_mtimes(folder("root")) == initial_mtimes
    )
    with pytest.raises(SystemExit, match="cannot be incremental"):
        main(["publish", "--incremental", "--quarantine-table=aside", flags[-1]])


def test_pipeline_stages_run_individually(spark, trip_file, table, folder):
    topics_dir = folder("topics")
    staging_table = f"{table}_staged"
    quarantine_table = f"{table}_rejects"
    assert run("publish-file", path=trip_file, target=topics_dir) == 0
    assert (
        run(
            "stage",
            source=topics_dir,
            checkpoint=folder("staging"),
            staging_table=staging_table,
        )
        == 0
    )
    assert (
        run(
            "quarantine",
            source=topics_dir,
            checkpoint=folder("bad"),
            quarantine_table=quarantine_table,
        )
        == 0
    )
    assert run("rebuild", staging_table=staging_table, table=table) == 0
    assert run("publish-months", table=table, root=folder("root")) == 0
    assert [
        read_table(spark, name).count()
        for name in (staging_table, quarantine_table, table)
    ] == [5, 2, 2]


def test_commands_share_table_across_separate_catalogs(
    spark, trip_file, tmp_path, folder
):
    (tmp_path / "more.csv").write_text(
        "\n".join([line("a", 4), line("c", 2, passengers="1n")])
    )
    (tmp_path / "last.csv").write_text("\n".join([line("c", 2), line("d", 8)]))
    stream_options = {"source": folder("topics"), "checkpoint": folder("checkpoint")}
    root = folder("root")
    workspace = Workspace(spark)

    def run_in_new_catalog(command, **options):
        workspace.reopen()
        return run(command, table=workspace.table("trips"), **options)

    assert [run_in_new_catalog("backfill", folder=trip_file) for _ in range(2)] == [
        0,
        0,
    ]
    for filename, maintenance_command in (
        ("more.csv", "repair"),
        ("last.csv", "validate"),
    ):
        assert (
            run(
                "publish-file",
                path=tmp_path / filename,
                target=stream_options["source"],
            )
            == 0
        )
        assert (
            run_in_new_catalog("ingest", **stream_options),
            run_in_new_catalog(maintenance_command),
        ) == (0, 0)
    assert run_in_new_catalog("fare-reports", root=root) == 0
    assert [row[2:] for row in FARES_BY_MONTH.read(spark, root).collect()] == [
        (4, 5.0, 20.0)
    ]
    assert run_in_new_catalog("audit", root=root) == EXIT_CHECKS_FAILED
    assert (
        run_in_new_catalog("route-reports", root=root),
        run_in_new_catalog("audit", root=root),
    ) == (0, 0)


def test_live_command_writes_report(spark, trip_file, folder):
    paths = {name: folder(name) for name in ("source", "checkpoint", "destination")}
    assert run("publish-file", path=trip_file, target=paths["source"]) == 0
    assert run("live", report="top-routes", **paths) == 0
    top_routes = TOP_ROUTES.read(spark, paths["destination"]).collect()
    assert [row.total_ride for row in top_routes] == [2]


def test_failed_checks_set_exit_status(spark, awkward_data, table, capsys):
    attach_args = ["--attach", table, f"{awkward_data}/stored_trips.parquet"]
    assert run("validate", *attach_args, table=table) == EXIT_CHECKS_FAILED
    results = [json.loads(text) for text in capsys.readouterr().out.splitlines()]
    assert [result["success"] for result in results] == [True] * 14 + [False]


def test_named_query_writes_result(spark, small_data, folder):
    assert (
        run(
            "query",
            name="weekday_hour_profile",
            data_dir=small_data,
            output=folder("out"),
        )
        == 0
    )
    assert pq.read_table(folder("out")).num_rows == 168


def test_all_queries_are_listed_and_all_commands_have_help(capsys):
    assert run("list-queries") == 0
    assert len(capsys.readouterr().out.splitlines()) == len(discover_queries())
    for command in COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            main([command, "--help"])
