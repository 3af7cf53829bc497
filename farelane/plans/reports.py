"""Definitions, output paths, writers and readers for the published reports."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelane.frames import union_by_name
from farelane.functions.geo import CELL_PAIR, DROPOFF, PICKUP, cell_pair
from farelane.functions.measures import MEASURE_SCHEMA, merge_partial_aggregates
from farelane.operators import rollups
from farelane.operators.joins import Lookup
from farelane.operators.months import MonthSet
from farelane.operators.readings import filter_in_service_area
from farelane.schema import DATE_HOUR_COLUMNS, MONTH_COLUMNS, ROUTE_COLUMNS
from farelane.session import run_in_parallel
from farelane.sources.datasets import read_partitioned, write_partitioned
from farelane.sources.tables import read_table
from farelane.workspace import materialize, materialize_with_metrics, scratch_scope


@dataclass(frozen=True)
class Report:
    """A month-partitioned Parquet dataset of ride and fare measures under an output root."""

    name: str
    dataset: str
    keys: tuple[str, ...]
    measure_schema: str = MEASURE_SCHEMA

    def path(self, root: str) -> str:
        return f"{root}/analytics/{self.dataset}.parquet"

    def schema(self) -> StructType:
        key_fields = (
            f"{key} {'int' if key in CELL_PAIR else 'string'}" for key in self.keys
        )
        return StructType.fromDDL(", ".join([*key_fields, self.measure_schema]))

    def write(self, df: DataFrame, root: str, keep_other_months: bool = False) -> None:
        """Overwrite the report, or only the months in ``df``. Files are sorted by descending rides."""
        order = rollups.ride_count_order(self.keys[len(MONTH_COLUMNS) :])
        write_partitioned(
            df, self.path(root), order=order, keep_other_partitions=keep_other_months
        )

    def read(self, spark: SparkSession, root: str) -> DataFrame:
        return read_partitioned(spark, self.path(root), self.schema())


# Downstream consumers depend on these dataset names under the output root.
FARES_BY_MONTH = Report("fares_by_month", "taxi_fare_amount", MONTH_COLUMNS)
FARES_BY_HOUR = Report(
    "fares_by_hour", "taxi_fare_amount_per_hour", MONTH_COLUMNS + DATE_HOUR_COLUMNS
)
ROUTES_BY_MONTH = Report(
    "routes_by_month", "taxi_ride_local", MONTH_COLUMNS + ROUTE_COLUMNS
)
ROUTES_BY_HOUR = Report(
    "routes_by_hour",
    "taxi_ride_local_per_hour",
    MONTH_COLUMNS + DATE_HOUR_COLUMNS + ROUTE_COLUMNS,
)
ROUTE_RANKING = Report(
    "route_ranking",
    "taxi_ride_local_ranking",
    MONTH_COLUMNS + ROUTE_COLUMNS,
    f"{MEASURE_SCHEMA}, route_rank bigint",
)
CELL_ROUTES = Report(
    "cell_routes_by_month", "taxi_ride_cells", MONTH_COLUMNS + CELL_PAIR
)

FARE_REPORTS = (FARES_BY_HOUR, FARES_BY_MONTH)
ROUTE_REPORTS = (ROUTES_BY_HOUR, ROUTES_BY_MONTH)
MAIN_REPORTS = (*ROUTE_REPORTS, *FARE_REPORTS)

# Below this size or above this growth ratio, it is faster to recompute the whole month.
_LARGE_MONTH_TRIPS = 25_000
_MAX_INCREMENTAL_GROWTH = 1 / 4


@scratch_scope()
def write_fare_reports(
    trips: DataFrame, root: str, keep_other_months: bool = False
) -> None:
    """Write the hourly and monthly fare reports from a single scan of the trips."""
    hourly = materialize(rollups.aggregate_trips(trips, FARES_BY_HOUR.keys))

    def write(report: Report) -> None:
        report_df = rollups.to_measures(
            hourly.groupBy(*report.keys).agg(*merge_partial_aggregates())
        )
        report.write(report_df, root, keep_other_months)

    run_in_parallel(
        trips.sparkSession, [partial(write, report) for report in FARE_REPORTS]
    )


def write_route_reports(
    trips: DataFrame, root: str, keep_other_months: bool = False
) -> None:
    """Write the hourly and monthly route reports.

    Each report scans the trips separately: the hourly aggregate is nearly as large as the input,
    so materializing it for the monthly report would cost more than it saves.
    """

    def write(report: Report) -> None:
        report.write(rollups.fare_rollup(trips, report.keys), root, keep_other_months)

    run_in_parallel(
        trips.sparkSession, [partial(write, report) for report in ROUTE_REPORTS]
    )


def write_reports(trips: DataFrame, root: str, keep_other_months: bool = False) -> None:
    """Write the four main reports in parallel, without validating the trips."""
    jobs = (write_fare_reports, write_route_reports)
    run_in_parallel(
        trips.sparkSession,
        [partial(job, trips, root, keep_other_months) for job in jobs],
    )


@scratch_scope()
def extend_reports(
    added: DataFrame,
    stored: DataFrame,
    root: str,
    large_month_trips: int = _LARGE_MONTH_TRIPS,
) -> None:
    """Incrementally update the four reports of an append-only table with trips not yet stored.

    A few late-arriving trips can affect many historical months. For large months, only the routes
    with new trips are recomputed, and the remaining rows of the route reports are reused.
    """
    spark = added.sparkSession
    affected_months = MonthSet(added)
    existing = affected_months.rows_within(stored.select(added.columns))
    trips = existing.unionByName(added)

    def write_routes() -> None:
        incremental_months = _find_incremental_months(
            added, existing, root, large_month_trips
        )
        if incremental_months:
            _refresh_route_reports(added, existing, root, incremental_months)
        else:
            write_route_reports(trips, root, keep_other_months=True)

    write_fares = partial(write_fare_reports, trips, root, keep_other_months=True)
    run_in_parallel(spark, [write_routes, write_fares])


def _find_incremental_months(
    added: DataFrame, existing: DataFrame, root: str, min_trips: int
) -> list[str]:
    """Return the large, low-growth months whose route reports match the existing trip counts.

    A month left partially published by an interrupted run fails this check and is rebuilt in full.
    """
    month_column = "pickup_year_month"
    rides = union_by_name(
        existing.select(month_column, F.lit(1).alias("stored")),
        added.select(month_column),
    )
    counts = rides.groupBy(month_column).agg(
        F.count("stored").alias("stored"), F.count("*").alias("rides")
    )
    is_low_growth = F.col("rides") <= F.col("stored") * (1 + _MAX_INCREMENTAL_GROWTH)
    candidates = counts.filter((F.col("stored") >= min_trips) & is_low_growth)
    stored_counts = dict(candidates.select(month_column, "stored").collect())
    if not stored_counts:
        return []
    published = read_reports(added.sparkSession, root, ROUTE_REPORTS).filter(
        F.col(month_column).isin([*stored_counts])
    )
    published_counts = set(
        map(
            tuple, published.groupBy("report", month_column).sum("total_ride").collect()
        )
    )
    return [
        m
        for m, n in stored_counts.items()
        if all((r.name, m, n) in published_counts for r in ROUTE_REPORTS)
    ]


def _refresh_route_reports(
    added: DataFrame, existing: DataFrame, root: str, months: list[str]
) -> None:
    """Rewrite the route reports, reusing published rows in ``months`` for routes with no new trips.

    Trips and report rows are split on the same hash, so a collision only recomputes an extra route.
    """
    is_incremental = F.col("pickup_year_month").isin(months)
    route_hash = F.xxhash64(*ROUTES_BY_MONTH.keys).alias("_route")
    changed_routes = Lookup(
        added.filter(is_incremental).select(route_hash).distinct(), ["_route"]
    )

    def join_changed_routes(df: DataFrame, how: str) -> DataFrame:
        return changed_routes.join(
            df.filter(is_incremental).select("*", route_hash), how
        ).drop("_route")

    trips_to_aggregate = union_by_name(
        added, existing.filter(~is_incremental), join_changed_routes(existing, "semi")
    )

    def write(report: Report) -> None:
        unchanged_rows = join_changed_routes(
            report.read(added.sparkSession, root), "anti"
        )
        report_df = rollups.fare_rollup(trips_to_aggregate, report.keys).unionByName(
            unchanged_rows
        )
        report.write(report_df, root, keep_other_months=True)

    run_in_parallel(
        added.sparkSession, [partial(write, report) for report in ROUTE_REPORTS]
    )


@scratch_scope()
def catch_up_reports(trips: DataFrame, root: str) -> None:
    """Rewrite only the months where any of the four reports has fewer rides than the table.

    Assumes the table has been append-only since the last publish: in-place updates are not
    detected. Finding stale months reads only the month columns and the reports' ride counts.
    No state is kept between runs, so a rerun completes any work left by an interrupted run.
    If a month has lost trips, or a trip has a null month, the reports are fully overwritten.
    """
    report_names = [report.name for report in MAIN_REPORTS]
    published = [
        report.read(trips.sparkSession, root).select(
            *MONTH_COLUMNS, F.col("total_ride").alias(report.name)
        )
        for report in MAIN_REPORTS
    ]
    rides = union_by_name(
        trips.select(*MONTH_COLUMNS, F.lit(1).alias("stored")), *published
    )
    totals = rides.groupBy(*MONTH_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in ["stored", *report_names])
    )
    has_grown = F.least(*report_names) < F.col("stored")
    has_shrunk = F.greatest(*report_names) > F.col("stored")
    needs_full_refresh = has_shrunk | F.concat(*MONTH_COLUMNS).isNull()
    monthly_counts, metrics = materialize_with_metrics(
        totals.fillna(0),
        grown=F.count_if(has_grown),
        irregular=F.count_if(needs_full_refresh),
    )
    if metrics["irregular"]:
        write_reports(trips, root)
    elif metrics["grown"]:
        stale_months = MonthSet(monthly_counts.filter(has_grown))
        write_reports(stale_months.rows_within(trips), root, keep_other_months=True)


def publish_fare_reports(spark: SparkSession, table: str, root: str) -> None:
    """Rebuild both fare reports from a trip table."""
    write_fare_reports(read_table(spark, table), root)


def publish_route_reports(spark: SparkSession, table: str, root: str) -> None:
    """Rebuild both route reports from a trip table."""
    write_route_reports(read_table(spark, table), root)


@scratch_scope()
def publish_route_ranking(spark: SparkSession, table: str, root: str) -> None:
    """Rebuild the monthly route ranking from a trip table."""
    ROUTE_RANKING.write(rollups.route_ranking(read_table(spark, table)), root)


def publish_cell_routes(spark: SparkSession, table: str, root: str) -> None:
    """Rebuild the monthly report of rides between grid cells, since raw coordinates rarely repeat."""
    trips = filter_in_service_area(read_table(spark, table), PICKUP, DROPOFF)
    CELL_ROUTES.write(rollups.fare_rollup(trips, [*MONTH_COLUMNS, *cell_pair()]), root)


def read_reports(
    spark: SparkSession, root: str, reports: Sequence[Report] = MAIN_REPORTS
) -> DataFrame:
    """Union the published reports, adding a ``report`` name column; missing key columns are null."""
    report_dfs = (
        r.read(spark, root).select(F.lit(r.name).alias("report"), "*") for r in reports
    )
    return union_by_name(*report_dfs)


def control_totals(combined_reports: DataFrame) -> DataFrame:
    """Compute monthly totals per report. Ride counts and fare totals must match across reports."""
    return combined_reports.groupBy("report", *MONTH_COLUMNS).agg(
        F.count("*").alias("report_rows"), *_sum_measures()
    )


def daily_peaks(hourly_fares: DataFrame) -> DataFrame:
    """Compute each date's totals and peak hour from the hourly report; ties go to the earliest hour."""
    peak = F.min(F.struct((-F.col("total_ride")).alias("rarity"), "pickup_hour"))
    return hourly_fares.groupBy(*MONTH_COLUMNS, "pickup_date").agg(
        *_sum_measures(),
        F.count("*").alias("active_hours"),
        peak["pickup_hour"].alias("peak_hour"),
        F.max("total_ride").alias("peak_rides"),
    )


def _sum_measures() -> list[Column]:
    total_fare = F.sum(F.col("total_fare_amount").cast("decimal(28,4)")).cast("double")
    return [
        F.sum("total_ride").alias("total_ride"),
        total_fare.alias("total_fare_amount"),
    ]
