"""Ride count and fare aggregations by time and route.

Grouping keys are compared as the raw stored strings, so malformed values form their own groups and
every trip is counted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelane.functions.measures import (
    PARTIAL_AGGREGATE_COLUMNS,
    measures,
    partial_aggregates,
)
from farelane.operators.joins import Lookup
from farelane.operators.readings import with_fare
from farelane.schema import DATE_HOUR_COLUMNS, MONTH_COLUMNS, ROUTE_COLUMNS
from farelane.workspace import materialize


def aggregate_trips(trips: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Group trips into partial aggregates, which can be merged at a coarser grain."""
    return with_fare(trips).groupBy(*keys).agg(*partial_aggregates())


def to_measures(tallied: DataFrame) -> DataFrame:
    """Replace the partial aggregate columns with ride count, average fare and total fare."""
    return tallied.select(
        *(name for name in tallied.columns if name not in PARTIAL_AGGREGATE_COLUMNS),
        *measures(),
    )


def fare_rollup(trips: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Compute each group's ride count and the average and sum of its numeric fares."""
    return to_measures(aggregate_trips(trips, keys))


def fares_by_month(trips: DataFrame) -> DataFrame:
    """Aggregate rides and fares by month."""
    return fare_rollup(trips, MONTH_COLUMNS)


def fares_by_hour(trips: DataFrame) -> DataFrame:
    """Aggregate rides and fares by date and hour."""
    return fare_rollup(trips, (*MONTH_COLUMNS, *DATE_HOUR_COLUMNS))


def routes_by_month(trips: DataFrame) -> DataFrame:
    """Aggregate rides and fares by month and route."""
    return fare_rollup(trips, (*MONTH_COLUMNS, *ROUTE_COLUMNS))


def routes_by_hour(trips: DataFrame) -> DataFrame:
    """Aggregate rides and fares by date, hour and route."""
    return fare_rollup(trips, (*MONTH_COLUMNS, *DATE_HOUR_COLUMNS, *ROUTE_COLUMNS))


def route_ranking(trips: DataFrame, top_n: int | None = None) -> DataFrame:
    """Add ``route_rank`` to the monthly route measures; ties share a rank and leave gaps.

    A rank depends only on the ride count, and a month with n rides has fewer than sqrt(2n)
    distinct counts. Ranking those counts avoids sorting all of a month's routes in one task.
    """
    routes = materialize(routes_by_month(trips))
    join_keys = [*MONTH_COLUMNS, "total_ride"]
    rank_window = Window.partitionBy(*MONTH_COLUMNS).orderBy(F.desc("total_ride"))
    rank = F.sum("count").over(rank_window) - F.col("count") + 1
    ranks = routes.groupBy(*join_keys).count().withColumn("route_rank", rank)
    ranked = (
        Lookup(ranks, join_keys, weight="count")
        .join(routes)
        .select(*routes.columns, "route_rank")
    )
    return ranked if top_n is None else ranked.filter(F.col("route_rank") <= top_n)


def ride_count_order(keys: Sequence[str]) -> list[Column]:
    """Return sort expressions for descending ride count, with ``keys`` as tiebreakers."""
    return [F.desc("total_ride"), *map(F.asc, keys)]


def sort_by_ride_count(report: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Globally sort a report by descending ride count."""
    return report.orderBy(*ride_count_order(keys))


def with_sort_positions(report: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each row's ``sort_position`` and cumulative ``running_rides``, by descending ride count.

    Rows are numbered within each partition of the range-partitioned sort. The global window then
    covers only the runs of equal ride count, which number fewer than partitions + sqrt(2 * rides).
    """
    numbered = materialize(
        sort_by_ride_count(report, keys).withColumns(
            {"task": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
        )
    )
    run_keys = ["task", "total_ride"]
    preceding_window = Window.orderBy("first_serial").rowsBetween(
        Window.unboundedPreceding, -1
    )
    run_offsets = (
        numbered.groupBy(*run_keys)
        .agg(F.min("serial").alias("first_serial"), F.count("*").alias("rows"))
        .withColumn("rows_before", F.sum("rows").over(preceding_window))
        .withColumn(
            "rides_before",
            F.sum(F.col("rows") * F.col("total_ride")).over(preceding_window),
        )
        .fillna(0)
    )
    position_in_run = F.col("serial") - F.col("first_serial") + 1
    return (
        Lookup(run_offsets, run_keys, weight="rows")
        .join(numbered)
        .select(
            *report.columns,
            (F.col("rows_before") + position_in_run).alias("sort_position"),
            (F.col("rides_before") + position_in_run * F.col("total_ride")).alias(
                "running_rides"
            ),
        )
    )
