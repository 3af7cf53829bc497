"""Route rankings and monthly turnover. A route is keyed by its four exact coordinate strings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelane.functions.measures import measures, merge_partial_aggregates
from farelane.functions.times import month_label, month_number
from farelane.operators.joins import Lookup
from farelane.operators.readings import filter_valid_pickup_times
from farelane.operators.rollups import (
    sort_by_ride_count,
    ride_count_order,
    aggregate_trips,
    with_sort_positions,
)
from farelane.schema import DATE_HOUR_COLUMNS, MONTH_COLUMNS, ROUTE_COLUMNS


def get_top_routes(trips: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the busiest routes with their fares, share of all rides and number of active months.

    Only counts are shuffled for the full set of routes; other metrics are computed for the top N.
    """
    route_counts = trips.groupBy(*ROUTE_COLUMNS).agg(F.count("*").alias("total_ride"))
    top_routes = Lookup(
        sort_by_ride_count(route_counts, ROUTE_COLUMNS)
        .limit(top_n)
        .select(*ROUTE_COLUMNS),
        ROUTE_COLUMNS,
    )
    position = F.row_number().over(Window.orderBy(*ride_count_order(ROUTE_COLUMNS)))
    return (
        aggregate_trips(
            top_routes.join(trips, "semi"), [*ROUTE_COLUMNS, "pickup_year_month"]
        )
        .groupBy(*ROUTE_COLUMNS)
        .agg(*merge_partial_aggregates(), F.count("*").alias("active_months"))
        .select(
            position.cast("bigint").alias("sort_position"),
            *ROUTE_COLUMNS,
            *measures(),
            (F.col("total_ride") / trips.agg(F.count("*")).scalar()).alias(
                "ride_share"
            ),
            "active_months",
        )
    )


def rank_hourly_routes(trips: DataFrame) -> DataFrame:
    """Rank all (date, hour, route) groups by descending ride count, with running ride totals."""
    keys = (*MONTH_COLUMNS, *DATE_HOUR_COLUMNS, *ROUTE_COLUMNS)
    return with_sort_positions(
        trips.groupBy(*keys).agg(F.count("*").alias("total_ride")), keys
    )


def compute_route_turnover(trips: DataFrame) -> DataFrame:
    """Count each month's new, continuing (active the previous month) and returning routes."""
    month = month_number(F.col("pickup_second")).alias("month")
    month_gap = F.col("month") - F.lag("month").over(
        Window.partitionBy(*ROUTE_COLUMNS).orderBy("month")
    )
    return (
        filter_valid_pickup_times(trips)
        .select(*ROUTE_COLUMNS, month)
        .distinct()
        .withColumn("pause", month_gap)
        .groupBy(F.col("month").alias("pickup_month"))
        .agg(
            F.count("*").alias("active_routes"),
            F.count_if(F.col("pause").isNull()).alias("new_routes"),
            F.count_if(F.col("pause") == 1).alias("continuing_routes"),
            F.count_if(F.col("pause") > 1).alias("returning_routes"),
        )
        .withColumn("pickup_month", month_label(F.col("pickup_month")))
    )
