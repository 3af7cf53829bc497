"""Fare distribution statistics.

Exact statistics are computed from histograms of distinct fares, to avoid sorting each group's trips.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.functions.geo import CELL_PAIR, DROPOFF, PICKUP, cell_pair, distance_km
from farelane.functions.measures import average_fare, partial_aggregates, total_fare
from farelane.functions.times import month_label, month_number
from farelane.operators.joins import Lookup
from farelane.operators.ordering import exact_percentiles, with_running_totals
from farelane.operators.readings import (
    filter_in_service_area,
    filter_valid_fares,
    filter_valid_pickup_times,
    with_fare,
)
from farelane.schema import MONTH_COLUMNS, RAW_FIELDS, ROUTE_COLUMNS

FARE_PERCENTS = {
    "min_fare": 0,
    "p25_fare": 25,
    "p50_fare": 50,
    "p75_fare": 75,
    "p99_fare": 99,
    "max_fare": 100,
}


def compute_fare_percentiles(trips: DataFrame) -> DataFrame:
    """Compute each month's fare count, min, max and exact percentiles (null if it has no fares)."""
    fare_count = F.sum("frequency").alias("fare_count")
    monthly_stats = exact_percentiles(
        with_fare(trips), MONTH_COLUMNS, "fare", FARE_PERCENTS, fare_count
    )
    return monthly_stats.withColumns(
        {name: F.col(name).cast("double") for name in FARE_PERCENTS}
    )


def find_route_fare_outliers(
    trips: DataFrame, min_fares: int = 10, iqr_multiplier: int = 3
) -> DataFrame:
    """Return trips whose fare is more than ``iqr_multiplier`` IQRs outside their route's quartiles.

    Routes with fewer than ``min_fares`` fares have no reliable baseline and are excluded.
    """
    # Most routes have a single trip, so filter them out before computing percentiles.
    frequent_routes = (
        trips.groupBy(*ROUTE_COLUMNS).count().filter(F.col("count") >= min_fares)
    )
    route_fares = Lookup(frequent_routes, ROUTE_COLUMNS, weight="count").join(
        trips.select(*ROUTE_COLUMNS, "fare_amount")
    )
    quartiles = exact_percentiles(
        filter_valid_fares(route_fares),
        ROUTE_COLUMNS,
        "fare",
        {"lower_quartile": 25, "upper_quartile": 75},
        F.sum("frequency").alias("route_fares"),
    ).filter(F.col("route_fares") >= min_fares)

    lower = F.col("lower_quartile")
    upper = F.col("upper_quartile")
    margin = (upper - lower) * iqr_multiplier
    return (
        Lookup(quartiles, ROUTE_COLUMNS, weight="route_fares")
        .join(filter_valid_fares(trips))
        .filter(~F.col("fare").between(lower - margin, upper + margin))
        .select(*RAW_FIELDS, lower.cast("double"), upper.cast("double"), "route_fares")
    )


def compute_fare_drift(trips: DataFrame) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance between each month's fares and the previous month's."""
    month = month_number(F.col("pickup_second")).alias("month")
    period_lags = {"current": 0, "previous": 1}
    histograms = (
        filter_valid_fares(filter_valid_pickup_times(trips))
        .groupBy(month, "fare")
        .count()
        .withColumn("lag", F.explode(F.lit(list(period_lags.values()))))
        .groupBy((F.col("month") + F.col("lag")).alias("month"), "fare")
        .agg(
            *(
                F.sum(F.when(F.col("lag") == lag, F.col("count")).otherwise(0)).alias(
                    period
                )
                for period, lag in period_lags.items()
            )
        )
    )
    current_cdf, previous_cdf = (
        F.try_divide(f"{period}_so_far", f"{period}_in_all") for period in period_lags
    )
    return (
        with_running_totals(histograms, ["month"], "fare", list(period_lags))
        .groupBy("month")
        .agg(
            F.sum("current").alias("fare_count"),
            F.sum("previous").alias("previous_fare_count"),
            F.max(F.abs(current_cdf - previous_cdf)).alias("drift"),
        )
        .dropna(subset=["drift"])
        .withColumn("month", month_label(F.col("month")))
        .withColumnRenamed("month", "pickup_month")
    )


def aggregate_fares_by_distance(trips: DataFrame) -> DataFrame:
    """Aggregate fares by year and 1 km bucket of great-circle distance."""
    return (
        filter_valid_fares(filter_in_service_area(trips, PICKUP, DROPOFF))
        .withColumn("km", distance_km())
        .groupBy("pickup_year", F.floor("km").cast("int").alias("distance_band"))
        .agg(*partial_aggregates(), F.sum("km").alias("km"))
        .select(
            "pickup_year",
            "distance_band",
            "total_ride",
            average_fare().alias("average_fare_amount"),
            (F.col("km") / F.col("total_ride")).alias("average_distance_km"),
            F.try_divide(total_fare(), F.col("km")).alias("fare_per_km"),
        )
    )


def filter_paid_rides(trips: DataFrame) -> DataFrame:
    """Keep trips within the service area that have a positive ``fare``, and add their grid cells."""
    paid_rides = filter_valid_fares(trips).filter(F.col("fare") > 0)
    return filter_in_service_area(paid_rides, PICKUP, DROPOFF).select(
        *trips.columns, "fare", *cell_pair()
    )


def compute_median_route_fares(rides: DataFrame) -> DataFrame:
    """Compute ``history_rides`` and the lower median fare per cell pair from :func:`filter_paid_rides` output."""
    ride_count = F.sum("frequency").alias("history_rides")
    return exact_percentiles(rides, CELL_PAIR, "fare", {"usual_fare": 50}, ride_count)
