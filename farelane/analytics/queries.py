"""Query entry points that run each analysis on the stored trips in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from farelane.analytics import (
    fares,
    places,
    related_trips,
    routes,
    sampling,
    sketches,
    trends,
)
from farelane.sources.archive import staged_trips, stored_trips
from farelane.workspace import Workspace


def fare_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up rides and fares by year, month, date and hour, with a grand total."""
    return trends.compute_fare_rollup(stored_trips(spark, data_dir))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rides and fares by day of week and hour of day."""
    return trends.weekday_hour_profile(stored_trips(spark, data_dir))


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year growth in rides and revenue."""
    return trends.compute_monthly_growth(stored_trips(spark, data_dir))


def daily_moving_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling seven-day ride counts and average fares, and month-to-date revenue."""
    return trends.compute_daily_moving_fares(stored_trips(spark, data_dir))


def missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the hourly time series, which may indicate a feed outage."""
    return trends.find_missing_hours(stored_trips(spark, data_dir))


def demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours far above their trailing four-week baseline: demand surges or duplicate loads."""
    return trends.detect_demand_spikes(stored_trips(spark, data_dir))


def fare_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max and exact percentiles of each month's fares."""
    return fares.compute_fare_percentiles(stored_trips(spark, data_dir))


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fares that are outliers for their route."""
    return fares.find_route_fare_outliers(stored_trips(spark, data_dir))


def fare_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly drift in the fare distribution, e.g. after a tariff change or a broken feed."""
    return fares.compute_fare_drift(stored_trips(spark, data_dir))


def fares_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fares by year and distance bucket."""
    return fares.aggregate_fares_by_distance(stored_trips(spark, data_dir))


def top_routes_all_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 routes by ride count."""
    return routes.get_top_routes(stored_trips(spark, data_dir))


def ranked_hourly_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all rows of the hourly route report by descending ride count, for pagination."""
    return routes.rank_hourly_routes(stored_trips(spark, data_dir))


def route_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, continuing and returning routes per month."""
    return routes.compute_route_turnover(stored_trips(spark, data_dir))


def shared_ride_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the trips whose passengers could have shared a cab with others."""
    return related_trips.find_shared_ride_candidates(stored_trips(spark, data_dir))


def same_ride_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate rides recorded under different keys."""
    return related_trips.group_duplicate_rides(stored_trips(spark, data_dir))


def pickup_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find areas with high pickup density."""
    return places.find_pickup_hotspots(stored_trips(spark, data_dir))


def location_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score city blocks by PageRank over the ride graph."""
    return places.compute_location_pagerank(stored_trips(spark, data_dir))


def cheapest_path_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cheapest path cost from the busiest cell to every reachable cell."""
    return places.compute_cheapest_path_costs(stored_trips(spark, data_dir))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist monthly sketches and estimate distinct route and key counts from the sketches alone."""
    monthly_sketches = _write_and_reload(
        sketches.build_monthly_sketches(stored_trips(spark, data_dir))
    )
    return sketches.estimate_distinct_counts(monthly_sketches)


def approx_fare_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 fares by year and hour of day in a single pass."""
    return sketches.approx_fare_percentiles(stored_trips(spark, data_dir))


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter routes (more than 0.2% of all rides) in bounded memory."""
    return sketches.find_heavy_hitter_routes(stored_trips(spark, data_dir))


def screen_known_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist a Bloom filter of the stored keys and probe it to identify new staged keys."""
    bloom_filter = _write_and_reload(
        sketches.build_bloom_filter(stored_trips(spark, data_dir))
    )
    return sketches.probe_bloom_filter(staged_trips(spark, data_dir), bloom_filter)


def sample_trips_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a deterministic 1% sample stratified by month, with sample weights."""
    return sampling.sample_by_month(stored_trips(spark, data_dir))


def _write_and_reload(summary: DataFrame) -> DataFrame:
    path = Workspace(summary.sparkSession).path("summary")
    summary.write.parquet(path)
    return summary.sparkSession.read.schema(summary.schema).parquet(path)
