"""Find trips that are close in time and location without a pairwise self-join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelane.functions.geo import CELL_PAIR, DROPOFF, PICKUP, cell_pair
from farelane.functions.times import DAY, MINUTE, period_number
from farelane.operators.graphs import connected_components
from farelane.operators.joins import Lookup
from farelane.operators.readings import (
    filter_in_service_area,
    filter_valid_fares,
    filter_valid_pickup_times,
)
from farelane.schema import RAW_FIELDS, ROUTE_COLUMNS
from farelane.workspace import materialize


def find_shared_ride_candidates(
    trips: DataFrame, max_gap_seconds: int = 5 * MINUTE
) -> DataFrame:
    """Return trips that start within ``max_gap_seconds`` of another trip with the same cell pair."""
    valid_trips = filter_in_service_area(
        filter_valid_pickup_times(trips), PICKUP, DROPOFF
    )
    with_cells = valid_trips.select(*RAW_FIELDS, "pickup_second", *cell_pair())
    return _filter_with_time_neighbours(with_cells, CELL_PAIR, max_gap_seconds).drop(
        *CELL_PAIR, "pickup_second"
    )


def group_duplicate_rides(trips: DataFrame, max_gap_seconds: int = MINUTE) -> DataFrame:
    """Group keys that refer to the same ride, identifying each group by its smallest key.

    Two keys are linked if they have rows that match on route, passenger count and fare and start at
    most ``max_gap_seconds`` apart. Groups are connected components, so matching is transitive.
    """
    members = connected_components(_build_duplicate_ride_edges(trips, max_gap_seconds))
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_key"), F.count("*").alias("group_size")
    )
    return (
        Lookup(groups, ["component"], weight="group_size")
        .join(members)
        .select(F.col("node").alias("key"), "group_key", "group_size")
    )


def _build_duplicate_ride_edges(trips: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Build the edges needed to connect each duplicate group, at most one per row.

    Matching rows are sessionized using ``max_gap_seconds``. Within each day, every key in a session
    is linked to the session's first key, which produces star graphs rather than long chains.
    """
    match_keys = [*ROUTE_COLUMNS, "passenger_count", "fare"]
    join_keys = [*match_keys, "pickup_second"]
    valid_trips = filter_in_service_area(
        filter_valid_pickup_times(filter_valid_fares(trips.filter(F.col("key") != ""))),
        PICKUP,
    )
    # Duplicates are rare. Prefilter on a hash so that only candidates are sorted by the full key.
    hashed = valid_trips.select(
        "key", *join_keys, F.xxhash64(*match_keys).alias("ride")
    )
    candidates = materialize(
        _filter_with_time_neighbours(hashed, ["ride"], max_gap_seconds).select(
            "key", *join_keys
        )
    )
    per_second = candidates.groupBy(*join_keys).agg(
        F.min("key").alias("key"), F.count("*").alias("rows")
    )

    window = Window.partitionBy(*match_keys, "day").orderBy("pickup_second")
    is_same_session = (
        F.col("pickup_second") - F.lag("pickup_second").over(window) <= max_gap_seconds
    )
    session_targets = (
        _assign_overlapping_day_buckets(per_second, max_gap_seconds)
        .withColumn("opener", F.when(is_same_session, None).otherwise(F.col("key")))
        .withColumn("target", F.last("opener", ignorenulls=True).over(window))
        .filter("is_own_day")
        .select(*join_keys, "rows", "target")
    )
    return (
        Lookup(session_targets, join_keys, weight="rows")
        .join(candidates)
        .select(F.col("key").alias("source"), "target")
        .filter(F.col("source") != F.col("target"))
    )


def _filter_with_time_neighbours(
    df: DataFrame, group_keys: Sequence[str], max_gap_seconds: int
) -> DataFrame:
    """Keep rows within ``max_gap_seconds`` of another in their group, adding neighbour count and nearest gap.

    Rows are pre-aggregated by second, and neighbours are counted by subtracting two running totals.
    """
    join_keys = [*group_keys, "pickup_second"]
    second = F.col("pickup_second")
    window = Window.partitionBy(*group_keys, "day").orderBy(second)
    count_to_end = F.sum("count").over(
        window.rangeBetween(Window.unboundedPreceding, max_gap_seconds)
    )
    count_before_start = F.sum("count").over(
        window.rangeBetween(Window.unboundedPreceding, -max_gap_seconds - 1)
    )
    nearest_gap = F.least(
        F.when(F.col("count") > 1, 0),
        second - F.lag(second).over(window),
        F.lead(second).over(window) - second,
    )
    neighbour_stats = (
        _assign_overlapping_day_buckets(df.groupBy(*join_keys).count(), max_gap_seconds)
        .withColumn(
            "partner_count", count_to_end - F.coalesce(count_before_start, F.lit(0)) - 1
        )
        .withColumn("nearest_seconds", nearest_gap)
        .filter(F.col("is_own_day") & (F.col("partner_count") > 0))
        .select(*join_keys, "count", "partner_count", "nearest_seconds")
    )
    return Lookup(neighbour_stats, join_keys, weight="count").join(df).drop("count")


def _assign_overlapping_day_buckets(
    per_second: DataFrame, overlap_seconds: int
) -> DataFrame:
    """Assign each row to its ``day`` bucket and replicate it to any other day within ``overlap_seconds``.

    A window partitioned by day then includes neighbours across midnight, and each partition holds
    little more than 86,400 rows at most, regardless of key skew.
    """
    second = F.col("pickup_second")
    days = F.sequence(
        period_number(second - overlap_seconds, DAY),
        period_number(second + overlap_seconds, DAY),
    )
    return per_second.withColumn("day", F.explode(days)).withColumn(
        "is_own_day", F.col("day") == period_number(second, DAY)
    )
