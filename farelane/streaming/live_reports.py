"""Incrementally updated reports. Periods are never finalized: late trips update existing rows."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelane.frames import union_by_name
from farelane.functions.geo import PICKUP, grid_position
from farelane.functions.lines import field, rejection_reason
from farelane.functions.times import MINUTE, month_number, period_number, utc_date
from farelane.functions.values import is_numeric
from farelane.operators import rollups
from farelane.operators.readings import (
    filter_in_service_area,
    filter_valid_pickup_times,
)
from farelane.operators.records import (
    line_records,
    message_records,
    parse_records,
    unwrap_messages,
)
from farelane.schema import (
    DATE_HOUR_COLUMNS,
    MESSAGE_ID_COLUMNS,
    MESSAGE_ID_SCHEMA,
    MONTH_COLUMNS,
    ROUTE_COLUMNS,
    string_columns_ddl,
)
from farelane.streaming.ingestion import offset_range
from farelane.streaming.tables import DeduplicationKey, LiveReport, Transform

LEADERBOARD_SIZE = 10
BAD_MESSAGE_PERCENT = 5
BURST_GAP = 30 * MINUTE

_CELL_COLUMNS = ("cell_x", "cell_y")
_PARTIAL_AGGREGATE_SCHEMA = (
    "total_ride bigint, fare_sum decimal(38,4), fare_count bigint"
)
_TRIP_DEDUP_KEY = DeduplicationKey(
    "record string", lambda: F.left(field(F.col("record"), "pickup_datetime"), F.lit(7))
)
_MESSAGE_DEDUP_KEY = DeduplicationKey(MESSAGE_ID_SCHEMA, offset_range)


def _sum_by_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in rows.drop(*keys).columns)
    )


def _month_of(time: str, shift: int = 0) -> Column:
    return month_number(F.unix_seconds(time) + shift)


def _build_fare_report(records: Transform, keys: Sequence[str]) -> LiveReport:
    return LiveReport(
        rows=records,
        identity=_TRIP_DEDUP_KEY,
        schema=f"{string_columns_ddl(*keys)}, {_PARTIAL_AGGREGATE_SCHEMA}",
        locality=lambda: F.col("pickup_year_month"),
        summarize=lambda batch: rollups.aggregate_trips(parse_records(batch), keys),
        merge=partial(_sum_by_keys, keys=keys),
        present=rollups.to_measures,
    )


def _count_routes(records: DataFrame) -> DataFrame:
    counts = (
        parse_records(records)
        .groupBy(*MONTH_COLUMNS, *ROUTE_COLUMNS)
        .agg(F.count("*").alias("total_ride"))
    )
    return counts.withColumn("sort_position", F.lit(None).cast("bigint"))


def _merge_and_rank_routes(routes: DataFrame) -> DataFrame:
    """Sum the count rows (null ``sort_position``) and union them with each month's top routes.

    Spark applies the top-N limit within each task before shuffling a month to a single task.
    """
    counts = _sum_by_keys(
        routes.filter("sort_position is null").drop("sort_position"),
        MONTH_COLUMNS + ROUTE_COLUMNS,
    )
    rank_window = Window.partitionBy(*MONTH_COLUMNS).orderBy(
        *rollups.ride_count_order(ROUTE_COLUMNS)
    )
    ranked = counts.withColumn("sort_position", F.row_number().over(rank_window))
    return union_by_name(
        counts, ranked.filter(F.col("sort_position") <= LEADERBOARD_SIZE)
    )


def _select_top_routes(routes: DataFrame) -> DataFrame:
    return routes.select(
        *MONTH_COLUMNS, "sort_position", *ROUTE_COLUMNS, "total_ride"
    ).filter("sort_position > 0")


def _classify_messages(messages: DataFrame) -> DataFrame:
    line = F.col("line")
    state = (
        F.when(line.isNull(), "undecodable")
        .when(rejection_reason(line).isNotNull(), "incomplete")
        .when(~is_numeric(field(line, "fare_amount")), "no_fare")
        .otherwise("sound")
    )
    arrival_date = utc_date(F.unix_seconds("msg_time")).alias("arrival_date")
    return unwrap_messages(messages).select(
        *MESSAGE_ID_COLUMNS, arrival_date, state.alias("state")
    )


def _aggregate_daily_health(states: DataFrame) -> DataFrame:
    states_by_metric = {
        "undecodable_count": ["undecodable"],
        "incomplete_count": ["incomplete"],
        "complete_count": ["no_fare", "sound"],
        "no_fare_count": ["no_fare"],
    }
    return states.groupBy("arrival_date").agg(
        F.count("*").alias("message_count"),
        *(
            F.count_if(F.col("state").isin(values)).alias(name)
            for name, values in states_by_metric.items()
        ),
    )


def _with_alerts(days: DataFrame) -> DataFrame:
    bad_count = F.col("undecodable_count") + F.col("incomplete_count")
    return days.withColumn(
        "alert", bad_count * 100 > F.col("message_count") * BAD_MESSAGE_PERCENT
    )


def _extract_pickups(records: DataFrame) -> DataFrame:
    trips = filter_in_service_area(
        filter_valid_pickup_times(parse_records(records)), PICKUP
    )
    return trips.select(
        *grid_position(PICKUP, name="cell"), "pickup_second", "fare_amount"
    )


def _aggregate_sliding_demand(records: DataFrame) -> DataFrame:
    window = F.window(F.timestamp_seconds("pickup_second"), "60 minutes", "15 minutes")
    aggregated = rollups.aggregate_trips(
        _extract_pickups(records), [window, *_CELL_COLUMNS]
    )
    return aggregated.withColumn("window_start", F.col("window.start")).drop("window")


def _aggregate_pickup_intervals(records: DataFrame) -> DataFrame:
    """Aggregate pickups by cell and ``BURST_GAP``-sized time bucket. No bucket spans two bursts."""
    time_bucket = period_number(F.col("pickup_second"), BURST_GAP)
    grouped = _extract_pickups(records).groupBy(
        *_CELL_COLUMNS, time_bucket.alias("slot")
    )
    return grouped.agg(
        F.timestamp_seconds(F.min("pickup_second")).alias("first_pickup"),
        F.timestamp_seconds(F.max("pickup_second")).alias("last_pickup"),
        F.count("*").alias("total_ride"),
    ).drop("slot")


def _sessionize_pickups(intervals: DataFrame, within: Column) -> DataFrame:
    """Merge each cell's pickup intervals that overlap or are at most ``BURST_GAP`` apart.

    A batch contributes at most 48 intervals per cell per day, regardless of ride volume.
    """
    window = Window.partitionBy(*_CELL_COLUMNS, "within").orderBy("first_pickup")
    previous_end = F.max("last_pickup").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_burst = (
        F.unix_seconds("first_pickup") - F.unix_seconds(previous_end) > BURST_GAP
    )
    return (
        intervals.withColumn("within", within)
        .withColumn("opens", is_new_burst)
        .withColumn("burst", F.count_if("opens").over(window))
        .groupBy(*_CELL_COLUMNS, "within", "burst")
        .agg(
            F.min("first_pickup").alias("first_pickup"),
            F.max("last_pickup").alias("last_pickup"),
            F.sum("total_ride").alias("total_ride"),
        )
        .drop("within", "burst")
    )


def _merge_bursts_across_months(bursts: DataFrame) -> DataFrame:
    """Merge bursts split at month boundaries in storage (at most two per cell and month)."""
    near_boundary = _month_of("first_pickup", -BURST_GAP) != _month_of(
        "last_pickup", BURST_GAP
    )
    return bursts.filter(~near_boundary).unionByName(
        _sessionize_pickups(bursts.filter(near_boundary), F.lit(0))
    )


#: Rides and fares by month, from a stream of file lines.
MONTHLY_FARES = _build_fare_report(line_records, MONTH_COLUMNS)

#: Rides and fares by date and hour. This and the following reports take a stream of messages.
HOURLY_FARES = _build_fare_report(message_records, MONTH_COLUMNS + DATE_HOUR_COLUMNS)

#: Each month's ten busiest routes, with exact counts.
TOP_ROUTES = LiveReport(
    rows=message_records,
    identity=_TRIP_DEDUP_KEY,
    schema=f"{string_columns_ddl(*MONTH_COLUMNS, *ROUTE_COLUMNS)}, total_ride bigint, sort_position bigint",
    locality=lambda: F.col("pickup_year_month"),
    summarize=_count_routes,
    merge=_merge_and_rank_routes,
    present=_select_top_routes,
)

#: Daily counts of valid and invalid messages, with an alert when more than 5% are invalid.
TOPIC_HEALTH = LiveReport(
    rows=_classify_messages,
    identity=_MESSAGE_DEDUP_KEY,
    schema="arrival_date date, message_count bigint, undecodable_count bigint, "
    "incomplete_count bigint, complete_count bigint, no_fare_count bigint",
    locality=lambda: F.year("arrival_date"),
    summarize=_aggregate_daily_health,
    merge=partial(_sum_by_keys, keys=["arrival_date"]),
    present=_with_alerts,
)

#: Rides and revenue per pickup cell over a one-hour window that slides every 15 minutes.
SLIDING_DEMAND = LiveReport(
    rows=message_records,
    identity=_TRIP_DEDUP_KEY,
    schema=f"window_start timestamp, cell_x int, cell_y int, {_PARTIAL_AGGREGATE_SCHEMA}",
    locality=partial(_month_of, "window_start"),
    summarize=_aggregate_sliding_demand,
    merge=partial(_sum_by_keys, keys=["window_start", *_CELL_COLUMNS]),
    present=lambda aggregated: rollups.to_measures(aggregated).drop(
        "average_fare_amount"
    ),
)

#: Pickup sessions (bursts) per cell, split at gaps over 30 minutes. A late trip can merge two.
PICKUP_BURSTS = LiveReport(
    rows=message_records,
    identity=_TRIP_DEDUP_KEY,
    schema="cell_x int, cell_y int, first_pickup timestamp, last_pickup timestamp, "
    "total_ride bigint",
    locality=partial(_month_of, "first_pickup"),
    summarize=_aggregate_pickup_intervals,
    merge=lambda intervals: _sessionize_pickups(
        intervals, within=_month_of("first_pickup")
    ),
    present=_merge_bursts_across_months,
)
