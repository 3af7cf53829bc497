"""Demand and revenue trends over time.

Trips are first aggregated by hour, day or month, so later steps scale with the number of periods
rather than the number of trips. Trips without a valid pickup time are excluded, except in
:func:`compute_fare_rollup`, which groups by the stored string values.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelane.functions import times
from farelane.functions.measures import (
    PARTIAL_AGGREGATE_COLUMNS,
    average_fare,
    measures,
    merge_partial_aggregates,
    total_fare,
)
from farelane.functions.times import DAY, HOUR, HOURS_PER_WEEK
from farelane.operators.ordering import with_previous_row
from farelane.operators.readings import filter_valid_pickup_times
from farelane.operators.rollups import aggregate_trips
from farelane.schema import DATE_HOUR_COLUMNS, MONTH_COLUMNS

# Rollup levels, indexed by their number of grouping keys.
GRAINS = ("all", "year", "month", "date", "hour")


def compute_fare_rollup(trips: DataFrame) -> DataFrame:
    """Roll up rides and fares by hour, date, month, year and overall, labelled by ``grain``."""
    keys = (*MONTH_COLUMNS, *DATE_HOUR_COLUMNS)
    grouping_sets = [
        F.struct(
            F.lit(grain).alias("grain"),
            *(
                F.when(F.lit(key in keys[:depth]), F.col(key)).alias(key)
                for key in keys
            ),
        )
        for depth, grain in enumerate(GRAINS)
    ]
    zero_grand_total = _zero_aggregates(trips, 1).select(
        F.lit(GRAINS[0]).alias("grain"), "total_ride"
    )
    return (
        aggregate_trips(trips, keys)
        .select(F.inline(F.array(*grouping_sets)), *PARTIAL_AGGREGATE_COLUMNS)
        .unionByName(zero_grand_total, allowMissingColumns=True)
        .groupBy("grain", *keys)
        .agg(*merge_partial_aggregates())
        .select("grain", *keys, *measures())
    )


def weekday_hour_profile(trips: DataFrame) -> DataFrame:
    """Compute rides, fares and share of rides for all 168 hours of the week. Monday is day 1."""
    hour_of_week = times.hour_of_week(F.col("pickup_second")).alias("id")
    hourly_totals = (
        aggregate_trips(filter_valid_pickup_times(trips), [hour_of_week])
        .unionByName(_zero_aggregates(trips, HOURS_PER_WEEK), allowMissingColumns=True)
        .groupBy("id")
        .agg(*merge_partial_aggregates())
    )
    total_rides = F.sum("total_ride").over(Window.partitionBy())
    return hourly_totals.select(
        (F.floor(F.col("id") / 24) + 1).cast("int").alias("day_of_week"),
        (F.col("id") % 24).cast("int").alias("hour_of_day"),
        *measures(),
        F.try_divide("total_ride", total_rides).alias("ride_share"),
    )


def compute_monthly_growth(trips: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year ratios for ride count and revenue."""
    lags = {"last_month": 1, "last_year": 12}
    monthly_totals = aggregate_trips(
        filter_valid_pickup_times(trips),
        [times.month_number(F.col("pickup_second")).alias("month")],
    )

    def value_at_lag(metric: Column, lag: int) -> Column:
        return F.max(F.when(F.col("lag") == lag, metric))

    metrics = {"rides": F.col("total_ride"), "fares": total_fare()}
    ratios = [
        F.try_divide(value_at_lag(metric, 0), value_at_lag(metric, lag)).alias(
            f"{name}_vs_{period}"
        )
        for period, lag in lags.items()
        for name, metric in metrics.items()
    ]
    return (
        monthly_totals.withColumn("lag", F.explode(F.lit([0, *lags.values()])))
        .groupBy(times.month_label(F.col("month") + F.col("lag")).alias("pickup_month"))
        .agg(
            value_at_lag(metrics["rides"], 0).alias("total_ride"),
            value_at_lag(metrics["fares"], 0).alias("total_fare_amount"),
            *ratios,
        )
        .dropna(subset=["total_ride"])
    )


def compute_daily_moving_fares(trips: DataFrame) -> DataFrame:
    """Compute daily rides, rolling seven-day rides and average fare, and month-to-date revenue."""
    daily_totals = aggregate_trips(
        filter_valid_pickup_times(trips),
        [times.period_number(F.col("pickup_second"), DAY).alias("day")],
    )
    is_current_day = F.col("age") == 0
    rolling_totals = (
        daily_totals.withColumn("age", F.explode(F.lit(list(range(7)))))
        .groupBy(times.utc_date((F.col("day") + F.col("age")) * DAY).alias("ride_date"))
        .agg(
            F.max(F.when(is_current_day, F.col("total_ride"))).alias("own_rides"),
            F.max(F.when(is_current_day, F.col("fare_sum"))).alias("own_fares"),
            *merge_partial_aggregates(),
        )
        .dropna(subset=["own_rides"])
    )
    month_to_date_window = Window.partitionBy(F.trunc("ride_date", "month")).orderBy(
        "ride_date"
    )
    return rolling_totals.select(
        "ride_date",
        F.col("own_rides").alias("total_ride"),
        rolling_totals["total_ride"].alias("rides_7d"),
        average_fare().alias("average_fare_7d"),
        F.sum("own_fares")
        .over(month_to_date_window)
        .cast("double")
        .alias("month_to_date_fare"),
    )


def find_missing_hours(trips: DataFrame) -> DataFrame:
    """Find gaps of consecutive hours without pickups, with ride counts for the hours before and after.

    The only single-partition step processes one row per roughly six-month period that has rides.
    """
    gap_hours = F.col("hour") - F.col("previous.hour") - 1
    return (
        with_previous_row(_count_hourly_rides(trips), [], "hour", band_bits=12)
        .filter(gap_hours > 0)
        .select(
            _hour_to_timestamp(F.col("previous.hour") + 1).alias("gap_start"),
            _hour_to_timestamp(F.col("hour")).alias("gap_end"),
            gap_hours.alias("missing_hours"),
            F.col("previous.total_ride").alias("rides_before"),
            F.col("total_ride").alias("rides_after"),
        )
    )


def detect_demand_spikes(
    trips: DataFrame, lookback_weeks: int = 4, factor: int = 3, margin: int = 5
) -> DataFrame:
    """Flag hours whose ride count is at least ``margin + factor * baseline``.

    The baseline averages the same hour of the week over ``lookback_weeks``; missing hours count as 0.
    """
    lookback_window = (
        Window.partitionBy(F.pmod("hour", F.lit(HOURS_PER_WEEK)))
        .orderBy("hour")
        .rangeBetween(-lookback_weeks * HOURS_PER_WEEK, -1)
    )
    baseline = (
        F.coalesce(F.sum("total_ride").over(lookback_window), F.lit(0)) / lookback_weeks
    )
    hour_start = _hour_to_timestamp(F.col("hour")).alias("hour_start")
    return (
        _count_hourly_rides(trips)
        .select(hour_start, "total_ride", baseline.alias("usual_rides"))
        .withColumn(
            "is_spike", F.col("total_ride") >= margin + factor * F.col("usual_rides")
        )
    )


def _count_hourly_rides(trips: DataFrame) -> DataFrame:
    hour = times.period_number(F.col("pickup_second"), HOUR).alias("hour")
    return (
        filter_valid_pickup_times(trips)
        .groupBy(hour)
        .agg(F.count("*").alias("total_ride"))
    )


def _hour_to_timestamp(hour: Column) -> Column:
    return F.timestamp_seconds(hour * HOUR)


def _zero_aggregates(trips: DataFrame, num_groups: int) -> DataFrame:
    """Return zero-count rows keyed by ``id``, for groups that must appear even without rides."""
    return trips.sparkSession.range(num_groups, numPartitions=1).withColumn(
        "total_ride", F.lit(0)
    )
