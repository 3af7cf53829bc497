"""Hourly demand forecasts for the busiest pickup cells."""

from datetime import UTC, datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.functions.geo import PICKUP, grid_position
from farelane.functions.times import HOUR, HOURS_PER_WEEK, period_number
from farelane.operators.readings import (
    filter_in_service_area,
    filter_valid_pickup_times,
)
from farelane.workspace import materialize

_CELL_COLUMNS = ["cell_x", "cell_y"]
_WEEKS_PER_YEAR = 52
_WEEKS_PER_QUARTER = 13

# Prior weight, in rides, for shrinking a cell's weekly seasonality towards the citywide profile.
_SEASONAL_PRIOR_WEIGHT = 500.0


def forecast_hourly_rides(
    trips: DataFrame,
    history_start: datetime = datetime(2011, 7, 1, tzinfo=UTC),
    start: datetime = datetime(2013, 6, 1, tzinfo=UTC),
    end: datetime = datetime(2013, 7, 1, tzinfo=UTC),
    min_percent: int = 1,
    max_level_shift: float = 0.4,
) -> DataFrame:
    """Forecast each hour in [``start``, ``end``) for cells with at least ``min_percent`` of rides.

    A forecast is the cell's mean for that hour of the week, smoothed towards the citywide profile
    and scaled by a citywide level for trend and seasonality. Only pickups from ``history_start``
    until ``start`` are used.

    Args:
        max_level_shift: maximum relative deviation of the level from the long-run mean.
    """
    first_hour, cutoff_hour, end_hour = (
        int(time.timestamp()) // HOUR for time in (history_start, start, end)
    )
    hour = F.col("hour")
    ride_counts = materialize(
        filter_in_service_area(filter_valid_pickup_times(trips), PICKUP)
        .withColumn("hour", period_number(F.col("pickup_second"), HOUR))
        .filter((hour >= first_hour) & (hour < cutoff_hour))
        .select(
            *grid_position(PICKUP, name="cell"),
            _hour_of_week_index(first_hour),
            F.floor((cutoff_hour - 1 - hour) / HOURS_PER_WEEK).alias("weeks_ago"),
        )
        .groupingSets(
            [[*_CELL_COLUMNS, "slot"], ["weeks_ago"]],
            *_CELL_COLUMNS,
            "slot",
            "weeks_ago",
        )
        .agg(F.count("*").alias("rides"))
    )
    rides_by_slot = ride_counts.dropna(subset=["slot"])
    rides_by_week = dict(ride_counts.select("weeks_ago", "rides").dropna().collect())
    total_rides = sum(rides_by_week.values())
    weekly_rides = np.array(
        [
            rides_by_week.get(w, 0)
            for w in range((cutoff_hour - first_hour) // HOURS_PER_WEEK)
        ]
    )
    level = min(
        max(_estimate_demand_level(weekly_rides), 1 - max_level_shift),
        1 + max_level_shift,
    )

    cell_totals = rides_by_slot.groupBy(*_CELL_COLUMNS).agg(
        F.sum("rides").alias("cell_rides")
    )
    city_profile = rides_by_slot.groupBy("slot").agg(
        (F.sum("rides") / total_rides).alias("city_share")
    )
    smoothed_rides = F.col("rides") + _SEASONAL_PRIOR_WEIGHT * F.col("city_share")
    slot_share = smoothed_rides / (F.col("cell_rides") + _SEASONAL_PRIOR_WEIGHT)
    weeks_observed = F.greatest(
        F.ceil((cutoff_hour - first_hour - F.col("slot")) / HOURS_PER_WEEK), F.lit(1)
    )
    return (
        cell_totals.filter(F.col("cell_rides") * 100 >= total_rides * min_percent)
        .withColumn(
            "hour",
            F.explode(
                F.sequence(F.lit(cutoff_hour).cast("bigint"), F.lit(end_hour - 1))
            ),
        )
        .select("*", _hour_of_week_index(first_hour))
        .join(rides_by_slot, [*_CELL_COLUMNS, "slot"], "left")
        .join(city_profile, "slot", "left")
        .fillna(0)
        .select(
            *_CELL_COLUMNS,
            F.timestamp_seconds(hour * HOUR).alias("hour_start"),
            (level * F.col("cell_rides") * slot_share / weeks_observed).alias(
                "forecast_rides"
            ),
        )
    )


def _hour_of_week_index(first_hour: int) -> Column:
    """Return the hour-of-week index relative to the first hour of the history."""
    return ((F.col("hour") - first_hour) % HOURS_PER_WEEK).alias("slot")


def _estimate_demand_level(weekly_rides: np.ndarray) -> float:
    """Estimate upcoming demand as a multiple of the mean of ``weekly_rides`` (newest first).

    For robustness to outages and duplicate loads, take the median of three estimates: the overall
    mean, the last quarter's median, and the same period last year scaled by the median
    year-over-year growth.
    """
    if (
        len(weekly_rides) < _WEEKS_PER_YEAR + _WEEKS_PER_QUARTER
        or not weekly_rides.any()
    ):
        return 1.0
    yoy_growth = np.median(
        (weekly_rides[:-_WEEKS_PER_YEAR] + 1) / (weekly_rides[_WEEKS_PER_YEAR:] + 1)
    )
    last_year = np.median(weekly_rides[_WEEKS_PER_YEAR - 4 : _WEEKS_PER_YEAR])
    estimate = np.median(
        [
            weekly_rides.mean(),
            np.median(weekly_rides[:_WEEKS_PER_QUARTER]),
            last_year * yoy_growth,
        ]
    )
    return float(estimate / weekly_rides.mean())
