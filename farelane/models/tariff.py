"""A linear fare model based on a taxi tariff: a base fare plus a rate per kilometre.

Both coefficients vary by month, to capture price rises, and by hour of the day, to capture rush
hours and night surcharges.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelane.frames import create_small_df
from farelane.functions.geo import DROPOFF, PICKUP, distance_km
from farelane.functions.times import hour_of_week, month_number, pickup_second
from farelane.operators.readings import (
    filter_in_service_area,
    filter_valid_fares,
    filter_valid_pickup_times,
    with_coordinates,
)
from farelane.schema import RAW_FIELDS

MAX_PLAUSIBLE_FARE = 500
MIN_PRICE = 0.01

_TYPICAL_KM = 5.0
# Ridge penalty that keeps the rate identifiable when all rides have the same distance.
_RATE_RIDGE = 1e-6
_HOURS_PER_DAY = 24


@dataclass(frozen=True)
class Tariff:
    """A fitted fare model. Without training rows it has no periods and predicts null.

    Attributes:
        periods: the month number at which each period starts. Times before the first period use
            its prices, and the last period is open-ended.
        period_base, period_per_km: the base fare and rate for each period.
        hour_base, hour_per_km: additive adjustments for each hour of the day.
    """

    periods: Sequence[int] = ()
    period_base: Sequence[float] = ()
    period_per_km: Sequence[float] = ()
    hour_base: Sequence[float] = ()
    hour_per_km: Sequence[float] = ()

    @classmethod
    def fit(
        cls, trips: DataFrame, prior_rides: float = 100.0, outlier_ratio: float = 3.0
    ) -> Self:
        """Fit on trips with a valid time, both endpoints in the service area and a plausible fare.

        Spark aggregates five sufficient statistics per month and hour of the day, so the collected
        result is bounded by the calendar. Penalized least squares is then solved on the driver.
        Every month that has a trip starts a period.

        Args:
            prior_rides: the regularization strength, in rides, that shrinks each month towards its
                neighbours and each hourly adjustment towards zero.
            outlier_ratio: a fare this many times above or below the typical fare for its distance
                gets half weight as a likely data entry error. Weights fall quickly beyond that.
        """
        sums = _aggregate_regression_sums(trips, outlier_ratio).toArrow()
        if not len(sums):
            return cls()
        month, hour, *moments = (column.to_numpy() for column in sums.columns)
        periods, period_index = np.unique(month, return_inverse=True)
        stats = np.zeros((len(periods), _HOURS_PER_DAY, len(moments)))
        stats[period_index, hour] = np.transpose(moments)
        by_period, by_hour = _solve_normal_equations(
            stats[..., [[0, 1], [1, 2]]], stats[..., 3:], prior_rides
        )
        coefficients = (
            *(by_period / [1, _TYPICAL_KM]).T,
            *(by_hour / [1, _TYPICAL_KM]).T,
        )
        return cls(periods.tolist(), *(values.tolist() for values in coefficients))

    def with_price(self, parsed_trips: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted fare, to the cent. Requires ``pickup_second`` and both endpoints."""
        if not self.periods:
            return parsed_trips.withColumn(output_col, F.lit(None).cast("double"))
        months = np.arange(self.periods[0], self.periods[-1] + 1)
        period_index = np.searchsorted(self.periods, months, "right") - 1
        rows = zip(
            months,
            *np.array([self.period_base, self.period_per_km])[:, period_index],
            strict=True
        )
        schema = "_month bigint, _base double, _per_km double"
        # Safe to broadcast: years have four digits, so there are at most 120,000 months.
        prices = F.broadcast(
            create_small_df(parsed_trips.sparkSession, list(rows), schema)
        )

        month = F.least(month_number(F.col("pickup_second")), F.lit(self.periods[-1]))
        joined = parsed_trips.join(
            prices, F.greatest(month, F.lit(self.periods[0])) == F.col("_month")
        )
        base = F.col("_base") + _array_element(self.hour_base, _hour_of_day())
        per_km = F.col("_per_km") + _array_element(self.hour_per_km, _hour_of_day())
        rounded_fare = F.rint((base + per_km * distance_km()) * 100) / 100
        price = F.when(rounded_fare < MIN_PRICE, MIN_PRICE).otherwise(rounded_fare)
        return joined.select(*parsed_trips.columns, price.alias(output_col))

    def apply(self, trips: DataFrame, output_col: str) -> DataFrame:
        """Add a predicted fare, ignoring the actual one; null for invalid times or coordinates."""
        parsed_trips = with_coordinates(trips, PICKUP, DROPOFF).withColumn(
            "pickup_second", pickup_second()
        )
        return self.with_price(parsed_trips, output_col).select(
            *trips.columns, output_col
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single line of JSON in a new directory."""
        spark.range(1, numPartitions=1).select(
            F.lit(json.dumps(asdict(self)))
        ).write.text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(**json.loads(spark.read.text(path).first().value))


def predict_fares(
    trips: DataFrame, cutoff: datetime = datetime(2013, 4, 1, tzinfo=UTC)
) -> DataFrame:
    """Fit on trips before the cutoff and predict fares for the rest within the service area."""
    is_before_cutoff = F.col("pickup_second") < int(cutoff.timestamp())
    tariff = Tariff.fit(filter_valid_pickup_times(trips).filter(is_before_cutoff))
    holdout_trips = filter_in_service_area(
        filter_valid_pickup_times(trips).filter(~is_before_cutoff), PICKUP, DROPOFF
    )
    return tariff.with_price(holdout_trips, "predicted_fare").select(
        *RAW_FIELDS, "predicted_fare"
    )


def _aggregate_regression_sums(trips: DataFrame, outlier_ratio: float) -> DataFrame:
    """Compute the weighted sufficient statistics for linear regression in a single scan."""
    plausible_trips = filter_valid_fares(trips).filter(
        (F.col("fare") > 0) & (F.col("fare") <= MAX_PLAUSIBLE_FARE)
    )
    x = F.col("km") / _TYPICAL_KM
    fare = F.col("fare").cast("double")
    moments = {"rides": F.lit(1.0), "x": x, "xx": x * x, "y": fare, "xy": x * fare}
    binned_sums = (
        filter_in_service_area(
            filter_valid_pickup_times(plausible_trips), PICKUP, DROPOFF
        )
        .withColumn("km", distance_km())
        .groupBy(
            month_number(F.col("pickup_second")).alias("month"),
            _hour_of_day().alias("hour"),
            F.floor(2 * F.log2(F.col("km") + 1)).alias("km_band"),
            F.floor(2 * F.log2(fare)).alias("fare_band"),
        )
        .agg(*(F.sum(value).alias(name) for name, value in moments.items()))
    )
    return (
        _with_weights(binned_sums, outlier_ratio)
        .groupBy("month", "hour")
        .agg(*(F.sum(F.col(name) * F.col("weight")).alias(name) for name in moments))
    )


def _with_weights(binned_sums: DataFrame, outlier_ratio: float) -> DataFrame:
    """Add a ``weight`` that downweights outlier fares.

    It is based on the deviation from the distance band's mean log fare, in excess of the smallest
    deviation in that band.
    """
    band_window = Window.partitionBy("km_band")
    log_fare = F.log(F.col("y") / F.col("rides"))
    mean_log_fare = F.sum(log_fare * F.col("rides")).over(band_window) / F.sum(
        "rides"
    ).over(band_window)
    excess = (F.col("deviation") - F.min("deviation").over(band_window)) / math.log(
        outlier_ratio
    )
    return binned_sums.withColumn(
        "deviation", F.abs(log_fare - mean_log_fare)
    ).withColumn("weight", 1 / (1 + excess**8))


def _solve_normal_equations(
    gram: np.ndarray, rhs: np.ndarray, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the normal equations for the base fare and rate of each period and each hour.

    A period is coupled only to its two neighbours and to the hours. Block tridiagonal elimination
    is therefore linear in the number of periods, and leaves a small system for the hours.
    """
    coupling = gram.transpose(0, 2, 1, 3).reshape(len(gram), 2, -1)
    solution = np.concatenate([rhs.sum(axis=1)[..., None], coupling], axis=2)
    precision = np.diag([0, _RATE_RIDGE * gram[..., 0, 0].sum()])
    penalty, inverses = prior * np.eye(2), []
    for period, period_gram in enumerate(gram.sum(axis=1)):
        inverses.append(
            np.linalg.inv(
                precision + period_gram + (penalty if period < len(gram) - 1 else 0)
            )
        )
        previous_term = prior * solution[period - 1] if period else 0
        solution[period] = inverses[-1] @ (solution[period] + previous_term)
        precision = prior * inverses[-1] @ (precision + period_gram)
    for period in reversed(range(len(gram) - 1)):
        solution[period] += prior * inverses[period] @ solution[period + 1]

    schur_correction = np.einsum("pij,pik->jk", coupling, solution)
    hour_gram = np.einsum(
        "hij,hg->higj", gram.sum(axis=0) + penalty, np.eye(_HOURS_PER_DAY)
    )
    by_hour = np.linalg.solve(
        hour_gram.reshape(2 * _HOURS_PER_DAY, -1) - schur_correction[:, 1:],
        rhs.sum(axis=0).ravel() - schur_correction[:, 0],
    )
    return solution[..., 0] - solution[..., 1:] @ by_hour, by_hour.reshape(
        _HOURS_PER_DAY, 2
    )


def _hour_of_day() -> Column:
    return hour_of_week(F.col("pickup_second")) % _HOURS_PER_DAY


def _array_element(values: Sequence[float], index: Column) -> Column:
    return F.get(F.lit(np.asarray(values)), index.cast("int"))
