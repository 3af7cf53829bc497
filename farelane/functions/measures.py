"""Ride and fare measures.

Measures are kept as partial aggregates (ride count, exact fare sum, fare count), which can be
rolled up to any coarser grain. Averages are computed once, at the end.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

PARTIAL_AGGREGATE_COLUMNS = ("total_ride", "fare_sum", "fare_count")
MEASURE_SCHEMA = (
    "total_ride bigint, average_fare_amount double, total_fare_amount double"
)


def partial_aggregates() -> list[Column]:
    """Return the partial aggregate expressions for rows with a ``fare`` column."""
    return [
        F.count("*").alias("total_ride"),
        F.sum("fare").alias("fare_sum"),
        F.count("fare").alias("fare_count"),
    ]


def merge_partial_aggregates() -> list[Column]:
    """Return the expressions that roll up partial aggregates to a coarser grain."""
    return [F.sum(name).alias(name) for name in PARTIAL_AGGREGATE_COLUMNS]


def total_fare() -> Column:
    """Return the total fare of a partial aggregate, or null if it has no fares."""
    return F.col("fare_sum").cast("double")


def average_fare() -> Column:
    """Return the mean of a partial aggregate's non-null fares, or null if there are none."""
    return F.try_divide(total_fare(), F.col("fare_count"))


def measures() -> list[Column]:
    """Return the three published measures, computed from a partial aggregate."""
    return [
        F.col("total_ride"),
        average_fare().alias("average_fare_amount"),
        total_fare().alias("total_fare_amount"),
    ]
