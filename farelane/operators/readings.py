"""Parsing of a trip's string columns into typed columns, and filters for valid values.

The added columns are ``fare``, ``pickup_second``, ``<endpoint>_lon`` and ``<endpoint>_lat``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.functions.geo import LATITUDES, LONGITUDES, correct_grid_boundary_rounding
from farelane.functions.times import pickup_second
from farelane.functions.values import fare, number


def with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters do not re-evaluate them.

    Spark pushes a filter below a projection by copying the projected expressions into it. It
    cannot do so past a generator, so the new columns pass through one that yields a single row.
    """
    other_cols = [name for name in df.columns if name not in columns]
    return df.withColumns(columns).select(
        *other_cols, F.inline(F.array(F.struct(*columns)))
    )


def with_non_null_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns and drop the rows where any of them is null."""
    return with_pushdown_barrier(df, **columns).dropna(subset=list(columns))


def with_fare(trips: DataFrame) -> DataFrame:
    """Add ``fare``, null where ``fare_amount`` is not numeric."""
    return trips.withColumn("fare", fare())


def filter_valid_fares(trips: DataFrame) -> DataFrame:
    """Keep the trips with a numeric fare, adding it as ``fare``."""
    return with_non_null_columns(trips, fare=fare())


def filter_valid_pickup_times(trips: DataFrame) -> DataFrame:
    """Keep the trips with a valid pickup time, adding it as ``pickup_second``."""
    return with_non_null_columns(trips, pickup_second=pickup_second())


def with_coordinates(trips: DataFrame, *endpoints: str) -> DataFrame:
    """Add coordinates for the given endpoints, null unless numeric and inside the service area."""
    axes = {}
    for endpoint in endpoints:
        axes[f"{endpoint}_lon"] = (F.col(f"{endpoint}_longitude"), LONGITUDES)
        axes[f"{endpoint}_lat"] = (F.col(f"{endpoint}_latitude"), LATITUDES)
    parsed = {name: number(text) for name, (text, _) in axes.items()}
    corrected = {
        name: correct_grid_boundary_rounding(F.col(name), text)
        for name, (text, _) in axes.items()
    }
    validated = {
        name: F.when(F.col(name).between(*bounds), F.col(name))
        for name, (_, bounds) in axes.items()
    }
    return with_pushdown_barrier(
        trips.withColumns(parsed).withColumns(corrected), **validated
    )


def has_valid_coordinates(endpoint: str) -> Column:
    """Check whether a trip endpoint is in the service area. Requires :func:`with_coordinates`."""
    return F.col(f"{endpoint}_lon").isNotNull() & F.col(f"{endpoint}_lat").isNotNull()


def filter_in_service_area(trips: DataFrame, *endpoints: str) -> DataFrame:
    """Keep the trips with all given endpoints in the service area, adding their coordinates."""
    trips = with_coordinates(trips, *endpoints)
    for endpoint in endpoints:
        trips = trips.filter(has_valid_coordinates(endpoint))
    return trips
