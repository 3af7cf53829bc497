"""Spatial grids and distances for the coordinates added by :mod:`farelane.operators.readings`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PICKUP = "pickup"
DROPOFF = "dropoff"

# Inclusive bounding box of the service area, in degrees.
LONGITUDES = (-75, -72)
LATITUDES = (40, 42)

# Grid lines per degree. A cell is about a kilometre wide, and the area has 301 x 201 of them.
DISTRICT_GRID = 20
CELL_GRID = 100
SQUARE_GRID = 500
BLOCK_GRID = 1000

CELL_PAIR = ("pickup_x", "pickup_y", "dropoff_x", "dropoff_y")

EARTH_RADIUS_KM = 6371.0

_DOUBLE_PRECISION_DIGITS = 15
_EPSILON_DEGREES = 1e-13


def correct_grid_boundary_rounding(degrees: Column, text: Column) -> Column:
    """Shift a coordinate back into its cell if parsing rounded it onto a grid boundary.

    ``40.729999999999997`` parses to the same double as ``40.73`` but lies in the cell below.
    Only these rare values incur the cost of decimal arithmetic; all others stay doubles.
    """
    is_ambiguous = (
        (F.octet_length(text) > _DOUBLE_PRECISION_DIGITS)
        & F.abs(degrees).between(1, 180)
        & (degrees == F.rint(degrees * BLOCK_GRID) / BLOCK_GRID)
    )
    exact = text.try_cast("decimal(38,35)")
    boundary = degrees.try_cast("decimal(6,3)")
    direction = F.when(exact > boundary, 1).when(exact < boundary, -1).otherwise(0)
    return F.when(is_ambiguous, degrees + direction * _EPSILON_DEGREES).otherwise(
        degrees
    )


def grid_index(degrees: Column, resolution: int) -> Column:
    """Return ``floor(resolution * degrees)``, matching exact decimal arithmetic.

    Floating-point multiplication maps 40.73 to 4072.9999...; comparing against the nearest grid
    line avoids that error.
    """
    nearest = F.rint(degrees * resolution)
    return (
        F.when(degrees < nearest / resolution, nearest - 1)
        .otherwise(nearest)
        .cast("int")
    )


def grid_position(
    endpoint: str, resolution: int = CELL_GRID, name: str | None = None
) -> list[Column]:
    """Return ``<name>_x`` and ``<name>_y`` for a trip endpoint, which is also the default name."""
    return [
        grid_index(F.col(f"{endpoint}_lon"), resolution).alias(f"{name or endpoint}_x"),
        grid_index(F.col(f"{endpoint}_lat"), resolution).alias(f"{name or endpoint}_y"),
    ]


def cell_pair() -> list[Column]:
    """Return the :data:`CELL_PAIR` columns: a trip's pickup and dropoff cells."""
    return [*grid_position(PICKUP), *grid_position(DROPOFF)]


def encode_location_id(x: Column, y: Column) -> Column:
    """Pack a grid position into a bigint that sorts by x and then y, for use as a graph node ID."""
    return F.shiftleft(x.cast("bigint"), 32) + y


def decode_location_id(location_id: Column, name: str) -> list[Column]:
    """Unpack an ID from :func:`encode_location_id` into ``<name>_x`` and ``<name>_y``."""
    return [
        F.shiftright(location_id, 32).cast("int").alias(f"{name}_x"),
        location_id.bitwiseAND(0xFFFFFFFF).cast("int").alias(f"{name}_y"),
    ]


def distance_km() -> Column:
    """Return the haversine distance from pickup to dropoff, exactly 0 for identical points."""
    lat_term = F.sin(F.radians(F.col("dropoff_lat") - F.col("pickup_lat")) / 2)
    lon_term = F.sin(F.radians(F.col("dropoff_lon") - F.col("pickup_lon")) / 2)
    lon_scale = F.cos(F.radians("pickup_lat")) * F.cos(F.radians("dropoff_lat"))
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(lat_term * lat_term + lon_scale * lon_term * lon_term))
    )
