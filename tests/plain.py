"""Pure-Python reference implementations of trip parsing, used to compute expected results."""

import json
import math
import re
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from farelane.schema import RAW_FIELDS, TRIP_COLUMNS, TRIP_TOPIC


def decode(payload):
    try:
        inner = json.loads(payload.decode())
        text = json.loads(inner) if isinstance(inner, str) else None
    except (AttributeError, ValueError):
        return None
    return re.sub(r"\r?\n\Z", "", text) if isinstance(text, str) else None


def parse_trip(line):
    row = dict.fromkeys(TRIP_COLUMNS)
    if line is not None:
        row.update(zip(RAW_FIELDS, line.split(","), strict=False))
    if (time := row["pickup_datetime"]) is not None:
        hour = time.split(":")[0]
        row.update(
            pickup_year=time[:4], pickup_year_month=time[:7], pickup_date=time[:10]
        )
        row.update(hour=hour, pickup_hour=hour.split(" ")[1] if " " in hour else None)
    return row


def is_complete(row):
    return None not in row.values()


def extract_complete_trips(messages):
    """Yield (message, parsed trip) for each trip-topic message that contains a complete trip."""
    for message in messages:
        row = parse_trip(decode(message["value"]))
        if message["topic"] == TRIP_TOPIC and is_complete(row):
            yield message, row


def raw(row):
    return tuple(row[name] for name in RAW_FIELDS)


def number(text):
    if not re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", text, re.ASCII):
        return None
    return Decimal(text) if Decimal(text).copy_abs() < 10**14 else None


def fare(row):
    value = number(row["fare_amount"])
    return None if value is None else value.quantize(Decimal("0.0001"), ROUND_HALF_UP)


def parse_pickup_time(row):
    text = row["pickup_datetime"][:19]
    if not re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text, re.ASCII):
        return None
    try:
        return datetime(*map(int, re.split("[- :]", text)), tzinfo=UTC)
    except ValueError:
        return None


def parse_coordinates(row, endpoint):
    lon = number(row[f"{endpoint}_longitude"])
    lat = number(row[f"{endpoint}_latitude"])
    is_valid = None not in (lon, lat) and -75 <= lon <= -72 and 40 <= lat <= 42
    return (lon, lat) if is_valid else None


def get_grid_cell(row, endpoint, cells_per_degree=100):
    coords = parse_coordinates(row, endpoint)
    return coords and tuple(
        math.floor(Fraction(value) * cells_per_degree) for value in coords
    )


def compute_distance_km(row):
    endpoints = parse_coordinates(row, "pickup"), parse_coordinates(row, "dropoff")
    if None in endpoints:
        return None
    (lon1, lat1), (lon2, lat2) = (map(math.radians, coords) for coords in endpoints)
    lat_term = math.sin((lat2 - lat1) / 2)
    lon_term = math.sin((lon2 - lon1) / 2)
    return (
        2
        * 6371
        * math.asin(
            math.sqrt(lat_term**2 + math.cos(lat1) * math.cos(lat2) * lon_term**2)
        )
    )
