from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from farelane.functions import times
from farelane.functions.geo import DROPOFF, PICKUP, distance_km, grid_position
from farelane.operators.readings import (
    filter_in_service_area,
    filter_valid_pickup_times,
    with_fare,
)
from tests import awkward, plain
from tests.builders import make_trip, make_trip_df


@pytest.fixture(params=["spark", "contrary_spark"])
def session(request):
    return request.getfixturevalue(request.param)


def test_fares_are_parsed_strictly(session):
    raw_fares = [
        *awkward.EDGE_CASE_FARES,
        "99999999999999.9999",
        "\x007",
        "7\u00a0",
        "1e",
        "e1",
        ".",
        "0e50",
    ]
    raw_fares += [
        "99999999999999.99996",
        " -099999999999999.99995",
        "9.999999999999999999e13",
    ]
    raw_fares += ["100000000000000", "100000000000000.00001", "900000000000000"]
    trips = [
        make_trip(n, text)
        for n, text in enumerate([*raw_fares, "1" * 5000, "0." + "3" * 5000])
    ]
    actual = [row.fare for row in with_fare(make_trip_df(session, trips)).collect()]
    assert actual == [plain.fare(row) for row in trips]


def test_fare_parsing_does_not_hang_on_extreme_exponents(spark):
    trips = [
        make_trip(1, "1e-999999999"),
        make_trip(2, "1e999999999"),
        make_trip(3, "1e99999999999999999999"),
    ]
    actual = [row.fare for row in with_fare(make_trip_df(spark, trips)).collect()]
    assert actual == [Decimal(0), None, None]


def test_pickup_times_are_validated_and_parsed_as_utc(session):
    timestamps = [
        *awkward.EDGE_CASE_TIMESTAMPS,
        "0000-01-01 00:00:00",
        "9999-12-31 23:59:59",
        "1582-10-10 00:00:00",
    ]
    trips = [make_trip(n, time=text) for n, text in enumerate(timestamps)]
    epoch_seconds = F.col("pickup_second")
    actual_df = filter_valid_pickup_times(make_trip_df(session, trips)).select(
        "key",
        epoch_seconds,
        times.utc_date(epoch_seconds),
        times.month_label(times.month_number(epoch_seconds)),
        times.hour_of_week(epoch_seconds),
    )
    assert [tuple(row) for row in actual_df.collect()] == [
        (
            row["key"],
            t.timestamp(),
            t.date(),
            t.isoformat()[:7],
            t.weekday() * 24 + t.hour,
        )
        for row in trips
        if (t := plain.parse_pickup_time(row))
    ]


@pytest.mark.parametrize("grid", [100, 500, 1000])
def test_grid_positions_are_exact_at_and_near_cell_boundaries(spark, grid):
    epsilon = Decimal("1e-17")
    points = [
        (
            str(Decimal(n) / 1000 - 75 + offset),
            str(Decimal(n % 2001) / 1000 + 40 + offset),
        )
        for n in range(3001)
        for offset in (0, epsilon, -epsilon, 0 * epsilon)
    ]
    trips = [
        make_trip(n, pickup=point)
        for n, point in enumerate(points + awkward.EDGE_CASE_COORDINATES)
    ]
    actual_df = filter_in_service_area(make_trip_df(spark, trips), PICKUP).select(
        "key", *grid_position(PICKUP, grid)
    )
    assert {key: (x, y) for key, x, y in actual_df.collect()} == {
        row["key"]: cell
        for row in trips
        if (cell := plain.get_grid_cell(row, PICKUP, grid))
    }


def test_distance_is_zero_for_same_point_in_different_formats(spark):
    trip = make_trip(
        1, pickup=("-73.99", "40.73"), dropoff=("-73.99000000000000000", "4073e-2")
    )
    assert (
        filter_in_service_area(make_trip_df(spark, [trip]), PICKUP, DROPOFF)
        .select(distance_km())
        .first()[0]
        == 0
    )
