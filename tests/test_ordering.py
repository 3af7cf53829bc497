import random
from collections import defaultdict
from itertools import pairwise

from farelane.frames import create_small_df
from farelane.operators import rollups
from farelane.operators.ordering import exact_percentiles, with_previous_row
from farelane.session import default_settings
from tests.builders import make_trip, make_trip_df


def test_previous_row_is_found_across_band_boundaries(spark):
    rng = random.Random(1)
    positions_by_group = {
        group: sorted(rng.sample(range(-200, 200), 60)) for group in ("a", "b", None)
    }
    rows = [
        (group, pos, f"v{pos}")
        for group, positions in positions_by_group.items()
        for pos in positions
    ]
    df = create_small_df(spark, rows, "team string, at bigint, note string")
    actual = with_previous_row(df, ["team"], "at", band_bits=3).collect()
    assert {
        (row.team, row.at): row.previous and row.previous.note for row in actual
    } == {
        (group, pos): None if previous_pos is None else f"v{previous_pos}"
        for group, positions in positions_by_group.items()
        for previous_pos, pos in pairwise([None, *positions])
    }


def test_exact_percentiles_match_nearest_rank_reference(spark):
    rng = random.Random(2)
    groups = defaultdict(list, {"single": [5], "equal": [3] * 9})
    for _ in range(900):
        magnitude = rng.randrange(10 ** rng.randrange(18))
        groups[rng.choice("aab")].append(rng.choice([-1, 1]) * magnitude)
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    df = create_small_df(spark, [*rows, ("none", None)], "team string, value bigint")

    percentiles = {f"p{p}": p for p in (0, 1, 25, 50, 99, 100)}
    actual = exact_percentiles(df, ["team"], "value", percentiles).collect()
    expected = {
        group: [
            sorted(values)[max(-(-p * len(values) // 100) - 1, 0)]
            for p in percentiles.values()
        ]
        for group, values in groups.items()
    }
    assert {row.team: list(row[1:]) for row in actual} == {
        **expected,
        "none": [None] * 6,
    }


def test_sort_positions_and_running_totals_continue_across_partitions(spark):
    rng = random.Random(3)
    rows = [
        (f"k{n:04}", rng.choice([1, 1, 1, 2, rng.randrange(1, 40)]))
        for n in range(2000)
    ]
    report_df = create_small_df(spark, rows, "name string, total_ride bigint")
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = (
            rollups.with_sort_positions(report_df, ["name"])
            .orderBy("sort_position")
            .collect()
        )

    expected, running_total = [], 0
    for position, (name, count) in enumerate(
        sorted(rows, key=lambda r: (-r[1], r[0])), start=1
    ):
        running_total += count
        expected.append((name, count, position, running_total))
    assert [tuple(row) for row in actual] == expected


def test_top_n_ranking_keeps_ties(spark):
    ride_counts = {"1": 3, "2": 2, "3": 2, "4": 1}
    trips = [
        make_trip(n, pickup=(lon, "0"))
        for lon, count in ride_counts.items()
        for n in range(count)
    ]
    ranked = rollups.route_ranking(make_trip_df(spark, trips), top_n=2).collect()
    assert {row.pickup_longitude: row.route_rank for row in ranked} == {
        "1": 1,
        "2": 2,
        "3": 2,
    }
