"""Compare jobs that avoid pairwise joins with brute-force SQL on high-collision trip data."""

import random

import pytest

from farelane.analytics import queries as analytics
from farelane.quality import queries as quality
from farelane.statements import get_query_sql
from farelane.streaming import queries as streaming
from tests import plain
from tests.builders import make_timestamp, line, make_message, write_datasets
from tests.comparing import assert_same_rows, collect_rows, run_duckdb_query


@pytest.fixture(scope="module")
def crowded_data(tmp_path_factory):
    """Write datasets with low-cardinality keys, fares and locations.

    Pickup times cluster around midnight and message times span week boundaries.
    """
    rng = random.Random(9)

    def make_random_line():
        offset = rng.randrange(-40, 40) * rng.choice([1, 30, 60, 300])
        time = make_timestamp(
            days=rng.choice([0, 27]), hours=16, minutes=51, seconds=51 + offset
        )
        pickup = (rng.choice(["-73.99", "-73.990", "-73.991"]), "40.73")
        return line(
            rng.randrange(600), rng.choice(["5", "5.0", "6", "40", ""]), time, pickup
        )

    lines = list(dict.fromkeys(make_random_line() for _ in range(1000)))
    messages = [
        make_message(
            n,
            text,
            make_timestamp(hours=12 * rng.randrange(40)),
            rng.choice(streaming.BOTH_TOPICS),
        )
        for n, text in enumerate(lines * 2)
    ]
    return write_datasets(
        tmp_path_factory.mktemp("crowded"),
        stored_trips=[plain.parse_trip(text) for text in lines[:700]],
        staged_trips=[plain.parse_trip(text) for text in lines[600:]],
        trip_messages=messages,
    )


@pytest.mark.parametrize(
    "query",
    [
        analytics.same_ride_groups,
        analytics.shared_ride_candidates,
        quality.diff_staged_against_stored,
        streaming.stream_match_corrections,
    ],
)
def test_query_matches_brute_force_sql(spark, crowded_data, query):
    expected = run_duckdb_query(get_query_sql(query), crowded_data)
    assert len(expected) > 100
    assert_same_rows(collect_rows(query(spark, crowded_data)), expected)
