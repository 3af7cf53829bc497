import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from farelane.analytics import queries, sketches
from farelane.analytics.sampling import sample_by_month
from farelane.schema import MONTH_COLUMNS, ROUTE_COLUMNS, TRIP_COLUMNS
from farelane.sources import archive
from tests import plain
from tests.builders import read_dataset
from tests.comparing import collect_rows


@pytest.fixture(params=["sample_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def stored(data_dir):
    return read_dataset(data_dir, "stored_trips")


def values(row, columns):
    return tuple(row[column] for column in columns)


def test_distinct_estimates_are_within_five_percent(spark, data_dir, stored):
    groups = defaultdict(list)
    for row in stored:
        year, month = values(row, MONTH_COLUMNS)
        for group in (
            ("month", year, month),
            ("year", year, None),
            ("all", None, None),
        ):
            groups[group].append(row)
    actual = {
        row[:3]: row
        for row in queries.approx_distinct_routes(spark, data_dir).collect()
    }
    assert actual.keys() == groups.keys()
    for group, rows in groups.items():
        routes = {values(row, ROUTE_COLUMNS) for row in rows}
        keys = {row["key"] for row in rows}
        assert actual[group].total_ride == len(rows)
        assert actual[group].route_estimate == pytest.approx(
            len(routes), rel=0.05, abs=2
        )
        assert actual[group].key_estimate == pytest.approx(len(keys), rel=0.05, abs=2)


def test_approx_percentiles_are_observed_fares_within_rank_tolerance(
    spark, data_dir, stored
):
    groups = defaultdict(list)
    for row in stored:
        if (fare := plain.fare(row)) is not None:
            groups[row["pickup_year"], row["pickup_hour"]].append(float(fare))
    actual = {
        row[:2]: row[2:]
        for row in queries.approx_fare_percentiles(spark, data_dir).collect()
    }
    assert actual.keys() == groups.keys()
    for group, fares in groups.items():
        count, *estimates = actual[group]
        assert count == len(fares)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in fares
            assert (
                sum(fare < estimate for fare in fares) <= (quantile + 0.005) * count + 1
            )
            assert (
                sum(fare <= estimate for fare in fares)
                >= (quantile - 0.005) * count - 1
            )


def assert_heavy_hitter_routes(heavy_hitters, ride_counts):
    total = sum(ride_counts.values())
    estimates = {row[:4]: row.ride_estimate for row in heavy_hitters}
    assert {row.table_rows for row in heavy_hitters} == {total}
    assert {
        route for route, count in ride_counts.items() if count > total / 500
    } <= estimates.keys()
    for route, estimate in estimates.items():
        assert ride_counts[route] >= total / 1000
        assert abs(estimate - ride_counts[route]) <= total / 1000


def test_finds_heavy_hitter_routes(spark, data_dir, stored):
    ride_counts = Counter(values(row, ROUTE_COLUMNS) for row in stored)
    assert_heavy_hitter_routes(
        queries.approx_heavy_routes(spark, data_dir).collect(), ride_counts
    )


def test_finds_heavy_hitter_routes_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.pmod(F.xxhash64("id"), F.lit(20_000))
    route = (
        F.when(bucket < 2500, -F.floor(F.sqrt(bucket)))
        .otherwise(F.col("id"))
        .cast("string")
    )
    trips_df = spark.range(200_000).select(
        *(route.alias(name) for name in ROUTE_COLUMNS)
    )
    ride_counts = Counter(tuple(row.values()) for row in collect_rows(trips_df))
    assert_heavy_hitter_routes(
        sketches.find_heavy_hitter_routes(trips_df).collect(), ride_counts
    )


def test_key_screening_has_no_false_negatives_and_few_false_positives(
    spark, data_dir, stored
):
    stored_keys = {row["key"] for row in stored}
    staged_counts = Counter(
        row["key"] for row in read_dataset(data_dir, "staged_trips")
    )
    del staged_counts[None]
    actual = queries.screen_known_keys(spark, data_dir).collect()
    candidate_keys = {row.key for row in actual if row.maybe_stored}
    assert {row.key: row.staged_rows for row in actual} == staged_counts
    assert stored_keys & staged_counts.keys() <= candidate_keys
    assert (
        len(candidate_keys - stored_keys)
        <= 0.02 * len(staged_counts.keys() - stored_keys) + 5
    )


def test_bloom_filter_is_compact_with_low_false_positive_rate(spark):
    def make_key_df(start, end):
        return spark.range(start, end).select(F.col("id").cast("string").alias("key"))

    blocks_df = sketches.build_bloom_filter(make_key_df(0, 100_000))
    assert blocks_df.count() * 8 * (sketches.FILTER_WORDS + 1) < 2.5 * 100_000
    assert (
        sketches.probe_bloom_filter(make_key_df(100_000, 200_000), blocks_df)
        .filter("maybe_stored")
        .count()
        < 500
    )


def test_stratified_sample_has_exact_size_and_is_representative(
    spark, data_dir, stored
):
    sample = collect_rows(queries.sample_trips_by_month(spark, data_dir))
    distinct_trips = {values(row, TRIP_COLUMNS) for row in sample}
    assert len(distinct_trips) == len(sample)
    assert distinct_trips <= {values(row, TRIP_COLUMNS) for row in stored}

    for month, count in Counter(values(row, MONTH_COLUMNS) for row in stored).items():
        weights = [
            row["sample_weight"]
            for row in sample
            if values(row, MONTH_COLUMNS) == month
        ]
        assert len(weights) == math.ceil(count / 100)
        assert sum(weights) == pytest.approx(count)
    for hour, count in Counter(row["pickup_hour"] for row in stored).items():
        weighted_count = sum(
            row["sample_weight"] for row in sample if row["pickup_hour"] == hour
        )
        assert abs(weighted_count - count) / len(stored) <= 3 / math.sqrt(len(sample))


def test_sample_depends_on_seed_but_not_row_order(spark, sample_data):
    trips_df = archive.stored_trips(spark, sample_data)
    sample = set(sample_by_month(trips_df, seed=1).collect())
    assert (
        set(sample_by_month(trips_df.repartition(5, "fare_amount"), seed=1).collect())
        == sample
    )
    assert set(sample_by_month(trips_df, seed=2).collect()) != sample
