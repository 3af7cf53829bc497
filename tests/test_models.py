import random
from collections import Counter
from datetime import UTC, datetime

import numpy as np
import pytest

from farelane.models import queries
from farelane.models.anomalies import score_trip_anomalies
from farelane.models.regions import detect_travel_regions
from farelane.models.stands import KM_PER_LATITUDE, KM_PER_LONGITUDE, cluster_pickups
from farelane.models.tariff import Tariff, predict_fares
from farelane.streaming.queries import stream_score_fares
from tests import plain
from tests.builders import make_timestamp, read_dataset, make_trip, make_trip_df
from tests.comparing import assert_same_rows, collect_rows

APRIL, JUNE = (datetime(2013, month, 1, tzinfo=UTC) for month in (4, 6))


def is_eligible(row):
    return (
        bool(plain.parse_pickup_time(row))
        and plain.compute_distance_km(row) is not None
    )


def is_plausible(row):
    return is_eligible(row) and 0 < (plain.fare(row) or 0) <= 500


def compute_mae_ratio_to_linear_baseline(training_rows, scored_rows, prediction_column):
    """Return the model's MAE divided by that of a linear regression of fare on distance."""

    def get_distances_and_fares(rows):
        return np.array(
            [(plain.compute_distance_km(row), float(plain.fare(row))) for row in rows]
        ).T

    coefficients = np.polyfit(
        *get_distances_and_fares(filter(is_plausible, training_rows)), deg=1
    )
    holdout_rows = list(filter(is_plausible, scored_rows))
    distances, fares = get_distances_and_fares(holdout_rows)
    predicted = np.array([row[prediction_column] for row in holdout_rows])
    return (
        np.abs(predicted - fares).mean()
        / np.abs(np.polyval(coefficients, distances) - fares).mean()
    )


@pytest.mark.parametrize("data", ["small_data", "sample_data"])
def test_fare_predictions_beat_linear_baseline_on_holdout(request, spark, data):
    data_dir = request.getfixturevalue(data)
    eligible = list(filter(is_eligible, read_dataset(data_dir, "stored_trips")))
    training_rows = [row for row in eligible if plain.parse_pickup_time(row) < APRIL]
    predicted = collect_rows(queries.predict_fares(spark, data_dir))
    assert sorted(map(plain.raw, predicted + training_rows)) == sorted(
        map(plain.raw, eligible)
    )
    assert (
        compute_mae_ratio_to_linear_baseline(training_rows, predicted, "predicted_fare")
        < 1
    )


def test_streamed_trips_are_scored_with_saved_tariff(spark, sample_data):
    trips = {
        plain.raw(r)
        for _, r in plain.extract_complete_trips(
            read_dataset(sample_data, "trip_messages")
        )
    }
    scored = collect_rows(stream_score_fares(spark, sample_data))
    assert sorted(map(plain.raw, scored)) == sorted(trips)
    assert all((row["expected_fare"] is not None) == is_eligible(row) for row in scored)
    training_rows = read_dataset(sample_data, "stored_trips")
    assert (
        compute_mae_ratio_to_linear_baseline(training_rows, scored, "expected_fare") < 1
    )


def test_holdout_fares_do_not_leak_into_predictions(spark):
    holdout_trips = [
        make_trip(f"f{n}", fare, APRIL) for n, fare in enumerate(["400", "", "-1"])
    ]
    with_history = predict_fares(
        make_trip_df(spark, [make_trip("only", 12), *holdout_trips])
    ).collect()
    assert [row.predicted_fare for row in with_history] == [12.0] * 3
    without_history = predict_fares(make_trip_df(spark, holdout_trips)).collect()
    assert [row.predicted_fare for row in without_history] == [None] * 3


def test_tariff_tracks_price_increase_across_many_months(spark):
    def make_trip_for_month(month):
        return make_trip(
            month,
            10 if month < 150 else 20,
            f"{1990 + month // 12}-{month % 12 + 1:02}-05 07:00:00",
        )

    tariff = Tariff.fit(
        make_trip_df(spark, [make_trip_for_month(month) for month in range(300)] * 10)
    )
    prices = tariff.apply(
        make_trip_df(spark, map(make_trip_for_month, [0, 120, 180, 299, 400])), "price"
    ).collect()
    assert len(tariff.periods) == 300
    assert [row.price for row in prices] == pytest.approx(
        [10, 10, 20, 20, 20], abs=0.02
    )


def test_outlier_fare_has_small_nonzero_effect_on_tariff(spark):
    normal_trips = [make_trip(n, 10) for n in range(20)]
    baseline, with_outlier = (
        Tariff.fit(make_trip_df(spark, t))
        for t in (normal_trips, [*normal_trips, make_trip("x", 100)])
    )
    assert 0.001 < with_outlier.period_base[0] - baseline.period_base[0] < 0.1


def test_tariff_fit_on_edge_cases_round_trips_and_predicts_positive_fares(
    spark, awkward_data, folder
):
    trips_df = make_trip_df(spark, read_dataset(awkward_data, "stored_trips"))
    tariff = Tariff.fit(trips_df)
    tariff.save(spark, folder("tariff"))
    assert Tariff.load(spark, folder("tariff")) == tariff
    for row in collect_rows(tariff.apply(trips_df, "price")):
        assert 0 < row["price"] < np.inf if is_eligible(row) else row["price"] is None


def test_forecast_matches_or_beats_hour_of_week_baseline_on_holdout(spark, sample_data):
    start_time = datetime(2011, 7, 1, tzinfo=UTC)

    def to_hour_index(time):
        return int((time - start_time).total_seconds() // 3600)

    cutoff = to_hour_index(JUNE)
    counts = {}
    for row in read_dataset(sample_data, "stored_trips"):
        time, cell = plain.parse_pickup_time(row), plain.get_grid_cell(row, "pickup")
        if time and cell and 0 <= to_hour_index(time) < cutoff + 720:
            counts.setdefault(cell, np.zeros(cutoff + 720))[to_hour_index(time)] += 1
    training_count = sum(series[:cutoff].sum() for series in counts.values())
    busy_cells = sorted(
        cell
        for cell, series in counts.items()
        if series[:cutoff].sum() * 100 >= training_count
    )

    rows = collect_rows(queries.forecast_hourly_rides(spark, sample_data))
    forecast_by_cell_hour = {
        ((row["cell_x"], row["cell_y"]), to_hour_index(row["hour_start"])): row[
            "forecast_rides"
        ]
        for row in rows
    }
    holdout_hours = range(cutoff, cutoff + 720)
    forecast = np.array(
        [
            [forecast_by_cell_hour[cell, hour] for hour in holdout_hours]
            for cell in busy_cells
        ]
    )
    baseline = np.array(
        [
            [counts[cell][h % 168 : cutoff : 168].mean() for h in holdout_hours]
            for cell in busy_cells
        ]
    )
    actual = np.array([counts[cell][cutoff:] for cell in busy_cells])
    assert len(rows) == forecast.size
    assert forecast.min() >= 0
    assert np.linalg.norm(forecast - actual) <= np.linalg.norm(baseline - actual)
    assert np.corrcoef(forecast.sum(axis=0), baseline.sum(axis=0))[0, 1] > 0.9
    assert forecast.sum() == pytest.approx(actual.sum(), rel=0.25)


def assert_valid_clusters(clusters, trips):
    scale = np.array([KM_PER_LONGITUDE, KM_PER_LATITUDE])
    points = np.array(
        [p for row in trips if (p := plain.parse_coordinates(row, "pickup"))],
        dtype=float,
    )

    def compute_squared_distances(centroids):
        return (((points[:, None] - np.array(centroids)) * scale) ** 2).sum(axis=2)

    centroids = [
        (cluster.centre_longitude, cluster.centre_latitude) for cluster in clusters
    ]
    assert len(clusters) == min(12, len(np.unique(points, axis=0)))
    assert centroids == sorted(centroids)
    squared_distances = compute_squared_distances(centroids)
    for index, cluster in enumerate(clusters):
        member_mask = squared_distances.argmin(axis=1) == index
        assert (cluster.cluster_id, cluster.total_ride) == (
            index + 1,
            member_mask.sum(),
        )
        assert cluster.squared_km == pytest.approx(
            squared_distances[member_mask, index].sum()
        )
        assert (
            np.linalg.norm(
                (points[member_mask].mean(axis=0) - centroids[index]) * scale
            )
            <= 0.1
        )

    cell_counts = Counter(
        cell for row in trips if (cell := plain.get_grid_cell(row, "pickup"))
    )
    top_cells = sorted(cell_counts, key=lambda cell: (-cell_counts[cell], cell))[:12]
    baseline_inertia = (
        compute_squared_distances((np.array(top_cells) + 0.5) / 100).min(axis=1).sum()
    )
    assert sum(cluster.squared_km for cluster in clusters) <= baseline_inertia + 1e-12


@pytest.mark.parametrize("data", ["sample_data", "awkward_data"])
def test_cluster_centroids_match_mean_of_assigned_pickups(request, spark, data):
    data_dir = request.getfixturevalue(data)
    clusters = queries.cluster_pickups(spark, data_dir).collect()
    assert_valid_clusters(clusters, read_dataset(data_dir, "stored_trips"))


def test_clustering_is_independent_of_partitioning(spark, contrary_spark, small_data):
    first_df, second_df = (
        queries.cluster_pickups(s, small_data) for s in (spark, contrary_spark)
    )
    assert_same_rows(collect_rows(first_df), collect_rows(second_df))


@pytest.mark.parametrize("distinct", [1, 3, 14])
def test_clustering_separates_points_in_same_grid_cell(spark, distinct):
    trips = [
        make_trip(n, pickup=(f"-73.9001{n % distinct:02}", "40.7001"))
        for n in range(30)
    ]
    assert_valid_clusters(cluster_pickups(make_trip_df(spark, trips)).collect(), trips)


def test_region_detection_recovers_sparsely_connected_communities(spark):
    rng = random.Random(8)

    def sample_point(town):
        return (
            f"{-74.5 + town + rng.randrange(3) / 100:.3f}",
            f"40.7{rng.randrange(3)}5",
        )

    town_pairs = [(n % 3, n % 3 if n % 20 else (n + 1) % 3) for n in range(1500)]
    trips = [
        make_trip(n, pickup=sample_point(a), dropoff=sample_point(b))
        for n, (a, b) in enumerate(town_pairs)
    ]
    trips.append(make_trip("off_the_map", pickup=("0", "0")))
    trips.append(make_trip("dead_end", pickup=sample_point(0), dropoff=("-74.4", "41")))
    cells = detect_travel_regions(make_trip_df(spark, trips)).collect()
    assert len(cells) == 28
    assert len({(row.cell_x // 100, row.region_id) for row in cells}) == 3
    assert {row.region_id for row in cells} == {1, 2, 3}
    assert all(row.stay_share == pytest.approx(0.95, abs=0.01) for row in cells)


def test_most_stored_rides_start_and_end_in_same_region(spark, sample_data):
    cells = queries.travel_regions(spark, sample_data).collect()
    region_by_cell = {(row.cell_x, row.cell_y): row.region_id for row in cells}
    region_pairs = [
        [region_by_cell[cell] for cell in endpoint_cells]
        for row in read_dataset(sample_data, "stored_trips")
        if all(
            endpoint_cells := (
                plain.get_grid_cell(row, "pickup"),
                plain.get_grid_cell(row, "dropoff"),
            )
        )
    ]
    intra_region_share = np.mean([start == end for start, end in region_pairs])
    random_baseline = (
        (np.bincount(np.ravel(region_pairs)) / (2 * len(region_pairs))) ** 2
    ).sum()
    assert {row.region_id: row.region_rides for row in cells} == Counter(
        pair[0] for pair in region_pairs
    )
    assert intra_region_share > 0.7
    assert intra_region_share - random_baseline > 0.4


def test_injected_anomalies_score_high_with_correct_reason(spark, sample_data):
    stored = read_dataset(sample_data, "stored_trips")
    route = Counter(plain.raw(row)[3:7] for row in stored).most_common(1)[0][0]
    fares = [plain.fare(row) for row in stored if plain.raw(row)[3:7] == route]
    median_fare = np.median([float(fare) for fare in fares if fare])
    endpoints = (route[:2], route[2:])
    noon = make_timestamp(hours=5)
    injected = [
        make_trip("ordinary", median_fare, noon, *endpoints),
        make_trip("fare", median_fare * 9, noon, *endpoints),
        make_trip("time", median_fare, "1999-03-04 12:00:00", *endpoints),
        make_trip("place", 5.5, noon, ("-72.5", "41.5"), ("-72.51", "41.505")),
    ]
    scored = collect_rows(score_trip_anomalies(make_trip_df(spark, stored + injected)))
    scores = np.array([row["unusual_score"] for row in scored])
    by_key = {row["key"]: row for row in scored}
    assert sorted(map(plain.raw, scored)) == sorted(map(plain.raw, stored + injected))
    assert np.isfinite(scores).all()
    assert by_key["ordinary"]["unusual_score"] < np.median(scores)
    for reason in ("fare", "time", "place"):
        assert by_key[reason]["main_reason"] == reason
        assert by_key[reason]["unusual_score"] > np.quantile(scores, 0.8)
    assert by_key["fare"]["unusual_score"] > np.quantile(scores, 0.95)


def test_rare_route_between_common_cells_has_highest_anomaly_score(spark):
    a = ("-73.985", "40.755")
    b = ("-73.955", "40.755")
    c = ("-73.955", "40.785")
    d = ("-73.985", "40.778")
    trips = [
        make_trip(n, 10, make_timestamp(), *((a, b) if n % 2 else (c, d)))
        for n in range(1000)
    ]
    scored_df = score_trip_anomalies(
        make_trip_df(spark, [*trips, make_trip("odd", 10, make_timestamp(), a, d)])
    )
    first, second = scored_df.orderBy(scored_df.unusual_score.desc()).take(2)
    assert (first.key, first.main_reason) == ("odd", "place")
    assert first.unusual_score > second.unusual_score + 5


def test_most_injected_anomalies_score_above_p95_of_normal_trips(spark, sample_data):
    rng = random.Random(11)
    normal_trips = list(filter(is_plausible, read_dataset(sample_data, "stored_trips")))

    def sample_outlier_longitude():
        return f"{rng.uniform(-72.9, -72.1):.4f}"

    perturbations = [
        lambda row: {"fare_amount": str(plain.fare(row) * 10)},
        lambda row: {"fare_amount": str(plain.fare(row) / 10)},
        lambda row: {"dropoff_longitude": sample_outlier_longitude()},
        lambda row: {"pickup_longitude": sample_outlier_longitude()},
    ]
    injected = [
        {**row, **perturbations[n % len(perturbations)](row), "key": "planted"}
        for n, row in enumerate(rng.sample(normal_trips, 120))
    ]
    scored = score_trip_anomalies(
        make_trip_df(spark, normal_trips + injected)
    ).collect()
    threshold = np.quantile(
        [row.unusual_score for row in scored if row.key != "planted"], 0.95
    )
    assert (
        np.mean(
            [row.unusual_score > threshold for row in scored if row.key == "planted"]
        )
        >= 0.9
    )
