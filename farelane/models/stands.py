"""Taxi stand placement by k-means clustering of pickup points.

Centres are fitted on city blocks weighted by ride count and then refined on the individual points,
which usually takes a single pass.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.frames import create_small_df
from farelane.functions.geo import BLOCK_GRID, CELL_GRID, PICKUP, grid_position
from farelane.operators.readings import filter_in_service_area
from farelane.session import run_in_parallel
from farelane.workspace import materialize, scratch_scope

KM_PER_LONGITUDE = 84.3
KM_PER_LATITUDE = 111.2
CONVERGENCE_TOLERANCE_KM = 0.05

STAND_SCHEMA = (
    "cluster_id int, centre_longitude double, centre_latitude double, total_ride bigint, "
    "squared_km double"
)

# Enough for the six million blocks of the service area.
_KMEANS_PARTITIONS = 8

Point = tuple[float, float]


@dataclass(frozen=True)
class _Cluster:
    centre: Point
    mean: Point
    rides: int
    squared_km: float

    def is_settled(self) -> bool:
        delta_lon, delta_lat = (
            mean - centre for mean, centre in zip(self.mean, self.centre, strict=True)
        )
        return (
            math.hypot(delta_lon * KM_PER_LONGITUDE, delta_lat * KM_PER_LATITUDE)
            <= CONVERGENCE_TOLERANCE_KM
        )


@scratch_scope()
def cluster_pickups(trips: DataFrame, count: int = 12, seed: int = 0) -> DataFrame:
    """Find ``count`` (at least 2) pickup clusters, or one per distinct point if there are fewer.

    Returns the centres numbered from west to east, each with its pickup count and sum of squared
    distances. The total cost never exceeds a baseline with centres in the densest kilometre cells.
    """
    spark = trips.sparkSession
    points = filter_in_service_area(trips, PICKUP).select("pickup_lon", "pickup_lat")
    blocks = materialize(
        points.groupBy(*grid_position(PICKUP, BLOCK_GRID)).agg(
            F.count("*").alias("rides"),
            *(F.avg(name).alias(name) for name in points.columns),
        )
    )
    baseline_centres = _densest_cell_centres(blocks, count)
    if len(baseline_centres) < count:
        clusters = (
            _refine_clusters(points, baseline_centres, count)
            if baseline_centres
            else []
        )
    else:
        clusters, baseline_clusters = run_in_parallel(
            spark,
            [
                lambda: _refine_clusters(
                    points, _fit_kmeans_centres(blocks, count, seed), count
                ),
                lambda: _assign_to_clusters(points, baseline_centres),
            ],
        )
        if _clustering_cost(clusters) > _clustering_cost(baseline_clusters):
            clusters = _refine_clusters(points, baseline_centres, count)
    rows = [
        (cluster_id, *c.centre, c.rides, c.squared_km)
        for cluster_id, c in enumerate(clusters, 1)
    ]
    return create_small_df(spark, rows, STAND_SCHEMA)


def _densest_cell_centres(blocks: DataFrame, count: int) -> list[Point]:
    blocks_per_side = BLOCK_GRID // CELL_GRID
    x, y = (
        F.floor(F.col(f"pickup_{axis}") / blocks_per_side).alias(axis) for axis in "xy"
    )
    cells = blocks.groupBy(x, y).agg(F.sum("rides").alias("rides"))
    densest_cells = cells.orderBy(F.desc("rides"), "x", "y").take(count)
    return [
        ((cell.x + 0.5) / CELL_GRID, (cell.y + 0.5) / CELL_GRID)
        for cell in densest_cells
    ]


def _fit_kmeans_centres(blocks: DataFrame, count: int, seed: int) -> list[Point]:
    coords_km = F.array(
        F.col("pickup_lon") * KM_PER_LONGITUDE, F.col("pickup_lat") * KM_PER_LATITUDE
    )
    kmeans = KMeans(
        k=count,
        seed=seed,
        weightCol="rides",
        tol=CONVERGENCE_TOLERANCE_KM / 2,
        maxIter=100,
    )
    # Seeded initialization is reproducible only if the row order is deterministic.
    block_keys = ["pickup_x", "pickup_y"]
    sorted_blocks = blocks.repartition(
        _KMEANS_PARTITIONS, *block_keys
    ).sortWithinPartitions(*block_keys)
    model = kmeans.fit(
        sorted_blocks.select(array_to_vector(coords_km).alias("features"), "rides")
    )
    return [
        (float(x_km) / KM_PER_LONGITUDE, float(y_km) / KM_PER_LATITUDE)
        for x_km, y_km in model.clusterCenters()
    ]


def _refine_clusters(
    points: DataFrame, centres: Sequence[Point], count: int
) -> list[_Cluster]:
    """Run Lloyd's algorithm, adding any missing centres. Every iteration lowers the cost."""
    while True:
        clusters = _assign_to_clusters(points, centres)
        centres = [cluster.centre for cluster in clusters]
        if len(clusters) < count and _clustering_cost(clusters) > 0:
            min_squared_km = F.array_min(_squared_distances(centres))
            centres.append(
                tuple(points.orderBy(min_squared_km.desc(), *points.columns).first())
            )
        elif all(cluster.is_settled() for cluster in clusters):
            return clusters
        else:
            centres = [cluster.mean for cluster in clusters]


def _assign_to_clusters(points: DataFrame, centres: Sequence[Point]) -> list[_Cluster]:
    """Assign each point to its nearest centre and return non-empty clusters, sorted by centre."""
    centres = sorted(centres)
    min_squared_km = F.array_min("distances")
    rows = (
        points.withColumn("distances", _squared_distances(centres))
        .groupBy(F.array_position("distances", min_squared_km) - 1)
        .agg(
            F.avg("pickup_lon"),
            F.avg("pickup_lat"),
            F.count("*"),
            F.sum(min_squared_km),
        )
        .collect()
    )
    return [
        _Cluster(centres[i], (lon, lat), n, cost)
        for i, lon, lat, n, cost in sorted(rows)
    ]


def _squared_distances(centres: Sequence[Point]) -> Column:
    def squared_km(longitude: float, latitude: float) -> Column:
        dx = (F.col("pickup_lon") - longitude) * KM_PER_LONGITUDE
        dy = (F.col("pickup_lat") - latitude) * KM_PER_LATITUDE
        return dx * dx + dy * dy

    return F.array(*(squared_km(*centre) for centre in centres))


def _clustering_cost(clusters: Sequence[_Cluster]) -> float:
    return sum(cluster.squared_km for cluster in clusters)
