"""Graph analytics over trip locations: pickup hotspots, PageRank and cheapest paths."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.analytics.fares import filter_paid_rides, compute_median_route_fares
from farelane.functions.geo import (
    BLOCK_GRID,
    DROPOFF,
    PICKUP,
    SQUARE_GRID,
    grid_position,
    encode_location_id,
    decode_location_id,
)
from farelane.operators.graphs import connected_components, page_rank, shortest_paths
from farelane.operators.readings import filter_in_service_area
from farelane.workspace import materialize, materialize_with_metrics


def count_ride_flows(trips: DataFrame, grid: int) -> DataFrame:
    """Build ``source`` to ``target`` edges between grid locations, with the ride count as ``weight``."""
    source, target = (
        encode_location_id(*grid_position(endpoint, grid))
        for endpoint in (PICKUP, DROPOFF)
    )
    return (
        filter_in_service_area(trips, PICKUP, DROPOFF)
        .groupBy(source.alias("source"), target.alias("target"))
        .agg(F.count("*").alias("weight"))
    )


def find_pickup_hotspots(
    trips: DataFrame, min_rides: int = 2, share_denominator: int = 5000
) -> DataFrame:
    """Cluster adjacent dense grid squares (about 200 m, diagonals included) into hotspots of any shape.

    A square is dense if it has at least ``min_rides`` pickups and ``1 / share_denominator`` of all
    pickups. Each hotspot is identified by its first square, ordered by x and then y.
    """
    node = encode_location_id(*grid_position(PICKUP, SQUARE_GRID)).alias("node")
    squares, metrics = materialize_with_metrics(
        filter_in_service_area(trips, PICKUP)
        .groupBy(node)
        .agg(F.count("*").alias("total_ride")),
        rides=F.sum("total_ride"),
    )
    ride_count = F.col("total_ride")
    dense_squares = squares.filter(
        (ride_count >= min_rides) & (ride_count * share_denominator >= metrics["rides"])
    )

    neighbour_offsets = [
        encode_location_id(F.lit(dx), F.lit(dy))
        for dx, dy in product((-1, 0, 1), repeat=2)
    ]
    edges = (
        dense_squares.select(
            F.col("node").alias("source"),
            F.explode(F.array(*neighbour_offsets)).alias("step"),
        )
        .select("source", (F.col("source") + F.col("step")).alias("target"))
        .join(dense_squares.select(F.col("node").alias("target")), "target", "semi")
    )
    members = connected_components(edges).join(dense_squares, "node")
    hotspots = members.groupBy("component").agg(
        F.min("node").alias("corner"),
        F.count("*").alias("hotspot_squares"),
        F.sum("total_ride").alias("hotspot_rides"),
    )
    return members.join(hotspots, "component").select(
        *decode_location_id(F.col("node"), "square"),
        "total_ride",
        *decode_location_id(F.col("corner"), "hotspot"),
        "hotspot_squares",
        "hotspot_rides",
    )


def compute_location_pagerank(trips: DataFrame, iterations: int = 20) -> DataFrame:
    """Score blocks of about 100 m by PageRank over the rides between them."""
    return page_rank(count_ride_flows(trips, BLOCK_GRID), iterations).select(
        *decode_location_id(F.col("node"), "block"),
        F.col("outgoing").alias("pickups"),
        F.col("incoming").alias("dropoffs"),
        "score",
    )


def compute_cheapest_path_costs(trips: DataFrame) -> DataFrame:
    """Compute shortest-path costs from the busiest pickup cell, using median fares as edge weights."""
    edges = materialize(
        compute_median_route_fares(filter_paid_rides(trips)).select(
            encode_location_id(F.col("pickup_x"), F.col("pickup_y")).alias("source"),
            encode_location_id(F.col("dropoff_x"), F.col("dropoff_y")).alias("target"),
            F.col("usual_fare").alias("cost"),
            "history_rides",
        )
    )
    pickup_counts = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("history_rides").alias("rides")
    )
    origin = pickup_counts.orderBy(F.desc("rides"), "node").limit(1)
    return shortest_paths(edges, origin).select(
        *decode_location_id(F.col("node"), "cell"),
        F.col("cost").cast("double").alias("cheapest_fare"),
        F.col("hops").alias("leg_count"),
    )
