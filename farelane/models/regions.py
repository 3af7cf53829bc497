"""Service regions: communities of grid cells in the ride flow graph.

Regions are found by greedy modularity maximization (Clauset, Newman and Moore, 2004), with multiple
merges per iteration. The service area has 60,501 cells, which bounds every window and lookup here.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelane.analytics.places import count_ride_flows
from farelane.frames import union_by_name
from farelane.functions.geo import CELL_GRID, decode_location_id
from farelane.operators.graphs import add_reverse_edges
from farelane.operators.joins import Lookup
from farelane.workspace import materialize, materialize_with_metrics


def detect_travel_regions(trips: DataFrame) -> DataFrame:
    """Assign every pickup or dropoff cell to a region, numbered by descending ride count.

    Each row has the cell's ``pickups`` along with its region's cell count, the number of rides
    that start in the region and the share of those that also end there.
    """
    flows, metrics = materialize_with_metrics(
        count_ride_flows(trips, CELL_GRID), rides=F.sum("weight")
    )
    edges = add_reverse_edges(flows)
    total_degree = 2 * (metrics["rides"] or 1)

    cells = edges.select(F.col("source").alias("cell")).distinct()
    regions = _build_region_lookup(cells.withColumn("region", F.col("cell")))
    region_edges = edges
    while True:
        region_edges = materialize(_contract_graph(region_edges, regions))
        merged = _build_region_lookup(
            _merge_regions(region_edges, regions, total_degree)
        )
        if merged.metrics["regions"] == regions.metrics["regions"]:
            return _summarize_regions(
                flows,
                _build_region_lookup(_reassign_cells(edges, regions, total_degree)),
            )
        regions = merged


def _build_region_lookup(assignment: DataFrame) -> Lookup:
    """Build a ``cell`` to ``region`` lookup. While merging, a region's ID is one of its cells."""
    return Lookup(
        assignment, ["cell"], regions=F.count_if(F.col("cell") == F.col("region"))
    )


def _with_regions(edges: DataFrame, regions: Lookup) -> DataFrame:
    """Add ``region`` for the source cell and ``other`` for the target cell."""
    with_source_region = regions.join(edges, names=["source", "region"])
    return regions.join(with_source_region, names=["target", "other"])


def _contract_graph(edges: DataFrame, regions: Lookup) -> DataFrame:
    """Aggregate edges between cells, or between earlier regions, into edges between regions."""
    region_edges = (
        _with_regions(edges, regions).groupBy("region", "other").agg(F.sum("weight"))
    )
    return region_edges.toDF("source", "target", "weight")


def _merge_regions(
    region_edges: DataFrame, regions: Lookup, total_degree: int
) -> DataFrame:
    """Merge each region into the neighbour with the highest positive modularity gain.

    The merge is skipped unless that neighbour is larger and has no merge candidate of its own.
    """
    with_degrees = region_edges.toDF("region", "other", "weight").withColumns(
        {
            "size": F.sum("weight").over(Window.partitionBy("region")),
            "other_size": F.sum("weight").over(Window.partitionBy("other")),
        }
    )
    gain = F.col("weight") - F.col("size") / total_degree * F.col("other_size")
    is_larger = F.struct("other_size", "other") > F.struct("size", "region")
    candidates = (
        with_degrees.filter((F.col("region") != F.col("other")) & (gain > 0))
        .groupBy("region")
        .agg(F.max(F.struct(gain, is_larger.alias("is_larger"), "other")).alias("best"))
        .filter("best.is_larger")
        .select("region", "best.other")
    )
    merges = candidates.join(
        candidates.select(F.col("region").alias("other")), "other", "anti"
    )
    return regions.frame.join(merges, "region", "left").select(
        "cell", F.coalesce("other", "region").alias("region")
    )


def _reassign_cells(edges: DataFrame, regions: Lookup, total_degree: int) -> DataFrame:
    """Move each cell to the region with the highest modularity gain, to fix poor early merges."""
    labelled_edges = _with_regions(edges, regions)
    region_degrees = labelled_edges.groupBy("other").agg(
        F.sum("weight").alias("other_size")
    )
    current_regions = regions.frame.select(F.col("cell").alias("source"), "region")
    weight_to_region = F.sum(
        F.when(F.col("source") != F.col("target"), F.col("weight")).otherwise(0)
    )
    candidates = (
        union_by_name(
            labelled_edges, current_regions.withColumn("other", F.col("region"))
        )
        .groupBy(F.col("source").alias("cell"), "region", "other")
        .agg(weight_to_region.alias("pull"), F.sum("weight").alias("weight"))
        .withColumn("size", F.sum("weight").over(Window.partitionBy("cell")))
        .join(region_degrees, "other")
    )
    own_degree = F.when(F.col("region") == F.col("other"), F.col("size")).otherwise(0)
    gain = F.col("pull") - F.col("size") / total_degree * (
        F.col("other_size") - own_degree
    )
    return candidates.groupBy("cell").agg(
        F.max(F.struct(gain, "other"))["other"].alias("region")
    )


def _summarize_regions(flows: DataFrame, regions: Lookup) -> DataFrame:
    internal_rides = F.when(F.col("region") == F.col("other"), F.col("weight"))
    cells = (
        _with_regions(flows, regions)
        .select(
            F.col("source").alias("cell"),
            "region",
            "weight",
            internal_rides.alias("stays"),
        )
        .unionByName(regions.frame, allowMissingColumns=True)
        .fillna(0)
        .groupBy("cell", "region")
        .agg(F.sum("weight").alias("pickups"), F.sum("stays").alias("stays"))
    )
    region_window = Window.partitionBy("region")
    with_region_totals = cells.withColumns(
        {
            "region_cells": F.count("*").over(region_window),
            "region_rides": F.sum("pickups").over(region_window),
            "stays": F.sum("stays").over(region_window),
        }
    )
    return with_region_totals.select(
        *decode_location_id(F.col("cell"), "cell"),
        F.dense_rank()
        .over(Window.orderBy(F.desc("region_rides"), "region"))
        .alias("region_id"),
        "pickups",
        "region_cells",
        "region_rides",
        F.try_divide("stays", "region_rides").alias("stay_share"),
    )
