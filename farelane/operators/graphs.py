"""Graph algorithms on edge DataFrames with ``source`` and ``target`` columns.

Intermediate results are materialized to shared storage, which truncates lineage and limits
recomputation when an executor is lost.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.frames import create_small_df
from farelane.operators.joins import Lookup
from farelane.session import shuffle_partitions
from farelane.workspace import materialize, materialize_with_metrics

COST_TYPE = "decimal(28,4)"

_ALL_NODES_SENTINEL = -(1 << 63)
_EDGES_PER_TASK = 100_000
_LINEAGE_TRUNCATION_INTERVAL = 5


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return every edge along with its reverse."""
    reverse_edge = F.struct(
        F.col("target").alias("source"), F.col("source").alias("target")
    )
    other_cols = edges.drop("source", "target").columns
    return edges.select(
        F.inline(F.array(F.struct("source", "target"), reverse_edge)), *other_cols
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected graph with a ``component``, the ID of a member node.

    Each iteration merges every node into the neighbour, or itself, with the lowest hash (Boegeholz,
    Brand and Todor, "In-database connected component analysis", 2020). The graph shrinks by a
    constant factor each time, so even a long chain takes a logarithmic number of iterations.
    """
    merges: list[Lookup] = []
    edges = materialize(add_reverse_edges(edges))
    has_edges = True
    while has_edges:
        source_hash, target_hash = (
            F.xxhash64(F.lit(len(merges)), endpoint)
            for endpoint in ("source", "target")
        )
        min_hash_node = F.when(target_hash < source_hash, F.col("target")).otherwise(
            F.col("source")
        )
        representatives = edges.groupBy(F.col("source").alias("node")).agg(
            F.min_by(min_hash_node, F.least(source_hash, target_hash)).alias(
                "component"
            )
        )
        merges.append(Lookup(representatives, ["node"]))
        contracted_edges = _relabel_edges(edges, merges[-1]).filter(
            F.col("source") != F.col("target")
        )
        edges, metrics = materialize_with_metrics(
            contracted_edges.distinct(), edges=F.count("*")
        )
        has_edges = metrics["edges"] > 0
    return materialize(_compose_merges(merges))


def _relabel_edges(edges: DataFrame, merge: Lookup) -> DataFrame:
    """Replace both endpoints of every edge with the nodes they were merged into."""
    for endpoint in ("source", "target"):
        edges = (
            merge.join(edges, names=[endpoint, "merged"])
            .drop(endpoint)
            .withColumnRenamed("merged", endpoint)
        )
    return edges


def _compose_merges(merges: list[Lookup]) -> DataFrame:
    """Compose successive merges into one mapping from original node to final component.

    Later merges that cannot be broadcast are composed with each other first, so that each
    shuffle is only as large as the graph was at that iteration.
    """
    first_merge, *later_merges = merges
    if len(later_merges) > 1 and not later_merges[0].is_broadcast:
        later_merges = [Lookup(_compose_merges(later_merges), ["node"])]
    components = first_merge.frame
    for merge in later_merges:
        joined = merge.join(components, "left", names=["component", "merged"])
        components = joined.select(
            "node", F.coalesce("merged", "component").alias("component")
        )
    return components


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each bigint ``node`` with its ``outgoing`` and ``incoming`` weight and ``score``.

    PageRank scores start uniform and sum to 1. A dangling node distributes its score to all nodes.

    A sentinel node holds the part of the score common to all nodes. Each iteration is then a single
    join and sum, without reshuffling the edges or waiting for a global total.
    """
    edges, metrics = materialize_with_metrics(edges, edges=F.count("*"))
    endpoints = edges.unpivot("weight", ["source", "target"], "end", "node")
    weight_sums = [
        F.sum(F.when(F.col("end") == endpoint, F.col("weight")).otherwise(0)).alias(
            name
        )
        for endpoint, name in (("source", "outgoing"), ("target", "incoming"))
    ]
    nodes = Lookup(endpoints.groupBy("node").agg(*weight_sums), ["node"])
    node_count = max(nodes.row_count, 1)

    edge_shares = nodes.join(edges, names=["source", "outgoing", "incoming"]).select(
        "source",
        "target",
        (damping * F.col("weight") / F.col("outgoing")).alias("share"),
    )
    teleport_share = (
        F.when(F.col("outgoing") > 0, 1 - damping).otherwise(1.0) / node_count
    )
    shares = edge_shares.union(
        nodes.frame.select("node", F.lit(_ALL_NODES_SENTINEL), teleport_share)
    )
    sentinel_shares = shares.groupBy(
        F.lit(_ALL_NODES_SENTINEL).alias("source"), "target"
    ).agg(F.sum("share"))
    num_partitions = min(
        metrics["edges"] // _EDGES_PER_TASK + 2, shuffle_partitions(edges.sparkSession)
    )
    transitions = (
        shares.union(sentinel_shares).repartition(num_partitions, "source").persist()
    )

    initial_scores = [(_ALL_NODES_SENTINEL, 1 / node_count)]
    scores = create_small_df(
        edges.sparkSession, initial_scores, "node bigint, score double"
    )
    try:
        for iteration in range(1, iterations + 1):
            scores = (
                transitions.join(
                    scores.toDF("source", "score").hint("shuffle_hash"), "source"
                )
                .groupBy(F.col("target").alias("node"))
                .agg(F.sum(F.col("score") * F.col("share")).alias("score"))
            )
            if iteration % _LINEAGE_TRUNCATION_INTERVAL == 0 or iteration == iterations:
                scores = materialize(scores)
    finally:
        transitions.unpersist()
    base_score = (
        scores.filter(F.col("node") == _ALL_NODES_SENTINEL).select("score").scalar()
    )
    score = F.coalesce("score", F.lit(0.0)) + base_score
    return nodes.frame.join(scores, "node", "left").withColumn("score", score)


def shortest_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its minimum ``cost`` and fewest ``hops`` at that cost.

    Edges have a positive decimal ``cost`` and are read on every iteration; ``origins`` has the
    starting nodes. Each iteration expands only the nodes improved by the last, until none improves.
    """

    def build_path_lookup(paths: DataFrame) -> Lookup:
        return Lookup(paths, ["node"], improvements=F.count_if("improved"))

    def build_path_columns(node_col: str, cost: Column, hops: Column) -> list[Column]:
        columns = {"node": F.col(node_col), "cost": cost.cast(COST_TYPE), "hops": hops}
        return [
            *(c.alias(name) for name, c in columns.items()),
            F.lit(True).alias("improved"),
        ]

    edges = edges.select("source", "target", F.col("cost").alias("edge_cost"))
    best_paths = build_path_lookup(
        origins.select(build_path_columns("node", F.lit(0), F.lit(0)))
    )
    while best_paths.metrics["improvements"]:
        extended_paths = (
            best_paths.join(edges, names=["source", "cost", "hops", "improved"])
            .filter("improved")
            .select(
                build_path_columns(
                    "target", F.col("cost") + F.col("edge_cost"), F.col("hops") + 1
                )
            )
        )
        # False sorts first, so a path that ties the current best is not counted as an improvement.
        candidates = best_paths.frame.withColumn("improved", F.lit(False)).unionByName(
            extended_paths
        )
        best = F.min(F.struct("cost", "hops", "improved")).alias("best")
        best_paths = build_path_lookup(
            candidates.groupBy("node").agg(best).select("node", "best.*")
        )
    return best_paths.frame.drop("improved")
