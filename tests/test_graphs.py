import heapq
import random
import statistics
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from farelane.analytics import queries
from farelane.frames import create_small_df
from farelane.operators.graphs import connected_components
from tests import plain
from tests.builders import read_dataset
from tests.comparing import assert_same_rows, collect_rows


def test_connected_components_of_long_chain_star_and_isolated_node(spark):
    nodes = random.Random(4).sample(range(10_000), 803)
    chain = nodes[:500]
    star = nodes[500:800]
    pair = nodes[800:802]
    isolated = nodes[802:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        pair,
        pair,
        isolated * 2,
    ]
    members = defaultdict(set)
    for node, component in connected_components(
        create_small_df(spark, edges, "source bigint, target bigint")
    ).collect():
        members[component].add(node)
    assert sorted(members.values(), key=len) == [
        set(isolated),
        set(pair),
        set(star),
        set(chain),
    ]


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_location_pagerank_matches_power_iteration(request, spark, data):
    data_dir = request.getfixturevalue(data)
    edges = [
        endpoints
        for row in read_dataset(data_dir, "stored_trips")
        if all(
            endpoints := (
                plain.get_grid_cell(row, "pickup", 1000),
                plain.get_grid_cell(row, "dropoff", 1000),
            )
        )
    ]
    pickups, dropoffs = (Counter(endpoints) for endpoints in zip(*edges, strict=True))
    blocks = set(pickups) | set(dropoffs)
    scores = dict.fromkeys(blocks, 1 / len(blocks))
    for _ in range(20):
        dangling_mass = sum(
            score for block, score in scores.items() if not pickups[block]
        )
        contributions = dict.fromkeys(blocks, dangling_mass / len(blocks))
        for source, target in edges:
            contributions[target] += scores[source] / pickups[source]
        scores = {
            block: 0.15 / len(blocks) + 0.85 * contributions[block] for block in blocks
        }

    columns = ("block_x", "block_y", "pickups", "dropoffs", "score")
    assert_same_rows(
        collect_rows(queries.location_pagerank(spark, data_dir)),
        [
            dict(zip(columns, (*b, pickups[b], dropoffs[b], scores[b]), strict=True))
            for b in blocks
        ],
    )


@pytest.mark.parametrize("data", ["sample_data", "awkward_data"])
def test_cheapest_path_costs_match_dijkstra(request, spark, data):
    data_dir = request.getfixturevalue(data)
    fares = defaultdict(lambda: defaultdict(list))
    for row in read_dataset(data_dir, "stored_trips"):
        source = plain.get_grid_cell(row, "pickup")
        target = plain.get_grid_cell(row, "dropoff")
        if source and target and (plain.fare(row) or 0) > 0:
            fares[source][target].append(plain.fare(row))

    origin = min(fares, key=lambda cell: (-sum(map(len, fares[cell].values())), cell))
    expected, queue = {}, [(0, 0, origin)]
    while queue:
        cost, legs, cell = heapq.heappop(queue)
        if cell not in expected:
            expected[cell] = (float(cost), legs)
            for target, edge_fares in fares[cell].items():
                heapq.heappush(
                    queue, (cost + statistics.median_low(edge_fares), legs + 1, target)
                )

    actual = queries.cheapest_path_costs(spark, data_dir).collect()
    assert {(x, y): (cost, legs) for x, y, cost, legs in actual} == expected
