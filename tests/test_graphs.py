"""Tests for graph algorithms against brute-force results, including block sizes small enough to require merging."""

import random
from itertools import pairwise

import pytest

from fleetlens.operators import graphs
from tests.builders import values


def test_find_roots_resolves_long_chain(spark):
    parent_links = [(node, node - 1) for node in range(1, 70)] + [
        (0, None),
        (100, None),
        (101, 100),
        (102, 100),
    ]
    roots_df = graphs.find_roots(
        spark.createDataFrame(parent_links, "node long, parent long")
    )
    expected = [(node, 0, node) for node in range(70)] + [
        (100, 100, 0),
        (101, 100, 1),
        (102, 100, 1),
    ]
    assert values(roots_df, "node", "root", "depth") == expected


@pytest.mark.parametrize("edges_per_block", [10, 10_000])
def test_connected_components(spark, edges_per_block):
    nodes = random.Random(3).sample(range(2**60, 2**60 + 1000), 160)
    chain = nodes[:80]
    star = nodes[80:130]
    ring = nodes[130:155]
    isolated = nodes[155:]
    edges = [
        *pairwise(chain),
        *((star[7], node) for node in star),
        *pairwise(ring + ring[:1]),
        *zip(isolated, isolated),
    ]
    components_df = graphs.connected_components(
        spark.createDataFrame(edges, "source long, target long"), edges_per_block
    )
    expected_components = [chain, star, ring, *([node] for node in isolated)]
    assert values(components_df, "node", "component") == sorted(
        (node, min(component))
        for component in expected_components
        for node in component
    )


@pytest.mark.parametrize("edges_per_block", [15, 10_000])
def test_shortest_paths_break_cost_ties_by_fewest_hops(spark, edges_per_block):
    rng = random.Random(4)
    edges = [
        (rng.randrange(-1, 30), rng.randrange(-1, 28), rng.randrange(4))
        for _ in range(90)
    ]
    distances = {0: (0, 0)}
    for _ in range(31):
        for source, target, cost in edges:
            if source in distances:
                candidate = (distances[source][0] + cost, distances[source][1] + 1)
                distances[target] = min(distances.get(target, candidate), candidate)
    edges_df = spark.createDataFrame(edges, "source long, target long, cost long")
    paths_df = graphs.shortest_paths(
        edges_df, spark.range(1).toDF("node"), edges_per_block
    )
    assert 20 < len(distances) < 31
    assert values(paths_df, "node", "cost", "hops") == sorted(
        (node, *distance) for node, distance in distances.items()
    )
