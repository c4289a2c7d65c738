"""Tests for connected components and junction edges against an in-memory graph traversal."""

from collections import defaultdict
from itertools import pairwise
from random import Random

import pytest

from roadcast.jobs import roads
from roadcast.operators.chains import build_junction_chains
from roadcast.operators.components import connected_components
from tests.support import to_sorted_rows, read_parquet_rows, write_table

# A loop at a junction, an isolated cycle, parallel paths, a dead end, a one-node way, an empty way.
SHAPES = [
    [1, 2, 3],
    [3, 4, 5, 3],
    [10, 11],
    [11, 12, 10],
    [20, 21, 22, 23, 24],
    [23, 25, 21],
    [30, 31, 31, 32, 31],
    [32, 31],
    [40],
    [],
]


@pytest.fixture
def shapes(tmp_path):
    ways = [(way_id, None, "trunk", node_ids) for way_id, node_ids in enumerate(SHAPES)]
    return write_table(
        tmp_path, "road_ways", [*ways, ways[0], (99, "4", "service", [1, 10])]
    )


def highways(data_dir):
    return {
        way["way_id"]: way["node_ids"]
        for way in read_parquet_rows(data_dir, "road_ways")
        if any(
            road_type in (way["highway"] or "") for road_type in ("trunk", "primary")
        )
    }


def build_adjacency(paths):
    neighbours = defaultdict(set)
    for a, b in (edge for path in paths for edge in pairwise(path)):
        if a != b:
            neighbours[a].add(b)
            neighbours[b].add(a)
    return neighbours


def find_reachable_nodes(start, neighbours):
    visited, frontier = set(), {start}
    while frontier:
        visited |= frontier
        frontier = {
            neighbour for node in frontier for neighbour in neighbours[node]
        } - visited
    return frozenset(visited)


def reference_chains(paths):
    neighbours, chains = build_adjacency(paths), set()
    for start in (node for node in neighbours if len(neighbours[node]) != 2):
        for neighbour in neighbours[start]:
            chain = [start, neighbour]
            while len(neighbours[chain[-1]]) == 2:
                chain += neighbours[chain[-1]] - {chain[-2]}
            chains.add(tuple(min(chain, chain[::-1])))
    return sorted(map(list, chains))


@pytest.mark.parametrize("data", ["medium_data", "awkward_data", "shapes"])
def test_highway_components(spark, request, data):
    data_dir = request.getfixturevalue(data)
    ways = highways(data_dir)
    neighbours = build_adjacency(
        [way, f"node {node}"] for way in ways for node in ways[way]
    )
    components, remaining = [], set(ways)
    while remaining:
        reachable = find_reachable_nodes(min(remaining), neighbours)
        components.append((sorted(reachable & remaining), len(reachable - remaining)))
        remaining -= reachable
    largest, _ = max(components, key=lambda component: component[1])
    expected = [
        (way, ids[0], len(ids), ids == largest) for ids, _ in components for way in ids
    ]
    assert to_sorted_rows(roads.road_network_components(spark, data_dir)) == sorted(
        expected
    )


@pytest.mark.parametrize("data", ["medium_data", "awkward_data", "shapes"])
def test_junction_edges(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = [
        (path[0], path[1], path[-1], path)
        for path in reference_chains(highways(data_dir).values())
    ]
    assert to_sorted_rows(roads.road_junction_edges(spark, data_dir)) == expected


@pytest.fixture
def long_links():
    """Return a long path with shuffled node IDs, a long cycle and a hub with a third of all edges."""
    path = Random(4).sample(range(1000, 1300), 300)
    return [
        *pairwise(path),
        *pairwise([*range(2000, 2100), 2000]),
        *((0, spoke) for spoke in range(1, 200)),
    ]


def test_connected_components_converges_on_long_path(spark, long_links):
    labels_df = connected_components(
        spark.createDataFrame(long_links, "a long, b long")
    )
    components = defaultdict(set)
    for vertex, component_id in labels_df.collect():
        components[component_id].add(vertex)
    neighbours = build_adjacency(long_links)
    assert sorted(components.values(), key=min) == [
        find_reachable_nodes(start, neighbours) for start in (0, 1000, 2000)
    ]


def test_chains_are_merged_over_multiple_iterations(spark, long_links):
    edges_df = spark.createDataFrame(
        [(a, b, b) for a, b in long_links], "a long, b long, area long"
    )
    actual = [
        min(row.path, row.path[::-1])
        for row in build_junction_chains(edges_df, nodes_per_task=150).collect()
    ]
    assert sorted(actual) == reference_chains(long_links)
