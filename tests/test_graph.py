"""Tests for graph operators, checked against plain Python reference implementations."""

from collections import defaultdict
from functools import cache
from itertools import pairwise
from random import Random

import pytest

from tallyhouse.operators import graph
from tallyhouse.session import create_small_df
from tests.rows import listed


def generate_random_edges(seed, nodes, count, forward_only=False):
    rng = Random(seed)
    pairs = [rng.choices(range(nodes), k=2) for _ in range(count)]
    if forward_only:
        return {(min(pair), max(pair)) for pair in pairs if pair[0] != pair[1]}
    return set(map(tuple, pairs))


GRAPHS = {
    "cycles": generate_random_edges(1, nodes=40, count=55),
    "dense without cycles": generate_random_edges(
        2, nodes=20, count=60, forward_only=True
    ),
    "deep chain and a ring": {
        *pairwise(range(130)),
        *pairwise([200, 201, 202, 200]),
        (202, 203),
    },
}


@pytest.fixture(params=GRAPHS)
def links(request):
    return GRAPHS[request.param]


def make_edges_df(spark, edges):
    return create_small_df(spark, sorted(edges), "source_id bigint, target_id bigint")


def make_nodes_df(spark, nodes):
    return create_small_df(spark, [(node,) for node in nodes], "node_id bigint")


def compute_shortest_path_lengths(edges):
    """Return the shortest path length (at least one edge) for each reachable pair, using BFS."""
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    distances = {}
    for start in list(adjacency):
        frontier, hops = adjacency[start], 1
        while frontier:
            distances.update({(start, node): hops for node in frontier})
            frontier = {
                n
                for node in frontier
                for n in adjacency[node]
                if (start, n) not in distances
            }
            hops += 1
    return distances


def test_shortest_paths(spark, links):
    actual = listed(graph.shortest_paths(make_edges_df(spark, links)))
    assert sorted(actual) == sorted(
        (*pair, hops) for pair, hops in compute_shortest_path_lengths(links).items()
    )


def test_nearest_origins(spark, links):
    origins = [0, 3, 201, 999]
    distances = compute_shortest_path_lengths(links) | {
        (origin, origin): 0 for origin in origins
    }
    nearest = {}
    for (start, node), hops in distances.items():
        if start in origins:
            nearest[node] = min(nearest.get(node, (hops, start)), (hops, start))

    actual = graph.find_nearest_origins(
        make_edges_df(spark, links), make_nodes_df(spark, origins)
    )
    assert sorted(listed(actual)) == sorted(
        (node, *best) for node, best in nearest.items()
    )


def test_depths(spark, links):
    nodes = {999, *(node for edge in links for node in edge)}
    distances = compute_shortest_path_lengths(links)

    @cache
    def compute_depth(node):
        if any(end == node and (start, start) in distances for start, end in distances):
            return None
        return max(
            (compute_depth(source) + 1 for source, target in links if target == node),
            default=0,
        )

    actual = graph.depths(make_edges_df(spark, links), make_nodes_df(spark, nodes))
    assert sorted(listed(actual)) == sorted(
        (node, compute_depth(node)) for node in nodes
    )
