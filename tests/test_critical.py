"""Airports whose closure splits their group, against removing each airport in turn."""

import random
from collections import defaultdict

import pytest

from aeroframe.operators import graph
from aeroframe.sources.tables import AviationTables
from support import data_dir


def remaining_sets(neighbours, start, closed):
    """Sizes of the connected sets that the other airports of ``start``'s group form without ``closed``."""
    sizes, seen = [], {closed}
    for first in neighbours[start]:
        if first in seen:
            continue
        seen.add(first)
        stack, size = [first], 0
        while stack:
            size += 1
            for other in neighbours[stack.pop()] - seen:
                seen.add(other)
                stack.append(other)
        sizes.append(size)
    return sizes


def by_removal(edges):
    neighbours = defaultdict(set)
    for a, b in edges:
        if a != b:
            neighbours[a].add(b)
            neighbours[b].add(a)
    out = {}
    for node in list(neighbours):
        sizes = remaining_sets(neighbours, node, node)
        if len(sizes) > 1:
            out[node] = (len(sizes), sum(sizes) - max(sizes))
    return out


def found(df):
    return {r["airport_id"]: (r["parts"], r["cut_off"]) for r in df.collect()}


def edges_of(spark, pairs):
    return spark.createDataFrame(pairs, "src long, dst long")


def test_hand_made_network(spark):
    # Two triangles that share airport 3, a spur 5-6-7 and a separate pair.
    pairs = [(1, 2), (2, 3), (3, 1), (3, 4), (4, 5), (5, 3), (5, 6), (7, 6), (6, 6), (8, 9), (9, 8)]
    assert found(graph.critical_nodes(edges_of(spark, pairs))) == {3: (2, 2), 5: (2, 2), 6: (2, 1)}


@pytest.mark.parametrize("seed", range(3))
def test_random_networks(spark, seed):
    # Sparse, so that many airports are critical; many groups and long chains.
    rng = random.Random(seed)
    pairs = [(rng.randrange(60), rng.randrange(60)) for _ in range(62)]
    want = by_removal(pairs)
    assert want
    assert found(graph.critical_nodes(edges_of(spark, pairs))) == want
    assert found(graph.critical_nodes(edges_of(spark, [(b, a) for a, b in pairs]))) == want


@pytest.mark.parametrize("sf", ["odd", "sf0.001"])
def test_route_tables(spark, sf):
    edges = graph.route_edges(AviationTables(spark, data_dir(sf)).route)
    assert found(graph.critical_nodes(edges)) == by_removal([tuple(r) for r in edges.collect()])


def test_no_links(spark):
    assert graph.critical_nodes(edges_of(spark, [])).count() == 0
    assert graph.critical_nodes(edges_of(spark, [(1, 1)])).count() == 0
