"""Graph reports against plain-Python brute force on the route tables."""

import random
from collections import defaultdict, deque

import numpy as np
import pytest

from aeroframe.operators import graph
from aeroframe.sources.tables import AviationTables
from support import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def routes(spark, request):
    return AviationTables(spark, data_dir(request.param)).route


def _legs(route):
    rows = route.where("src_airport_id IS NOT NULL AND dest_airport_id IS NOT NULL").select(
        "src_airport_id", "dest_airport_id"
    ).collect()
    return [(r[0], r[1]) for r in rows]


def test_min_legs_is_breadth_first_distance(routes):
    legs = _legs(routes)
    adj = defaultdict(set)
    for s, d in legs:
        adj[s].add(d)
    dist = {1: 0}
    q = deque([1])
    while q:
        u = q.popleft()
        for v in adj[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                q.append(v)
    got = {r["airport_id"]: r["legs"] for r in graph.min_legs_from(graph.route_edges(routes), 1).collect()}
    assert got == dist


def test_connected_groups_match_union_find(routes):
    legs = _legs(routes)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, d in legs:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for x in list(parent):
        members[find(x)].append(x)
    want = {x: min(group) for group in members.values() for x in group}
    got = {r["airport_id"]: r["group_id"] for r in graph.connected_groups(graph.route_edges(routes)).collect()}
    assert got == want


def test_two_leg_destinations(routes):
    legs = set(_legs(routes))
    out1 = {d for s, d in legs if s == 1}
    want = defaultdict(set)
    for s, d in legs:
        if s in out1 and s != 1 and d != 1 and d != s and d not in out1:
            want[d].add(s)
    got = {r["airport_id"]: r["via"] for r in graph.two_leg_destinations(graph.route_edges(routes), 1).collect()}
    assert got == {k: len(v) for k, v in want.items()}


def test_rank_scores_within_tenth_of_a_percent_of_exact(routes):
    legs = _legs(routes)
    nodes = sorted({x for leg in legs for x in leg})
    pos = {x: i for i, x in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for s, d in legs:
        if s != d:
            w[pos[s], pos[d]] += 1
    out = w.sum(axis=1)
    m = np.zeros((n, n))
    for u in range(n):
        if out[u] > 0:
            m[:, u] = w[u, :] / out[u]
        else:
            m[:, u] = 1.0 / n
    exact = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))
    got = {r["airport_id"]: r["score"] for r in graph.rank_scores(routes).collect()}
    assert set(got) == set(nodes)
    rel = max(abs(got[x] - exact[pos[x]]) / exact[pos[x]] for x in nodes)
    assert rel < 1e-3
    assert abs(sum(got.values()) - 1.0) < 1e-6


def test_many_rounds_on_a_chain(spark):
    # Made-up legs: a chain 1 -> 2 -> ... -> 12, plus a separate pair 20 <-> 21.
    legs = [(i, i + 1) for i in range(1, 12)] + [(20, 21), (21, 20)]
    edges = spark.createDataFrame(legs, "src long, dst long")
    levels = {r["airport_id"]: r["legs"] for r in graph.min_legs_from(edges, 1).collect()}
    assert levels == {i: i - 1 for i in range(1, 13)}
    groups = {r["airport_id"]: r["group_id"] for r in graph.connected_groups(edges).collect()}
    assert groups == {**{i: 1 for i in range(1, 13)}, 20: 20, 21: 20}


def test_a_long_chain_with_shuffled_ids_is_one_group_after_few_rounds(spark):
    ids = list(range(1, 1501))
    random.Random(5).shuffle(ids)
    edges = spark.createDataFrame(list(zip(ids, ids[1:])), "src long, dst long")
    groups = graph.connected_groups(edges, max_rounds=30).collect()
    assert len(groups) == 1500
    assert {r["group_id"] for r in groups} == {1}


def test_an_unfinished_iteration_raises_instead_of_returning(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 60)], "src long, dst long")
    with pytest.raises(RuntimeError):
        graph.connected_groups(edges, max_rounds=2)
    routes = spark.createDataFrame([(1, 2), (2, 3), (3, 2)], "src_airport_id long, dest_airport_id long")
    with pytest.raises(RuntimeError):
        graph.rank_scores(routes, max_iterations=2)


def test_component_labels_of_text_nodes_and_an_empty_table(spark):
    links = spark.createDataFrame([("b", "a"), ("c", "b"), ("x", "x"), (None, "q")], "src string, dst string")
    got = {r["node"]: r["label"] for r in graph.component_labels(links).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "x": "x"}
    assert graph.component_labels(links.limit(0)).count() == 0
