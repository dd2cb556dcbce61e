"""Clusters against a plain k-means in whole numbers, on made-up vectors."""

import hashlib
import math
import random

import numpy as np

from aeroframe.llm import simplex_clusters

SIZE = 8


def plain_clusters(rows, clusters, rounds):
    kept = [(name, v) for name, v in rows if v is not None and len(v) == SIZE and all(x is not None and math.isfinite(x) for x in v)]
    whole = np.array([[math.floor(256 * x) for x in v] for _, v in kept])
    draw = [(hashlib.sha256(f"2:{'' if name is None else name}".encode()).hexdigest(), v) for (name, _), v in zip(kept, whole.tolist())]
    centroids = np.array([v for _, v in sorted(draw)[:clusters]])

    def distances():
        return ((whole[:, None] - centroids) ** 2).sum(axis=2)

    for _ in range(rounds):
        nearest = distances().argmin(axis=1)
        for k in range(len(centroids)):
            if (nearest == k).any():
                centroids[k] = whole[nearest == k].sum(axis=0) // (nearest == k).sum()
    return sorted(((kept[i][0], int(d.argmin()), int(d.min())) for i, d in enumerate(distances())), key=str)


def check(spark, rows, clusters=6, rounds=3):
    table = spark.createDataFrame([(*row, "x") for row in rows], "vec_id long, embedding array<float>, cluster string")
    out = simplex_clusters.cluster_vectors(table, size=SIZE, clusters=clusters, rounds=rounds).collect()
    assert sorted(((r["id"], r["cluster"], r["distance"]) for r in out), key=str) == plain_clusters(rows, clusters, rounds)
    assert all(r["inertia"] == sum(q["distance"] for q in out) for r in out)


def test_equals_plain_clustering(spark):
    draw = random.Random(2)
    centres = [[draw.uniform(-1, 1) for _ in range(SIZE)] for _ in range(5)]
    rows = [(i, [float(np.float32(x + draw.gauss(0, 0.1))) for x in draw.choice(centres)]) for i in range(400)]
    odd = [None, [], [0.5] * (SIZE - 1), [0.5] * (SIZE - 1) + [None], [0.5] * (SIZE - 1) + [math.nan], [math.inf] * SIZE]
    rows += [(1000 + i, v) for i, v in enumerate(odd)] + [(7, [0.25] * SIZE), (7, [0.25] * SIZE), (None, [0.0] * SIZE)]
    check(spark, rows)


def test_equal_vectors_and_fewer_vectors_than_clusters(spark):
    check(spark, [(i, [0.5] * SIZE) for i in range(20)])
    check(spark, [(1, [0.5] * SIZE), (2, [1.5] * SIZE)])
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert simplex_clusters.cluster_vectors(empty, size=SIZE).count() == 0


def test_bounds_rule_out_centroids_and_never_the_nearest():
    draw = np.random.default_rng(3)
    centroids = draw.integers(-100, 100, (40, 64))
    rows = centroids[draw.integers(0, 40, 2000)] + draw.integers(-9, 10, (2000, 64))
    simplex = simplex_clusters.Simplex.spanned_by(centroids)
    found, distance, compared = simplex_clusters.nearest(rows, simplex.apexes(rows), centroids, simplex.apexes(centroids))
    exact = ((rows[:, None] - centroids) ** 2).sum(axis=2)
    assert (found == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()
    assert compared < 0.5 * exact.size
