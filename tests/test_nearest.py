"""The nearest other point on the sphere against a comparison of all pairs, on made-up places."""

import math
import random

import pytest

from aeroframe.operators.nearest import nearest_on_sphere


def distance(a, b):
    (_, lat1, lon1), (_, lat2, lon2) = a, b
    p, q = math.radians(lat1), math.radians(lat2)
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((math.radians(lon2) - math.radians(lon1)) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(h, 1.0)))


def search(spark, points):
    out = nearest_on_sphere(spark.createDataFrame(points, "id long, latitude double, longitude double"))
    return {r["id"]: (r["other_id"], r["distance_km"]) for r in out.collect()}


def check(spark, points):
    got = search(spark, points)
    known = [p for p in points if None not in p]
    assert got.keys() == {p[0] for p in known}
    for point in known:
        best = min(distance(point, other) for other in known if other is not point)
        other, km = got[point[0]]
        assert other != point[0]
        assert km == pytest.approx(best, abs=1e-6)
        assert distance(point, next(p for p in known if p[0] == other)) == pytest.approx(best, abs=1e-6)


def test_equals_a_comparison_of_all_pairs(spark):
    draw = random.Random(5)
    # Scattered places, a dense town, and places at the poles and on both sides of the 180th meridian.
    points = [(i, draw.uniform(-89, 89), draw.uniform(-180, 180)) for i in range(150)]
    points += [(200 + i, 48 + draw.random() / 50, 11 + draw.random() / 50) for i in range(60)]
    points += [(300, 90.0, 0.0), (301, 89.9, 170.0), (302, -90.0, 5.0), (303, 10.0, 179.99), (304, 10.0, -179.99), (305, None, 1.0)]
    check(spark, points)


def test_places_that_coincide_and_ties_take_the_smaller_id(spark):
    got = search(spark, [(3, 1.0, 1.0), (1, 1.0, 1.0), (2, 1.0, 1.0), (9, 5.0, 1.0), (8, 9.0, 1.0), (7, 5.0, 5.0)])
    assert {i: other for i, (other, _) in got.items()} == {1: 2, 2: 1, 3: 1, 9: 7, 8: 9, 7: 9}
    assert [got[i][1] for i in (1, 2, 3)] == [0, 0, 0]


def test_few_places(spark):
    assert search(spark, [(1, 0.0, 0.0)]) == {}
    assert search(spark, [(1, None, 0.0)]) == {}
    got = search(spark, [(1, 0.0, 0.0), (2, 0.0, 180.0)])
    assert got[1] == (2, pytest.approx(6371 * math.pi)) and got[2][0] == 1
