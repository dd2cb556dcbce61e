"""Hand-computed answers for the geography and coverage reports on made-up tables."""

import pytest

from aeroframe.plans import geography, network
from aeroframe.sources.normalize import normalize_airports
from aeroframe.sources.schemas import AIRPORT_SCHEMA
from fixtures import Golden


@pytest.fixture(scope="module")
def g(spark):
    return Golden(spark)


def test_hub_concentration(g):
    # Movements: AAA 6, BBB 6, XXX 2, CCC 1, KDDD 1 over 8 route rows; AAA ranks first on the code tie-break.
    out = {r["k"]: (r["routes_touching"], r["share"]) for r in geography.hub_concentration(g.route, (1, 2)).collect()}
    assert out[1] == (6, 6 / 8)
    assert out[2] == (8, 1.0)


def test_carrier_hub_dependence(g):
    out = {r["airline_id"]: (r["hub"], r["hub_movements"], r["routes"], r["hub_routes"]) for r in geography.carrier_hub_dependence(g.route).collect()}
    assert out == {1: ("AAA", 4, 4, 4), 2: ("AAA", 1, 1, 1), 3: ("AAA", 1, 1, 1)}


def test_carrier_shared_routes(g):
    out = {r["airline_id"]: (r["pairs"], r["shared_pairs"], r["max_competitors"]) for r in geography.carrier_shared_routes(g.route).collect()}
    assert out == {1: (3, 0, 0), 2: (1, 1, 1), 3: (1, 1, 1)}


def test_route_duplicates_report(g):
    out = {r["airline_id"]: (r["routes"], r["exact_repeats"], r["pairs_with_variants"]) for r in network.route_duplicates_report(g.route).collect()}
    assert out[1] == (4, 0, 1)
    assert out[None] == (2, 0, 0)


def test_unknown_equipment_codes(g):
    assert sorted(tuple(r) for r in network.unknown_equipment_codes(g.route, g.plane).collect()) == [("P03", 1), ("P09", 2)]


def test_time_zone_conflicts(spark):
    # Made-up airports: three in one zone, one of them with a different offset and DST code.
    rows = [
        (1, "A", "X", "L", "AAA", "KAAA", 0.0, 0.0, 1, 1.0, "E", "Zone/One", "airport", "Survey"),
        (2, "B", "X", "L", "BBB", "KBBB", 0.0, 0.0, 1, 1.0, "E", "Zone/One", "airport", "Survey"),
        (3, "C", "X", "L", "CCC", "KCCC", 0.0, 0.0, 1, 5.5, "N", "Zone/One", "airport", "Survey"),
        (4, "D", "X", "L", "DDD", "KDDD", 0.0, 0.0, 1, 2.0, "A", "Zone/Two", "airport", "Survey"),
        (5, "E", "X", "L", "EEE", "KEEE", 0.0, 0.0, 1, 3.0, "S", "Zone/Two", "airport", "Survey"),
    ]
    airport = normalize_airports(spark.createDataFrame(rows, AIRPORT_SCHEMA))
    tz = sorted((r["airport_id"], r["zone_offset"], r["zone_airports"]) for r in geography.airport_timezone_conflicts(airport).collect())
    assert tz == [(3, 1.0, 3), (5, 2.0, 2)]
    dst = sorted((r["airport_id"], r["zone_dst"]) for r in geography.dst_rule_mismatch(airport).collect())
    # Zone/One usually uses E; Zone/Two ties between A and S, and the smaller code A wins.
    assert dst == [(3, "E"), (5, "A")]
