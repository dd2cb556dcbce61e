"""Seats, capacity and range of the aircraft on routes, computed by hand for made-up types."""

import datetime

import pytest

from aeroframe.plans import aircraft

ROUTE = "airline_id long, src_airport string, src_airport_id long, dest_airport string, dest_airport_id long, codeshare string, stops int, equipment string"


@pytest.fixture(scope="module")
def types(spark):
    # P1 stands for two types, P2 for a freighter, P3 for a type without figures, P4 for one that has no specification.
    plane = [("Heron", "P1"), ("Heron Long", "P1"), ("Crate", "P2"), ("Riddle", "P3"), ("Ghost", "P4"), ("Nameless", None)]
    specs = [("Heron", 100, 1000), ("Heron Long", 200, 3000), ("Crate", 0, 500), ("Riddle", None, None)]
    return (
        spark.createDataFrame(plane, "name string, iata string"),
        spark.createDataFrame(specs, "name string, seats int, range_km int"),
    )


def test_seats_are_means_over_types_and_unknown_rows_are_reported(spark, types):
    routes = [
        (1, "A", 1, "B", 2, "", 0, "P1"),
        (1, "A", 1, "B", 2, None, 0, "P2  P1 P1 "),
        (1, "B", 2, "A", 1, "Y", 0, "P1"),
        (1, "B", 2, "B", 2, "", 0, "P2"),
        (1, "B", 2, "B", 2, "", 0, "P3 P4 P9"),
        (1, "C", 3, "A", 1, "", 1, None),
    ]
    out = {r["code"]: tuple(r)[1:] for r in aircraft.airport_seat_capacity(spark.createDataFrame(routes, ROUTE), *types).collect()}
    assert out == {"A": (250.0, 0.0, 1), "B": (0.0, 250.0, 1), "C": (0.0, 0.0, 1)}


def test_range_is_that_of_the_best_type_in_any_order(spark, types):
    # A degree of the equator is about 111 km.
    airport = spark.createDataFrame([(1, 0.0, 0.0), (2, 0.0, 10.0), (3, 0.0, 40.0)], "airport_id long, latitude double, longitude double")
    routes = [
        (1, "A", 1, "B", 2, "", 0, "P2"),
        (1, "A", 1, "B", 2, "", 0, "P2 P1"),
        (1, "A", 1, "C", 3, "Y", 0, "P2 P1"),
        (1, "A", 1, "C", 3, "", 0, "P1 P2"),
        (1, "A", 1, "C", 3, "", 1, "P1"),
        (1, "A", 1, "C", 3, "", 0, "P3"),
        (1, "A", 1, "Z", None, "", 0, "P1"),
    ]
    out = aircraft.routes_beyond_aircraft_range(spark.createDataFrame(routes, ROUTE), airport, *types).collect()
    assert sorted((r["dest_airport_id"], r["equipment"], round(r["distance_km"]), r["max_range_km"]) for r in out) == [
        (2, "P2", 1112, 500), (3, "P1 P2", 4448, 3000), (3, "P2 P1", 4448, 3000),
    ]


def test_seat_kilometres_stand_beside_those_of_a_year_before(spark, types):
    airport = spark.createDataFrame([(1, 0.0, 0.0), (2, 0.0, 180 / 3.141592653589793 / 6.371)], "airport_id long, latitude double, longitude double")
    flight = (1, "A", 1, "B", 2, "", 0, "P1")  # 1,000 km with 150 seats
    days = [datetime.date(2031, 7, 15), datetime.date(2032, 2, 29), datetime.date(2032, 7, 15), datetime.date(2033, 2, 28)]
    rows = [(day, *flight) for day in days] + [(days[2], *flight), (days[2], 1, "A", 1, "Z", None, "", 0, "P1"), (days[2], 2, "A", 1, "B", 2, "Y", 0, "P1")]
    table = spark.createDataFrame(rows, "snapshot_date date, " + ROUTE)
    out = sorted(tuple(r) for r in aircraft.carrier_seat_kilometres(table, airport, *types).collect())
    want = [(days[0], 1, 1, 150_000, 0, None), (days[1], 1, 1, 150_000, 0, None), (days[2], 1, 3, 300_000, 1, 150_000), (days[3], 1, 1, 150_000, 0, None)]
    assert [r[:3] + r[4:5] for r in out] == [r[:3] + r[4:5] for r in want]
    assert [r[3] for r in out] == pytest.approx([r[3] for r in want])
    assert [r[5] and round(r[5]) for r in out] == [r[5] for r in want]
