"""Normalisation: markers to NULL, ids typed from text or integers."""

from aeroframe.sources.normalize import normalize_airlines, normalize_airports, normalize_routes
from aeroframe.sources.schemas import AIRLINE_RAW_SCHEMA, AIRPORT_SCHEMA, ROUTE_SCHEMA

M = "\\N"


def test_route_ids_and_stops_from_integers(spark):
    df = spark.createDataFrame([("AL", 1, "AAA", 10, "BBB", None, "", 0, "P1")],
                               "airline string, airline_id int, src_airport string, src_airport_id long, dest_airport string, "
                               "dest_airport_id int, codeshare string, stops long, equipment string")
    out = normalize_routes(df)
    assert out.schema == ROUTE_SCHEMA
    assert out.collect()[0][:8] == ("AL", 1, "AAA", 10, "BBB", None, "", 0)


def test_route_ids_and_stops_from_text(spark):
    # Made-up text cells: the marker, signs, padding, fractions and words.
    rows = [
        ("AL", "12", "AAA", "+7", "bbb", M, M, "1", "P1 "),
        ("AL", " 12", "AAA", "-3", "BBB", "12.0", "Y", "x", ""),
        ("AL", "99999999999999999999", "AAA", "", "BBB", "1e3", None, None, None),
    ]
    df = spark.createDataFrame(rows, "airline string, airline_id string, src_airport string, src_airport_id string, "
                                     "dest_airport string, dest_airport_id string, codeshare string, stops string, equipment string")
    out = [tuple(r) for r in normalize_routes(df).collect()]
    assert out == [
        ("AL", 12, "AAA", 7, "bbb", None, None, 1, "P1 "),
        ("AL", None, "AAA", -3, "BBB", None, "Y", None, ""),
        ("AL", None, "AAA", None, "BBB", None, None, None, None),
    ]


def test_airline_text_kept_byte_for_byte(spark):
    raw = spark.createDataFrame([("5", "  Ærø Air ", M, "null", "-", "N/A", "", "Y")], AIRLINE_RAW_SCHEMA)
    assert tuple(normalize_airlines(raw).collect()[0]) == (5, "  Ærø Air ", None, "null", "-", "N/A", "", "Y")


def test_airport_markers_and_fractional_offsets(spark):
    raw = spark.createDataFrame([(1, '"Dale, North"', M, "", M, "KDDD", 41.0, None, None, 5.75, "E", M, "airport", "Survey")],
                                AIRPORT_SCHEMA)
    r = normalize_airports(raw).collect()[0]
    assert r["name"] == '"Dale, North"' and r["city"] is None and r["country"] == "" and r["iata"] is None
    assert r["utc_offset"] == 5.75 and r["tz_name"] is None and r["longitude"] is None


def test_out_of_range_stops_become_null(spark):
    df = spark.createDataFrame([("AL", 1, "AAA", 1, "BBB", 2, "", 5_000_000_000, "P1")],
                               "airline string, airline_id long, src_airport string, src_airport_id long, dest_airport string, "
                               "dest_airport_id long, codeshare string, stops long, equipment string")
    assert normalize_routes(df).collect()[0]["stops"] is None
