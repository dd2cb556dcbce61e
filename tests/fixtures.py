"""Small hand-made aviation tables for unit tests.

All rows are made up for the tests. They carry the awkward cases on purpose:
markers as text (\\N, null, -, N/A), empty strings, repeated names, codes
given as ICAO, unknown ids, repeated route rows and ties at the top.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aeroframe.sources.normalize import normalize_airlines, normalize_airports, normalize_planes, normalize_routes
from aeroframe.sources.schemas import AIRLINE_RAW_SCHEMA, AIRPORT_SCHEMA, PLANE_SCHEMA, ROUTE_RAW_SCHEMA

M = "\\N"

AIRLINES = [
    ("1", "Alder Air", M, "AL", "ALD", "ALDER", "Norland", "Y"),
    ("2", "Birch Wings", "NBN", "-", "N/A", "", "Norland", "Y"),
    ("3", "Cedar Jet", "null", "CJ", M, M, "Sudria", "N"),
    ("4", "Dune Link", None, M, "DUN", "DUNE", M, "Y"),
    ("5", "Elm-Express", M, "EE", "ELM", "ELM", "Westmark", "Y"),
    ("6", "Elm-Express", M, "", M, "", "Westmark", "N"),
    ("7", "Elm-Express", M, "", M, "", "Westmark", "N"),
    ("8", "Elm-Express", M, "", M, "", "Westmark", "N"),
]

AIRPORTS = [
    (1, "Ash Intl", "Ash", "Norland", "AAA", "KAAA", 60.123456, 10.5, 120, 1.0, "E", "Europe/Oslo", "airport", "Survey"),
    (2, "Bay Field", "Bay", "Norland", "BBB", "KBBB", 19.25, 72.75, 30, 5.5, "N", "Asia/Kolkata", "airport", "Survey"),
    (3, "Cove Strip", "Cove", "Sudria", "CCC", "KCCC", -33.5, -70.25, None, None, "U", M, "airport", "Survey"),
    (4, '"Dale, North"', "Dale", "Ostia", M, "KDDD", 41.0, 12.0, -10, 1.0, "E", "Europe/Rome", "airport", "Survey"),
    (5, "Edge Pad", "", "Ostia", "EEE", "KEEE", 42.0, 13.0, 900, 1.0, "E", "Europe/Rome", "airport", "Survey"),
]

ROUTES = [
    ("AL", "1", "AAA", "1", "BBB", "2", "", 0, "P01"),
    ("AL", "1", "AAA", "1", "BBB", "2", "Y", 0, "P01 P02"),
    ("AL", "1", "AAA", "1", "CCC", "3", "", 1, "P02"),
    ("AL", "1", "AAA", "1", "KDDD", "4", "", 0, "P03"),
    ("BW", "2", "BBB", "2", "AAA", "1", "", 0, "P01"),
    ("CJ", "3", "BBB", "2", "AAA", "1", "", 0, ""),
    ("ZZ", M, "BBB", "2", "XXX", M, "", 0, "P09"),
    ("ZZ", M, "XXX", M, "BBB", "2", "", 0, "P09"),
]

PLANES = [
    ("Heron 100", "P01", "HR10"),
    ("Heron 100 (long wing)", "P01", "HR1L"),
    ("Ibis 7 / 7X", "P02", M),
    ("Jay Trainer", M, "JAY"),
]


class Golden:
    def __init__(self, spark: SparkSession):
        self.raw_airline: DataFrame = spark.createDataFrame(AIRLINES, AIRLINE_RAW_SCHEMA)
        self.raw_airport: DataFrame = spark.createDataFrame(AIRPORTS, AIRPORT_SCHEMA)
        self.raw_route: DataFrame = spark.createDataFrame(ROUTES, ROUTE_RAW_SCHEMA)
        self.raw_plane: DataFrame = spark.createDataFrame(PLANES, PLANE_SCHEMA)
        self.airline = normalize_airlines(self.raw_airline)
        self.airport = normalize_airports(self.raw_airport)
        self.route = normalize_routes(self.raw_route)
        self.plane = normalize_planes(self.raw_plane)
