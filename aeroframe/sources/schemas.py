"""Column layouts of the four aviation tables.

Raw layouts are what the source files hold, bound by position (the CSV files
carry no header). Normalised layouts are what every report consumes: the
missing-value marker turned into NULL and ids typed as 64-bit integers.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The missing-value marker of the aviation files: the two characters backslash and N.
MISSING_MARKER = "\\N"

AIRLINE_COLUMNS = ["airline_id", "name", "alias", "iata", "icao", "callsign", "country", "active"]

AIRPORT_COLUMNS = [
    "airport_id", "name", "city", "country", "iata", "icao", "latitude", "longitude",
    "altitude", "utc_offset", "dst", "tz_name", "type", "source",
]

ROUTE_COLUMNS = [
    "airline", "airline_id", "src_airport", "src_airport_id", "dest_airport",
    "dest_airport_id", "codeshare", "stops", "equipment",
]

PLANE_COLUMNS = ["name", "iata", "icao"]

ROUTE_ID_COLUMNS = ["airline_id", "src_airport_id", "dest_airport_id"]


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Carrier records arrive as text in every column, the id included.
AIRLINE_RAW_SCHEMA = _struct([(c, T.StringType()) for c in AIRLINE_COLUMNS])

AIRLINE_SCHEMA = _struct(
    [("airline_id", T.LongType())] + [(c, T.StringType()) for c in AIRLINE_COLUMNS[1:]]
)

_AIRPORT_TYPES = {
    "airport_id": T.LongType(),
    "latitude": T.DoubleType(),
    "longitude": T.DoubleType(),
    "altitude": T.IntegerType(),
    # Offsets can be fractional (5.5, 5.75), so they are doubles, not ints.
    "utc_offset": T.DoubleType(),
}

AIRPORT_SCHEMA = _struct([(c, _AIRPORT_TYPES.get(c, T.StringType())) for c in AIRPORT_COLUMNS])

ROUTE_RAW_SCHEMA = _struct(
    [(c, T.IntegerType() if c == "stops" else T.StringType()) for c in ROUTE_COLUMNS]
)

ROUTE_SCHEMA = _struct(
    [
        (c, T.LongType() if c in ROUTE_ID_COLUMNS else T.IntegerType() if c == "stops" else T.StringType())
        for c in ROUTE_COLUMNS
    ]
)

PLANE_SCHEMA = _struct([(c, T.StringType()) for c in PLANE_COLUMNS])
