"""Normalisation of raw aviation tables.

Each function is a single projection: the marker text ``\\N`` becomes NULL in
text columns and ids become 64-bit integers, whatever physical type the file
gave them. Being one ``select`` over the scan, it adds no shuffle and keeps
column pruning and filter pushdown intact for everything built on top.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeroframe.functions.values import integer_or_null, marker_to_null
from aeroframe.sources.schemas import (
    AIRLINE_COLUMNS,
    AIRPORT_SCHEMA,
    PLANE_COLUMNS,
    ROUTE_COLUMNS,
    ROUTE_ID_COLUMNS,
)


def _types(df: DataFrame) -> dict[str, T.DataType]:
    return {f.name: f.dataType for f in df.schema.fields}


def _text(df: DataFrame, name: str) -> F.Column:
    dtype = _types(df)[name]
    col = F.col(name) if isinstance(dtype, T.StringType) else F.col(name).cast("string")
    return marker_to_null(col).alias(name)


def normalize_airlines(raw: DataFrame) -> DataFrame:
    """Carrier records: typed id, ``\\N`` as NULL, every other text kept byte for byte."""
    types = _types(raw)
    return raw.select(
        integer_or_null("airline_id", types["airline_id"]).alias("airline_id"),
        *[_text(raw, c) for c in AIRLINE_COLUMNS[1:]],
    )


def normalize_airports(raw: DataFrame) -> DataFrame:
    """Airport records in the typed layout, ``\\N`` as NULL in text columns."""
    types = _types(raw)
    cols = []
    for field in AIRPORT_SCHEMA.fields:
        if isinstance(field.dataType, T.StringType):
            cols.append(_text(raw, field.name))
        elif isinstance(field.dataType, (T.LongType, T.IntegerType)):
            target = "bigint" if isinstance(field.dataType, T.LongType) else "int"
            cols.append(integer_or_null(field.name, types[field.name], target).alias(field.name))
        else:
            src = types[field.name]
            c = F.col(field.name)
            if isinstance(src, T.StringType):
                c = marker_to_null(c).try_cast(field.dataType)
            else:
                c = c.cast(field.dataType)
            cols.append(c.alias(field.name))
    return raw.select(*cols)


def _route_columns(raw: DataFrame) -> list[F.Column]:
    types = _types(raw)
    cols = []
    for name in ROUTE_COLUMNS:
        if name in ROUTE_ID_COLUMNS:
            cols.append(integer_or_null(name, types[name], "bigint").alias(name))
        elif name == "stops":
            cols.append(integer_or_null(name, types[name], "int").alias(name))
        else:
            cols.append(_text(raw, name))
    return cols


def normalize_routes(raw: DataFrame) -> DataFrame:
    """Route rows: ids as bigint and stops as int from text or integers, ``\\N`` as NULL."""
    return raw.select(*_route_columns(raw))


def normalize_route_snapshots(raw: DataFrame) -> DataFrame:
    """Dated route rows: the date of their snapshot, then the route's columns as in ``normalize_routes``."""
    return raw.select("snapshot_date", *_route_columns(raw))


def normalize_planes(raw: DataFrame) -> DataFrame:
    """Aircraft types with ``\\N`` codes as NULL."""
    return raw.select(*[_text(raw, c) for c in PLANE_COLUMNS])
