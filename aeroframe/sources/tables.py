"""Access to a folder of aviation tables stored as Parquet.

``AviationTables(spark, base_dir)`` reads ``<base_dir>/<table>.parquet``
lazily. The ``raw_*`` attributes are the tables as stored (markers as text);
the plain attributes are normalised. Nothing is read until an action runs, so
a report that needs two columns of one table scans only those.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from aeroframe.sources.normalize import (
    normalize_airlines,
    normalize_airports,
    normalize_planes,
    normalize_route_snapshots,
    normalize_routes,
)


class AviationTables:
    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.base_dir}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))

    @cached_property
    def raw_airline(self) -> DataFrame:
        return self.read("airline")

    @cached_property
    def raw_airport(self) -> DataFrame:
        return self.read("airport")

    @cached_property
    def raw_route(self) -> DataFrame:
        return self.read("route")

    @cached_property
    def raw_plane(self) -> DataFrame:
        return self.read("plane")

    @cached_property
    def route_dumps(self) -> DataFrame:
        return self.read("route_dumps")

    @cached_property
    def plane_specs(self) -> DataFrame:
        return self.read("plane_specs")

    @cached_property
    def airline(self) -> DataFrame:
        return normalize_airlines(self.raw_airline)

    @cached_property
    def airport(self) -> DataFrame:
        return normalize_airports(self.raw_airport)

    @cached_property
    def route(self) -> DataFrame:
        return normalize_routes(self.raw_route)

    @cached_property
    def plane(self) -> DataFrame:
        return normalize_planes(self.raw_plane)

    @cached_property
    def route_snapshots(self) -> DataFrame:
        return normalize_route_snapshots(self.read("route_snapshots"))
