"""Ingest jobs: read a source file, normalise it, write a clean Parquet table.

Each job reads with an explicit schema (no inference pass), applies the
normalisation projection and writes to a new folder; the returned DataFrame
reads the clean table back, so callers see exactly what was stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aeroframe.sources.readers import read_airlines, read_airports, read_planes, read_routes
from aeroframe.sources.writers import write_table


def _store(spark: SparkSession, df: DataFrame, out_path: str) -> DataFrame:
    write_table(df, out_path)
    return spark.read.parquet(out_path)


def ingest_airlines(spark: SparkSession, src_path: str, out_path: str) -> DataFrame:
    """Headerless carrier CSV (schema bound by position) to a clean carrier table."""
    return _store(spark, read_airlines(spark, src_path), out_path)


def ingest_airports(spark: SparkSession, src_path: str, out_path: str) -> DataFrame:
    """Headerless airport CSV (typed schema, unparsable numbers NULL) to a clean airport table."""
    return _store(spark, read_airports(spark, src_path), out_path)


def ingest_planes(spark: SparkSession, src_path: str, out_path: str) -> DataFrame:
    """SOH-separated aircraft-type list with a header line to a clean table."""
    return _store(spark, read_planes(spark, src_path), out_path)


def ingest_routes(spark: SparkSession, src_path: str, out_path: str) -> DataFrame:
    """Route Parquet files (ids as text or integers) to a clean route table."""
    return _store(spark, read_routes(spark, src_path), out_path)
