"""Readers for the aviation source files.

Delimited files are read with an explicit schema bound by column position,
never with schema inference (which costs an extra pass over the data and
guesses types). Quoting follows RFC 4180: a quote inside a quoted field is
doubled. No reader turns markers into NULL; normalisation does that in one
place for every source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroframe.sources.normalize import (
    normalize_airlines,
    normalize_airports,
    normalize_planes,
    normalize_routes,
)
from aeroframe.sources.schemas import AIRLINE_RAW_SCHEMA, AIRPORT_SCHEMA, PLANE_SCHEMA

# Options shared by every delimited read: RFC 4180 quoting, text kept exactly.
_CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# A quoted field may hold line breaks of any kind; records end with a line feed.
# Each file is then read by one task.
_LINE_BREAKS = {"multiLine": "true", "lineSep": "\n"}

# Source files written by this library or the source system keep NULL as an
# unquoted empty field and an empty string as a quoted one (""). Spark maps an
# unquoted empty field to ``nullValue`` and a quoted one to ``emptyValue``;
# with both left at "" the two collapse into NULL. A NUL character never
# occurs in the text, so using it as ``nullValue`` keeps "" as an empty string
# while an unquoted empty field still reads as NULL.
_SOURCE_OPTIONS = dict(_CSV_OPTIONS, nullValue="\u0000")


def _csv(spark: SparkSession, path: str, **options) -> DataFrame:
    opts = dict(_CSV_OPTIONS)
    opts.update({k: str(v).lower() if isinstance(v, bool) else v for k, v in options.items()})
    return spark.read.options(**opts).csv(path)


def read_airlines(spark: SparkSession, path: str, raw: bool = False) -> DataFrame:
    """Headerless carrier CSV, eight text columns bound by position.

    ``raw=True`` keeps markers and the id as text; otherwise the records are
    normalised (``\\N`` to NULL, id as bigint).
    """
    df = spark.read.options(**_SOURCE_OPTIONS, **_LINE_BREAKS).schema(AIRLINE_RAW_SCHEMA).csv(path, header=False)
    return df if raw else normalize_airlines(df)


def read_airports(spark: SparkSession, path: str, raw: bool = False) -> DataFrame:
    """Headerless airport CSV with a typed schema; unparsable numbers become NULL."""
    df = (
        spark.read.options(**_SOURCE_OPTIONS, **_LINE_BREAKS)
        .schema(AIRPORT_SCHEMA)
        .csv(path, header=False, mode="PERMISSIVE")
    )
    return df if raw else normalize_airports(df)


def read_routes(spark: SparkSession, path: str, raw: bool = False) -> DataFrame:
    """Route Parquet files; ids and stops may be stored as text or integers."""
    df = spark.read.parquet(path)
    return df if raw else normalize_routes(df)


def read_planes(spark: SparkSession, path: str, raw: bool = False) -> DataFrame:
    """Aircraft types: SOH-separated, one header line (skipped; the schema's names win), CR LF line ends."""
    df = spark.read.options(**_SOURCE_OPTIONS).schema(PLANE_SCHEMA).csv(path, sep="\x01", header=True)
    return df if raw else normalize_planes(df)


def read_csv_header(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Column names from the first line, every column text, no marker turned into NULL."""
    return _csv(spark, path, header=True, inferSchema=False, sep=sep, **_LINE_BREAKS)


def read_csv_positional(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """No header option and no schema: columns ``_c0, _c1, ...``; a header line is data."""
    return _csv(spark, path, header=False, inferSchema=False, sep=sep)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One ``value`` row per line of the files under ``path``."""
    return spark.read.text(path)


def read_whole_texts(spark: SparkSession, path: str) -> DataFrame:
    """One row per file: ``(file_path, text)``, the whole file as one value.

    Files are found recursively; each file is one task input, so a file must
    fit in a task, while any number of files spread across the cluster.
    """
    df = spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True)
    return df.select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("text"))
