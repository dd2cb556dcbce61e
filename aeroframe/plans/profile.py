"""How values are missing in each column of a set of tables, to choose cleaning rules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeroframe.sources.schemas import MISSING_MARKER

# The texts that stand for a missing value, by the column that counts them.
MISSING_TEXTS = {"marker_cells": MISSING_MARKER, "null_words": "null", "dashes": "-", "na_cells": "N/A", "empties": ""}


def _cell(df: DataFrame, field: T.StructField) -> F.Column:
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
        value = value + F.lit(0.0)  # minus zero equals zero, but reads differently as text
    return F.struct(F.lit(field.name).alias("column_name"), value.cast("string").alias("value"))


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column of ``df``: its cells, those missing by the way they are, the others, and the distinct values of those.

    Texts count as missing only as a whole and in the very same letters. Cells
    are counted per column and value first, so a frequent value leaves each
    task as one row, and all columns share one scan and one shuffle of values.
    """
    fields = df.schema.fields
    cells = df.select(F.explode(F.array(*[_cell(df, f) for f in fields])).alias("cell")).select("cell.*")
    values = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    value, n = F.col("value"), F.col("n")
    known = value.isNotNull() & ~value.isin(list(MISSING_TEXTS.values()))
    counts = {"total": F.sum(n), "nulls": F.sum(F.when(value.isNull(), n))}
    counts |= {name: F.sum(F.when(value == text, n)) for name, text in MISSING_TEXTS.items()}
    counts |= {"known": F.sum(F.when(known, n)), "distinct_known": F.count_if(known)}
    profile = values.groupBy("column_name").agg(*[c.alias(name) for name, c in counts.items()])
    # A table without rows still has columns.
    names = df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(f.name) for f in fields])).alias("column_name"))
    return names.join(profile, "column_name", "left").select("column_name", *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in counts])


def missing_value_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """``column_profile`` of every table, with the table's name in front."""
    profiles = [column_profile(df).select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, profiles)
