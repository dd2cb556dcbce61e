"""Sinks: Parquet tables, delimited text lines and source-layout files.

Every writer uses Spark's default ``errorifexists`` mode, so it refuses to
write into an existing folder and never overwrites a previous result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroframe.sources.schemas import MISSING_MARKER


def write_table(df: DataFrame, path: str) -> None:
    """Write all columns as Parquet to a new folder."""
    df.write.mode("errorifexists").parquet(path)


def write_parquet(df: DataFrame, path: str, cols: Sequence[str]) -> None:
    """Write only the chosen columns, in the given order, as Parquet to a new folder."""
    df.select(*cols).write.mode("errorifexists").parquet(path)


def write_divided(df: DataFrame, path: str, flag: str) -> tuple[DataFrame, DataFrame]:
    """Write the rows in one pass as two tables under a new folder, divided by the boolean column ``flag``.

    Returns the rows where it is true and the rows where it is false, read back
    without that column from ``<path>/<flag>=true`` and ``<path>/<flag>=false``.
    """
    df.write.mode("errorifexists").partitionBy(flag).parquet(path)
    # The schema is given, so that a table without rows can be read too.
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored.where(F.col(flag)).drop(flag), stored.where(~F.col(flag)).drop(flag)


def delimited_line(df: DataFrame, sep: str = ",", null_as: str = MISSING_MARKER) -> F.Column:
    """All columns joined by ``sep``, NULL written as ``null_as``, no quoting.

    ``concat_ws`` skips NULLs, so every field is given its marker first and
    the number of separators per line stays fixed.
    """
    fields = [F.coalesce(F.col(c).cast("string"), F.lit(null_as)) for c in df.columns]
    return F.concat_ws(sep, *fields)


def write_text(df: DataFrame, path: str, sep: str = ",", null_as: str = MISSING_MARKER) -> None:
    """Each row as one text line of its fields joined by ``sep``; no header."""
    df.select(delimited_line(df, sep, null_as).alias("value")).write.mode("errorifexists").text(path)


def write_csv(
    df: DataFrame,
    path: str,
    header: bool = False,
    sep: str = ",",
    null_as: str = "",
    empty_as: str = '""',
    line_sep: str = "\n",
) -> None:
    """Delimited file with RFC 4180 quoting and text written exactly (no trimming).

    By default NULL is an unquoted empty field and an empty string a quoted
    one, the layout the source readers expect.
    """
    (
        df.write.mode("errorifexists")
        .option("lineSep", line_sep)
        .option("header", str(header).lower())
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", null_as)
        .option("emptyValue", empty_as)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
