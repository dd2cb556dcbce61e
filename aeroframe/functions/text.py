"""Text expressions: lines of a whole file, trimming and field splitting.

They are built from ``split``, ``btrim``, ``get`` and higher-order array
functions, so a file is taken apart inside its own row without any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters removed around a record line: space, tab and carriage return.
LINE_TRIM_CHARS = " \t\r"
# Trailing white space ignored when testing for an end line.
TRAILING_SPACE_CHARS = " \t\r\x0b\x0c"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_lines(text: Column | str) -> Column:
    """The lines of a whole text as an array.

    A line ends at LF, and a CR right before that LF belongs to the line end.
    An empty piece after the final line end is not a line; a last line
    without a line end is.
    """
    pieces = F.split(_col(text), r"\r?\n", -1)
    n = F.size(pieces)
    last_empty = F.element_at(pieces, n) == F.lit("")
    return F.when(last_empty, F.slice(pieces, 1, n - 1)).otherwise(pieces)


def trim_chars(c: Column | str, chars: str = LINE_TRIM_CHARS) -> Column:
    """Remove the given characters from both ends."""
    return F.btrim(_col(c), F.lit(chars))


def rtrim_chars(c: Column | str, chars: str = TRAILING_SPACE_CHARS) -> Column:
    """Remove the given characters from the end."""
    return F.rtrim(_col(c), F.lit(chars))


def split_to_array(df: DataFrame, col: str, pattern: str = " ", out: str | None = None) -> DataFrame:
    """Split on a regular expression into an array, keeping empty pieces; one row stays one row."""
    return df.withColumn(out or f"{col}_list", F.split(F.col(col), pattern, -1))


def split_to_columns(
    df: DataFrame, col: str, names: Sequence[str], pattern: str = ",", keep: Sequence[str] = ()
) -> DataFrame:
    """The first ``len(names)`` pieces as columns; a missing piece is NULL, extras are dropped."""
    parts = F.split(F.col(col), pattern, -1)
    return df.select(*[F.col(k) for k in keep], *[F.get(parts, i).alias(name) for i, name in enumerate(names)])
