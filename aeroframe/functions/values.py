"""Column expressions for typing and missing values.

All of them are plain Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeroframe.sources.schemas import MISSING_MARKER

# A decimal integer written as text: optional sign, then digits only.
_DECIMAL_INTEGER = r"^[+-]?[0-9]+$"


def marker_to_null(col: Column | str, marker: str = MISSING_MARKER) -> Column:
    """NULL where the whole cell equals the marker, the cell unchanged otherwise."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == F.lit(marker), F.lit(None).cast(T.StringType())).otherwise(c)


def integer_or_null(col: Column | str, source_type: T.DataType, target: str = "bigint") -> Column:
    """Type a column as an integer whatever its physical type.

    Integer columns are widened (or narrowed, a value out of range giving
    NULL); text is converted only when it is a decimal integer, so the marker,
    words and fractions give NULL rather than an error under ANSI mode.
    """
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(source_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return c.try_cast(target)
    if isinstance(source_type, T.StringType):
        return F.when(c.rlike(_DECIMAL_INTEGER), c.try_cast(target))
    if isinstance(source_type, T.DecimalType) and source_type.scale == 0:
        return c.try_cast(target)
    # Floating or other types: keep whole values only.
    as_int = c.try_cast(target)
    return F.when(as_int.cast("double") == c.cast("double"), as_int)
