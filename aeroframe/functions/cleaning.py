"""Cleaning rules for raw records, as DataFrame-to-DataFrame functions.

Every rule is one projection made of built-in expressions (``when``,
``regexp_replace``, ``translate``, ``na.fill`` ...), so Catalyst collapses a
chain of rules into a single ``Project`` over the scan. Values always enter
through ``F.lit``, never through SQL text, so no escaping rule can change a
marker such as ``\\N``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeroframe.sources.schemas import MISSING_MARKER

UNKNOWN = "unknown"

# Per-column markers of the carrier table: the values each column uses for a
# missing entry. None stands for SQL NULL.
AIRLINE_MARKER_RULES: dict[str, tuple] = {
    "alias": (MISSING_MARKER, "null"),
    "iata": ("-", None),
    "icao": (MISSING_MARKER, None),
    "callsign": (MISSING_MARKER, None),
    "country": (MISSING_MARKER, None),
}


def _markers_match(col: Column, markers: Iterable) -> Column:
    markers = list(markers)
    texts = [m for m in markers if m is not None]
    cond = col.isin(*[F.lit(t) for t in texts]) if texts else F.lit(False)
    if any(m is None for m in markers):
        cond = col.isNull() | cond
    return cond


def replace_sentinels(
    df: DataFrame, rules: Mapping[str, Iterable] = AIRLINE_MARKER_RULES, default: str = UNKNOWN
) -> DataFrame:
    """Replace whole cells equal to a column's markers (None meaning NULL) by ``default``."""
    replaced = {
        c: F.when(_markers_match(F.col(c), markers), F.lit(default)).otherwise(F.col(c))
        for c, markers in rules.items()
    }
    return df.withColumns(replaced)


def fill_defaults_by_type(
    df: DataFrame,
    text_default: str = "(unknown)",
    integer_default: int = -1,
    marker: str = MISSING_MARKER,
) -> DataFrame:
    """Missing text (NULL or the marker) and NULL integers get a default.

    Columns are chosen from the schema: string columns and integral columns
    only, so floating-point coordinates keep their NULLs.
    """
    updates: dict[str, Column] = {}
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            updates[field.name] = F.when(c.isNull() | (c == F.lit(marker)), F.lit(text_default)).otherwise(c)
        elif isinstance(field.dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
            updates[field.name] = F.coalesce(c, F.lit(integer_default).cast(field.dataType))
    return df.withColumns(updates)


def fill_nulls(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Fill true NULLs only, per column; marker text is left alone."""
    return df.na.fill(dict(defaults))


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def replace_values(
    df: DataFrame,
    values: Sequence[str] = (MISSING_MARKER, "null", "-"),
    to: str = UNKNOWN,
    cols: Sequence[str] | None = None,
) -> DataFrame:
    """Replace whole cells equal to one of ``values`` by ``to`` in the chosen text columns."""
    subset = list(cols) if cols is not None else string_columns(df)
    return df.withColumns(
        {c: F.when(F.col(c).isin(*[F.lit(v) for v in values]), F.lit(to)).otherwise(F.col(c)) for c in subset}
    )


def regex_replace_columns(
    df: DataFrame, rules: Sequence[tuple[str, str, str, str]], keep: Sequence[str] = ()
) -> DataFrame:
    """One output column per rule ``(output, column, pattern, replacement)``.

    Every match of the Java regular expression inside the value is replaced.
    """
    return df.select(
        *[F.col(c) for c in keep],
        *[F.regexp_replace(F.col(src), F.lit(pattern), F.lit(repl)).alias(out) for out, src, pattern, repl in rules],
    )


def replace_if_suffix(df: DataFrame, col: str, suffix: str, pattern: str, to: str) -> DataFrame:
    """When the value ends with ``suffix``, replace every match of ``pattern`` with ``to``."""
    c = F.col(col)
    return df.withColumn(
        col, F.when(c.endswith(F.lit(suffix)), F.regexp_replace(c, F.lit(pattern), F.lit(to))).otherwise(c)
    )


def translate_chars(
    df: DataFrame, col: str, chars: str, to: str, out: str | None = None, lone: tuple[str, str] | None = None
) -> DataFrame:
    """Map characters one to one and delete those without a counterpart.

    ``lone=(value, replacement)`` then turns a result equal to ``value`` into
    ``replacement``.
    """
    translated = F.translate(F.col(col), chars, to)
    if lone is not None:
        value, replacement = lone
        translated = F.when(translated == F.lit(value), F.lit(replacement)).otherwise(translated)
    return df.withColumn(out or col, translated)


def replace_and_nvl(
    df: DataFrame, replacements: Mapping[str, tuple[str, str]], defaults: Mapping[str, str]
) -> DataFrame:
    """Literal substring replacement per column, then NULL defaults per column."""
    updates: dict[str, Column] = {
        c: F.replace(F.col(c), F.lit(search), F.lit(repl)) for c, (search, repl) in replacements.items()
    }
    for c, value in defaults.items():
        updates[c] = F.nvl(updates.get(c, F.col(c)), F.lit(value))
    return df.withColumns(updates)


def recode_values(df: DataFrame, col: str, mapping: Mapping[str, str], null_as: str, out: str) -> DataFrame:
    """Code to label; NULL becomes ``null_as``; any other value passes through."""
    c = F.col(col)
    expr = F.when(c.isNull(), F.lit(null_as))
    for code, label in mapping.items():
        expr = expr.when(c == F.lit(code), F.lit(label))
    return df.withColumn(out, expr.otherwise(c))


def filter_known(df: DataFrame, cols: Sequence[str], default: str = UNKNOWN) -> DataFrame:
    """Rows where none of ``cols`` is NULL or equal to ``default``."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & (F.col(c) != F.lit(default))
    return df.where(cond)
