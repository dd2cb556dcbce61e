"""Exported route text files: lines, record blocks and their fields.

Files are read whole, one row per file, and matched to their dump id
through the export index (``dump_id``, ``path``). Everything after the read
is a per-row transformation (see ``aeroframe.operators.blocks``), so files
are processed in parallel with no shuffle besides the small index join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroframe.functions.text import split_to_columns
from aeroframe.operators.blocks import extract_marked_blocks
from aeroframe.sources.readers import read_whole_texts

FIELD_NAMES = ["col1", "col2", "col3", "col4", "col5"]


def keyed_by_index(files: DataFrame, root: str, index: DataFrame) -> DataFrame:
    """(dump_id, text) of ``files`` (file_path, text) below ``root``, matched to ``index`` by their path relative to it.

    A file that the index does not list raises an error when it is read.
    """
    anchor = root.rstrip("/").split("://", 1)[-1]
    if anchor.startswith("file:"):
        anchor = anchor[len("file:"):]
    anchor += "/"
    start = F.locate(anchor, F.col("file_path"))
    # Spark reports paths URL-encoded, with a plus sign standing for itself.
    encoded = F.substr(F.col("file_path"), start + F.lit(len(anchor)))
    relative = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    keyed = files.where(start > 0).select(relative.alias("path"), "text")
    unlisted = F.raise_error(F.concat(F.lit("exported file missing from the index: "), F.col("path")))
    return keyed.join(index.select("dump_id", "path"), "path", "left").select(
        F.coalesce("dump_id", unlisted).alias("dump_id"), "text"
    )


def read_dump_files(spark: SparkSession, root: str, index: DataFrame) -> DataFrame:
    """(dump_id, text) for every file under ``root``, matched to ``index`` as in ``keyed_by_index``."""
    return keyed_by_index(read_whole_texts(spark, root), root, index)


def block_fields(block_lines: DataFrame, id_col: str = "dump_id") -> DataFrame:
    """Each block line split at every comma into its first five fields (missing ones NULL)."""
    return split_to_columns(block_lines, "value", FIELD_NAMES, ",", keep=[id_col, "line_no"])


def marked_block_fields(dumps: DataFrame) -> DataFrame:
    """Fields of the lines of each file's last record block."""
    return block_fields(extract_marked_blocks(dumps, "dump_id", "text", which="last"))
