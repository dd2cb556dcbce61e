"""Record blocks inside exported text files.

A block opens, while none is open, at a line starting with the start text
(that line belongs to the block) and closes at the first later line equal to
the end text once trailing white space is removed (that line does not belong
to it). A block never closed runs to the end of the file; start lines inside a
block are content and end lines outside blocks are ignored.

The scan over a file's lines is a left fold (``aggregate``) over the line
array of that file's row, carrying only (position, open flag, current start,
closed blocks). Files are independent, so the work is a narrow, per-row
transformation: no shuffle, no sort, and one file never leaves its task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroframe.functions.text import rtrim_chars, text_lines, trim_chars

# Block markers of the route export files: a record block starts at a line
# beginning with "data" and ends at a line of "#" followed by 20 dashes.
DUMP_BLOCK_START = "data"
DUMP_BLOCK_END = "#" + "-" * 20


def _block_spans(lines: Column, start: str, end: str) -> Column:
    """Array of struct(start, stop) line positions (1-based, inclusive) of all blocks."""
    if end.startswith(start):
        raise ValueError("the end text must not begin with the start text")
    empty_spans = F.array().cast("array<struct<start:int,stop:int>>")
    zero = F.struct(
        F.lit(0).alias("i"),
        F.lit(False).alias("open"),
        F.lit(0).alias("cur"),
        empty_spans.alias("spans"),
    )

    def step(acc: Column, line: Column) -> Column:
        i = acc["i"] + 1
        opens = ~acc["open"] & line.startswith(F.lit(start))
        closes = acc["open"] & (rtrim_chars(line) == F.lit(end))
        closed_span = F.array(F.struct(acc["cur"].alias("start"), (i - 1).alias("stop")))
        return F.struct(
            i.alias("i"),
            F.when(opens, F.lit(True)).when(closes, F.lit(False)).otherwise(acc["open"]).alias("open"),
            F.when(opens, i).otherwise(acc["cur"]).alias("cur"),
            F.when(closes, F.concat(acc["spans"], closed_span)).otherwise(acc["spans"]).alias("spans"),
        )

    def finish(acc: Column) -> Column:
        open_span = F.array(F.struct(acc["cur"].alias("start"), acc["i"].alias("stop")))
        return F.when(acc["open"], F.concat(acc["spans"], open_span)).otherwise(acc["spans"])

    return F.aggregate(lines, zero, step, finish)


def split_lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per line: (id, line_no from 1, value untouched)."""
    return docs.select(
        F.col(id_col),
        F.posexplode(text_lines(F.col(text_col))).alias("pos", "value"),
    ).select(id_col, (F.col("pos") + 1).cast("int").alias("line_no"), "value")


def extract_marked_blocks(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    start: str = DUMP_BLOCK_START,
    end: str = DUMP_BLOCK_END,
    which: str = "last",
    opening_line: bool = True,
) -> DataFrame:
    """Lines of the marked blocks of each document.

    ``which="last"`` gives ``(id, line_no, value)`` for the last block of each
    document; ``which="all"`` gives ``(id, block_no, line_no, value)`` for
    every block, numbered from 1 in file order. Values are trimmed of spaces,
    tabs and carriage returns; line numbers are positions in the file.
    ``opening_line=False`` leaves out the line that opens each block.
    """
    if which not in ("last", "all"):
        raise ValueError("which must be 'last' or 'all'")
    with_spans = docs.select(
        F.col(id_col),
        text_lines(F.col(text_col)).alias("_lines"),
    ).select(id_col, "_lines", _block_spans(F.col("_lines"), start, end).alias("_spans"))

    if which == "last":
        spans = with_spans.where(F.size("_spans") > 0).select(
            id_col, "_lines", F.element_at("_spans", -1).alias("_span")
        )
        keep = [id_col]
    else:
        spans = with_spans.select(
            id_col, "_lines", F.posexplode("_spans").alias("_block_pos", "_span")
        ).withColumn("block_no", (F.col("_block_pos") + 1).cast("int"))
        keep = [id_col, "block_no"]

    first = F.col("_span.start") + F.lit(0 if opening_line else 1)
    count = F.col("_span.stop") - first + 1
    exploded = spans.select(
        *keep, first.alias("_first"), F.posexplode(F.slice("_lines", first, count)).alias("_pos", "_value")
    )
    return exploded.select(
        *keep,
        (F.col("_first") + F.col("_pos")).cast("int").alias("line_no"),
        trim_chars(F.col("_value")).alias("value"),
    )
