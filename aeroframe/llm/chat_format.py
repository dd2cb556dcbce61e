"""Conversations as training text, with the place of every turn and a loss mask.

A template is any function from a list of (role, text) to one string. It is used
as a black box: the conversation is rendered turn by turn, and what each turn
adds to the output is that turn's span. Rendering the turn once more with a
marker in place of its text shows where the text lies within the span. A
template whose output for fewer turns is not the beginning of its output for
more turns rewrites history; such a conversation is marked and has no spans.
A turn whose text the template leaves out has an empty text span.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Template = Callable[[list[tuple[str, str]]], str]

# A private character that stands for a turn's text.
MARKER = ""
SPANS = "array<struct<role:string,begin:int,end:int,text_begin:int,text_end:int,loss:boolean>>"
_SPAN_FIELDS = [("role", pa.string()), *[(n, pa.int32()) for n in ("begin", "end", "text_begin", "text_end")], ("loss", pa.bool_())]

# Control strings of the template below, and what stands for them inside texts.
ESCAPES = {"\\": "\\\\", "###": "\\h", "</turn>": "\\t"}
# A role stands on one line, so its line feeds are escaped too.
LINE_FEED = "\\n"
_PLAIN = {escaped: plain for plain, escaped in ESCAPES.items()} | {LINE_FEED: "\n"}
_TO_ESCAPE = re.compile("|".join(map(re.escape, ESCAPES)))
_TO_PLAIN = re.compile("|".join(map(re.escape, _PLAIN)))
_TURN = re.compile(r"### ([^\n]*)\n(.*?)</turn>\n", re.DOTALL)


def escape(text: str) -> str:
    """``text`` without control strings."""
    return _TO_ESCAPE.sub(lambda found: ESCAPES[found[0]], text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _TO_PLAIN.sub(lambda found: _PLAIN[found[0]], text)


def turn_template(turns: list[tuple[str, str]]) -> str:
    """Each turn as its role after ``###``, its text on the next line, and ``</turn>``."""
    heads = [escape(role).replace("\n", LINE_FEED) for role, _ in turns]
    return "".join(f"### {head}\n{escape(text)}</turn>\n" for head, (_, text) in zip(heads, turns, strict=True))


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns that ``turn_template`` was given."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def locate_turns(turns: list[tuple[str, str]], template: Template, learned: frozenset[str]) -> tuple[str, list[dict] | None]:
    """(output, spans of the turns in it), in code points; None for spans if the template rewrites history."""
    output, spans = template([]), []
    for number, (role, _) in enumerate(turns):
        longer = template(turns[: number + 1])
        marked = template([*turns[:number], (role, MARKER)])
        if not (longer.startswith(output) and marked.startswith(output)):
            return template(turns), None
        before = marked.find(MARKER, len(output))
        after = len(longer) - (len(marked) - before - 1)
        if before < 0:
            before = after = len(longer)
        place = {"begin": len(output), "end": len(longer), "text_begin": before, "text_end": after}
        spans.append({"role": role, **place, "loss": role in learned})
        output = longer
    return output, spans


def format_conversations(
    turns: DataFrame,
    template: Template = turn_template,
    learned_roles: tuple[str, ...] = ("assistant",),
    id_col: str = "conv_id",
    order_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """(id, formatted, rewrites_history, spans) for every conversation in ``turns`` (one row per turn).

    Turns stand in the order of ``order_col``, NULL first, ties by role and
    text. NULL roles and texts count as empty. The spans flagged ``loss`` hold
    the texts to learn from. One conversation is formatted by one task, as its
    template may need all of it.
    """
    fields = [F.col(order_col).alias("at"), *[F.coalesce(c, F.lit("")).alias(n) for n, c in (("role", role_col), ("text", text_col))]]
    grouped = turns.groupBy(F.col(id_col).alias("id")).agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("turns"))
    learned = frozenset(learned_roles)

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [locate_turns(list(zip(r, t, strict=True)), template, learned) for r, t in zip(*(batch.column(i).to_pylist() for i in (1, 2)), strict=True)]
            columns = [
                batch.column(0),
                pa.array([output for output, _ in found], pa.string()),
                pa.array([spans is None for _, spans in found], pa.bool_()),
                pa.array([spans for _, spans in found], pa.list_(pa.struct(_SPAN_FIELDS))),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "formatted", "rewrites_history", "spans"])

    kind = turns.schema[id_col].dataType.simpleString()
    return grouped.select("id", "turns.role", "turns.text").mapInArrow(
        render, f"id {kind}, formatted string, rewrites_history boolean, spans {SPANS}"
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """(id, formatted, turns, learned) from formatted conversations: their turns, and all text under the loss mask."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outputs, spans = batch.column("formatted").to_pylist(), batch.column("spans").to_pylist()
            turns = [[{"role": role, "text": text} for role, text in read_turns(output)] for output in outputs]
            learned = [
                "".join(unescape(output[s["text_begin"] : s["text_end"]]) for s in own or [] if s["loss"])
                for output, own in zip(outputs, spans, strict=True)
            ]
            kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("formatted"), pa.array(turns, kind), pa.array(learned, pa.string())],
                ["id", "formatted", "turns", "learned"],
            )

    kind = formatted.schema["id"].dataType.simpleString()
    return formatted.select("id", "formatted", "spans").mapInArrow(
        read, f"id {kind}, formatted string, turns array<struct<role:string,text:string>>, learned string"
    )
