"""Finds faulty turns in conversations and repairs their order of roles at the least cost.

A turn's first fault counts: its text is blank, its role and text repeat an
earlier turn, or its text is cut off before the end of a sentence. Blank and
repeated turns are deleted; the other edits are those of ``turn_edits``.

Texts are never gathered by conversation. The turns are sorted over the whole
cluster and numbered, and only one digit for each turn meets the others of its
conversation, where the edits are found. The edits then join the turns again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroframe.llm import turn_edits
from aeroframe.operators.tables import materialize

SPACES = "\t\n\v\f\r "
SENTENCE_ENDS = (".", "!", "?")
INITIALS = {"s": turn_edits.SYSTEM, "u": turn_edits.USER, "a": turn_edits.ASSISTANT}
SOUND_PAIRS = ("su", "ua", "au")


@dataclass
class Repair:
    """``reports``: one row for each conversation; ``turns``: the repaired turns (id, number, role, text), numbered from 0."""

    reports: DataFrame
    turns: DataFrame


def _ordered(conversations: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """(id, turn, role, text, place), where ``place`` numbers all rows by conversation and turn."""
    rows = conversations.select(
        F.col(id_col).alias("id"),
        F.col(turn_col).alias("turn"),
        F.coalesce(role_col, F.lit("")).alias("role"),
        F.coalesce(text_col, F.lit("")).alias("text"),
    )
    shares = int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["id", "turn", "role", "text"]
    placed = rows.repartitionByRange(shares, *order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    return materialize(placed, "ordered-turns")


def _initial(role: Column) -> Column:
    return F.substring(role, 1, 1)


def _with_faults(turns: DataFrame) -> DataFrame:
    """(id, turn, place, initial, fault) of every turn; ``fault`` is blank, duplicate, truncated or NULL."""
    firsts = turns.groupBy("id", "role", F.md5("text").alias("digest")).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    content = F.btrim("text", F.lit(SPACES))
    facts = turns.select(
        "id", "turn", "place", _initial(F.col("role")).alias("initial"), (content == "").alias("blank"),
        (~F.substring(content, -1, 1).isin(*SENTENCE_ENDS)).alias("cut_off"),
    )
    fault = F.when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate").when(F.col("cut_off"), "truncated")
    return facts.join(firsts, "place", "left").select("id", "turn", "place", "initial", fault.alias("fault"))


def _symbol(initial: Column, fault: Column) -> Column:
    role = F.lit(0)
    for letter, number in INITIALS.items():
        role = F.when(initial == letter, F.lit(number)).otherwise(role)
    cut_off = F.coalesce(fault == "truncated", F.lit(False)).cast("int")
    symbol = role * 2 + cut_off
    return F.when(fault.isin("blank", "duplicate"), F.lit(turn_edits.MUST_GO)).otherwise(symbol)


def _with_edits(reports: DataFrame) -> DataFrame:
    """Adds the cheapest edits of each row's ``symbols``: cost, audit and the repaired turns."""
    edits = "cost bigint, audit string, turns array<struct<source:int,role:string>>"
    kinds = pa.list_(pa.struct([("source", pa.int32()), ("role", pa.string())]))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            symbols = batch.column("symbols").to_pylist()
            found = [turn_edits.cheapest_edits(turns) for turns in symbols]
            turns = [
                [{"source": source, "role": role} for source, role in turn_edits.repaired_turns(row, letters)]
                for row, (_, letters) in zip(symbols, found, strict=True)
            ]
            columns = [pa.array([cost for cost, _ in found], pa.int64()), pa.array([a for _, a in found], pa.string()), pa.array(turns, kinds)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "cost", "audit", "turns"])

    columns = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in reports.schema)
    return reports.mapInArrow(repair, f"{columns}, {edits}")


def repair_conversations(
    conversations: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> Repair:
    """Reports on every conversation, and its turns after the cheapest repair.

    Turns are taken in ascending order, NULL first, and turns with equal numbers
    by role and text. Roles count by their first letter; a NULL role is an
    unknown one and a NULL text an empty one. ``gaps`` counts the turn numbers
    missing between the first and the last, ``illegal`` the neighbours whose
    roles may not follow each other, and ``audit`` holds one letter per edit.
    Rows with a NULL id are one conversation. An empty table gives empty results.
    """
    turns = _ordered(conversations, id_col, turn_col, role_col, text_col)
    faults = _with_faults(turns)
    listed = F.array_sort(F.collect_list(F.struct("place", "initial", _symbol(F.col("initial"), F.col("fault")).cast("string").alias("symbol"))))
    reports = faults.groupBy("id").agg(
        listed.alias("rows"),
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn")), F.lit(0)).cast("bigint").alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")],
    )
    before, after = F.slice("rows", 1, F.size("rows") - 1), F.slice("rows", 2, F.size("rows") - 1)
    pairs = F.zip_with(before, after, lambda a, b: F.concat(a["initial"], b["initial"]))
    reports = reports.select(
        "id", "gaps", "blank", "duplicate", "truncated",
        F.size(F.filter(pairs, lambda pair: ~pair.isin(*SOUND_PAIRS))).cast("bigint").alias("illegal"),
        F.array_join(F.col("rows.symbol"), "").alias("symbols"),
        F.col("rows.place").alias("places"),
    )
    reports = materialize(_with_edits(reports), "repairs")

    repaired = reports.select("id", "places", F.posexplode("turns").alias("number", "edit"))
    source = F.when(F.col("edit.source").isNotNull(), F.get("places", F.col("edit.source")))
    repaired = repaired.select("id", "number", F.col("edit.role").alias("new_role"), source.alias("place"))
    texts = turns.select("place", "role", "text")
    repaired = repaired.join(texts, "place", "left").select(
        "id", "number", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return Repair(reports.drop("symbols", "places", "turns"), repaired)
