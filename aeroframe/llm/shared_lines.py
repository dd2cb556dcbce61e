"""Removes the lines that many documents share, such as licence notes and page furniture.

Lines are compared without white space around them and without regard to the
case of ASCII letters. A long enough line that enough documents hold stays in
one of them only, the one with the largest id.

Texts are never sorted or shuffled for this. Each long line becomes a hash with
its document and position; these rows are dealt over the cluster in ranges of
(hash, id) and sorted, so that each task streams over them once and sees a
line's first document before all others. The id is part of the range, so a line
found in a third of all documents is spread over many tasks. The result is a
compressed bitmap for each document that loses lines, from which
``drop_shared_lines`` rebuilds the texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain, compress, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeroframe.llm import words
from aeroframe.operators.tables import materialize

MIN_CHARS = 20
MIN_DOCUMENTS = 3
SEEDS = (np.uint64(1), np.uint64(2))
LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8)


def split_lines(text: Column | str) -> Column:
    """The parts of a text between line feeds; NULL counts as an empty text, which has one empty line."""
    return F.split(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), "\n", -1)


def _text_hash(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _long_lines(texts: pa.Array, min_chars: int) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
    """(number of the text, number of the line in it, two hashes of its content) of all long lines, block by block."""
    for block in words.blocks(texts):
        found = words.lines(block)
        # Lines without the white space at both ends; a blank line ends where it begins.
        solid = np.flatnonzero(~words.SPACES[block.data])
        first, last = np.searchsorted(solid, found.starts), np.searchsorted(solid, found.ends)
        filled = np.flatnonzero(first < last)
        starts, ends = solid[first[filled]], solid[last[filled] - 1] + 1
        characters = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
        long = characters[ends] - characters[starts] >= min_chars
        at = filled[long]
        spans = words.Pieces(starts[long], ends[long], found.bounds)
        lowered = words.Block(block.first, LOWER_CASE[block.data], block.begins, block.ends)
        text = found.text_of()[at]
        yield block.first + text, at - found.bounds[text], [words.hashes(lowered, spans, seed) for seed in SEEDS]


def long_lines(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    """(hash_a, hash_b, id, text_hash, line) of every line with at least ``min_chars`` characters.

    Two unrelated 64-bit hashes stand for the line's content, so that
    different lines do not meet even among trillions.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, line, hashed in _long_lines(batch.column("text"), min_chars):
                columns = [*(pa.array(h.view(np.int64)) for h in hashed), *(batch.column(c).take(pa.array(text)) for c in ("id", "text_hash"))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(line.astype(np.int32))], ["hash_a", "hash_b", "id", "text_hash", "line"])

    rows = docs.select(F.col(id_col).alias("id"), _text_hash(F.col(text_col)).alias("text_hash"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(extract, f"hash_a bigint, hash_b bigint, id {kind}, text_hash bigint, line int")


def _changes(*columns: pa.Array) -> np.ndarray:
    """For every row, whether it differs from the row before it in any column; the first row does."""
    out = np.zeros(len(columns[0]), dtype=bool)
    out[:1] = True
    for column in columns:
        codes = pc.dictionary_encode(column, null_encoding="encode").indices.to_numpy()
        out[1:] |= codes[1:] != codes[:-1]
    return out


def _stream_repeats(batches: Iterator[pa.RecordBatch], min_documents: int) -> Iterator[pa.RecordBatch]:
    """Streams over sorted lines and yields those to drop, and those that another task has to help decide.

    The rows of one hash are a run, its first document the one that keeps the
    line. Only the runs at both ends of a task's share can continue in another
    task; their rows carry the hash, and ``opens`` counts their documents.
    Between batches it holds the rows of at most ``min_documents`` documents.
    """

    def found(rows: pa.RecordBatch, chosen: np.ndarray, undecided: np.ndarray, opens: np.ndarray) -> pa.RecordBatch:
        at = np.flatnonzero(chosen)
        hidden = pa.array(~undecided[at])
        hashes = [pc.if_else(hidden, None, rows.column(name).take(at)) for name in ("hash_a", "hash_b")]
        plain = [rows.column(name).take(at) for name in ("id", "text_hash", "line")]
        return pa.RecordBatch.from_arrays(
            [*plain, *hashes, pa.array(opens[at].astype(np.int32))], ["id", "text_hash", "line", "hash_a", "hash_b", "opens"]
        )

    # The rows kept of an unfinished run, whether their verdict is out already, and whether it is the task's first run.
    held, settled, opening = None, False, True
    for batch in batches:
        if not batch.num_rows:
            continue
        old = held.num_rows if held else 0
        rows = pa.concat_batches([held, batch]) if held else batch
        new_run = _changes(rows.column("hash_a"), rows.column("hash_b"))
        new_document = _changes(rows.column("id")) | new_run
        starts, run = np.flatnonzero(new_run), np.cumsum(new_run) - 1
        document = np.cumsum(new_document)
        place = document - document[starts][run]
        documents = np.maximum.reduceat(place, starts)[run] + 1
        undecided = (run == 0) & opening
        fresh = np.arange(rows.num_rows) >= (old if settled else 0)
        chosen = fresh & (undecided | ((place > 0) & (documents >= min_documents)))
        if chosen.any():
            yield found(rows, chosen, undecided, new_document)

        opening = opening and len(starts) == 1
        last = run == run[-1]
        settled = opening or bool(documents[-1] >= min_documents)
        if opening:
            last[:-1] = False
        elif settled:
            last &= new_document & (place < min_documents)
            last[-1] = True
        held = rows.take(np.flatnonzero(last))
    if held and not opening:
        everything = np.ones(held.num_rows, dtype=bool)
        yield found(held, everything, everything, _changes(held.column("id")))


def _bitmap(lines: list[int]) -> bytes:
    """Compressed bits, one for each line from the first: 1 if it stays. Lines behind the last bit stay."""
    keep = np.ones((max(lines) // 8 + 1) * 8, dtype=bool)
    keep[lines] = False
    return zlib.compress(np.packbits(keep).tobytes())


@F.arrow_udf(T.BinaryType())
def _keep_bitmap(dropped: pa.Array) -> pa.Array:
    return pa.array([_bitmap(lines) for lines in dropped.to_pylist()], pa.binary())


@F.arrow_udf(T.StringType())
def _kept_lines(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    out = []
    for text, bitmap in zip(texts.to_pylist(), bitmaps.to_pylist(), strict=True):
        if bitmap is not None:
            keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8)).tolist()
            text = "\n".join(compress(text.split("\n"), chain(keep, repeat(1))))
        out.append(text)
    return pa.array(out, pa.string())


def shared_line_bitmaps(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """(id, text_hash, n_dropped, keep) of every document that loses lines; ``keep`` is a compressed bitmap.

    A line is lost if at least ``min_documents`` documents hold it and another
    one has a larger id. Rows that share an id are one document here, and NULL
    ids are one document that comes before all others; such rows are told
    apart by ``text_hash``. An empty table gives an empty result.
    """
    lines = long_lines(docs, id_col, text_col, min_chars)
    order = ["hash_a", "hash_b", F.col("id").desc_nulls_last()]
    shares = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = lines.repartitionByRange(shares, *order).sortWithinPartitions(*order, "text_hash", "line")
    kind = lines.schema["id"].dataType.simpleString()
    found = materialize(
        ordered.mapInArrow(
            lambda batches: _stream_repeats(batches, min_documents),
            f"id {kind}, text_hash bigint, line int, hash_a bigint, hash_b bigint, opens int",
        ),
        "shared-lines",
    )
    undecided = found.where(F.col("hash_a").isNotNull())
    # At most two lines for each task of the step before.
    spread = F.broadcast(
        undecided.groupBy("hash_a", "hash_b")
        .agg(F.sum("opens").alias("documents"), F.max("id").alias("largest"))
        .where(F.col("documents") >= min_documents)
    )
    decided = undecided.join(spread, ["hash_a", "hash_b"]).where(F.col("id").isNull() | (F.col("id") < F.col("largest")))
    dropped = found.where(F.col("hash_a").isNull()).select("id", "text_hash", "line").unionByName(decided.select("id", "text_hash", "line"))
    per_document = dropped.groupBy("id", "text_hash").agg(F.collect_set("line").alias("lines"))
    return per_document.select("id", "text_hash", F.size("lines").cast("bigint").alias("n_dropped"), _keep_bitmap("lines").alias("keep"))


def drop_shared_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
    count_col: str = "n_dropped",
) -> DataFrame:
    """``docs`` without shared lines in ``text_col``, and the number of lines each row lost in ``count_col``.

    The lines left are joined by line feeds; a text that loses them all becomes
    empty. Rows without such lines keep their text as it is, NULL included.
    """
    bitmaps = materialize(shared_line_bitmaps(docs, id_col, text_col, min_chars, min_documents), "line-bitmaps")
    same = docs[id_col].eqNullSafe(bitmaps["id"]) & (_text_hash(docs[text_col]) == bitmaps["text_hash"])
    loses = bitmaps["keep"].isNotNull()
    # Only texts that change are sent to Python.
    text = F.when(loses, _kept_lines(F.when(loses, docs[text_col]), bitmaps["keep"])).otherwise(docs[text_col])
    columns = [text.alias(name) if name == text_col else docs[name] for name in docs.columns if name != count_col]
    return docs.join(bitmaps, same, "left").select(*columns, F.coalesce(bitmaps["n_dropped"], F.lit(0)).cast("bigint").alias(count_col))
