"""Lines shared by documents against a plain count over all lines, on made-up rows."""

import random
import string

import pyarrow as pa

from aeroframe.llm import shared_lines

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def key(line):
    return line.strip("\t\n\v\f\r ").translate(LOWER)


def expected(rows, size=20, documents=3):
    """(id, lines lost, text left) of every row; NULL ids are the smallest."""
    order = {name: (name is not None, name) for name, _ in rows}
    holders = {}
    for name, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(order[name])
    out = []
    for name, text in rows:
        lines = (text or "").split("\n")
        kept = [s for s in lines if len(key(s)) < size or len(holders[key(s)]) < documents or order[name] == max(holders[key(s)])]
        out.append((name, len(lines) - len(kept), text if len(kept) == len(lines) else "\n".join(kept)))
    return sorted(out, key=str)


def check(spark, rows):
    # ``keep`` and ``id`` clash with the operator's own columns.
    table = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id long, text string, keep string, id int")
    out = shared_lines.drop_shared_lines(table)
    assert out.columns == [*table.columns, "n_dropped"]
    got = sorted(((r["doc_id"], r["n_dropped"], r["text"]) for r in out.collect()), key=str)
    assert got == expected(rows)


def test_equals_a_plain_count(spark):
    draw = random.Random(3)
    shared = ["All Rights Reserved Ünder", "all rights reserved ünder", "\t ALL RIGHTS RESERVED ünder \v", "x" * 20, "é" * 19, "é" * 20, "short", "", " "]
    rows = [(i, "\n".join(draw.choices([*shared, f"a line of its own, number {i}"], k=draw.randrange(9)))) for i in range(200)]
    rows += [(500, None), (501, ""), (502, "\n"), (503, "long " * 50_000 + "\n" + "x" * 20)]
    check(spark, rows)


def test_repeated_rows_and_missing_ids(spark):
    line = "a line that many documents hold"
    check(spark, [(None, line), (None, f"{line}\nb"), (1, line), (1, line), (1, f"c\n{line}\n{line}"), (2, f"{line}\n{line}\nd")])
    # Two ids are too few.
    check(spark, [(1, line)] * 5 + [(2, line)])


def test_lines_held_by_everyone_are_decided_across_tasks(spark):
    check(spark, [(i, f"the same line in every document\nnumber {i} says something else") for i in range(3000)])


def test_streaming_gives_the_same_for_any_batches():
    rows = [(1, 1, d, 0, 0) for d in (9, 8)] + [(1, 2, d, 0, i) for d in (9, 7, 7, 5, 4) for i in (0, 1)] + [(3, 0, 2, 0, 0)]
    names = ["hash_a", "hash_b", "id", "text_hash", "line"]
    whole = pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names)

    def found(size):
        batches = [whole.slice(i, size) for i in range(0, whole.num_rows, size)]
        return sorted({(r["id"], r["line"]) for b in shared_lines._stream_repeats(iter(batches), 3) for r in b.to_pylist() if r["hash_a"] is None})

    want = sorted((d, i) for d in (7, 5, 4) for i in (0, 1))
    assert all(found(size) == want for size in range(1, 14))


def test_empty_table(spark):
    table = spark.createDataFrame([], "doc_id long, text string")
    assert shared_lines.drop_shared_lines(table).count() == 0
