"""Record blocks, lines and fields of exported text files."""

import pytest
from pyspark.errors import SparkRuntimeException

from aeroframe.operators.blocks import extract_marked_blocks, split_lines
from aeroframe.plans.dumps import block_fields

CASES = [
    ("x\nBEGIN a\n1\nEND\ny", ["BEGIN a", "1"]),
    ("BEGIN a\n1\nEND\nBEGIN b\n2\nEND", ["BEGIN b", "2"]),
    ("BEGIN a\nBEGIN b\n1\nEND", ["BEGIN a", "BEGIN b", "1"]),
    ("END\nBEGIN a\n1", ["BEGIN a", "1"]),
    ("x\ny", []),
    ("BEGIN a\r\n \t1 \t\r\nEND \t\r\nz\n", ["BEGIN a", "1"]),
    (" BEGIN a\nBEGIN b\nEND", ["BEGIN b"]),
    ("", []),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "id long, text string")


def test_last_block_lines(docs):
    out = extract_marked_blocks(docs, "id", "text", "BEGIN", "END").collect()
    by_doc = {}
    for r in sorted(out, key=lambda r: (r["id"], r["line_no"])):
        by_doc.setdefault(r["id"], []).append(r["value"])
    for i, (_, expected) in enumerate(CASES):
        assert by_doc.get(i, []) == expected, i


def test_all_blocks_are_numbered_in_file_order(docs):
    out = extract_marked_blocks(docs, "id", "text", "BEGIN", "END", which="all").where("id = 1").collect()
    assert sorted((r["block_no"], r["line_no"], r["value"]) for r in out) == [
        (1, 1, "BEGIN a"), (1, 2, "1"), (2, 4, "BEGIN b"), (2, 5, "2")
    ]


def test_end_marker_must_not_start_like_start_marker(docs):
    with pytest.raises(ValueError):
        extract_marked_blocks(docs, "id", "text", "data", "data end")


def test_lines_drop_only_crlf_and_a_final_empty_piece(spark):
    df = spark.createDataFrame([(1, "a\r\nb \t\n\nc\r"), (2, "x\n"), (3, "")], "id long, text string")
    out = sorted((r["id"], r["line_no"], r["value"]) for r in split_lines(df, "id", "text").collect())
    assert out == [(1, 1, "a"), (1, 2, "b \t"), (1, 3, ""), (1, 4, "c\r"), (2, 1, "x")]


def test_fields_are_first_five_comma_pieces(spark):
    df = spark.createDataFrame(
        [(1, 1, "data"), (1, 2, "A,B,,D,E,F,G"), (1, 3, "A,B")], "dump_id long, line_no int, value string"
    )
    out = sorted(tuple(r) for r in block_fields(df).collect())
    assert out == [
        (1, 1, "data", None, None, None, None),
        (1, 2, "A", "B", "", "D", "E"),
        (1, 3, "A", "B", None, None, None),
    ]


def test_dump_files_are_read_whole_and_keyed_by_index(spark, scratch_dir):
    import os

    from aeroframe.plans.dumps import marked_block_fields, read_dump_files

    root = os.path.join(scratch_dir, "exports")
    # Made-up export files in nested folders, two of them with the same name; one has no block.
    files = {
        "2019/a.txt": "# note\ndata\nAL,AAA,BBB,0,P1\r\n#--------------------\n",
        "2020/b.txt": "no block here\n",
        "2020/a.txt": "data\nx\n",
        "2020 + 1/100 % über.txt": "data\ny\n",
    }
    for rel, text in files.items():
        os.makedirs(os.path.dirname(os.path.join(root, rel)), exist_ok=True)
        with open(os.path.join(root, rel), "w", newline="") as fh:
            fh.write(text)
    index = spark.createDataFrame(list(enumerate(files)), "dump_id long, path string")
    docs = read_dump_files(spark, root, index)
    assert sorted((r["dump_id"], r["text"]) for r in docs.collect()) == list(enumerate(files.values()))
    fields = sorted(tuple(r) for r in marked_block_fields(docs).where("dump_id = 0").collect())
    assert fields == [(0, 2, "data", None, None, None, None), (0, 3, "AL", "AAA", "BBB", "0", "P1")]
    with pytest.raises(SparkRuntimeException, match="missing from the index: 2020/a.txt"):
        read_dump_files(spark, root, index.where("dump_id != 2")).collect()


def _python_blocks(text, start="data", end="#" + "-" * 20):
    """Line-by-line state machine: every block as a list of (line_no, trimmed value)."""
    pieces = text.replace("\r\n", "\n").split("\n")
    if pieces and pieces[-1] == "":
        pieces = pieces[:-1]
    blocks, current = [], None
    for no, line in enumerate(pieces, start=1):
        if current is None:
            if line.startswith(start):
                current = [(no, line.strip(" \t\r"))]
        elif line.rstrip(" \t\r\x0b\x0c") == end:
            blocks.append(current)
            current = None
        else:
            current.append((no, line.strip(" \t\r")))
    if current is not None:
        blocks.append(current)
    return blocks


def test_fold_matches_a_line_by_line_scan_on_random_texts(spark):
    import random

    rng = random.Random(11)
    # Made-up export lines: markers with and without padding, lookalikes, blanks and records.
    tokens = ["data", "data 2", " data", "Data", "#--------------------", "#-------------------- \t", "#-------------------",
              "AL,AAA,BBB,0,P1", " x ,y\t", "", "\t", "# note", "datum"]
    docs = []
    for i in range(600):
        lines = [rng.choice(tokens) for _ in range(rng.randint(0, 12))]
        sep = rng.choice(["\n", "\r\n"])
        text = sep.join(lines) + (sep if rng.random() < 0.5 else "")
        docs.append((i, text))
    df = spark.createDataFrame(docs, "id long, text string")
    got_all = {}
    for r in extract_marked_blocks(df, "id", "text", which="all").collect():
        got_all.setdefault(r["id"], {}).setdefault(r["block_no"], []).append((r["line_no"], r["value"]))
    got_last = {}
    for r in extract_marked_blocks(df, "id", "text", which="last").collect():
        got_last.setdefault(r["id"], []).append((r["line_no"], r["value"]))
    for i, text in docs:
        want = _python_blocks(text)
        got = [sorted(got_all[i][b]) for b in sorted(got_all.get(i, {}))]
        assert got == want, (i, text)
        assert sorted(got_last.get(i, [])) == (want[-1] if want else []), (i, text)
