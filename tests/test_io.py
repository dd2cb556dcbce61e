"""Round trips through the source-file readers and the sinks."""

import os

import pytest
from pyspark.errors import AnalysisException

from aeroframe.sources import ingest
from aeroframe.sources.readers import read_airlines, read_csv_header, read_csv_positional, read_planes
from aeroframe.sources.schemas import AIRLINE_RAW_SCHEMA, PLANE_SCHEMA
from aeroframe.sources.writers import write_csv, write_parquet, write_text

# Made-up carrier rows with the awkward cells a CSV round trip must survive.
AWKWARD = [
    ("1", "  Padded  ", "\\N", "", None, "null", "Ærø, \"Quoted\"", "Y"),
    ("2", "Plain", "X N", "-", "N/A", "", "  ", None),
]


def test_headerless_csv_round_trip_keeps_empty_and_null_apart(spark, scratch_dir):
    df = spark.createDataFrame(AWKWARD, AIRLINE_RAW_SCHEMA)
    path = os.path.join(scratch_dir, "airline")
    write_csv(df, path)
    back = read_airlines(spark, path, raw=True)
    assert sorted(back.collect()) == sorted(df.collect())
    clean = {r["airline_id"]: r for r in read_airlines(spark, path).collect()}
    assert clean[1]["alias"] is None and clean[1]["iata"] == "" and clean[1]["icao"] is None
    assert clean[1]["name"] == "  Padded  " and clean[1]["country"] == 'Ærø, "Quoted"'


def test_ingest_output_is_stable_when_run_again(spark, scratch_dir):
    df = spark.createDataFrame(AWKWARD, AIRLINE_RAW_SCHEMA)
    src = os.path.join(scratch_dir, "src")
    write_csv(df, src)
    first = ingest.ingest_airlines(spark, src, os.path.join(scratch_dir, "out1"))
    again_src = os.path.join(scratch_dir, "src2")
    write_csv(first.selectExpr(*[f"CAST({c} AS STRING) AS {c}" for c in first.columns]), again_src)
    second = ingest.ingest_airlines(spark, again_src, os.path.join(scratch_dir, "out2"))
    assert sorted(second.collect()) == sorted(first.collect())


def test_header_csv_reads_names_and_text(spark, scratch_dir):
    df = spark.createDataFrame(AWKWARD, AIRLINE_RAW_SCHEMA)
    path = os.path.join(scratch_dir, "hdr")
    write_csv(df, path, header=True, null_as="\\N", empty_as="")
    back = {r["airline_id"]: r for r in read_csv_header(spark, path).collect()}
    assert back["1"]["icao"] == "\\N" and back["1"]["iata"] is None
    assert back["1"]["name"] == "  Padded  "


def test_positional_csv_keeps_header_as_data(spark, scratch_dir):
    df = spark.createDataFrame([("A, long", "P1", None)], PLANE_SCHEMA)
    path = os.path.join(scratch_dir, "planes")
    write_csv(df.coalesce(1), path, header=True, null_as="\\N")
    out = sorted(tuple(r) for r in read_csv_positional(spark, path).collect())
    assert out == [("A, long", "P1", "\\N"), ("name", "iata", "icao")]


def test_soh_crlf_plane_file(spark, scratch_dir):
    df = spark.createDataFrame([("Heron 100", "P01", "HR1"), ("Jay", "\\N", "JAY")], PLANE_SCHEMA)
    path = os.path.join(scratch_dir, "soh")
    write_csv(df.coalesce(1), path, header=True, sep="\x01", line_sep="\r\n")
    raw = b"".join(open(os.path.join(path, f), "rb").read() for f in os.listdir(path) if f.startswith("part"))
    assert raw.count(b"\r\n") == 3 and b"\x01" in raw
    out = sorted(tuple(r) for r in read_planes(spark, path).collect())
    assert out == [("Heron 100", "P01", "HR1"), ("Jay", None, "JAY")]


def test_text_lines_write_markers_and_refuse_existing_folder(spark, scratch_dir):
    df = spark.createDataFrame([("a", None, "", 0)], "x string, y string, z string, n int")
    path = os.path.join(scratch_dir, "lines")
    write_text(df, path)
    assert [r["value"] for r in spark.read.text(path).collect()] == ["a,\\N,,0"]
    with pytest.raises(AnalysisException):
        write_text(df, path)


def test_parquet_columns_in_order_and_no_overwrite(spark, scratch_dir):
    df = spark.createDataFrame([(1, "n", "c", 2.5)], "airport_id long, name string, country string, latitude double")
    path = os.path.join(scratch_dir, "cols")
    write_parquet(df, path, ["airport_id", "country"])
    assert spark.read.parquet(path).columns == ["airport_id", "country"]
    with pytest.raises(AnalysisException):
        write_parquet(df, path, ["name"])


def test_text_lines_and_whole_texts(spark, scratch_dir):
    from aeroframe.sources.readers import read_text_lines, read_whole_texts

    os.makedirs(os.path.join(scratch_dir, "docs", "sub"))
    # Made-up export files.
    with open(os.path.join(scratch_dir, "docs", "a.txt"), "w", newline="") as fh:
        fh.write("one\ntwo\n")
    with open(os.path.join(scratch_dir, "docs", "sub", "b.txt"), "w", newline="") as fh:
        fh.write("three\r\nfour")
    lines = sorted(r["value"] for r in read_text_lines(spark, os.path.join(scratch_dir, "docs", "a.txt")).collect())
    assert lines == ["one", "two"]
    whole = {os.path.basename(r["file_path"]): r["text"] for r in read_whole_texts(spark, os.path.join(scratch_dir, "docs")).collect()}
    assert whole == {"a.txt": "one\ntwo\n", "b.txt": "three\r\nfour"}
