"""The command-line runner."""

import os

from aeroframe.__main__ import main, reports
from support import data_dir


def test_lists_every_report(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert all(name in out for name in reports())


def test_writes_a_report(spark, scratch_dir):
    out = os.path.join(scratch_dir, "busiest")
    assert main(["busiest_airports", data_dir("sf0.001"), "--output", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 1 and rows[0]["movements"] > 0


def test_runs_caller_sql_over_the_views(spark, scratch_dir):
    out = os.path.join(scratch_dir, "countries")
    query = "SELECT country, COUNT(*) AS n FROM airport GROUP BY country"
    assert main(["sql", data_dir("sf0.001"), "--query", query, "--output", out]) == 0
    total = sum(r["n"] for r in spark.read.parquet(out).collect())
    assert total == spark.read.parquet(os.path.join(data_dir("sf0.001"), "airport.parquet")).count()
