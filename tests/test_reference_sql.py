"""Every report with an exact answer equals its reference SQL run in DuckDB.

The comparison is on the dirtiest tables (nulls, repeated rows, repeated
keys) and on the smallest scale: column names, then rows as multisets.
"""

import inspect

import pytest

from aeroframe import jobs
from aeroframe.plans import has_reference_sql, reference_sql
from support import assert_same_rows, data_dir, duckdb_rows

REPORTS = [
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_") and has_reference_sql(name)
]
# Sums of fractions depend on their order; the others are compared to nine decimals.
DECIMALS = {"airport_seat_capacity": 5, "carrier_seat_kilometres": 2}


def test_most_reports_have_reference_sql():
    assert len(REPORTS) >= 60


@pytest.mark.parametrize("sf", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_reference_sql(spark, name, sf):
    base = data_dir(sf)
    df = getattr(jobs, name)(spark, base)
    cols, ref = duckdb_rows(base, reference_sql(name))
    assert df.columns == cols
    assert_same_rows(df.collect(), ref, DECIMALS.get(name, 9))
