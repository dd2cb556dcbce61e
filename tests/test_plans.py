"""Physical-plan properties: no Python evaluation, no products, pruned scans."""

import contextlib
import inspect
import io
import re

import pytest

from aeroframe import jobs
from aeroframe.plans import network
from support import data_dir

# Reports that write files when called or iterate; their plans are checked elsewhere.
SIDE_EFFECTS = {"ingest_routes", "export_routes_text", "export_columns_parquet", "airport_rank_scores",
                "min_legs_from_hub", "connected_airport_groups", "airline_activity_model"}

REPORTS = [
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in SIDE_EFFECTS
]


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_evaluation_or_cartesian_product(spark, name):
    text = plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} plan has {bad}"


def test_movements_scan_routes_once_with_two_columns(spark):
    text = plan(jobs.airport_movements(spark, data_dir("sf0.001")))
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, re.M)) == 1
    schema = re.search(r"ReadSchema: (struct<[^\n]*>)", text).group(1)
    assert schema == "struct<src_airport:string,dest_airport:string>"


def test_direct_filter_reaches_the_scan(spark):
    text = plan(jobs.direct_routes(spark, data_dir("sf0.001")))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(stops,0\)", text)


def test_top_result_uses_no_single_partition_window(spark):
    for name in ("busiest_airports", "most_popular_routes", "airlines_on_popular_routes"):
        text = plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
        assert "Window" not in text, name


def test_block_extraction_needs_no_shuffle(spark):
    text = plan(jobs.marked_block_lines(spark, data_dir("sf0.001")))
    assert "Exchange" not in text


SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.shuffle.partitions": "32",
}


SKEWED_JOINS = {
    "route_lengths_km": lambda t, r: network.route_lengths_km(r, t.airport),
    "unresolved_route_endpoints": lambda t, r: network.unresolved_route_endpoints(r, t.airport),
    "routes_with_airline": lambda t, r: network.routes_with_airline(r, t.airline),
    "direct_flight_details": lambda t, r: network.direct_flight_details(r, t.airline, t.airport),
}


@pytest.mark.parametrize("name", sorted(SKEWED_JOINS))
def test_hub_rows_are_split_when_dimensions_are_not_broadcast(spark, name):
    from aeroframe.sources.tables import AviationTables

    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    try:
        for k, v in SKEW_CONF.items():
            spark.conf.set(k, v)
        t = AviationTables(spark, data_dir("sf0.1"))
        # Several map tasks, as files with many row groups give; the hub airport's rows then form a skewed partition.
        df = SKEWED_JOINS[name](t, t.route.repartition(8))
        df.collect()
        text = plan(df)
        assert "isFinalPlan=true" in text
        assert "skew=true" in text
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_group_numbering_windows_are_partitioned_by_chunk(spark):
    from aeroframe.operators.tables import number_within_groups
    from aeroframe.sources.tables import AviationTables

    airline = AviationTables(spark, data_dir("sf0.001")).airline
    text = plan(number_within_groups(airline, ["name", "country"], "airline_id"))
    windows = re.findall(r"^\(\d+\) Window\nInput \[\d+\]: \[([^\n]*)\]\nArguments: ([^\n]*)", text, re.M)
    assert len(windows) == 2
    for inputs, arguments in windows:
        partition = re.search(r"\], \[([^\]]*)\], \[", arguments).group(1)
        if "row_number()" in arguments:
            # Rows are numbered inside range chunks, never across a whole group.
            assert "_chunk" in partition
        else:
            # The only window over whole groups runs on the per-chunk counts.
            assert "_n" in inputs and "_chunk" not in partition


def test_group_sizes_split_a_hot_group(spark):
    from pyspark.sql import functions as F

    from aeroframe.operators.tables import with_group_size
    from aeroframe.sources.tables import AviationTables

    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    try:
        for k, v in SKEW_CONF.items():
            spark.conf.set(k, v)
        spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "256")
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
        airport = AviationTables(spark, data_dir("sf0.1")).airport.select("airport_id", "name", "country")
        # Made-up skew: half of the airports moved into one country.
        hot = F.when(F.col("airport_id") % 2 == 0, F.lit("Hotland")).otherwise(F.col("country"))
        df = with_group_size(airport.withColumn("country", hot).repartition(8), "country", "n")
        rows = df.collect()
        hot_rows = [r for r in rows if r["country"] == "Hotland"]
        assert hot_rows and all(r["n"] == sum(1 for x in rows if x["airport_id"] % 2 == 0) for r in hot_rows)
        assert "skew=true" in plan(df)
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
