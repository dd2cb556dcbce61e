"""Approximate reports within their stated error against exact counts."""

import math

import pytest
from pyspark.sql import functions as F

from aeroframe.plans import network
from aeroframe.sources.tables import AviationTables
from support import data_dir


@pytest.fixture(scope="module")
def tables(spark):
    return AviationTables(spark, data_dir("odd"))


def _within(est, exact, bound):
    return est == exact == 0 or (exact > 0 and abs(est - exact) / exact <= bound)


def test_distinct_destinations_estimates(tables):
    r = tables.route
    exact = {x["airline"]: x["n"] for x in r.groupBy("airline").agg(F.count_distinct("dest_airport").alias("n")).collect()}
    est = {x["airline"]: x["destinations"] for x in network.approx_distinct_destinations(r).collect()}
    assert set(est) == set(exact)
    assert all(_within(est[k], exact[k], 0.15) for k in exact)
    assert sum(_within(est[k], exact[k], 0.10) for k in exact) >= 0.95 * len(exact)


def test_distinct_carriers_per_airport_estimates(tables):
    r = tables.route
    ends = network.endpoint_codes(r, "airline_id")
    exact = {x["code"]: x["n"] for x in ends.groupBy("code").agg(F.count_distinct("airline_id").alias("n")).collect()}
    est = {x["code"]: x["carriers"] for x in network.approx_distinct_carriers_per_airport(r).collect()}
    assert set(est) == set(exact)
    assert all(_within(est[k], exact[k], 0.15) for k in exact)


def test_movement_percentiles_are_near_rank(tables):
    values = sorted(x["movements"] for x in network.airport_movements(tables.route).collect())
    n = len(values)
    out = {x["p"]: x["movements"] for x in network.approx_movement_percentiles(tables.route).collect()}
    assert sorted(out) == [0.5, 0.9, 0.99]
    for p, v in out.items():
        target = math.ceil(p * n)
        positions = [i + 1 for i, x in enumerate(values) if x == v]
        assert positions and min(abs(i - target) for i in positions) <= 0.01 * n


def test_sample_does_not_depend_on_file_splits(spark, tables, scratch_dir):
    tables.raw_route.repartition(6).write.parquet(f"{scratch_dir}/route")
    before, found = spark.conf.get("spark.sql.files.maxPartitionBytes"), []
    for size in ("20000", "10000000"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        found.append(sorted(network.route_sample(spark.read.parquet(f"{scratch_dir}/route"), 0.1, 42).collect(), key=repr))
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found[0] == found[1] != []


def test_sample_is_repeatable_and_sized(tables):
    raw = tables.raw_route
    n = raw.count()
    a = network.route_sample(raw, 0.01, 7)
    b = network.route_sample(raw, 0.01, 7)
    rows_a = sorted(a.collect(), key=repr)
    assert rows_a == sorted(b.collect(), key=repr)
    k = len(rows_a)
    assert abs(k - 0.01 * n) <= 5 * math.sqrt(n * 0.01 * 0.99)
    share_in = raw.where(F.col("src_airport") == "QHX").count() / n
    share_out = sum(1 for r in rows_a if r["src_airport"] == "QHX") / k
    assert abs(share_in - share_out) <= 0.03


def test_distinct_estimates_on_every_scale(spark):
    for sf in ("sf0.001", "sf0.01", "sf0.1"):
        r = AviationTables(spark, data_dir(sf)).route
        exact = {x["airline"]: x["n"] for x in r.groupBy("airline").agg(F.count_distinct("dest_airport").alias("n")).collect()}
        est = {x["airline"]: x["destinations"] for x in network.approx_distinct_destinations(r).collect()}
        assert all(_within(est[k], exact[k], 0.15) for k in exact), sf
        assert sum(_within(est[k], exact[k], 0.10) for k in exact) >= 0.95 * len(exact), sf
        ends = network.endpoint_codes(r, "airline_id")
        exact = {x["code"]: x["n"] for x in ends.groupBy("code").agg(F.count_distinct("airline_id").alias("n")).collect()}
        est = {x["code"]: x["carriers"] for x in network.approx_distinct_carriers_per_airport(r).collect()}
        assert all(_within(est[k], exact[k], 0.15) for k in exact), sf
        assert sum(_within(est[k], exact[k], 0.10) for k in exact) >= 0.95 * len(exact), sf


def test_long_haul_outliers_against_exact_quantiles(tables):
    import numpy as np

    from aeroframe.plans import geography

    rows = network.route_lengths_km(tables.route, tables.airport).where("airline_id IS NOT NULL").collect()
    by_carrier = {}
    for r in rows:
        by_carrier.setdefault(r["airline_id"], []).append(r["distance_km"])
    got = geography.long_haul_outliers(tables.route, tables.airport, quantile=0.99, factor=1.0).collect()
    lo = {k: np.quantile(v, 0.989, method="inverted_cdf") for k, v in by_carrier.items()}
    hi = {k: np.quantile(v, 0.991, method="inverted_cdf") for k, v in by_carrier.items()}
    assert got
    assert all(r["distance_km"] > lo[r["airline_id"]] for r in got)
    must = sum(1 for r in rows if r["distance_km"] > hi[r["airline_id"]])
    assert len(got) >= must
