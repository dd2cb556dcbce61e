"""Reports stay balanced and small in memory when the tables grow: made-up rows, all in one large group."""

import pytest
from pyspark.sql import functions as F

from aeroframe.operators import tables
from aeroframe.plans import carriers, network


@pytest.fixture(scope="module")
def one_country(spark):
    numbers = spark.range(0, 1200, 1, 1).select(F.col("id").cast("string").alias("n"))
    texts = {c: F.lit("x") for c in ("alias", "iata", "icao", "callsign", "active")}
    carrier = numbers.select(F.col("n").alias("airline_id"), F.col("n").alias("name"), F.lit("Land").alias("country")).withColumns(texts)
    airport = numbers.select(F.col("n").alias("airport_id"), F.concat(F.lit("port "), "n").alias("name"), F.lit("Land").alias("country"))
    return carrier, airport


def assert_pairs_shared_by_tasks(pairs):
    sizes = [row["count"] for row in pairs.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1200 * 1200 and max(sizes) < 1200 * 1200
    assert pairs.select("airline_name", "airport_name").distinct().count() == 1200 * 1200


def test_pairs_of_a_large_country_are_shared_by_tasks(one_country):
    assert_pairs_shared_by_tasks(carriers.airline_airports_by_country(*one_country))


def test_matches_of_a_large_country_are_shared_by_tasks(one_country):
    assert_pairs_shared_by_tasks(carriers.airline_airports_matched(*one_country))


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def route_rows(spark, n: int):
    ids = {c: F.col("id") for c in ("airline_id", "src_airport_id", "dest_airport_id")}
    codes = {c: F.col("id").cast("string") for c in ("src_airport", "dest_airport")}
    return spark.range(n).withColumns(ids | codes | {"stops": F.lit(0)}).drop("id")


def test_flight_details_join_routes_without_a_shuffle(spark, capsys):
    route = route_rows(spark, 100)
    airline = route.select("airline_id", F.lit("carrier").alias("name"))
    airport = route.select(F.col("src_airport").alias("iata"), F.lit("port").alias("name"))
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(threshold, "1")
    try:
        details = network.direct_flight_details(route, airline, airport)
        assert "hashpartitioning" not in plan_of(details, capsys)
        assert details.count() == 100
    finally:
        spark.conf.unset(threshold)


def test_distinct_rows_are_dealt_out_before_they_are_grouped(spark, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 50)
    rows = route_rows(spark, 2000)
    distinct = tables.drop_duplicate_rows(rows.union(rows))
    sizes = [row["count"] for row in distinct.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 2000 and max(sizes) < 100


def test_country_matrix_deals_out_routes_before_they_are_grouped(spark, capsys):
    route = route_rows(spark, 100)
    airport = route.select(F.col("src_airport_id").alias("airport_id"), F.lit("Land").alias("country"))
    matrix = network.country_route_matrix(route, airport)
    below = plan_of(matrix, capsys).split("REPARTITION_BY_NUM")
    assert len(below) == 2 and "HashAggregate" not in below[1].split("BroadcastExchange")[0]
    assert [tuple(row) for row in matrix.collect()] == [("Land", "Land", 100, 100)]
