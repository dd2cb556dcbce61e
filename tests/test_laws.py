"""Laws that tie reports together, checked on the dirtiest tables."""

import pytest
from pyspark.sql import functions as F

from aeroframe.operators.tables import drop_duplicate_rows
from aeroframe.plans import carriers, network
from aeroframe.sources.tables import AviationTables
from support import data_dir


@pytest.fixture(scope="module")
def t(spark):
    return AviationTables(spark, data_dir("odd"))


def test_movements_sum_to_twice_the_routes(t):
    total = network.airport_movements(t.route).agg(F.sum("movements")).first()[0]
    assert total == 2 * t.route.count()


def test_union_of_endpoint_counts_sums_to_movements(t):
    by_code = network.endpoint_counts_union(t.raw_route).groupBy("code").agg(F.sum("n").alias("m"))
    moves = network.airport_movements(t.route)
    diff = by_code.join(moves, "code", "full").where(F.col("m").isNull() | F.col("movements").isNull() | (F.col("m") != F.col("movements")))
    assert diff.count() == 0


def test_active_countries_are_a_subset(t):
    active = carriers.countries_with_active_airline_and_airport(t.airline, t.airport)
    all_ = carriers.countries_with_airline_and_airport(t.airline, t.airport)
    assert active.exceptAll(all_).count() == 0


def test_pairs_per_country_sum_to_pairing_rows(t):
    pairs = carriers.airline_airport_pairs_per_country(t.raw_airline, t.raw_airport).agg(F.sum("pairs")).first()[0]
    assert pairs == carriers.airline_airports_by_country(t.raw_airline, t.raw_airport).count()


def test_distinct_routes_cover_every_row(t):
    d = drop_duplicate_rows(t.raw_route)
    assert d.count() == t.raw_route.distinct().count() < t.raw_route.count()
    assert t.raw_route.subtract(d).count() == 0


def test_unresolved_and_resolved_rows_partition_the_routes(t):
    bad = network.unresolved_route_endpoints(t.route, t.airport).count()
    ids = t.airport.select("airport_id")
    good = (
        t.route.join(ids.withColumnRenamed("airport_id", "src_airport_id"), "src_airport_id", "left_semi")
        .join(ids.withColumnRenamed("airport_id", "dest_airport_id"), "dest_airport_id", "left_semi")
        .count()
    )
    assert bad + good == t.route.count()


def test_traffic_profile_counts_every_resolved_end(t):
    prof = network.airport_traffic_profile(t.route, t.airport)
    total = prof.agg(F.sum("movements")).first()[0]
    ids = t.airport.select("airport_id")
    src = t.route.join(ids.withColumnRenamed("airport_id", "src_airport_id"), "src_airport_id", "left_semi").count()
    dst = t.route.join(ids.withColumnRenamed("airport_id", "dest_airport_id"), "dest_airport_id", "left_semi").count()
    assert total == src + dst
    assert prof.count() == t.airport.count()
