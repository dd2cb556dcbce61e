"""Reports that place routes on the map: lengths per carrier, reach per country, hub share.

Distances are summed as whole metres (64-bit integers) so totals do not
depend on the order in which partitions are added up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroframe.operators.nearest import nearest_on_sphere
from aeroframe.operators.tables import materialize, numbered_first_n
from aeroframe.plans.network import airport_movements, route_lengths_km


def carrier_route_lengths(route: DataFrame, airport: DataFrame) -> DataFrame:
    """Per carrier id: route rows with both ends located, their total and mean great-circle length in km."""
    lengths = route_lengths_km(route, airport).where(F.col("airline_id").isNotNull())
    metres = F.round(F.col("distance_km") * 1000).cast("bigint")
    per_carrier = lengths.groupBy("airline_id").agg(F.count(F.lit(1)).alias("routes"), F.sum(metres).alias("_m"))
    return per_carrier.select(
        "airline_id",
        "routes",
        (F.col("_m") / F.lit(1000.0)).alias("total_km"),
        (F.col("_m") / F.lit(1000.0) / F.col("routes")).alias("mean_km"),
    )


def country_connectivity(route: DataFrame, airport: DataFrame) -> DataFrame:
    """Per source country: other countries reached directly, route rows, and international route rows.

    Routes are reduced to (source id, destination id) counts before the
    airport lookups, so hub airports do not skew the joins.
    """
    legs = (
        route.where(F.col("src_airport_id").isNotNull() & F.col("dest_airport_id").isNotNull())
        .groupBy("src_airport_id", "dest_airport_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    countries = airport.where(F.col("country").isNotNull()).select("airport_id", "country")
    src = countries.select(F.col("airport_id").alias("src_airport_id"), F.col("country"))
    dest = countries.select(F.col("airport_id").alias("dest_airport_id"), F.col("country").alias("dest_country"))
    located = legs.join(src, "src_airport_id").join(dest, "dest_airport_id")
    abroad = F.col("dest_country") != F.col("country")
    return located.groupBy("country").agg(
        F.count_distinct(F.when(abroad, F.col("dest_country"))).alias("countries_reached"),
        F.sum("n").cast("bigint").alias("routes"),
        F.sum(F.when(abroad, F.col("n")).otherwise(F.lit(0))).cast("bigint").alias("international_routes"),
    )


def hub_concentration(route: DataFrame, ks: Sequence[int] = (1, 5, 24)) -> DataFrame:
    """Share of route rows touching the k busiest codes (movements, ties broken by code), per k.

    The top codes are at most max(ks) rows; they are stored once and
    broadcast to both end lookups, and each route row is labelled with the
    better rank of its two ends and counted once.
    """
    top_n = max(ks)
    top = numbered_first_n(airport_movements(route), [F.col("movements").desc(), F.col("code")], top_n)
    ranks = materialize(top.select("code", "position"), "hub-ranks")
    src = F.broadcast(ranks.select(F.col("code").alias("src_airport"), F.col("position").alias("_ps")))
    dest = F.broadcast(ranks.select(F.col("code").alias("dest_airport"), F.col("position").alias("_pd")))
    labelled = (
        route.select("src_airport", "dest_airport")
        .join(src, "src_airport", "left")
        .join(dest, "dest_airport", "left")
        .select(F.least("_ps", "_pd").alias("best"))
    )
    per_rank = labelled.groupBy("best").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n")
    out = per_rank.agg(
        *[F.sum(F.when(F.col("best") <= k, F.col("n")).otherwise(0)).alias(f"k{k}") for k in ks],
        total.alias("_total"),
    )
    stacked = ", ".join(f"{k}, k{k}" for k in ks)
    return out.select(F.expr(f"stack({len(ks)}, {stacked}) AS (k, routes_touching)"), "_total").select(
        F.col("k").cast("int").alias("k"),
        F.col("routes_touching").cast("bigint").alias("routes_touching"),
        (F.col("routes_touching") / F.col("_total")).alias("share"),
    )


def airport_timezone_conflicts(airport: DataFrame) -> DataFrame:
    """Airports whose UTC offset differs from the usual offset of their time-zone name.

    The usual offset of a zone is its most common offset among airports with
    both fields present, ties broken by the smaller offset. Zone counts are a
    partial aggregation per (zone, offset) followed by a ``max_by`` per zone,
    so a zone shared by many airports is never gathered in one task.
    """
    located = airport.where(F.col("tz_name").isNotNull() & F.col("utc_offset").isNotNull())
    per_offset = located.groupBy("tz_name", "utc_offset").agg(F.count(F.lit(1)).alias("n"))
    usual = per_offset.groupBy("tz_name").agg(
        F.max_by(F.col("utc_offset"), F.struct(F.col("n"), -F.col("utc_offset"))).alias("zone_offset"),
        F.sum("n").alias("zone_airports"),
    )
    joined = located.join(usual, "tz_name", "inner").where(F.col("utc_offset") != F.col("zone_offset"))
    return joined.select(
        "airport_id", "name", "tz_name", "utc_offset", "zone_offset", F.col("zone_airports").cast("bigint").alias("zone_airports")
    )


def carrier_shared_routes(route: DataFrame) -> DataFrame:
    """Per carrier id: directed pairs served, pairs also served by another carrier, and the most competitors on one pair.

    Carriers per pair are counted once on the distinct (carrier, pair) table
    and joined back by pair; carriers are never paired with each other.
    """
    served = (
        route.where(F.col("airline_id").isNotNull())
        .select("airline_id", "src_airport", "dest_airport")
        .distinct()
    )
    per_pair = served.groupBy("src_airport", "dest_airport").agg(F.count(F.lit(1)).alias("_carriers"))
    pair = [served[c].eqNullSafe(per_pair[c]) for c in ("src_airport", "dest_airport")]
    joined = served.join(per_pair, pair, "inner").select(served["airline_id"], (F.col("_carriers") - 1).alias("_others"))
    return joined.groupBy("airline_id").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(F.col("_others") > 0).alias("shared_pairs"),
        F.max("_others").cast("bigint").alias("max_competitors"),
    )


def dst_rule_mismatch(airport: DataFrame) -> DataFrame:
    """Airports whose daylight-saving code differs from the usual code of their time-zone name.

    The usual code of a zone is its most common code among airports with
    both fields present, ties broken by the smaller code; computed like the
    usual offset in ``airport_timezone_conflicts``.
    """
    located = airport.where(F.col("tz_name").isNotNull() & F.col("dst").isNotNull())
    per_code = located.groupBy("tz_name", "dst").agg(F.count(F.lit(1)).alias("n"))
    usual = per_code.groupBy("tz_name").agg(
        F.min_by(F.col("dst"), F.struct(-F.col("n"), F.col("dst"))).alias("zone_dst"),
    )
    joined = located.join(usual, "tz_name", "inner").where(F.col("dst") != F.col("zone_dst"))
    return joined.select("airport_id", "name", "tz_name", "dst", "zone_dst")


def long_haul_outliers(route: DataFrame, airport: DataFrame, quantile: float = 0.99, factor: float = 1.0, accuracy: int = 10000) -> DataFrame:
    """Route rows longer than ``factor`` times their carrier's ``quantile`` route length.

    The per-carrier quantile is approximate (``percentile_approx`` keeps a
    bounded summary per carrier, so a carrier with a large share of all rows
    never gathers its lengths in one buffer); it is within 1/``accuracy`` of
    the exact rank. Rows with a NULL carrier id are left out.
    """
    lengths = route_lengths_km(route, airport).where(F.col("airline_id").isNotNull())
    cut = lengths.groupBy("airline_id").agg(F.percentile_approx("distance_km", quantile, accuracy).alias("carrier_p"))
    joined = lengths.join(cut, "airline_id", "inner").where(F.col("distance_km") > F.lit(factor) * F.col("carrier_p"))
    return joined.select("airline", "airline_id", "src_airport_id", "dest_airport_id", "distance_km", "carrier_p")


def carrier_hub_dependence(route: DataFrame) -> DataFrame:
    """Per carrier id: its busiest airport code, and how many of its route rows touch it.

    The busiest airport of a carrier has the most of its movements
    (departures plus arrivals, a self-loop counting twice), ties broken by
    the smaller code. Routes are reduced once to totals per carrier and code,
    and a carrier's totals to partial results before they meet, so no step
    gathers a carrier's routes in one task.
    """

    def end(code: str, movements: int, rows: int) -> Column:
        return F.struct(F.col(code).alias("code"), F.lit(movements).alias("movements"), F.lit(rows).alias("rows"))

    both = F.array(end("src_airport", 1, 1), end("dest_airport", 1, 0))
    ends = F.when(F.col("src_airport") == F.col("dest_airport"), F.array(end("src_airport", 2, 1))).otherwise(both)
    per_code = (
        route.where(F.col("airline_id").isNotNull())
        .select("airline_id", F.explode(ends).alias("end"))
        .groupBy("airline_id", F.col("end.code").alias("hub"))
        .agg(F.sum("end.movements").alias("hub_movements"), F.count(F.lit(1)).alias("hub_routes"), F.sum("end.rows").alias("rows"))
    )
    order = F.when(F.col("hub").isNotNull(), F.struct(-F.col("hub_movements"), F.col("hub")))
    out = (
        per_code.groupBy("airline_id")
        .agg(F.min_by(F.struct("hub", "hub_movements", "hub_routes"), order).alias("top"), F.sum("rows").alias("routes"))
        .where(F.col("top").isNotNull())
        .select("airline_id", "top.*", "routes")
    )
    return out.select(
        "airline_id", "hub", F.col("hub_movements").cast("bigint").alias("hub_movements"), "routes", "hub_routes",
        (F.col("hub_routes") / F.col("routes")).alias("hub_share"),
    )


def nearest_alternate_airport(airport: DataFrame) -> DataFrame:
    """(airport_id, alternate_id, distance_km): the nearest other airport of each, to divert to.

    Only records of type ``airport`` with coordinates take part; ties go to the smaller id.
    """
    usable = airport.where(F.col("type") == "airport").select(F.col("airport_id").alias("id"), "latitude", "longitude")
    return nearest_on_sphere(usable).select(F.col("id").alias("airport_id"), F.col("other_id").alias("alternate_id"), "distance_km")
