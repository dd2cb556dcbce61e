"""What the aircraft listed for a route can do: seats offered, capacity flown, range.

A route lists aircraft codes, and a code can stand for several types. The same
lists return on very many routes, so each different list is looked up once and
the routes are counted per list before they meet the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroframe.plans.network import route_lengths_km


def equipment_facts(route: DataFrame, plane: DataFrame, plane_specs: DataFrame) -> DataFrame:
    """(equipment, seats, max_range_km) of every list of aircraft codes in ``route``.

    The types are those with one of the listed codes, each once. ``seats`` is
    their mean number of seats and ``max_range_km`` the longest range; types
    without a figure are left out of it, and it is NULL if none is left.
    """
    lists = route.select("equipment").where(F.col("equipment").isNotNull()).distinct()
    codes = F.array_distinct(F.filter(F.split("equipment", " ", -1), lambda code: code != ""))
    types = plane.select(F.col("iata").alias("code"), "name").distinct()
    specs = plane_specs.select("name", "seats", "range_km")
    listed = lists.select("equipment", F.explode(codes).alias("code")).join(types, "code").join(specs, "name")
    return listed.groupBy("equipment").agg(F.avg("seats").alias("seats"), F.max("range_km").alias("max_range_km"))


def _flown_by_seller(route: DataFrame) -> DataFrame:
    """The rows that are no codeshares, which another carrier flies."""
    return route.where(F.col("codeshare").isNull() | (F.col("codeshare") != "Y"))


def _total(amount: Column) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0.0))


def airport_seat_capacity(route: DataFrame, plane: DataFrame, plane_specs: DataFrame) -> DataFrame:
    """Per airport code: seats departing and arriving, and the route rows of unknown capacity that touch it.

    Codeshares are left out. A route from an airport to itself counts at both
    ends, but as one row of unknown capacity.
    """

    def end(code: str, departures: int, arrivals: int) -> Column:
        return F.struct(F.col(code).alias("code"), F.lit(departures).alias("departures"), F.lit(arrivals).alias("arrivals"))

    flown = _flown_by_seller(route)
    both = F.array(end("src_airport", 1, 0), end("dest_airport", 0, 1))
    ends = F.when(F.col("src_airport") == F.col("dest_airport"), F.array(end("src_airport", 1, 1))).otherwise(both)
    counts = (
        flown.select("equipment", F.explode(ends).alias("end"))
        .where(F.col("end.code").isNotNull())
        .groupBy(F.col("end.code").alias("code"), "equipment")
        .agg(F.sum("end.departures").alias("departures"), F.sum("end.arrivals").alias("arrivals"), F.count(F.lit(1)).alias("rows"))
    )
    weighed = counts.join(equipment_facts(flown, plane, plane_specs), "equipment", "left")
    return weighed.groupBy("code").agg(
        _total(F.col("departures") * F.col("seats")).alias("seats_out"),
        _total(F.col("arrivals") * F.col("seats")).alias("seats_in"),
        F.sum(F.when(F.col("seats").isNull(), F.col("rows")).otherwise(0)).cast("bigint").alias("unknown_rows"),
    )


def routes_beyond_aircraft_range(route: DataFrame, airport: DataFrame, plane: DataFrame, plane_specs: DataFrame) -> DataFrame:
    """Non-stop route rows longer than the range of every aircraft type listed for them.

    They point at a wrong end or wrong equipment. Rows without a known length
    or range are left out; repeats and codeshares are kept.
    """
    direct = route.where((F.col("stops") == 0) & F.col("equipment").isNotNull())
    ranges = equipment_facts(direct, plane, plane_specs).where(F.col("max_range_km").isNotNull())
    lengths = route_lengths_km(direct, airport, keep=["airline_id", "equipment"])
    return lengths.join(ranges, "equipment").where(F.col("distance_km") > F.col("max_range_km")).select(
        "airline_id", "src_airport_id", "dest_airport_id", "equipment", "distance_km", "max_range_km"
    )


def carrier_seat_kilometres(snapshots: DataFrame, airport: DataFrame, plane: DataFrame, plane_specs: DataFrame) -> DataFrame:
    """Per snapshot and carrier: rows flown, seats times kilometres, rows where they are unknown, and the figure a year before.

    Codeshares and rows without a carrier id are left out. Rows are counted per
    carrier, pair and equipment first, so lengths and seats are looked up once
    for each of them.
    """
    flown = _flown_by_seller(snapshots).where(F.col("airline_id").isNotNull())
    leg = ["src_airport_id", "dest_airport_id"]
    counts = flown.groupBy("snapshot_date", "airline_id", *leg, "equipment").agg(F.count(F.lit(1)).alias("rows"))
    lengths = route_lengths_km(flown.select(*leg).distinct(), airport, keep=[])
    weighed = counts.join(lengths, leg, "left").join(equipment_facts(flown, plane, plane_specs), "equipment", "left")
    seat_km = F.col("seats") * F.col("distance_km")
    totals = weighed.groupBy("snapshot_date", "airline_id").agg(
        F.sum("rows").alias("routes"),
        _total(F.col("rows") * seat_km).alias("seat_km"),
        F.sum(F.when(seat_km.isNull(), F.col("rows")).otherwise(0)).cast("bigint").alias("unknown_rows"),
    )
    next_year = F.add_months("snapshot_date", 12)
    # The 29th of February has no counterpart in the year after.
    before = totals.where(F.dayofmonth(next_year) == F.dayofmonth("snapshot_date")).select(
        next_year.alias("snapshot_date"), "airline_id", F.col("seat_km").alias("year_before")
    )
    return totals.join(before, ["snapshot_date", "airline_id"], "left")
