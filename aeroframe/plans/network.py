"""Route-network reports over normalised routes, carriers and airports.

Design rules followed throughout, because the route table is the large one
and a few hub airports and big carriers hold a large share of it:

* Aggregate before joining. Counts per code, per pair or per carrier are
  computed on the route table first (with map-side partial aggregation, which
  collapses a hot key inside every task before the shuffle), and only the
  small aggregated result meets the dimension tables.
* One scan where one scan suffices: both endpoints are counted by exploding
  ``array(src, dest)`` rather than by two scans and a union.
* No unbounded broadcast of caller tables. Spark's size-checked broadcast (and
  adaptive execution's runtime conversion) decides, or a count of rows where
  every route row needs names (``small_side``); beyond the threshold the join
  stays a sort-merge join whose skewed partitions adaptive execution splits.
* Top results keep ties and are found with a global maximum (a partial
  aggregate) plus a filter, never with a single-partition window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroframe.functions.geo import haversine_km
from aeroframe.functions.text import split_to_array
from aeroframe.operators.tables import materialize, numbered_first_n, small_side, sort_by_measure, spread_rows, top_with_ties
from aeroframe.sources.schemas import AIRPORT_COLUMNS, ROUTE_COLUMNS

# --------------------------------------------------------------------------
# Counts per airport code
# --------------------------------------------------------------------------


def departures_per_airport(route: DataFrame) -> DataFrame:
    """(code, departures): route rows per source code, repeats and codeshares included."""
    return route.groupBy(F.col("src_airport").alias("code")).agg(F.count(F.lit(1)).alias("departures"))


def arrivals_per_airport(route: DataFrame) -> DataFrame:
    """(code, arrivals): route rows per destination code."""
    return route.groupBy(F.col("dest_airport").alias("code")).agg(F.count(F.lit(1)).alias("arrivals"))


def endpoint_codes(route: DataFrame, *extra: str) -> DataFrame:
    """One row per route endpoint: (code, *extra). A self-loop gives two rows."""
    return route.select(F.explode(F.array("src_airport", "dest_airport")).alias("code"), *extra)


def airport_movements(route: DataFrame) -> DataFrame:
    """(code, movements): departures plus arrivals per code, from one scan of the routes."""
    return endpoint_codes(route).groupBy("code").agg(F.count(F.lit(1)).alias("movements"))


def endpoint_counts_union(route: DataFrame) -> DataFrame:
    """(code, n): per-source counts stacked on per-destination counts, repeated rows kept.

    Equal to stacking the two per-end counts with UNION ALL, computed from a
    single scan: each route row yields its source tagged as a departure and
    its destination tagged as an arrival, and the count is per (end, code).
    """
    ends = route.select(
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("end"), F.col("src_airport").alias("code")),
                F.struct(F.lit(1).alias("end"), F.col("dest_airport").alias("code")),
            )
        ).alias("e")
    )
    return ends.groupBy("e.end", "e.code").agg(F.count(F.lit(1)).alias("n")).select("code", "n")


def quietest_airport_codes(route: DataFrame, n: int = 20) -> DataFrame:
    """(position, code, movements): the ``n`` codes with fewest movements, ties broken by code."""
    ranked = numbered_first_n(airport_movements(route), ["movements", "code"], n)
    return ranked.select("position", "code", "movements")


def max_endpoint_codes(route: DataFrame) -> DataFrame:
    """Two rows (side, code): the greatest source code and the greatest destination code.

    One global aggregate computes both maxima in a single scan; the result is
    turned into two rows with ``stack``.
    """
    maxima = route.agg(F.max("src_airport").alias("src"), F.max("dest_airport").alias("dest"))
    return maxima.select(F.expr("stack(2, 'src', src, 'dest', dest) AS (side, code)"))


def _iata_lookup(airport: DataFrame) -> DataFrame:
    return airport.where(F.col("iata").isNotNull())


def lookup_airports(airport: DataFrame, codes: DataFrame, code_col: str = "code") -> DataFrame:
    """Full airport records plus the columns of ``codes``, matched where IATA equals ``code_col``.

    Matching is exact and case-sensitive; an ICAO-coded or unknown code finds
    nothing, and a code shared by several airports yields one row per airport.
    """
    ap = _iata_lookup(airport)
    joined = codes.join(ap, codes[code_col] == ap["iata"], "inner")
    return joined.select(*[ap[c] for c in AIRPORT_COLUMNS], *[codes[c] for c in codes.columns])


def busiest_airports(route: DataFrame, airport: DataFrame) -> DataFrame:
    """Airport records of the codes with the most movements, ties kept, plus ``movements``.

    Ranking comes before the lookup by IATA code, so a winning code that
    matches no airport (an ICAO-coded endpoint) yields no row.
    """
    winners = top_with_ties(airport_movements(route), "movements", reuse=True)
    return lookup_airports(airport, winners).select(*AIRPORT_COLUMNS, "movements")


def single_movement_airports(route: DataFrame, airport: DataFrame) -> DataFrame:
    """Airport records whose IATA code has exactly one departure or arrival."""
    once = airport_movements(route).where(F.col("movements") == 1).select("code")
    return lookup_airports(airport, once).select(*AIRPORT_COLUMNS)


def airports_served_by_iata(airport: DataFrame, route: DataFrame) -> DataFrame:
    """Airports whose IATA code is some route's endpoint; each airport once, no added columns.

    The distinct endpoint codes are found first (partial aggregation), then
    airports are kept by a semi join, which never repeats an airport.
    """
    codes = endpoint_codes(route).distinct()
    ap = _iata_lookup(airport)
    return ap.join(codes, ap["iata"] == codes["code"], "left_semi")


# --------------------------------------------------------------------------
# Counts per carrier
# --------------------------------------------------------------------------


def departures_by_carrier_and_source(route: DataFrame) -> DataFrame:
    """(airline_id, src_airport, departures) for every pair that occurs; NULL ids form one group per source."""
    return route.groupBy("airline_id", "src_airport").agg(F.count(F.lit(1)).alias("departures"))


def frequent_departures_by_id(route: DataFrame, more_than: int = 3) -> DataFrame:
    """(airline_id, src_airport, departures) with more than ``more_than`` route rows, from routes alone."""
    return departures_by_carrier_and_source(route).where(F.col("departures") > more_than)


def _departures_with_name(route: DataFrame, airline: DataFrame, keep) -> DataFrame:
    counts = departures_by_carrier_and_source(route.where(F.col("airline_id").isNotNull()))
    counts = counts.where(keep(F.col("departures")))
    carriers = airline.select("airline_id", F.col("name").alias("airline_name"))
    return counts.join(carriers, "airline_id", "inner").select("src_airport", "airline_id", "airline_name", "departures")


def frequent_departures(route: DataFrame, airline: DataFrame, more_than: int = 3) -> DataFrame:
    """Carriers with more than ``more_than`` route rows out of one airport, with the carrier's name."""
    return _departures_with_name(route, airline, lambda c: c > more_than)


def rare_departures(route: DataFrame, airline: DataFrame, fewer_than: int = 2) -> DataFrame:
    """Carriers with fewer than ``fewer_than`` route rows out of one airport (pairs that occur only)."""
    return _departures_with_name(route, airline, lambda c: c < fewer_than)


def destination_summary(route: DataFrame) -> DataFrame:
    """Per destination: greatest carrier code and route count, largest count first.

    Spark sorts its input to take the maximum of a text, so the routes are
    counted per pair of codes first, which needs no sort.
    """
    counts = route.groupBy("dest_airport", "airline").agg(F.count("dest_airport").alias("n"))
    summary = counts.groupBy("dest_airport").agg(F.max("airline").alias("max_airline"), F.sum("n").alias("routes"))
    return sort_by_measure(summary, "routes")


def airline_summary(route: DataFrame) -> DataFrame:
    """Per carrier code: greatest destination code and non-NULL destination count, largest first; counted as in ``destination_summary``."""
    counts = route.groupBy("airline", "dest_airport").agg(F.count("dest_airport").alias("n"))
    summary = counts.groupBy("airline").agg(F.max("dest_airport").alias("max_dest"), F.sum("n").alias("routes"))
    return sort_by_measure(summary, "routes")


def routes_per_airline(route: DataFrame) -> DataFrame:
    """Per carrier code: route rows with a destination (not distinct), largest first."""
    return sort_by_measure(route.groupBy("airline").agg(F.count("dest_airport").alias("routes")), "routes")


def routes_with_airline(route: DataFrame, airline: DataFrame) -> DataFrame:
    """Each route row with its carrier's details; routes with a missing or unknown carrier id are dropped."""
    carrier_cols = ["name", "alias", "iata", "icao", "callsign", "country", "active"]
    carriers = airline.select("airline_id", *[F.col(c).alias(f"airline_{c}") for c in carrier_cols])
    joined = route.where(F.col("airline_id").isNotNull()).join(carriers, "airline_id", "inner")
    return joined.select(*ROUTE_COLUMNS, *[f"airline_{c}" for c in carrier_cols])


def carrier_route_stats(route: DataFrame) -> DataFrame:
    """Per carrier id: route rows, distinct pairs, distinct airports, direct rows and codeshare rows.

    One pipeline, no branch reads the routes twice: rows are reduced to one
    row per (carrier, source, destination); each pair then yields its two
    ends, the first end carrying the pair's totals; grouping by (carrier,
    code) makes codes distinct; grouping by carrier sums the totals and
    counts the codes. Every step is a partial aggregation, so a big carrier
    is reduced inside each task before it is shuffled.
    """
    per_pair = (
        route.where(F.col("airline_id").isNotNull())
        .groupBy("airline_id", "src_airport", "dest_airport")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("stops") == 0).alias("direct"),
            F.count_if(F.col("codeshare") == "Y").alias("codeshare"),
        )
    )
    whole_pair = (F.col("src_airport").isNotNull() & F.col("dest_airport").isNotNull()).cast("bigint")
    zero = F.lit(0).cast("bigint")
    ends = per_pair.select(
        "airline_id",
        F.explode(
            F.array(
                F.struct(F.col("src_airport").alias("code"), F.col("n"), F.col("direct"), F.col("codeshare"), whole_pair.alias("pairs")),
                F.struct(F.col("dest_airport").alias("code"), zero.alias("n"), zero.alias("direct"), zero.alias("codeshare"), zero.alias("pairs")),
            )
        ).alias("e"),
    ).select("airline_id", "e.*")
    per_code = ends.groupBy("airline_id", "code").agg(
        F.sum("n").alias("n"), F.sum("direct").alias("direct"), F.sum("codeshare").alias("codeshare"), F.sum("pairs").alias("pairs")
    )
    return per_code.groupBy("airline_id").agg(
        F.sum("n").cast("bigint").alias("routes"),
        F.sum("pairs").cast("bigint").alias("pairs"),
        F.count("code").alias("airports"),
        F.sum("direct").cast("bigint").alias("direct_routes"),
        F.sum("codeshare").cast("bigint").alias("codeshare_routes"),
    )


def carrier_network_summary(route: DataFrame, airline: DataFrame) -> DataFrame:
    """Per carrier with routes: route rows, distinct pairs, airports served, direct and codeshare rows."""
    stats = carrier_route_stats(route)
    named = stats.join(airline.select("airline_id", "name"), "airline_id", "inner")
    return named.select("airline_id", "name", "routes", "pairs", "airports", "direct_routes", "codeshare_routes")


# --------------------------------------------------------------------------
# Directed airport pairs
# --------------------------------------------------------------------------


def pair_counts(route: DataFrame) -> DataFrame:
    """(src_airport, dest_airport, trips): route rows per directed pair."""
    return route.groupBy("src_airport", "dest_airport").agg(F.count(F.lit(1)).alias("trips"))


def competing_carriers_per_pair(route: DataFrame) -> DataFrame:
    """Per directed pair: route rows and distinct non-NULL carrier ids."""
    return route.groupBy("src_airport", "dest_airport").agg(
        F.count(F.lit(1)).alias("routes"), F.count_distinct("airline_id").alias("carriers")
    )


def most_popular_routes(route: DataFrame, airport: DataFrame) -> DataFrame:
    """Directed pairs with the most route rows, ties kept, with name, code and id of each end.

    Ends are looked up by IATA code with left joins, so a winning pair is
    never lost when an end has no airport record.
    """
    winners = top_with_ties(pair_counts(route), "trips", reuse=True)
    ap = _iata_lookup(airport)
    src = ap.select(F.col("iata").alias("_s_iata"), F.col("name").alias("src_airport_name"), F.col("airport_id").alias("src_airport_id"))
    dest = ap.select(F.col("iata").alias("_d_iata"), F.col("name").alias("dest_airport_name"), F.col("airport_id").alias("dest_airport_id"))
    joined = winners.join(src, winners["src_airport"] == src["_s_iata"], "left").join(
        dest, winners["dest_airport"] == dest["_d_iata"], "left"
    )
    return joined.select(
        "src_airport_name", "src_airport", "src_airport_id", "dest_airport_name", "dest_airport", "dest_airport_id", "trips"
    )


def airlines_on_popular_routes(route: DataFrame, airline: DataFrame) -> DataFrame:
    """Distinct (pair, carrier code, carrier id) on the most popular pairs, with the carrier's name.

    A single route scan feeds every step: routes are reduced to one row per
    (pair, carrier code, carrier id) with its row count and that table is
    stored once; pair totals, the winners and the carriers on them all come
    from it.
    """
    keys = ["src_airport", "dest_airport", "airline", "airline_id"]
    per_carrier = materialize(route.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")))
    totals = per_carrier.groupBy("src_airport", "dest_airport").agg(F.sum("n").alias("trips"))
    winners = top_with_ties(totals, "trips").select("src_airport", "dest_airport")
    pair = [per_carrier[c].eqNullSafe(winners[c]) for c in ("src_airport", "dest_airport")]
    on_winners = per_carrier.join(winners, pair, "left_semi").select(*keys)
    names = airline.select("airline_id", F.col("name").alias("airline_name"))
    return on_winners.join(names, "airline_id", "left").select(*keys, "airline_name")


def round_trip_pairs(route: DataFrame) -> DataFrame:
    """Code pairs a < b served in both directions, with the route rows each way.

    One aggregation over unordered pairs: each row is keyed by its smaller and
    larger code and counted in the direction it flies, so no self-join of
    the pair counts is needed. Self-loops never qualify.
    """
    a = F.least("src_airport", "dest_airport")
    b = F.greatest("src_airport", "dest_airport")
    forward = F.col("src_airport") < F.col("dest_airport")
    counts = (
        route.where(F.col("src_airport") != F.col("dest_airport"))
        .groupBy(a.alias("airport_a"), b.alias("airport_b"))
        .agg(F.count_if(forward).alias("routes_ab"), F.count_if(~forward).alias("routes_ba"))
    )
    return counts.where((F.col("routes_ab") > 0) & (F.col("routes_ba") > 0))


# --------------------------------------------------------------------------
# Routes resolved to airports by id
# --------------------------------------------------------------------------


def direct_flight_details(route: DataFrame, airline: DataFrame, airport: DataFrame) -> DataFrame:
    """One row per non-stop route row and its matches: carrier id and name, source and destination airport names.

    Each dimension is projected to the join key and the one column needed
    and broadcast up to a fixed number of rows, so that the route rows are
    joined where they are read instead of being shuffled once per name.
    """
    direct = route.where(F.col("stops") == 0).select("airline_id", "src_airport", "dest_airport")
    carriers = small_side(airline.select("airline_id", F.col("name").alias("airline_name")))
    ap = small_side(_iata_lookup(airport).select("iata", "name"))
    src = ap.select(F.col("iata").alias("src_airport"), F.col("name").alias("src_airport_name"))
    dest = ap.select(F.col("iata").alias("dest_airport"), F.col("name").alias("dest_airport_name"))
    joined = direct.join(carriers, "airline_id", "inner").join(src, "src_airport", "inner").join(dest, "dest_airport", "inner")
    return joined.select("airline_id", "airline_name", "src_airport_name", "dest_airport_name")


def airport_traffic_profile(route: DataFrame, airport: DataFrame) -> DataFrame:
    """Per airport record: departures, arrivals, movements and distinct carriers, routes joined by id.

    Routes are turned into one row per (airport id, role) and aggregated per
    id first; only that per-airport table is joined to the airports, with
    airports lacking routes getting zeros.
    """
    ends = route.select(
        F.explode(
            F.array(
                F.struct(F.col("src_airport_id").alias("airport_id"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
                F.struct(F.col("dest_airport_id").alias("airport_id"), F.lit(0).alias("dep"), F.lit(1).alias("arr")),
            )
        ).alias("e"),
        "airline_id",
    ).select("e.airport_id", "e.dep", "e.arr", "airline_id")
    stats = (
        ends.where(F.col("airport_id").isNotNull())
        .groupBy("airport_id")
        .agg(F.sum("dep").alias("departures"), F.sum("arr").alias("arrivals"), F.count_distinct("airline_id").alias("carriers"))
    )
    joined = airport.select("airport_id", "name", "country").join(stats, "airport_id", "left")
    zero = F.lit(0).cast("bigint")
    dep = F.coalesce(F.col("departures").cast("bigint"), zero)
    arr = F.coalesce(F.col("arrivals").cast("bigint"), zero)
    return joined.select(
        "airport_id",
        "name",
        "country",
        dep.alias("departures"),
        arr.alias("arrivals"),
        (dep + arr).alias("movements"),
        F.coalesce(F.col("carriers"), zero).alias("carriers"),
    )


def country_route_matrix(route: DataFrame, airport: DataFrame) -> DataFrame:
    """Routes and distinct carriers between source and destination countries.

    Routes are first reduced to one row per (source id, destination id,
    carrier id) with a count, so the airport lookups and the distinct count
    work on that reduced table. Most of these rows stand for a single route,
    so the routes are dealt out by them first.
    """
    ids = ("src_airport_id", "dest_airport_id", "airline_id")
    known = route.select(*ids).where(F.col("src_airport_id").isNotNull() & F.col("dest_airport_id").isNotNull())
    reduced = spread_rows(known, *ids).groupBy(*ids).agg(F.count(F.lit(1)).alias("n"))
    countries = airport.where(F.col("country").isNotNull()).select("airport_id", "country")
    src = countries.select(F.col("airport_id").alias("src_airport_id"), F.col("country").alias("src_country"))
    dest = countries.select(F.col("airport_id").alias("dest_airport_id"), F.col("country").alias("dest_country"))
    located = reduced.join(src, "src_airport_id", "inner").join(dest, "dest_airport_id", "inner")
    return located.groupBy("src_country", "dest_country").agg(
        F.sum("n").cast("bigint").alias("routes"), F.count_distinct("airline_id").alias("carriers")
    )


def route_lengths_km(route: DataFrame, airport: DataFrame, keep: Sequence[str] = ("airline", "airline_id")) -> DataFrame:
    """Great-circle length of every route row whose ends resolve to airports with coordinates, with the columns ``keep``."""
    coords = airport.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "airport_id", "latitude", "longitude"
    )
    src = coords.select(F.col("airport_id").alias("src_airport_id"), F.col("latitude").alias("lat1"), F.col("longitude").alias("lon1"))
    dest = coords.select(F.col("airport_id").alias("dest_airport_id"), F.col("latitude").alias("lat2"), F.col("longitude").alias("lon2"))
    legs = route.select(*keep, "src_airport_id", "dest_airport_id").where(
        F.col("src_airport_id").isNotNull() & F.col("dest_airport_id").isNotNull()
    )
    joined = legs.join(src, "src_airport_id", "inner").join(dest, "dest_airport_id", "inner")
    return joined.select(
        *keep,
        "src_airport_id",
        "dest_airport_id",
        haversine_km(F.col("lat1"), F.col("lon1"), F.col("lat2"), F.col("lon2")).alias("distance_km"),
    )


def unresolved_route_endpoints(route: DataFrame, airport: DataFrame) -> DataFrame:
    """Route rows whose source or destination id resolves to no airport, labelled src, dest or both.

    Airport ids are unique, so the two left joins against the id column never
    repeat a route row. The id column is joined as it is (no de-duplicating
    aggregate in between), which keeps both join inputs plain shuffles: when
    the airport table is too large to broadcast, adaptive execution can then
    split the hub airport's partition of the route rows.
    """
    ids = airport.select("airport_id").where(F.col("airport_id").isNotNull())
    src_ids = ids.select(F.col("airport_id").alias("_src_known"))
    dest_ids = ids.select(F.col("airport_id").alias("_dest_known"))
    checked = route.join(src_ids, route["src_airport_id"] == src_ids["_src_known"], "left").join(
        dest_ids, route["dest_airport_id"] == dest_ids["_dest_known"], "left"
    )
    src_bad = F.col("_src_known").isNull()
    dest_bad = F.col("_dest_known").isNull()
    label = F.when(src_bad & dest_bad, F.lit("both")).when(src_bad, F.lit("src")).when(dest_bad, F.lit("dest"))
    return checked.where(src_bad | dest_bad).select(*ROUTE_COLUMNS, label.alias("unresolved"))


def route_duplicates_report(route: DataFrame) -> DataFrame:
    """Per carrier id: route rows, rows that repeat an identical row, and pairs flown in several variants.

    Rows are compared after normalisation (all nine columns, NULL equal to
    NULL). A pair has variants when the carrier's rows on it differ in any
    other column (codeshare, stops, equipment, carrier code). One pipeline of
    partial aggregations: distinct rows with their counts, then per
    (carrier, pair), then per carrier; NULL carrier ids form one group.
    """
    per_row = route.groupBy(*ROUTE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_pair = per_row.groupBy("airline_id", "src_airport", "dest_airport").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("variants")
    )
    return per_pair.groupBy("airline_id").agg(
        F.sum("rows").cast("bigint").alias("routes"),
        (F.sum("rows") - F.sum("variants")).cast("bigint").alias("exact_repeats"),
        F.count_if(F.col("variants") > 1).alias("pairs_with_variants"),
    )


def direct_routes(route: DataFrame) -> DataFrame:
    """Routes with no stops, all columns, repeats kept (the filter reaches the Parquet scan)."""
    return route.where(F.col("stops") == 0)


# --------------------------------------------------------------------------
# Aircraft codes in equipment lists
# --------------------------------------------------------------------------


def equipment_lists(route: DataFrame) -> DataFrame:
    """Each route row with its equipment split on single spaces, empty pieces kept."""
    kept = route.select("airline", "airline_id", "src_airport", "dest_airport", "equipment")
    return split_to_array(kept, "equipment", " ", out="equipment_list")


def aircraft_type_usage(route: DataFrame, plane: DataFrame) -> DataFrame:
    """Per aircraft code in route equipment: route rows listing it and the matching type names.

    Both sides have one row per aircraft code when they meet.
    """
    codes = F.array_distinct(F.filter(F.split(F.col("equipment"), " ", -1), lambda x: x != F.lit("")))
    usage = route.select(F.explode(codes).alias("code")).groupBy("code").agg(F.count(F.lit(1)).alias("routes"))
    names = (
        plane.where(F.col("iata").isNotNull())
        .groupBy(F.col("iata").alias("code"))
        .agg(F.array_sort(F.collect_set("name")).alias("type_names"))
    )
    joined = usage.join(names, "code", "left")
    return joined.select(
        "code", "routes", F.coalesce(F.col("type_names"), F.array().cast("array<string>")).alias("type_names")
    )


def unknown_equipment_codes(route: DataFrame, plane: DataFrame) -> DataFrame:
    """Aircraft codes listed in route equipment that match no aircraft type, with the route rows using them."""
    usage = aircraft_type_usage(route, plane)
    return usage.where(F.size("type_names") == 0).select("code", "routes")


# --------------------------------------------------------------------------
# Approximate statistics
# --------------------------------------------------------------------------


# Size of the HyperLogLog sketches: 2^12 registers, about 1.6 percent
# relative standard error. The sketches (Apache DataSketches, built into
# Spark) keep an exact list of hashed values while a group is small and
# switch to a register array of at most 4 KiB when it grows, so small groups
# are counted exactly and memory per group stays bounded. Sketches merge, so
# partial aggregation works and stored sketches can be combined later.
SKETCH_LG_K = 12


def distinct_estimate(col: str, lg_k: int = SKETCH_LG_K) -> F.Column:
    """Approximate count of distinct non-NULL values of ``col`` as an aggregate expression."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k))


def approx_distinct_destinations(route: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per carrier code, a HyperLogLog estimate of distinct destination codes."""
    return route.groupBy("airline").agg(distinct_estimate("dest_airport", lg_k).alias("destinations"))


def approx_distinct_carriers_per_airport(route: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per endpoint code, a HyperLogLog estimate of distinct carrier ids touching it."""
    return (
        endpoint_codes(route, "airline_id")
        .groupBy("code")
        .agg(distinct_estimate("airline_id", lg_k).alias("carriers"))
    )


def approx_movement_percentiles(route: DataFrame, percentiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """(p, movements): approximate percentiles of per-code movements, one row per percentile."""
    ps = [float(p) for p in percentiles]
    approx = airport_movements(route).agg(
        F.percentile_approx("movements", ps, accuracy).alias("values")
    )
    return approx.select(
        F.posexplode("values").alias("i", "movements")
    ).select(
        F.element_at(F.array(*[F.lit(p) for p in ps]), F.col("i") + 1).alias("p"),
        F.col("movements").cast("bigint").alias("movements"),
    )


def codeshare_operators(route: DataFrame) -> DataFrame:
    """Per carrier and pair of codes sold as a codeshare: who flies it.

    A carrier sells a pair with a row flagged Y and flies it with any other
    row, and may do both. ``operators`` counts the other carriers that fly the
    pair, and ``operator_id`` names the only one. Rows shrink to one per carrier
    and pair, and each pair's carriers to their number and its smallest and greatest
    id, which tell the other one of two. So carriers are never paired.
    """
    pair = ["src_airport", "dest_airport"]
    sold = F.coalesce(F.col("codeshare") == "Y", F.lit(False))
    carriers = route.where(F.col("airline_id").isNotNull()).groupBy("airline_id", *pair)
    carriers = materialize(carriers.agg(F.max(sold).alias("sold"), F.max(~sold).alias("flown")), "codeshares")
    flying = carriers.where("flown").groupBy(*[F.col(c).alias(f"_{c}") for c in pair]).agg(
        F.count(F.lit(1)).alias("flying"), F.min("airline_id").alias("low"), F.max("airline_id").alias("high")
    )
    same_pair = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in pair]
    others = F.coalesce("flying", F.lit(0).cast("bigint")) - F.col("flown").cast("bigint")
    other = F.when(F.col("low") == F.col("airline_id"), F.col("high")).otherwise(F.col("low"))
    return carriers.where("sold").join(flying, same_pair, "left").select(
        "airline_id", *pair, F.col("flown").alias("own_flights"), others.alias("operators"), F.when(others == 1, other).alias("operator_id")
    )


def route_sample(route: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Bernoulli sample: each row of a route table read from files is kept independently with probability ``fraction``.

    The draw is a hash of the seed and the row's place in its file, so the same
    files and seed give the same rows however the scan is split, and copies of a
    row are drawn independently.
    """
    draw = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return route.where(F.pmod(draw, F.lit(1 << 53)) < F.lit(int(fraction * (1 << 53))))
