"""Runnable reports: one function per report, taking (spark, base_dir).

``base_dir`` is a folder of aviation tables stored as Parquet
(``airline.parquet``, ``airport.parquet``, ``route.parquet``,
``plane.parquet``, ``plane_specs.parquet``, ``route_snapshots.parquet``,
``route_dumps.parquet``). Each function reads what it
needs, lazily, and returns the report as a DataFrame without running it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aeroframe.operators import graph
from aeroframe.operators.blocks import extract_marked_blocks, split_lines
from aeroframe.operators.tables import drop_duplicate_rows, materialize
from aeroframe.plans import activity, aircraft, carriers, curation, forecast, geography, network, profile, snapshots
from aeroframe.sources import ingest, views, writers
from aeroframe.sources.tables import AviationTables
from aeroframe.session import work_dir


def _t(spark: SparkSession, base_dir: str) -> AviationTables:
    return AviationTables(spark, base_dir)


# Route counts per airport code ---------------------------------------------


def departures_per_airport(spark: SparkSession, base_dir: str) -> DataFrame:
    """(code, departures): route rows per source code, repeats and codeshares included."""
    return network.departures_per_airport(_t(spark, base_dir).route)


def arrivals_per_airport(spark: SparkSession, base_dir: str) -> DataFrame:
    """(code, arrivals): route rows per destination code."""
    return network.arrivals_per_airport(_t(spark, base_dir).route)


def airport_movements(spark: SparkSession, base_dir: str) -> DataFrame:
    """(code, movements): departures plus arrivals per code, from one scan of the routes."""
    return network.airport_movements(_t(spark, base_dir).route)


def endpoint_counts_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """(code, n): per-source counts stacked on per-destination counts, repeated rows kept."""
    return network.endpoint_counts_union(_t(spark, base_dir).raw_route)


def quietest_airport_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """(position, code, movements): the 20 codes with fewest movements, ties broken by code."""
    return network.quietest_airport_codes(_t(spark, base_dir).route, 20)


def max_endpoint_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two rows (side, code): the greatest source code and the greatest destination code."""
    return network.max_endpoint_codes(_t(spark, base_dir).route)


def busiest_airports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Airport records of the codes with the most movements, ties kept, plus ``movements``."""
    t = _t(spark, base_dir)
    return network.busiest_airports(t.route, t.airport)


def single_movement_airports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Airport records whose IATA code has exactly one departure or arrival."""
    t = _t(spark, base_dir)
    return network.single_movement_airports(t.route, t.airport)


def airports_served_by_iata(spark: SparkSession, base_dir: str) -> DataFrame:
    """Airports whose IATA code is some route's endpoint; each airport once, no added columns."""
    t = _t(spark, base_dir)
    return network.airports_served_by_iata(t.airport, t.route)


# Carrier activity on routes --------------------------------------------------


def frequent_departures_by_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """(airline_id, src_airport, departures) with more than 3 route rows, from routes alone."""
    return network.frequent_departures_by_id(_t(spark, base_dir).route, 3)


def frequent_departures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Carriers with more than ``more_than`` route rows out of one airport, with the carrier's name."""
    t = _t(spark, base_dir)
    return network.frequent_departures(t.route, t.airline, 3)


def rare_departures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Carriers with fewer than ``fewer_than`` route rows out of one airport (pairs that occur only)."""
    t = _t(spark, base_dir)
    return network.rare_departures(t.route, t.airline, 2)


def destination_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per destination: greatest carrier code and route count, largest count first."""
    return network.destination_summary(_t(spark, base_dir).route)


def airline_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per carrier code: greatest destination code and non-NULL destination count, largest first."""
    return network.airline_summary(_t(spark, base_dir).route)


def routes_per_airline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per carrier code: route rows with a destination (not distinct), largest first."""
    return network.routes_per_airline(_t(spark, base_dir).route)


def routes_with_airline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each route row with its carrier's details; routes with a missing or unknown carrier id are dropped."""
    t = _t(spark, base_dir)
    return network.routes_with_airline(t.route, t.airline)


def carrier_network_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per carrier with routes: route rows, distinct pairs, airports served, direct and codeshare rows."""
    t = _t(spark, base_dir)
    return network.carrier_network_summary(t.route, t.airline)


def airline_activity_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per carrier: activity, the learned probability of operating, the predicted flag and a review flag."""
    t = _t(spark, base_dir)
    return activity.airline_activity_model(t.airline, t.route)


# Directed pairs -----------------------------------------------------------------


def competing_carriers_per_pair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per directed pair: route rows and distinct non-NULL carrier ids."""
    return network.competing_carriers_per_pair(_t(spark, base_dir).route)


def codeshare_operators(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per carrier and pair sold as a codeshare: whether the carrier flies it itself, and which others do."""
    return network.codeshare_operators(_t(spark, base_dir).route)


def most_popular_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Directed pairs with the most route rows, ties kept, with name, code and id of each end."""
    t = _t(spark, base_dir)
    return network.most_popular_routes(t.route, t.airport)


def airlines_on_popular_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (pair, carrier code, carrier id) on the most popular pairs, with the carrier's name."""
    t = _t(spark, base_dir)
    return network.airlines_on_popular_routes(t.route, t.airline)


def round_trip_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Code pairs a < b served in both directions, with the route rows each way."""
    return network.round_trip_pairs(_t(spark, base_dir).route)


def direct_flight_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per non-stop route row and its matches: carrier id and name, source and destination airport names."""
    t = _t(spark, base_dir)
    return network.direct_flight_details(t.route, t.airline, t.airport)


# Routes resolved by airport id ----------------------------------------------------


def airport_traffic_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per airport record: departures, arrivals, movements and distinct carriers, routes joined by id."""
    t = _t(spark, base_dir)
    return network.airport_traffic_profile(t.route, t.airport)


def country_route_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Routes and distinct carriers between source and destination countries."""
    t = _t(spark, base_dir)
    return network.country_route_matrix(t.route, t.airport)


def route_lengths_km(spark: SparkSession, base_dir: str) -> DataFrame:
    """Great-circle length of every route row whose ends resolve to airports with coordinates."""
    t = _t(spark, base_dir)
    return network.route_lengths_km(t.route, t.airport)


def unresolved_route_endpoints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Route rows whose source or destination id resolves to no airport, labelled src, dest or both."""
    t = _t(spark, base_dir)
    return network.unresolved_route_endpoints(t.route, t.airport)


def carrier_route_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per carrier id: route rows with both ends located, their total and mean great-circle length in km."""
    t = _t(spark, base_dir)
    return geography.carrier_route_lengths(t.route, t.airport)


def country_connectivity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source country: other countries reached directly, route rows, and international route rows."""
    t = _t(spark, base_dir)
    return geography.country_connectivity(t.route, t.airport)


def hub_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of route rows touching the k busiest codes (movements, ties broken by code), per k."""
    return geography.hub_concentration(_t(spark, base_dir).route, (1, 5, 24))


def airport_timezone_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Airports whose UTC offset differs from the usual offset of their time-zone name."""
    return geography.airport_timezone_conflicts(_t(spark, base_dir).airport)


def carrier_shared_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per carrier id: directed pairs served, pairs also served by another carrier, and the most competitors on one pair."""
    return geography.carrier_shared_routes(_t(spark, base_dir).route)


def carrier_hub_dependence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per carrier id: its busiest airport code, and how many of its route rows touch it."""
    return geography.carrier_hub_dependence(_t(spark, base_dir).route)


def dst_rule_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Airports whose daylight-saving code differs from the usual code of their time-zone name."""
    return geography.dst_rule_mismatch(_t(spark, base_dir).airport)


def long_haul_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Route rows longer than ``factor`` times their carrier's ``quantile`` route length."""
    t = _t(spark, base_dir)
    return geography.long_haul_outliers(t.route, t.airport)


def unknown_equipment_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Aircraft codes listed in route equipment that match no aircraft type, with the route rows using them."""
    t = _t(spark, base_dir)
    return network.unknown_equipment_codes(t.route, t.plane)


# Graph reports --------------------------------------------------------------------------


def min_legs_from_hub(spark: SparkSession, base_dir: str) -> DataFrame:
    """(airport_id, legs): fewest legs from the hub airport (id 1) to every reachable id; the hub has 0."""
    return graph.min_legs_from(graph.route_edges(_t(spark, base_dir).route), origin=1)


def two_leg_destinations_from_hub(spark: SparkSession, base_dir: str) -> DataFrame:
    """(airport_id, via): ids reachable from the hub airport (id 1) with exactly one connection but no direct leg."""
    return graph.two_leg_destinations(graph.route_edges(_t(spark, base_dir).route), origin=1)


def connected_airport_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """(airport_id, group_id): connected components ignoring direction, labelled by their smallest id."""
    return graph.connected_groups(graph.route_edges(_t(spark, base_dir).route))


def critical_airports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Airports whose closure cuts others off from the rest of their group: the parts left, and the airports outside the largest."""
    return graph.critical_nodes(graph.route_edges(_t(spark, base_dir).route))


def airport_rank_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """(airport_id, score): stationary ranking of the directed, weighted route network."""
    return graph.rank_scores(_t(spark, base_dir).route, damping=0.85)


# Filters and row-level transforms ---------------------------------------------------------


def route_duplicates_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per carrier id: route rows, rows repeating an identical row, and pairs flown in several variants."""
    return network.route_duplicates_report(_t(spark, base_dir).route)


def direct_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Routes with no stops, all columns, repeats kept (the filter reaches the Parquet scan)."""
    return network.direct_routes(_t(spark, base_dir).route)


def distinct_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw route rows with exact repeats removed, one of each distinct row kept."""
    return drop_duplicate_rows(_t(spark, base_dir).raw_route)


def equipment_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each route row with its equipment split on single spaces, empty pieces kept."""
    return network.equipment_lists(_t(spark, base_dir).raw_route)


def aircraft_type_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per aircraft code in route equipment: route rows listing it and the matching type names."""
    t = _t(spark, base_dir)
    return network.aircraft_type_usage(t.route, t.plane)


def route_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeatable 1 percent Bernoulli sample of raw route rows (seed 42)."""
    return network.route_sample(_t(spark, base_dir).raw_route, fraction=0.01, seed=42)


# Approximate statistics ---------------------------------------------------------------------


def approx_distinct_destinations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per carrier code, a HyperLogLog estimate of distinct destination codes."""
    return network.approx_distinct_destinations(_t(spark, base_dir).route)


def approx_distinct_carriers_per_airport(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per endpoint code, a HyperLogLog estimate of distinct carrier ids touching it."""
    return network.approx_distinct_carriers_per_airport(_t(spark, base_dir).route)


def approx_movement_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """(p, movements): approximate percentiles of per-code movements, one row per percentile."""
    return network.approx_movement_percentiles(_t(spark, base_dir).route)


# Carrier and airport tables --------------------------------------------------------------------


def clean_airline_markers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-column markers of raw carrier records become ``unknown``, each column with its own marker set."""
    return carriers.clean_airline_markers(_t(spark, base_dir).raw_airline)


def fill_unknown_defaults(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing strings (NULL or the marker) become ``(unknown)``, NULL integers -1; doubles untouched."""
    return carriers.fill_unknown_defaults(_t(spark, base_dir).raw_airport)


def fill_true_nulls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Only true NULLs of the listed columns are filled; marker text stays."""
    return carriers.fill_true_nulls(_t(spark, base_dir).raw_airline)


def replace_marker_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole text cells equal to ``\\N``, ``null`` or ``-`` become ``unknown`` in every string column."""
    return carriers.replace_marker_cells(_t(spark, base_dir).raw_airline)


def regex_replace_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """One cleaned column per rule, every match inside the value replaced."""
    return carriers.regex_replace_codes(_t(spark, base_dir).raw_airline)


def alias_suffix_replace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where an alias ends in capital N, every capital N in it becomes ``null``."""
    return carriers.alias_suffix_replace(_t(spark, base_dir).raw_airline)


def translate_marker_chars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Callsign with backslash mapped to ``a`` and capital N deleted; a lone ``a`` then becomes ``null``."""
    return carriers.translate_marker_chars(_t(spark, base_dir).raw_airline)


def alias_replace_nvl(spark: SparkSession, base_dir: str) -> DataFrame:
    """Literal ``\\N`` inside aliases becomes ``unknown``; NULL codes, callsigns and countries become ``unknown``."""
    return carriers.alias_replace_nvl(_t(spark, base_dir).raw_airline)


def recode_active_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activity code to label: Y active, N defunct, NULL empty, anything else unchanged."""
    return carriers.recode_active_flag(_t(spark, base_dir).raw_airline)


def known_country_airlines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Carriers whose country, after the marker cleaning, is not ``unknown``."""
    return carriers.known_country_airlines(_t(spark, base_dir).raw_airline)


def known_name_country_airlines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Carriers whose country and name, after the marker cleaning, are both known."""
    return carriers.known_name_country_airlines(_t(spark, base_dir).raw_airline)


def renamed_carrier_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """All carriers from the SQL view whose id column is named as in the routes."""
    return views.sql_over_views(spark, views.aviation_views(_t(spark, base_dir)), "SELECT * FROM aline")


def active_airlines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Carriers whose activity flag is exactly ``Y``."""
    return carriers.active_airlines(_t(spark, base_dir).airline)


def extra_same_name_airlines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Carriers numbered above ``n`` (by id) among those sharing name and country."""
    return carriers.extra_same_name_airlines(_t(spark, base_dir).airline, 3)


def one_airline_per_name_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """One carrier per (name, country): the one with the smallest id."""
    return carriers.one_airline_per_name_country(_t(spark, base_dir).airline)


def shared_airline_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Carrier IATA codes held by two or more carriers, with how many of them are active."""
    return carriers.shared_airline_codes(_t(spark, base_dir).airline)


def callsign_fill_rate_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per country: carriers with a callsign, carriers with the country filled, and the percentage."""
    return carriers.callsign_fill_rate_by_country(_t(spark, base_dir).airline)


def airports_with_country_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each airport's id, name and country with the number of airports in its country."""
    return carriers.airports_with_country_count(_t(spark, base_dir).airport)


def distinct_airport_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (name, country) pairs."""
    return carriers.distinct_airport_names(_t(spark, base_dir).airport)


def shared_plane_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Aircraft IATA codes shared by two or more types, with the sorted type names."""
    return carriers.shared_plane_codes(_t(spark, base_dir).plane)


def countries_with_active_airline_and_airport(spark: SparkSession, base_dir: str) -> DataFrame:
    """Countries with at least one carrier flagged exactly Y and at least one airport; NULL never qualifies."""
    t = _t(spark, base_dir)
    return carriers.countries_with_active_airline_and_airport(t.airline, t.airport)


def countries_with_airline_and_airport(spark: SparkSession, base_dir: str) -> DataFrame:
    """Countries present in both tables, ignoring activity; NULL matches NULL (set intersection)."""
    t = _t(spark, base_dir)
    return carriers.countries_with_airline_and_airport(t.airline, t.airport)


def airline_airports_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every known-country carrier with each airport of its country; carriers without one kept with NULL."""
    t = _t(spark, base_dir)
    return carriers.airline_airports_by_country(t.raw_airline, t.raw_airport)


def airline_airport_pairs_per_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per carrier country: rows of the carrier-airport pairing, computed without building it."""
    t = _t(spark, base_dir)
    return carriers.airline_airport_pairs_per_country(t.raw_airline, t.raw_airport)


def airline_airports_matched(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw airports and raw carriers with equal country text, matches only, no cleaning."""
    t = _t(spark, base_dir)
    return carriers.airline_airports_matched(t.raw_airline, t.raw_airport)


# Snapshots of the route table --------------------------------------------------------------------


def route_service_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the periods in which each carrier served each airport pair as a new table, and reads it back."""
    out = work_dir(spark, "service-periods")
    writers.write_table(snapshots.route_service_periods(_t(spark, base_dir).route_snapshots), out)
    return spark.read.parquet(out)


def seasonal_route_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Routes that each carrier added or dropped from one snapshot to the next."""
    return snapshots.seasonal_route_changes(_t(spark, base_dir).route_snapshots)


def service_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the forecast of each carrier's services for the next snapshot, and beside it how well the last one was forecast."""
    out = work_dir(spark, "service-forecast")
    histories = materialize(forecast.service_histories(_t(spark, base_dir).route_snapshots), "service-histories")
    writers.write_table(forecast.service_forecast(histories), f"{out}/services")
    services = spark.read.parquet(f"{out}/services")
    writers.write_table(forecast.forecast_loss(services), f"{out}/loss")
    return services


def carrier_seat_kilometres(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each carrier's own capacity in seat-kilometres per snapshot, beside that of the same day a year before."""
    t = _t(spark, base_dir)
    return aircraft.carrier_seat_kilometres(t.route_snapshots, t.airport, t.plane, t.plane_specs)


# Aircraft on routes ------------------------------------------------------------------------------


def airport_seat_capacity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seats departing from and arriving at each airport code, and rows of unknown capacity."""
    t = _t(spark, base_dir)
    return aircraft.airport_seat_capacity(t.route, t.plane, t.plane_specs)


def routes_beyond_aircraft_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-stop routes longer than the range of every aircraft type listed for them."""
    t = _t(spark, base_dir)
    return aircraft.routes_beyond_aircraft_range(t.route, t.airport, t.plane, t.plane_specs)


def nearest_alternate_airport(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nearest other airport of every airport, as the alternate for a diversion."""
    return geography.nearest_alternate_airport(_t(spark, base_dir).airport)


# Curated tables ----------------------------------------------------------------------------------


def curated_route_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the distinct routes with known carriers and airports, and apart from them the others; returns the former."""
    t = _t(spark, base_dir)
    curated, _ = curation.curate_routes(t.route, t.airline, t.airport, work_dir(spark, "curated-routes"))
    return curated


def exported_route_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the records of the exported files and their malformed lines, and compares the services with the routes."""
    t = _t(spark, base_dir)
    records, _ = curation.load_exported_records(t.route_dumps, work_dir(spark, "exported-records"))
    return curation.reconcile_exported_services(records, t.route)


def carrier_master_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes one master record per company, the master of every carrier id, and the routes under the masters' ids; returns the first."""
    t = _t(spark, base_dir)
    masters, _, _ = curation.merge_carriers(t.airline, t.route, work_dir(spark, "carrier-masters"))
    return masters


def missing_value_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per table and column: how many cells are missing, in which way, and how many distinct values the others hold."""
    t = _t(spark, base_dir)
    return profile.missing_value_profile({"airline": t.raw_airline, "airport": t.raw_airport, "route": t.raw_route, "plane": t.raw_plane})


# Exported text files ---------------------------------------------------------------------------


def dump_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per line of every exported file: (dump_id, line_no from 1, value untouched)."""
    return split_lines(_t(spark, base_dir).route_dumps, "dump_id", "text")


def marked_block_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """(dump_id, line_no, value): the trimmed lines of each exported file's last record block."""
    return extract_marked_blocks(_t(spark, base_dir).route_dumps, "dump_id", "text", which="last")


def marked_block_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """(dump_id, block_no, line_no, value): the trimmed lines of every record block, blocks numbered in file order."""
    return extract_marked_blocks(_t(spark, base_dir).route_dumps, "dump_id", "text", which="all")


# Views and sinks --------------------------------------------------------------------------------


def sql_over_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequent departures written in SQL against the registered views."""
    t = _t(spark, base_dir)
    return views.sql_over_views(spark, views.aviation_views(t), views.FREQUENT_DEPARTURES_SQL)


def ingest_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalise the route file into a new clean table and read it back."""
    t = _t(spark, base_dir)
    return ingest.ingest_routes(spark, t.path("route"), work_dir(spark, "routes-clean"))


def export_routes_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every raw route row as a comma-separated line and read the lines back."""
    out = work_dir(spark, "routes-text")
    writers.write_text(_t(spark, base_dir).raw_route, out, sep=",")
    return spark.read.text(out)


def export_columns_parquet(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save airport id, name and country to a new Parquet folder and read it back."""
    out = work_dir(spark, "airport-columns")
    writers.write_parquet(_t(spark, base_dir).airport, out, ["airport_id", "name", "country"])
    return spark.read.parquet(out)
