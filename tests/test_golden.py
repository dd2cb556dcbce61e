"""Hand-computed answers on the small made-up tables of fixtures.py."""

import pytest

from aeroframe.plans import carriers, geography, network
from fixtures import Golden


@pytest.fixture(scope="module")
def g(spark):
    return Golden(spark)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_clean_markers_follow_per_column_rules(g):
    out = {r["airline_id"]: r for r in carriers.clean_airline_markers(g.raw_airline).collect()}
    assert out["4"]["alias"] is None
    assert out["4"]["iata"] == "\\N"
    assert out["4"]["country"] == "unknown"
    assert out["2"]["iata"] == "unknown" and out["2"]["icao"] == "N/A"
    assert out["3"]["alias"] == "unknown" and out["3"]["callsign"] == "unknown"


def test_alias_suffix_replaces_every_capital_n(g):
    out = {r["airline_id"]: r["alias"] for r in carriers.alias_suffix_replace(g.raw_airline).collect()}
    assert out["1"] == "\\null"
    assert out["2"] == "nullBnull"
    assert out["3"] == "null"
    assert out["4"] is None


def test_country_pairing_keeps_carriers_without_airports(g):
    out = carriers.airline_airports_by_country(g.raw_airline, g.raw_airport).collect()
    assert len(out) == 9
    assert sum(1 for r in out if r["airport_name"] is None) == 4


def test_country_pairing_matches_only(g):
    assert carriers.airline_airports_matched(g.raw_airline, g.raw_airport).count() == 5


def test_pairs_per_country_equals_pairing_rows(g):
    per = {r["country"]: r["pairs"] for r in carriers.airline_airport_pairs_per_country(g.raw_airline, g.raw_airport).collect()}
    assert per == {"Norland": 4, "Sudria": 1, "Westmark": 4}


def test_routes_with_airline_drops_missing_ids(g):
    assert network.routes_with_airline(g.route, g.airline).count() == 6


def test_movements_count_both_ends(g):
    out = dict(rows(network.airport_movements(g.route), "code", "movements"))
    assert out == {"AAA": 6, "BBB": 6, "XXX": 2, "CCC": 1, "KDDD": 1}


def test_country_sets(g):
    assert rows(carriers.countries_with_active_airline_and_airport(g.airline, g.airport), "country") == [("Norland",)]
    assert rows(carriers.countries_with_airline_and_airport(g.airline, g.airport), "country") == [("Norland",), ("Sudria",)]


def test_rows_beyond_third(g):
    assert rows(carriers.extra_same_name_airlines(g.airline), "airline_id", "row_no") == [(8, 4)]


def test_one_carrier_per_name_and_country(g):
    assert [r[0] for r in rows(carriers.one_airline_per_name_country(g.airline), "airline_id")] == [1, 2, 3, 4, 5]


def test_departure_thresholds(g):
    assert rows(network.frequent_departures(g.route, g.airline), "src_airport", "airline_id", "airline_name", "departures") == [
        ("AAA", 1, "Alder Air", 4)
    ]
    assert rows(network.rare_departures(g.route, g.airline), "src_airport", "airline_id", "airline_name", "departures") == [
        ("BBB", 2, "Birch Wings", 1),
        ("BBB", 3, "Cedar Jet", 1),
    ]


def test_single_movement_airports_need_an_iata_match(g):
    assert rows(network.single_movement_airports(g.route, g.airport), "airport_id") == [(3,)]


def test_busiest_airports_keep_ties(g):
    assert rows(network.busiest_airports(g.route, g.airport), "airport_id", "movements") == [(1, 6), (2, 6)]


def test_direct_flight_details(g):
    out = network.direct_flight_details(g.route, g.airline, g.airport).collect()
    assert len(out) == 4
    assert sorted(r["airline_name"] for r in out) == ["Alder Air", "Alder Air", "Birch Wings", "Cedar Jet"]


def test_most_popular_routes_are_directed_and_tied(g):
    out = rows(network.most_popular_routes(g.route, g.airport), "src_airport", "dest_airport", "trips", "src_airport_id")
    assert out == [("AAA", "BBB", 2, 1), ("BBB", "AAA", 2, 2)]


def test_airlines_on_popular_routes(g):
    out = rows(network.airlines_on_popular_routes(g.route, g.airline), "src_airport", "dest_airport", "airline", "airline_name")
    assert out == [("AAA", "BBB", "AL", "Alder Air"), ("BBB", "AAA", "BW", "Birch Wings"), ("BBB", "AAA", "CJ", "Cedar Jet")]


def test_unresolved_endpoints_are_labelled(g):
    out = rows(network.unresolved_route_endpoints(g.route, g.airport), "src_airport", "dest_airport", "unresolved")
    assert out == [("BBB", "XXX", "dest"), ("XXX", "BBB", "src")]


def test_quietest_codes_break_ties_by_code(g):
    out = rows(network.quietest_airport_codes(g.route, 3), "position", "code", "movements")
    assert out == [(1, "CCC", 1), (2, "KDDD", 1), (3, "XXX", 2)]


def test_max_endpoint_codes(g):
    assert rows(network.max_endpoint_codes(g.route), "side", "code") == [("dest", "XXX"), ("src", "XXX")]


def test_round_trips(g):
    assert rows(network.round_trip_pairs(g.route), "airport_a", "airport_b", "routes_ab", "routes_ba") == [
        ("AAA", "BBB", 2, 2),
        ("BBB", "XXX", 1, 1),
    ]


def test_equipment_lists_keep_empty_pieces(spark):
    df = spark.createDataFrame(
        [("A", "1", "X", "Y", ""), ("A", "1", "X", "Y", "P1 "), ("A", "1", "X", "Y", "P1  P2"), ("A", "1", "X", "Y", None)],
        "airline string, airline_id string, src_airport string, dest_airport string, equipment string",
    )
    out = [r["equipment_list"] for r in network.equipment_lists(df).collect()]
    assert out == [[""], ["P1", ""], ["P1", "", "P2"], None]


def test_aircraft_type_usage_counts_a_code_once_per_row(g):
    out = {r["code"]: (r["routes"], r["type_names"]) for r in network.aircraft_type_usage(g.route, g.plane).collect()}
    assert out["P01"] == (3, ["Heron 100", "Heron 100 (long wing)"])
    assert out["P02"] == (2, ["Ibis 7 / 7X"])
    assert out["P09"] == (2, [])
    assert "" not in out


def test_translate_and_recode(g):
    tr = {r["airline_id"]: r["callsign_clean"] for r in carriers.translate_marker_chars(g.raw_airline).collect()}
    assert tr["3"] == "null" and tr["4"] == "DUE" and tr["2"] == ""
    rc = {r["airline_id"]: r["active_label"] for r in carriers.recode_active_flag(g.raw_airline).collect()}
    assert rc["1"] == "active" and rc["3"] == "defunct"


def test_fill_defaults_by_type_leaves_doubles(g):
    out = {r["airport_id"]: r for r in carriers.fill_unknown_defaults(g.raw_airport).collect()}
    assert out[3]["altitude"] == -1 and out[3]["utc_offset"] is None and out[3]["tz_name"] == "(unknown)"
    assert out[4]["iata"] == "(unknown)" and out[5]["city"] == ""


@pytest.mark.parametrize(
    "fn",
    [carriers.clean_airline_markers, carriers.fill_true_nulls, carriers.replace_marker_cells, carriers.alias_suffix_replace, carriers.alias_replace_nvl],
)
def test_cleaning_is_idempotent(g, fn):
    once = fn(g.raw_airline)
    assert sorted(fn(once).collect()) == sorted(once.collect())


def test_fill_defaults_is_idempotent(g):
    once = carriers.fill_unknown_defaults(g.raw_airport)
    assert sorted(carriers.fill_unknown_defaults(once).collect()) == sorted(once.collect())


def test_counts_per_end(g):
    assert rows(network.departures_per_airport(g.route), "code", "departures") == [("AAA", 4), ("BBB", 3), ("XXX", 1)]
    arrivals = [("AAA", 2), ("BBB", 3), ("CCC", 1), ("KDDD", 1), ("XXX", 1)]
    assert rows(network.arrivals_per_airport(g.route), "code", "arrivals") == arrivals


def test_served_airports_match_by_iata_only(g):
    assert rows(network.airports_served_by_iata(g.airport, g.route), "airport_id") == [(1,), (2,), (3,)]


def test_active_and_known_carriers(g):
    assert rows(carriers.active_airlines(g.airline), "airline_id") == [(1,), (2,), (4,), (5,)]
    assert rows(carriers.known_country_airlines(g.raw_airline), "airline_id") == [(i,) for i in "1235678"]


def test_distinct_airport_names_drop_repeats(g):
    out = rows(carriers.distinct_airport_names(g.airport.union(g.airport)), "name", "country")
    want = [('"Dale, North"', "Ostia"), ("Ash Intl", "Norland"), ("Bay Field", "Norland"), ("Cove Strip", "Sudria"), ("Edge Pad", "Ostia")]
    assert out == want


def test_regex_rules_replace_inside_their_own_column(g):
    out = {r["airline_id"]: r for r in carriers.regex_replace_codes(g.raw_airline).collect()}
    assert (out["2"]["icao_na"], out["2"]["iata_dash"], out["2"]["iata_null"]) == ("unknown", "unknown", "-")
    assert (out["1"]["icao_na"], out["1"]["iata_dash"], out["1"]["iata_null"]) == ("ALD", "AL", "AL")


def test_callsign_fill_rates(g):
    out = {r["country"]: (r["filled"], r["with_country"], r["pct"]) for r in carriers.callsign_fill_rate_by_country(g.airline).collect()}
    assert out == {"Norland": (2, 2, 100.0), "Sudria": (0, 1, 0.0), "Westmark": (4, 4, 100.0), None: (1, 0, None)}


def test_carrier_network_summary_counts_pairs_and_airports(g):
    columns = ["airline_id", "routes", "pairs", "airports", "direct_routes", "codeshare_routes"]
    assert rows(network.carrier_network_summary(g.route, g.airline), *columns) == [(1, 4, 3, 4, 3, 1), (2, 1, 1, 2, 1, 0), (3, 1, 1, 2, 1, 0)]


def test_competitors_per_pair_ignore_unknown_carriers(g):
    out = rows(network.competing_carriers_per_pair(g.route), "src_airport", "dest_airport", "routes", "carriers")
    assert out == [
        ("AAA", "BBB", 2, 1), ("AAA", "CCC", 1, 1), ("AAA", "KDDD", 1, 1), ("BBB", "AAA", 2, 2), ("BBB", "XXX", 1, 0), ("XXX", "BBB", 1, 0),
    ]


def test_routes_between_countries(g):
    out = rows(network.country_route_matrix(g.route, g.airport), "src_country", "dest_country", "routes", "carriers")
    assert out == [("Norland", "Norland", 4, 3), ("Norland", "Ostia", 1, 1), ("Norland", "Sudria", 1, 1)]
    reach = rows(geography.country_connectivity(g.route, g.airport), "country", "countries_reached", "routes", "international_routes")
    assert reach == [("Norland", 2, 6, 2)]


def test_codes_shared_by_carriers_and_by_aircraft(g):
    assert carriers.shared_airline_codes(g.airline).count() == 0
    twice = g.airline.unionAll(g.airline.where("airline_id = 1"))
    assert rows(carriers.shared_airline_codes(twice), "iata", "carriers", "active_carriers") == [("AL", 2, 2)]
    assert rows(carriers.shared_plane_codes(g.plane), "iata", "types", "names") == [("P01", 2, ["Heron 100", "Heron 100 (long wing)"])]


def test_carrier_route_lengths_along_the_equator(spark):
    # A degree of the equator is 111.195 km to the metre.
    airport = spark.createDataFrame([(1, 0.0, 0.0), (2, 0.0, 1.0), (3, 0.0, -1.0)], "airport_id long, latitude double, longitude double")
    route = spark.createDataFrame(
        [("AA", 7, 1, 2), ("AA", 7, 2, 1), ("AA", 7, 1, 3), ("AA", 7, 1, 9)], "airline string, airline_id long, src_airport_id long, dest_airport_id long"
    )
    out = geography.carrier_route_lengths(route, airport).first()
    assert (out["airline_id"], out["routes"]) == (7, 3)
    assert (out["total_km"], out["mean_km"]) == (pytest.approx(333.585), pytest.approx(111.195))


def test_summaries_keep_null_codes(g, spark):
    # A made-up route row without a destination.
    lone = spark.createDataFrame([("AL", 1, "AAA", 1, None, None, "", 0, "P01")], g.route.schema)
    route = g.route.unionAll(lone)
    by_destination = rows(network.destination_summary(route).where("dest_airport is null"), "max_airline", "routes")
    assert by_destination == [("AL", 0)]
    assert rows(network.airline_summary(route).where("airline = 'AL'"), "max_dest", "routes") == [("KDDD", 4)]
