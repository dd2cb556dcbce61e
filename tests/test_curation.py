"""Usable records and those set aside: both parts together are the input."""

import os

from aeroframe.plans import curation
from aeroframe.sources.schemas import ROUTE_COLUMNS
from fixtures import Golden


def test_curated_routes_and_reasons(spark, scratch_dir):
    g = Golden(spark)
    # Made-up rows: a repeat, and one of an unknown carrier.
    route = g.route.unionAll(g.route.limit(1)).unionAll(g.route.limit(1).selectExpr("airline", "99L as airline_id", *ROUTE_COLUMNS[2:]))
    airport = g.airport.where("airport_id != 3")
    curated, aside = curation.curate_routes(route, g.airline, airport, os.path.join(scratch_dir, "routes"))
    kept = [(r["airline_id"], r["src_airport"], r["dest_airport"], r["airline_name"], r["dest_country"]) for r in curated.collect()]
    assert sorted(kept) == [
        (1, "AAA", "BBB", "Alder Air", "Norland"), (1, "AAA", "BBB", "Alder Air", "Norland"), (1, "AAA", "KDDD", "Alder Air", "Ostia"),
        (2, "BBB", "AAA", "Birch Wings", "Norland"), (3, "BBB", "AAA", "Cedar Jet", "Norland"),
    ]
    reasons = sorted((r["src_airport"], r["dest_airport"], r["missing"]) for r in aside.collect())
    assert reasons == [("AAA", "BBB", "carrier"), ("AAA", "CCC", "destination"), ("BBB", "XXX", "carrier, destination"), ("XXX", "BBB", "carrier, source")]
    both = curated.select(*ROUTE_COLUMNS).unionAll(aside.select(*ROUTE_COLUMNS))
    assert both.exceptAll(route.distinct()).isEmpty() and route.distinct().exceptAll(both).isEmpty()


def test_exported_records_and_malformed_lines_add_up(spark, scratch_dir):
    # Made-up export files.
    end = "#--------------------"
    files = [
        (1, f"data,x,y,0,z\nAL,AAA,BBB,0,P1\nAL,AAA,BBB,007,\nAL,AAA,BBB,-1,P1\nAL,AAA,BBB,0,P1,more\n,AAA,BBB,0,P1\n{end}\n"),
        (2, "data\nAL,AAA,BBB,99999999999,P1 P2\nal,AAA,BBB,1,P1\nAL,AAA,BBB,,P1\n\nAL,AAA\n"),
        (3, "no block"),
        (4, "data"),
    ]
    dumps = spark.createDataFrame(files, "dump_id long, text string")
    records, malformed = curation.load_exported_records(dumps, os.path.join(scratch_dir, "records"))
    assert sorted((r["dump_id"], r["line_no"], r["airline"], r["stops"]) for r in records.collect()) == [
        (1, 2, "AL", 0), (1, 3, "AL", 7), (2, 2, "AL", None), (2, 3, "al", 1),
    ]
    assert sorted((r["dump_id"], r["line_no"], r["value"]) for r in malformed.collect()) == [
        (1, 4, "AL,AAA,BBB,-1,P1"), (1, 5, "AL,AAA,BBB,0,P1,more"), (1, 6, ",AAA,BBB,0,P1"), (2, 4, "AL,AAA,BBB,,P1"), (2, 5, ""), (2, 6, "AL,AAA"),
    ]
    out = curation.reconcile_exported_services(records, Golden(spark).route).collect()
    assert sorted(tuple(r) for r in out) == [("AL", "AAA", "BBB", 3, 2, 2), ("al", "AAA", "BBB", 1, 1, 0)]


def test_carriers_of_one_company_are_merged(spark, scratch_dir):
    # Made-up records: 3, 5 and 9 are one company; 1, 2 and 4 lack a name or a country.
    columns = "airline_id long, name string, alias string, iata string, icao string, callsign string, country string, active string"
    airline = spark.createDataFrame([
        (9, "ÉCLAIR AIR", "Ec", "EA", "ECL", "BOLT", "norland", "Y"), (3, " Éclair Air ", "-", None, "N/A", "", "Norland", "null"),
        (5, "éclair air", None, "EB", "null", "FLASH", "Norland ", "N"), (6, "Éclair Air", None, None, None, None, "Sudria", "Y"),
        (1, None, None, "X1", None, None, "Norland", None), (2, None, None, "X2", None, None, "Norland", None), (4, "  ", None, None, None, None, "Norland", None),
    ], columns)
    route = Golden(spark).route.limit(1).drop("airline_id").crossJoin(spark.createDataFrame([(9,), (9,), (5,), (2,), (77,), (None,)], "airline_id long"))
    route = route.select(*ROUTE_COLUMNS)
    masters, ids, routes = curation.merge_carriers(airline, route, os.path.join(scratch_dir, "masters"))
    assert sorted(tuple(r) for r in masters.collect()) == [
        (1, None, "Norland", None, "X1", None, None, None, 1, 0), (2, None, "Norland", None, "X2", None, None, None, 1, 1),
        (3, "Éclair Air", "Norland", "Ec", "EB", "ECL", "FLASH", "N", 3, 3),
        (4, "", "Norland", None, None, None, None, None, 1, 0), (6, "Éclair Air", "Sudria", None, None, None, None, "Y", 1, 0),
    ]
    assert dict(tuple(r) for r in ids.collect()) == {1: 1, 2: 2, 3: 3, 4: 4, 5: 3, 6: 6, 9: 3}
    assert sorted((r["airline_id"] or 0) for r in routes.collect()) == [0, 2, 3, 3, 3, 77]
    again, _, _ = curation.merge_carriers(masters, routes, os.path.join(scratch_dir, "again"))
    assert again.drop("records").exceptAll(masters.drop("records")).isEmpty() and again.count() == masters.count()


def test_empty_inputs(spark, scratch_dir):
    g = Golden(spark)
    curated, aside = curation.curate_routes(g.route.limit(0), g.airline, g.airport, os.path.join(scratch_dir, "none"))
    assert curated.count() == aside.count() == 0
    nothing = spark.createDataFrame([], "dump_id long, text string")
    records, malformed = curation.load_exported_records(nothing, os.path.join(scratch_dir, "no-records"))
    assert records.count() == malformed.count() == 0
