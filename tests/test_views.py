"""SQL over the registered aviation views."""

from aeroframe.sources.views import FREQUENT_DEPARTURES_SQL, sql_over_views
from aeroframe.plans.carriers import known_name_country_airlines
from aeroframe.sources.readers import read_airlines
from aeroframe.sources.views import aviation_views
from fixtures import Golden


def test_caller_sql_runs_over_registered_views(spark):
    g = Golden(spark)
    views = {"airline": g.airline, "airport": g.airport, "route": g.route, "plane": g.plane, "aline": g.airline}
    out = sql_over_views(spark, views, FREQUENT_DEPARTURES_SQL).collect()
    assert [(r["airline_id"], r["name"], r["src_airport"], r["departures"]) for r in out] == [(1, "Alder Air", "AAA", 4)]
    count = sql_over_views(spark, views, "SELECT COUNT(*) AS n FROM route r JOIN airport a ON a.iata = r.src_airport").first()["n"]
    assert count == 7


def test_carriers_are_offered_under_two_id_names(spark):
    views = aviation_views(Golden(spark))
    both = sql_over_views(spark, views, "SELECT COUNT(*) AS n FROM airline JOIN aline ON airline.id = aline.airline_id").first()
    assert both["n"] == views["airline"].count() > 0


def test_carriers_need_a_known_name_and_country(spark):
    # Made-up carriers: only the first has both.
    columns = ["airline_id", "name", "alias", "iata", "icao", "callsign", "country", "active"]
    known = [("1", "Alder"), ("2", "unknown"), ("3", None)]
    rows = [(i, name, "", "", "", "", "Norway", "Y") for i, name in known] + [("4", "Birch", "", "", "", "", "\\N", "Y")]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    assert [row["airline_id"] for row in known_name_country_airlines(raw).collect()] == ["1"]


def test_line_breaks_inside_quoted_names_are_kept(spark, scratch_dir):
    names = ["a\nb", "c\r\nd", "e\rf"]
    for i, name in enumerate(names):
        with open(f"{scratch_dir}/part-{i}.csv", "w", newline="") as file:
            file.write(f'{i},"{name}",,,,,Norway,Y\n')
    found = read_airlines(spark, scratch_dir, raw=True).orderBy("airline_id").collect()
    assert [row["name"] for row in found] == names
