"""The carrier activity model: scores, held-out agreement with route evidence, flags."""

from pyspark.sql import functions as F

from aeroframe.plans.activity import airline_activity_model
from aeroframe.sources.normalize import normalize_airlines, normalize_routes
from aeroframe.sources.schemas import AIRLINE_RAW_SCHEMA, ROUTE_RAW_SCHEMA
from aeroframe.sources.tables import AviationTables
from support import data_dir


def test_model_agrees_with_route_evidence_on_held_out_carriers(spark):
    t = AviationTables(spark, data_dir("sf0.1"))
    out = airline_activity_model(t.airline, t.route).cache()
    assert out.count() == t.airline.count()
    assert out.where(F.col("p_operating").isNull() | (F.col("p_operating") < 0) | (F.col("p_operating") > 1)).count() == 0
    # Every carrier is predicted by a fit that has not seen it.
    evidence = F.when(F.col("own_routes") > 0, "Y").otherwise("N")
    agree = out.where(F.col("predicted_active") == evidence).count()
    assert agree >= 0.95 * out.count()
    flagged = out.where("flag_review").collect()
    assert flagged
    assert all((r["active"] == "Y") != (r["p_operating"] > 0.5) for r in flagged)


def test_flags_on_made_up_carriers(spark):
    # Made-up carriers: 1-40 fly many own routes, 41-80 fly none; a few carry the wrong flag.
    airlines = [(str(i), f"C{i}", None, None, None, None, "Land", "Y" if i <= 40 else "N") for i in range(1, 81)]
    airlines[0] = ("1", "C1", None, None, None, None, "Land", "N")
    airlines[79] = ("80", "C80", None, None, None, None, "Land", "Y")
    routes = []
    for i in range(1, 41):
        for j in range(20 + i):
            routes.append((f"A{i}", str(i), f"S{j % (5 + i % 7)}", "1", f"D{j}", "2", "", 0, "P1"))
    airline = normalize_airlines(spark.createDataFrame(airlines, AIRLINE_RAW_SCHEMA))
    route = normalize_routes(spark.createDataFrame(routes, ROUTE_RAW_SCHEMA))
    out = {r["airline_id"]: r for r in airline_activity_model(airline, route).collect()}
    assert out[1]["predicted_active"] == "Y" and out[1]["flag_review"]
    assert out[80]["predicted_active"] == "N" and out[80]["flag_review"]
    assert sum(1 for r in out.values() if r["flag_review"]) == 2


def made_up(spark, carriers):
    """Tables of made-up carriers, given as (flag, number of own routes)."""
    airlines = [(str(i), f"C{i}", None, None, None, None, "Land", flag) for i, (flag, _) in enumerate(carriers)]
    routes = [("AA", str(i), f"S{j % 9}", "1", f"D{j}", "2", "", 0, "P1") for i, (_, own) in enumerate(carriers) for j in range(own)]
    return (
        normalize_airlines(spark.createDataFrame(airlines, AIRLINE_RAW_SCHEMA)),
        normalize_routes(spark.createDataFrame(routes, ROUTE_RAW_SCHEMA)),
    )


def test_leftover_routes_do_not_make_a_carrier_active(spark):
    # Made-up carriers: dormant ones still have one or two stale routes, and every tenth flag is wrong.
    dormant = [("Y" if i % 10 == 0 else "N", 1 + i % 2) for i in range(60)]
    flying = [("N" if i % 10 == 0 else "Y", 40 + i) for i in range(60)]
    out = sorted(airline_activity_model(*made_up(spark, dormant + flying)).collect())
    assert [r["predicted_active"] for r in out] == ["N"] * 60 + ["Y"] * 60
    # Only wrong flags are up for review; the smallest flying carriers are too close to call.
    flagged = {r["airline_id"] for r in out if r["flag_review"]}
    assert flagged <= set(range(0, 120, 10)) and len(flagged) >= 10


def test_one_method_serves_tiny_and_empty_tables(spark):
    assert airline_activity_model(*made_up(spark, [])).count() == 0
    few = airline_activity_model(*made_up(spark, [("Y", 30), ("N", 0), (None, 3)])).collect()
    assert len(few) == 3 and all(0 < r["p_operating"] < 1 for r in few)
