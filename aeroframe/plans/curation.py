"""Tables that hold only usable route records, with the others set aside and explained.

Each job writes both parts in one pass, so that no record is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroframe.operators.blocks import extract_marked_blocks
from aeroframe.operators.tables import materialize
from aeroframe.sources.schemas import ROUTE_COLUMNS
from aeroframe.sources.writers import write_divided, write_table

SERVICE_CODES = ["airline", "src_airport", "dest_airport"]
# Texts that stand for an unknown value in carrier records.
UNKNOWN_TEXTS = ["", "-", "N/A", "null"]


def curate_routes(route: DataFrame, airline: DataFrame, airport: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Writes the distinct routes to the new folder ``path``: (curated routes, routes set aside).

    A route is curated if its carrier id and both airport ids are known; it
    then carries the carrier's name and the airports' names and countries. The
    others keep the nine route columns and say in ``missing`` what is unknown:
    carrier, source, destination, or several of them.
    """
    carriers = airline.select("airline_id", F.col("name").alias("airline_name"), F.lit(True).alias("_carrier"))

    def ends(side: str) -> DataFrame:
        return airport.select(
            F.col("airport_id").alias(f"{side}_airport_id"), F.col("name").alias(f"{side}_name"),
            F.col("country").alias(f"{side}_country"), F.lit(True).alias(f"_{side}"),
        )

    found = (
        route.select(*ROUTE_COLUMNS).dropDuplicates()
        .join(carriers, "airline_id", "left").join(ends("src"), "src_airport_id", "left").join(ends("dest"), "dest_airport_id", "left")
    )
    reasons = {"_carrier": "carrier", "_src": "source", "_dest": "destination"}
    missing = F.concat_ws(", ", *[F.when(F.col(flag).isNull(), F.lit(reason)) for flag, reason in reasons.items()])
    details = ["airline_name", "src_name", "src_country", "dest_name", "dest_country"]
    checked = found.select(*ROUTE_COLUMNS, *details, missing.alias("missing"), (missing == "").alias("known"))
    known, unknown = write_divided(checked, path, "known")
    return known.drop("missing"), unknown.select(*ROUTE_COLUMNS, "missing")


def load_exported_records(dumps: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Writes the lines of each file's last record block to the new folder ``path``: (records, malformed lines).

    A record has five fields between commas: carrier, source, destination,
    stops and equipment. The first three must not be empty and stops must be
    digits; stops too large for an integer are NULL. Malformed lines keep their
    file, line number and text. The line that opens a block is no record.
    """
    lines = extract_marked_blocks(dumps, "dump_id", "text", which="last", opening_line=False)
    fields = F.split("value", ",", -1)
    names = [*SERVICE_CODES, "stops", "equipment"]
    parsed = lines.select("dump_id", "line_no", "value", *[F.get(fields, i).alias(name) for i, name in enumerate(names)], F.size(fields).alias("fields"))
    filled = (F.col("airline") != "") & (F.col("src_airport") != "") & (F.col("dest_airport") != "")
    valid = (F.col("fields") == len(names)) & filled & F.col("stops").rlike(r"\A[0-9]+\z")
    checked = parsed.withColumn("valid", F.coalesce(valid, F.lit(False)))
    checked = checked.withColumn("stops", F.when(F.col("valid"), F.col("stops").try_cast("int"))).drop("fields")
    records, malformed = write_divided(checked, path, "valid")
    return records.drop("value"), malformed.select("dump_id", "line_no", "value")


def reconcile_exported_services(records: DataFrame, route: DataFrame) -> DataFrame:
    """Per exported carrier and pair of codes: its records, the files that hold it, and its rows in ``route`` (0 if it is missing there).

    Both sides are counted before they meet, so a service found in every file joins as one row.
    """
    per_file = records.groupBy(*SERVICE_CODES, "dump_id").agg(F.count(F.lit(1)).alias("records"))
    exported = per_file.groupBy(*SERVICE_CODES).agg(F.sum("records").alias("records"), F.count(F.lit(1)).alias("files"))
    known = route.groupBy(*SERVICE_CODES).agg(F.count(F.lit(1)).alias("route_rows"))
    return exported.join(known, SERVICE_CODES, "left").withColumn("route_rows", F.coalesce("route_rows", F.lit(0).cast("bigint")))


def merge_carriers(airline: DataFrame, route: DataFrame, path: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Merges carrier records of the same company; writes (masters, ids, routes) under the new folder ``path``.

    Records are copies if their names and their countries are equal without
    outer spaces and in lower case. A record that lacks one of the two has no
    copies. The master has the smallest id and that record's name and country;
    every other field comes from the smallest id that knows it. ``ids`` gives the master of
    each original id, and ``routes`` holds all routes under the masters' ids;
    a carrier id without a record stays as it is.
    """
    name, country = F.trim("name"), F.trim("country")
    named = F.coalesce((name != "") & (country != ""), F.lit(False))
    # Never NULL, so that they join as plain keys. A record without copies is told apart by its id.
    company = {
        "_name": F.when(named, F.lower(name)).otherwise(""),
        "_country": F.when(named, F.lower(country)).otherwise(""),
        "_alone": F.when(named, F.lit("")).otherwise(F.coalesce(F.col("airline_id").cast("string"), F.lit(""))),
    }
    records = airline.withColumns(company)

    def first_known(column: str) -> F.Column:
        known = ~F.col(column).isin(UNKNOWN_TEXTS)
        return F.min(F.when(known, F.struct("airline_id", column)))[column].alias(column)

    head = F.min(F.struct("airline_id", name.alias("name"), country.alias("country")))
    merged = records.groupBy(*company).agg(
        head.alias("head"), *[first_known(c) for c in ("alias", "iata", "icao", "callsign", "active")], F.count(F.lit(1)).alias("records")
    )
    merged = materialize(merged.select(*company, "head.*", "alias", "iata", "icao", "callsign", "active", "records"), "merged-carriers")

    masters = merged.select(*company, F.col("airline_id").alias("master_id"))
    spark = airline.sparkSession
    write_table(records.select("airline_id", *company).distinct().join(masters, [*company]).groupBy("airline_id").agg(F.min("master_id").alias("master_id")), f"{path}/ids")
    ids = spark.read.parquet(f"{path}/ids")

    moved = route.join(ids, "airline_id", "left").withColumn("airline_id", F.coalesce("master_id", "airline_id"))
    write_table(moved.select(*route.columns), f"{path}/routes")
    routes = spark.read.parquet(f"{path}/routes")

    flown = routes.groupBy("airline_id").agg(F.count(F.lit(1)).alias("routes"))
    counted = merged.drop(*company).join(flown, "airline_id", "left").withColumn("routes", F.coalesce("routes", F.lit(0).cast("bigint")))
    write_table(counted, f"{path}/masters")
    return spark.read.parquet(f"{path}/masters"), ids, routes
