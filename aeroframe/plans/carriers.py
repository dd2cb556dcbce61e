"""Carrier and airport table reports: marker cleaning, grouping and coverage by country.

The cleaning reports work on raw records (markers still text), as the source
data arrives; the others take normalised tables. Country coverage questions
are answered with distinct-then-semi-join plans rather than by building the
carrier-by-airport product first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroframe.functions.cleaning import (
    AIRLINE_MARKER_RULES,
    UNKNOWN,
    fill_defaults_by_type,
    fill_nulls,
    filter_known,
    recode_values,
    regex_replace_columns,
    replace_and_nvl,
    replace_if_suffix,
    replace_sentinels,
    replace_values,
    translate_chars,
)
from aeroframe.operators.tables import fill_rate_by_group, first_row_per_group, pairs_by_key, rows_beyond_nth, with_group_size
from aeroframe.sources.schemas import AIRLINE_COLUMNS, MISSING_MARKER

# --------------------------------------------------------------------------
# Cleaning raw carrier records
# --------------------------------------------------------------------------


def clean_airline_markers(raw_airline: DataFrame) -> DataFrame:
    """Per-column markers of raw carrier records become ``unknown``, each column with its own marker set."""
    return replace_sentinels(raw_airline, AIRLINE_MARKER_RULES, UNKNOWN)


def fill_unknown_defaults(raw_airport: DataFrame) -> DataFrame:
    """Missing strings (NULL or the marker) become ``(unknown)``, NULL integers -1; doubles untouched."""
    return fill_defaults_by_type(raw_airport)


def fill_true_nulls(raw_airline: DataFrame, defaults: dict | None = None) -> DataFrame:
    """Only true NULLs of the listed columns are filled; marker text stays."""
    if defaults is None:
        defaults = {c: UNKNOWN for c in ("alias", "iata", "icao", "callsign", "country")}
    return fill_nulls(raw_airline, defaults)


def replace_marker_cells(raw_airline: DataFrame) -> DataFrame:
    """Whole text cells equal to ``\\N``, ``null`` or ``-`` become ``unknown`` in every string column."""
    return replace_values(raw_airline, (MISSING_MARKER, "null", "-"), UNKNOWN)


def regex_replace_codes(raw_airline: DataFrame) -> DataFrame:
    """One cleaned column per rule, every match inside the value replaced."""
    rules = [
        ("icao_na", "icao", "N/A", UNKNOWN),
        ("iata_dash", "iata", "-", UNKNOWN),
        ("iata_null", "iata", "null", UNKNOWN),
    ]
    return regex_replace_columns(raw_airline, rules, keep=["airline_id"])


def alias_suffix_replace(raw_airline: DataFrame) -> DataFrame:
    """Where an alias ends in capital N, every capital N in it becomes ``null``."""
    return replace_if_suffix(raw_airline, "alias", "N", "N", "null")


def translate_marker_chars(raw_airline: DataFrame) -> DataFrame:
    """Callsign with backslash mapped to ``a`` and capital N deleted; a lone ``a`` then becomes ``null``."""
    out = translate_chars(raw_airline, "callsign", "\\N", "a", out="callsign_clean", lone=("a", "null"))
    return out.select("airline_id", "callsign", "callsign_clean")


def alias_replace_nvl(raw_airline: DataFrame) -> DataFrame:
    """Literal ``\\N`` inside aliases becomes ``unknown``; NULL codes, callsigns and countries become ``unknown``."""
    out = replace_and_nvl(
        raw_airline,
        {"alias": (MISSING_MARKER, UNKNOWN)},
        {c: UNKNOWN for c in ("iata", "icao", "callsign", "country")},
    )
    return out.select(*AIRLINE_COLUMNS)


def recode_active_flag(raw_airline: DataFrame) -> DataFrame:
    """Activity code to label: Y active, N defunct, NULL empty, anything else unchanged."""
    out = recode_values(raw_airline, "active", {"Y": "active", "N": "defunct"}, "", "active_label")
    return out.select("airline_id", "active", "active_label")


def known_country_airlines(raw_airline: DataFrame) -> DataFrame:
    """Carriers whose country, after the marker cleaning, is not ``unknown``."""
    cleaned = clean_airline_markers(raw_airline)
    return filter_known(cleaned, ["country"]).select("airline_id", "name", "country")


def known_name_country_airlines(raw_airline: DataFrame) -> DataFrame:
    """Carriers whose country and name, after the marker cleaning, are both known."""
    cleaned = clean_airline_markers(raw_airline)
    return filter_known(cleaned, ["country", "name"]).select("airline_id", "name", "country")


# --------------------------------------------------------------------------
# Filters and grouping on normalised tables
# --------------------------------------------------------------------------


def active_airlines(airline: DataFrame) -> DataFrame:
    """Carriers whose activity flag is exactly ``Y``."""
    return airline.where(F.col("active") == F.lit("Y"))


def extra_same_name_airlines(airline: DataFrame, n: int = 3) -> DataFrame:
    """Carriers numbered above ``n`` (by id) among those sharing name and country."""
    rows = rows_beyond_nth(airline, ["name", "country"], "airline_id", n, out="row_no")
    return rows.select("airline_id", "name", "country", "row_no")


def one_airline_per_name_country(airline: DataFrame) -> DataFrame:
    """One carrier per (name, country): the one with the smallest id."""
    return first_row_per_group(airline, ["name", "country"], "airline_id", ["airline_id", "name", "country"])


def shared_airline_codes(airline: DataFrame) -> DataFrame:
    """Carrier IATA codes held by two or more carriers, with how many of them are active."""
    iata = F.col("iata")
    valid = airline.where(iata.isNotNull() & ~iata.isin("", "-", "null"))
    return (
        valid.groupBy("iata")
        .agg(F.count(F.lit(1)).alias("carriers"), F.count_if(F.col("active") == "Y").alias("active_carriers"))
        .where(F.col("carriers") >= 2)
    )


def callsign_fill_rate_by_country(airline: DataFrame) -> DataFrame:
    """Per country: carriers with a callsign, carriers with the country filled, and the percentage."""
    return fill_rate_by_group(airline, "callsign", "country", "filled", "with_country", "pct")


def airports_with_country_count(airport: DataFrame) -> DataFrame:
    """Each airport's id, name and country with the number of airports in its country."""
    sized = with_group_size(airport.select("airport_id", "name", "country"), "country", "airports_in_country")
    return sized.select("airport_id", "name", "country", "airports_in_country")


def distinct_airport_names(airport: DataFrame) -> DataFrame:
    """Distinct (name, country) pairs."""
    return airport.select("name", "country").distinct()


def shared_plane_codes(plane: DataFrame) -> DataFrame:
    """Aircraft IATA codes shared by two or more types, with the sorted type names."""
    return (
        plane.where(F.col("iata").isNotNull())
        .groupBy("iata")
        .agg(F.count(F.lit(1)).alias("types"), F.array_sort(F.collect_list("name")).alias("names"))
        .where(F.col("types") >= 2)
    )


# --------------------------------------------------------------------------
# Coverage by country
# --------------------------------------------------------------------------


def countries_with_active_airline_and_airport(airline: DataFrame, airport: DataFrame) -> DataFrame:
    """Countries with at least one carrier flagged exactly Y and at least one airport; NULL never qualifies."""
    active = active_airlines(airline).where(F.col("country").isNotNull()).select("country").distinct()
    return active.join(airport.select("country"), "country", "left_semi")


def countries_with_airline_and_airport(airline: DataFrame, airport: DataFrame) -> DataFrame:
    """Countries present in both tables, ignoring activity; NULL matches NULL (set intersection)."""
    return airline.select("country").intersect(airport.select("country"))


def airline_airports_by_country(raw_airline: DataFrame, raw_airport: DataFrame) -> DataFrame:
    """Every known-country carrier with each airport of its country; carriers without one kept with NULL.

    The output grows with the product of carrier and airport counts per
    country; that size is inherent to the question, and ``pairs_by_key``
    shares a large country among all tasks.
    """
    carriers = known_country_airlines(raw_airline).select("airline_id", "country", F.col("name").alias("airline_name"))
    airports = raw_airport.select("airport_id", "country", F.col("name").alias("airport_name"))
    pairs = pairs_by_key(carriers, airports, "country", "airline_id", "airport_id", "left")
    return pairs.select("country", "airline_name", "airport_name")


def airline_airport_pairs_per_country(raw_airline: DataFrame, raw_airport: DataFrame) -> DataFrame:
    """Per carrier country: rows of the carrier-airport pairing, computed without building it.

    Each side is counted per country first; the pairing has carriers times
    the larger of airports and 1 rows per country.
    """
    carriers = known_country_airlines(raw_airline).groupBy("country").agg(F.count(F.lit(1)).alias("carriers"))
    airports = raw_airport.groupBy("country").agg(F.count(F.lit(1)).alias("airports"))
    joined = carriers.join(airports, "country", "left")
    return joined.select(
        "country",
        (F.col("carriers") * F.greatest(F.coalesce(F.col("airports"), F.lit(0)), F.lit(1))).cast("bigint").alias("pairs"),
    )


def airline_airports_matched(raw_airline: DataFrame, raw_airport: DataFrame) -> DataFrame:
    """Raw airports and raw carriers with equal country text, matches only, no cleaning."""
    airports = raw_airport.select("airport_id", F.col("name").alias("airport_name"), "country")
    carriers = raw_airline.select("airline_id", "country", F.col("name").alias("airline_name"))
    pairs = pairs_by_key(carriers, airports, "country", "airline_id", "airport_id")
    return pairs.select("airport_name", "country", "airline_name")
