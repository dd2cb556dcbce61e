"""SQL access to the aviation tables under fixed view names."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from aeroframe.sources.tables import AviationTables

# Who flies often out of where: routes are counted first, so only the busy
# (carrier, airport) pairs meet the carrier names.
FREQUENT_DEPARTURES_SQL = """
WITH busy AS (
  SELECT airline_id, src_airport, COUNT(*) AS departures
  FROM route
  WHERE airline_id IS NOT NULL
  GROUP BY ALL
)
SELECT airline_id, aline.name, busy.src_airport, busy.departures
FROM busy
INNER JOIN aline USING (airline_id)
WHERE busy.departures >= 4
"""


def aviation_views(tables: AviationTables) -> dict[str, DataFrame]:
    """The normalised tables under their view names.

    Carriers are offered twice: as ``airline``, whose id column is ``id``, and
    as ``aline``, where it is ``airline_id`` as in ``route``, so that the two
    join by column name.
    """
    return {
        "airline": tables.airline.withColumnRenamed("airline_id", "id"),
        "airport": tables.airport,
        "route": tables.route,
        "plane": tables.plane,
        "aline": tables.airline,
    }


def sql_over_views(spark: SparkSession, tables: Mapping[str, DataFrame], query: str) -> DataFrame:
    """Register each DataFrame as a session temporary view and run ``query`` over them.

    Views are session-scoped and replace any temporary view of the same name
    in the caller's session; the returned DataFrame is lazy like any other.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
