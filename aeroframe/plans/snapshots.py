"""How the route network changes between dated snapshots of the route table.

A service is a carrier id with a source and a destination code. It is present
in a snapshot that has at least one row for it; rows without a carrier id are
no service. All results derive from each service's periods, the longest runs of
successive snapshots in which it is present.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SERVICE = ["airline_id", "src_airport", "dest_airport"]


def snapshot_calendar(snapshots: DataFrame) -> DataFrame:
    """(snapshot_date, number, next_date) of every snapshot in the table, in date order.

    The windows run over one row per snapshot, not over the routes.
    """
    by_date = Window.orderBy("snapshot_date")
    dates = snapshots.select("snapshot_date").where(F.col("snapshot_date").isNotNull()).distinct()
    return dates.select(
        "snapshot_date", F.row_number().over(by_date).alias("number"), F.lead("snapshot_date").over(by_date).alias("next_date")
    )


def _runs(snapshots: DataFrame) -> DataFrame:
    """One row per period, with the number of its first snapshot.

    Rows shrink to one per service and snapshot before the shuffle. A window
    holds one service, which has at most as many rows as there are snapshots.
    """
    present = snapshots.where(F.col("airline_id").isNotNull()).select(*SERVICE, "snapshot_date").distinct()
    # One row per snapshot.
    dated = present.join(F.broadcast(snapshot_calendar(snapshots)), "snapshot_date")
    run = F.col("number") - F.row_number().over(Window.partitionBy(*SERVICE).orderBy("number"))
    return dated.withColumn("run", run).groupBy(*SERVICE, "run").agg(
        F.min("number").alias("first"),
        F.min("snapshot_date").alias("valid_from"),
        F.max_by("next_date", "number").alias("valid_to"),
        F.count(F.lit(1)).alias("snapshots"),
    )


def route_service_periods(snapshots: DataFrame) -> DataFrame:
    """Per service and period: its first date, the date from which the service is gone (NULL if it is not), and its snapshots."""
    return _runs(snapshots).select(*SERVICE, "valid_from", "valid_to", "snapshots")


def services_on(periods: DataFrame, date: datetime.date) -> DataFrame:
    """The services that are valid on ``date``, which need not be the date of a snapshot."""
    open_ended = F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(date))
    return periods.where((F.col("valid_from") <= F.lit(date)) & open_ended).select(*SERVICE)


def seasonal_route_changes(snapshots: DataFrame) -> DataFrame:
    """(snapshot_date, service, change): services added or dropped since the snapshot before.

    A period begins with an addition, unless it begins with the first snapshot
    of all, and ends with a drop, unless it still lasts.
    """
    added = F.when(F.col("first") > 1, F.struct(F.col("valid_from").alias("snapshot_date"), F.lit("added").alias("change")))
    dropped = F.when(F.col("valid_to").isNotNull(), F.struct(F.col("valid_to").alias("snapshot_date"), F.lit("dropped").alias("change")))
    changes = _runs(snapshots).select(*SERVICE, F.explode(F.array_compact(F.array(added, dropped))).alias("event"))
    return changes.select("event.snapshot_date", *SERVICE, "event.change")
