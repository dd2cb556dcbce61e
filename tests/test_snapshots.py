"""Periods and changes of services between dated snapshots, on small made-up archives."""

import datetime

from aeroframe.plans import snapshots
from aeroframe.sources.tables import AviationTables
from support import data_dir

DAYS = [datetime.date(2030, month, 1) for month in (1, 4, 7, 10)]


def archive(spark, presence):
    """Snapshot rows for services given as {(carrier, source, destination): snapshots in which they appear, twice each}."""
    rows = [(DAYS[i], *service) for service, present in presence.items() for i in present for _ in range(2)]
    return spark.createDataFrame(rows, "snapshot_date date, airline_id long, src_airport string, dest_airport string")


SERVICES = {(1, "A", "B"): [0, 1, 3], (1, "B", "A"): [1, 2], (2, "A", "B"): [3], (2, "a", "B"): [0, 1, 2, 3], (None, "A", "B"): [2]}


def test_periods_end_where_a_service_is_missing(spark):
    out = sorted(tuple(r) for r in snapshots.route_service_periods(archive(spark, SERVICES)).collect())
    assert out == [
        (1, "A", "B", DAYS[0], DAYS[2], 2),
        (1, "A", "B", DAYS[3], None, 1),
        (1, "B", "A", DAYS[1], DAYS[3], 2),
        (2, "A", "B", DAYS[3], None, 1),
        (2, "a", "B", DAYS[0], None, 4),
    ]


def test_changes_start_with_the_second_snapshot(spark):
    out = sorted(tuple(r) for r in snapshots.seasonal_route_changes(archive(spark, SERVICES)).collect())
    assert out == [
        (DAYS[1], 1, "B", "A", "added"),
        (DAYS[2], 1, "A", "B", "dropped"),
        (DAYS[3], 1, "A", "B", "added"),
        (DAYS[3], 1, "B", "A", "dropped"),
        (DAYS[3], 2, "A", "B", "added"),
    ]


def test_empty_archive(spark):
    empty = archive(spark, SERVICES).limit(0)
    assert snapshots.route_service_periods(empty).count() == 0
    assert snapshots.seasonal_route_changes(empty).count() == 0


def test_periods_give_back_every_snapshot_and_changes_alternate(spark):
    table = AviationTables(spark, data_dir("odd")).route_snapshots
    periods = snapshots.route_service_periods(table).cache()
    services = table.where("airline_id is not null").select("snapshot_date", *snapshots.SERVICE).distinct()
    for (date,) in table.select("snapshot_date").distinct().collect():
        want = services.where(services["snapshot_date"] == date).drop("snapshot_date")
        got = snapshots.services_on(periods, date)
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    changes = {}
    for row in sorted(snapshots.seasonal_route_changes(table).collect()):
        changes.setdefault(tuple(row[1:4]), []).append(row["change"])
    assert any(len(c) > 1 for c in changes.values())
    assert all(a != b for c in changes.values() for a, b in zip(c, c[1:]))
