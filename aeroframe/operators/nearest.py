"""The nearest other point for every point on a sphere.

Points lie in three-dimensional space, cut into cubes, so the 180th meridian
and the poles need no special care. A point is compared with the points in its
own cube and the 26 around it. If the nearest of them is no farther than the
side of a cube, no other point can be nearer, and the point is done. The others
go on with cubes eight times as wide, until none is left. Most points find
their neighbour in small cubes, so no step compares all points with each other.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroframe.functions.geo import EARTH_RADIUS_KM, haversine_km
from aeroframe.operators.tables import materialize

FIRST_CELL_KM = 4.0
GROWTH = 8
# Room for rounding when a distance is compared with the side of a cube.
MARGIN = 1e-9


def _cubes(side: float, around: int) -> Column:
    """The cube that holds a point at (x, y, z), or with ``around=1`` also its neighbours."""
    steps = range(-around, around + 1)
    own = [F.floor(F.col(axis) / side) for axis in ("x", "y", "z")]
    return F.array(*[F.struct(*[(c + d).alias(n) for c, d, n in zip(own, (i, j, k), "ijk")]) for i in steps for j in steps for k in steps])


def _same_spot(points: DataFrame, spots: DataFrame) -> DataFrame:
    """(id, other_id, distance_km) of points that share their coordinates with another one: the smallest other id at no distance."""
    shared = points.join(spots.where("points > 1").select("latitude", "longitude", F.col("id").alias("first")), ["latitude", "longitude"])
    second = shared.where(F.col("id") != F.col("first")).groupBy("first").agg(F.min("id").alias("second"))
    other = F.when(F.col("id") == F.col("first"), F.col("second")).otherwise(F.col("first"))
    return shared.join(second, "first").select("id", other.alias("other_id"), F.lit(0.0).alias("distance_km"))


def nearest_on_sphere(points: DataFrame) -> DataFrame:
    """(id, other_id, distance_km) for every row of ``points`` (id, latitude, longitude in degrees).

    Distances are great-circle distances on the earth, ties go to the smaller
    id, and there is no upper limit. Ids must be unique; rows without an id or
    coordinates are left out. A single point has no neighbour and gives no row.
    """
    points = points.where(F.col("id").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    points = materialize(points.select("id", "latitude", "longitude"), "points")
    # Of points at one place only that with the smallest id can be the neighbour of one elsewhere.
    spots = points.groupBy("latitude", "longitude").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("points"))
    lat, lon = F.radians("latitude"), F.radians("longitude")
    spots = spots.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})
    spots = materialize(spots, "places")

    answers = [_same_spot(points, spots)]
    waiting, side = spots.where("points = 1"), FIRST_CELL_KM / EARTH_RADIUS_KM
    while not waiting.isEmpty():
        held = spots.select(
            F.explode(_cubes(side, 0)).alias("cube"), F.col("id").alias("other_id"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon")
        )
        distance = haversine_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon"))
        nearest = (
            waiting.withColumn("cube", F.explode(_cubes(side, 1)))
            .join(held, "cube")
            .where(F.col("id") != F.col("other_id"))
            .groupBy("id")
            .agg(F.min(F.struct(distance.alias("distance_km"), "other_id")).alias("nearest"))
        )
        # The arc over a chord as long as the side; two is the longest chord.
        reach = 2 * EARTH_RADIUS_KM * math.asin(side / 2) * (1 - MARGIN) if side < 2 else math.inf
        known = F.coalesce(F.col("nearest.distance_km") <= F.lit(reach), F.lit(False))
        searched = materialize(waiting.join(nearest, "id", "left").withColumn("known", known), "nearest")
        answers.append(searched.where("known").select("id", "nearest.other_id", "nearest.distance_km"))
        if side >= 2:
            break
        waiting, side = searched.where("not known").drop("nearest", "known"), side * GROWTH
    return reduce(DataFrame.unionByName, answers)
