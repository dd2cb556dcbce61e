"""k-means clustering in whole numbers, with centroids filtered by the simplex of a few pivots.

Vectors are turned into integers, so distances, means and ties are exact and
the result does not depend on how the rows are spread over the cluster.

The distances of a vector to a few fixed pivots are those of the corners of a
simplex to its apex. Its apex coordinates are computed once and stored with the
vector. For two vectors, the Euclidean distance of their apexes is at most
their own distance; with the last coordinate of one of them negated, it is at
least that. So each round compares a vector with all centroids on a few
coordinates, and in full only with the centroids that can be the nearest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroframe.operators.tables import materialize

PIVOTS = 40
# Components are limited to this, so that squared distances fit 64 bits.
LARGEST = 1 << 24
# A pivot must lie this far, as a share of the widest distance, outside the span of the pivots before it.
LEAST_HEIGHT = 0.05
# Room for rounding in the bounds, as a share of the squared lengths compared.
MARGIN = 1e-6


def whole_vector(vector: Column, scale: int) -> Column:
    """Every component times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(scale))))


def is_complete(vector: Column, size: int) -> Column:
    """Whether a vector has ``size`` components, all of them finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < F.lit(float("inf"))))
    return F.coalesce((F.size(vector) == size) & finite, F.lit(False))


def _squared(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Exact squared distances between every row and every point."""
    return np.stack([((rows - point) ** 2).sum(axis=1) for point in points], axis=1)


@dataclass
class Simplex:
    """Pivots, and the lower triangular coordinates of all but the first, which is the origin."""

    pivots: np.ndarray
    corners: np.ndarray

    @classmethod
    def spanned_by(cls, points: np.ndarray, limit: int = PIVOTS) -> Simplex:
        """Chooses up to ``limit`` of ``points`` as pivots, each the farthest from the span of those before it."""
        left = (points - points[0]).astype(float)
        widest = np.sqrt((left**2).sum(axis=1).max())
        chosen, axes = [0], []
        while len(chosen) < limit:
            heights = np.sqrt((left**2).sum(axis=1))
            far = int(heights.argmax())
            if heights[far] <= LEAST_HEIGHT * widest:
                break
            axes.append(left[far] / heights[far])
            left -= np.outer(left @ axes[-1], axes[-1])
            chosen.append(far)
        pivots = points[chosen]
        if not axes:
            return cls(pivots, np.zeros((0, 0)))
        return cls(pivots, np.tril((pivots[1:] - pivots[0]) @ np.array(axes).T))

    def apexes(self, rows: np.ndarray) -> np.ndarray:
        """Apex coordinates of ``rows``, from their distances to the pivots; the last one is the height, 0 or more."""
        squared = _squared(rows, self.pivots).astype(float)
        base = np.zeros((len(rows), 0))
        if len(self.corners):
            # The distances to the origin and to a corner give the apex's product with that corner.
            products = (squared[:, :1] + (self.corners**2).sum(axis=1) - squared[:, 1:]) / 2
            base = np.linalg.solve(self.corners, products.T).T
        height = np.sqrt(np.maximum(squared[:, 0] - (base**2).sum(axis=1), 0))
        return np.column_stack([base, height])


def nearest(rows: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, centroid_apexes: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """(number of the nearest centroid, squared distance to it, full comparisons made); ties go to the smaller number."""
    lengths = (apexes**2).sum(axis=1)[:, None] + (centroid_apexes**2).sum(axis=1)
    flat = lengths - 2 * apexes[:, :-1] @ centroid_apexes[:, :-1].T
    heights = 2 * np.outer(apexes[:, -1], centroid_apexes[:, -1])
    closest, farthest = flat - heights, flat + heights
    room = MARGIN * (lengths + 1)
    # One full comparison, with the centroid that promises most, tightens the limit set by the upper bounds.
    promising = ((rows - centroids[closest.argmin(axis=1)]) ** 2).sum(axis=1)
    limit = np.minimum((farthest + room).min(axis=1), promising)
    possible = closest - room <= limit[:, None]
    row, centroid = np.nonzero(possible)
    exact = ((rows[row] - centroids[centroid]) ** 2).sum(axis=1)
    starts = np.flatnonzero(np.diff(row, prepend=-1))
    best = np.minimum.reduceat(exact, starts)
    # Candidates of a row are in ascending order, so the first one at the least distance has the smallest number.
    winners = np.flatnonzero(exact == best[row])
    first = winners[np.flatnonzero(np.diff(row[winners], prepend=-1))]
    return centroid[first], best, len(row)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def _with_apexes(vectors: DataFrame, simplex: Simplex, size: int) -> DataFrame:
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apexes = simplex.apexes(_matrix(batch.column("vector"), size))
            offsets = pa.array(np.arange(len(apexes) + 1, dtype=np.int32) * apexes.shape[1])
            column = pa.ListArray.from_arrays(offsets, pa.array(apexes.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, "apex"])

    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.mapInArrow(project, f"id {kind}, vector array<bigint>, apex array<double>")


def _moved(points: DataFrame, centroids: np.ndarray, simplex: Simplex) -> np.ndarray:
    """The mean of each centroid's vectors, rounded down; a centroid without vectors stays."""
    count, size = centroids.shape
    places = simplex.apexes(centroids)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, members = np.zeros((count, size), np.int64), np.zeros(count, np.int64)
        for batch in batches:
            rows = _matrix(batch.column("vector"), size)
            cluster, _, _ = nearest(rows, _matrix(batch.column("apex"), places.shape[1]), centroids, places)
            order = np.argsort(cluster, kind="stable")
            starts = np.flatnonzero(np.diff(cluster[order], prepend=-1))
            totals[cluster[order[starts]]] += np.add.reduceat(rows[order], starts)
            members += np.bincount(cluster, minlength=count)
        cluster, component = np.divmod(np.arange(count * size), size)
        columns = [cluster.astype(np.int32), component.astype(np.int32), totals.ravel(), np.repeat(members, size)]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["cluster", "component", "total", "members"])

    sums = points.select("vector", "apex").mapInArrow(add_up, "cluster int, component int, total bigint, members bigint")
    moved = centroids.copy()
    means = sums.groupBy("cluster", "component").agg(F.sum("total").alias("total"), F.sum("members").alias("members"))
    for row in means.where("members > 0").collect():
        moved[row["cluster"], row["component"]] = row["total"] // row["members"]
    return moved


def _assigned(points: DataFrame, centroids: np.ndarray, simplex: Simplex) -> DataFrame:
    """(id, cluster, distance) of every point."""
    places = simplex.apexes(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column("vector"), centroids.shape[1])
            cluster, distance, _ = nearest(rows, _matrix(batch.column("apex"), places.shape[1]), centroids, places)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"]
            )

    return points.mapInArrow(assign, f"id {points.schema['id'].dataType.simpleString()}, cluster int, distance bigint")


def cluster_vectors(
    table: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    size: int = 64,
    clusters: int = 40,
    rounds: int = 5,
    scale: int = 256,
    seed: int = 2,
) -> DataFrame:
    """(id, cluster, distance, cluster_inertia, inertia, centroid_sha256) of every complete vector.

    Vectors are kept if they have exactly ``size`` components, none NULL or not
    finite. The first centroids are the vectors with the smallest SHA-256 of
    ``seed:id``; of rows that share an id, those with smaller components come
    first. Each round moves every centroid to the mean of its vectors, rounded
    down. ``distance`` is squared, and the inertias are its sums over the
    cluster and over all vectors. With fewer vectors than ``clusters`` there
    are as many centroids as vectors, and without any the result is empty.
    Components beyond 2^24 after scaling raise an error. Only centroids and
    their sums, at most ``clusters`` rows of ``size`` numbers, pass through the
    driver.
    """
    vector = F.col(vector_col)
    whole = table.where(is_complete(vector, size)).select(F.col(id_col).alias("id"), whole_vector(vector, scale).alias("vector"))
    too_large = F.exists("vector", lambda x: F.abs(x) > LARGEST)
    whole = whole.withColumn("vector", F.when(too_large, F.raise_error(F.lit("vector component too large"))).otherwise(F.col("vector")))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = whole.select("vector", draw.alias("draw")).orderBy("draw", "vector").limit(clusters).collect()
    if not first:
        return whole.select(
            "id", F.lit(0).alias("cluster"), *[F.lit(0).cast("bigint").alias(c) for c in ("distance", "cluster_inertia", "inertia")],
            F.lit("").alias("centroid_sha256"),
        )
    centroids = np.array([row["vector"] for row in first], dtype=np.int64)
    simplex = Simplex.spanned_by(centroids)
    points = materialize(_with_apexes(whole, simplex, size), "apexes")
    for _ in range(rounds):
        centroids = _moved(points, centroids, simplex)

    assigned = materialize(_assigned(points, centroids, simplex), "clusters")
    inertia = {row["cluster"]: row["inertia"] for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]
    facts = [(number, total, sum(inertia.values()), digests[number]) for number, total in inertia.items()]
    facts = table.sparkSession.createDataFrame(facts, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return assigned.join(F.broadcast(facts), "cluster").select("id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
