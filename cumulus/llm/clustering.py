"""Centroid clustering of vectors in whole numbers, so that every machine gets the same clusters.

Most centroids are ruled out without a look at a vector's components.  The distances
from a vector to a few pivots are worked out once and kept.  Together with the pivots'
own distances they fix the apex of a simplex over the pivots.  Two apexes lie at most as
far apart as their vectors do; with one mirrored at the base, at least as far.  Centroids
whose lower bound is above another's upper bound can't be nearest; those that are left
are compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm.storage import stored

#: Largest whole number in a vector; squared distances of 64 of them fit into 64 bits.
LARGEST = 1 << 27
#: Bounds closer than this share of the squared distances at hand count as equal, as they are rounded.
ROUNDING = 1e-5
#: Pairs of a vector and a centroid looked at together.
PAIRS = 1 << 16


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact squared distance of each point to each of a few others."""
    return np.stack([((points - other)**2).sum(axis=1) for other in others], axis=1)


class Simplex:
    """A simplex whose corners are pivots, and the apexes over it that distances to them give.

    Pivots that lie almost in the plane of those before are left out, as they would
    magnify rounding errors.
    """

    def __init__(self, pivots: np.ndarray):
        chosen, corners = [0], np.zeros((0, 0))
        squared = squared_distances(pivots, pivots).astype(float)
        for i in range(1, len(pivots)):
            inner = (squared[0, i] + squared[0, chosen[1:]] - squared[i, chosen[1:]]) / 2
            own = np.linalg.solve(corners, inner) if len(corners) else inner
            height = squared[0, i] - (own**2).sum()
            if height > 0.01 * squared[0, i]:
                corners = np.block([[corners, np.zeros((len(corners), 1))], [own, np.sqrt(height)]])
                chosen.append(i)
        self.pivots = pivots[chosen]
        self.inverse = np.linalg.inv(corners) if len(corners) else corners
        self.squares = squared[0, chosen[1:]]

    def apexes(self, points: np.ndarray) -> np.ndarray:
        """Coordinates of the apexes; the last one is the height above the pivots."""
        squared = squared_distances(points, self.pivots).astype(float)
        base = ((squared[:, :1] + self.squares - squared[:, 1:]) / 2) @ self.inverse.T
        height = np.sqrt(np.maximum(squared[:, 0] - (base**2).sum(axis=1), 0))
        return np.c_[base, height]


def nearest(points: np.ndarray, apexes: np.ndarray, centroids: np.ndarray,
            tops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number, squared distance) of each point's nearest centroid; of equally near ones the smallest number.

    apexes and tops are the apexes of points and centroids.
    """
    numbers, distances = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    step = max(1, PAIRS // len(centroids))
    for i in range(0, len(points), step):
        some, apex = points[i:i + step], apexes[i:i + step, None]
        base = ((apex[..., :-1] - tops[:, :-1])**2).sum(axis=2)
        lower, upper = base + (apex[..., -1] - tops[:, -1])**2, base + (apex[..., -1] + tops[:, -1])**2
        slack = ROUNDING * ((apex**2).sum(axis=2) + (tops**2).sum(axis=1).max())
        row, number = np.nonzero(lower <= upper.min(axis=1, keepdims=True) + slack)
        squared = ((some[row] - centroids[number])**2).sum(axis=1)
        # Each point's pairs stand together, in the order of centroids.
        order = np.lexsort((number, squared, row))
        first = order[np.r_[True, row[1:] != row[:-1]]]
        numbers.append(number[first])
        distances.append(squared[first])
    return np.concatenate(numbers), np.concatenate(distances)


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(rows, -1)


def whole_vectors(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """(vec_id, point) of the vectors with `size` finite components, each times `scale` and rounded down."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", "embedding").where((F.size("embedding") == size) & finite).select(
        F.col("vec_id").cast("long"),
        F.transform("embedding", lambda x: F.floor(scale * x.cast("double")).cast("long")).alias("point"))


def _with_apexes(simplex: Simplex):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            points = _matrix(batch.column(1), batch.num_rows)
            if np.abs(points).max() > LARGEST:
                raise ValueError(f"vectors may hold numbers up to {LARGEST} once scaled; larger distances don't fit")
            apexes = simplex.apexes(points)
            at = np.arange(0, apexes.size + 1, apexes.shape[1], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.ListArray.from_arrays(at, apexes.ravel())], ["vec_id", "point", "apex"])
    return run


def _sums(centroids: np.ndarray, tops: np.ndarray):
    """Per cluster, number and componentwise sum of a task's vectors."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for batch in batches:
            if batch.num_rows:
                points = _matrix(batch.column(0), batch.num_rows)
                cluster, _ = nearest(points, _matrix(batch.column(1), batch.num_rows), centroids, tops)
                for k in range(len(centroids)):
                    sums[k] += np.r_[np.count_nonzero(cluster == k), points[cluster == k].sum(axis=0)]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["place", "value"])
    return run


def _assigned(centroids: np.ndarray, tops: np.ndarray):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster, squared = nearest(*(_matrix(batch.column(i), batch.num_rows) for i in (1, 2)), centroids, tops)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(cluster, pa.int32()), pa.array(squared)], ["vec_id", "cluster", "distance"])
    return run


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, size: int = 64, scale: int = 1024,
                    seed: int = 3) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, cluster, distance) of every vector that counts, and the final centroids in whole numbers.

    vectors: vec_id (whole numbers) and embedding; other columns are ignored.  A vector
    counts if it has `size` components, none null or non-finite; the others give no row.
    Clusters start from the vectors whose ids have the smallest hashes; with fewer vectors
    there are fewer clusters.  `rounds` times vectors go to the nearest centroid, of equally
    near ones to the first, and centroids move to the mean of theirs, rounded down; empty
    ones stay.  Repeated rows count as often as they stand there.  distance is squared.
    """
    points = whole_vectors(vectors, size, scale)
    by_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    start = points.orderBy(by_hash, "point").limit(clusters).collect()
    if not start:
        return points.selectExpr("vec_id", "0 AS cluster", "0L AS distance"), np.zeros((0, size), np.int64)
    centroids = np.array([row.point for row in start], np.int64)
    simplex = Simplex(centroids)
    kept = stored(points.mapInArrow(_with_apexes(simplex), "vec_id long, point array<long>, apex array<double>"))
    for _ in range(rounds):
        sums = np.zeros((len(centroids), size + 1), np.int64)
        found = (kept.select("point", "apex").mapInArrow(_sums(centroids, simplex.apexes(centroids)), "place long, value long")
                 .groupBy("place").agg(F.sum("value")).collect())
        for place, value in found:
            sums.flat[place] = value
        full = sums[:, 0] > 0
        centroids = centroids.copy()
        centroids[full] = sums[full, 1:] // sums[full, :1]
    return kept.mapInArrow(_assigned(centroids, simplex.apexes(centroids)), "vec_id long, cluster int, distance long"), centroids


def clusters_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's cluster and squared distance, with its cluster's and all clusters' total and the centroid's hash."""
    found, centroids = cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    found = stored(found)
    hashes = [(k, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for k, c in enumerate(centroids.tolist())]
    totals = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    # One row for each cluster.
    totals = totals.crossJoin(totals.agg(F.sum("cluster_inertia").alias("inertia"))).join(
        spark.createDataFrame(hashes, "cluster int, centroid_sha256 string"), "cluster")
    return found.join(F.broadcast(totals), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
