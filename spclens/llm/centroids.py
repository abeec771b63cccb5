"""Exact integer k-means with distance bounds from an n-simplex projection.

A few pivots span a simplex. A vector's distances to the pivots, computed once, place it as
the apex over that base: coordinates within the base and a height above it. For a centroid's
apex the two heights either point the same way or not, which gives a lower and an upper bound
of the distance from a few numbers. Only centroids whose lower bound does not exceed the
smallest upper bound are compared on the full integer vectors, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spclens.session import materialize

PIVOTS = 12
SCALE = 256
# Larger components count as this, so that squared distances fit 64 bits.
LARGEST = 2**27
_PAIRS = 1 << 14


class Simplex:
    """The base simplex over pivots, and apexes over it."""

    def __init__(self, candidates: np.ndarray, size: int = PIVOTS):
        """Take up to `size` pivots, each the candidate farthest from the span of those before."""
        points = candidates.astype(float)
        chosen, rest = [0], points - points[0]
        axes = np.zeros((0, points.shape[1]))
        reach = np.square(rest).sum(axis=1).max() or 1.0
        while len(chosen) < min(size, len(points)):
            heights = np.square(rest).sum(axis=1)
            far = int(heights.argmax())
            # A pivot nearly in the span of the others adds nothing but rounding errors.
            if heights[far] < 1e-6 * reach:
                break
            axis = rest[far] / np.sqrt(heights[far])
            axes, rest = np.vstack([axes, axis]), rest - np.outer(rest @ axis, axis)
            chosen.append(far)
        self.pivots = points[chosen]
        self.corners = (self.pivots[1:] - self.pivots[0]) @ axes.T
        self.inverse = np.linalg.inv(self.corners)
        self.norms = np.square(self.corners).sum(axis=1)

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Coordinates within the base and, last, the height above it, from pivot distances."""
        squares = np.stack([np.square(vectors - p).sum(axis=1) for p in self.pivots], axis=1)
        base = (squares[:, :1] - squares[:, 1:] + self.norms) / 2 @ self.inverse.T
        height = np.sqrt(np.maximum(0, squares[:, 0] - np.square(base).sum(axis=1)))
        return np.column_stack([base, height])


def nearest(
    vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, tops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector (ties: the first) and the squared distance."""
    base = (
        np.square(apexes[:, :-1]).sum(axis=1)[:, None] + np.square(tops[:, :-1]).sum(axis=1)
        - 2 * apexes[:, :-1] @ tops[:, :-1].T
    )
    low = base + np.square(apexes[:, -1:] - tops[:, -1])
    high = base + np.square(apexes[:, -1:] + tops[:, -1])
    # Bounds are rounded; the slack is far above their error.
    slack = 1e-6 * (np.square(apexes).sum(axis=1).max() + np.square(tops).sum(axis=1).max()) + 1e-3
    row, column = np.nonzero(low <= high.min(axis=1)[:, None] + slack)
    exact = np.empty(len(row), np.int64)
    for i in range(0, len(row), _PAIRS):
        part = slice(i, i + _PAIRS)
        exact[part] = np.square(vectors[row[part]] - centroids[column[part]]).sum(axis=1)
    order = np.lexsort((column, exact, row))
    first = order[np.flatnonzero(np.append(True, np.diff(row[order]) != 0))[: len(vectors)]]
    return column[first], exact[first]


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def _lists(rows: np.ndarray) -> pa.Array:
    places = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1])
    return pa.ListArray.from_arrays(places, pa.array(rows.ravel()))


def _projected(simplex: Simplex):
    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                apexes = _lists(simplex.apexes(_matrix(batch.column("vector"), np.int64)))
                yield pa.RecordBatch.from_arrays([*batch.columns, apexes], ["id", "vector", "apex"])

    return projected


def _assigned(simplex: Simplex, centroids: np.ndarray):
    """Each vector's id, centroid and squared distance."""
    tops = simplex.apexes(centroids)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors, apexes = _matrix(batch.column("vector"), np.int64), _matrix(batch.column("apex"), float)
                found, distance = nearest(vectors, apexes, centroids, tops)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array(found.astype(np.int32)), pa.array(distance)],
                    ["id", "cluster", "distance"],
                )

    return assigned


def _summed(simplex: Simplex, centroids: np.ndarray):
    """Per centroid, the number of its vectors (place -1) and the sum of each component."""
    tops = simplex.apexes(centroids)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors, apexes = _matrix(batch.column("vector"), np.int64), _matrix(batch.column("apex"), float)
                found, _ = nearest(vectors, apexes, centroids, tops)
                order = np.argsort(found, kind="stable")
                heads = np.flatnonzero(np.append(True, np.diff(found[order]) != 0))
                ones = np.ones((len(vectors), 1), np.int64)
                sums = np.add.reduceat(np.hstack([ones, vectors])[order], heads, axis=0)
                width = sums.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(found[order[heads]], width).astype(np.int32)),
                        pa.array(np.tile(np.arange(-1, width - 1, dtype=np.int32), len(heads))),
                        pa.array(sums.ravel()),
                    ],
                    ["cluster", "place", "value"],
                )

    return summed


def cluster_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 40,
    rounds: int = 5,
    width: int = 64,
    seed: int = 2,
) -> DataFrame:
    """K-means over vectors turned into integers, floor(256 * x) per component.

    Centroids start as the `k` vectors whose ids have the smallest salted SHA-256. Every round
    assigns each vector to the nearest centroid and moves each centroid to the floor of its
    vectors' mean; one without vectors stays. Then all are assigned once more. All of it is
    exact, so runs agree whatever the partitions.

    Returns per vector the id, `cluster`, `distance` (squared), `cluster_inertia` and `inertia`
    (distances summed over the cluster and over all) and `centroid` (its components).

    Vectors that are null, not `width` long, or with a null or non-finite component are left
    out. Components beyond 2**27 after scaling count as that. Null ids come last in the choice
    of the start; rows with equal ids are told apart by their components. With fewer than `k`
    vectors there are as many centroids as vectors.

    Only centroids, sums per centroid and the `k` first vectors reach the driver.
    """
    spark = vectors.sparkSession
    x = F.col(vector_col).cast("array<double>")
    usable = (F.size(x) == width) & F.forall(x, lambda v: F.abs(v) < float("inf"))
    whole = F.transform(x, lambda v: F.greatest(
        F.least(F.floor(v * SCALE), F.lit(LARGEST)), F.lit(-LARGEST)
    ).cast("long"))
    rows = vectors.where(F.coalesce(usable, F.lit(False))).select(
        F.col(id_col).cast("long").alias("id"), whole.alias("vector")
    )
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    start = rows.orderBy(digest.asc_nulls_last(), "vector").limit(k).collect()
    schema = (
        f"`{id_col}` long, cluster int, distance long, cluster_inertia long, inertia long,"
        " centroid array<long>"
    )
    if not start:
        return spark.createDataFrame([], schema)
    centroids = np.array([r["vector"] for r in start], np.int64)
    simplex = Simplex(centroids)
    placed = materialize(
        rows.mapInArrow(_projected(simplex), "id long, vector array<long>, apex array<double>")
    )
    for _ in range(rounds):
        sums = placed.mapInArrow(_summed(simplex, centroids), "cluster int, place int, value long")
        sums = sums.groupBy("cluster", "place").agg(F.sum(F.col("value").cast("decimal(38,0)")))
        totals = {(cluster, place): int(value) for cluster, place, value in sums.collect()}
        centroids = centroids.copy()
        for cluster in {cluster for cluster, _ in totals}:
            count = totals[cluster, -1]
            centroids[cluster] = [totals[cluster, i] // count for i in range(width)]
    found = materialize(
        placed.mapInArrow(_assigned(simplex, centroids), "id long, cluster int, distance long")
    )
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    total = sum(inertia.values())
    # One row per centroid.
    clusters = F.broadcast(spark.createDataFrame(
        [(c, own, total, centroids[c].tolist()) for c, own in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>",
    ))
    return found.join(clusters, "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )
