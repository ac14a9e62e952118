"""Cluster vectors around centroids with exact integer distances.

Vectors are scaled to whole numbers once and stored. Each round builds a
vantage-point tree over the centroids and broadcasts it; the tasks look up the
nearest centroid of their vectors and return sums per centroid, so a round moves
a few thousand numbers whatever the number of vectors, and no vector is
shuffled. Whole numbers add up to the same sums in any order, so reruns and
lost executors change nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.session import cut_lineage, ship_package
from salescast.sources.tables import scan_table

DIMENSIONS = 64
CLUSTERS = 40
ROUNDS = 5
SCALE = 256
LARGEST = float(1 << 18)  # component size up to which squared distances of 64 components fit into a long
LEAF_SIZE = 4
_VECTORS_AT_ONCE = 4096


class VantageTree:
    """Centroids split by their distance from a vantage point, again and again down to small leaves."""

    def __init__(self, points: np.ndarray, leaf_size: int = LEAF_SIZE):
        self.points = points.astype(np.int64)
        self.members: list[np.ndarray] = []  # per node: the centroids that it compares, in ascending order
        self.children: list[list[tuple[int, float, float]]] = []  # node, least and greatest distance from the vantage point
        self._grow(np.arange(len(points)), leaf_size)

    def _grow(self, numbers: np.ndarray, leaf_size: int) -> int:
        node = len(self.members)
        self.members.append(numbers if len(numbers) <= leaf_size else numbers[:1])
        self.children.append([])
        if len(numbers) > leaf_size:
            rest = numbers[1:]
            away = np.sqrt(_squared(self.points[numbers[:1]], self.points[rest])[0])
            order = np.argsort(away, kind="stable")
            for half in np.array_split(order, 2):
                child = self._grow(np.sort(rest[half]), leaf_size)
                self.children[node].append((child, float(away[half].min()), float(away[half].max())))
        return node

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each vector's nearest centroid, ties to the smaller number.

        Every vector opens the node with its own lowest bound next and stops when no bound lies within its best
        distance; a node at exactly that distance is still opened, as it may hold a smaller number.
        """
        number = np.full(len(vectors), len(self.points), dtype=np.int64)
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        bounds = np.full((len(vectors), len(self.members)), np.inf)
        bounds[:, 0] = 0.0
        rows = np.arange(len(vectors))
        while len(rows):
            node = bounds[rows].argmin(axis=1)
            bound = bounds[rows, node]
            radius = np.sqrt(best[rows].astype(np.float64)) * (1 + 1e-12)  # room for rounding
            open_ = np.isfinite(bound) & (bound <= radius)
            rows, node, bound = rows[open_], node[open_], bound[open_]
            bounds[rows, node] = np.inf
            for at in np.unique(node):
                here = node == at
                self._open(at, vectors, rows[here], bound[here], number, best, bounds)
        return number, best

    def _open(self, at: int, vectors, rows, bound, number, best, bounds) -> None:
        members = self.members[at]
        squared = _squared(vectors[rows], self.points[members])
        first = squared.argmin(axis=1)
        found, distance = members[first], squared[np.arange(len(rows)), first]
        better = (distance < best[rows]) | ((distance == best[rows]) & (found < number[rows]))
        best[rows[better]], number[rows[better]] = distance[better], found[better]
        if self.children[at]:
            away = np.sqrt(squared[:, 0])
            for child, least, greatest in self.children[at]:
                gap = np.maximum(least - away, away - greatest) * (1 - 1e-12)
                bounds[rows, child] = np.maximum(bound, gap)


def _squared(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Exact squared distances of all vectors (rows) to all points (columns)."""
    out = np.empty((len(vectors), len(points)), dtype=np.int64)
    for i, point in enumerate(points):
        apart = vectors - point
        out[:, i] = np.einsum("ij,ij->i", apart, apart)
    return out


def _matrix(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    return batch.column("components").flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions).astype(np.int64)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _VECTORS_AT_ONCE):
            yield batch.slice(start, _VECTORS_AT_ONCE)


def _sums(tree, dimensions: int):
    """Per centroid and component the sum over its vectors, and their number as one component more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        clusters = len(tree.value.points)
        totals = np.zeros((clusters, dimensions + 1), dtype=np.int64)
        for batch in _slices(batches):
            vectors = _matrix(batch, dimensions)
            number, _ = tree.value.nearest(vectors)
            np.add.at(totals, number, np.column_stack([vectors, np.ones(len(vectors), dtype=np.int64)]))
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals.ravel()[used])], ["cell", "total"])

    return run


def _assigned(tree, dimensions: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            number, squared = tree.value.nearest(_matrix(batch, dimensions))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(number.astype(np.int32)), pa.array(squared)],
                                             ["vec_id", "cluster", "distance"])

    return run


def whole_number_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """``vec_id`` and ``components`` (``floor(256 * x)``) of the usable rows of ``vectors`` (``vec_id``, ``embedding``)."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < LARGEST))
    return vectors.where((F.size("embedding") == dimensions) & usable).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int")).alias("components"))


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS,
                    dimensions: int = DIMENSIONS) -> tuple[DataFrame, np.ndarray]:
    """Nearest centroid of every vector after ``rounds`` rounds: ``(vec_id, cluster, distance)``, and the centroids.

    Takes ``vectors`` (``vec_id``, ``embedding``); other columns are ignored.
    Rows are left out if their embedding is NULL, has another number of
    components, or holds a component that is NULL, not finite or 2**18 and more
    in size. The first centroids are vectors in the order of a hash of their
    id; with fewer vectors than ``clusters`` there are fewer centroids. Equal
    distances go to the smaller centroid number, and a centroid without vectors
    stays where it is. Repeated rows count each time. Without usable vectors
    there are no rows and no centroids.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    whole = cut_lineage(whole_number_vectors(vectors, dimensions))
    by_hash = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    first = whole.orderBy(by_hash.asc_nulls_last(), "components").limit(clusters).collect()
    centroids = np.array([row["components"] for row in first], dtype=np.int64).reshape(-1, dimensions)
    if not first:
        return whole.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    for _ in range(rounds):
        tree = spark.sparkContext.broadcast(VantageTree(centroids))
        cells = (whole.mapInArrow(_sums(tree, dimensions), "cell long, total long")
                 .groupBy("cell").agg(F.sum("total").alias("total")).collect())  # one row per centroid and component
        totals = np.zeros(len(centroids) * (dimensions + 1), dtype=np.int64)
        for row in cells:
            totals[row["cell"]] = row["total"]
        totals = totals.reshape(len(centroids), -1)
        filled = totals[:, -1] > 0
        centroids[filled] = totals[filled, :-1] // totals[filled, -1:]
        tree.unpersist()
    tree = spark.sparkContext.broadcast(VantageTree(centroids))
    return cut_lineage(whole.mapInArrow(_assigned(tree, dimensions), "vec_id long, cluster int, distance long")), centroids


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every usable embedding, with the inertia of its cluster and of all, and a digest of its centroid."""
    found, centroids = cluster_vectors(scan_table(spark, data_dir, "embeddings", ["vec_id", "embedding"]))
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    named = spark.createDataFrame(digests, "cluster int, centroid_sha256 string")
    per_cluster = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    # Both sides hold one row per centroid.
    totals = per_cluster.join(named, "cluster").crossJoin(found.agg(F.sum("distance").alias("inertia")))
    return found.join(F.broadcast(totals), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
