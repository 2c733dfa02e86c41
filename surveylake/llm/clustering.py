"""Cluster vectors around centroids, with most distances ruled out by simplex projection.

The starting centroids also serve as pivots. The distances of a vector to all pivots are measured once and
make it the apex of a simplex whose base is formed by the pivots: coordinates within the base, and a
height above it. The distance of two apexes on the same side of the base is never more than the true
distance of their vectors, that on opposite sides never less. Each round, a vector is compared exactly
only with centroids whose lower bound does not exceed the least upper bound.

Components are whole numbers and all sums and comparisons are exact, so that results do not depend on
how rows are dealt to tasks. Of the vectors, the driver sees the starting centroids and one sum per cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylake.llm.links import stored
from surveylake.llm.shared import Shared
from surveylake.sources.tables import read_table

CLUSTERS = 8
ROUNDS = 10
DIMENSIONS = 64
SCALE = 1024
SEED = 3
LARGEST = 1 << 27  # squared distances of components up to this size fit a long
_SLACK = 1e-5  # bounds are this much wider, relative to the numbers in them, to make up for rounding


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances of rows of whole numbers."""
    apart = a - b
    return np.einsum("...i,...i->...", apart, apart)


class Simplex:
    """Apex coordinates of vectors above a base of pivots, from distances alone."""

    def __init__(self, pivots: np.ndarray):
        self.used, self.base = [0], np.zeros((1, 0))
        for i in range(1, len(pivots)):
            apex = self.apexes(squared(pivots[self.used], pivots[i])[None, :].astype(float))[0]
            if apex[-1] ** 2 > 1e-6 * (1 + apex @ apex):  # a pivot within the base of the others adds nothing
                self.base = np.vstack([np.pad(self.base, ((0, 0), (0, 1))), apex])
                self.used.append(i)
        self.pivots = pivots[self.used]

    def apexes(self, to_pivots: np.ndarray) -> np.ndarray:
        """Coordinates within the base, then the height, for rows of squared distances to the pivots used."""
        own = (self.base ** 2).sum(1)
        right = (own[1:] + to_pivots[:, :1] - to_pivots[:, 1:]) / 2
        inside = np.linalg.solve(self.base[1:], right.T).T if len(own) > 1 else right
        height = np.sqrt(np.maximum(to_pivots[:, 0] - (inside ** 2).sum(1), 0))
        return np.column_stack([inside, height])

    def of(self, vectors: np.ndarray) -> np.ndarray:
        return self.apexes(np.stack([squared(vectors, p) for p in self.pivots], 1).astype(float))


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, simplex: Simplex) -> tuple[np.ndarray, np.ndarray]:
    """Number and exact squared distance of each vector's nearest centroid; of equally near ones, the first."""
    of_centroids = simplex.of(centroids)
    base = ((apexes[:, None, :-1] - of_centroids[None, :, :-1]) ** 2).sum(2)
    lower = base + (apexes[:, None, -1] - of_centroids[None, :, -1]) ** 2
    upper = base + (apexes[:, None, -1] + of_centroids[None, :, -1]) ** 2
    slack = _SLACK * (1 + (apexes ** 2).sum(1)[:, None] + (of_centroids ** 2).sum(1))
    possible = lower - slack <= (upper + slack).min(1)[:, None]
    best, least = np.zeros(len(vectors), np.int64), np.full(len(vectors), np.iinfo(np.int64).max)
    for k, centroid in enumerate(centroids):
        at = np.flatnonzero(possible[:, k])
        distance = squared(vectors[at], centroid)
        nearer = distance < least[at]
        best[at[nearer]], least[at[nearer]] = k, distance[nearer]
    return best, least


def whole_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", dimensions: int = DIMENSIONS,
                  scale: int = SCALE) -> DataFrame:
    """``id`` and ``vector``, every component x as floor(scale * x).

    Vectors that are null, have another length, or hold a null or non-finite component are left out.
    Components beyond ``LARGEST`` count as that.
    """
    x = vectors[f"`{embedding}`"].cast("array<double>")
    usable = (F.size(x) == dimensions) & F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < F.lit(float("inf"))) & ~F.isnan(v))
    limit = F.lit(float(LARGEST))
    return vectors.filter(usable).select(
        vectors[f"`{vec_id}`"].cast("long").alias("id"),
        F.transform(x, lambda v: F.floor(F.greatest(-limit, F.least(limit, v * scale))).cast("int")).alias("vector"))


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1).astype(kind)


def cluster_vectors(whole: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED) -> tuple[DataFrame, np.ndarray]:
    """``id``, ``cluster`` and ``distance`` (squared) of every vector, and the final centroids.

    ``whole`` has the columns of ``whole_vectors``. The first centroids are the vectors whose ids come first
    by SHA-256; with fewer vectors than ``clusters`` there are as many centroids as vectors.
    """
    spark = whole.sparkSession
    schema = "id long, cluster int, distance long"
    whole = stored(whole, "vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = whole.orderBy(order, "vector").limit(clusters).collect()
    if not first:
        return spark.createDataFrame([], schema), np.zeros((0, 0), np.int64)
    centroids = np.array([r.vector for r in first], np.int64)
    simplex = Simplex(centroids)
    shared = Shared(spark, simplex)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                apexes = shared.value.of(_matrix(batch["vector"], np.int64))
                at = pa.array(np.arange(len(batch) + 1) * apexes.shape[1], pa.int32())
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(at, pa.array(apexes.reshape(-1)))],
                                                 ["id", "vector", "apex"])

    placed = stored(whole.mapInArrow(place, "id long, vector array<int>, apex array<double>"), "apexes")

    def assigned(batches: Iterator[pa.RecordBatch], now: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
        for batch in batches:
            if len(batch):
                vectors = _matrix(batch["vector"], np.int64)
                yield batch, vectors, *nearest(vectors, _matrix(batch["apex"], float), now, shared.value)

    for _ in range(rounds):
        def sums(batches: Iterator[pa.RecordBatch], now: np.ndarray = centroids) -> Iterator[pa.RecordBatch]:
            total, count = np.zeros(now.shape, np.int64), np.zeros(len(now), np.int64)
            for _, vectors, best, _ in assigned(batches, now):
                for k in range(len(now)):
                    total[k] += vectors[best == k].sum(0)
                count += np.bincount(best, minlength=len(now))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(now))), pa.array(count), pa.array(list(total))],
                                             ["cluster", "n", "total"])

        dimensions = centroids.shape[1]
        per_cluster = placed.mapInArrow(sums, "cluster long, n long, total array<long>").groupBy("cluster").agg(
            F.sum("n").alias("n"), F.array(*(F.sum(F.col("total")[i]) for i in range(dimensions))).alias("total"))
        moved = centroids.copy()
        for r in per_cluster.filter("n > 0").collect():
            moved[r.cluster] = [x // r.n for x in r.total]
        if np.array_equal(moved, centroids):  # later rounds would change nothing either
            break
        centroids = moved

    def final(batches: Iterator[pa.RecordBatch], now: np.ndarray = centroids) -> Iterator[pa.RecordBatch]:
        for batch, _, best, distance in assigned(batches, now):
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(best.astype(np.int32)), pa.array(distance)],
                                             ["id", "cluster", "distance"])

    return placed.mapInArrow(final, schema), centroids


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per usable vector: vec_id, cluster, squared distance, the sums of these over its cluster and over all
    vectors, and a checksum of its centroid."""
    found, centroids = cluster_vectors(whole_vectors(read_table(spark, data_dir, "embeddings")))
    found = stored(found, "clusters")
    inertia = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    of_cluster = F.array(*(F.lit(inertia.get(k, 0)).cast("long") for k in range(len(digests)))).cast("array<long>")
    return found.select(
        F.col("id").alias("vec_id"), "cluster", "distance", F.get(of_cluster, F.col("cluster")).alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
        F.get(F.array(*map(F.lit, digests)).cast("array<string>"), F.col("cluster")).alias("centroid_sha256"))
