"""Clusters against plain Python with whole numbers. The vectors are made up for the tests."""

import hashlib
import math
import random

import numpy as np

from surveylake.llm import clustering


def plain_clusters(rows, clusters, rounds):
    """{id: (cluster, distance)} and the centroids, for [(id, whole vector)]."""
    centroids = [v for _, v in sorted(rows, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())[:clusters]]

    def nearest(v):
        return min((sum((x - y) ** 2 for x, y in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for _, v in rows:
            members.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(x) // len(members[k]) for x in zip(*members[k])] if k in members else c for k, c in enumerate(centroids)]
    return {i: nearest(v)[::-1] for i, v in rows}, centroids


def test_clusters_of_usable_vectors(spark):
    choice = random.Random(3)
    rows = [(i, [choice.gauss(i % 5, 0.7) / 4 for _ in range(64)]) for i in range(400)]
    rows += [(400 + i, rows[7][1]) for i in range(30)]  # repeated vectors, also among the first centroids
    odd = [(900, None), (901, []), (902, [0.5] * 63), (903, [float("nan")] + [0.0] * 63), (904, [float("inf")] + [0.0] * 63),
           (905, [None] + [0.0] * 63), (906, [0.5] * 65)]
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in rows + odd], "vec_id long, embedding array<double>, id int, cluster string")
    found, centroids = clustering.cluster_vectors(clustering.whole_vectors(table))
    plain, plain_centroids = plain_clusters([(i, [math.floor(1024 * x) for x in v]) for i, v in rows], 8, 10)
    assert {r.id: (r.cluster, r.distance) for r in found.collect()} == plain
    assert centroids.tolist() == plain_centroids


def test_few_equal_or_no_vectors(spark):
    def clusters(vectors):
        table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
        return [(r.cluster, r.distance) for r in clustering.cluster_vectors(clustering.whole_vectors(table))[0].orderBy("id").collect()]

    assert clusters([]) == []
    assert clusters([[1.0] * 64] * 20) == [(0, 0)] * 20
    assert [d for _, d in clusters([[1.0] * 64, [-2.0] * 64])] == [0, 0]


def test_bounds_never_exclude_the_nearest_centroid():
    """Also for vectors within the base of the pivots, or far from all of them."""
    choice = np.random.default_rng(1)
    for size in (3, 1000, 1 << 26):
        pivots = choice.integers(-size, size, (8, 64))
        pivots[5] = pivots[2]
        vectors = np.concatenate([pivots, choice.integers(-size, size, (500, 64)), (pivots[0] + pivots[1])[None] // 2])
        centroids = np.concatenate([pivots[:4], choice.integers(-size, size, (3, 64)), pivots[:1]])
        simplex = clustering.Simplex(pivots)
        best, distance = clustering.nearest(vectors, simplex.of(vectors), centroids, simplex)
        exact = np.stack([clustering.squared(vectors, c) for c in centroids], 1)
        assert (best == exact.argmin(1)).all() and (distance == exact.min(1)).all()
