"""Integer k-means against plain Python over made-up vectors."""

import hashlib
import math
import random

import numpy as np
import pytest

from spclens.llm.centroids import Simplex, cluster_vectors, nearest


def plain(rows, k, rounds):
    rows = [(i, [math.floor(256 * np.float32(x).item()) for x in v]) for i, v in rows
            if v is not None and len(v) == 4 and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(rows, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in first[:k]]

    def assign(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        own = {}
        for _, v in rows:
            own.setdefault(assign(v)[1], []).append(v)
        for n, vs in own.items():
            centroids[n] = [sum(x) // len(vs) for x in zip(*vs)]
    found = [(i, *assign(v)[::-1]) for i, v in rows]
    total = sum(d for *_, d in found)
    return sorted((i, n, d, sum(e for _, m, e in found if m == n), total, centroids[n]) for i, n, d in found)


@pytest.mark.parametrize("k", [7, 1, 900])
def test_clusters_equal_brute_force(spark, k):
    rng = random.Random(6)
    rows = [(i, [rng.gauss(c, 0.2) for c in rng.choice([(0, 0, 1, 0), (1, -1, 0, 0), (0, 2, 0, -3)])])
            for i in range(300)]
    rows += [(i, [0.5, 0.5, -0.5, 0.25]) for i in range(300, 360)] + [(5, [0.0] * 4), (5, [1.0] * 4)]
    rows += [(901, None), (902, [1.0]), (903, [1.0, None, 1.0, 1.0]), (904, [math.nan] * 4),
             (905, [math.inf, 0.0, 0.0, 0.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(4)
    found = cluster_vectors(frame, k=k, rounds=3, width=4).collect()
    assert sorted(map(tuple, found)) == plain(rows, k, 3)


def test_bounds_hold_and_spare_comparisons():
    rng = np.random.default_rng(2)
    vectors = rng.integers(-300, 300, (500, 16))
    simplex = Simplex(vectors[:20], 8)
    a, b = simplex.apexes(vectors[:250]), simplex.apexes(vectors[250:])
    true = np.sqrt(np.square(vectors[:250] - vectors[250:]).sum(axis=1))
    base = np.square(a[:, :-1] - b[:, :-1]).sum(axis=1)
    assert (np.sqrt(base + (a[:, -1] - b[:, -1]) ** 2) <= true + 1e-6).all()
    assert (np.sqrt(base + (a[:, -1] + b[:, -1]) ** 2) >= true - 1e-6).all()
    same = np.repeat(vectors[:1], 5, axis=0)
    cluster, distance = nearest(vectors[:1], a[:1], same, simplex.apexes(same))
    assert (cluster.tolist(), distance.tolist()) == ([0], [0])


def test_no_vectors(spark):
    frame = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert cluster_vectors(frame).collect() == []
    huge = spark.createDataFrame([(1, [1e30] * 64), (None, [-1e30] * 64)], "vec_id long, embedding array<float>")
    assert {r["distance"] for r in cluster_vectors(huge).collect()} == {0}
