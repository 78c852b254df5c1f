"""Clusters of vectors against plain loops over whole numbers."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from farelake.llm.centroid_clusters import centroid_clusters


def clusters_by_loops(rows, clusters, rounds, dimensions):
    """The same clusters from one number at a time."""
    kept = [(k, [math.floor(1024 * x) for x in v]) for k, v in rows
            if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        found = [nearest(v)[1] for _, v in kept]
        for k in range(len(centroids)):
            members = [v for (_, v), c in zip(kept, found) if c == k]
            if members:
                centroids[k] = [sum(x) // len(members) for x in zip(*members)]
    found = [(i, *nearest(v)) for i, v in kept]
    inertia = [sum(d for _, d, c in found if c == k) for k in range(len(centroids))]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, c, d, inertia[c], sum(inertia), digests[c]) for i, d, c in found)


def test_clusters_match_plain_loops(spark):
    random = np.random.default_rng(3)
    rows = [(k, (random.normal(size=6) + 3 * (k % 4)).tolist()) for k in range(150)]
    rows += rows[:20] + [(200 + k, rows[7][1]) for k in range(40)]
    rows += [(300, None), (301, []), (302, [1.0] * 5), (303, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (304, [float("nan")] * 6), (305, [float("-inf")] * 6)]
    for parts in (1, 7):
        table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, cluster string").repartition(parts)
        for clusters, rounds in ((5, 10), (3, 1), (500, 2)):
            found = centroid_clusters(table, clusters=clusters, rounds=rounds, dimensions=6)
            assert sorted(map(tuple, found.collect())) == clusters_by_loops(rows, clusters, rounds, 6)


def test_large_components_and_no_vectors(spark):
    rows = [(1, [1e30, 0.0]), (2, [-1e300, 0.5]), (None, [0.0, 0.0])]
    found = centroid_clusters(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), clusters=2, dimensions=2)
    assert found.count() == 3 and found.where("distance >= 0").count() == 3
    assert centroid_clusters(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
