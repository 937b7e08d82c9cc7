"""Clusters of vectors against plain Python integers."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from talkshelf.llm.vector_clusters import cluster_vectors


def plain_clusters(rows, dimensions, clusters, rounds):
    kept = [
        (i, [math.floor(64 * x) for x in v]) for i, v in rows
        if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)
    ]
    digest = lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest()
    centroids = [v for _, v in sorted(kept, key=lambda r: (digest(r[0]), r[1]))[:clusters]]
    distance = lambda v, c: sum((x - y) ** 2 for x, y in zip(v, c))
    nearest = lambda v: min((distance(v, c), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        members = [nearest(v)[1] for _, v in kept]
        for k in set(members):
            own = [v for (_, v), m in zip(kept, members) if m == k]
            centroids[k] = [sum(x) // len(own) for x in zip(*own)]
    found = [(i, *nearest(v)) for i, v in kept]
    inertia = {k: sum(d for _, d, m in found if m == k) for k in range(clusters)}
    return sorted((i, k, d, inertia[k], sum(inertia.values()), centroids[k]) for i, d, k in found)


@pytest.mark.parametrize("dimensions,clusters,rounds", [(64, 16, 3), (5, 4, 2), (1, 3, 0)])
def test_cluster_vectors(spark, dimensions, clusters, rounds):
    rng = random.Random(dimensions)
    rows = [(i, [rng.choice([-1.0, 0.0, 2.5]) * (i % 3) + rng.randint(-9, 9) / 32 for _ in range(dimensions)]) for i in range(300)]
    rows += [rows[5], rows[5], (7, rows[9][1])]  # repeated rows, and two vectors with one id
    odd = [None, [], [1.0], [0.5] * (dimensions + 1), [None] + [0.5] * (dimensions - 1), [float("nan")] * dimensions, [0.1] * (dimensions - 1) + [float("-inf")]]
    rows += [(1000 + i, v) for i, v in enumerate(odd) if v is None or len(v) != dimensions or dimensions > 1]
    table = spark.createDataFrame([(i, v, 3) for i, v in rows], "vec_id long, embedding array<double>, cluster int").repartition(3)
    got = cluster_vectors(table, dimensions=dimensions, clusters=clusters, rounds=rounds).collect()
    assert sorted(map(tuple, got)) == plain_clusters(rows, dimensions, clusters, rounds)


def test_few_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert cluster_vectors(spark.createDataFrame([], schema)).count() == 0
    assert cluster_vectors(spark.createDataFrame([(1, None)], schema)).count() == 0
    one = cluster_vectors(spark.createDataFrame([(None, [0.5] * 64)], schema)).collect()
    assert [(r.id, r.cluster, r.distance, r.inertia, r.centroid) for r in one] == [(None, 0, 0, 0, [32] * 64)]


def test_components_beyond_exact_arithmetic_are_refused(spark):
    with pytest.raises(ValueError, match="must not exceed"):
        cluster_vectors(spark.createDataFrame([(1, [1e30] * 64)], "vec_id long, embedding array<double>"))
