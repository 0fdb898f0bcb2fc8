"""Clusters of vectors against a plain version in Python's integers."""

import hashlib
import math

import numpy as np
import pytest

from daymart.llm import clusters


def plain_clusters(rows, count, rounds):
    order = sorted(rows, key=lambda row: (hashlib.sha256(f"2:{row[0]}".encode()).hexdigest(), row[1]))
    centroids = [row[1] for row in order[:count]]
    far = lambda x, c: sum((a - b) ** 2 for a, b in zip(x, c))
    nearest = lambda x: min(range(len(centroids)), key=lambda i: (far(x, centroids[i]), i))
    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, x in rows:
            members[nearest(x)].append(x)
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    found = [(i, k := nearest(x), far(x, centroids[k])) for i, x in rows]
    inertia = [sum(d for _, j, d in found if j == k) for k in range(len(centroids))]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, k, d, inertia[k], sum(inertia), digest[k]) for i, k, d in found)


@pytest.mark.parametrize("scale", [0.02, 1.0, 1e5])
def test_clusters_match_plain_version(spark, scale):
    rng = np.random.default_rng(5)
    vectors = np.round(scale * rng.standard_normal((300, 6)), 2)
    vectors[40:80] = vectors[40]  # ties, and centroids without vectors
    rows = [(i, x.tolist(), "x") for i, x in enumerate(vectors)]
    rows += rows[:30]
    odd = [(900, None, ""), (901, [1.0] * 5, ""), (902, [1.0, None] * 3, ""), (903, [math.nan] * 6, ""), (904, [math.inf] * 6, ""), (905, [], "")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, cluster string")
    found = clusters.cluster(table, width=6, count=12, rounds=3)
    whole = [(i, [math.floor(256 * x) for x in vector]) for i, vector, _ in rows]
    assert sorted(map(tuple, found.collect())) == plain_clusters(whole, 12, 3)


def test_few_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert clusters.cluster(spark.createDataFrame([], schema)).count() == 0
    found = clusters.cluster(spark.createDataFrame([(1, [0.5, -0.5]), (2, [1.0, 1.0])], schema), width=2).collect()
    assert {(row["vec_id"], row["distance"]) for row in found} == {(1, 0), (2, 0)}
    assert len({row["cluster"] for row in found}) == 2
