"""Clustering and whitening against plain versions on small made-up vectors."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from tollgate.llm.pivot_clustering import cluster_vectors
from tollgate.llm.whitening import whiten

SCHEMA = "vec_id bigint, embedding array<float>, x string"
WIDTH = 8


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(5)
    centres = random.normal(size=(7, WIDTH))
    made = [(i, (centres[i % 7] + 0.2 * random.normal(size=WIDTH)).astype(np.float32).tolist(), "x") for i in range(300)]
    return [*made, *((1000 + i, made[3][1], None) for i in range(90)), (7, made[7][1], "again")]


#: Rows that neither operator can use.
ODD = [(2000, None, None), (2001, [None] * WIDTH, ""), (2002, [float("nan")] * WIDTH, ""), (2003, [float("inf")] * WIDTH, ""), (2004, [], ""), (2005, [1.0], ""), (2006, [3e38] * WIDTH, "")]


def plain_clusters(rows, count, rounds):
    x = np.array([np.floor(64 * np.array(v, float)) for _, v, _ in rows]).astype(int)
    order = sorted(range(len(rows)), key=lambda i: (hashlib.sha256(f"1:{rows[i][0]}".encode()).hexdigest(), x[i].tolist()))
    centroids = x[order[:count]]
    for last in range(rounds + 1):
        distance = ((x[:, None] - centroids) ** 2).sum(axis=2)
        cluster = distance.argmin(axis=1)
        if last < rounds:
            centroids = np.array([x[cluster == k].sum(axis=0) // max(1, (cluster == k).sum()) if (cluster == k).any() else c for k, c in enumerate(centroids)])
    return cluster, distance.min(axis=1), centroids


@pytest.mark.parametrize("count", [5, 16])
def test_clusters_match_all_distances(spark, rows, count):
    found = cluster_vectors(spark.createDataFrame(rows + ODD, SCHEMA).repartition(3), count, dimension=WIDTH).collect()
    cluster, distance, centroids = plain_clusters(rows, count, 3)
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    expected = [(r[0], k, d, distance[cluster == k].sum(), distance.sum(), digest[k]) for r, k, d in zip(rows, cluster.tolist(), distance.tolist(), strict=True)]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_equally_near_centroids_give_the_smaller_number(spark):
    rows = [(i, [float(i % 3), 0.0], None) for i in range(12)]
    found = cluster_vectors(spark.createDataFrame(rows, SCHEMA), 12, rounds=0, dimension=2).collect()
    cluster, _, _ = plain_clusters(rows, 12, 0)
    assert {r.vec_id: r.cluster for r in found} == dict(enumerate(cluster.tolist()))
    assert len({r.cluster for r in found}) == 3


def test_few_or_no_vectors(spark, rows):
    assert cluster_vectors(spark.createDataFrame(ODD, SCHEMA), dimension=WIDTH).count() == 0
    assert [(r.cluster, r.distance) for r in cluster_vectors(spark.createDataFrame(rows[:1], SCHEMA), dimension=WIDTH).collect()] == [(0, 0)]
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == whiten(spark.createDataFrame(ODD[:3], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([rows[0]] * 3, SCHEMA)).count() == 0  # one distinct vector has no variance


def test_whitened_vectors_match_a_plain_decomposition(spark, rows):
    found = whiten(spark.createDataFrame(rows + ODD, SCHEMA).repartition(3), components=5).collect()
    x = np.array([np.floor(64 * np.array(v, float)) for _, v, _ in rows]).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n = len(fit)
    assert n < len(x) and len(found) == 5 * len(rows)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = (x - fit.mean(axis=0)) @ axes[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    deviation = ((n * x - fit.sum(axis=0)) ** 2).sum(axis=1)
    for k in range(5):
        own = {r.vec_id: r for r in found if r.component == k + 1}
        white = np.array([own[r[0]].whitened for r in rows])
        assert np.allclose(white, expected[:, k], atol=1e-6) or np.allclose(-white, expected[:, k], atol=1e-6)
        assert all((own[r[0]].n, own[r[0]].deviation) == (n, d) for r, d in zip(rows, deviation.tolist(), strict=True))
        assert own[0].explained == pytest.approx(values[::-1][k] / values.sum()) and own[0].identity_error < 1e-9


def test_axes_without_variance_are_left_out(spark):
    random = np.random.default_rng(1)
    flat = [(i, [float(a), float(b), float(a + b)], None) for i, (a, b) in enumerate(random.integers(-9, 9, (40, 2)))]
    assert {r.component for r in whiten(spark.createDataFrame(flat, SCHEMA)).collect()} == {1, 2}
