"""Clusters with heap-ordered bounds against plain k-means on whole numbers."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from shopflow.llm import centroid_clusters
from shopflow.llm.centroid_clusters import cluster_report, clustered

NAN = float("nan")


def plain(ids, values, clusters, rounds):
    """The same clusters with every distance measured in every round."""
    rows = np.floor(np.array(values, np.float64) * 1024).astype(np.int64)
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"3:{ids[i]}".encode()).hexdigest())
    centroids = rows[order[:clusters]]
    near = lambda: ((rows[:, None] - centroids[None]) ** 2).sum(axis=2)
    for _ in range(rounds):
        own = near().argmin(axis=1)
        centroids = np.array([[int(s) // int((own == i).sum()) for s in rows[own == i].sum(axis=0)] if (own == i).any() else c
                              for i, c in enumerate(centroids)])
    squares = near()
    return {i: (int(c), int(s[c])) for i, s, c in zip(ids, squares, squares.argmin(axis=1))}, centroids.tolist()


def table(spark, ids, values):
    return spark.createDataFrame([(int(i), [None if x is None else float(x) for x in v], "?") for i, v in zip(ids, values)],
                                 "vec_id long, embedding array<float>, cluster string")


@pytest.mark.parametrize("rounds", [0, 1, 4, 12])
def test_equals_plain_k_means(spark, monkeypatch, rounds):
    monkeypatch.setattr(centroid_clusters, "BLOCK", 64)
    rng = np.random.default_rng(5)
    values = (rng.normal(size=(12, 6))[rng.integers(0, 12, 700)] + rng.normal(size=(700, 6)) / 3).astype(np.float32)
    values[50:250] = values[3]
    found, centroids = clustered(table(spark, range(700), values), 5, rounds, length=6)
    wanted, means = plain(range(700), values, 5, rounds)
    assert {r.vec_id: (r.cluster, r.distance) for r in found.collect()} == wanted
    assert centroids == means


def test_ties_go_to_the_smaller_number(spark):
    values = [[x, 0.0] for x in (-1, -1, 0, 1, 1, 0, 2, -2)]
    found, _ = clustered(table(spark, range(8), values), 3, 5, length=2)
    assert {r.vec_id: (r.cluster, r.distance) for r in found.collect()} == plain(range(8), values, 3, 5)[0]


def test_only_expired_gaps_are_measured():
    heaps = centroid_clusters.Heaps([[], []], 3)
    rows = np.array([[0], [40], [100]])
    heaps.place([0, 1, 2], rows, np.array([[0], [100]]), np.zeros(2))
    assert heaps.clusters().tolist() == [0, 0, 1]
    assert heaps.expired(np.array([25.0, 25.0])) == [1]


def test_vectors_that_take_no_part(spark):
    odd = [[1.0] * 63, [], [NAN] * 64, [None] + [1.0] * 63, [float("inf")] * 64]
    rows = table(spark, range(5), odd).union(spark.sql("select 5L, cast(null as array<float>), '?'"))
    assert cluster_report(rows).collect() == []
    one = cluster_report(rows.union(table(spark, [6, 6], [[0.5] * 64] * 2))).collect()
    assert [(r.vec_id, r.distance, r.inertia) for r in one] == [(6, 0, 0)] * 2
    assert one[0].centroid_sha256 == hashlib.sha256(",".join(["512"] * 64).encode()).hexdigest()


def test_a_vector_without_id_is_clustered(spark):
    rows = table(spark, range(3), [[0.0] * 64, [1.0] * 64, [0.9] * 64]).union(
        spark.sql("select cast(null as long), array_repeat(0.1f, 64), '?'"))
    assert len(cluster_report(rows).collect()) == 4


def test_large_components_are_refused(spark):
    with pytest.raises(Exception, match="2\\^17"):
        clustered(table(spark, [1], [[2.0 ** 17] * 2]), length=2)
