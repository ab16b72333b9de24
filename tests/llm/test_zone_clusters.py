"""Clusters of vectors against a plain version that compares each with every centroid."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from innsure.llm.zone_clusters import cluster_vectors, curve_places, possible_centroids

SCHEMA = "vec_id long, embedding array<float>, cluster string, row long"


def plain_clusters(rows: dict[int, np.ndarray], k: int, rounds: int) -> tuple[dict[int, tuple[int, int]], np.ndarray]:
    ids, x = list(rows), np.floor(1024 * np.stack(list(rows.values())).astype(float)).astype(np.int64)
    centroids = x[np.argsort(ids)[:k]].copy()
    for step in range(rounds + 1):
        distance = ((x[:, None] - centroids) ** 2).sum(2)
        best = distance.argmin(1)
        for c in np.unique(best) if step < rounds else ():
            centroids[c] = x[best == c].sum(0) // (best == c).sum()
    return dict(zip(ids, zip(best.tolist(), distance.min(1).tolist(), strict=True), strict=True)), centroids


def test_equal_to_comparing_with_every_centroid(spark):
    pick = np.random.default_rng(3)
    centres = pick.normal(0, 2, (5, 6))
    rows = {i: (centres[i % 5] + pick.normal(0, 0.2, 6)).astype(np.float32) for i in range(700)}
    rows |= {i: rows[0] for i in range(700, 1100)}  # one vector is very common
    left_out = [(2000, None), (2001, [1.0] * 5), (2002, [1.0] * 5 + [None]), (2003, [float("nan")] * 6), (2004, [float("inf")] * 6)]
    data = [(i, v.tolist(), "own", 1) for i, v in rows.items()] + [(i, v, None, 1) for i, v in left_out]
    vectors = spark.createDataFrame(data, SCHEMA).repartition(3)
    found = cluster_vectors(vectors, lambda key: key, k=4, rounds=5, dims=6).collect()
    expected, centroids = plain_clusters(rows, 4, 5)
    assert {r.vec_id: (r.cluster, r.distance) for r in found} == expected and len(found) == len(rows)
    for r in found:
        assert r.centroid == centroids[r.cluster].tolist()
        assert r.inertia == sum(d for _, d in expected.values())
        assert r.cluster_inertia == sum(d for c, d in expected.values() if c == r.cluster)


def test_few_repeated_nameless_and_no_vectors(spark):
    few = spark.createDataFrame([(None, [1.0, 2.0], "a", 0), (None, [1.0, 2.0], "a", 0), (7, [5.0, 5.0], "b", 0)], SCHEMA)
    found = cluster_vectors(few, lambda key: key, k=8, rounds=2, dims=2)
    assert sorted((r.vec_id or 0, r.distance) for r in found.collect()) == [(0, 0), (0, 0), (7, 0)]
    assert cluster_vectors(few.where("row > 0"), lambda key: key, dims=2).columns == found.columns
    assert cluster_vectors(few.where("row > 0"), lambda key: key, dims=2).count() == 0
    with pytest.raises(ValueError, match="components reach"):
        cluster_vectors(few.withColumn("embedding", F.array(F.lit(1e9), F.lit(0.0))), lambda key: key, dims=2)


def test_neighbours_on_the_curve_differ_by_one_step():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    order = np.argsort(np.array(curve_places(cells, 0, 7, 3), object))
    assert (np.abs(np.diff(cells[order], axis=0)).sum(1) == 1).all()


def test_boxes_leave_out_far_centroids_only():
    low, high = np.array([0, 0]), np.array([10, 10])
    assert possible_centroids(low, high, np.array([[5, 5], [9, 9], [60, 60], [5, 5]])).tolist() == [0, 1, 3]
