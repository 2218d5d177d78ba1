"""Centroid clustering against plain rounds over all vectors and centroids."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ranscope.llm import centroids


def plain_clusters(vectors: np.ndarray, middle: np.ndarray, rounds: int):
    middle = middle.copy()
    for step in range(rounds + 1):
        distance = ((vectors[:, None] - middle[None]) ** 2).sum(2)
        nearest = distance.argmin(1)
        for k in range(len(middle)) if step < rounds else ():
            if (nearest == k).any():
                middle[k] = vectors[nearest == k].sum(0) // (nearest == k).sum()
    return nearest, distance.min(1), middle


@pytest.mark.parametrize("spread", [3, 1 << 26], ids=["small", "beyond exact doubles"])
def test_clusters_equal_plain_rounds(spark, spread):
    rng = np.random.default_rng(4)
    corners = rng.integers(-10 * spread // 4, 10 * spread // 4, (6, 5)) // 4
    vectors = corners[rng.integers(0, 6, 900)] + rng.integers(-spread, spread, (900, 5)) // 8
    vectors[800:] = vectors[:100]
    rows = spark.createDataFrame([(None if i == 5 else i % 890, v) for i, v in enumerate(vectors.tolist())], "id long, vector array<long>")
    order = [v for _, v in sorted(((-1 if i == 5 else i % 890), v) for i, v in enumerate(vectors.tolist()))][:8]
    nearest, distance, middle = plain_clusters(vectors, np.array(order), rounds=4)
    got = centroids.cluster_vectors(rows, size=5, k=8, order=F.col("id"), rounds=4).collect()
    want = sorted((-1 if i == 5 else i % 890, int(k), int(d), middle[k].tolist()) for i, (k, d) in enumerate(zip(nearest, distance, strict=True)))
    assert sorted((-1 if r.id is None else r.id, r.cluster, r.distance, r.centroid) for r in got) == want
    assert {r.inertia for r in got} == {int(distance.sum())}
    for r in got:
        assert r.cluster_inertia == int(distance[nearest == r.cluster].sum())


def test_bounds_hold_and_are_tighter_than_the_full_way():
    rng = np.random.default_rng(2)
    before = rng.integers(-100, 100, (7, 6))
    after = before + rng.integers(-9, 9, (7, 6))
    tighter = 0
    for i in range(7):
        vectors = before[i] + rng.integers(-12, 12, (200, 6))
        radius = np.full(7, np.sqrt(((vectors - before[i]) ** 2).sum(1).max()))
        bound = centroids.approach(before, after, radius)[i]
        others = np.arange(7) != i
        came_nearer = np.sqrt(((vectors[:, None] - before[others]) ** 2).sum(2)) - np.sqrt(((vectors[:, None] - after[others]) ** 2).sum(2))
        assert came_nearer.max() <= bound
        tighter += bound < 0.99 * np.sqrt(((after - before)[others] ** 2).sum(1)).max()
    assert tighter >= 3


def test_far_groups_need_no_second_scan():
    vectors = np.repeat(np.array([[0, 0], [1000, 0]]), 50, axis=0) + np.arange(100)[:, None] % 5
    middle = np.array([[0, 0], [1000, 0]])
    first = centroids.assign(vectors, middle, None, None)
    moved = middle + 2
    bound = first.others - centroids.approach(middle, moved, np.array([10.0, 10.0]))[first.cluster]
    assert (first.scanned, centroids.assign(vectors, moved, first.cluster, bound).scanned) == (100, 0)


def test_only_whole_finite_vectors_are_kept(spark):
    rows = [(1, [0.5, -0.5]), (2, [1.0]), (3, None), (4, [math.nan, 1.0]), (5, [math.inf, 1.0]), (6, [None, 1.0]), (7, [1e30, -0.1]), (None, [0.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, v array<double>")
    kept = {r.id: r.vector for r in centroids.whole_vectors(table, "vec_id", "v", size=2, scale=256).collect()}
    assert kept == {1: [128, -128], 7: [centroids.LARGEST, -26], None: [0, 0]}


def test_fewer_vectors_than_centroids_and_none(spark):
    rows = spark.createDataFrame([(1, [3, 4]), (2, [0, 0])], "id long, vector array<long>")
    assert sorted(r.distance for r in centroids.cluster_vectors(rows, size=2, k=5, order=F.col("id")).collect()) == [0, 0]
    assert centroids.cluster_vectors(rows.filter("id > 9"), size=2, k=5, order=F.col("id")).count() == 0
