"""Centroid clustering against a search of all centroids."""

import math
import random

import numpy as np

from planetsift.llm import centroids


def test_search_finds_the_nearest_with_ties_to_the_smaller_number():
    r = np.random.default_rng(7)
    for size, spread in ((1, 4), (2, 5), (8, 100)):
        points = r.integers(-spread, spread, (12, size))
        points[5] = points[2]
        x = r.integers(-spread, spread, (3000, size))
        apart = ((x[:, None] - points[None]) ** 2).sum(2)
        number, distance = centroids.Orchard(points)(x)
        assert (number == apart.argmin(1)).all() and (distance == apart.min(1)).all()


def test_clusters_of_odd_rows(spark):
    r = random.Random(8)
    good = [[r.gauss(c, 0.1), r.gauss(-c, 0.1), 0.5] for c in (0, 3, 9) for _ in range(30)]
    bad = [None, [], [1.0], [1.0, None, 2.0], [1.0, math.nan, 2.0], [math.inf, 0.0, 0.0]]
    rows = [(i, v, "clash") for i, v in enumerate([*good, *good[:5], *bad, [1e300, 0.0, 0.0]])]
    table = spark.createDataFrame(rows, "vec_id long, v array<double>, cluster string").repartition(7)
    vectors = centroids.scaled_vectors(table, "vec_id", "v", 3)
    found, middles = centroids.clusters(vectors, 3, 4, seed=1)
    got = {r.vec_id: (r.cluster, r.distance) for r in found.collect()}
    x = {i: [min(math.floor(64 * c), 1 << 27) for c in v] for i, v, _ in rows if i < 95 or i == len(rows) - 1}
    assert got.keys() == x.keys()
    for i, v in x.items():
        apart = ((middles - np.array(v)) ** 2).sum(1)
        assert got[i] == (apart.argmin(), apart.min())


def test_middles_are_floored_and_empty_clusters_stay(spark):
    vectors = spark.createDataFrame([(1, [-1, 0]), (2, [-2, 3])], "vec_id long, x array<int>")
    assert centroids.moved(vectors, np.array([[0, 0], [500, 500]])).tolist() == [[-2, 1], [500, 500]]


def test_fewer_vectors_than_clusters_and_none(spark):
    vectors = spark.createDataFrame([(1, [4, 4]), (2, [4, 4])], "vec_id long, x array<int>")
    found, middles = centroids.clusters(vectors, 5, 2, seed=1)
    assert len(middles) == 2 and {tuple(r) for r in found.collect()} == {(1, 0, 0), (2, 0, 0)}
    found, middles = centroids.clusters(vectors.limit(0), 5, 2, seed=1)
    assert not len(middles) and found.columns == ["vec_id", "cluster", "distance"] and not found.count()
