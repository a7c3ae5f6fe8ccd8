"""Fits in shared passes against fits alone, and seeds from the data against random ones."""

from __future__ import annotations

import numpy as np
import pytest

from tallykit.operators import kmeans as km
from tallykit.operators.kmeans_many import fit_many, fit_without_seeds
from tallykit.plans import kmeans_jobs as kj
from tallykit.sources.tables import read_table


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_each_set_equals_a_fit_alone(spark, request, which):
    root = request.getfixturevalue(which)
    points = read_table(spark, root, "plane_points")
    seeds = {}
    for set_id, *seed in read_table(spark, root, "seed_sets").collect():
        seeds.setdefault(set_id, []).append(tuple(seed))
    rows = {r["set_id"]: r for r in kj.kmeans_multi_seed(spark, root, rounds=3).collect()}
    assert rows.keys() == seeds.keys()
    for set_id in sorted(seeds)[::3]:
        alone = [c.as_tuple() for c in km.fit(points, seeds[set_id], 3)[1]]
        shared, _ = fit_many(points, {set_id: seeds[set_id]}, 3)[set_id]
        np.testing.assert_allclose(shared, alone, rtol=1e-9)
        far = km.assign(points, alone, dist_col="d").where("id <> -1").selectExpr("count(distinct id)", "count(*)", "sum(d * d)").first()
        assert rows[set_id][1:3] == far[:2]
        assert rows[set_id]["sse"] == (far[2] and pytest.approx(far[2], rel=1e-9))


def test_found_seeds_are_as_good_as_the_best_of_many_random_ones(spark, sf001):
    found = [tuple(r) for r in kj.kmeans_without_seeds(spark, sf001).collect()]
    places = np.array([tuple(r) for r in read_table(spark, sf001, "plane_points").select("x", "y").collect()])
    places = places[(np.abs(places) <= 1e150).all(axis=1)]
    error = lambda c: ((places[:, None] - c) ** 2).sum(axis=2).min(axis=1).sum()
    rng, best = np.random.default_rng(1), np.inf
    for _ in range(20):
        c = np.unique(places, axis=0)
        c = c[rng.choice(len(c), 6, replace=False)]
        for _ in range(10):
            near = ((places[:, None] - c) ** 2).sum(axis=2).argmin(axis=1)
            c = np.array([places[near == i].mean(axis=0) if (near == i).any() else c[i] for i in range(6)])
        best = min(best, error(c))
    assert [f[0] for f in found] == [1, 2, 3, 4, 5, 6] and min(f[3] for f in found) > 0
    assert sum(f[3] for f in found) == len(places)
    assert error(np.array([f[1:3] for f in found])) <= 1.1 * best


def test_fewer_distinct_points_than_clusters(spark):
    points = spark.createDataFrame([(1.0, 2.0)] * 5 + [(3.0, 4.0)], "x double, y double")
    assert sorted(c[1:] for c in fit_without_seeds(points, 4)) == [(1.0, 2.0, 5), (3.0, 4.0, 1)]
