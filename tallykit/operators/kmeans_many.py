"""Many k-means fits in shared passes over the points, and good starting centroids from the data.

Each pass reads the points once for all fits. A task compares every Arrow batch with the
centroids of each fit and keeps only sums by fit and cluster, so the shuffle
carries a few rows a task. The rules are those of ``tallykit.operators.kmeans``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallykit.functions.geometry import MAX_FINITE, sorted_centroids
from tallykit.operators import kmeans as km

Centroids = list[tuple[int, float, float]]


def nearest_of(x: np.ndarray, y: np.ndarray, centroids: Centroids) -> tuple[np.ndarray, np.ndarray]:
    """Place of each point's nearest centroid in the list, -1 if none qualifies, and its squared distance."""
    best, at = np.full(len(x), np.inf), np.full(len(x), -1)
    square = np.zeros(len(x))
    with np.errstate(over="ignore", invalid="ignore"):
        for i, (_, cx, cy) in enumerate(centroids):  # sorted by id, so the smallest one wins a tie
            dx, dy = x - cx, y - cy
            squares = dx * dx + dy * dy
            distance = np.sqrt(squares)
            nearer = (distance < best) & (distance < MAX_FINITE)
            best[nearer], at[nearer], square[nearer] = distance[nearer], i, squares[nearer]
    return at, square


def sums_by_fit(points: DataFrame, fits: dict[int, Centroids]) -> dict[int, list]:
    """Rows ``id, sum_x, sum_y, n, sse`` of the clusters of each fit, from one pass over ``x, y``."""
    sent = points.sparkSession.sparkContext.broadcast(fits)

    def run(batches):
        for batch in batches:
            x, y = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("x", "y"))
            rows = []
            for fit, centroids in sent.value.items():
                at, square = nearest_of(x, y, centroids)
                ids = np.array([*(c[0] for c in centroids), -1])[at]
                found, place = np.unique(ids, return_inverse=True)
                sums = (np.bincount(place, v, len(found)).tolist() for v in (x, y, np.ones(len(x)), square))
                rows += zip([fit] * len(found), found.tolist(), *sums)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["fit", "id", "sum_x", "sum_y", "n", "sse"])

    part = points.select("x", "y").mapInArrow(run, "fit bigint, id bigint, sum_x double, sum_y double, n double, sse double")
    rows = part.groupBy("fit", "id").agg(*(F.sum(c).alias(c) for c in ("sum_x", "sum_y", "n", "sse"))).collect()
    return {fit: [r for r in rows if r["fit"] == fit] for fit in fits}


def fit_many(points: DataFrame, seeds: dict[int, Centroids], rounds: int = 10) -> dict[int, tuple[Centroids, list]]:
    """Final centroids of each set of seeds, and the sums of its clusters when all points are labelled once more.

    A set's result doesn't depend on the others. The number of seeds in all sets must fit a task, the points needn't.
    """
    points = points.select("x", "y").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fits = {fit: sorted_centroids(c) for fit, c in seeds.items()}
        for _ in range(rounds):
            sums = sums_by_fit(points, fits)
            fits = {fit: sorted((int(r["id"]), r["sum_x"] / r["n"], r["sum_y"] / r["n"]) for r in rows) for fit, rows in sums.items()}
        sums = sums_by_fit(points, fits)
        return {fit: (fits[fit], sums[fit]) for fit in fits}
    finally:
        points.unpersist()


def choose_seeds(points: DataFrame, k: int, sets: int = 5, passes: int = 5, seed: int = 17) -> list[Centroids]:
    """``sets`` good sets of ``k`` starting centroids, by k-means++ over a weighted sample.

    Each pass draws about ``4 k`` points, the likelier the farther they are from those drawn before. Every
    drawn point then weighs as many points as are nearest to it, and the small sample is seeded many
    times on the driver. With fewer than ``k`` distinct points there are that many seeds.
    """
    points = points.select("x", "y")
    drawn = [tuple(r) for r in points.orderBy(F.xxhash64(F.lit(seed), "x", "y"), "x", "y").limit(1).collect()]
    for step in range(passes):
        far = km.assign(points, [(i, *p) for i, p in enumerate(drawn)], dist_col="_far").where(F.col("_far") > 0)
        total = far.agg(F.sum(F.col("_far") * F.col("_far"))).first()[0]
        if not total:
            break
        luck = F.rand(seed + step)
        more = far.where(luck * total < 4 * k * F.col("_far") * F.col("_far")).select("x", "y").distinct().limit(40 * k).collect()
        drawn += [tuple(r) for r in more]
    if len(drawn) < k:  # few points, most of them drawn
        drawn = [tuple(r) for r in points.distinct().limit(k).collect()]
    places = np.array(drawn)
    weights = np.zeros(len(drawn))
    for r in km.assign(points, [(i, *p) for i, p in enumerate(drawn)]).groupBy("id").count().collect():
        weights[r["id"]] = r["count"]

    rng, found = np.random.default_rng(seed), []
    for _ in range(40 * sets):
        chosen = places[rng.choice(len(places), 1, p=weights / weights.sum())]
        while len(chosen) < min(k, len(places)):
            away = ((places[:, None] - chosen) ** 2).sum(axis=2).min(axis=1) * weights
            if not away.sum():
                break
            chosen = np.vstack((chosen, places[rng.choice(len(places), p=away / away.sum())]))
        for _ in range(20):
            near = ((places[:, None] - chosen) ** 2).sum(axis=2).argmin(axis=1)
            held = np.bincount(near, weights, len(chosen))
            means = np.column_stack([np.bincount(near, weights * places[:, i], len(chosen)) for i in (0, 1)])
            chosen = np.where(held[:, None] > 0, means / np.maximum(held, 1)[:, None], chosen)
        error = (((places[:, None] - chosen) ** 2).sum(axis=2).min(axis=1) * weights).sum()
        found.append((float(error), [(i, *map(float, c)) for i, c in enumerate(chosen, 1)]))
    found.sort()
    return [c for _, c in found[:: max(1, len(found) // (4 * sets))][:sets]]


def fit_without_seeds(points: DataFrame, k: int, rounds: int = 20) -> Centroids:
    """The best of a few fits from chosen seeds, as ``id, x, y, n_points`` with ids from 1 and no empty cluster."""
    fits = fit_many(points, dict(enumerate(choose_seeds(points, k))), rounds)
    # a fit that lost a cluster is worse than one that kept them all
    _, sums = min(fits.values(), key=lambda f: (-len(f[1]), sum(r["sse"] for r in f[1])))
    centroids = {c[0]: c for f, s in fits.values() if s is sums for c in f}
    return [(i, *centroids[r["id"]][1:], int(r["n"])) for i, r in enumerate(sorted(sums, key=lambda r: r["id"]), 1)]
