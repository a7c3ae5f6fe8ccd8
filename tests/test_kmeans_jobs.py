"""K-means jobs compared with plain SQL, plus golden rounds and edge cases."""

from __future__ import annotations

import math

import pytest

from tallykit.operators import kmeans as km
from tallykit.plans import kmeans_jobs as kj
from tests.conftest import assert_same

CASES = [
    (kj.point_distances, kj.POINT_DISTANCES_SQL),
    (kj.nearest_centroid, kj.NEAREST_CENTROID_SQL),
    (kj.cluster_sums, kj.CLUSTER_SUMS_SQL),
    (kj.centroid_update, kj.CENTROID_UPDATE_SQL),
    (kj.kmeans_centroids, kj.KMEANS_CENTROIDS_SQL),
    (kj.kmeans_round_history, kj.KMEANS_ROUND_HISTORY_SQL),
    (kj.kmeans_labels, kj.KMEANS_LABELS_SQL),
    (kj.kmeans_cluster_stats, kj.KMEANS_CLUSTER_STATS_SQL),
    (kj.point_quality_report, kj.POINT_QUALITY_REPORT_SQL),
    (kj.seed_check, kj.SEED_CHECK_SQL),
    (kj.kmeans_resume, kj.KMEANS_CENTROIDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


# A small golden data set: 40 points in four groups of ten, and four seed centroids.
DEFAULT_POINTS = [
    (-14.22, -48.01), (-22.78, 37.10), (56.18, -42.99), (35.04, 50.29),
    (-9.53, -46.26), (-34.35, 48.25), (55.82, -57.49), (21.03, 54.64),
    (-13.63, -42.26), (-36.57, 32.63), (50.65, -52.40), (24.48, 34.04),
    (-2.69, -36.02), (-38.80, 36.58), (24.00, -53.74), (32.41, 24.96),
    (-4.32, -56.92), (-22.68, 29.42), (59.02, -39.56), (24.47, 45.07),
    (5.23, -41.20), (-23.00, 38.15), (44.55, -51.50), (14.62, 59.06),
    (7.41, -56.05), (-26.63, 28.97), (47.37, -44.72), (29.07, 51.06),
    (0.59, -31.89), (-39.09, 20.78), (42.97, -48.98), (34.36, 49.08),
    (-21.91, -49.01), (-46.68, 46.04), (48.52, -43.67), (30.05, 49.25),
    (4.03, -43.56), (-37.85, 41.72), (38.24, -48.32), (20.83, 57.85),
]
DEFAULT_SEEDS = [(1, -31.85, -44.77), (2, 35.16, 17.46), (3, -5.16, 21.93), (4, -24.06, 6.81)]

# Expected centroids and sizes after rounds 1 to 5 (nothing moves afterwards).
GOLDEN = {
    1: [(1, -2.276364, -45.901818, 11), (2, 38.614444, -0.743889, 18), (3, -17.638, 42.396, 5),
        (4, -37.603333, 34.453333, 6)],
    2: [(1, 10.436, -47.414, 15), (2, 43.114444, -7.218889, 9), (3, 7.956667, 46.844444, 9),
        (4, -37.138571, 36.424286, 7)],
    3: [(1, 14.974118, -47.548824, 17), (2, 54.573333, -42.073333, 3), (3, 26.636, 47.53, 10),
        (4, -32.843, 35.964, 10)],
    4: [(1, -2.276364, -45.901818, 11), (2, 49.257778, -47.736667, 9), (3, 26.636, 47.53, 10),
        (4, -32.843, 35.964, 10)],
    5: [(1, -4.904, -45.118, 10), (2, 46.732, -48.337, 10), (3, 26.636, 47.53, 10),
        (4, -32.843, 35.964, 10)],
}


def _points_df(spark, pts):
    return spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(pts)],
                                 "point_id BIGINT, x DOUBLE, y DOUBLE")


def test_golden_rounds(spark):
    points = _points_df(spark, DEFAULT_POINTS)
    seen = {}
    km.fit(points, DEFAULT_SEEDS, 10, on_round=lambda r, cs: seen.__setitem__(r, cs))
    for r in list(GOLDEN) + [10]:
        want = GOLDEN[min(r, 5)]
        got = [(c.id, round(c.x, 6), round(c.y, 6), c.n_points) for c in seen[r]]
        assert got == [(i, round(x, 6), round(y, 6), n) for i, x, y, n in want], r


def test_tie_goes_to_smallest_id(spark):
    pts = _points_df(spark, [(0.0, 0.0)])
    out = km.assign(pts, [(2, 1.0, 0.0), (1, -1.0, 0.0)]).collect()
    assert out[0]["id"] == 1


def test_nan_and_overflow_get_minus_one(spark):
    pts = _points_df(spark, [(float("nan"), 0.0), (1e200, 0.0)])
    out = km.assign(pts, [(1, 0.0, 0.0)], dist_col="d").collect()
    assert [r["id"] for r in out] == [-1, -1]
    assert [r["d"] for r in out] == [None, None]


def test_no_seeds_forms_minus_one_cluster(spark):
    pts = _points_df(spark, [(0.0, 0.0), (2.0, 2.0)])
    _, cs = km.fit(pts, [], 1)
    assert [(c.id, c.x, c.y, c.n_points) for c in cs] == [(-1, 1.0, 1.0, 2)]


def test_empty_cluster_vanishes_and_shared_ids_merge(spark):
    pts = _points_df(spark, [(0.0, 0.0), (2.0, 2.0)])
    _, cs = km.fit(pts, [(1, 0.0, 0.0), (2, 99.0, 99.0)], 1)
    assert [(c.id, c.x, c.y) for c in cs] == [(1, 1.0, 1.0)]
    pts = _points_df(spark, [(0.0, 0.0), (10.0, 0.0)])
    _, cs = km.fit(pts, [(1, 0.0, 0.0), (1, 10.0, 0.0)], 1)
    assert [(c.id, c.x, c.y, c.n_points) for c in cs] == [(1, 5.0, 0.0, 2)]


def test_rounds_below_one_rejected(spark):
    with pytest.raises(ValueError):
        km.fit(_points_df(spark, [(0.0, 0.0)]), [(1, 0.0, 0.0)], 0)


def test_vectorised_assignment_agrees(spark, sf001, monkeypatch):
    from tallykit.sources.tables import read_table
    points = read_table(spark, sf001, "plane_points")
    seeds = km.collect_centroids(read_table(spark, sf001, "start_centroids"))
    inline = {r["point_id"]: (r["id"], r["d"]) for r in
              km.assign(points, seeds, dist_col="d").collect()}
    monkeypatch.setattr(km, "MAX_INLINE_CENTROIDS", 0)
    vec_rows = km.assign(points, seeds, dist_col="d").collect()
    vec = {r["point_id"]: (r["id"], r["d"]) for r in vec_rows}
    assert sum(1 for r in vec_rows if r["x"] is not None and math.isnan(r["x"])) == \
        points.where("isnan(x)").count()
    assert inline.keys() == vec.keys()
    for k, (i, d) in inline.items():
        j, e = vec[k]
        assert i == j
        assert (d is None and e is None) or math.isclose(d, e, rel_tol=0, abs_tol=0)


def test_labelled_lines_parse_back(spark, sf001):
    lines = kj.labelled_points_lines(spark, sf001)
    labels = kj.kmeans_labels(spark, sf001)
    parsed = sorted((int(a), float(b), float(c)) for a, b, c in
                    (r["line"].split(" ") for r in lines.collect()))
    want = sorted((r["id"], r["x"], r["y"]) for r in labels.collect())
    assert len(parsed) == len(want)
    assert [p[0] for p in parsed] == [w[0] for w in want]


def test_converged_stops_early(spark, sf001):
    out = kj.kmeans_converged(spark, sf001).collect()
    rounds = {r["rounds"] for r in out}
    assert len(rounds) == 1 and 1 <= rounds.pop() <= 100
    assert sum(r["n_points"] for r in out) == 10000


def test_vectorised_pairs_agree(spark, sf001, monkeypatch):
    from tallykit.sources.tables import read_table
    points = read_table(spark, sf001, "plane_points")
    seeds = km.collect_centroids(read_table(spark, sf001, "start_centroids"))
    inline = sorted(map(tuple, km.pair_distances(points, seeds).collect()), key=repr)
    monkeypatch.setattr(km, "MAX_INLINE_CENTROIDS", 0)
    vec = sorted(map(tuple, km.pair_distances(points, seeds).collect()), key=repr)
    assert len(inline) == len(vec) == points.count() * len(seeds)
    assert repr(inline) == repr(vec)
