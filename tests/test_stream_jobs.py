"""Batch jobs over the recorded stream and the point stream, compared with SQL,
plus the approximate queries checked against exact counts."""

from __future__ import annotations

import math

import pytest

from tallykit.plans import kmeans_jobs as kj
from tallykit.plans import stream_jobs as sj
from tallykit.plans import text_jobs as tj
from tallykit.plans.workspace import new_scratch
from tests.conftest import assert_same, duck

CASES = [
    (sj.stream_backfill_word_count, sj.STREAM_WORD_COUNT_SQL),
    (sj.late_row_report, sj.LATE_ROW_REPORT_SQL),
    (sj.stream_label_points, sj.STREAM_LABEL_POINTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def test_backfill_replaces_only_its_range(spark, sf001):
    full = sj.stream_backfill_word_count(spark, sf001)
    target = full.sparkSession.conf.get("spark.checkpoint.dir") + "/backfill-range-test"
    import uuid
    target += uuid.uuid4().hex
    sj.stream_backfill_word_count(spark, sf001, target=target)
    again = sj.stream_backfill_word_count(spark, sf001, lo="2026-11-01 10:00:00",
                                          hi="2026-11-01 10:30:00", target=target)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, full.collect()))


def test_backfill_from_inside_a_window_leaves_whole_windows(spark, sf0001):
    target = new_scratch(spark, "backfill-inside")
    full = sorted(map(tuple, sj.stream_backfill_word_count(spark, sf0001, target=target).collect()))
    again = sj.stream_backfill_word_count(spark, sf0001, lo="2026-11-01 10:00:02", hi="2026-11-01 10:30:03.5", target=target)
    assert sorted(map(tuple, again.collect())) == full


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_distinct_words(spark, request, which):
    root = request.getfixturevalue(which)
    est = tj.approx_distinct_words(spark, root).collect()[0]["n_words_est"]
    exact = duck(root, f"SELECT count(*) FROM ({tj.BATCH_WORD_COUNT_SQL})")[0][0][0]
    assert abs(est - exact) <= 0.02 * exact


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_heavy_words(spark, request, which):
    root = request.getfixturevalue(which)
    got = {r["word"]: r["est_count"] for r in tj.approx_heavy_words(spark, root).collect()}
    exact = dict(duck(root, tj.BATCH_WORD_COUNT_SQL)[0])
    n = sum(exact.values())
    for w, c in exact.items():
        if c >= 0.005 * n:
            assert w in got
    for w, e in got.items():
        assert exact[w] >= (0.005 - 0.001) * n
        assert abs(e - exact[w]) <= 0.001 * n


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_point_quantiles(spark, request, which):
    root = request.getfixturevalue(which)
    rows = kj.approx_point_quantiles(spark, root).collect()
    assert len(rows) == 10
    for axis in ("x", "y"):
        vals = sorted(v for (v,) in duck(root, f"SELECT {axis} FROM plane_points")[0]
                      if not (math.isnan(v) or math.isinf(v)))
        n = len(vals)
        for r in rows:
            if r["axis"] != axis:
                continue
            target = math.ceil(r["p"] * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == r["value"]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.001 * n + 1


def test_labels_points_of_a_table_of_several_files(spark):
    root = new_scratch(spark, "points-in-a-folder")
    points = [(i, float(i % 7), float(i % 3)) for i in range(40)]
    spark.createDataFrame(points, "point_id BIGINT, x DOUBLE, y DOUBLE").repartition(3).write.parquet(f"{root}/plane_points.parquet")
    spark.createDataFrame([(1, 0.0, 0.0), (2, 6.0, 2.0)], "id INT, x DOUBLE, y DOUBLE").write.parquet(f"{root}/start_centroids.parquet")
    want = kj.kmeans_labels(spark, root).select("point_id", "id")
    assert sorted(map(tuple, sj.stream_label_points(spark, root).collect())) == sorted(map(tuple, want.collect()))
