"""Coordinate-file jobs compared with plain SQL, plus hand-made bad lines."""

from __future__ import annotations

import pytest

from tallykit.plans import coord_jobs as cj
from tallykit.plans.workspace import new_scratch
from tallykit.sources import coords
from tests.conftest import assert_same

CASES = [
    (cj.points_file_scan, cj.POINTS_FILE_SCAN_SQL),
    (cj.centroids_file_scan, cj.CENTROIDS_FILE_SCAN_SQL),
    (cj.coord_file_rejects, cj.COORD_FILE_REJECTS_SQL),
    (cj.coord_file_quality, cj.COORD_FILE_QUALITY_SQL),
    (cj.kmeans_from_files, cj.KMEANS_FROM_FILES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def test_line_rules(spark):
    # Made-up file lines for the test, most of them deliberately malformed.
    lines = [
        ("in/points/a.txt", "1.2 3", "valid"), ("in/points/a.txt", "1. .5", "valid"),
        ("in/points/a.txt", "NaN -Infinity", "valid"), ("in/points/a.txt", "+1e5 -2E-3", "valid"),
        ("in/points/a.txt", "1.2", "field_count"), ("in/points/a.txt", "1 2 3", "field_count"),
        ("in/points/a.txt", "1 2 ", "field_count"), ("in/points/a.txt", "1  2", "field_count"),
        ("in/points/a.txt", "a 2", "bad_value"), ("in/points/a.txt", "1 2\r", "bad_value"),
        ("in/points/a.txt", "1\t2 3", "bad_value"), ("in/points/a.txt", "1,5 2", "bad_value"),
        ("in/points/a.txt", "inf 2", "bad_value"), ("in/points/a.txt", "1d 2", "bad_value"),
        ("in/points/a.txt", "", "empty"), ("in/other.txt", "1 2", "unknown_file"),
        ("in/centroids/start.txt", "1 2 3", "valid"), ("in/centroids/start.txt", "1.0 2 3", "bad_value"),
        ("in/centroids/start.txt", "3000000000 1 1", "bad_value"),
        ("in/centroids/start.txt", "-2147483648 1 1", "valid"),
        ("in/centroids/start.txt", "8 12.5", "field_count"),
    ]
    df = spark.createDataFrame([(i, p, i + 1, r) for i, (p, r, _) in enumerate(lines)],
                               "row_id BIGINT, path STRING, line_no INT, raw STRING")
    judged = {r["row_id"]: (r["status"], r["reason"]) for r in coords.classify_rows(df).collect()}
    for i, (_, _, want) in enumerate(lines):
        status, reason = judged[i]
        assert (status if status != "rejected" else reason) == want, lines[i]


def test_scans_keep_rejected_lines_with_their_reason(spark, odd):
    rejects = {tuple(r) for r in cj.coord_file_rejects(spark, odd).collect()}
    found = set()
    for scan in (cj.points_file_scan, cj.centroids_file_scan):
        folder = new_scratch(spark, "quarantine-test")
        scan(spark, odd, quarantine=folder)
        found |= {tuple(r) for r in spark.read.parquet(folder).collect()}
    assert found and found == {r for r in rejects if r[-1] != "unknown_file"}
