"""Readers and writers against small files the tests write themselves."""

from __future__ import annotations

import os
import tempfile

import pytest

from tallykit.sources import coords, files


def test_text_files_take_crlf_as_line_end(spark):
    folder = tempfile.mkdtemp(prefix="tallykit-text-")
    # Made-up file contents for the test: CRLF lines, a lone CR inside a line, an empty line.
    with open(os.path.join(folder, "a.txt"), "wb") as fh:
        fh.write(b"To be\r\nor\rnot\r\n\r\nlast")
    lines = sorted(r["line"] for r in files.read_text_files(spark, folder).collect())
    assert lines == sorted(["To be", "or\rnot", "", "last"])


def test_delimited_writer_round_trip_and_refuses_existing(spark):
    df = spark.createDataFrame([(1, 1.5, float("nan")), (-1, 1e-4, float("inf"))],
                               "id INT, x DOUBLE, y DOUBLE")
    out = os.path.join(tempfile.mkdtemp(prefix="tallykit-out-"), "labels")
    files.write_delimited(df, out, ["id", "x", "y"])
    back = sorted(tuple(r["value"].split(" ")) for r in spark.read.text(out).collect())
    assert [(int(a), float(b), float(c)) for a, b, c in back][0][0] == -1
    assert {b[2] for b in back} == {"NaN", "Infinity"}
    with pytest.raises(Exception):
        files.write_delimited(df, out, ["id", "x", "y"])


def test_coordinate_files_read_and_judged(spark):
    folder = tempfile.mkdtemp(prefix="tallykit-coords-")
    os.makedirs(os.path.join(folder, "in", "points"))
    # Made-up point file: two good rows, a short one, a row with a tab, an empty line.
    with open(os.path.join(folder, "in", "points", "p.txt"), "w") as fh:
        fh.write("1.5 2\n-3 4e1\n7\n1\t2\n\n")
    raw = coords.read_raw_lines(spark, folder + "/in/points")
    rows = raw.selectExpr("monotonically_increasing_id() AS row_id",
                          "concat('in/points/', regexp_extract(path, '[^/]+$', 0)) AS path",
                          "CAST(NULL AS INT) AS line_no", "raw")
    judged = sorted((r["raw"], r["status"], r["reason"]) for r in coords.classify_rows(rows).collect())
    assert judged == sorted([("1.5 2", "valid", None), ("-3 4e1", "valid", None),
                             ("7", "rejected", "field_count"), ("1\t2", "rejected", "field_count"),
                             ("", "empty", None)])


def test_strict_coordinate_read_fails_fast(spark):
    from tallykit.sources.coords import RejectedRowsError, read_coordinate_files
    folder = tempfile.mkdtemp(prefix="tallykit-strict-")
    # Made-up seed files: one clean, one with a short line.
    with open(os.path.join(folder, "good.txt"), "w") as fh:
        fh.write("1 0.5 2\n\n2 -1 3e0\n")
    seeds = read_coordinate_files(spark, os.path.join(folder, "good.txt"), "centroids", strict=True)
    assert sorted((r["id"], r["x"], r["y"]) for r in seeds.collect()) == [(1, 0.5, 2.0), (2, -1.0, 3.0)]
    with open(os.path.join(folder, "bad.txt"), "w") as fh:
        fh.write("1 0.5 2\n8 12.5\n")
    with pytest.raises(RejectedRowsError):
        read_coordinate_files(spark, os.path.join(folder, "bad.txt"), "centroids", strict=True)
    lenient = read_coordinate_files(spark, os.path.join(folder, "bad.txt"), "centroids")
    assert lenient.count() == 1


def test_small_tables_and_tuple_rendering(spark):
    from tallykit.sources.tables import from_rows
    pts = from_rows(spark, "start_centroids", [(1, 6.2, 3.2), (2, 2.9, 5.7)])
    assert pts.columns == ["id", "x", "y"]
    lines = sorted(r["line"] for r in files.render_labelled_tuples(pts).collect())
    assert lines == ["(1,6.2 3.2)", "(2,2.9 5.7)"]
