"""Space-delimited coordinate files: point files (``x y``) and seed files (``id x y``).

Input is one row per raw file line, ``(row_id, path, line_no, raw)``, as a line
reader returns it. Every line is judged against a fixed schema, never an
inferred one, in a single projection: valid lines are parsed to doubles and a
32-bit id, bad lines are set aside with a reason instead of failing the job,
and empty lines are skipped.

Rules: a line is split at every U+0020 with empty fields kept. A number is an
optional sign, digits with an optional fraction (``1``, ``1.5``, ``1.``,
``.5``) and an optional exponent, or exactly ``NaN``, ``Infinity`` or
``-Infinity``. An id is an optional sign and digits within the signed 32-bit
range. Anything else, tabs, CRs, commas and letters included, is bad.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Anchored with \z: a JVM "$" would also match before a trailing CR.
NUMBER_PATTERN = r"^(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Infinity|-Infinity)\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

POINTS_PREFIX = "in/points/"
CENTROIDS_PATH = "in/centroids/start.txt"

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def classify_rows(rows: DataFrame, *, points_prefix: str = POINTS_PREFIX,
                  centroids_path: str = CENTROIDS_PATH, kind: str | None = None) -> DataFrame:
    """Judge every raw line: adds ``kind``, ``status``, ``reason``, ``id``, ``x``, ``y``.

    ``kind`` is ``points``, ``centroids`` or null for an unknown file, taken
    from the path (a point-file prefix or the seed-file path) unless given;
    ``status`` is ``empty``, ``valid`` or ``rejected``; ``reason`` (for
    rejected lines) is ``unknown_file``, ``field_count`` or ``bad_value``.
    """
    raw, path = F.col("raw"), F.col("path")
    if kind is not None:
        if kind not in ("points", "centroids"):
            raise ValueError("kind must be 'points' or 'centroids'")
        kind = F.lit(kind)
    else:
        kind = (F.when(path.startswith(points_prefix), F.lit("points"))
                .when(path == centroids_path, F.lit("centroids")))
    fields = F.split(raw, " ", -1)
    n_fields = F.size(fields)
    field = [F.try_element_at(fields, F.lit(i + 1)) for i in range(3)]
    is_number = [F.coalesce(f.rlike(NUMBER_PATTERN), F.lit(False)) for f in field]
    id_text = field[0]
    id_long = F.when(id_text.rlike(INTEGER_PATTERN), id_text.try_cast("bigint"))
    id_ok = id_long.isNotNull() & id_long.between(INT_MIN, INT_MAX)
    expected = F.when(kind == "points", 2).when(kind == "centroids", 3)
    values_ok = F.coalesce(F.when(kind == "points", is_number[0] & is_number[1])
                           .when(kind == "centroids", id_ok & is_number[1] & is_number[2]), F.lit(False))
    reason = (F.when(kind.isNull(), "unknown_file")
              .when(n_fields != expected, "field_count")
              .when(~values_ok, "bad_value"))
    status = (F.when(raw == "", "empty").when(reason.isNull(), "valid").otherwise("rejected"))
    valid = status == "valid"
    first = F.when(kind == "points", 1).otherwise(2)
    x = F.when(valid, F.try_element_at(fields, first).try_cast("double"))
    y = F.when(valid, F.try_element_at(fields, first + 1).try_cast("double"))
    return rows.select(
        "*", kind.alias("kind"), status.alias("status"),
        F.when(status == "rejected", reason).alias("reason"),
        F.when(valid & (kind == "centroids"), id_long.cast("int")).alias("id"),
        x.alias("x"), y.alias("y"))


def point_rows(rows: DataFrame) -> DataFrame:
    """Valid point lines: ``(row_id, path, line_no, x, y)``."""
    judged = classify_rows(rows.where(F.col("path").startswith(POINTS_PREFIX)))
    return judged.where(F.col("status") == "valid").select("row_id", "path", "line_no", "x", "y")


def centroid_rows(rows: DataFrame) -> DataFrame:
    """Valid seed lines: ``(row_id, line_no, id, x, y)``; shared ids all kept."""
    judged = classify_rows(rows.where(F.col("path") == CENTROIDS_PATH))
    return judged.where(F.col("status") == "valid").select("row_id", "line_no", "id", "x", "y")


def rejected_rows(rows: DataFrame) -> DataFrame:
    """Non-empty lines that fail their file's schema: ``(row_id, path, line_no, raw, reason)``."""
    judged = classify_rows(rows)
    return judged.where(F.col("status") == "rejected").select("row_id", "path", "line_no", "raw", "reason")


def file_quality(rows: DataFrame) -> DataFrame:
    """Per file: ``n_rows = n_empty + n_valid + n_rejected``."""
    judged = classify_rows(rows)
    status = F.col("status")
    return judged.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(status == "empty").alias("n_empty"),
        F.count_if(status == "valid").alias("n_valid"), F.count_if(status == "rejected").alias("n_rejected"))


class RejectedRowsError(ValueError):
    """Raised by a strict read when any non-empty line fails the schema."""


def read_coordinate_files(spark: SparkSession, path: str, kind: str, *,
                          strict: bool = False) -> DataFrame:
    """Read point (``kind='points'``) or seed (``kind='centroids'``) files.

    Returns the valid lines parsed: ``(path, x, y)`` for points and
    ``(path, id, x, y)`` for seeds. Empty lines are skipped. Bad lines are
    dropped from the result (``classify_rows`` keeps them with a reason), or
    with ``strict`` the read fails on the first one, like a fail-fast reader.
    """
    judged = classify_rows(read_raw_lines(spark, path), kind=kind)
    if strict:
        bad = judged.where(F.col("status") == "rejected").select("path", "raw", "reason").limit(1).collect()
        if bad:
            r = bad[0]
            raise RejectedRowsError(f"{r['path']}: {r['reason']} in line {r['raw']!r}")
    cols = ["path", "x", "y"] if kind == "points" else ["path", "id", "x", "y"]
    return judged.where(F.col("status") == "valid").select(*cols)


def read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read coordinate files as raw lines ``(path, raw)``, split at LF only.

    The file path comes from the scan's metadata; the CR of a CRLF ending is
    kept, so such lines are rejected rather than silently repaired.
    """
    raw = spark.read.option("lineSep", "\n").text(path)
    return raw.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("raw"))
