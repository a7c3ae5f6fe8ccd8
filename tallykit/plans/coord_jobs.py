"""Jobs over raw coordinate-file lines (``coord_file_rows``).

Each public function takes ``(spark, root)``, where ``root`` is the folder that
holds the tables, and returns a DataFrame. The ``*_SQL`` constants state the
same results in plain SQL; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallykit.operators import kmeans as km
from tallykit.plans.kmeans_jobs import ROUNDS, _assign_sql, _rounds_sql
from tallykit.plans.workspace import new_scratch
from tallykit.sources import coords, files
from tallykit.sources.tables import read_table


def _rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "coord_file_rows")


def _quarantine(spark: SparkSession, rows: DataFrame, folder: str | None) -> None:
    """Write rejected lines with their reason to a new folder."""
    coords.rejected_rows(rows).write.mode("errorifexists").parquet(folder or new_scratch(spark, "coord_quarantine"))


def points_file_scan(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Valid ``x y`` lines of the point files, parsed to doubles; the others go to the ``quarantine`` folder."""
    rows = _rows(spark, root).where(F.col("path").startswith(coords.POINTS_PREFIX))
    _quarantine(spark, rows, quarantine)
    return coords.point_rows(rows)


def centroids_file_scan(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Valid ``id x y`` lines of the seed file, parsed to a 32-bit id and doubles; the others go to ``quarantine``."""
    rows = _rows(spark, root).where(F.col("path") == coords.CENTROIDS_PATH)
    _quarantine(spark, rows, quarantine)
    return coords.centroid_rows(rows)


def coord_file_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every non-empty line that fails its file's schema, with the reason."""
    return coords.rejected_rows(_rows(spark, root))


def coord_file_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per file: lines read, empty lines skipped, valid and rejected lines."""
    return coords.file_quality(_rows(spark, root))


def kmeans_from_files(spark: SparkSession, root: str, rounds: int = ROUNDS,
                      output: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Parse, validate, cluster and write ``id x y`` lines.

    Rejected lines go to the ``quarantine`` folder with their reason; the
    labelled points go to ``output`` as space-delimited lines, failing if it
    exists. Returns ``(row_id, id, x, y)`` for every valid point line.
    """
    rows = _rows(spark, root)
    _quarantine(spark, rows, quarantine)
    points = coords.point_rows(rows).select("row_id", "x", "y")
    seeds = km.collect_centroids(coords.centroid_rows(rows))
    final = km.fit(points, seeds, rounds)[1]
    labelled = km.label(points, [c.as_tuple() for c in final]).select("row_id", "id", "x", "y")
    files.write_delimited(labelled, output or new_scratch(spark, "kmeans_from_files"), ["id", "x", "y"])
    return labelled


# --- SQL statements of the same results ------------------------------------

_NUMBER_RE = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Infinity|-Infinity"

_JUDGED_SQL = f"""
SELECT row_id, path, line_no, raw, f, len(f) AS n,
       CASE WHEN starts_with(path, 'in/points/') THEN 'points'
            WHEN path = 'in/centroids/start.txt' THEN 'centroids' END AS kind,
       CASE WHEN starts_with(path, 'in/points/') THEN
              len(f) = 2 AND regexp_full_match(f[1], '{_NUMBER_RE}') AND regexp_full_match(f[2], '{_NUMBER_RE}')
            WHEN path = 'in/centroids/start.txt' THEN
              len(f) = 3 AND regexp_full_match(f[1], '[+-]?[0-9]+')
              AND TRY_CAST(f[1] AS BIGINT) BETWEEN -2147483648 AND 2147483647
              AND regexp_full_match(f[2], '{_NUMBER_RE}') AND regexp_full_match(f[3], '{_NUMBER_RE}')
       END AS ok
FROM (SELECT *, string_split(raw, ' ') AS f FROM coord_file_rows WHERE raw <> '')
"""

POINTS_FILE_SCAN_SQL = f"""
SELECT row_id, path, line_no, CAST(f[1] AS DOUBLE) AS x, CAST(f[2] AS DOUBLE) AS y
FROM ({_JUDGED_SQL}) WHERE kind = 'points' AND ok
"""

CENTROIDS_FILE_SCAN_SQL = f"""
SELECT row_id, line_no, CAST(f[1] AS INT) AS id, CAST(f[2] AS DOUBLE) AS x, CAST(f[3] AS DOUBLE) AS y
FROM ({_JUDGED_SQL}) WHERE kind = 'centroids' AND ok
"""

COORD_FILE_REJECTS_SQL = f"""
SELECT row_id, path, line_no, raw,
       CASE WHEN kind IS NULL THEN 'unknown_file'
            WHEN n <> (CASE kind WHEN 'points' THEN 2 ELSE 3 END) THEN 'field_count'
            ELSE 'bad_value' END AS reason
FROM ({_JUDGED_SQL}) WHERE kind IS NULL OR NOT ok
"""

COORD_FILE_QUALITY_SQL = f"""
SELECT r.path, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE r.raw = '') AS BIGINT) AS n_empty,
       CAST(count(*) FILTER (WHERE j.kind IS NOT NULL AND j.ok) AS BIGINT) AS n_valid,
       CAST(count(*) FILTER (WHERE r.raw <> '' AND (j.kind IS NULL OR NOT j.ok)) AS BIGINT) AS n_rejected
FROM coord_file_rows r LEFT JOIN ({_JUDGED_SQL}) j ON r.row_id = j.row_id
GROUP BY r.path
"""

KMEANS_FROM_FILES_SQL = (
    _rounds_sql(ROUNDS, "file_points", "file_seeds").replace(
        "WITH ", f"WITH file_points AS MATERIALIZED (SELECT row_id AS point_id, x, y FROM ({POINTS_FILE_SCAN_SQL})),\n"
                 f"file_seeds AS MATERIALIZED (SELECT id, x, y FROM ({CENTROIDS_FILE_SCAN_SQL})),\n", 1)
    + f",\nfinal AS MATERIALIZED ({_assign_sql('file_points', f'c{ROUNDS}')})\n"
    "SELECT point_id AS row_id, id, x, y FROM final")
