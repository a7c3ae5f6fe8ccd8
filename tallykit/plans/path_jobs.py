"""Jobs that take the paths of their input files and of their output folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallykit.operators import kmeans as km
from tallykit.operators import wordcount as wc
from tallykit.sources import coords, files
from tallykit.sources.tables import from_rows

#: Points and seeds that k-means uses where no path is given.
DEFAULT_POINTS = [
    (-14.22, -48.01), (-22.78, 37.10), (56.18, -42.99), (35.04, 50.29), (-9.53, -46.26), (-34.35, 48.25), (55.82, -57.49), (21.03, 54.64),
    (-13.63, -42.26), (-36.57, 32.63), (50.65, -52.40), (24.48, 34.04), (-2.69, -36.02), (-38.80, 36.58), (24.00, -53.74), (32.41, 24.96),
    (-4.32, -56.92), (-22.68, 29.42), (59.02, -39.56), (24.47, 45.07), (5.23, -41.20), (-23.00, 38.15), (44.55, -51.50), (14.62, 59.06),
    (7.41, -56.05), (-26.63, 28.97), (47.37, -44.72), (29.07, 51.06), (0.59, -31.89), (-39.09, 20.78), (42.97, -48.98), (34.36, 49.08),
    (-21.91, -49.01), (-46.68, 46.04), (48.52, -43.67), (30.05, 49.25), (4.03, -43.56), (-37.85, 41.72), (38.24, -48.32), (20.83, 57.85),
]
DEFAULT_SEEDS = [(1, -31.85, -44.77), (2, 35.16, 17.46), (3, -5.16, 21.93), (4, -24.06, 6.81)]


def word_count_from_files(spark: SparkSession, path: str, output: str) -> DataFrame:
    """Count the words of a text file, or of all files in a folder, into the new folder ``output``.

    The counts are a Parquet table ``word, count``, which is returned. Lines end at LF or CRLF.
    """
    wc.word_count(files.read_text_files(spark, path), strip_cr=False).write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output)


def kmeans_from_paths(spark: SparkSession, output: str, points: str | None = None, centroids: str | None = None, rounds: int = 10) -> DataFrame:
    """Cluster the ``x y`` lines of a file or folder from the ``id x y`` seeds of another, and write ``id x y`` lines.

    A missing path stands for ``DEFAULT_POINTS`` or ``DEFAULT_SEEDS``. The job fails on a line that isn't
    valid, and if the folder ``output`` exists. Returns the labelled points.
    """
    def read(path: str, kind: str) -> DataFrame:
        return coords.read_coordinate_files(spark, path, kind, strict=True)

    table = read(points, "points") if points else from_rows(spark, "plane_points", [(i, *p) for i, p in enumerate(DEFAULT_POINTS)])
    seeds = km.collect_centroids(read(centroids, "centroids")) if centroids else DEFAULT_SEEDS
    final = km.fit(table, seeds, rounds)[1]
    labelled = km.label(table, [c.as_tuple() for c in final]).select("id", "x", "y")
    files.write_delimited(labelled, output, ["id", "x", "y"])
    return labelled
