"""The jobs' steps re-expressed through the Python hooks of ``functions.udf``.

Each function takes ``(spark, root)`` and returns the same result as its
built-in counterpart, so callers can check a custom hook against it:
``udtf_tokenize`` = ``tokenize_space``, ``udf_row_map`` = ``centroid_update``,
``udf_side_table`` = ``nearest_centroid`` and ``udaf_cluster_sums`` =
``cluster_sums``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallykit.functions import udf
from tallykit.operators import kmeans as km
from tallykit.sources.tables import read_table


def _seeds(spark: SparkSession, root: str):
    return km.collect_centroids(read_table(spark, root, "start_centroids"))


def udtf_tokenize(spark: SparkSession, root: str) -> DataFrame:
    """Space tokens of every text line through a Python table function."""
    tokenize = udf.tokenizer_udtf(" ")
    lines = read_table(spark, root, "text_lines")
    return lines.lateralJoin(tokenize(F.col("line").outer())).select("line_id", "token_no", "word")


def udf_row_map(spark: SparkSession, root: str) -> DataFrame:
    """One k-means round with the mean taken by a vectorised row function."""
    ratio = udf.ratio_udf()
    sums = km.cluster_sums(read_table(spark, root, "plane_points"), _seeds(spark, root))
    return sums.select("id", ratio("sum_x", "n").alias("x"), ratio("sum_y", "n").alias("y"),
                       F.col("n").alias("n_points"))


def udf_side_table(spark: SparkSession, root: str) -> DataFrame:
    """Nearest seed per point, searched in Arrow batches against broadcast seeds."""
    points = read_table(spark, root, "plane_points")
    out = km._vectorised_assign(points, _seeds(spark, root), "x", "y", "id", "distance")
    return out.select("point_id", "id", "distance")


def udaf_cluster_sums(spark: SparkSession, root: str) -> DataFrame:
    """Coordinate sums and counts per nearest seed, reduced per partition in pandas."""
    labelled = km.assign(read_table(spark, root, "plane_points"), _seeds(spark, root))
    sums = udf.reduce_by_key(labelled, "id", ["x", "y"])
    return sums.select("id", F.col("x").alias("sum_x"), F.col("y").alias("sum_y"), "n")
