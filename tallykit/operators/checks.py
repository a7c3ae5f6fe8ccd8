"""Data checks run before or beside the main jobs.

Each check is a single aggregation pass whose output has one row per file,
port, category or seed id, so it stays small however large the input is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def manifest_check(corpus_files: DataFrame, lines: DataFrame) -> DataFrame:
    """Announced files against the lines actually read.

    One row per file name found in either input: ``declared`` (line ending
    trimmed of spaces and upper-cased, null when unlisted), ``listed``,
    ``n_lines``, ``n_cr_lines`` (lines ending in CR) and ``mismatch``: a CRLF
    file with fewer CR lines than non-null lines, an LF file with any CR line,
    or any other declaration.
    """
    stats = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("line").endswith("\r")).alias("n_cr_lines"),
        F.count("line").alias("n_non_null"))
    listed = corpus_files.select(
        "file_name", F.upper(F.btrim(F.col("line_ending"), F.lit(" "))).alias("declared"),
        F.lit(True).alias("listed"))
    both = listed.join(stats, "file_name", "full_outer")
    n_lines = F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint")
    n_cr = F.coalesce(F.col("n_cr_lines"), F.lit(0)).cast("bigint")
    n_non_null = F.coalesce(F.col("n_non_null"), F.lit(0))
    declared = F.col("declared")
    mismatch = (F.when(declared == "CRLF", n_cr < n_non_null)
                .when(declared == "LF", n_cr > 0)
                .otherwise(F.lit(True)))
    return both.select("file_name", "declared",
                       F.coalesce(F.col("listed"), F.lit(False)).alias("listed"),
                       n_lines.alias("n_lines"), n_cr.alias("n_cr_lines"), mismatch.alias("mismatch"))


def point_quality(points: DataFrame, *, x_col: str = "x", y_col: str = "y",
                  huge: float = 1e150) -> DataFrame:
    """``(category, n_points)`` for nan, infinite, huge and finite points.

    Categories are tested in that order; ``huge`` means an absolute
    coordinate above ``huge``, where squared distances overflow. All four
    rows are present, zero included. One global aggregate, then ``stack``.
    """
    x, y = F.col(x_col), F.col(y_col)
    is_nan = F.isnan(x) | F.isnan(y)
    is_inf = (F.abs(x) == float("inf")) | (F.abs(y) == float("inf"))
    is_huge = (F.abs(x) > huge) | (F.abs(y) > huge)
    category = (F.when(is_nan, "nan").when(is_inf, "infinite").when(is_huge, "huge")
                .otherwise("finite"))
    names = ["nan", "infinite", "huge", "finite"]
    counts = points.select(category.alias("category")).agg(
        *[F.count_if(F.col("category") == n).alias(n) for n in names])
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return counts.selectExpr(f"stack({len(names)}, {pairs}) AS (category, n_points)")


def seed_check(seeds: DataFrame, first_round_sizes: DataFrame) -> DataFrame:
    """Per distinct seed id: rows carrying it, points it attracts, and ``empty``.

    ``first_round_sizes`` holds ``(id, n)`` from one assignment pass; both
    inputs have one row per centroid id, so the join is between two tables
    of at most ``k`` rows.
    """
    per_id = seeds.groupBy("id").agg(F.count(F.lit(1)).alias("n_rows"))
    joined = per_id.join(first_round_sizes.select("id", F.col("n").alias("n_points")), "id", "left")
    n_points = F.coalesce(F.col("n_points"), F.lit(0)).cast("bigint")
    return joined.select("id", "n_rows", n_points.alias("n_points"), (n_points == 0).alias("empty"))


def late_rows(lines: DataFrame, *, window_seconds: int = 5) -> DataFrame:
    """Per port: rows, rows without a sender time, rows that arrived at or after
    the end of their sender-time window, and the largest delay in seconds."""
    sent_us = F.unix_micros(F.col("sent_ts"))
    recv_us = F.unix_micros(F.col("recv_ts"))
    size_us = window_seconds * 1_000_000
    window_end = (F.floor(sent_us / size_us) * size_us + size_us)
    late = F.col("sent_ts").isNotNull() & (recv_us >= window_end)
    return lines.groupBy("port").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("sent_ts").isNull()).alias("n_no_sent"),
        F.count_if(late).alias("n_late"),
        F.max((recv_us - sent_us) / F.lit(1_000_000.0)).alias("max_delay_s"))
