"""Approximate counting: distinct words, heavy hitters, count-min and quantiles.

Each sketch is small, fixed in size by its error parameters rather than by the
data, and mergeable, so Spark builds it per task and combines the pieces in a
tiny final stage.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def approx_distinct(words: DataFrame, *, col: str = "word", rsd: float = 0.003) -> DataFrame:
    """One row ``n_words_est``: HyperLogLog++ estimate of the distinct values.

    ``rsd`` is the relative standard deviation; 0.003 uses 2^18 registers
    (about 200 KB per task) and keeps the estimate within 2% with a wide margin.
    """
    return words.agg(F.approx_count_distinct(col, rsd).cast("bigint").alias("n_words_est"))


# --- heavy hitters ---------------------------------------------------------

def _summary_per_partition(capacity: int, col: str):
    """Misra-Gries summary of one partition, merged batch by batch.

    Each Arrow batch is counted exactly, added to the running summary, and the
    summary is cut back to ``capacity`` counters by subtracting the
    (capacity+1)-th largest count from all (the mergeable Misra-Gries step).
    Every kept counter underestimates its word by at most n/(capacity+1).
    The partition's token total travels as a row with a null word.
    """
    import pandas as pd

    def summarise(batches):
        summary = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            words = pdf[col]
            total += len(words)
            if not len(words):
                continue
            summary = summary.add(words.value_counts(), fill_value=0).astype("int64")
            if len(summary) > capacity:
                cut = summary.nlargest(capacity + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        out = pd.DataFrame({"word": summary.index.astype(object), "est": summary.to_numpy(dtype="int64")})
        out = pd.concat([out, pd.DataFrame({"word": [None], "est": [total]})], ignore_index=True)
        yield out

    return summarise


def heavy_hitters(words: DataFrame, *, phi: float = 0.005, eps: float = 0.001,
                  col: str = "word") -> DataFrame:
    """``(word, est_count)`` for every word making up at least ``phi`` of all tokens.

    Guarantees, with N the number of tokens and c(w) a word's count: every
    word with c(w) >= phi*N is reported, none with c(w) < (phi - eps)*N is,
    and c(w) - eps*N <= est_count <= c(w). Each task keeps at most ``1/eps``
    counters; the shuffle carries only those.
    """
    if not 0 < eps < phi <= 1:
        raise ValueError("need 0 < eps < phi <= 1")
    capacity = int(math.ceil(1.0 / eps))
    schema = T.StructType([T.StructField("word", T.StringType()), T.StructField("est", T.LongType())])
    pieces = words.select(col).mapInPandas(_summary_per_partition(capacity, col), schema)
    # At most ``capacity`` + 1 rows per input partition, read twice (total, then report).
    merged = pieces.groupBy("word").agg(F.sum("est").alias("est")).persist()
    try:
        n_tokens = merged.where(F.col("word").isNull()).agg(F.sum("est")).first()[0] or 0
        found = merged.where(F.col("word").isNotNull() & (F.col("est") >= F.lit((phi - eps) * n_tokens)))
        # Each reported word holds at least (phi - eps) of all tokens, so there
        # are at most 1 / (phi - eps) of them: safe to bring back and rebuild.
        rows = found.select("word", "est").collect()
    finally:
        merged.unpersist()
    spark = words.sparkSession
    return spark.createDataFrame([(r["word"], int(r["est"])) for r in rows], "word STRING, est_count BIGINT")


# --- count-min -------------------------------------------------------------

def count_min_params(eps: float = 0.001, delta: float = 0.001) -> tuple[int, int]:
    """Sketch ``(depth, width)`` for additive error ``eps*N`` with failure rate ``delta``."""
    return int(math.ceil(math.log(1.0 / delta))), int(math.ceil(math.e / eps))


def count_min_cells(words: DataFrame, *, depth: int, width: int, col: str = "word") -> DataFrame:
    """One ``(row, cell)`` pair per token and sketch row; hashing is xxHash64
    seeded by the row number, so rows are independent hash functions."""
    rows = F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("row")
    exploded = words.select(col, rows)
    cell = F.pmod(F.xxhash64(F.col("row"), F.col(col)), F.lit(width)).cast("int")
    return exploded.select(F.col("row").cast("int").alias("row"), cell.alias("cell"))


def count_min_sketch(words: DataFrame, *, depth: int, width: int, col: str = "word") -> DataFrame:
    """The sketch as a table ``(row, cell, count)`` of at most ``depth*width`` rows."""
    cells = count_min_cells(words, depth=depth, width=width, col=col)
    return cells.groupBy("row", "cell").agg(F.count(F.lit(1)).alias("count"))


def count_min_estimate(distinct_words: DataFrame, sketch: DataFrame, *, depth: int, width: int,
                       col: str = "word") -> DataFrame:
    """``(word, est_count)``: the smallest sketch cell over the rows, per word.

    The sketch has ``depth*width`` rows whatever the data size, so it is
    broadcast; the words keep their partitioning, so no further shuffle runs.
    """
    rows = F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("row")
    probes = distinct_words.select(col, rows)
    probes = probes.select(col, F.col("row").cast("int").alias("row"),
                           F.pmod(F.xxhash64(F.col("row"), F.col(col)), F.lit(width)).cast("int").alias("cell"))
    hits = probes.join(F.broadcast(sketch), ["row", "cell"], "left")
    return hits.groupBy(col).agg(F.min(F.coalesce(F.col("count"), F.lit(0))).cast("bigint").alias("est_count"))


# --- quantiles -------------------------------------------------------------

def axis_quantiles(points: DataFrame, axes: Sequence[str] = ("x", "y"),
                   probabilities: Sequence[float] = (0.01, 0.25, 0.5, 0.75, 0.99),
                   accuracy: int = 10_000) -> DataFrame:
    """``(axis, p, value)`` per axis and probability, NaN and infinities left out.

    Spark's approximate percentile (a Greenwald-Khanna summary per task,
    merged) returns a value of the column whose rank is within n/accuracy of
    the exact one; all axes share one pass over the data.
    """
    probs = [float(p) for p in probabilities]
    finite = {a: F.when(~F.isnan(F.col(a)) & (F.abs(F.col(a)) != float("inf")), F.col(a)) for a in axes}
    agg = points.agg(*[F.percentile_approx(finite[a], probs, accuracy).alias(a) for a in axes])
    rows = [F.struct(F.lit(a).alias("axis"), F.lit(p).alias("p"), F.col(a)[i].alias("value"))
            for a in axes for i, p in enumerate(probs)]
    return agg.select(F.explode(F.array(*rows)).alias("q")).select("q.axis", "q.p", "q.value")
