"""K-means on 2-D points from caller-given seed centroids.

A round assigns every point to its nearest centroid and replaces the
centroids by the mean of the points each id received:

* assignment is a projection with the centroids inlined as literals (or, for
  very many centroids, a vectorised batch operator fed by a broadcast), so
  points are never joined or shuffled;
* the update is a grouped sum and count by id, a two-phase aggregate whose
  shuffle carries one row per id per task; only ``k`` rows reach the driver.

Rules: distance is ``sqrt(dx*dx + dy*dy)``; only distances below the largest
finite double qualify; ties go to the smallest id; a point with no qualifying
centroid gets id ``-1``, which then forms a cluster like any other id. Ids
that receive no point vanish; seed rows sharing an id merge after one round.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallykit.functions.geometry import (MAX_FINITE, MAX_INLINE_CENTROIDS, distance, nearest,
                                         sorted_centroids)

# Centroid sets are held by the driver and shipped to every task; beyond this
# many rows (about 100 MB of coordinates) the job refuses to start.
MAX_CENTROIDS = 4_000_000

# Centroids compared at once in the vectorised assignment: bounds the distance
# matrix a task holds to one Arrow batch of points times this many centroids.
_CENTROID_CHUNK = 1024


@dataclass(frozen=True)
class Centroid:
    """A centroid after a round, with the number of points averaged into it."""
    id: int
    x: float
    y: float
    n_points: int

    def as_tuple(self) -> tuple[int, float, float]:
        return (self.id, self.x, self.y)


CENTROID_SCHEMA = "id INT, x DOUBLE, y DOUBLE, n_points BIGINT"


def collect_centroids(seeds: DataFrame, *, id_col: str = "id", x_col: str = "x",
                      y_col: str = "y") -> list[tuple[int, float, float]]:
    """Bring a seed table to the driver, refusing one above ``MAX_CENTROIDS`` rows."""
    rows = seeds.select(id_col, x_col, y_col).limit(MAX_CENTROIDS + 1).collect()
    if len(rows) > MAX_CENTROIDS:
        raise ValueError(f"more than {MAX_CENTROIDS} seed centroids")
    for r in rows:
        if r[0] is None or r[1] is None or r[2] is None:
            raise ValueError("seed centroids must not hold nulls")
    return sorted_centroids([tuple(r) for r in rows])


def _vectorised_assign(points: DataFrame, cents: list[tuple[int, float, float]], x_col: str,
                       y_col: str, id_col: str, dist_col: str) -> DataFrame:
    """Nearest-centroid search in NumPy blocks for centroid sets too large to inline.

    The centroid arrays travel once per executor as a broadcast variable; each
    Arrow batch of points is compared with them in chunks.
    With no centroids at all every point gets -1. The arithmetic is
    the same IEEE sequence as the SQL expression, so results agree bit for bit.
    """
    import numpy as np

    spark = points.sparkSession
    ids = np.array([c[0] for c in cents], dtype=np.int64)
    xs = np.array([c[1] for c in cents], dtype=np.float64)
    ys = np.array([c[2] for c in cents], dtype=np.float64)
    shared = spark.sparkContext.broadcast((ids, xs, ys))
    schema = T.StructType(points.schema.fields + [
        T.StructField(id_col, T.IntegerType(), False), T.StructField(dist_col, T.DoubleType(), True)])

    def assign_batches(batches):
        import pyarrow as pa

        c_ids, c_xs, c_ys = shared.value
        for batch in batches:
            rows = batch.num_rows
            px = batch.column(x_col).to_numpy(zero_copy_only=False).astype(np.float64)
            py = batch.column(y_col).to_numpy(zero_copy_only=False).astype(np.float64)
            best_d = np.full(rows, np.inf)
            best_i = np.full(rows, -1, dtype=np.int64)
            for start in range(0, len(c_ids), _CENTROID_CHUNK):
                cx = c_xs[start:start + _CENTROID_CHUNK]
                cy = c_ys[start:start + _CENTROID_CHUNK]
                with np.errstate(over="ignore", invalid="ignore"):
                    dx = px[:, None] - cx[None, :]
                    dy = py[:, None] - cy[None, :]
                    d = np.sqrt(dx * dx + dy * dy)
                d = np.where(d < MAX_FINITE, d, np.inf)
                j = np.argmin(d, axis=1)
                dj = d[np.arange(rows), j]
                better = dj < best_d
                best_d = np.where(better, dj, best_d)
                best_i = np.where(better, c_ids[start + j], best_i)
            found = np.isfinite(best_d)
            ids_out = pa.array(np.where(found, best_i, -1).astype(np.int32))
            dist_out = pa.array(np.where(found, best_d, 0.0), mask=~found)
            # Arrow in and out, so NaN coordinates pass through as NaN.
            yield pa.RecordBatch.from_arrays(batch.columns + [ids_out, dist_out],
                                             names=batch.schema.names + [id_col, dist_col])

    return points.mapInArrow(assign_batches, schema)


def assign(points: DataFrame, centroids: Sequence[Sequence], *, x_col: str = "x",
           y_col: str = "y", id_col: str = "id", dist_col: str | None = None) -> DataFrame:
    """Add the nearest centroid's id (``-1`` when none qualifies) to every point.

    ``dist_col`` also adds that centroid's distance, null for ``-1``. All
    other columns pass through; repeated points are labelled separately.
    """
    cents = sorted_centroids(centroids)
    if len(cents) > MAX_INLINE_CENTROIDS:
        out = _vectorised_assign(points, cents, x_col, y_col, id_col, dist_col or "_dist")
        return out if dist_col else out.drop("_dist")
    best = nearest(x_col, y_col, cents)
    cols = [F.coalesce(best["id"], F.lit(-1)).cast("int").alias(id_col)]
    if dist_col:
        cols.append(best["dist"].alias(dist_col))
    return points.select("*", *cols)


def cluster_sums(points: DataFrame, centroids: Sequence[Sequence], *, x_col: str = "x",
                 y_col: str = "y") -> DataFrame:
    """``(id, sum_x, sum_y, n)`` per assigned id, ``-1`` included."""
    labelled = assign(points.select(x_col, y_col), centroids, x_col=x_col, y_col=y_col, id_col="id")
    return labelled.groupBy("id").agg(
        F.sum(x_col).alias("sum_x"), F.sum(y_col).alias("sum_y"), F.count(F.lit(1)).alias("n"))


def _means(sum_rows) -> list[Centroid]:
    out = []
    for r in sum_rows:
        n = int(r["n"])
        out.append(Centroid(int(r["id"]), float(r["sum_x"]) / n, float(r["sum_y"]) / n, n))
    return sorted(out, key=lambda c: c.id)


def one_round(points: DataFrame, centroids: Sequence[Sequence], *, x_col: str = "x",
              y_col: str = "y") -> list[Centroid]:
    """New centroids after one round: the mean of each non-empty id's points."""
    return _means(cluster_sums(points, centroids, x_col=x_col, y_col=y_col).collect())


def centroids_frame(spark: SparkSession, centroids: Sequence[Centroid]) -> DataFrame:
    """Centroids as a DataFrame ``(id, x, y, n_points)``."""
    return spark.createDataFrame([(c.id, c.x, c.y, c.n_points) for c in centroids], CENTROID_SCHEMA)


class RoundStore:
    """Centroids saved after every round, so a stopped run can resume.

    Rounds are partitions ``round=<r>`` of a Parquet table under ``path``;
    a round is written with dynamic partition overwrite, so writing it again
    after a failure replaces it instead of duplicating it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def save(self, round_no: int, centroids: Sequence[Centroid]) -> None:
        df = centroids_frame(self.spark, centroids).withColumn("round", F.lit(round_no))
        (df.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("round").parquet(self.path))

    def last(self) -> tuple[int, list[Centroid]] | None:
        try:
            saved = self.spark.read.parquet(self.path)
        except Exception as exc:  # no round saved yet
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return None
            raise
        last_round = saved.agg(F.max("round")).first()[0]
        if last_round is None:
            return None
        rows = saved.where(F.col("round") == last_round).collect()
        return int(last_round), sorted((Centroid(int(r["id"]), float(r["x"]), float(r["y"]),
                                                 int(r["n_points"])) for r in rows),
                                       key=lambda c: c.id)

    def history(self) -> DataFrame:
        return self.spark.read.parquet(self.path).select(
            F.col("round").cast("int").alias("round"), "id", "x", "y", "n_points")


def fit(points: DataFrame, seeds: Sequence[Sequence], rounds: int = 10, *, x_col: str = "x",
        y_col: str = "y", on_round: Callable[[int, list[Centroid]], None] | None = None,
        store: RoundStore | None = None, stop_after: int | None = None,
        until: Callable[[list[tuple], list[Centroid]], bool] | None = None,
        ) -> tuple[int, list[Centroid]]:
    """Run k-means rounds from ``seeds`` and return ``(rounds_run, centroids)``.

    The point coordinates are persisted (memory, then disk) for the loop and
    released afterwards; if an executor is lost its blocks are recomputed from
    the scan. With a ``store``, every round is saved and a new call resumes
    after the last saved round; ``stop_after`` ends the call early (the work
    budget of one run). ``until(previous, new)`` stops once it returns True.
    """
    if rounds < 1:
        raise ValueError("the number of rounds must be at least 1")
    current: list[tuple] = sorted_centroids(seeds)
    sizes: list[Centroid] = []
    done = 0
    if store is not None:
        saved = store.last()
        if saved is not None:
            done, sizes = saved
            current = [c.as_tuple() for c in sizes]
    if done >= rounds:
        return done, sizes
    coords = points.select(x_col, y_col).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for r in range(done + 1, rounds + 1):
            new = one_round(coords, current, x_col=x_col, y_col=y_col)
            if store is not None:
                store.save(r, new)
            if on_round is not None:
                on_round(r, new)
            stop = until is not None and until(current, new)
            current, sizes, done = [c.as_tuple() for c in new], new, r
            if stop or (stop_after is not None and r >= stop_after):
                break
    finally:
        coords.unpersist()
    return done, sizes


def settled(eps: float = 1e-9) -> Callable[[list[tuple], list[Centroid]], bool]:
    """Convergence test: the same ids other than -1, none moved more than ``eps``."""
    def test(previous: list[tuple], new: list[Centroid]) -> bool:
        before: dict[int, list[tuple[float, float]]] = {}
        for cid, x, y in previous:
            if cid != -1:
                before.setdefault(cid, []).append((x, y))
        after = {c.id: (c.x, c.y) for c in new if c.id != -1}
        if set(before) != set(after):
            return False
        for cid, (x, y) in after.items():
            for (bx, by) in before[cid]:
                moved = math.sqrt((x - bx) ** 2 + (y - by) ** 2)
                if not moved <= eps:
                    return False
        return True
    return test


def label(points: DataFrame, centroids: Sequence[Sequence], *, x_col: str = "x",
          y_col: str = "y", id_col: str = "id") -> DataFrame:
    """Every point with the id of its nearest final centroid."""
    return assign(points, centroids, x_col=x_col, y_col=y_col, id_col=id_col)


def cluster_stats(labelled: DataFrame, centroids: Sequence[Centroid], *, x_col: str = "x",
                  y_col: str = "y", id_col: str = "id") -> DataFrame:
    """Per label: ``n_points``, ``sse`` (sum of dx*dx + dy*dy to its centroid)
    and ``max_dist``; both null for label -1.

    The centroid of each label is looked up from a literal map, so the
    statistics are one aggregation with no join.
    """
    by_id = {c.id: (c.x, c.y) for c in centroids if c.id != -1}
    lookup = F.create_map(*[v for cid, (cx, cy) in sorted(by_id.items())
                            for v in (F.lit(cid), F.struct(F.lit(cx).alias("cx"), F.lit(cy).alias("cy")))]) \
        if by_id else F.lit(None).cast("map<int,struct<cx:double,cy:double>>")
    c = F.element_at(lookup, F.col(id_col)) if by_id else F.lit(None).cast("struct<cx:double,cy:double>")
    has = (F.col(id_col) != -1) & c.isNotNull()
    dx = F.col(x_col) - c["cx"]
    dy = F.col(y_col) - c["cy"]
    sq = F.when(has, dx * dx + dy * dy)
    return labelled.groupBy(id_col).agg(
        F.count(F.lit(1)).alias("n_points"), F.sum(sq).alias("sse"),
        F.max(F.when(has, distance(x_col, y_col, c["cx"], c["cy"]))).alias("max_dist"))


def pair_distances(points: DataFrame, centroids: Sequence[Sequence], *, x_col: str = "x",
                   y_col: str = "y", keep: Sequence[str] = ("point_id",)) -> DataFrame:
    """Every point against every centroid row: ``(*keep, id, cx, cy, distance)``.

    The output has ``points x centroids`` rows by definition. Up to
    ``MAX_INLINE_CENTROIDS`` rows the centroids are exploded from a literal
    array inside each task; beyond that they travel once per executor as a
    broadcast variable and each Arrow batch of points is expanded in chunks.
    """
    cents = sorted_centroids(centroids)
    if len(cents) > MAX_INLINE_CENTROIDS:
        return _vectorised_pairs(points, cents, x_col, y_col, list(keep))
    arr = F.array(*[F.struct(F.lit(cid).cast("int").alias("id"), F.lit(cx).alias("cx"),
                             F.lit(cy).alias("cy")) for cid, cx, cy in cents]) if cents \
        else F.array().cast("array<struct<id:int,cx:double,cy:double>>")
    exploded = points.select(*keep, x_col, y_col, F.explode(arr).alias("c"))
    return exploded.select(*keep, F.col("c.id").alias("id"), F.col("c.cx").alias("cx"),
                           F.col("c.cy").alias("cy"),
                           distance(x_col, y_col, F.col("c.cx"), F.col("c.cy")).alias("distance"))


def _vectorised_pairs(points: DataFrame, cents: list[tuple[int, float, float]], x_col: str,
                      y_col: str, keep: list[str]) -> DataFrame:
    """All point-centroid pairs for large centroid sets, in Arrow batches."""
    import numpy as np

    spark = points.sparkSession
    ids = np.array([c[0] for c in cents], dtype=np.int32)
    xs = np.array([c[1] for c in cents], dtype=np.float64)
    ys = np.array([c[2] for c in cents], dtype=np.float64)
    shared = spark.sparkContext.broadcast((ids, xs, ys))
    fields = [points.schema[k] for k in keep] + [
        T.StructField("id", T.IntegerType(), False), T.StructField("cx", T.DoubleType(), False),
        T.StructField("cy", T.DoubleType(), False), T.StructField("distance", T.DoubleType(), True)]

    def expand(batches):
        import pyarrow as pa

        c_ids, c_xs, c_ys = shared.value
        for batch in batches:
            px = batch.column(x_col).to_numpy(zero_copy_only=False).astype(np.float64)
            py = batch.column(y_col).to_numpy(zero_copy_only=False).astype(np.float64)
            for start in range(0, len(c_ids), _CENTROID_CHUNK):
                cid = c_ids[start:start + _CENTROID_CHUNK]
                cx = c_xs[start:start + _CENTROID_CHUNK]
                cy = c_ys[start:start + _CENTROID_CHUNK]
                with np.errstate(over="ignore", invalid="ignore"):
                    dx = px[:, None] - cx[None, :]
                    dy = py[:, None] - cy[None, :]
                    d = np.sqrt(dx * dx + dy * dy).ravel()
                take = pa.array(np.repeat(np.arange(batch.num_rows), len(cid)))
                cols = [batch.column(k).take(take) for k in keep]
                cols += [pa.array(np.tile(cid, batch.num_rows)), pa.array(np.tile(cx, batch.num_rows)),
                         pa.array(np.tile(cy, batch.num_rows)), pa.array(d)]
                yield pa.RecordBatch.from_arrays(cols, names=keep + ["id", "cx", "cy", "distance"])

    return points.select(*keep, x_col, y_col).mapInArrow(expand, T.StructType(fields))
