"""K-means on point streams: labelling with fixed centroids, and online updates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallykit.operators import kmeans as km
from tallykit.sources.merge import read_or_none
from tallykit.streaming.jobs import StreamPaths, run

POINT_SCHEMA = "point_id BIGINT, x DOUBLE, y DOUBLE"


def point_stream(spark: SparkSession, path: str, *, glob: str | None = None,
                 max_files_per_trigger: int | None = 1) -> DataFrame:
    """Read a folder of Parquet point files as a stream, oldest file first."""
    reader = spark.readStream.schema(POINT_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def label_stream(spark: SparkSession, paths: StreamPaths, centroids: Sequence[Sequence], *,
                 glob: str | None = None, max_files_per_trigger: int | None = 1) -> None:
    """Label every arriving point with the nearest of ``centroids``, fixed before
    the stream starts; ``(point_id, id)`` rows are appended to the sink and the
    checkpoint lets a restarted job continue without repeating a point."""
    cents = [tuple(c) for c in centroids]
    points = point_stream(spark, paths.source, glob=glob, max_files_per_trigger=max_files_per_trigger)
    labelled = km.assign(points, cents).select("point_id", "id")

    def start():
        return (labelled.writeStream.format("parquet").outputMode("append")
                .option("checkpointLocation", paths.checkpoint).option("path", paths.sink)
                .trigger(availableNow=True).start())

    run(start)


def online_kmeans(spark: SparkSession, paths: StreamPaths, seeds: Sequence[Sequence], *,
                  decay: float = 1.0, max_files_per_trigger: int | None = 1) -> None:
    """Update centroids with every micro-batch of points, starting from ``seeds``.

    Each batch is assigned to the current centroids; an id's centroid moves
    to the weighted mean of its old position (weight ``n * decay``) and the
    batch's points assigned to it, and its weight becomes ``n * decay + m``.
    Ids without new points keep their position with a decayed weight; new
    ids (such as -1) start at the mean of their points. With ``decay=1`` the
    centroids after all batches are the running means of everything each id
    attracted. The centroids after batch ``b`` are saved as ``batch=<b>``,
    and a batch reads those of the batch before it, so a replayed batch
    rewrites the same result.
    """
    points = point_stream(spark, paths.source, max_files_per_trigger=max_files_per_trigger)
    start_cents = [km.Centroid(int(c[0]), float(c[1]), float(c[2]), 0) for c in km.sorted_centroids(seeds)]

    def current(batch_id: int) -> list[km.Centroid]:
        saved = read_or_none(spark, paths.sink)
        if saved is None:
            return start_cents
        before = saved.where(F.col("batch") < batch_id)
        last = before.agg(F.max("batch")).first()[0]
        if last is None:
            return start_cents
        rows = before.where(F.col("batch") == last).collect()
        return [km.Centroid(int(r["id"]), float(r["x"]), float(r["y"]), int(r["n_points"])) for r in rows]

    def handle(batch: DataFrame, batch_id: int) -> None:
        cents = current(batch_id)
        by_id: dict[int, km.Centroid] = {}
        for c in cents:
            by_id.setdefault(c.id, c)
        sums = km.cluster_sums(batch, [c.as_tuple() for c in cents]).collect()
        new = {cid: km.Centroid(cid, c.x, c.y, int(round(c.n_points * decay))) for cid, c in by_id.items()}
        for r in sums:
            cid, m = int(r["id"]), int(r["n"])
            old = by_id.get(cid)
            w = old.n_points * decay if old is not None else 0.0
            if old is None or w == 0:
                x, y = r["sum_x"] / m, r["sum_y"] / m
            else:
                x = (old.x * w + r["sum_x"]) / (w + m)
                y = (old.y * w + r["sum_y"]) / (w + m)
            new[cid] = km.Centroid(cid, float(x), float(y), int(round(w + m)))
        frame = km.centroids_frame(spark, sorted(new.values(), key=lambda c: c.id))
        (frame.withColumn("batch", F.lit(batch_id)).coalesce(1).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(paths.sink))

    def start():
        return (points.writeStream.option("checkpointLocation", paths.checkpoint)
                .foreachBatch(handle).trigger(availableNow=True).start())

    run(start)


def latest_centroids(spark: SparkSession, sink: str) -> DataFrame:
    """The centroids saved after the last processed batch."""
    saved = spark.read.parquet(sink)
    last = saved.agg(F.max("batch")).first()[0]
    return saved.where(F.col("batch") == last).select("id", "x", "y", "n_points")
