"""A windowed word count that runs as a lasting service.

Lines come from several receivers at once, so those of different receivers arrive
out of order. A window closes when the latest line of all is ``delay`` past its end; only then are its
counts appended, once. A line that comes later than that, or without a time, isn't counted
but kept in a table of its own. The service can be stopped and started again at any time.

Each micro-batch adds its own counts to a table of open windows and sums those of
the windows it closes. All its files carry the number of the batch, so a batch that is
repeated after a failure replaces them.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallykit.operators.wordcount import tokenize
from tallykit.sources.merge import read_or_none

COUNT_SCHEMA = "window_start TIMESTAMP, window_end TIMESTAMP, word STRING, count BIGINT"
_HOUR = 3_600_000_000


class LiveWordCount:
    """The service's tables, all in the folder ``path``: closed windows, late lines, and its own state.

    ``size`` is the length of a window and ``delay`` how far receivers may be apart, both in seconds.
    A folder belongs to one service, which keeps these values for good.
    """

    def __init__(self, spark: SparkSession, path: str, *, size: int = 5, delay: int = 60, ts_col: str = "recv_ts"):
        self.spark, self.path, self.ts_col = spark, path.rstrip("/"), ts_col
        self.size, self.delay = size * 1_000_000, delay * 1_000_000

    def start(self, lines: DataFrame, trigger: str | None = "5 seconds") -> StreamingQuery:
        """Count ``lines``, any stream with a ``line`` and a time, until the query is stopped.

        There is a micro-batch every ``trigger``; None takes what has come so far and stops.
        """
        writer = lines.writeStream.option("checkpointLocation", f"{self.path}/checkpoint").foreachBatch(self._count)
        return (writer.trigger(processingTime=trigger) if trigger else writer.trigger(availableNow=True)).start()

    def counts(self) -> DataFrame:
        """``window_start, window_end, word, count`` of all closed windows."""
        return self.spark.read.schema(COUNT_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{self.path}/counts")

    def late_lines(self) -> DataFrame:
        """Lines that came after their window had closed, with all their columns and their ``batch``."""
        return self.spark.read.parquet(f"{self.path}/late")

    def close(self) -> None:
        """Close all open windows of a stopped service that gets no more lines."""
        batches = self.spark.read.parquet(f"{self.path}/clock").agg(F.max("batch")).first()[0]
        closed, latest = self._clock(batches)
        end = latest - latest % self.size + self.size
        if end > closed:
            self._append(closed, end, f"closing={batches}")
            self._set_clock(batches, end, latest)

    def _clock(self, batch_id: int) -> tuple[int, int]:
        """End of the last closed window and the latest time seen after a batch, in microseconds."""
        return tuple(self.spark.read.parquet(f"{self.path}/clock/batch={batch_id}").select("closed", "latest").first())

    def _set_clock(self, batch_id: int, closed: int, latest: int) -> None:
        row = self.spark.range(1).select(F.lit(closed).cast("long").alias("closed"), F.lit(latest).cast("long").alias("latest"))
        row.write.mode("overwrite").parquet(f"{self.path}/clock/batch={batch_id}")

    def _append(self, closed: int, until: int, name: str) -> None:
        """Append the windows that end after ``closed`` and by ``until``."""
        hours = ",".join(map(str, range((closed - self.size) // _HOUR, until // _HOUR + 1)))
        parts = read_or_none(self.spark, f"{self.path}/open/hour={{{hours},}}", basePath=f"{self.path}/open")
        if parts is None:  # no words in these hours
            parts = self.spark.createDataFrame([], "start BIGINT, word STRING, count BIGINT")
        end = F.col("start") + self.size
        ended = parts.where((end > closed) & (end <= until)).groupBy("start", "word").agg(F.sum("count").alias("count"))
        ended.select(F.timestamp_micros("start").alias("window_start"), F.timestamp_micros(end).alias("window_end"), "word", "count").write.mode(
            "overwrite").parquet(f"{self.path}/counts/{name}")

    def _count(self, batch: DataFrame, batch_id: int) -> None:
        time = F.unix_micros(self.ts_col)
        start = time - F.pmod(time, F.lit(self.size))
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            first, last = (at or 0 for at in batch.agg(F.min(start), F.max(time)).first())
            # other receivers may still send lines from before the first ones
            closed, latest = self._clock(batch_id - 1) if batch_id else ((first - self.delay) // self.size * self.size, 0)
            latest = max(latest, last)
            in_time = F.coalesce(start + self.size > closed, F.lit(False))
            batch.where(~in_time).write.mode("overwrite").parquet(f"{self.path}/late/batch={batch_id}")
            words = tokenize(batch.where(in_time).withColumn("start", start), delimiter=",", strip_cr=False, keep=("start",))
            parts = words.groupBy("start", "word").count().withColumns({"hour": F.floor(F.col("start") / _HOUR), "batch": F.lit(batch_id)})
            (parts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("hour", "batch").parquet(f"{self.path}/open"))
        finally:
            batch.unpersist()
        until = max(closed, (latest - self.delay) // self.size * self.size)
        if until > closed:
            self._append(closed, until, f"batch={batch_id}")
        self._set_clock(batch_id, until, latest)

