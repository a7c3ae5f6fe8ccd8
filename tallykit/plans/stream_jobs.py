"""Jobs over the recorded line stream (``socket_lines``) read as a table, and
over the point table read as a stream.

Each public function takes ``(spark, root)``, where ``root`` is the folder that
holds the tables, and returns a DataFrame. The ``*_SQL`` constants state the
same results in plain SQL; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallykit.operators import checks
from tallykit.operators import kmeans as km
from tallykit.operators import windows as win
from tallykit.plans.kmeans_jobs import KMEANS_LABELS_SQL
from tallykit.plans.text_jobs import LOWER_SQL
from tallykit.plans.workspace import new_scratch
from tallykit.sources.merge import replace_range
from tallykit.sources.tables import read_table, table_path
from tallykit.streaming import jobs
from tallykit.streaming.kmeans import label_stream


def _stored_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "socket_lines")


def stream_backfill_word_count(spark: SparkSession, root: str, lo: str | None = None,
                               hi: str | None = None, target: str | None = None) -> DataFrame:
    """Recompute 5-second arrival-window word counts for ``[lo, hi)`` as a batch
    and replace those windows in the target table (a fresh one by default).

    The range is widened to whole windows, so none is left with a part of its counts. The target is
    partitioned by the window's hour; only the hours the range covers are rewritten. Returns the
    target table after the backfill.
    """
    size = 5_000_000
    micros = lambda at: F.unix_micros(F.lit(at).cast("timestamp"))
    first = None if lo is None else F.timestamp_micros(F.floor(micros(lo) / size) * size)
    end = None if hi is None else F.timestamp_micros(F.ceil(micros(hi) / size) * size)
    lines = _stored_lines(spark, root)
    if first is not None:
        lines = lines.where(F.col("recv_ts") >= first)
    if end is not None:
        lines = lines.where(F.col("recv_ts") < end)
    counts = win.windowed_word_count(lines)
    target = target or new_scratch(spark, "window_counts")
    hour = F.floor(F.unix_micros(F.col("window_start")) / F.lit(3_600_000_000)).cast("int")
    replace_range(counts.withColumn("window_hour", hour), target, "window_start", first, end, "window_hour")
    return spark.read.parquet(target).select("window_start", "window_end", "word", "count")


# Tokens of socket_lines: whole line lower-cased, split on ',', empty tokens dropped.
STREAM_TOKENS_SQL = f"""
SELECT seq, port, sent_ts, recv_ts, word
FROM (SELECT seq, port, sent_ts, recv_ts, unnest(string_split({LOWER_SQL.format('line')}, ',')) AS word
      FROM socket_lines WHERE line IS NOT NULL)
WHERE length(word) > 0
"""

STREAM_WORD_COUNT_SQL = f"""
SELECT to_timestamp(epoch_us(recv_ts) // 5000000 * 5) AS window_start,
       to_timestamp(epoch_us(recv_ts) // 5000000 * 5) + INTERVAL 5 SECOND AS window_end,
       word, CAST(count(*) AS BIGINT) AS count
FROM ({STREAM_TOKENS_SQL}) GROUP BY ALL
"""


def late_row_report(spark: SparkSession, root: str) -> DataFrame:
    """Per port: rows, rows without sender time, rows that arrived after their
    sender-time window closed, and the largest delay in seconds."""
    return checks.late_rows(read_table(spark, root, "socket_lines"))


LATE_ROW_REPORT_SQL = """
SELECT port, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE sent_ts IS NULL) AS BIGINT) AS n_no_sent,
       CAST(count(*) FILTER (WHERE sent_ts IS NOT NULL AND
            recv_ts >= time_bucket(INTERVAL 5 SECOND, sent_ts) + INTERVAL 5 SECOND) AS BIGINT) AS n_late,
       max((epoch_us(recv_ts) - epoch_us(sent_ts)) / 1000000.0) AS max_delay_s
FROM socket_lines GROUP BY port
"""


def stream_label_points(spark: SparkSession, root: str, rounds: int = 10) -> DataFrame:
    """Fit centroids in batch, then label the point table read as a stream."""
    points = read_table(spark, root, "plane_points")
    seeds = km.collect_centroids(read_table(spark, root, "start_centroids"))
    final = km.fit(points, seeds, rounds)[1]
    base = new_scratch(spark, "label_stream")
    # a stream takes a single file only by a pattern; this one matches a file as well as a folder of files
    source = table_path(root, "plane_points").removesuffix("t") + "[t]"
    paths = jobs.StreamPaths(source, sink=f"{base}/sink", checkpoint=f"{base}/checkpoint")
    label_stream(spark, paths, [c.as_tuple() for c in final], max_files_per_trigger=None)
    return spark.read.parquet(paths.sink).select("point_id", "id")


STREAM_LABEL_POINTS_SQL = f"SELECT point_id, id FROM ({KMEANS_LABELS_SQL})"
