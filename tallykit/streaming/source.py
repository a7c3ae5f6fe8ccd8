"""Line streams and the end-of-input signal.

A line stream is any streaming DataFrame with a string ``line`` column and an
arrival timestamp (socket, Kafka or files dropped into a folder). The readers
here cover folders of Parquet or text files.

Windows close when the watermark passes their end, and the watermark only
moves with data. When a bounded input is finished (a replay, a backfill, a
closed connection) the remaining windows must still be emitted, as a
timer-driven window would. ``close_input`` drops a single marker row into a
control folder that is unioned with the data: its timestamps move the watermark
to the end of the last open window and no further, so rows of later windows still
count when the job runs again. Every job filters the marker out before counting anything.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

END_FLAG = "end_of_input"

LINE_SCHEMA = "seq BIGINT, port INT, sent_ts TIMESTAMP, recv_ts TIMESTAMP, line STRING"
SENDER_SCHEMA = "sender_id BIGINT, msg_no BIGINT, sent_ts TIMESTAMP, recv_ts TIMESTAMP, line STRING"


def _schema(schema: str | T.StructType) -> T.StructType:
    return T._parse_datatype_string(schema) if isinstance(schema, str) else schema


def init_control(spark: SparkSession, control_path: str, schema: str | T.StructType = LINE_SCHEMA) -> None:
    """Create the (empty) control folder a stream with an end signal reads."""
    spark.createDataFrame([], _schema(schema)).write.mode("ignore").parquet(control_path)


def line_stream(spark: SparkSession, path: str, *, schema: str | T.StructType = LINE_SCHEMA,
                fmt: str = "parquet", max_files_per_trigger: int | None = 1,
                control_path: str | None = None) -> DataFrame:
    """Read a folder of line files as a stream, in file arrival order.

    Files are taken oldest first, ``max_files_per_trigger`` per micro-batch.
    With ``control_path`` the stream also reads that folder for the
    end-of-input marker; the column ``end_of_input`` tells marker rows apart.
    """
    reader = spark.readStream.schema(_schema(schema)).format(fmt).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    data = reader.load(path).withColumn(END_FLAG, F.lit(False))
    if control_path is None:
        return data
    control = (spark.readStream.schema(_schema(schema)).parquet(control_path)
               .withColumn(END_FLAG, F.lit(True)))
    return data.unionByName(control)


def socket_line_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP text source, shaped like the recorded line stream.

    ``recv_ts`` is the processing time at which the micro-batch read the
    line, ``port`` the port listened on; sender fields are null. Spark's
    socket source keeps no replayable offsets, so it suits demonstrations;
    production input should come from a replayable source (Kafka, files).
    """
    raw = (spark.readStream.format("socket").option("host", host).option("port", str(port))
           .load())
    return raw.select(
        F.lit(None).cast("bigint").alias("seq"), F.lit(port).cast("int").alias("port"),
        F.lit(None).cast("timestamp").alias("sent_ts"), F.current_timestamp().alias("recv_ts"),
        F.col("value").alias("line"), F.lit(False).alias(END_FLAG))


def last_window_end(lines: DataFrame, ts_col: str, size: str, slide: str | None = None) -> datetime | None:
    """End of the latest window that holds a row of ``lines`` (a batch); None without timestamps."""
    last = lines.agg(F.max(ts_col).alias("last"))
    window = F.window("last", size, slide) if slide else F.window("last", size)
    return last.select(window.alias("w")).agg(F.max("w.end")).first()[0]


def close_input(spark: SparkSession, control_path: str, end: datetime, watermark: str = "0 seconds",
                schema: str | T.StructType = LINE_SCHEMA) -> None:
    """Signal the end of input: one marker row that moves a watermark with delay ``watermark`` to ``end``."""
    at = F.lit(end) + F.lit(watermark).cast("interval")
    times = (T.TimestampType, T.TimestampNTZType)
    marker = spark.range(1).select(*[(at if isinstance(f.dataType, times) else F.lit(None)).cast(f.dataType).alias(f.name)
                                     for f in _schema(schema).fields])
    marker.coalesce(1).write.mode("append").parquet(control_path)


def without_marker(lines: DataFrame, watermark_col: str | None = None) -> DataFrame:
    """Drop end-of-input marker rows once the watermark has seen them.

    The optimizer moves filters below a watermark unless they refer to its
    event-time column, and a marker filtered out below the watermark could
    never raise it; so the condition names ``watermark_col`` (marker
    timestamps are never null) to keep the filter above.
    """
    if END_FLAG not in lines.columns:
        return lines
    keep = ~F.col(END_FLAG)
    if watermark_col is not None:
        keep = keep | F.col(watermark_col).isNull()
    return lines.where(keep).drop(END_FLAG)
