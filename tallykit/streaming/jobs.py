"""Structured Streaming jobs over a line stream.

Every job reads its input through ``tallykit.streaming.source.line_stream``,
keeps its progress and state in a checkpoint folder, and writes to a sink
that never holds a row twice: the file sink's commit log for append-mode
jobs, keyed upserts for jobs that publish running totals, and per-batch
folders overwritten by batch id for jobs that post-process each batch.

``run`` drives a query with an ``availableNow`` trigger (everything that has
arrived, in micro-batches, then stop); restarting with the same checkpoint
continues where the last run stopped. With ``finish=True`` the job then
signals the end of input and runs once more, so the last open windows are
emitted as well; later runs still count the rows of later windows. With
``dedup`` those must be later than the end of the last window, not equal to it.

A row that arrives behind the watermark is lost to its window. ``watermark`` is
the delay that a job allows for, such as the time by which files of several
receivers overlap. A run that lost rows raises ``LateRowsError`` unless
``allow_late`` is set.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallykit.operators import windows as win
from tallykit.operators.wordcount import render_record_lines, render_tuple_lines
from tallykit.sources.merge import upsert
from tallykit.streaming.source import LINE_SCHEMA, SENDER_SCHEMA, close_input, init_control, last_window_end, line_stream


@dataclass(frozen=True)
class StreamPaths:
    """Folders of one streaming job: input, output, checkpoint and end signal.

    ``state_partitions`` is the number of parts in which the job keeps its state, fixed by its first
    run; the default is the session's number of shuffle partitions. Every part is loaded and saved by a task
    in each micro-batch, however little it holds, so choose the number by the size of a micro-batch.
    """
    source: str
    sink: str
    checkpoint: str
    control: str | None = None
    state_partitions: int | None = None


class LateRowsError(RuntimeError):
    """Rows arrived behind the watermark and are missing from the output."""


STATE_PARTITIONS = "spark.sql.shuffle.partitions"


@contextmanager
def start_setting(spark: SparkSession, key: str, value: str | int | None) -> Iterator[None]:
    """A session setting for the queries started inside, which keep it; None leaves the session's own."""
    before = spark.conf.get(key)
    if value is not None:
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def run(start: Callable[[], StreamingQuery], allow_late: bool = True) -> None:
    """Start a query (built with an ``availableNow`` trigger) and wait for it."""
    query = start()
    dropped, ended = {}, False
    while not ended:  # a query remembers its latest micro-batches only
        ended = query.awaitTermination(5)
        for progress in query.recentProgress:
            dropped[progress.batchId] = sum(s.numRowsDroppedByWatermark for s in progress.stateOperators)
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    if sum(dropped.values()) and not allow_late:
        raise LateRowsError(f"{sum(dropped.values())} rows came behind the watermark; allow a longer delay")


def _drive(spark: SparkSession, paths: StreamPaths, start: Callable[[], StreamingQuery], finish: bool, *,
           size: str, slide: str | None = None, watermark: str = "0 seconds", ts_col: str = "recv_ts",
           allow_late: bool = False) -> None:
    run(start, allow_late)
    if finish:
        if paths.control is None:
            raise ValueError("finishing a stream needs a control folder")
        end = last_window_end(spark.read.schema(LINE_SCHEMA).parquet(paths.source), ts_col, size, slide)
        if end is not None:
            close_input(spark, paths.control, end, watermark)
            run(start, allow_late)


def _lines(spark: SparkSession, paths: StreamPaths, max_files_per_trigger: int | None, schema: str = LINE_SCHEMA) -> DataFrame:
    if paths.control is not None:
        init_control(spark, paths.control, schema)
    return line_stream(spark, paths.source, schema=schema, max_files_per_trigger=max_files_per_trigger,
                       control_path=paths.control)


def _append_files(df: DataFrame, paths: StreamPaths, fmt: str = "parquet",
                  partition_by: tuple[str, ...] = ()) -> Callable[[], StreamingQuery]:
    def start() -> StreamingQuery:
        writer = (df.writeStream.format(fmt).outputMode("append")
                  .option("checkpointLocation", paths.checkpoint).option("path", paths.sink)
                  .trigger(availableNow=True))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        with start_setting(df.sparkSession, STATE_PARTITIONS, paths.state_partitions):
            return writer.start()
    return start


DEFAULT_PORT = 9999


def port_argument(value, default: int = DEFAULT_PORT) -> int:
    """A port job argument: an integer, else (missing or malformed) the default port."""
    try:
        return int(str(value).strip())
    except (TypeError, ValueError):
        return default


def window_word_count(spark: SparkSession, paths: StreamPaths, *, trim: bool = False,
                      port: int | None = None, per_port: bool = False, dedup: bool = False,
                      size: str = "5 seconds", slide: str | None = None,
                      watermark: str = "0 seconds", render: str | None = None,
                      max_files_per_trigger: int | None = 1, finish: bool = False, allow_late: bool = False) -> None:
    """Windowed word count of a line stream, appended once per closed window.

    ``trim`` strips blanks and control characters from kept tokens; ``port``
    keeps one port's lines; ``per_port`` counts ports apart; ``dedup`` counts
    each ``seq`` once; ``slide`` makes sliding windows; ``render`` writes text
    lines instead of rows: ``tuple`` gives ``(word,count)`` and ``record``
    gives ``WC{word='w', count=n}``, partitioned by ``window_start``.
    """
    lines = _lines(spark, paths, max_files_per_trigger)
    if port is not None:
        lines = lines.where((F.col("port") == port) | F.col("end_of_input"))
    counts = win.windowed_word_count(lines, trim=trim, keys=("port",) if per_port else (),
                                     dedup_key="seq" if dedup else None, fold_copies=dedup,
                                     size=size, slide=slide, watermark=watermark)
    if render is None:
        start = _append_files(counts, paths)
    else:
        renderer = {"tuple": render_tuple_lines, "record": render_record_lines}[render]
        text = renderer(counts, keep=("window_start",)).repartition("window_start")  # one file per window, not one per task
        start = _append_files(text, paths, fmt="text", partition_by=("window_start",))
    _drive(spark, paths, start, finish, size=size, slide=slide, watermark=watermark, allow_late=allow_late)


def window_line_counts(spark: SparkSession, paths: StreamPaths, *, size: str = "1 minute", watermark: str = "0 seconds",
                       max_files_per_trigger: int | None = 1, finish: bool = False, allow_late: bool = False) -> None:
    """Lines and tokens per port and window, appended once per closed window."""
    counts = win.window_line_counts(_lines(spark, paths, max_files_per_trigger), size=size, watermark=watermark)
    _drive(spark, paths, _append_files(counts, paths), finish, size=size, watermark=watermark, allow_late=allow_late)


def approx_distinct_per_window(spark: SparkSession, paths: StreamPaths, *, rsd: float = 0.01, watermark: str = "0 seconds",
                               max_files_per_trigger: int | None = 1, finish: bool = False, allow_late: bool = False) -> None:
    """Estimated distinct words per 5-second window, appended once per closed window."""
    est = win.approx_distinct_words_per_window(_lines(spark, paths, max_files_per_trigger), rsd=rsd, watermark=watermark)
    _drive(spark, paths, _append_files(est, paths), finish, size="5 seconds", watermark=watermark, allow_late=allow_late)


def _for_each_batch(df: DataFrame, paths: StreamPaths, mode: str,
                    handle: Callable[[DataFrame, int], None]) -> Callable[[], StreamingQuery]:
    def start() -> StreamingQuery:
        with start_setting(df.sparkSession, STATE_PARTITIONS, paths.state_partitions):
            return (df.writeStream.outputMode(mode).option("checkpointLocation", paths.checkpoint)
                    .foreachBatch(handle).trigger(availableNow=True).start())
    return start


def trending_words(spark: SparkSession, paths: StreamPaths, *, k: int = 3, watermark: str = "0 seconds",
                   max_files_per_trigger: int | None = 1, finish: bool = False, allow_late: bool = False) -> None:
    """The ``k`` most frequent words of every closed window.

    Append mode hands each closed window to exactly one micro-batch, complete,
    so ranking inside the batch is exact. Each batch's rows go to a folder
    named by batch id and overwritten on replay.
    """
    counts = win.windowed_word_count(_lines(spark, paths, max_files_per_trigger), watermark=watermark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        top = win.top_words_per_window(batch, k)
        top.write.mode("overwrite").parquet(f"{paths.sink}/batch={batch_id}")

    _drive(spark, paths, _for_each_batch(counts, paths, "append", handle), finish, size="5 seconds", watermark=watermark,
           allow_late=allow_late)


def word_bursts(spark: SparkSession, paths: StreamPaths, *, watermark: str = "0 seconds",
                max_files_per_trigger: int | None = 1, finish: bool = False, allow_late: bool = False) -> None:
    """Alerts for words that suddenly become frequent, appended once per closed window."""
    bursts = win.word_bursts(_lines(spark, paths, max_files_per_trigger), watermark=watermark)
    _drive(spark, paths, _append_files(bursts, paths), finish, size="5 seconds", watermark=watermark, allow_late=allow_late)


def new_words(spark: SparkSession, paths: StreamPaths, known: DataFrame, *, watermark: str = "0 seconds",
              max_files_per_trigger: int | None = 1, finish: bool = False, allow_late: bool = False) -> None:
    """Announce each word of the stream once, when it first came, and whether ``known`` holds it (``in_corpus``).

    ``known`` has distinct words in column ``word``. Every micro-batch reads it, so pass a stored table.
    Windows close in order, so a word that earlier batches have not announced is new. Each batch
    writes a folder of its own, overwritten on replay, and compares only with those before it: a restart
    neither repeats nor loses a word.
    """
    seen = win.first_seen_words(_lines(spark, paths, max_files_per_trigger), watermark=watermark)
    listed = known.select("word", F.lit(True).alias("in_corpus"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        words = batch.groupBy("word").agg(F.min("first_ts").alias("first_ts"))
        if batch_id:
            told = spark.read.schema("word STRING, batch BIGINT").parquet(paths.sink).where(F.col("batch") < batch_id)
            words = words.join(told, "word", "left_anti")
        words = words.join(listed, "word", "left").select("word", "first_ts", F.coalesce("in_corpus", F.lit(False)).alias("in_corpus"))
        words.write.mode("overwrite").parquet(f"{paths.sink}/batch={batch_id}")

    _drive(spark, paths, _for_each_batch(seen, paths, "append", handle), finish, size="5 seconds", watermark=watermark,
           allow_late=allow_late)


MERGE_SESSIONS_EARLY = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"


def sender_sessions(spark: SparkSession, paths: StreamPaths, *, gap_seconds: int = 300, watermark: str = "0 seconds",
                    max_files_per_trigger: int | None = 1, finish: bool = False, allow_late: bool = False) -> None:
    """Periods in which each sender was active, appended once, after ``gap_seconds`` of silence.

    Every task merges its own rows into sessions before the shuffle, so a busy sender is a few rows per task.
    """
    lines = _lines(spark, paths, max_files_per_trigger, SENDER_SCHEMA)
    append = _append_files(win.sessions(lines, "sender_id", gap_seconds=gap_seconds, watermark=watermark), paths)

    def start() -> StreamingQuery:
        with start_setting(spark, MERGE_SESSIONS_EARLY, "true"):
            return append()

    run(start, allow_late)
    if finish:
        last = spark.read.schema(SENDER_SCHEMA).parquet(paths.source).agg(F.max("recv_ts")).first()[0]
        if last is not None:
            end = last + timedelta(seconds=gap_seconds, milliseconds=1)  # watermarks are cut to milliseconds
            close_input(spark, paths.control, end, watermark, SENDER_SCHEMA)
            run(start, allow_late)


def _hour_bucket(col: str) -> F.Column:
    """Hours since 1970-01-01 00:00 UTC, a partition key independent of the session time zone."""
    return F.floor(F.unix_micros(F.col(col)) / F.lit(3_600_000_000)).cast("int")


def event_time_upsert(spark: SparkSession, paths: StreamPaths, *, size: str = "5 seconds",
                      dedup: bool = True, max_files_per_trigger: int | None = 1,
                      finish: bool = False) -> None:
    """Word counts in windows of the sender's clock, kept current by upserts.

    Each message counts once; lines without a sender time are left out; late
    lines still land in their own window. The aggregate runs in update mode,
    so every micro-batch emits the new totals of the windows it touched, and
    they replace the old ones in the target table (partitioned by the
    window's hour).

    Pass ``dedup=False`` when the source already holds each message once,
    such as the sink of ``ingest_lines(dedup=True)``: that job folds copies
    with a partially aggregated grouping, while the streaming dedup used here
    otherwise sends every copy of a message to the same task.
    """
    lines = _lines(spark, paths, max_files_per_trigger)
    counts = win.windowed_word_count(lines, ts_col="sent_ts", watermark_col="recv_ts", size=size,
                                     dedup_key="seq" if dedup else None, drop_null_ts=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert(batch.withColumn("window_hour", _hour_bucket("window_start")), paths.sink,
               ["window_start", "word"], "window_hour")

    _drive(spark, paths, _for_each_batch(counts, paths, "update", handle), finish, size=size)


def word_totals(spark: SparkSession, paths: StreamPaths, *, buckets: int = 64,
                max_files_per_trigger: int | None = 1) -> None:
    """Running totals per word over the whole stream, published after every batch.

    Update mode emits the words a batch changed with their new totals; they
    are upserted into a table spread over ``buckets`` hash partitions.
    """
    totals = win.word_totals(_lines(spark, paths, max_files_per_trigger))

    def handle(batch: DataFrame, batch_id: int) -> None:
        bucket = F.pmod(F.xxhash64("word"), F.lit(buckets)).cast("int")
        upsert(batch.withColumn("bucket", bucket), paths.sink, ["word"], "bucket")

    run(_for_each_batch(totals, paths, "update", handle))


def ingest_lines(spark: SparkSession, paths: StreamPaths, *, dedup: bool = False,
                 columns: tuple[str, ...] = ("seq", "port", "recv_ts", "line"),
                 watermark: str = "0 seconds", max_files_per_trigger: int | None = 1,
                 finish: bool = False, allow_late: bool = False) -> None:
    """Append received lines to a Parquet table, each delivered row once.

    With ``dedup`` a message is kept once however often it was delivered:
    copies are folded by a grouped aggregate (partial in every task, so a
    much-repeated message cannot swamp one task), and each message is
    appended once the watermark passes its arrival time; ``finish`` releases
    the last ones.
    """
    if dedup:
        lines = _lines(spark, paths, max_files_per_trigger)
        lines = win.prepare_lines(lines, watermark_col="recv_ts", watermark=watermark, dedup_key="seq",
                                  fold_copies=True)
        _drive(spark, paths, _append_files(lines.select(*columns), paths), finish, size="1 second", watermark=watermark,
               allow_late=allow_late)
    else:
        lines = line_stream(spark, paths.source, max_files_per_trigger=max_files_per_trigger)
        run(_append_files(lines.drop("end_of_input").select(*columns), paths))


def read_partitioned_lines(spark: SparkSession, sink: str, size_seconds: int = 5) -> DataFrame:
    """Read a text sink partitioned by ``window_start`` as ``(window_start, window_end, line)``."""
    df = spark.read.option("lineSep", "\n").text(sink)
    start = F.col("window_start").cast("timestamp")
    end = F.timestamp_micros(F.unix_micros(start) + F.lit(size_seconds * 1_000_000))
    return df.select(start.alias("window_start"), end.alias("window_end"), F.col("value").alias("line"))


def count_min_stream(spark: SparkSession, paths: StreamPaths, *, depth: int, width: int,
                     max_files_per_trigger: int | None = 1) -> None:
    """Keep a count-min sketch of the stream's words as its only state.

    The state has ``depth * width`` counters however many distinct words
    arrive; after every micro-batch the whole sketch (that many rows) is
    written to ``batch=<id>`` under the sink, overwritten on replay.
    """
    from tallykit.operators.sketches import count_min_sketch
    from tallykit.operators.wordcount import tokenize

    lines = line_stream(spark, paths.source, max_files_per_trigger=max_files_per_trigger)
    words = tokenize(lines.drop("end_of_input"), delimiter=",", strip_cr=False)
    sketch = count_min_sketch(words, depth=depth, width=width)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.repartition(1).write.mode("overwrite").parquet(f"{paths.sink}/batch={batch_id}")  # the finished sketch is small

    run(_for_each_batch(sketch, paths, "complete", handle))


def latest_batch(spark: SparkSession, sink: str) -> DataFrame:
    """Rows of the highest ``batch=<id>`` folder under ``sink``."""
    saved = spark.read.parquet(sink)
    last = saved.agg(F.max("batch")).first()[0]
    return saved.where(F.col("batch") == last).drop("batch")


def event_time_windows(spark: SparkSession, paths: StreamPaths, *, size: str = "5 seconds",
                       lateness: str = "10 seconds", clock_lead: str = "20 seconds",
                       max_files_per_trigger: int | None = 1, finish: bool = False, allow_late: bool = True) -> None:
    """Word counts in windows of the sender's clock that close after ``lateness``.

    Each message counts once; a line whose sender time is already behind the
    watermark is dropped, and every window is appended once, when the watermark
    passes its end. The watermark is the largest sender time seen, less ``lateness``
    and less ``clock_lead``, by which a sender's clock may run ahead of the others.
    """
    delay = f"{lateness} {clock_lead}"
    lines = _lines(spark, paths, max_files_per_trigger)
    counts = win.windowed_word_count(lines, ts_col="sent_ts", size=size, watermark=delay,
                                     dedup_key="seq", fold_copies=True, drop_null_ts=True)
    _drive(spark, paths, _append_files(counts, paths), finish, size=size, watermark=delay, ts_col="sent_ts",
           allow_late=allow_late)
