"""Time-windowed counts over line streams, for batch and streaming input alike.

Windows are Spark's epoch-aligned, half-open ``[s, s + size)`` buckets. On a
streaming input the watermark is applied to the *lines*, before tokenizing,
so a line without tokens (or the end-of-input marker) still moves event time.
Counting is a grouped aggregate whose state holds one running count per
window and key; in append mode a window is emitted once, when the watermark
passes its end, and its state is then dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallykit.functions.text import comma_tokens, token_array, trim_control
from tallykit.streaming.source import without_marker


def prepare_lines(lines: DataFrame, *, watermark_col: str = "recv_ts",
                  watermark: str | None = "0 seconds", dedup_key: str | None = None,
                  fold_copies: bool = False, require: str | None = None) -> DataFrame:
    """Watermark (streams only), drop end markers, and drop redelivered copies.

    Copies of a message share ``dedup_key`` and are identical rows; on a
    stream the key is remembered until the watermark passes the copy's own
    timestamp, so state stays bounded by the lateness allowed.

    With ``fold_copies`` the copies are instead folded by grouping on the
    whole row (which includes the watermarked timestamp): the aggregate runs
    a partial pass in every task first, so even a message delivered a
    million times sends one row per task through the shuffle. A folded row
    is released once the watermark passes its timestamp. Later stateful
    steps must then run in append mode. ``require`` names a column whose
    null rows are dropped before any state is kept for them.
    """
    if lines.isStreaming and watermark is not None:
        lines = lines.withWatermark(watermark_col, watermark)
        lines = without_marker(lines, watermark_col)
    else:
        lines = without_marker(lines)
    if require:
        lines = lines.where(F.col(require).isNotNull())
    if dedup_key and fold_copies:
        lines = lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("_copies")).drop("_copies")
    elif dedup_key:
        if lines.isStreaming:
            lines = lines.dropDuplicatesWithinWatermark([dedup_key])
        else:
            lines = lines.dropDuplicates([dedup_key])
    return lines


def windowed_word_count(lines: DataFrame, *, ts_col: str = "recv_ts", size: str = "5 seconds",
                        slide: str | None = None, delimiter: str = ",", trim: bool = False,
                        keys: Sequence[str] = (), watermark: str | None = "0 seconds",
                        watermark_col: str | None = None, dedup_key: str | None = None,
                        fold_copies: bool = False, drop_null_ts: bool = False) -> DataFrame:
    """``(*keys, window_start, window_end, word, count)`` per window of ``ts_col``.

    Tokens: the whole line lower-cased, split on the literal ``delimiter``,
    empty tokens dropped, then (with ``trim``) U+0000..U+0020 stripped from
    both ends, so a blank token counts under ''. ``slide`` gives sliding
    windows; ``keys`` keeps counts apart per key (for example ``port``).
    """
    lines = prepare_lines(lines, watermark_col=watermark_col or ts_col, watermark=watermark,
                          dedup_key=dedup_key, fold_copies=fold_copies,
                          require=ts_col if drop_null_ts else None)
    words = lines.select(*keys, ts_col, F.explode(comma_tokens("line") if delimiter == ","
                                                  else _tokens(delimiter)).alias("word"))
    if trim:
        words = words.withColumn("word", trim_control(F.col("word")))
    window = F.window(ts_col, size, slide) if slide else F.window(ts_col, size)
    counts = words.groupBy(*keys, window.alias("window"), "word").agg(F.count(F.lit(1)).alias("count"))
    return counts.select(*keys, F.col("window.start").alias("window_start"),
                         F.col("window.end").alias("window_end"), "word", "count")


def _tokens(delimiter: str):
    return token_array("line", delimiter, strip_cr=False)


def window_line_counts(lines: DataFrame, *, ts_col: str = "recv_ts", size: str = "1 minute",
                       keys: Sequence[str] = ("port",), watermark: str | None = "0 seconds") -> DataFrame:
    """``(*keys, window_start, window_end, n_lines, n_tokens)``; null and blank
    lines count as lines, tokens as the comma tokenizer makes them."""
    lines = prepare_lines(lines, watermark_col=ts_col, watermark=watermark)
    n_tok = F.coalesce(F.size(comma_tokens("line")), F.lit(0))
    counted = lines.select(*keys, ts_col, n_tok.alias("n_tok"))
    agg = counted.groupBy(*keys, F.window(ts_col, size).alias("window")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("n_tok").cast("bigint").alias("n_tokens"))
    return agg.select(*keys, F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), "n_lines", "n_tokens")


def approx_distinct_words_per_window(lines: DataFrame, *, ts_col: str = "recv_ts",
                                     size: str = "5 seconds", rsd: float = 0.01,
                                     watermark: str | None = "0 seconds") -> DataFrame:
    """``(window_start, window_end, n_words_est)``: HyperLogLog++ estimate of the
    distinct words per window. State per window is a fixed-size sketch."""
    lines = prepare_lines(lines, watermark_col=ts_col, watermark=watermark)
    words = lines.select(ts_col, F.explode(comma_tokens("line")).alias("word"))
    agg = words.groupBy(F.window(ts_col, size).alias("window")).agg(
        F.approx_count_distinct("word", rsd).alias("n_words_est"))
    return agg.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      F.col("n_words_est").cast("bigint").alias("n_words_est"))


def word_totals(lines: DataFrame, *, delimiter: str = ",") -> DataFrame:
    """``(word, count)`` over the whole stream, without windows."""
    lines = without_marker(lines)
    words = lines.select(F.explode(comma_tokens("line") if delimiter == "," else _tokens(delimiter)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_bursts(lines: DataFrame, *, ts_col: str = "recv_ts", seconds: int = 5, history: int = 12, least: int = 5,
                factor: int = 3, watermark: str | None = "0 seconds") -> DataFrame:
    """``(window_start, window_end, word, count, previous)`` of words that suddenly become frequent.

    A word bursts in a window if it occurs at least ``least`` times and more than ``factor`` times as often as
    in the mean of the ``history`` windows before; ``previous`` is their sum. Windows without the word count as 0.
    Words are counted per window first, and only these counts enter the longer windows that look back.
    """
    lines = prepare_lines(lines, watermark_col=ts_col, watermark=watermark)
    words = lines.select(ts_col, F.explode(comma_tokens("line")).alias("word"))
    counts = words.groupBy(F.window(ts_col, f"{seconds} seconds").alias("window"), "word").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.select(F.window_time("window").alias("at"), "word", "n")
    spans = counts.withColumn("span", F.window("at", f"{seconds * (history + 1)} seconds", f"{seconds} seconds"))
    start = F.timestamp_micros(F.unix_micros("span.end") - seconds * 1_000_000)
    found = spans.groupBy("span", "word").agg(F.sum(F.when(F.col("at") >= start, F.col("n")).otherwise(0)).alias("count"),
                                              F.sum("n").alias("total"))
    found = found.select(start.alias("window_start"), F.col("span.end").alias("window_end"), "word", "count",
                         (F.col("total") - F.col("count")).alias("previous"))
    return found.where((F.col("count") >= least) & (F.col("count") * history > F.col("previous") * factor))


def first_seen_words(lines: DataFrame, *, ts_col: str = "recv_ts", size: str = "5 seconds",
                     watermark: str | None = "0 seconds") -> DataFrame:
    """``(word, first_ts)``: when each trimmed word first came, once for every window that holds it."""
    lines = prepare_lines(lines, watermark_col=ts_col, watermark=watermark)
    words = lines.select(ts_col, F.explode(comma_tokens("line")).alias("word")).withColumn("word", trim_control("word"))
    seen = words.where(F.col("word") != "").groupBy(F.window(ts_col, size).alias("window"), "word")
    return seen.agg(F.min(ts_col).alias("first_ts")).select("word", "first_ts")


def sessions(lines: DataFrame, key: str, *, ts_col: str = "recv_ts", gap_seconds: int = 300,
             watermark: str | None = "0 seconds") -> DataFrame:
    """``(key, session_start, last_ts, n_rows)``: periods in which rows of a key follow each other by less than ``gap_seconds``."""
    gap = f"{gap_seconds * 1_000_000 - 1} microseconds"  # Spark joins rows that are exactly a gap apart
    lines = prepare_lines(lines, watermark_col=ts_col, watermark=watermark)
    found = lines.groupBy(F.session_window(ts_col, gap).alias("session"), key).agg(
        F.max(ts_col).alias("last_ts"), F.count(F.lit(1)).alias("n_rows"))
    return found.select(key, F.col("session.start").alias("session_start"), "last_ts", "n_rows")


def top_words_per_window(counts: DataFrame, k: int = 3) -> DataFrame:
    """``(window_start, window_end, rank, word, count)``: the ``k`` most frequent
    words of every window, count descending then word ascending; ranks unique.

    A batch operator: on a stream it runs per micro-batch over the windows that
    batch closed, which are complete because append mode emits a window once.
    """
    w = Window.partitionBy("window_start").orderBy(F.col("count").desc(), F.col("word").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("window_start", "window_end", "rank", "word", "count")
