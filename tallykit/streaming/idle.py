"""Windows that close on a processing-time timer, even when input stops.

Append-mode aggregation releases a window only when later data moves the
watermark, so on an idle stream the last window waits. Here each window's word
counts live in per-window state, and a processing-time timeout fires at the
window's end (plus a grace period) on the wall clock: the window is emitted
on time whether or not more lines arrive, the way a timer-driven window
operator behaves. Micro-batches keep running on their trigger interval with no
input, which is what drives the timers.

The price is a Python call per window and batch, and tokens travel to the
Python worker in Arrow batches; use it where timeliness on idle streams
matters, and the plain windowed count otherwise.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from tallykit.functions.text import comma_tokens, trim_control
from tallykit.streaming.source import without_marker

OUTPUT_SCHEMA = "window_start TIMESTAMP, window_end TIMESTAMP, word STRING, count BIGINT"
STATE_SCHEMA = "words ARRAY<STRING>, counts ARRAY<BIGINT>, window_end_ms BIGINT"


def _flush_on_timer(size_ms: int, grace_ms: int):
    import pandas as pd

    def step(key, batches, state):
        window_start = key[0]
        if state.hasTimedOut:
            words, counts, end_ms = state.get
            state.remove()
            start = pd.Timestamp(window_start)
            end = start + pd.Timedelta(milliseconds=size_ms)
            yield pd.DataFrame({"window_start": [start] * len(words), "window_end": [end] * len(words),
                                "word": list(words), "count": list(counts)})
            return
        counts: dict[str, int] = {}
        if state.exists:
            old_words, old_counts, _ = state.get
            counts = dict(zip(old_words, old_counts))
        for pdf in batches:
            for word, n in pdf["word"].value_counts().items():
                counts[word] = counts.get(word, 0) + int(n)
        end_ms = int(pd.Timestamp(window_start).value // 1_000_000) + size_ms
        state.update((list(counts), list(counts.values()), end_ms))
        now_ms = int(time.time() * 1000)
        state.setTimeoutDuration(max(1, end_ms + grace_ms - now_ms))

    return step


def timer_window_word_count(lines: DataFrame, *, ts_col: str = "recv_ts", size_seconds: int = 5,
                            grace_ms: int = 200, trim: bool = False, buckets: int = 16) -> DataFrame:
    """Streaming ``(window_start, window_end, word, count)``, emitted when each
    window's processing-time timer fires. ``ts_col`` is the arrival time;
    for live input stamp it with ``current_timestamp()`` on ingestion.

    State is kept per window and word bucket (a hash of the word modulo
    ``buckets``), so a busy window is spread over that many groups and tasks
    instead of landing whole in one.
    """
    lines = without_marker(lines)
    size_us = size_seconds * 1_000_000
    start = F.timestamp_micros(F.floor(F.unix_micros(F.col(ts_col)) / size_us) * size_us)
    words = lines.select(start.alias("window_start"), F.explode(comma_tokens("line")).alias("word"))
    if trim:
        words = words.withColumn("word", trim_control(F.col("word")))
    words = words.withColumn("bucket", F.pmod(F.xxhash64("word"), F.lit(buckets)).cast("int"))
    return words.groupBy("window_start", "bucket").applyInPandasWithState(
        _flush_on_timer(size_seconds * 1000, grace_ms), OUTPUT_SCHEMA, STATE_SCHEMA, "append",
        GroupStateTimeout.ProcessingTimeTimeout)


def run_until_idle(query: StreamingQuery, *, settle_seconds: float = 2.0, poll_seconds: float = 0.5,
                   max_wait_seconds: float = 900.0) -> None:
    """Let a processing-time query drain its input and fire all timers, then stop it.

    The query counts as idle once it has read input, and then no rows arrive
    and no state is held for ``settle_seconds``. (Waiting with
    ``processAllAvailable`` would not return: timers keep scheduling batches.)
    """
    deadline = time.time() + max_wait_seconds
    quiet_since = None
    seen_input = False
    try:
        while time.time() < deadline:
            if query.exception() is not None:
                raise RuntimeError(f"streaming query failed: {query.exception()}")
            progress = query.lastProgress
            idle = False
            if progress:
                rows = progress.get("numInputRows", 0)
                seen_input = seen_input or rows > 0
                held = sum(op.get("numRowsTotal", 0) for op in progress.get("stateOperators", []))
                idle = seen_input and rows == 0 and held == 0
            if idle:
                quiet_since = quiet_since or time.time()
                if time.time() - quiet_since >= settle_seconds:
                    return
            else:
                quiet_since = None
            time.sleep(poll_seconds)
        raise TimeoutError("stream did not become idle in time")
    finally:
        query.stop()
