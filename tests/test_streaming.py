"""Streaming jobs on small made-up streams: one file per trigger."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time
from contextlib import nullcontext
from dataclasses import replace

import pytest

from tallykit.streaming import jobs
from tallykit.streaming.source import LINE_SCHEMA

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)

# Made-up stream: (file, arrival second, line); the last file only advances time.
FILES = [
    [(0.0, "a,B"), (4.999, "a")],
    [(5.0, "a,,c"), (16.0, "b")],
    [(3600.0, "")],
]
EXPECTED = sorted([(0, "a", 2), (0, "b", 1), (5, "a", 1), (5, "c", 1), (15, "b", 1)])


def _write(spark, folder, i, rows):
    data = [(i * 10 + k, 9999, None, EPOCH + dt.timedelta(seconds=s), line)
            for k, (s, line) in enumerate(rows)]
    spark.createDataFrame(data, LINE_SCHEMA).coalesce(1).write.parquet(f"{folder}/chunk{i:04d}")
    time.sleep(0.05)


def _paths():
    base = tempfile.mkdtemp(prefix="tallykit-stream-")
    return base, jobs.StreamPaths(f"{base}/source/chunk*", f"{base}/sink", f"{base}/ckpt",
                                  f"{base}/control")


def _result(spark, sink):
    rows = spark.read.parquet(sink).collect()
    for r in rows:
        assert (r["window_end"] - r["window_start"]).total_seconds() == 5
    return sorted((int((r["window_start"] - EPOCH.replace(tzinfo=None)).total_seconds())
                   if r["window_start"].tzinfo is None else
                   int((r["window_start"] - EPOCH).total_seconds()), r["word"], r["count"])
                  for r in rows)


def test_windows_close_on_later_data(spark):
    base, paths = _paths()
    for i, rows in enumerate(FILES):
        _write(spark, f"{base}/source", i, rows)
    jobs.window_word_count(spark, paths, finish=False)
    assert _result(spark, paths.sink) == EXPECTED


def test_end_of_input_flushes_last_windows(spark):
    base, paths = _paths()
    for i, rows in enumerate(FILES[:2]):
        _write(spark, f"{base}/source", i, rows)
    jobs.window_word_count(spark, paths, finish=True)
    assert _result(spark, paths.sink) == EXPECTED


def test_restart_from_checkpoint_gives_same_windows(spark):
    base, paths = _paths()
    _write(spark, f"{base}/source", 0, FILES[0])
    jobs.window_word_count(spark, paths, finish=False)
    assert _result(spark, paths.sink) == []
    for i, rows in enumerate(FILES[1:], start=1):
        _write(spark, f"{base}/source", i, rows)
    jobs.window_word_count(spark, paths, finish=False)
    assert _result(spark, paths.sink) == EXPECTED
    assert os.path.isdir(paths.checkpoint)


def test_trimmed_counts_blank_tokens_under_empty_word(spark):
    base, paths = _paths()
    _write(spark, f"{base}/source", 0, [(0.0, "A, a,\t,b ")])
    jobs.window_word_count(spark, paths, trim=True, finish=True)
    assert _result(spark, paths.sink) == sorted([(0, "a", 2), (0, "", 1), (0, "b", 1)])


def test_dedup_counts_each_message_once(spark):
    base, paths = _paths()
    ts = EPOCH + dt.timedelta(seconds=1)
    # Made-up redelivery: the same message (seq 7) arrives in two files.
    for i in range(2):
        spark.createDataFrame([(7, 9999, None, ts, "x,y")], LINE_SCHEMA).coalesce(1).write.parquet(
            f"{base}/source/chunk{i:04d}")
        time.sleep(0.05)
    jobs.window_word_count(spark, paths, dedup=True, finish=True)
    assert _result(spark, paths.sink) == [(0, "x", 1), (0, "y", 1)]


@pytest.mark.parametrize("dedup", [False, True])
def test_finished_job_counts_the_rows_of_later_runs(spark, dedup):
    base, paths = _paths()
    for i, rows in enumerate(FILES[:2]):
        # with dedup, a time equal to the watermark is past
        _write(spark, f"{base}/source", i, [(s + 0.0005 * dedup, line) for s, line in rows])
        jobs.window_word_count(spark, paths, dedup=dedup, finish=True)
    assert _result(spark, paths.sink) == EXPECTED


def test_files_that_overlap_in_time_need_a_delay(spark):
    files = [[(0.0, "a"), (12.0, "a")], [(1.0, "a"), (13.0, "b")]]
    for delay, error in (("0 seconds", jobs.LateRowsError), ("15 seconds", None)):
        base, paths = _paths()
        for i, rows in enumerate([*files, [(2.0, "c")]]):
            _write(spark, f"{base}/source", i, rows)
        with pytest.raises(error) if error else nullcontext():
            jobs.window_word_count(spark, paths, watermark=delay, finish=True)
    assert _result(spark, paths.sink) == [(0, "a", 2), (0, "c", 1), (10, "a", 1), (10, "b", 1)]


def test_sender_clock_ahead_loses_no_line(spark):
    base, paths = _paths()
    for i in range(4):  # made-up lines: in each file one clock runs 20 seconds ahead
        at = [EPOCH + dt.timedelta(seconds=5 * i + s) for s in (1, 21)]
        spark.createDataFrame([(2 * i + k, 9999, t, at[0], "a") for k, t in enumerate(at)], LINE_SCHEMA).coalesce(1).write.parquet(
            f"{base}/source/chunk{i:04d}")
        time.sleep(0.05)
    jobs.event_time_windows(spark, paths, lateness="1 second", finish=True, allow_late=False)
    assert sum(count for _, _, count in _result(spark, paths.sink)) == 8


def test_port_argument_falls_back_to_default():
    assert jobs.port_argument("9001") == 9001
    assert jobs.port_argument(" 8888 ") == 8888
    assert jobs.port_argument(None) == 9999
    assert jobs.port_argument("abc") == 9999
    assert jobs.port_argument("90.5") == 9999


@pytest.mark.parametrize("render", ["tuple", "record"])
def test_text_sink_has_one_file_per_window(spark, render):
    base, paths = _paths()
    _write(spark, f"{base}/source", 0, [(s, ",".join("abcdefghijklmnop")) for s in (0.0, 5.0)])
    jobs.window_word_count(spark, paths, render=render, finish=True)
    assert jobs.read_partitioned_lines(spark, paths.sink).count() == 32
    for window in (d for d in os.listdir(paths.sink) if d.startswith("window_start=")):
        assert sum(f.endswith(".txt") for f in os.listdir(f"{paths.sink}/{window}")) == 1


@pytest.mark.parametrize("job", [jobs.window_word_count, jobs.word_totals])
def test_state_has_the_chosen_number_of_partitions(spark, job):
    base, paths = _paths()
    _write(spark, f"{base}/source", 0, FILES[0])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    job(spark, replace(paths, state_partitions=3))
    assert sorted(d for d in os.listdir(f"{paths.checkpoint}/state/0") if d.isdigit()) == ["0", "1", "2"]
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
