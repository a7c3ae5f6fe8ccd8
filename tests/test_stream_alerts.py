"""Bursts, new words and sessions of small streams that stop and go on."""

from __future__ import annotations

from datetime import datetime, timedelta

from tallykit.plans.workspace import new_scratch
from tallykit.streaming import jobs
from tallykit.streaming.source import LINE_SCHEMA, SENDER_SCHEMA

START = datetime(2026, 11, 1, 9)


def at(seconds):
    return START + timedelta(seconds=seconds)


def run_in_parts(spark, schema, parts, job):
    """Run a job once after each part of its input has arrived; the last run ends the input. Returns the output after every run."""
    base = new_scratch(spark, "alerts-test")
    paths = jobs.StreamPaths(f"{base}/in", f"{base}/out", f"{base}/checkpoint", f"{base}/control")
    told = []
    for i, rows in enumerate(parts):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(paths.source)
        job(spark, paths, finish=i == len(parts) - 1)
        told.append(spark.read.parquet(paths.sink).collect())
    return told


def lines(*rows):
    return [(i, 9999, None, at(seconds), line) for i, (seconds, line) in enumerate(rows)]


def test_each_new_word_is_announced_once(spark):
    # lines made up for the test; "b" comes again after the restart, "c" first with a smaller time later in the file
    parts = [lines((1, "A, b,,"), (2, None), (9, "c"), (6, "c"), (20, "a")), lines((21, "b,d"), (30, "\t,a")), lines((41, "e"))]
    known = spark.createDataFrame([("b",), ("e",), ("z",)], "word STRING")
    told = run_in_parts(spark, LINE_SCHEMA, parts, lambda s, p, finish: jobs.new_words(s, p, known, watermark="0 seconds", finish=finish))
    want = [("a", at(1), False), ("b", at(1), True), ("c", at(6), False), ("d", at(21), False), ("e", at(41), True)]
    assert sorted((r.word, r.first_ts, r.in_corpus) for r in told[-1]) == want
    assert {r.word for r in told[0]} == {"a", "b", "c"}


def test_bursts_look_back_over_windows_without_the_word(spark):
    # lines made up for the test: 20 times a word, then exactly as many as aren't a burst, then one more than that
    parts = [lines((1, "x," * 20), (12, "x," * 5)), lines((31, "x," * 7), (62, "x," * 5), (121, "x," * 4)), lines((127, "x," * 5))]
    told = run_in_parts(spark, LINE_SCHEMA, parts, jobs.word_bursts)[-1]
    counts = {0: 20, 10: 5, 30: 7, 60: 5, 120: 4, 125: 5}
    want = []
    for start, n in counts.items():
        previous = sum(m for other, m in counts.items() if start - 60 <= other < start)
        if n >= 5 and 4 * n > previous:
            want.append((at(start), at(start + 5), "x", n, previous))
    assert sorted(map(tuple, told)) == want and 0 < len(want) < len(counts)


def test_sessions_end_after_exactly_the_gap(spark):
    row = lambda sender, seconds, line="a": (sender, 1, None, at(seconds), line)
    # rows made up for the test: sender 1 pauses for just under the gap, sender 2 for exactly the gap
    parts = [[row(1, 0), row(2, 0), row(1, 0), row(3, 5, None)], [row(1, 299.999999), row(2, 300)], [row(1, 500), row(2, 900.000111)]]
    told = run_in_parts(spark, SENDER_SCHEMA, parts, jobs.sender_sessions)
    want = [(1, at(0), at(500), 4), (2, at(0), at(0), 1), (2, at(300), at(300), 1), (2, at(900.000111), at(900.000111), 1), (3, at(5), at(5), 1)]
    assert sorted(map(tuple, told[-1])) == want
    assert not told[0]
