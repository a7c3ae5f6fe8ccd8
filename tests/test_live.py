"""The lasting word count: restarts, receivers apart, late lines."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

from tallykit.plans.workspace import new_scratch
from tallykit.streaming.live import LiveWordCount

START = datetime(2026, 11, 1, 9, 59, 30)
SCHEMA = "port INT, recv_ts TIMESTAMP, line STRING"


def feed(spark, folder, rows):
    spark.createDataFrame([(p, at and START + timedelta(seconds=at), line) for p, at, line in rows], SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_late_lines_are_kept_and_runs_go_on(spark):
    base = new_scratch(spark, "live-test")
    # lines made up for the test: port 2 is 50 seconds behind port 1
    batches = [[(1, 100, "A,b,,a"), (1, 101, None), (2, 50, "b")], [(1, 170, "c"), (2, 104.9, "a"), (2, 120, " x")],
               [(1, 260, "late is c"), (1, 99, "gone"), (None, None, "no time"), (2, 199, "c")], [(1, 261, "c")]]
    for i, rows in enumerate(batches):
        feed(spark, f"{base}/in", rows)
        service = LiveWordCount(spark, f"{base}/out")
        query = service.start(spark.readStream.schema(SCHEMA).parquet(f"{base}/in"), trigger=None)
        query.awaitTermination()
        if i == 1:  # 170 - 60 seconds have passed, so windows up to 110 are closed
            assert {r["word"] for r in service.counts().collect()} == {"a", "b"}
    service.close()
    service.close()
    assert {r["line"] for r in service.late_lines().collect()} == {"gone", "no time"}
    want = Counter()
    for port, at, line in sum(batches, []):
        if at and line and line != "gone":
            start = START + timedelta(seconds=at)
            start = start.replace(second=start.second // 5 * 5, microsecond=0)
            want.update((start, start + timedelta(seconds=5), word) for word in line.lower().split(",") if word)
    assert sorted(map(tuple, service.counts().collect())) == sorted((*k, n) for k, n in want.items())
