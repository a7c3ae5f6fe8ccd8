"""Physical plans: one shuffle per grouping, partial aggregation before it,
filters and column pruning pushed into the scan, small sides broadcast."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from tallykit.operators import kmeans as km
from tallykit.operators import sketches
from tallykit.operators import windows as win
from tallykit.operators import wordcount as wc
from tallykit.sources.tables import read_table


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_word_count_is_one_partially_aggregated_shuffle(spark, sf001):
    text = plan(wc.word_count(read_table(spark, sf001, "text_lines")))
    assert text.count("Exchange hashpartitioning") == 1
    assert "partial_count" in text
    assert "ReadSchema: struct<line:string>" in text


def test_kmeans_round_has_no_join(spark, sf001):
    seeds = km.collect_centroids(read_table(spark, sf001, "start_centroids"))
    text = plan(km.cluster_sums(read_table(spark, sf001, "plane_points"), seeds))
    assert "Join" not in text
    assert text.count("Exchange") == 1
    assert "ReadSchema: struct<x:double,y:double>" in text


def test_port_filter_reaches_the_scan(spark, sf001):
    lines = read_table(spark, sf001, "socket_lines").where(F.col("port") == 9999)
    text = plan(win.windowed_word_count(lines))
    assert "EqualTo(port,9999)" in text


def test_top_words_per_window_limits_before_shuffle(spark, sf001):
    counts = win.windowed_word_count(read_table(spark, sf001, "socket_lines"))
    text = plan(win.top_words_per_window(counts))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_count_min_lookup_broadcasts_the_sketch(spark, sf001):
    words = wc.tokenize(read_table(spark, sf001, "socket_lines"), delimiter=",", strip_cr=False)
    sketch = sketches.count_min_sketch(words, depth=7, width=2719)
    est = sketches.count_min_estimate(words.select("word").distinct(), sketch, depth=7, width=2719)
    text = plan(est)
    assert "BroadcastHashJoin" in text
    # The words are shuffled once (for distinct); the lookup keeps their partitioning.
    assert text.count("Exchange hashpartitioning(word") == 1


def test_folding_copies_aggregates_before_the_shuffle(spark, sf001):
    lines = read_table(spark, sf001, "socket_lines")
    text = plan(win.prepare_lines(lines, dedup_key="seq", fold_copies=True))
    # One aggregate on each side of the single shuffle: the first folds copies per task.
    assert text.count("HashAggregate(keys=[seq") == 2
    assert text.count("Exchange hashpartitioning") == 1
