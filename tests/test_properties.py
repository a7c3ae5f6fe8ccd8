"""Properties checked against brute-force Python on small odd rows the tests build."""

from __future__ import annotations

import random
from collections import Counter

from tallykit.operators import kmeans as km
from tallykit.operators import wordcount as wc

# Made-up alphabet for random lines: cased letters, İ and Σ, blanks, tabs, CRs,
# commas, a no-break space and punctuation.
ALPHABET = ["a", "B", "c", "İ", "Σ", "ς", "é", " ", " ", "\t", "\r", ",", " ", "'", "."]


def _lines(n: int, seed: int) -> list[str | None]:
    rnd = random.Random(seed)
    out: list[str | None] = []
    for _ in range(n):
        if rnd.random() < 0.05:
            out.append(None)
        else:
            out.append("".join(rnd.choice(ALPHABET) for _ in range(rnd.randint(0, 20))))
    return out


def _python_tokens(line, delimiter, strip_cr):
    if line is None:
        return []
    if strip_cr and line.endswith("\r"):
        line = line[:-1]
    return [t for t in line.lower().split(delimiter) if t]


def test_tokenizer_matches_python(spark):
    lines = _lines(3000, 1)
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "line_id BIGINT, line STRING")
    for delimiter, strip_cr in ((" ", True), (",", False)):
        got = Counter((r["word"]) for r in wc.tokenize(df, delimiter=delimiter, strip_cr=strip_cr).collect())
        want = Counter(t for s in lines for t in _python_tokens(s, delimiter, strip_cr))
        assert got == want


def test_hot_word_counts_survive_repartitioning(spark):
    # A third of all tokens are one word; the counts must not depend on partitioning.
    lines = ["hot " * 5 + "x%d y" % (i % 97) for i in range(6000)]
    df = spark.createDataFrame([(s,) for s in lines], "line STRING")
    base = {r["word"]: r["count"] for r in wc.word_count(df).collect()}
    again = {r["word"]: r["count"] for r in wc.word_count(df.repartition(13)).collect()}
    assert base == again
    assert base["hot"] == 5 * 6000
    assert sum(base.values()) == 7 * 6000


def test_labelling_keeps_every_row(spark):
    rnd = random.Random(2)
    pts = [(i, rnd.uniform(-50, 50), rnd.uniform(-50, 50)) for i in range(500)]
    pts += [(500, float("nan"), 1.0), (501, 1e300, 0.0), (502, pts[0][1], pts[0][2])]
    df = spark.createDataFrame(pts, "point_id BIGINT, x DOUBLE, y DOUBLE")
    seeds = [(1, 0.0, 0.0), (2, 10.0, 10.0), (2, -10.0, 5.0), (3, 1e6, 1e6)]
    _, final = km.fit(df, seeds, 5)
    labelled = km.label(df, [c.as_tuple() for c in final]).collect()
    assert len(labelled) == len(pts)
    assert {c.id for c in final} <= {1, 2, 3, -1}
    by_id = {r["point_id"]: r["id"] for r in labelled}
    assert by_id[500] == -1 and by_id[0] == by_id[502]
