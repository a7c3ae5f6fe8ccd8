"""Set phrases against plain counting in Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np

from tallykit.llm import jobs
from tallykit.llm.phrases import find_phrases, likely_pairs, word_pairs

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_phrases(rows: list[tuple[str | None, str | None]], least: int, most_words: int = 4, best: int = 2000) -> list[tuple]:
    counts, totals = Counter(), Counter()
    for group, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[group] += len(words)
            counts.update((group, tuple(words[i : i + k])) for k in range(1, most_words + 1) for i in range(len(words) - k + 1))
    wanted = {p: a for p, a in counts.items() if len(p[1]) > 1 and a >= least}
    covered = {(g, w[i : i + k]) for (g, w), a in wanted.items() for k in range(2, len(w)) for i in range(len(w) - k + 1)
               if 100 * a >= 80 * counts[g, w[i : i + k]]}
    found = defaultdict(list)
    for (g, w), a in wanted.items():
        if (g, w) not in covered:
            cuts = [(counts[g, w[:k]], counts[g, w[k:]]) for k in range(1, len(w))]
            score, _, (l, r) = min((2_000_000 * a // (l + r), k, (l, r)) for k, (l, r) in enumerate(cuts))
            found[g].append((-score, -a, " ".join(w).encode(), l, r))
    return [(g, rank, phrase.decode(), -a, l, r, totals[g], -score) for g, rows in found.items()
            for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:best], 1)]


def test_phrases_of_every_language(spark, odd, sf0001):
    for folder in (odd, sf0001):
        docs = spark.read.parquet(f"{folder}/documents.parquet").select("lang", "text").collect()
        want = plain_phrases([(d["lang"] or "und", d["text"]) for d in docs], least=30)
        assert want
        assert sorted(map(tuple, jobs.mine_phrases(spark, folder).collect())) == sorted(want)


def test_overlaps_ties_breaks_and_nulls(spark):
    # invented lines: repeats of one word, phrases across piece ends, upper case beyond A-Z, clashing column names
    texts = ["a a a a a", "to be, or not to be", "To Be\r\nor not", "É b\tc  É b c;É b", "", None, "x", "be or", " . , ", "one two three four five"] * 3
    rows = [(g, t, 1, "w") for g in ("x", None, "") for t in texts]
    docs = spark.createDataFrame(rows, "lang string, text string, at int, word string")
    for most_words in (2, 3, 4):
        found = find_phrases(docs, docs["lang"], least=3, most_words=most_words, best=7)
        want = plain_phrases([r[:2] for r in rows], least=3, most_words=most_words, best=7)
        assert sorted(map(tuple, found.collect()), key=repr) == sorted(want, key=repr)
    assert find_phrases(docs.where("false"), docs["lang"]).collect() == []


def test_pairs_know_the_word_that_follows(spark):
    docs = spark.createDataFrame([("x", 1, "a b c. a b c, b c d"), ("x", 1, "b c")], "group string, _hash bigint, text string")
    every = lambda hashes: np.ones(len(hashes), dtype=bool)
    found = word_pairs(docs, every, likely_pairs(docs, every, least=2)).select("first", "second", "third").collect()
    assert Counter(map(tuple, found)) == {("a", "b", "c"): 2, ("b", "c", None): 4}
