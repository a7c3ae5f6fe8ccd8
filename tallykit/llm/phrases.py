"""Set phrases of a corpus: runs of words that rarely occur apart.

Phrases grow one word at a time. The occurrences of pairs are a table of places, with
the word that follows if it makes a pair too. This gives the occurrences of three words.
These are counted, and only the places of frequent phrases are written. Merged with
themselves by adjacent places, they give the occurrences of phrases one word longer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallykit.llm.common import remove_tables, written, written_tables
from tallykit.llm.similar import BASE, INVERSE, mix, powers

#: Blanks stand between words. Phrases don't reach across breaks.
BLANKS, BREAKS = b" \t", b".,;:!?\n\v\f\r"
#: Bytes of text that are split at a time; a longer text is split whole.
CHUNK = 1 << 20
#: Most bits of a filter; see ``seen_in``.
FILTER_BITS = 1 << 27


@dataclass
class Words:
    """The words of some texts in order: in lower case, with a hash of each and the number of its text."""

    words: pa.StringArray
    hashes: np.ndarray
    text: np.ndarray
    #: Whether the next word belongs to the same piece of text.
    joined: np.ndarray


def split_texts(texts: list[str | None]) -> Words:
    """Words of all texts; A-Z are lower-cased, a null text has none."""
    parts = [(t or "").encode("utf-8", "replace").lower() for t in texts]
    raw = np.frombuffer(b"\n".join(parts) + b"\n", dtype=np.uint8)
    kind = np.zeros(256, dtype=np.uint8)
    kind[list(BLANKS)], kind[list(BREAKS)] = 1, 2
    kinds = kind[raw]
    edges = np.flatnonzero(np.diff(kinds == 0, prepend=False))
    first, last = edges[::2], edges[1::2]
    breaks = np.cumsum(kinds == 2, dtype=np.int32)
    joined = np.append(breaks[first[1:]] == breaks[last[:-1] - 1], False) if len(first) else np.zeros(0, dtype=bool)
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum((raw + np.uint64(1)) * powers(BASE, len(raw)))))
    hashes = mix((total[last] - total[first]) * powers(INVERSE, len(raw))[first])
    offsets = np.concatenate((np.zeros(1, np.int32), np.cumsum(last - first, dtype=np.int32)))
    words = pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(raw[kinds == 0]))
    return Words(words, hashes, np.searchsorted(np.cumsum([len(p) + 1 for p in parts]), first, side="right"), joined)


def batches_of_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Words]]:
    """The words of the last column, for some rows at a time."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.columns[-1]), 0).to_numpy()) // CHUNK
        for rows in np.split(np.arange(len(size)), np.flatnonzero(np.diff(size)) + 1):
            if len(rows):
                part = batch.slice(rows[0], len(rows))
                yield part, split_texts(part.columns[-1].to_pylist())


def count_words(docs: DataFrame) -> DataFrame:
    """``count`` of each ``word`` in each ``group`` of texts, and its hash (``key``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, found in batches_of_words(batches):
            table = pa.table({"group": part.column(0).dictionary_encode().indices.take(pa.array(found.text)), "word": found.words, "key": found.hashes.view(np.int64)})
            counted = table.group_by(["group", "word", "key"], use_threads=False).aggregate([([], "count_all")])
            names = part.column(0).dictionary_encode().dictionary
            yield from pa.table({"group": names.take(counted["group"].combine_chunks()), "word": counted["word"], "key": counted["key"], "n": counted["count_all"]}).to_batches()

    partial = docs.mapInArrow(run, "group string, word string, key bigint, n bigint")
    return partial.groupBy("group", "word", "key").agg(F.sum("n").alias("count"))


def pair_hashes(part: pa.RecordBatch, found: Words, common: Callable[[np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the ``common`` words that such a word follows, and a hash of both and their group."""
    usual = common(found.hashes.view(np.int64))
    at = np.flatnonzero(found.joined & usual & np.append(usual[1:], False)[: len(usual)])
    group = part.column(1).to_numpy().view(np.uint64)[found.text[at]]
    return at, mix(found.hashes[at] * BASE + found.hashes[at + 1] + group).view(np.int64)


def likely_pairs(docs: DataFrame, common: Callable[[np.ndarray], np.ndarray], least: int) -> DataFrame:
    """Hashes (``key``) of all pairs of neighbouring ``common`` words that occur ``least`` times, and of few others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, found in batches_of_words(batches):
            yield pa.RecordBatch.from_arrays([pa.array(pair_hashes(part, found, common)[1])], ["key"])

    return docs.mapInArrow(run, "key bigint").groupBy("key").count().where(F.col("count") >= least)


def word_pairs(docs: DataFrame, common: Callable[[np.ndarray], np.ndarray], likely: DataFrame) -> DataFrame:
    """Neighbouring words ``first, second`` and their place ``at``, for the ``likely`` pairs.

    Pairs that share a word have consecutive places; the next pair's other word is ``third``, which is null where there is none.
    """
    seen = seen_in(likely)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = TaskContext.get().partitionId() << 36
        for part, found in batches_of_words(batches):
            at, keys = pair_hashes(part, found, common)
            at = at[seen(keys)]
            alone = np.diff(at, append=-1) != 1
            yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(found.text[at])), found.words.take(pa.array(at)), found.words.take(pa.array(at + 1)),
                                              found.words.take(pa.array(at + 2, mask=alone)), pa.array(at + start)], ["group", "first", "second", "third", "at"])
            start += len(found.words)

    return docs.mapInArrow(run, "group string, first string, second string, third string, at bigint")


def seen_in(keys: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """A test of hashes that those in column ``key`` pass, and few others.

    They are bits of a table that goes to all tasks. It has 16 bits for each key up to a fixed size; beyond it
    more hashes pass. So it only spares work, and what passes is still counted exactly.
    """
    size = min(FILTER_BITS, max(1 << 10, 1 << (16 * keys.count()).bit_length()))
    place = F.pmod("key", F.lit(size))
    one = F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
    filled = keys.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(one).alias("bits")).toPandas()
    table = np.zeros(size // 64, dtype=np.int64)
    table[filled["at"].to_numpy(np.int64)] = filled["bits"].to_numpy(np.int64)
    sent = keys.sparkSession.sparkContext.broadcast(table)
    return lambda hashes: (sent.value[(hashes & (size - 1)) >> 6] >> (hashes & 63) & 1).astype(bool)


def number_of(rows: DataFrame, columns: list[str]) -> Callable[..., Column]:
    """A hash of such ``columns`` that differs for all ``rows``, whose columns are distinct."""
    for seed in count():
        number = partial(F.xxhash64, F.lit(seed))
        if rows.groupBy(number(*columns).alias("number")).count().where(F.col("count") > 1).isEmpty():
            return number


def neighbours(places: DataFrame) -> DataFrame:
    """Merge places with themselves: ``at`` with its ``head`` and the ``tail`` at the next place, where there is one.

    Places are dealt in blocks; the first of a block also belongs to the one before.
    """
    block = F.shiftright("at", 12)
    dealt = places.withColumn("block", block).unionAll(places.where(F.col("at") % (1 << 12) == 0).withColumn("block", block - 1))
    order = Window.partitionBy("block").orderBy("at")
    merged = dealt.select("at", F.col("id").alias("head"), F.lead("at").over(order).alias("next"), F.lead("id").over(order).alias("tail"))
    return merged.where(F.col("next") == F.col("at") + 1).drop("next")


def longer(joined: DataFrame, phrases: DataFrame, least: int, length: int, last: bool, spent: list[str]) -> tuple[DataFrame, DataFrame | None]:
    """Frequent phrases that are one word longer than ``phrases``, and their places (``at, id``) unless these are the ``last``.

    A longer phrase is known by the two shorter ones that it joins, ``head`` and ``tail``; ``joined`` holds them
    and the place ``at`` of every occurrence. ``spent`` lists the tables that only ``joined`` reads.
    They are as large as the texts, so they are removed as soon as the places are written.
    """
    counts = joined.groupBy("head", "tail").count().where(F.col("count") >= least)
    of = lambda side, *columns: phrases.select(F.col("id").alias(side), *columns)
    named = (counts.join(of("head", "group", F.col("words").alias("_words"), "starts"), "head")
             .join(of("tail", F.element_at("words", -1).alias("_last"), "ends"), "tail"))
    found = written(named.select("group", "head", "tail", "count", F.monotonically_increasing_id().alias("id"),
                                 F.array_append("_words", F.col("_last")).alias("words"),
                                 F.array_append("starts", F.col("count")).alias("starts"),
                                 F.array_append("ends", F.col("count")).alias("ends")), f"phrases-{length}")
    if last:
        remove_tables(found.sparkSession, spent)
        return found, None
    kept = joined.join(found.select("head", "tail", "id").hint("shuffle_hash"), ["head", "tail"]).select("at", "id")
    with written_tables() as made:
        places = written(kept, f"places-{length}")
    remove_tables(found.sparkSession, spent)
    spent[:] = made
    return found, places


def scored(phrases: DataFrame, scale: int) -> DataFrame:
    """The weakest cut of each phrase: ``l`` and ``r`` count its two parts, ``score`` is scale * count / (l + r), rounded down."""
    exact = lambda c: c.cast("decimal(38,0)")

    def cut(k: Column) -> Column:
        left, right = F.element_at("starts", k), F.element_at("ends", F.size("words") - k)
        return F.struct(F.call_function("div", exact(F.lit(scale)) * F.col("count").cast("decimal(19,0)"), exact(left) + exact(right)).alias("score"),
                        k.alias("k"), left.alias("l"), right.alias("r"))

    return phrases.withColumn("cut", F.array_min(F.transform(F.sequence(F.lit(1), F.size("words") - 1), cut)))


def find_phrases(docs: DataFrame, group: Column, text: str = "text", most_words: int = 4, least: int = 30,
                 covered: int = 80, scale: int = 2_000_000, best: int = 2_000) -> DataFrame:
    """The ``best`` phrases of 2 to ``most_words`` words in each group of texts.

    A phrase counts from ``least`` occurrences on, overlapping ones included. It is left out where a longer phrase with
    at least ``covered`` percent of its occurrences holds it. Its score is that of its weakest cut, see ``scored``.
    Returns ``group, rank, phrase, a, l, r, n, score``: ``a`` counts the phrase, ``l`` and ``r`` the parts of the cut, ``n`` the words of
    the group. Ties go to the more frequent phrase, then to the smaller one by bytes. A null group is one of its own;
    null and empty texts hold no words, repeated rows count each time, and an empty table gives an empty result.
    """
    group = F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit(""))
    docs = docs.select(group.alias("group"), F.xxhash64(group).alias("_hash"), F.col(text).cast("string").alias("text"))
    words = written(count_words(docs), "words")
    totals = words.groupBy("group").agg(F.sum("count").alias("n"))
    common = written(words.where(F.col("count") >= least), "common-words")
    # most pairs are rare: counting hashes finds those that can be frequent at less cost than counting words
    usual = seen_in(common)
    likely = written(likely_pairs(docs, usual, least), "likely-pairs")
    with written_tables() as spent:
        pairs, pair = written(word_pairs(docs, usual, likely), "places-of-pairs"), ["group", "first", "second"]

    of = lambda side: common.select("group", F.col("word").alias(side), F.col("count").alias(f"_{side}"))
    counts = written(pairs.groupBy(pair).count(), "pairs")
    # numbers travel instead of words; places of the few rare pairs go along, as no frequent phrase holds them
    number = number_of(counts, pair)
    joined = pairs.where(F.col("third").isNotNull()).select("at", number(*pair).alias("head"), number("group", "second", "third").alias("tail"))
    named = counts.where(F.col("count") >= least).join(of("first"), ["group", "first"]).join(of("second"), ["group", "second"])
    found = written(named.select("group", "count", number(*pair).alias("id"), F.array("first", "second").alias("words"),
                                 F.array("_first", "count").alias("starts"), F.array("_second", "count").alias("ends")), "phrases-2")

    kept, column = [], ["group", "words", "count", "starts", "ends"]
    for length in range(3, most_words + 1):
        last = length == most_words
        more, places = longer(joined, found, least, length, last, spent)
        joined = None if last else neighbours(places)
        # a phrase inside a much longer one is also inside one that is a word longer, and no rarer
        cover = more.select(F.explode(F.array("head", "tail")).alias("id"), F.col("count").alias("most")).groupBy("id").agg(F.max("most").alias("most"))
        much = F.col("most").cast("decimal(20,0)") * 100 >= F.col("count").cast("decimal(20,0)") * covered
        kept.append(found.join(cover, "id", "left").where(~F.coalesce(much, F.lit(False))).select(column))
        found = more
    kept.append(found.select(column))

    order = Window.partitionBy("group").orderBy(F.desc("cut.score"), F.desc("count"), "phrase")
    ranked = (scored(reduce(DataFrame.unionAll, kept), scale).withColumn("phrase", F.array_join("words", " "))
              .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best))
    return ranked.join(totals, "group").select(
        F.when(F.col("group") != "", F.substr("group", F.lit(2))).alias("group"), F.col("rank").cast("long").alias("rank"), "phrase",
        F.col("count").alias("a"), "cut.l", "cut.r", "n", "cut.score")
