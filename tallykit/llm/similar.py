"""Links between texts whose sets of word shingles are nearly the same.

A set becomes a parity sketch: each shingle hash is XORed into one of ``t + 1``
cells. A shingle that only one of two sets has changes one cell, so sketches differ in at
most as many cells as the symmetric difference has shingles. Sets as alike as
asked for differ in at most ``t`` shingles, and so share a cell. ``t`` depends on the size,
so sets are compared within bands of sizes; a set also joins the band below its own.

Sets that share a cell are compared by bit sketches, which grow with the sets, and
verified on their shingles. Groups of near copies share many cells: there each text is
first compared with the one that shares most, and only texts that this leaves in
different components are compared with each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallykit.llm.common import written
from tallykit.llm.components import components

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
#: Bytes of text hashed at once.
CHUNK = 1 << 22
#: Bits of the filter for texts that need verification; it has this size for any input.
FILTER_BITS = 1 << 23
#: Least size of a bit sketch.
SKETCH_BITS = 512


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


_POWERS: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    known = _POWERS.get(int(base))
    if known is None or len(known) < n:
        known = np.full(max(n, CHUNK), base, dtype=np.uint64)
        known[0] = 1
        _POWERS[int(base)] = known = np.cumprod(known)
    return known[:n]


def shingle_sets(texts: list[str | None], words: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; ASCII letters are lower-cased, fewer words are one shingle."""
    start, size, chunk = 0, 0, []
    for i, text in enumerate(texts):
        chunk.append((text or "").encode("utf-8", "surrogatepass").lower())
        size += len(chunk[-1]) + 1
        if size >= CHUNK or i == len(texts) - 1:
            yield from hash_chunk(chunk, words)
            start, size, chunk = i + 1, 0, []


def hash_chunk(chunk: list[bytes], words: int) -> Iterator[np.ndarray]:
    raw = np.frombuffer(b"\n".join(chunk) + b"\n", dtype=np.uint8)
    space = (raw == 32) | ((raw >= 9) & (raw <= 13))
    edges = np.flatnonzero(np.diff(~space, prepend=False))
    first, last = edges[::2], edges[1::2]
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum((raw + np.uint64(1)) * powers(BASE, len(raw)))))
    hashes = mix((total[last] - total[first]) * powers(INVERSE, len(raw))[first])
    ends = np.searchsorted(first, np.cumsum([len(c) + 1 for c in chunk]))
    runs = np.zeros(len(hashes), dtype=np.uint64)
    for k in range(min(words, len(hashes))):
        runs[: len(hashes) - k] += hashes[k:] * powers(INVERSE, words + 1)[k + 1]
    runs = mix(runs)
    begin = 0
    for end in ends.tolist():
        if end - begin >= words:
            yield np.unique(runs[begin : end - words + 1])
        elif end > begin:
            short = (hashes[begin:end] * powers(INVERSE, words + 1)[1 : end - begin + 1]).sum(dtype=np.uint64)
            yield mix(np.array([short + np.uint64(end - begin)]))
        else:
            yield np.zeros(0, dtype=np.uint64)
        begin = end


def bands(percent: int, most: int) -> list[int]:
    """Smallest size of each band; sizes that can link lie in the same or in neighbouring bands."""
    edges = [1]
    while edges[-1] <= most:
        edges.append(edges[-1] * 100 // percent + 1)
    return edges


def count_cells(differ: int, least: int) -> int:
    """Cells for sets of at least ``least`` shingles that differ in at most ``differ``: one more, and room for empty cells."""
    empty = differ * math.exp(-least / differ)
    return differ + 1 + math.ceil(empty + 2 * math.sqrt(empty))


def cell_keys(shingles: np.ndarray, percent: int, edges: list[int]) -> np.ndarray:
    """Keys of the cells of a set, in its own band and in the one below.

    Many unlike sets have an empty cell in common, so these get keys only in sets with so many of
    them that a similar set might share nothing else.
    """
    band = int(np.searchsorted(edges, len(shingles), side="right")) - 1
    keys = []
    for table in (band, band - 1):
        differ = (edges[table + 1] - 1) * (100 - percent) // percent if table >= 0 else 0
        if differ:  # else only equal sets link
            cells = count_cells(differ, edges[table])
            # the sets are sorted and a cell is a range of hashes
            bounds = np.searchsorted(shingles, (np.arange(cells, dtype=np.uint64) * np.uint64((1 << 64) // cells)))
            parity = np.bitwise_xor.reduceat(np.append(shingles, np.uint64(0)), bounds)
            filled = np.diff(bounds, append=len(shingles)) > 0
            parity[~filled] = 0
            found = mix(parity + mix(np.arange(cells, dtype=np.uint64) + np.uint64(table << 32)))
            keys.append(found[filled] if filled.sum() > differ else found)
    return np.concatenate(keys) if keys else np.zeros(0, dtype=np.uint64)


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """A bit sketch in which each shingle flips one bit, so two sketches differ in at most as many bits as the sets in shingles.

    Its size is a power of two and at least that of the set. Half a sketch XORed with the other half is the sketch of half the size.
    """
    size = max(SKETCH_BITS, 1 << (len(shingles) - 1).bit_length())
    flips = np.bincount((shingles & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(flips.astype(np.uint8)).view(np.uint64)


def longs(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    flat = np.concatenate(arrays) if arrays else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(np.int64)))


def sketch(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Size, signature and cell keys of each text's set. Equal sets have equal signatures; that of an empty set is null."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = bands(percent, 1 << 40)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                sets = list(shingle_sets(part.column(1).to_pylist(), words))
                signs = [(s.sum(dtype=np.uint64).tobytes() + np.bitwise_xor.reduce(mix(s)).tobytes()) if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(signs, pa.binary()),
                     longs([cell_keys(s, percent, edges) for s in sets]),
                     longs([parity_bits(s) for s in sets])], ["id", "n_shingles", "signature", "keys", "bits"])

    return docs.mapInArrow(run, "id bigint, n_shingles bigint, signature binary, keys array<bigint>, bits array<bigint>")


def sets_of(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """Shingle sets of the texts whose ``id`` is in ``wanted``, and of a few more that the filter lets pass.

    The filter has a fixed size, so only texts that are needed are hashed again and none is shuffled.
    """
    bit = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    filled = wanted.select(F.shiftright(bit, 6).alias("at"), F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int")).alias("bits"))
    rows = filled.groupBy("at").agg(F.bit_or("bits").alias("bits")).toPandas()
    table = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    table[rows["at"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    sent = docs.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(2).to_numpy()
            needed = np.flatnonzero(sent.value[at >> 6] >> (at & 63) & 1)
            for start in range(0, len(needed), 1000):
                part = batch.take(pa.array(needed[start : start + 1000]))
                yield pa.RecordBatch.from_arrays([part.column(0), longs(list(shingle_sets(part.column(1).to_pylist(), words)))], ["id", "shingles"])

    return docs.select("id", "text", bit.alias("bit")).mapInArrow(run, "id bigint, shingles array<bigint>")


def verified(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sets are alike enough."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = written(sets_of(docs, ids, words), "shingles")
    of = lambda side: sets.select(F.col("id").alias(side), F.col("shingles").alias(f"s{side}"))
    shared = F.size(F.array_intersect("sa", "sb"))
    enough = 100 * shared >= percent * (F.size("sa") + F.size("sb") - shared)
    return pairs.join(of("a"), "a").join(of("b"), "b").where(enough).select("a", "b")


def may_link(percent: int) -> Column:
    """Whether sizes ``na, nb`` and bit sketches ``bits_a, bits_b`` of two sets leave room for enough similarity."""
    n, m, a, b = (F.col(c) for c in ("na", "nb", "bits_a", "bits_b"))

    def halved(bits: Column, other: Column) -> Column:  # similar sets have sketches of the same size or of twice the size
        half = F.size(other)
        folded = F.zip_with(F.slice(bits, F.lit(1), half), F.slice(bits, half + 1, half), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(bits) > half, folded).otherwise(bits)

    differ = F.aggregate(F.zip_with(halved(a, b), halved(b, a), lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, x: total + x)
    # the first words alone rule out most pairs, and much faster
    start = sum((F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(SKETCH_BITS // 64)), F.lit(0))
    few = lambda bits: bits * (100 + percent) <= (n + m) * (100 - percent)
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & ((F.size(a) != F.size(b)) | few(start)) & few(differ)


def link_similar(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row its ``key``, ``n_shingles`` and ``component_id``: the smallest key that links lead to.

    Two texts link when their distinct shingles of ``words`` words have a Jaccard similarity of at least
    ``percent`` hundredths. Null, blank and empty texts have no shingle and link with nothing.
    Keys are integers; rows with the same key should hold the same text.
    """
    if not 50 <= percent <= 100:
        raise ValueError("percent must lie between 50 and 100")
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sketches = sketch(docs, words, percent)
    known = written(sketches.select("id", "n_shingles", "signature"), "signatures")
    # equal sets are one from here on
    distinct = sketches.where("signature is not null").groupBy("signature").agg(
        F.min("id").alias("id"), F.any_value("n_shingles").alias("n"), F.any_value("keys").alias("keys"), F.any_value("bits").alias("bits"))
    single = written(distinct, "distinct-sets")
    # near copies share many keys, so a large group of them is spread over as many tasks
    members = F.count(F.lit(1)).over(Window.partitionBy("key"))
    shared = written(single.select("id", F.explode("keys").alias("key")).withColumn("members", members).where("members > 1"), "shared-cells")

    drawn = shared.groupBy("id").agg(F.sum("members").alias("drawn"))
    centre = shared.join(drawn, "id").groupBy("key").agg(F.max(F.struct("drawn", -F.col("id"))).alias("c"))
    pairs = shared.join(centre.select("key", (-F.col("c.col2")).alias("b")), "key").select(F.col("id").alias("a"), "b").where("a <> b")
    of = lambda side: single.select(F.col("id").alias(side), F.col("n").alias(f"n{side}"), F.col("bits").alias(f"bits_{side}"))
    tried = written(pairs.distinct().join(of("a"), "a").join(of("b"), "b").where(may_link(percent)).select("a", "b"), "pairs")
    links = written(verified(tried, docs, words, percent), "verified")
    found = components(links)

    placed = shared.join(found, "id", "left").select("key", "id", F.coalesce("component", "id").alias("component"))
    apart = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
    left = placed.join(apart, "key").select("key", F.col("id").alias("a"), F.col("component").alias("ca")).join(of("a"), "a")
    right = left.select("key", *(F.col(c).alias(d) for c, d in (("a", "b"), ("ca", "cb"), ("na", "nb"), ("bits_a", "bits_b"))))
    rest = left.join(right, "key").where((F.col("ca") < F.col("cb")) & may_link(percent)).select("a", "b").distinct()
    turned = tried.select(F.col("b").alias("a"), F.col("a").alias("b"))
    rest = written(rest.join(tried.union(turned), ["a", "b"], "left_anti"), "more-pairs")
    more = written(verified(rest, docs, words, percent), "more-verified")
    if not more.isEmpty():
        found = components(found.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more))

    merged = single.join(found, "id", "left").select("signature", F.coalesce("component", "id").alias("component"))
    return (known.join(merged, "signature", "left")
            .select(F.col("id").alias(key), "n_shingles", F.coalesce("component", "id").alias("component_id")))
