"""SimHash fingerprints and the search for close ones.

Every run of five words votes with the bits of its hash, once for each time it
occurs; a fingerprint holds the majority of each of the 64 bits. Fingerprints
within a Hamming radius ``r`` agree on at least ``b - r`` of ``b`` blocks, so a
table for each choice of ``b - r`` blocks, keyed by those blocks, has every such pair in one key.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LANES = 0x0000000100000001


def terms(text: Column, words: int) -> Column:
    """Hashes of each run of ``words`` lower-cased words; a shorter text is one run."""
    split = F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    hashed = lambda found: F.transform(F.sequence(F.lit(1), F.greatest(F.size(found) - words + 1, F.lit(1))),
                                       lambda i: F.xxhash64(F.slice(found, i, F.lit(words))))
    # an array of one, so that the text is split once and not for each run
    return F.get(F.transform(F.array(split), lambda found: F.when(F.size(found) > 0, hashed(found))), F.lit(0))


def fingerprints(texts: DataFrame, key: list[str], text: str = "text", words: int = 5) -> DataFrame:
    """One row for each distinct ``key`` with its ``fingerprint`` (long).

    Null, empty and blank texts have fingerprint 0. Rows that share a key vote together.
    The votes are summed in the task that reads a text, so only one row for each text is shuffled.
    """
    exploded = texts.select(*key, F.explode_outer(terms(F.col(text), words)).alias("_term"))
    # two 32-bit counters in each sum: bit k in the lower half, bit k + 32 in the upper
    votes = [F.sum(F.shiftrightunsigned("_term", k).bitwiseAND(F.lit(LANES))).alias(f"_v{k}") for k in range(32)]
    counted = exploded.groupBy(*key).agg(F.count("_term").alias("_n"), *votes)
    low = [F.when((F.col(f"_v{k}").bitwiseAND(F.lit(0xFFFFFFFF)) * 2) > F.col("_n"), F.lit(1 << k)).otherwise(F.lit(0).cast("long"))
           for k in range(32)]
    high = [F.when(F.shiftrightunsigned(f"_v{k}", 32) * 2 > F.col("_n"), F.shiftleft(F.lit(1).cast("long"), k + 32))
            .otherwise(F.lit(0).cast("long")) for k in range(32)]
    bits = low[0]
    for b in [*low[1:], *high]:
        bits = bits.bitwiseOR(b)
    return counted.select(*key, bits.alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of the 64 bits on which two fingerprints agree."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / 64


def block_keys(fingerprint: Column, radius: int, blocks: int) -> Column:
    """The key of a fingerprint in each of the permuted tables: the bits of the kept blocks and the table's number."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    keys = []
    for table, kept in enumerate(combinations(range(blocks), blocks - radius)):
        mask = sum(((1 << edges[i + 1]) - 1) ^ ((1 << edges[i]) - 1) for i in kept)
        signed = mask - (1 << 64) if mask >= 1 << 63 else mask
        keys.append(F.struct(F.lit(table).alias("table"), fingerprint.bitwiseAND(F.lit(signed)).alias("bits")))
    return F.array(*keys)


def close_fingerprints(queries: DataFrame, stored: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """Every distinct stored fingerprint within ``radius`` bits of each distinct queried one.

    Both inputs have a column ``fingerprint``; the result has ``fingerprint``, ``close`` and ``distance``.
    Equal fingerprints are searched once, so large groups of copies cost one row.
    """
    if not 0 <= radius < blocks <= 64:
        raise ValueError("radius must be below the number of blocks")
    side = lambda df, name: (df.select(F.col("fingerprint").alias(name)).where(F.col(name).isNotNull()).distinct()
                             .withColumn("key", F.explode(block_keys(F.col(name), radius, blocks))))
    pairs = side(queries, "fingerprint").join(side(stored, "close"), "key")
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("close")))
    return pairs.select("fingerprint", "close", distance.alias("distance")).where(F.col("distance") <= radius).distinct()
