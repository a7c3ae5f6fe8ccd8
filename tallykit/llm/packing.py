"""Pack pieces of token sequences into as few sequences of a fixed size as possible.

Only the number of pieces of each length matters for the plan, and there are at
most as many lengths as the size of a sequence. So the driver plans on that
histogram: for the longest piece it looks up one, two or three lengths whose
sum is exactly the gap, as far as pieces of these lengths are left, and takes
the best fit where no such sum exists. Each pattern is used as often as its
pieces last. Pieces then find their place by their number among those of their length,
which the task that writes them counts, so they aren't shuffled for it.
"""

from __future__ import annotations

import math
import random
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tallykit.llm.common import small_table, without, written


def cut_documents(tokens: DataFrame, capacity: int, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """Pieces of at most ``capacity`` tokens; only longer documents are cut.

    ``ids`` holds little-endian 32-bit integers. The rest of a long document is its first piece and
    all others are full. Adds ``piece``, ``start`` and ``length``.
    """
    total = (F.octet_length(ids) / 4).cast("long")
    first = (total - 1) % capacity + 1
    pieces = tokens.where(total > 0).select(key, ids, total.alias("_n"), first.alias("_first"), F.explode(
        F.sequence(F.lit(0), F.ceil(total / capacity).cast("int") - 1)).alias("piece"))
    start = F.when(F.col("piece") == 0, F.lit(0)).otherwise(F.col("_first") + (F.col("piece") - 1) * F.lit(capacity)).cast("long")
    length = F.when(F.col("piece") == 0, F.col("_first")).otherwise(F.lit(capacity)).cast("long")
    return (pieces.withColumn("start", start).withColumn("length", length)
            .select(key, "piece", "start", "length",
                    F.substring(ids, (F.col("start") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int")).alias(ids)))


def exact_fill(free: np.ndarray, gap: int) -> tuple[int, ...]:
    """One, two or three lengths that are left and sum to ``gap``; empty if there are none.

    Of several pairs the one with most pieces left is taken.
    """
    if free[gap]:
        return (gap,)

    def pair(left: np.ndarray, total: int) -> tuple[int, ...]:
        long = np.arange((total + 1) // 2, total)
        if not len(long):
            return ()
        lasting = np.minimum(left[long], left[total - long])
        if total % 2 == 0:
            lasting[0] = left[total // 2] // 2
        best = int(lasting.argmax())
        return (int(long[best]), int(total - long[best])) if lasting[best] else ()

    if found := pair(free, gap):
        return found
    present = np.flatnonzero(free[: gap - 1])
    for longest in present[present * 3 >= gap][::-1].tolist():
        free[longest] -= 1
        found = pair(free, gap - longest)
        free[longest] += 1
        if found:
            return (longest, *found)
    return ()


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Patterns of lengths and how often each is used, for ``counts`` pieces of each length."""
    free = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        free[length] = n
    patterns = []
    while len(present := np.flatnonzero(free)):
        pattern, gap = [], capacity
        fill: tuple[int, ...] = (int(present[-1]),)
        while fill:
            for length in fill:
                pattern.append(length)
                free[length] -= 1
                gap -= length
            if not gap:
                break
            fitting = np.flatnonzero(free[: gap + 1])
            fill = exact_fill(free, gap) or tuple(fitting[-1:].tolist())
        used = Counter(pattern)
        more = min(int(free[length]) // n for length, n in used.items())
        for length, n in used.items():
            free[length] -= more * n
        patterns.append((pattern, more + 1))
    return patterns


@F.arrow_udf(LongType())
def count_lengths(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """How many rows of the same length the task had before each row."""
    before = np.zeros(0, dtype=np.int64)
    for batch in batches:
        lengths = batch.to_numpy(zero_copy_only=False)
        order = np.argsort(lengths, kind="stable")
        found, first, counts = np.unique(lengths[order], return_index=True, return_counts=True)
        before = np.pad(before, (0, max(0, int(found.max(initial=0)) + 1 - len(before))))
        numbers = np.empty(len(lengths), dtype=np.int64)
        numbers[order] = np.arange(len(lengths)) + np.repeat(before[found] - first, counts)
        before[found] += counts
        yield pa.array(numbers)


def stride(n: int, seed: int) -> int:
    """A number without a common divisor with ``n``: its multiples modulo ``n`` are all numbers below ``n``, in another order."""
    numbers = random.Random(seed)
    while math.gcd(found := numbers.randint(1, n), n) > 1:
        pass
    return found


def pack(pieces: DataFrame, capacity: int, length: str = "length", seed: int = 17) -> DataFrame:
    """Place every piece in a sequence of at most ``capacity`` tokens.

    Adds ``sequence_id`` and ``offset`` (long); places in a sequence are gapless from 0.
    Lengths must lie between 1 and ``capacity``; an empty table stays empty. Equal pieces and null
    columns are pieces like any other. ``seed`` decides which pieces of a length come together with which of another.
    """
    kept = without(pieces, "sequence_id", "offset")
    size = F.col(length).cast("int")
    valid = F.when(size.between(1, capacity), size).otherwise(F.lit(0))
    rows = written(pieces.select(F.struct(*kept).alias("row"), valid.alias("length"), F.spark_partition_id().alias("part"),
                                 count_lengths(valid).alias("number")), "pieces")
    counts = {r["length"]: r["count"] for r in rows.groupBy("length").count().collect()}
    if 0 in counts:
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")

    strides = {size: stride(n, seed + size) for size, n in counts.items()}
    slots, ranked, sequence = [], Counter(), 0
    for pattern, times in plan_sequences(counts, capacity):
        offset = 0
        for size, n in Counter(pattern).items():
            slots.append({"length": size, "count": counts[size], "stride": strides[size],
                          "rank": ranked[size], "each": n, "sequence": sequence, "offset": offset})
            ranked[size] += n * times
            offset += n * size
        sequence += times
    # a bounded table: the patterns of at most ``capacity`` lengths, one row for each length
    plan = small_table(rows.sparkSession, slots, "length int, count bigint, stride bigint, rank bigint, each int, sequence bigint, offset bigint")
    plan = plan.groupBy("length", "count", "stride").agg(F.array_sort(F.collect_list(F.struct("rank", "each", "sequence", "offset"))).alias("slots"))

    # how many pieces of each length the tasks before had: one row for each task, with at most ``capacity`` numbers
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (rows.groupBy("part", "length").count().select("part", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first"))
              .groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("length", "first"))).alias("firsts")))
    placed = (rows.join(F.broadcast(firsts), "part").join(F.broadcast(plan), "length")
              .withColumn("rank", (F.element_at("firsts", F.col("length")) + F.col("number")) * F.col("stride") % F.col("count"))
              .withColumn("slot", F.element_at(F.filter("slots", lambda s: s["rank"] <= F.col("rank")), -1))
              .withColumn("rank", F.col("rank") - F.col("slot.rank")))
    return placed.select(
        *(F.col("row").getField(c).alias(c) for c in kept),
        (F.col("slot.sequence") + F.floor(F.col("rank") / F.col("slot.each"))).cast("long").alias("sequence_id"),
        (F.col("slot.offset") + F.col("rank") % F.col("slot.each") * F.col("length")).cast("long").alias("offset"))


def join_pieces(placed: DataFrame, ids: str = "ids") -> DataFrame:
    """The packed sequences: ``sequence_id``, its token ids, and ``pieces``, which lists what it holds by ``offset``.

    Takes the result of ``pack`` with the token ids of each piece in ``ids``; all its other columns are fields of ``pieces``.
    """
    about = without(placed, "sequence_id", "offset", ids)
    held = placed.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", F.struct(*about).alias("of"), F.col(ids).alias("ids"))),
                                                          lambda a, b: (a["offset"] - b["offset"]).cast("int")).alias("held"))
    joined = F.aggregate("held", F.lit(b""), lambda so_far, piece: F.concat(so_far, piece["ids"]))
    pieces = F.transform("held", lambda piece: F.struct(piece["offset"].alias("offset"), *(piece["of"][c].alias(c) for c in about)))
    return held.select("sequence_id", joined.alias(ids), pieces.alias("pieces"))
