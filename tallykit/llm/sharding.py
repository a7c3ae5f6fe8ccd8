"""A uniform shuffle of a table into shards of exact size.

The rows lie in hash cells. A communication matrix, drawn from the multivariate
hypergeometric distribution, says how many rows each cell sends to each shard,
which is how a uniformly random permutation would split them. Each cell is
permuted and cut by its row of the matrix; the shards are permuted again.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallykit.llm.common import constant, without, written


def draw_hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` items taken from ``good + bad`` are good, at any size.

    Inverts the distribution function over twelve standard deviations around
    the mode; what lies beyond is below double precision.
    """
    low, high = max(0, draws - bad), min(draws, good)
    if low == high:
        return low
    total = good + bad
    mode = (draws + 1) * (good + 1) // (total + 2)
    spread = math.sqrt(draws * (good / total) * (bad / total) * ((total - draws) / max(1, total - 1)))
    reach = int(12 * spread) + 12
    low, high = max(low, mode - reach), min(high, mode + reach)
    k = np.arange(low, high, dtype=np.float64)
    ratio = (good - k) * (draws - k) / ((k + 1) * (bad - draws + k + 1))
    weight = np.exp(np.concatenate(([0.0], np.cumsum(np.log(ratio)))) - np.log(ratio)[: mode - low].sum())
    steps = np.cumsum(weight)
    return low + int(np.searchsorted(steps, rng.random() * steps[-1], side="right"))


def communication_matrix(cells: list[int], shards: list[int], seed: int) -> list[list[int]]:
    """Row ``i`` splits the rows of cell ``i`` over the shards; columns sum to ``shards``."""
    rng, left, matrix = np.random.default_rng(seed), list(shards), []
    for rows in cells:
        line, rest = [], sum(left)
        for s, room in enumerate(left):
            rest -= room
            n = draw_hypergeometric(rng, room, rest, rows)
            line.append(n)
            left[s] -= n
            rows -= n
        matrix.append(line)
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int = 8, seed: int = 17) -> DataFrame:
    """Put every row into one of ``shards`` shards, in uniformly random order.

    Adds ``shard`` (int, from 0) and ``slot`` (long, gapless from 0 in each
    shard); columns of those names are replaced. Shard sizes differ by one row
    at most. The outcome depends only on the rows and the seed: nulls and
    repeated rows are rows like any other, and an empty table stays empty.

    There are about as many hash cells as rows in a cell, so both the matrix
    and the largest sort grow with the square root of the table.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    kept = without(rows, "shard", "slot")
    total = rows.count()
    n_cells = math.isqrt(total) + 1
    keyed = rows.select(F.struct(*kept).alias("row"), F.xxhash64(F.lit(seed), *kept).alias("key"))
    keyed = keyed.withColumn("cell", F.pmod("key", F.lit(n_cells)).cast("int"))

    found = {r["cell"]: r["count"] for r in keyed.groupBy("cell").count().collect()}
    sizes = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = communication_matrix([found.get(c, 0) for c in range(n_cells)], sizes, seed)
    ends = constant(np.cumsum(matrix, axis=1).tolist(), "array<array<bigint>>")

    in_cell = Window.partitionBy("cell").orderBy(F.xxhash64(F.lit(seed + 1), "key"), "key")
    dealt = (keyed.withColumn("place", F.row_number().over(in_cell))
             .withColumn("shard", F.size(F.filter(F.get(ends, F.col("cell")), lambda end: end < F.col("place"))))
             .withColumn("order", F.xxhash64(F.lit(seed + 2), "key"))
             .withColumn("block", F.pmod("order", F.lit(n_cells // shards + 1)).cast("int")))
    dealt = written(dealt.select("row", "key", "shard", "order", "block"), "shards")

    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (dealt.groupBy("shard", "block").count()
              .select("shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first")))
    in_block = Window.partitionBy("shard", "block").orderBy("order", "key")
    return (dealt.withColumn("place", F.row_number().over(in_block))
            .join(blocks, ["shard", "block"])
            .select(*(F.col("row").getField(c).alias(c) for c in kept), "shard",
                    (F.col("first") + F.col("place") - 1).alias("slot")))
