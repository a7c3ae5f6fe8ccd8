"""Mix sources to target weights.

The words of each source lie in equal blocks. Sainte-Lague apportionment gives
the blocks of the mix to the sources with the highest quotients ``w / (2k + 1)``,
then splits the blocks of each source over its shards the same way, so that
every shard has an integer quota. Inside a shard the documents lie in seeded
random order and the quota takes the blocks from the start, going round again
when it is larger than the shard.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallykit.llm.common import WORD, small_table, without, written


def count_words(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: list[int], weights: list[float], total: float, repeats: int) -> list[float]:
    """Shares of ``total`` by weight, none above ``repeats`` times its size.

    What a full source can't take goes to the others by weight.
    """
    result, open_ = [0.0] * len(sizes), [i for i, w in enumerate(weights) if w > 0]
    while open_:
        rest, weight = total - sum(result), sum(weights[i] for i in open_)
        full = [i for i in open_ if rest * weights[i] / weight > repeats * sizes[i]]
        if not full:
            for i in open_:
                result[i] = rest * weights[i] / weight
            break
        for i in full:
            result[i] = float(repeats * sizes[i])
        open_ = [i for i in open_ if i not in full]
    return result


def apportion(parties: DataFrame, group: list[str], party: str, weight: str, seats: str) -> DataFrame:
    """Sainte-Lague: share ``seats`` among the parties of each group by highest quotients.

    Adds ``won``. Seats that are certain at a slightly larger divisor are given
    at once, at most one for each party of the group is left to the ranking, so the
    work doesn't grow with the number of seats. Ties go to the smaller party.
    """
    whole = Window.partitionBy(*group)
    certain = (parties.withColumn("_n", F.count(F.lit(1)).over(whole))
               .withColumn("_share", F.coalesce(F.try_divide(F.col(weight), F.sum(weight).over(whole)), F.lit(0.0)))
               .withColumn("_sure", F.floor(F.col("_share") * F.greatest(F.col(seats) - F.col("_n") / 2, F.lit(0)) + 0.5)))
    certain = certain.withColumn("_open", F.col(seats) - F.sum("_sure").over(whole))
    more = F.sequence(F.lit(1), F.ceil(F.col("_share") * F.col("_n")).cast("int") + 1)
    best = Window.partitionBy(*group).orderBy(F.desc("_quotient"), party)
    ranked = (certain.withColumn("_k", F.explode(more))
              .withColumn("_quotient", F.col("_share") / (2 * (F.col("_sure") + F.col("_k")) - 1))
              .withColumn("_rank", F.row_number().over(best)))
    won = F.first("_sure") + F.count_if((F.col("_rank") <= F.col("_open")) & (F.col("_quotient") > 0))
    return ranked.groupBy(*group, party).agg(
        *(F.first(c).alias(c) for c in parties.columns if c not in {*group, party}), won.alias("won"))


def mix_sources(docs: DataFrame, weights: list[tuple[str | None, float]], share: float = 1.5, repeats: int = 2,
                size: str = "size", source: str = "source", block_words: int = 32, seed: int = 17) -> DataFrame:
    """Say how many words of each document a mix of ``share`` times all words takes.

    ``weights`` lists the sources (null is one too); a source that isn't listed
    weighs 0. Column ``size`` holds the words of a document. Adds ``source_size``, ``target`` (its source's
    words in the mix) and ``taken``: the words that the mix takes of the document, repeats counted, at
    most ``repeats`` times its size. Only one document in each shard is taken in part.
    Empty documents give 0. Reruns over the same rows agree; columns of those names are replaced.
    """
    spark = docs.sparkSession
    kept = without(docs, "source_size", "target", "taken")
    named = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    shards = math.isqrt(docs.count()) // 8 + 1
    rows = docs.select(F.struct(*kept).alias("row"), F.col(size).cast("long").alias("words"), named.alias("party"),
                       F.xxhash64(F.lit(seed), *kept).alias("order"))
    rows = rows.withColumn("shard", F.pmod("order", F.lit(shards)).cast("int"))
    cells = written(rows.groupBy("party", "shard").agg(F.sum("words").alias("cell_words")), "mix-cells")

    weight_of = {"" if name is None else f"={name}": w for name, w in weights}
    sizes = {r["party"]: r["n"] or 0 for r in cells.groupBy("party").agg(F.sum("cell_words").alias("n")).collect()}
    names = sorted(sizes)
    goal = targets([sizes[n] for n in names], [weight_of.get(n, 0) for n in names], share * sum(sizes.values()), repeats)
    blocks = round(sum(goal) / block_words)
    wanted = small_table(spark, [{"party": n, "source_size": sizes[n], "target": t, "blocks": blocks}
                                 for n, t in zip(names, goal, strict=True)],
                         "party string, source_size bigint, target double, blocks bigint")
    by_source = apportion(wanted, [], "party", "target", "blocks").withColumnRenamed("won", "source_blocks")
    quotas = apportion(cells.join(by_source.drop("blocks"), "party"),
                       ["party"], "shard", "cell_words", "source_blocks")
    quotas = quotas.select("party", "shard", "cell_words", "source_size", "target",
                           F.least(F.col("won") * block_words, F.col("cell_words") * repeats).alias("quota"))

    earlier = Window.partitionBy("party", "shard").orderBy("order").rowsBetween(Window.unboundedPreceding, -1)
    rounds = F.coalesce(F.try_divide(F.col("quota"), F.col("cell_words")), F.lit(0)).cast("long")
    rest = F.col("quota") - rounds * F.col("cell_words")
    part = F.greatest(F.lit(0), F.least(F.col("words"), rest - F.col("before")))
    return (rows.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
            .join(quotas, ["party", "shard"])
            .select(*(F.col("row").getField(c).alias(c) for c in kept), "source_size", "target",
                    (rounds * F.col("words") + part).alias("taken")))


def take_words(mixed: DataFrame, text: str = "text", size: str = "size") -> DataFrame:
    """The mix itself: each document as often as it was taken, the last copy cut after its taken words."""
    copies = F.ceil(F.try_divide(F.col("taken"), F.col(size))).cast("int")
    left = F.col("taken") - (F.col("_copy") - 1) * F.col(size)
    words = F.regexp_extract_all(F.col(text), F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    cut = F.when(left >= F.col(size), F.col(text)).otherwise(F.array_join(F.slice(words, F.lit(1), left.cast("int")), ""))
    rows = mixed.where(F.col("taken") > 0).withColumn("_copy", F.explode(F.sequence(F.lit(1), copies)))
    return rows.withColumn(text, cut).drop("_copy")
