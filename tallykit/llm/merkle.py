"""A Merkle manifest of a table: one hash for all rows, and a proof for each.

The rows of each group form a tree, and the roots of the groups another. Trees are
built in aligned blocks, subtrees of a fixed height. A builder takes the leaves of its block
in order and appends every node to the block's log when its last child is there, which is
postorder. Where a node lies in the log follows from the sizes of the subtrees before it, so the siblings
of a leaf are read from the log by their position. The roots of blocks are the leaves of the next blocks above.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallykit.llm.common import without, written

#: Children of a node.
ARITY = 8
#: Levels that one builder adds to its leaves.
HEIGHT = 4
#: Leaves of a full block.
BLOCK = ARITY**HEIGHT
#: The steps from a leaf to the root: digests of the siblings before and after the node at each level.
PROOF = "array<struct<before: string, after: string>>"


def leaf_digest(*columns: Column) -> Column:
    """Digest of a row: its values as text, each after its length in bytes and a colon; ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def parent(children: str) -> str:
    """Digest of a node, from the joined digests of its children."""
    return sha256(children.encode()).hexdigest()


def append_log(leaves: list[str], height: int) -> list[str]:
    """All nodes of a tree of ``height`` levels above its leaves, each as soon as it is complete."""
    log, waiting = [], [[] for _ in range(height + 1)]
    for i, node in enumerate(leaves, 1):
        log.append(node)
        waiting[0].append(node)
        level = 0
        while level < height and (len(waiting[level]) == ARITY or i == len(leaves)):
            log.append(parent("".join(waiting[level])))
            waiting[level].clear()
            level += 1
            waiting[level].append(log[-1])
    return log


def positions(leaves: int, height: int) -> list[np.ndarray]:
    """Where the nodes of each level lie in the log of a tree.

    A node is complete with the last leaf below it. Before it the log holds all nodes of its own and lower
    levels that are complete with this leaf, and those of higher levels that were so one leaf earlier.
    """
    spans, found = [ARITY**k for k in range(height + 1)], []
    for level, span in enumerate(spans):
        done = np.minimum(np.arange(span, leaves + span, span), leaves)
        found.append(sum(-(-done // s) for s in spans[: level + 1]) + sum((done - 1) // s for s in spans[level + 1 :]) - 1)
    return found


def sibling_steps(log: list[str], leaves: int, height: int) -> Iterator[list[tuple[str, str]]]:
    """For each leaf, the joined digests before and after its node in the run of siblings, level by level."""
    at = positions(leaves, height)
    levels = []
    for places in at[:height]:
        nodes = [log[p] for p in places.tolist()]
        runs = [nodes[i : i + ARITY] for i in range(0, len(nodes), ARITY)]
        levels.append([("".join(run[:i]), "".join(run[i + 1 :])) for run in runs for i in range(len(run))])
    for leaf in range(leaves):
        yield [level[leaf // ARITY**k] for k, level in enumerate(levels)]


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``place``, their rank from 0 in their ``tree`` by ``order``.

    Rows are sorted over the whole cluster, so a tree can hold any share of them. Equal rows take any order.
    """
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranged = written(ranged.withColumn("_id", F.monotonically_increasing_id()), "ordered")
    ranged = ranged.withColumn("_part", F.shiftright("_id", 33))
    earlier = Window.partitionBy("tree").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (ranged.groupBy("tree", "_part").agg(F.count(F.lit(1)).alias("n"), F.min("_id").alias("_first"))
              .select("tree", "_part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift")))
    return ranged.join(firsts, ["tree", "_part"]).withColumn("place", F.col("_id") + F.col("_shift")).drop("_id", "_part", "_shift")


def build_logs(nodes: DataFrame) -> list[DataFrame]:
    """Logs of all blocks over ``nodes`` (``tree, place, digest``), lowest blocks first; at last each tree has one block.

    Each log is a row: ``tree, block, digest`` of its root, ``leaves``, ``height`` and ``log``.
    """
    def build(group: pa.Table) -> pa.Table:
        group = group.sort_by("place")
        height = group["height"][0].as_py()
        log = append_log(group["digest"].to_pylist(), height)
        return pa.table({"tree": group["tree"][:1], "block": group["block"][:1], "digest": [log[-1]],
                         "leaves": pa.array([len(group)], pa.int32()), "height": group["height"][:1], "log": [log]})

    tiers = []
    while True:
        sizes = written(nodes.groupBy("tree").count(), "tree-sizes")
        height = sum(((F.col("count") > ARITY**k).cast("int") for k in range(HEIGHT)), F.lit(0))
        blocks = nodes.join(sizes, "tree").select("tree", F.floor(F.col("place") / BLOCK).alias("block"), "place", "digest", height.alias("height"))
        tiers.append(written(blocks.groupBy("tree", "block").applyInArrow(
            build, "tree string, block bigint, digest string, leaves int, height int, log array<string>"), "merkle-log"))
        if (sizes.agg(F.max("count")).first()[0] or 0) <= BLOCK:
            return tiers
        nodes = tiers[-1].select("tree", F.col("block").alias("place"), "digest")


def with_proofs(nodes: DataFrame, blocks: DataFrame) -> DataFrame:
    """``nodes`` (``tree, place, row``) with the ``top`` of their block and their ``proof``, continued by that of the block."""
    def extract(group: pa.Table, above: pa.Table) -> pa.Table:
        group, (block,) = group.sort_by("place"), above.to_pylist()
        proofs = [[{"before": b, "after": a} for b, a in steps] + block["proof"] for steps in sibling_steps(block["log"], block["leaves"], block["height"])]
        return pa.table({"tree": group["tree"], "place": group["place"], "row": group["row"],
                         "top": pa.array([block["top"]] * len(group), above.schema.field("top").type),
                         "proof": pa.array(proofs, above.schema.field("proof").type)})

    schema = StructType([*(nodes.schema[c] for c in ("tree", "place", "row")), *(blocks.schema[c] for c in ("top", "proof"))])
    keyed = nodes.select("tree", F.floor(F.col("place") / BLOCK).alias("block"), "place", "row")
    blocks = blocks.select("tree", "block", "leaves", "height", "log", "top", "proof")
    return keyed.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(extract, schema)


def prove(nodes: DataFrame, tiers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``nodes`` with ``top`` and the whole ``proof``; ``tops`` says for each ``tree`` what lies above its root."""
    above = tiers[-1].join(tops, "tree")
    for tier in reversed(tiers[:-1]):
        rows = tier.select("tree", F.col("block").alias("place"), F.struct("leaves", "height", "log").alias("row"))
        above = with_proofs(rows, above).select("tree", F.col("place").alias("block"), "row.*", "top", "proof")
    return with_proofs(nodes, above)


def prove_rows(rows: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to each row; ``leaf`` is its digest.

    The rows of each ``group`` form a tree by ascending ``order``, nulls first, ties by their digest. The roots of the groups
    form one more, by name as bytes, the null group first. Every run of up to 8 nodes, also of one, has a parent until one node is left.
    Repeated rows are leaves of their own; an empty table stays empty. Columns named like a result are replaced.
    """
    kept = without(rows, "subroot", "root", "proof")
    named = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = written(rows.select(named.alias("tree"), F.col(order).alias("order"), F.col(leaf).alias("digest"), F.struct(*kept).alias("row")), "leaves")
    leaves = written(numbered(leaves, ["order", "digest"]), "leaves")
    tiers = build_logs(leaves.select("tree", "place", "digest"))

    subroots = tiers[-1].select(F.lit("").alias("tree"), F.struct("tree", "digest").alias("row"), "digest", F.col("tree").alias("name"))
    subroots = written(numbered(subroots, ["name"]), "subroots")
    upper = build_logs(subroots.select("tree", "place", "digest"))
    root = upper[-1].select("tree", F.col("digest").alias("top"), F.from_json(F.lit("[]"), PROOF).alias("proof"))
    tops = prove(subroots, upper, root).select("row.tree", F.struct(F.col("row.digest").alias("subroot"), F.col("top").alias("root")).alias("top"), "proof")
    return prove(leaves, tiers, tops).select(*(F.col("row").getField(c).alias(c) for c in kept), "top.subroot", "top.root", "proof")


def proof_digest(proof: Column) -> Column:
    """Digest of all siblings of a proof, from left to right, lowest level first."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to; it is the true root only if the leaf is unchanged."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))
