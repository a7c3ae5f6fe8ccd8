"""Nearest vectors by inner product, with lists to probe and early abandoning.

Vectors get one more component, which makes all of them equally long, so that the
largest inner product is the smallest distance. After a random rotation any
few components are a fair sample of a distance. Inside each probed list the components are
read in blocks: a candidate whose partial distance is too large for its query, by a test
on how far partial distances stray, is abandoned before the next block.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallykit.llm.common import written

#: Vectors and queries that meet in one task at most.
BLOCK = 4096


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, and not only zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


@dataclass
class Index:
    """What every task needs: the rotation, the longest norm, the centres of the lists, and a sample of vectors."""

    norm: float
    rotation: np.ndarray
    centres: np.ndarray
    sample: np.ndarray

    def stored(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(0, self.norm**2 - (vectors**2).sum(axis=1)))
        return (np.column_stack((vectors, rest)) @ self.rotation).astype(np.float32)

    def asked(self, vectors: np.ndarray) -> np.ndarray:
        """Queries are scaled to the same length, which doesn't change the order of their inner products."""
        scaled = vectors * (self.norm / np.linalg.norm(vectors, axis=1, keepdims=True))
        return (np.column_stack((scaled, np.zeros(len(scaled)))) @ self.rotation).astype(np.float32)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum(0, (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T)


def fit_index(vectors: DataFrame, lists: int, sample: int, seed: int, vector: str) -> Index:
    """Rotation and list centres from at most about ``sample`` vectors, chosen by a hash."""
    norms = vectors.agg(F.max(F.sqrt(F.aggregate(vector, F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))), F.count(F.lit(1))).first()
    share = min(1.0, sample / max(1, norms[1]))
    rows = vectors.where(F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1_000_000)) < share * 1_000_000).select(vector).toPandas()[vector]
    rng = np.random.default_rng(seed)
    known = np.array(rows.tolist(), dtype=np.float64).reshape(len(rows), -1)
    rotation = np.linalg.qr(rng.normal(size=(known.shape[1] + 1, known.shape[1] + 1)))[0]
    index = Index(float(norms[0]), rotation, np.zeros((0, 0)), np.zeros((0, 0)))
    points = index.stored(known)
    points = points[rng.permutation(len(points))]
    centres = points[:lists].copy()
    for _ in range(8):
        own = distances(points, centres).argmin(axis=1)
        size = np.bincount(own, minlength=len(centres))
        total = np.zeros_like(centres)
        np.add.at(total, own, points)
        centres[size > 0] = total[size > 0] / size[size > 0, None]
    index.centres, index.sample = centres, points[:BLOCK]
    return index


def steps(dims: int) -> list[int]:
    """How many components of a distance are known at each test."""
    return [*range(min(dims, 32), dims, 16), dims]


def limits_of(index: Index, asked: np.ndarray, enough: int, strictness: float) -> np.ndarray:
    """For each query the least limit at which more than ``enough`` sampled vectors pass all tests of ``scan``.

    Equal vectors pass or fail as one, so the distances alone could give a limit at which a large group of them is abandoned.
    """
    limits = np.full(len(asked), np.inf)
    if len(index.sample) > enough:
        dims = asked.shape[1]
        edges = steps(dims)
        for start in range(0, len(asked), 512):
            part, partial = asked[start : start + 512], 0.0
            needed = distances(part, index.sample)
            for begin, end in zip([0, *edges], edges[:-1], strict=False):
                partial = partial + distances(part[:, begin:end], index.sample[:, begin:end])
                needed = np.maximum(needed, partial * (dims / end / (1 + strictness / math.sqrt(end)) ** 2))
            limits[start : start + 512] = np.partition(needed, enough, axis=1)[:, enough]
    return limits


def scan(index: Index, ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, limits: np.ndarray,
         k: int, strictness: float) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The ``k`` best candidates of each query in one list: query ids, vector ids, inner products."""
    stored, asked = index.stored(vectors), index.asked(queries)
    dims = stored.shape[1]
    # vectors equal to the query are at a distance of nothing but rounding, which differs from one to the next
    limits = limits + 4 * dims * np.finfo(np.float32).eps * index.norm**2
    at_once = max(1, (1 << 22) // dims)
    edges = steps(dims)
    out = []
    for start in range(0, len(queries), 128):
        part = slice(start, start + 128)
        partial = distances(asked[part, : edges[0]], stored[:, : edges[0]])
        limit = limits[part]
        q, c = np.nonzero(partial * (dims / edges[0]) <= limit[:, None] * (1 + strictness / math.sqrt(edges[0])) ** 2)
        partial = partial[q, c]
        for begin, end in zip(edges, edges[1:], strict=False):
            partial = partial + ((stored[c, begin:end] - asked[start + q, begin:end]) ** 2).sum(axis=1)
            allowance = (1 + strictness / math.sqrt(end)) ** 2 if end < dims else 1 + 1e-5
            keep = partial * (dims / end) <= limit[q] * allowance
            q, c, partial = q[keep], c[keep], partial[keep]
        # in slices, as a large group of equal vectors leaves all pairs
        score = np.concatenate([np.einsum("ij,ij->i", queries[start + q[i : i + at_once]], vectors[c[i : i + at_once]])
                                for i in range(0, max(1, len(q)), at_once)])
        keep = ids[c] != query_ids[start + q]
        q, c, score = q[keep], c[keep], score[keep]
        order = np.lexsort((ids[c], -score, q))
        q, c, score = q[order], c[order], score[order]
        keep = np.arange(len(q)) - np.searchsorted(q, q) < k
        out.append((query_ids[start + q[keep]], ids[c[keep]], score[keep]))
    return out


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, probe: float = 0.7, sample: int = 20_000, strictness: float = 2.1,
            seed: int = 17, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each query vector its ``k`` nearest others: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    Nearness is the inner product in double precision; ties go to the smaller id. Each query probes
    the share ``probe`` of the lists, nearest first. Vectors that are null or zero, or hold null or
    non-finite components, take no part, nor do those whose length isn't the most common one.
    """
    spark = vectors.sparkSession
    whole = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v"), is_query.alias("asks")).where(usable(F.col("v")))
    sizes = whole.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    result = "query_id bigint, vec_id bigint, score double"
    if sizes is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    whole = whole.where(F.size("v") == sizes["n"])
    index = fit_index(whole, min(4096, math.isqrt(sizes["count"]) // 4 + 1), sample, seed, "v")
    sent = spark.sparkContext.broadcast(index)

    def place(batches):
        for batch in batches:
            if batch.num_rows:
                own = distances(sent.value.stored(matrix(pa.chunked_array([batch.column(1)]))), sent.value.centres).argmin(axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own, pa.int32())], ["id", "v", "asks", "list"])

    element = whole.schema["v"].dataType.simpleString()
    placed = written(whole.mapInArrow(place, f"id bigint, v {element}, asks boolean, list int"), "lists")
    held = np.zeros(len(index.centres), dtype=np.int64)
    for row in placed.groupBy("list").count().collect():
        held[row["list"]] = row["count"]

    # so many sampled vectors are as close as about 3 k of all, with a margin for chance; that leaves k in the probed lists
    expected = 3 * k * len(index.sample) / max(1, held.sum())
    enough = math.ceil(expected + 3 * math.sqrt(expected)) + 3

    def ask(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            asked = sent.value.asked(matrix(pa.chunked_array([batch.column(1)])))
            order = distances(asked, sent.value.centres).argsort(axis=1, kind="stable")
            before = np.cumsum(held[order], axis=1) - held[order]
            # at least the share to probe, and on until enough candidates are met
            chosen = (np.arange(order.shape[1]) < math.ceil(probe * order.shape[1])) | (before <= k)
            limit = limits_of(sent.value, asked, enough, strictness)
            lists = pa.array([order[i][chosen[i]].astype(np.int32) for i in range(len(order))], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(limit), lists], ["id", "v", "limit", "lists"])

    queries = placed.where("asks").select("id", "v").mapInArrow(ask, f"id bigint, v {element}, limit double, lists array<int>")
    queries = queries.select("id", "v", "limit", F.explode("lists").alias("list"))
    # a list may hold a third of all vectors, so lists and their queries are cut into blocks that meet pairwise
    n_asks = placed.where("asks").count()
    blocks = F.get(F.array(*(F.lit(int(n) // BLOCK + 1) for n in held)), F.col("list"))
    rounds = n_asks // BLOCK + 1
    left = placed.select("id", "v", "list", F.pmod(F.xxhash64("id"), blocks).cast("int").alias("block"), F.explode(F.sequence(F.lit(0), F.lit(rounds - 1))).alias("round"))
    right = queries.select("id", "v", "limit", "list", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"),
                           F.pmod(F.xxhash64("id"), F.lit(rounds)).cast("int").alias("round"))

    def meet(stored: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if stored.num_rows and asked.num_rows:
            found = scan(sent.value, stored["id"].to_numpy(), matrix(stored["v"]), asked["id"].to_numpy(), matrix(asked["v"]),
                         asked["limit"].to_numpy(), k, strictness)
        columns = [np.concatenate([f[i] for f in found]) if found else np.zeros(0) for i in range(3)]
        return pa.table([pa.array(c).cast(t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)], ["query_id", "vec_id", "score"])

    cell = ["list", "block", "round"]
    found = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(meet, result)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
