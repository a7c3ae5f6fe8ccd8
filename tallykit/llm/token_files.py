"""Files of token ids in a byte-aligned variable-length code.

Ids are replaced by their rank by frequency, so common tokens take one byte. The
number of bytes of each token, less one, is two bits of a separate control stream,
four tokens to a byte; readers look these bytes up in a table and decode whole arrays at once.

The container is Parquet with a row for each document, since any store that Spark
writes to can hold it: ``key``, ``n_tokens``, ``control``, ``data`` and ``place``, in ascending
order of key within a file and from file to file. ``ranks`` beside it lists the vocabulary by rank.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallykit.llm.common import written

#: Bytes of the four tokens that each control byte describes.
SIZES = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3).astype(np.uint8) + 1


def encode(values: np.ndarray, sizes: np.ndarray) -> tuple[list[bytes], list[bytes]]:
    """Control and data bytes of each of several sequences of unsigned 32-bit values, which lie one after the other.

    A sequence is padded with zeros to a multiple of four.
    """
    room = -(-sizes // 4) * 4
    first = np.cumsum(room) - room
    padded = np.zeros(int(room.sum()), dtype="<u4")
    padded[np.arange(len(values)) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)] = values
    extra = (padded > 0xFF).astype(np.uint8)
    for limit in (0xFFFF, 0xFFFFFF):
        if padded.max(initial=0) > limit:
            extra += padded > limit
    control = (extra.reshape(-1, 4) << np.arange(0, 8, 2, dtype=np.uint8)).sum(axis=1, dtype=np.uint8).tobytes()
    data = padded.view(np.uint8).reshape(-1, 4)[np.arange(4, dtype=np.uint8) <= extra[:, None]].tobytes()
    ends = np.concatenate(([0], np.cumsum(extra, dtype=np.int64) + np.arange(1, len(extra) + 1)))[np.append(first, len(padded))].tolist()
    marks = np.append(first, len(padded)) // 4
    return ([control[a:b] for a, b in zip(marks, marks[1:], strict=False)], [data[a:b] for a, b in zip(ends, ends[1:], strict=False)])


def values_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a binary column in a row, without copying, and how many each entry has."""
    offsets = np.frombuffer(column.buffers()[1], "<i4")[column.offset : column.offset + len(column) + 1]
    if not len(column) or offsets[0] == offsets[-1]:
        return np.zeros(0, "<u4"), np.zeros(len(column), dtype=np.int64)
    return np.frombuffer(column.buffers()[2], "<u4", (offsets[-1] - offsets[0]) // 4, offsets[0]), np.diff(offsets).astype(np.int64) // 4


def decode(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The first ``n`` values of a pair of streams."""
    sizes = SIZES[np.frombuffer(control, np.uint8)].ravel()
    out = np.zeros((len(sizes), 4), dtype=np.uint8)
    out[np.arange(4) < sizes[:, None]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").ravel()[:n]


def count_ids(tokens: DataFrame) -> DataFrame:
    """How often each id occurs; every task sends one row for each id at most."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            found = np.bincount(values_of(batch.column(0))[0])
            total = np.pad(total, (0, max(0, len(found) - len(total))))
            total[: len(found)] += found
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["id", "n"])

    return tokens.select("ids").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))


def write_token_files(tokens: DataFrame, path: str, key: str = "doc_id") -> None:
    """Write documents, given by ``key`` and ``ids`` (binary, little-endian 32-bit), to a new folder.

    Documents without ids keep their row. Null keys come first; documents that share a key lie side by side.
    """
    spark = tokens.sparkSession
    tokens = written(tokens.select(key, "ids"), "token-ids")
    counts = count_ids(tokens).orderBy(F.desc("n"), "id").select("id").toPandas()["id"]  # the vocabulary at most
    by_rank = counts.to_numpy(np.int64)
    rank = np.zeros(int(by_rank.max(initial=-1)) + 1, dtype="<u4")
    rank[by_rank] = np.arange(len(by_rank))
    sent = spark.sparkContext.broadcast(rank)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                ids, sizes = values_of(part.column(1))
                streams = (pa.array(s, pa.binary()) for s in encode(sent.value[ids], sizes))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes), *streams], ["key", "n_tokens", "control", "data"])

    kind = tokens.schema[key].dataType.simpleString()
    coded = tokens.mapInArrow(code, f"key {kind}, n_tokens bigint, control binary, data binary")
    # ids of rows ascend within a partition and from one partition to the next
    (coded.repartitionByRange("key").sortWithinPartitions("key").withColumn("place", F.monotonically_increasing_id())
     .write.option("compression", "zstd").parquet(f"{path}/tokens"))
    spark.createDataFrame([(by_rank.tolist(),)], "ids array<bigint>").write.parquet(f"{path}/ranks")


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """The documents of a folder with ``key``, ``n_tokens`` and ``ids``; ``place`` is unique and ascends with the order."""
    sent = spark.sparkContext.broadcast(np.array(spark.read.parquet(f"{path}/ranks").first()["ids"], dtype="<u4"))

    def ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, control, data = (batch.column(i).to_pylist() for i in (2, 3, 4))
            found = [sent.value[decode(c, d, m)].tobytes() for c, d, m in zip(control, data, n, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(found, pa.binary())], ["place", "key", "n_tokens", "ids"])

    stored = spark.read.parquet(f"{path}/tokens").select("place", "key", "n_tokens", "control", "data")
    kind = stored.schema["key"].dataType.simpleString()
    return stored.mapInArrow(ids, f"place bigint, key {kind}, n_tokens bigint, ids binary").withColumnRenamed("key", key)


def token_starts(spark: SparkSession, path: str) -> DataFrame:
    """For each ``place`` of a folder its ``start``: the ids of all documents before it."""
    sizes = spark.read.parquet(f"{path}/tokens").select("place", "n_tokens", F.shiftright("place", 33).alias("file"))
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    files = sizes.groupBy("file").agg(F.sum("n_tokens").alias("n"))
    files = files.select("file", F.coalesce(F.sum("n").over(before(Window.orderBy("file"))), F.lit(0)).alias("first"))
    within = F.coalesce(F.sum("n_tokens").over(before(Window.partitionBy("file").orderBy("place"))), F.lit(0))
    return sizes.withColumn("within", within).join(files, "file").select("place", (F.col("first") + F.col("within")).alias("start"))
