"""Byte-pair ids of texts, and texts from ids, by joining halves.

Token sequences form a monoid. To encode, halves are encoded on their own and
joined: only tokens near the boundary can change, so a window around it is merged
anew, and grows until the tokens next to it are stable. A sequence is the encoding of its bytes
exactly when each two neighbours in it are the encoding of theirs: merges happen in order of rank, then
place, and the first one across a border between tokens would also happen with these two alone. So
it is enough to look at the two borders of the window. To decode, the bytes of halves are concatenated.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What is encoded on its own: endings, and runs of letters, digits, signs or white space, with the space before them.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of a text that are split at once, and ids that are decoded at once.
LEAF = 1 << 14
#: Bytes that are merged at once.
SHORT = 8


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Tokens and their ids from a rank file: a token in base 64 and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


class BytePairs(dict):
    """Ids of the runs of a text as little-endian 32-bit integers, filled on demand; the first ``most`` are kept."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT, most: int = 400_000):
        super().__init__()
        self.ranks, self.most = ranks, most
        self.coded = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        token_of = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array([token_of.get(i) for i in range(max(token_of) + 1)], pa.binary())
        self.split = regex.compile(pattern).findall
        self.window = lru_cache(1 << 17)(self.merged)

    def merged(self, raw: bytes) -> tuple[bytes, ...]:
        """Tokens of a few bytes: the pair of lowest rank is merged, the first one of equals, until none is left."""
        ranks, end = self.ranks, [*range(1, len(raw) + 1), 0]
        before = [*range(-1, len(raw))]
        pairs = [(ranks[pair], i, i + 2) for i in range(len(raw) - 1) if (pair := raw[i : i + 2]) in ranks]
        heapify(pairs)
        while pairs:
            _, start, stop = heappop(pairs)
            middle = end[start]
            if not middle or end[middle] != stop:
                continue  # one of the two has been merged since
            end[start], end[middle] = stop, 0
            if stop < len(raw):
                before[stop] = start
                if (rank := ranks.get(raw[start : end[stop]])) is not None:
                    heappush(pairs, (rank, start, end[stop]))
            if start and (rank := ranks.get(raw[before[start] : stop])) is not None:
                heappush(pairs, (rank, before[start], stop))
        return tuple(raw[i:e] for i, e in enumerate(end) if e)

    def join(self, left: list[bytes], right: list[bytes]) -> list[bytes]:
        """The encoding of two neighbours from those of each."""
        i = j = 1
        while True:
            window = self.window(b"".join(left[-i:] + right[:j]))
            # a border is stable if its two tokens stay apart, and it was so before the join
            calm_left = i >= len(left) or window[0] == left[-i] or self.apart(left[-i - 1], window[0])
            calm_right = j >= len(right) or window[-1] == right[j - 1] or self.apart(window[-1], right[j])
            if calm_left and calm_right:
                return [*left[:-i], *window, *right[j:]]
            i, j = i if calm_left else 2 * i, j if calm_right else 2 * j

    def apart(self, a: bytes, b: bytes) -> bool:
        return self.window(a + b) == (a, b)

    def tree(self, raw: bytes) -> list[bytes]:
        """Tokens of ``raw``, from those of its halves."""
        if len(raw) <= SHORT:
            return [*self.window(raw)]
        half = 1 << (len(raw) - 1).bit_length() - 1
        return self.join(self.tree(raw[:half]), self.tree(raw[half:]))

    def __missing__(self, run: str) -> bytes:
        raw = run.encode("utf-8", "replace")
        tokens = [raw] if raw in self.ranks else self.tree(raw)
        ids = b"".join(map(self.coded.__getitem__, tokens))
        if len(self) < self.most and len(run) < 50:
            self[run] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a whole text. Halves of long texts meet where a letter is followed by a space, as no run holds both."""
        if len(text) > LEAF and (border := BORDER.search(text, len(text) // 2)):
            return self.encode(text[: border.start()]) + self.encode(text[border.start() :])
        return b"".join(map(self.__getitem__, self.split(text)))

    def decode(self, ids: pa.Array) -> bytes:
        """The bytes that ids stand for: those of each half, one after the other."""
        if len(ids) > LEAF:
            return self.decode(ids[: len(ids) // 2]) + self.decode(ids[len(ids) // 2 :])
        # the tokens lie next to each other in memory
        joined = self.tokens.take(ids).buffers()[2]
        return joined.to_pybytes() if joined else b""


BORDER = regex.compile(r"(?<=[A-Za-z]) ")
_CODECS: dict[int, BytePairs] = {}


def codec(lines: bytes) -> BytePairs:
    """The codec of a rank file; workers serve many tasks and keep what they know."""
    name = hash(lines)
    if name not in _CODECS:
        _CODECS[name] = BytePairs(read_ranks(lines))
    return _CODECS[name]


def sent(df: DataFrame, rank_file: str):
    with open(rank_file, "rb") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def encode_texts(docs: DataFrame, rank_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``ids`` (array of int) of every row.

    A null text is an empty one and has no ids. Names of special tokens are ordinary text; repeated rows
    and null keys are rows like any other. The driver reads the rank file and sends it along.
    """
    lines = sent(docs, rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = codec(lines.value).encode
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                found = [encode(t or "") for t in part.column(1).to_pylist()]
                offsets = np.cumsum([0, *(len(f) // 4 for f in found)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(found), "<i4")))
                yield pa.RecordBatch.from_arrays([part.column(0), ids], ["key", "ids"])

    key_type = docs.schema[key].dataType.simpleString()
    return docs.select(key, F.col(text).cast("string")).mapInArrow(run, f"key {key_type}, ids array<int>").withColumnRenamed("key", key)


def decode_ids(tokens: DataFrame, rank_file: str, ids: str = "ids") -> DataFrame:
    """All columns, and ``decoded``: the bytes that the ids stand for; null ids give none. A column of that name is replaced."""
    kept = [c for c in tokens.columns if c.lower() != "decoded"]
    lines = sent(tokens, rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = codec(lines.value).decode
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                found = pa.array([decode(i.values) if i.is_valid else b"" for i in part.column(0)], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns[1:], found], [*kept, "decoded"])

    schema = tokens.select(*kept, F.lit(b"").alias("decoded")).schema
    return tokens.select(F.col(ids).alias("ids_to_decode"), *kept).mapInArrow(run, schema)
