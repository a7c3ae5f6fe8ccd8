"""Byte pairs by halves against the tiktoken library."""

from __future__ import annotations

from array import array
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallykit.llm import jobs
from tallykit.llm.bytepairs import SPLIT, BytePairs, decode_ids, encode_texts, read_ranks


def ranks() -> dict[bytes, int]:
    with open(jobs.tokenizer_file("byte_bpe_multi_50k.tiktoken"), "rb") as f:
        return read_ranks(f.read())


@pytest.fixture(scope="module")
def library():
    import tiktoken

    return tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks(), special_tokens={})


@pytest.fixture(scope="module")
def pairs():
    return BytePairs(ranks())


@settings(max_examples=400, deadline=None)
@given(text=st.one_of(st.text(), st.text("ab"), st.text("the ing\n\t 's1"), st.text("日本語é")))
def test_ids_are_those_of_the_library(library, pairs, text):
    ids = array("I", pairs.encode(text)).tolist()
    assert ids == library.encode_ordinary(text)
    assert pairs.decode(pa.array(ids, pa.int32())) == text.encode()


def test_long_texts_and_long_runs(library, pairs):
    for text in ["a" * 50_001, "ab" * 20_000 + "c", "é" * 30_001, "Some words, and 12 more.\n" * 5_000]:
        ids = array("I", pairs.encode(text)).tolist()
        assert ids == library.encode_ordinary(text)
        assert pairs.decode(pa.array(ids, pa.int32())) == text.encode()


def test_every_document_goes_there_and_back(spark, odd, library):
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    want = []
    for doc_id, text in docs:
        ids = library.encode_ordinary(text or "")
        want.append((doc_id, len(ids), sha256(",".join(map(str, ids)).encode()).hexdigest(), sha256((text or "").encode()).hexdigest()))
    assert sorted(map(tuple, jobs.round_trip_tokens(spark, odd).collect())) == sorted(want)


def test_odd_rows(spark, library):
    file = jobs.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    rows = [(1, "a b"), (1, "a b"), (None, None), (2, ""), (None, "<|endoftext|>")]
    docs = spark.createDataFrame([(*r, "mine") for r in rows], "doc_id int, text string, ids string")
    found = encode_texts(docs, file)
    back = decode_ids(found, file)
    assert back.columns == ["doc_id", "ids", "decoded"]
    assert sorted(((r[0], r[1], bytes(r[2]).decode()) for r in back.collect()), key=repr) == sorted(
        ((i, library.encode_ordinary(t or ""), t or "") for i, t in rows), key=repr)
    assert decode_ids(encode_texts(docs.where("false"), file), file).collect() == []
