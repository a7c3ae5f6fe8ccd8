"""Stages of the corpus pipeline on small rows made up for the test."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline


def test_packed_sequences_hold_the_ids_of_every_copy(spark):
    from tokenizers import Tokenizer

    texts = [(1, "a few words " * 30), (1, "a few words " * 30), (1, "a few"), (None, "no id"), (None, "no id"), (2, None), (3, "long text " * 90)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = {}
    for row in corpus_pipeline.pack_sequences(spark, docs, "", capacity=64).collect():
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert len(ids) == sum(p["length"] for p in row["pieces"]) <= 64
        for p in row["pieces"]:
            found.setdefault((p["doc_id"], p["copy"]), {})[p["start"]] = ids[p["offset"] : p["offset"] + p["length"]]
    whole = [(doc_id, sum((ids for _, ids in sorted(pieces.items())), [])) for (doc_id, _), pieces in found.items()]
    assert sorted(whole, key=repr) == sorted(((i, [*tokenizer.encode(t or "").ids, 0]) for i, t in texts), key=repr)


def test_one_of_each_group_of_near_copies_stays_whatever_its_id(spark):
    common = " ".join(f"word{i}" for i in range(60))
    rows = [(5, common), (5, common), (4, common + " end"), (None, common), (None, "a text of its own without id"), (None, "another text that has no id"), (7, None), (7, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = [tuple(r) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    assert sorted(kept, key=repr) == sorted(rows[2:3] + rows[4:], key=repr)


def test_stages_keep_columns_named_like_their_own(spark, sf0001):
    own = {"_text": "a", "_row": "b", "row": "c", "found": "d", "size": "e", "taken": "f", "target": "g", "number": "h"}
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").withColumns({name: F.lit(value) for name, value in own.items()})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.schema.simpleString() == docs.schema.simpleString(), name
        assert kept.select(*own).distinct().collect() == [tuple(own.values())], name
