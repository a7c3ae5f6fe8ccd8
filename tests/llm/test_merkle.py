"""The Merkle manifest against trees built plainly in Python."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pytest

from tallykit.llm import jobs, merkle

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def plain_leaf(*values) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root, and for each leaf what stands before and after it at each level."""
    steps, owners, nodes = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(nodes) > 1:
        above, above_owners = [], []
        for start in range(0, len(nodes), 8):
            run = nodes[start : start + 8]
            for i in range(len(run)):
                for leaf in owners[start + i]:
                    steps[leaf].append(("".join(run[:i]), "".join(run[i + 1 :])))
            above.append(digest("".join(run)))
            above_owners.append(sum(owners[start : start + 8], []))
        nodes, owners = above, above_owners
    return nodes[0], steps


def plain_manifest(rows: list[tuple]) -> dict:
    """``(group, order, leaf)`` rows as ``(leaf, subroot, root, proof)`` by order."""
    groups = {}
    for group, order, leaf in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1])):
        groups.setdefault(group, []).append((order, leaf))
    trees = {g: plain_tree([leaf for _, leaf in found]) for g, found in groups.items()}
    root, upper = plain_tree([subroot for subroot, _ in trees.values()])
    return {order: (leaf, trees[g][0], root, steps + above)
            for (g, found), above in zip(groups.items(), upper, strict=True)
            for (order, leaf), steps in zip(found, trees[g][1], strict=True)}


@pytest.mark.parametrize("leaves", [1, 2, 7, 8, 9, 64, 65, 511, 513, 700])
def test_nodes_lie_where_the_sizes_of_subtrees_say(leaves):
    height = sum(leaves > 8**k for k in range(4))
    names = [digest(str(i)) for i in range(leaves)]
    log = merkle.append_log(names, height)
    root, steps = plain_tree(names)
    assert log[-1] == root
    assert sorted(p for level in merkle.positions(leaves, height) for p in level.tolist()) == list(range(len(log)))
    assert list(merkle.sibling_steps(log, leaves, height)) == steps


def test_every_document_is_proven(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "source", "lang", "n_chars", "text").collect()
    want = plain_manifest([(d["lang"], d["doc_id"], plain_leaf(*d)) for d in docs])
    found = {r["doc_id"]: r for r in jobs.prove_documents(spark, odd).collect()}
    assert len(found) == len(docs)
    for doc in docs:
        leaf, subroot, root, steps = want[doc["doc_id"]]
        arrived = leaf
        if zlib.crc32(str(doc["doc_id"]).encode()) % 3 == 0 and doc["text"] is not None:
            arrived = plain_leaf(*doc[:4], doc["text"].translate(LOWER))
        for before, after in steps:
            arrived = digest(before + arrived + after)
        proof = digest("".join(b + a for b, a in steps))
        assert tuple(found[doc["doc_id"]]) == (doc["doc_id"], leaf, subroot, root, proof, arrived, arrived == root)


def test_trees_of_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(merkle, "HEIGHT", 1)
    monkeypatch.setattr(merkle, "BLOCK", 8)
    rows = [("a" if i % 40 else None if i else "é", i, digest(str(i))) for i in range(600)]
    # columns that are named like results and like helpers
    table = spark.createDataFrame([(*r, "old", 1) for r in rows], "lang string, id int, leaf string, root string, place int")
    found = merkle.prove_rows(table, group="lang", order="id").collect()
    got = {r["id"]: (r["leaf"], r["subroot"], r["root"], [tuple(s) for s in r["proof"]]) for r in found}
    assert got == plain_manifest(rows)
    assert {r["place"] for r in found} == {1}


def test_null_and_repeated_rows_and_an_empty_table(spark):
    rows = [(None, None, digest("a")), (None, None, digest("a")), ("x", 1, digest("b"))]
    table = spark.createDataFrame(rows, "lang string, id int, leaf string")
    found = merkle.prove_rows(table, group="lang", order="id")
    checked = found.select(merkle.folded(found["leaf"], found["proof"]) == found["root"]).collect()
    assert [r[0] for r in checked] == [True] * 3
    assert merkle.prove_rows(table.where("false"), group="lang", order="id").collect() == []
