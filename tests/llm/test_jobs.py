"""Whole results of corpus jobs against plain Python versions."""

from __future__ import annotations

import re
from collections import defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest

from tallykit.llm import jobs


@pytest.fixture(scope="module")
def texts(spark, odd) -> dict[int, str]:
    return {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()}


def library_ids(name: str, texts: dict[int, str], end: int) -> dict[int, np.ndarray]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(jobs.tokenizer_file(name))
    return {i: np.array([*tokenizer.encode(t, add_special_tokens=False).ids, end], "<u4") for i, t in texts.items()}


def test_packed_pieces_hold_all_ids(spark, odd, texts):
    ids = library_ids("byte_bpe_50k.json", texts, 0)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in jobs.pack_documents(spark, odd).collect():
        pieces[r["doc_id"]].append((r["piece"], r["start"], r["length"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        assert r["ids_crc32"] == crc32(ids[r["doc_id"]][r["start"] : r["start"] + r["length"]].tobytes())
    assert pieces.keys() == ids.keys()
    for doc_id, found in pieces.items():
        found.sort()
        assert [p for p, _, _ in found] == list(range(len(found))) and len(found) == -(-len(ids[doc_id]) // 2048)
        assert [s for _, s, _ in found] == [0, *np.cumsum([n for _, _, n in found])[:-1]]
        assert sum(n for _, _, n in found) == len(ids[doc_id])
    for held in sequences.values():
        held.sort()
        ends = np.cumsum([n for _, n in held])
        assert [o for o, _ in held] == [0, *ends[:-1]] and ends[-1] <= 2048


def test_token_files_hold_all_ids_in_order(spark, odd, texts):
    ids, start, want = library_ids("word_bpe_49k.json", texts, 2), 0, []
    for doc_id in sorted(ids):
        want.append((doc_id, start, len(ids[doc_id]), crc32(ids[doc_id].tobytes())))
        start += len(ids[doc_id])
    assert sorted(map(tuple, jobs.store_tokens(spark, odd).collect())) == want


def test_shards_hold_every_document_once(spark, odd, texts):
    slots, seen = defaultdict(list), set()
    for r in jobs.shard_documents(spark, odd).collect():
        raw = texts[r["doc_id"]].encode()
        assert (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) == (len(raw) + 1, crc32(raw), "rows", None)
        slots[r["shard"]].append(r["slot"])
        seen.add(r["doc_id"])
    assert seen == texts.keys() and slots.keys() == set(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_fingerprints_of_edited_texts(spark, odd, texts):
    order = sorted(texts, reverse=True)
    after = dict(zip(order, [*order[1:], order[0]], strict=True))
    rows = {r["doc_id"]: r for r in jobs.fingerprint_documents(spark, odd).collect()}
    assert rows.keys() == texts.keys()
    by_text = defaultdict(set)
    for doc_id, text in texts.items():
        third = len(text) // 3
        edited = text[: len(text) - third] + texts[after[doc_id]][:third]
        row = rows[doc_id]
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), sha256(edited.encode()).hexdigest())
        bits = lambda a, b: 1 - (int(a, 16) ^ int(b, 16)).bit_count() / 64
        assert row["near_edited"] == pytest.approx(bits(row["fingerprint"], row["edited_fingerprint"]))
        assert row["near_next"] == pytest.approx(bits(row["fingerprint"], rows[after[doc_id]]["fingerprint"]))
        by_text[text].add(row["fingerprint"])
        by_text[edited].add(row["edited_fingerprint"])
    assert all(len(prints) == 1 for prints in by_text.values())


def test_searches_find_nine_of_ten_neighbours(spark, odd):
    table = spark.read.parquet(f"{odd}/embeddings.parquet")
    rows = {r["vec_id"]: r["embedding"] for r in table.select("vec_id", "embedding").collect()}
    rows = {i: np.array(v, float) for i, v in rows.items() if v is not None and None not in v and np.isfinite(v).all() and np.any(v)}
    ids, vectors = np.array(list(rows)), np.array(list(rows.values()))
    found = defaultdict(set)
    for r in jobs.search_embeddings(spark, odd).collect():
        found[r["query_id"]].add(r["vec_id"])
        assert r["score"] == pytest.approx(float(rows[r["query_id"]] @ rows[r["vec_id"]]), rel=1e-12)
    hits = total = 0
    for query in ids[ids % 20 == 0]:
        scores = vectors @ rows[query]
        best = [i for i in ids[np.lexsort((ids, -scores))].tolist() if i != query][:20]
        hits, total = hits + len(found[query] & set(best)), total + len(best)
        assert len(found[query]) == len(best)
    assert hits >= 0.9 * total > 0


def test_languages_of_all_documents(spark, odd, texts):
    langs = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "lang").collect()}
    learned = {lang for i, lang in langs.items() if lang is not None and crc32(str(i).encode()) % 3 != 1}
    right, seen = [], set()
    for r in jobs.detect_document_languages(spark, odd).collect():
        text = texts[r["doc_id"]]
        seen.add(r["doc_id"])
        assert r["held_out"] == (crc32(str(r["doc_id"]).encode()) % 3 == 1) and 0 <= r["score"] <= 1
        assert r["lang_pred"] in (learned if any(c.isalpha() for c in text) else {"und"})
        if r["held_out"] and langs[r["doc_id"]] is not None and len(text) > 200:
            right.append(r["lang_pred"] == langs[r["doc_id"]])
    assert seen == texts.keys() and np.mean(right) > 0.9


def test_mix_meets_its_targets(spark, odd):
    docs = {r["doc_id"]: (r["source"], len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")))
            for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "source", "text").collect()}
    sizes = defaultdict(int)
    for source, size in docs.values():
        sizes[source] += size
    names = sorted(sizes, key=lambda n: (n is None, n or ""))
    weights = {n: (5, 2, 1)[i % 3] for i, n in enumerate(names)}
    total, goal, full = 1.5 * sum(sizes.values()), {}, {}
    while True:  # sources that can't take their share are full, the rest is dealt again
        left, weight = total - sum(full.values()), sum(w for n, w in weights.items() if n not in full)
        goal = {n: left * w / weight for n, w in weights.items() if n not in full}
        over = {n: 2.0 * sizes[n] for n, g in goal.items() if g > 2 * sizes[n]}
        if not over:
            break
        full |= over
    goal |= full
    taken = defaultdict(int)
    rows = jobs.mix_documents(spark, odd).collect()
    assert {r["doc_id"] for r in rows} == docs.keys() and len(rows) == len(docs)
    for r in rows:
        source, size = docs[r["doc_id"]]
        assert (r["size"], r["source_size"]) == (size, sizes[source]) and r["target"] == pytest.approx(goal[source])
        assert 0 <= r["taken"] <= 2 * size
        taken[source] += r["taken"]
    for name in names:
        assert taken[name] == pytest.approx(goal[name], rel=0.02, abs=64)


def test_personal_data_of_all_documents(spark, odd, texts):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind: str, found: str) -> bool:
        digits = [int(c) for c in found if c in "0123456789"]
        if kind == "ip":
            return all(int(part) <= 255 for part in found.split("."))
        if kind == "card":
            doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
            return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    for r in jobs.find_personal_data(spark, odd).collect():
        spans = [(k, m.start(), m.end()) for k, p in patterns.items() for m in re.finditer(p, texts[r["doc_id"]]) if valid(k, m[0])]
        assert [r[f"n_{k}"] for k in patterns] == [sum(s[0] == k for s in spans) for k in patterns]
        assert r["base_sha256"] == sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()
