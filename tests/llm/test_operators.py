"""Each corpus operator against a plain version, on small rows made up for the test."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallykit.llm import mixing, packing, pii, sharding, similar, simhash, token_files
from tallykit.llm.language import fit, fit_languages, label_texts
from tallykit.llm.neighbours import nearest
from tallykit.llm.toxicity import features, fit_toxicity

BASE = " ".join(f"word{i}" for i in range(120))
ODD = [None, "", "  \t ", "one", BASE, BASE, BASE.replace("word7 ", "other "), BASE + " end", "long " * 20_000]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame(list(enumerate(ODD)), "doc_id bigint, text string")


def test_matrix_keeps_both_margins():
    cells, shards = [5, 0, 17, 3], [9, 8, 8]
    matrix = np.array(sharding.communication_matrix(cells, shards, seed=1))
    assert matrix.sum(axis=1).tolist() == cells and matrix.sum(axis=0).tolist() == shards


def test_shards_are_gapless_and_even(spark, odd_docs):
    repeated = odd_docs.union(odd_docs).withColumn("slot", F.lit("replaced"))
    rows = sharding.shuffle_into_shards(repeated, shards=4).collect()
    slots = [sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(4)]
    assert len(rows) == 2 * len(ODD) and sorted(map(len, slots)) == [4, 4, 5, 5]
    assert all(s == list(range(len(s))) for s in slots)
    assert sharding.shuffle_into_shards(odd_docs.limit(0)).count() == 0


def test_targets_reshare_what_full_sources_leave():
    assert mixing.targets([10, 100, 100], [5, 2, 1], 150, 2) == pytest.approx([20, 130 * 2 / 3, 130 / 3])


def test_apportion_gives_seats_by_highest_quotients(spark):
    weights = [53, 24, 23, 7, 1]
    won = [0] * 5
    for _ in range(17):
        won[max(range(5), key=lambda i: (weights[i] / (2 * won[i] + 1), -i))] += 1
    rows = spark.createDataFrame([(i, w, 17) for i, w in enumerate(weights)], "party int, w int, seats int")
    assert [r["won"] for r in mixing.apportion(rows, [], "party", "w", "seats").orderBy("party").collect()] == won


def test_mix_takes_what_it_says(spark):
    rows = spark.createDataFrame([(i, f" a{i} b c\nd " * (i % 5), "xy"[i % 2] if i % 7 else None) for i in range(60)], "doc_id int, text string, source string")
    sized = rows.withColumn("size", mixing.count_words(F.col("text")))
    mixed = mixing.mix_sources(sized, [("x", 5), ("y", 2), (None, 1)], block_words=2)
    taken = {r["doc_id"]: r for r in mixed.collect()}
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in taken.values())
    texts = {}
    for r in mixing.take_words(mixed).collect():
        texts[r["doc_id"]] = texts.get(r["doc_id"], 0) + len(r["text"].split())
    assert texts == {i: r["taken"] for i, r in taken.items() if r["taken"]}


def test_pii_spans_and_masks(spark):
    # made-up contacts and numbers
    text = "é mail a.b@c.de_x@y.z ip 1.2.3.256 10.0.0.1 card 4111 1111 1111 1111 or 4111111111111112, +1 (555) 555-0100. GB82WEST12345698765432"
    found = pii.find_pii(F.col("text"))
    row = spark.createDataFrame([(text,)], "text string").select(found.alias("s"), pii.mask_pii(F.col("text"), found).alias("m")).first()
    assert [(s["kind"], s["text"]) for s in row["s"]] == [
        ("email", "a.b@c.de"), ("email", "_x@y.z"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 555-0100"), ("iban", "GB82WEST12345698765432")]
    assert all(text[s["start"]:s["end"]] == s["text"] for s in row["s"])
    assert row["m"] == "é mail <email><email> ip 1.2.3.256 <ip> card <card> or 4111111111111112, <phone>. <iban>"


def test_fingerprints_and_close_ones(spark, odd_docs):
    prints = {r["doc_id"]: r["fingerprint"] for r in simhash.fingerprints(odd_docs, ["doc_id"]).collect()}
    assert len(prints) == len(ODD) and prints[0] == prints[1] == prints[2] == 0 and prints[4] == prints[5]
    rng = np.random.default_rng(3)
    known = [int(x) for x in rng.integers(-(1 << 62), 1 << 62, 30)]
    known += [k ^ (1 << int(rng.integers(60))) ^ (1 << int(rng.integers(60))) ^ (1 << b) for b, k in enumerate(known)]
    table = spark.createDataFrame([(k,) for k in known], "fingerprint bigint")
    got = {(r[0], r[1]) for r in simhash.close_fingerprints(table, table).select("fingerprint", "close").collect()}
    assert got == {(a, b) for a in known for b in known if bin((a ^ b) & (1 << 64) - 1).count("1") <= 3}


def test_packing_reaches_the_bound():
    rng = np.random.default_rng(5)
    lengths = rng.integers(1, 65, 3000)
    patterns = packing.plan_sequences({int(k): int(n) for k, n in zip(*np.unique(lengths, return_counts=True), strict=True)}, 64)
    used = sorted(x for p, n in patterns for x in p * n)
    assert used == sorted(lengths.tolist()) and all(sum(p) <= 64 for p, _ in patterns)
    assert sum(n for _, n in patterns) <= -(-lengths.sum() // 64) * 1.01


def test_pack_places_every_piece(spark):
    pieces = spark.createDataFrame([(i, 1 + i * 7 % 16) for i in range(200)], "doc_id int, length int")
    at = {}
    for r in packing.pack(pieces, 16).collect():
        at.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert sum(map(len, at.values())) == 200
    for places in at.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 16


def test_pack_shuffles_no_token_ids(spark, capsys):
    pieces = spark.range(50).select(F.lit(b"ids").alias("ids"), (F.col("id") % 4 + 1).alias("length"))
    packing.pack(pieces, 4).explain("formatted")
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    assert shuffled and not [columns for columns in shuffled if "row#" in columns]


def test_codes_round_trip():
    sizes = np.array([0, 1, 5, 0, 4])
    values = np.array([0, 255, 256, 65536, 1 << 24, (1 << 32) - 1, 7, 8, 9, 10], dtype="<u4")
    control, data = token_files.encode(values, sizes)
    back = [token_files.decode(c, d, n) for c, d, n in zip(control, data, sizes, strict=True)]
    assert np.concatenate(back).tolist() == values.tolist()


def test_links_equal_all_pairs(spark, odd_docs):
    sets = []
    for text in ODD:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    group = list(range(len(ODD)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 90 * len(a | sets[j]):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    rows = similar.link_similar(odd_docs, words=3, percent=90).orderBy("doc_id").collect()
    assert [(r["n_shingles"], r["component_id"]) for r in rows] == [(len(s), g) for s, g in zip(sets, group, strict=True)]


@pytest.mark.parametrize("text", ["two words", "now three words"])
def test_a_single_text_can_be_shorter_than_a_shingle(spark, text):
    docs = spark.createDataFrame([(7, text)], "doc_id bigint, text string")
    assert [tuple(r) for r in similar.link_similar(docs, words=5, percent=80).collect()] == [(7, 1, 7)]


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_a_cell_and_pass_the_bit_sketches(spark, percent):
    rng = np.random.default_rng(11)
    edges, rows = similar.bands(percent, 1 << 40), []
    for size in [*range(5, 60), 511, 512, 513, 1100, 3000] * 4:
        hashes = np.unique(rng.integers(0, 1 << 64, 2 * size, dtype=np.uint64))
        differ = size * (100 - percent) // 100  # of a union of this size
        cut = int(rng.integers(0, differ + 1))
        union = rng.permutation(hashes)[:size]
        a, b = np.sort(union[cut:]), np.sort(union[: size - (differ - cut)])
        if len(a) != len(b) or (a != b).any():
            assert np.isin(similar.cell_keys(a, percent, edges), similar.cell_keys(b, percent, edges)).any()
        rows.append((len(a), len(b), *(similar.parity_bits(x).view(np.int64).tolist() for x in (a, b))))
    pairs = spark.createDataFrame(rows, "na int, nb int, bits_a array<bigint>, bits_b array<bigint>")
    assert pairs.where(similar.may_link(percent)).count() == len(rows)


def test_nearest_equals_all_pairs_when_all_lists_are_probed(spark):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(300, 8)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [1.0])]
    found = nearest(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"), F.col("vec_id") % 50 == 0, k=5, probe=1.0, strictness=9.0)
    got = {(r["query_id"], r["rank"]): r["vec_id"] for r in found.collect()}
    exact = vectors.astype(float)
    for q in range(0, 300, 50):
        score = exact @ exact[q]
        score[q] = -np.inf
        assert [got[q, k + 1] for k in range(5)] == np.argsort(-score)[:5].tolist()


def test_nearest_finds_k_in_and_around_a_large_group_of_equal_vectors(spark):
    rng = np.random.default_rng(13)
    vectors = rng.normal(size=(6000, 64))
    vectors[::20] = vectors[0] + 0.3 * vectors[::20]
    vectors[::3] = vectors[0]
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<float>")
    found = {}
    for r in nearest(table, F.col("vec_id") % 20 == 0, k=20).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    assert {q: len(ids) for q, ids in found.items()} == dict.fromkeys(range(0, 6000, 20), 20)
    for q in range(0, 6000, 60):  # equal vectors tie, so the smallest ids win
        assert found[q] == [i for i in range(0, 66, 3) if i != q][:20]


def test_language_spans():
    model = fit(["the cat and the dog " * 9, "der hund und die katze " * 9, "собака и кошка " * 9], ["en", "de", "ru"])
    lang, _, spans = label_texts(["the dog and the cat and the dog. собака и кошка"], model, 3.0)[0]
    assert lang == "en" and [s["lang"] for s in spans] == ["en", "ru"]
    assert [f[0] for f in label_texts([None, "", "12 !"], model, 3.0)] == ["und"] * 3


def test_rare_languages_are_learned_beside_many_copies_of_a_text(spark):
    rows = [(i, "the cat and the dog", "en") for i in range(4000)] + [(None, "der hund", None), (4001, "собака и кошка", "ru"), (None, "кошка", "ru")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = fit_languages(docs, sample=40)
    assert model.languages == ["en", "ru"] and label_texts(["кошка"], model, 3.0)[0][0] == "ru"


def test_chain_finds_marked_texts(spark):
    texts = [f"plain text {i} about things" + " zzbad" * (i % 4 == 0) for i in range(400)]
    docs = spark.createDataFrame([*enumerate(texts), (None, "zzbad"), (1000, None)], "doc_id int, text string")
    labels = spark.createDataFrame([*((i, i % 2, int(i % 4 == 0)) for i in range(400)), (1000, None, 1), (2000, 1, 1)], "doc_id int, odd int, fourth int")
    chain = fit_toxicity(docs, labels, ["odd", "fourth"], sample=10_000)
    before = [chain[0].probability(features("new text zzbad"), [])]
    assert chain[1].probability(features("new text zzbad"), before) > 0.5 > chain[1].probability(features("new text"), before)
