"""The corpus operators, each applied to the whole table it is made for."""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallykit.llm.bytepairs import decode_ids, encode_texts
from tallykit.llm.common import documents, scratch, written
from tallykit.llm.language import detect_languages, fit_languages
from tallykit.llm.merkle import folded, leaf_digest, proof_digest, prove_rows
from tallykit.llm.mixing import count_words, mix_sources
from tallykit.llm.neighbours import nearest
from tallykit.llm.packing import cut_documents, pack
from tallykit.llm.phrases import find_phrases
from tallykit.llm.pii import find_pii
from tallykit.llm.sharding import shuffle_into_shards
from tallykit.llm.similar import link_similar
from tallykit.llm.simhash import close_fingerprints, fingerprints, likeness
from tallykit.llm.token_files import read_token_files, token_starts, write_token_files
from tallykit.llm.tokens import encode_documents
from tallykit.llm.toxicity import fit_toxicity, predict_toxicity


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shuffle all documents into eight shards with equal numbers of rows."""
    text = F.coalesce("text", F.lit(""))
    rows = documents(spark, sf_dir).select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                                           F.crc32(text).alias("text_crc32"))
    return shuffle_into_shards(rows, shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long"),
        F.lit(None).cast("int").alias("grown_shard"))


def source_weights(docs: DataFrame) -> list[tuple[str | None, float]]:
    """Weights 5, 2, 1, repeating, for the sources in order of name, null last."""
    names = [r["source"] for r in docs.select("source").distinct().collect()]
    return [(n, (5, 2, 1)[i % 3]) for i, n in enumerate(sorted(names, key=lambda n: (n is None, n or "")))]


def mix_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mix the sources to their weights and to 150% of all words."""
    docs = documents(spark, sf_dir)
    sized = docs.select("doc_id", "source", count_words(F.col("text")).alias("size"))
    return mix_sources(sized, source_weights(docs)).select("doc_id", "size", "source_size", "target", "taken")


def find_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, all spans and a digest of the basic ones."""
    base = ("email", "ip", "card", "phone")
    found = documents(spark, sf_dir).select("doc_id", find_pii(F.col("text")).alias("found"))
    found = found.withColumn("found", F.transform("found", lambda s: F.struct(
        s["kind"].alias("kind"), F.concat_ws(":", s["kind"], s["start"], s["end"]).alias("span"))))
    joined = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: s["span"]))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *(count(k) for k in base),
                        F.sha2(joined(F.filter("found", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
                        joined(F.col("found")).alias("spans"))


def with_lower_neighbour(ids: DataFrame, key: str) -> DataFrame:
    """Each row with ``below``, the next smaller key; the smallest gets the largest.

    Keys are range-partitioned once; a range's first row takes its neighbour from
    the largest key of the ranges before it, one row for each range.
    """
    parts = ids.sparkSession.sparkContext.defaultParallelism * 4
    ranged = written(ids.repartitionByRange(parts, key).withColumn("_part", F.spark_partition_id()), "ranges")
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    tops = ranged.groupBy("_part").agg(F.max(key).alias("_top"))
    tops = tops.select("_part", F.coalesce(F.max("_top").over(earlier), F.max("_top").over(Window.partitionBy())).alias("_top"))
    within = F.lag(key).over(Window.partitionBy("_part").orderBy(key))
    return (ranged.withColumn("below", within).join(tops, "_part")
            .withColumn("below", F.coalesce("below", "_top")).drop("_part", "_top"))


def fingerprint_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint every document and a copy whose last third is replaced by the start of the next document.

    Documents follow each other by descending id, the first after the last. ``near_edited`` and
    ``near_next`` say how alike the fingerprints are. ``n_close`` counts, for every fiftieth id,
    the other documents within three bits; it is null for the rest.
    """
    docs = documents(spark, sf_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    order = written(with_lower_neighbour(docs.select("doc_id", F.length("text").alias("n_chars")), "doc_id"), "neighbours")

    wanted = order.select(F.col("below").alias("doc_id"), F.col("doc_id").alias("receiver"), F.floor(F.col("n_chars") / 3).cast("int").alias("third"))
    given = docs.join(wanted, "doc_id").select(F.col("receiver").alias("doc_id"), "third", F.substr("text", F.lit(1), F.col("third")).alias("given"))
    edited = F.concat(F.substr("text", F.lit(1), F.length("text") - F.col("third")), F.col("given"))
    both = docs.join(given, "doc_id").select("doc_id", F.length("text").alias("n_chars"), "text", edited.alias("edited"))
    both = both.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                       F.explode(F.array(F.struct(F.lit(False).alias("is_edited"), F.col("text")),
                                         F.struct(F.lit(True).alias("is_edited"), F.col("edited").alias("text")))).alias("v"))
    prints = fingerprints(both.select("doc_id", "n_chars", "edited_sha256", "v.*"), ["doc_id", "n_chars", "edited_sha256", "is_edited"])
    of = lambda edited: F.max(F.when(F.col("is_edited") == edited, F.col("fingerprint")))
    prints = written(prints.groupBy("doc_id", "n_chars", "edited_sha256").agg(of(False).alias("fingerprint"), of(True).alias("edited_fingerprint")), "fingerprints")

    held = prints.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("n"))
    close = close_fingerprints(prints.where(F.col("doc_id") % 50 == 0), prints)
    close = (close.join(held.withColumnRenamed("fingerprint", "close"), "close")
             .groupBy("fingerprint").agg((F.sum("n") - 1).alias("n_close")))
    after = prints.select(F.col("doc_id").alias("below"), F.col("fingerprint").alias("next_fingerprint"))
    text = lambda c: F.lpad(F.lower(F.hex(c)), 16, "0").alias(c)
    return (prints.join(order.select("doc_id", "below"), "doc_id").join(after, "below").join(close, "fingerprint", "left")
            .select("doc_id", F.col("n_chars").cast("long"), "edited_sha256", text("fingerprint"), text("edited_fingerprint"),
                    likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                    likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
                    F.when(F.col("doc_id") % 50 == 0, F.col("n_close")).alias("n_close")))


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, sf_dir: str, capacity: int = 2048) -> DataFrame:
    """Pack the token ids of all documents, each closed by id 0, into sequences of at most 2048.

    Returns every piece with its place and the checksum of the ids that arrive there.
    """
    tokens = encode_documents(documents(spark, sf_dir), tokenizer_file("byte_bpe_50k.json"), end_id=0)
    placed = pack(cut_documents(tokens, capacity), capacity)
    return placed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def store_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the token ids of all documents, each closed by id 2, to files and describe what these hold."""
    path = scratch(spark, "token-files")
    write_token_files(encode_documents(documents(spark, sf_dir), tokenizer_file("word_bpe_49k.json"), end_id=2), path)
    found = read_token_files(spark, path).select("place", "doc_id", "n_tokens", F.crc32("ids").alias("ids_crc32"))
    return found.join(token_starts(spark, path), "place").select("doc_id", "start", "n_tokens", "ids_crc32")


def link_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents linked by a similarity of at least 0.9 on runs of three words."""
    return link_similar(documents(spark, sf_dir), words=3, percent=90)


CATEGORIES = ["low_quality", "toxic"]
#: Probability from which a document counts as toxic.
TOXIC = 0.3


def labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Known categories of some documents."""
    table = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")
    return table.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")


def rate_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probability of low quality, then of toxicity, for every document, and whether it counts as toxic."""
    docs = documents(spark, sf_dir)
    chain = fit_toxicity(docs, labels(spark, sf_dir), CATEGORIES)
    rated = predict_toxicity(docs, chain, CATEGORIES, keep=["doc_id"])
    return rated.select("doc_id", (F.col("p_toxic") >= TOXIC).alias("toxic"), "p_toxic", "p_low_quality")


def detect_document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document; a third of the ids is held out of training to measure accuracy."""
    docs = documents(spark, sf_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_languages(docs.where(~held_out))
    return detect_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def search_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth id."""
    vectors = spark.read.parquet(f"{sf_dir.rstrip('/')}/embeddings.parquet")
    return nearest(vectors, F.col("vec_id") % 20 == 0, k=20)


def prove_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A Merkle manifest of all documents, by language, and a trial of it.

    Where 3 divides the checksum of the id, the text arrives in lower case. ``folded_root`` is what the proof of the
    original gives for what arrives; ``verified`` says whether that is the root.
    """
    docs = documents(spark, sf_dir)
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, F.translate("text", string.ascii_uppercase, string.ascii_lowercase))
    leaf = lambda text: leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    rows = docs.select("doc_id", "lang", leaf(F.col("text")).alias("leaf"), leaf(F.coalesce(changed, "text")).alias("arrived"))
    proven = prove_rows(rows, group="lang", order="doc_id")
    return (proven.withColumn("folded_root", folded(F.col("arrived"), F.col("proof")))
            .select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))


def mine_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The best 2,000 set phrases of each language."""
    found = find_phrases(documents(spark, sf_dir), F.coalesce("lang", F.lit("und")))
    return found.select(F.col("group").alias("lang"), "rank", "phrase", "a", "l", "r", "n", "score")


def round_trip_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document by byte pairs, decode the ids, and return digests of both."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    decoded = decode_ids(encode_texts(documents(spark, sf_dir), ranks), ranks)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
