"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns documents
again; the last returns the packed sequences. The result of a stage must be written
before the next one starts, which then removes the working tables of the first.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallykit.llm import jobs
from tallykit.llm.common import documents, remove_tables, written, written_tables
from tallykit.llm.mixing import count_words, mix_sources, take_words
from tallykit.llm.packing import cut_documents, join_pieces, pack
from tallykit.llm.pii import find_pii, mask_pii
from tallykit.llm.similar import link_similar
from tallykit.llm.tokens import encode_documents
from tallykit.llm.toxicity import fit_toxicity, predict_toxicity


_SPENT: list[str] = []


def stage(function: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """A stage that first removes the tables which stages before it worked with, but for those that ``docs`` reads."""
    @wraps(function)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str, **options) -> DataFrame:
        read = docs.inputFiles()
        spent = [path for path in _SPENT if not any(path.rsplit("/", 1)[1] in file for file in read)]
        remove_tables(spark, spent)
        _SPENT[:] = [path for path in _SPENT if path not in spent]
        with written_tables() as made:
            result = function(spark, docs, sf_dir, **options)
        _SPENT.extend(made)
        return result
    return run_stage


def changed(docs: DataFrame, text: Column) -> list[Column]:
    """The columns of documents kept in ``row``, with another text and its length."""
    new = {"text": text, "n_chars": F.length(text)}
    return [new.get(f.name, F.col("row").getField(f.name)).cast(f.dataType).alias(f.name) for f in docs.schema]


@stage
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    chain = fit_toxicity(docs, jobs.labels(spark, sf_dir), jobs.CATEGORIES)
    rated = predict_toxicity(docs.select("text", F.struct("*").alias("row")), chain, jobs.CATEGORIES, keep=["row"])
    return rated.where(F.col("p_toxic") < jobs.TOXIC).select("row.*")


@stage
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies; those without words stay.

    Ids can be missing or repeated, so rows are told apart by a number that is written with them.
    """
    rows = written(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")), "numbered")
    rows = rows.select("number", "row", "row.doc_id", "row.text")
    groups = link_similar(rows.select("number", "text"), words=5, percent=80, key="number").select("number", "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "number")
    first = groups.join(rows.select("number", "doc_id"), "number").groupBy("component_id").agg(F.min(order).alias("first"))
    return rows.join(first.select("first.number"), "number", "left_semi").select("row.*")


@stage
def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    found = docs.select(F.struct("*").alias("row"), find_pii(F.col("text")).alias("found"))
    return found.select("row", mask_pii(F.col("row.text"), F.col("found")).alias("text")).select(changed(docs, F.col("text")))


@stage
def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources at their target weights: a document that is taken more than once appears as often."""
    sized = docs.select("source", F.struct("*").alias("row"), count_words(F.col("text")).alias("size"))
    mixed = mix_sources(sized, jobs.source_weights(docs)).select("row", "row.text", "size", "taken")
    return take_words(mixed).select(changed(docs, F.col("text")))


@stage
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str, capacity: int = 2048) -> DataFrame:
    """Sequences of at most ``capacity`` token ids, and which pieces of which documents each holds.

    A document can be there more than once, so ``copy`` tells rows with the same id apart.
    """
    rows = docs.select(F.struct("doc_id", F.monotonically_increasing_id().alias("copy")).alias("document"), "text")
    tokens = encode_documents(rows, jobs.tokenizer_file("byte_bpe_50k.json"), end_id=0, key="document")
    placed = pack(cut_documents(tokens, capacity, key="document"), capacity)
    return join_pieces(placed.select("document.*", "piece", "start", "length", "ids", "sequence_id", "offset"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("mixing", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each on what the one before it wrote."""
    docs = documents(spark, sf_dir)
    for name, step in STAGES[:-1]:
        docs = written(step(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
