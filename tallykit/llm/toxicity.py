"""Toxicity by a chain of linear models.

Categories are predicted one after the other. The model of each category sees the
words of a text and the probabilities of the categories before it. In training
these probabilities come from models that haven't seen the text (out of fold), as
they will in use; probabilities of texts seen in training would be too sure.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tallykit.llm.common import written

#: Words of letters, and runs of signs.
TOKEN = re.compile(r"[^\W\d_]+|[^\w\s]+")
FOLDS = 3


def features(text: str | None) -> set[str]:
    """The distinct words and signs of a whole text, and the first five letters of longer words, marked by ``-``."""
    found = set(TOKEN.findall((text or "").lower()))
    return found | {w[:5] + "-" for w in found if len(w) > 5}


@dataclass
class Sample:
    """The features of labelled texts: feature ``column[i]`` occurs in text ``row[i]``."""

    names: list[str]
    row: np.ndarray
    column: np.ndarray

    def of(self, texts: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and columns among some ``texts`` and ``features``, numbered by their order there."""
        row, column = np.full(max(self.row.max(initial=0), texts.max(initial=0)) + 1, -1), np.full(len(self.names), -1)
        row[texts], column[features] = np.arange(len(texts)), np.arange(len(features))
        both = (row[self.row] >= 0) & (column[self.column] >= 0)
        return row[self.row[both]], column[self.column[both]]


def telling(sample: Sample, texts: np.ndarray, labels: np.ndarray, least_z: float = 3.0, most: int = 20_000) -> np.ndarray:
    """Features whose share of ``texts`` differs clearly between the two labels."""
    row, column = sample.of(texts, np.arange(len(sample.names)))
    yes, no = (np.bincount(column, part[row], len(sample.names)) for part in (labels, 1 - labels))
    n_yes, n_no = labels.sum(), len(labels) - labels.sum()
    names = np.flatnonzero(yes + no > 2)
    a, b = yes[names] + 0.5, no[names] + 0.5
    odds = np.log(a / (n_yes + 1 - a)) - np.log(b / (n_no + 1 - b))
    z = np.abs(odds) / np.sqrt(1 / a + 1 / b)
    best = np.argsort(-z, kind="stable")[:most]
    return names[best[z[best] >= least_z]]


@dataclass
class Link:
    """The model of one category: weights of features, of earlier probabilities, and a bias."""

    weights: dict[str, float]
    earlier: np.ndarray
    bias: float

    def probability(self, found: set[str], before: list[float]) -> float:
        at = self.bias + float(self.earlier @ np.array(before)) + sum(map(self.weights.__getitem__, found & self.weights.keys()))
        return float(1 / (1 + np.exp(-np.clip(at, -30, 30))))


def fit_link(sample: Sample, texts: np.ndarray, before: np.ndarray, labels: np.ndarray, penalty: float = 0.03, steps: int = 300) -> tuple[np.ndarray, np.ndarray]:
    """Logistic regression by gradient steps of adaptive size, with an L2 penalty.

    Returns the features used, and the weights of these, of ``before`` and of the bias.
    """
    chosen = telling(sample, texts, labels)
    row, column = sample.of(texts, chosen)
    k, n = len(chosen), len(texts)
    w, m, v = np.zeros(k + before.shape[1] + 1), 0.0, 0.0
    for step in range(1, steps + 1):
        error = chances(row, column, before, w) - labels
        slope = np.concatenate((np.bincount(column, error[row], k), before.T @ error, [error.sum()]))
        slope[:-1] += penalty * w[:-1]
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        w -= 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return chosen, w


def chances(row: np.ndarray, column: np.ndarray, before: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Probability of each text with the features ``column`` in its ``row``."""
    at = np.bincount(row, w[column], len(before)) + before @ w[len(w) - 1 - before.shape[1] : -1] + w[-1]
    return 1 / (1 + np.exp(-np.clip(at, -30, 30)))


def fit_chain(sample: Sample, labels: np.ndarray) -> list[Link]:
    """One link for each column of ``labels``, in that order."""
    texts = np.arange(len(labels))
    before, chain = np.zeros((len(texts), 0)), []
    for y in labels.T.astype(float):
        chosen, w = fit_link(sample, texts, before, y)
        chain.append(Link({sample.names[i]: x for i, x in zip(chosen.tolist(), w.tolist())}, w[len(chosen) : -1], float(w[-1])))
        unseen = np.zeros(len(texts))
        for fold in range(FOLDS):
            known, rest = texts[texts % FOLDS != fold], texts[texts % FOLDS == fold]
            chosen, w = fit_link(sample, known, before[known], y[known])
            unseen[rest] = chances(*sample.of(rest, chosen), before[rest], w)
        before = np.column_stack((before, unseen))
    return chain


def fit_toxicity(docs: DataFrame, labels: DataFrame, categories: list[str], sample: int = 8_000, key: str = "doc_id", text: str = "text") -> list[Link]:
    """Fit a chain on labelled texts; ``labels`` has a 0/1 column for each category.

    At most about ``sample`` texts are used, half of them with the last category where there are as
    many, chosen by a hash of the key. Rows with a null label and labels without a text are left out; of repeated keys
    the features of all their rows count as one text. The texts stay in the tasks: the driver gets the features that
    three of them share, with the numbers of these texts.
    """
    known = labels.select(key, *(F.col(c).cast("int") for c in categories)).dropna().dropDuplicates([key])
    last = categories[-1]
    counts = {r[last]: r["count"] for r in known.groupBy(last).count().collect()}
    share = F.when(F.col(last) == 1, sample / 2 / max(1, counts.get(1, 0))).otherwise(sample / 2 / max(1, counts.get(0, 0)))
    chosen = known.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < share * 1_000_000).join(docs.select(key), key, "left_semi")
    # about ``sample`` ids, so one task can number them and the texts stay where they are
    chosen = written(chosen.withColumn("n", F.row_number().over(Window.orderBy(key)) - 1), "labelled")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                found = list(features(batch.column(1)[i].as_py()))
                yield pa.RecordBatch.from_arrays([pa.array([batch.column(0)[i].as_py()] * len(found), pa.int32()), pa.array(found, pa.string())], ["n", "name"])

    found = docs.select(key, F.col(text).alias("text")).join(F.broadcast(chosen.select(key, "n")), key).select("n", "text").mapInArrow(extract, "n int, name string")
    shared = found.groupBy("name").agg(F.collect_set("n").alias("n")).where(F.size("n") > 2).orderBy("name").toArrow()
    texts = shared["n"].combine_chunks()
    sizes = pc.list_value_length(texts).to_numpy()
    rows = chosen.orderBy("n").select(*categories).toPandas()
    return fit_chain(Sample(shared["name"].to_pylist(), texts.flatten().to_numpy(), np.repeat(np.arange(len(sizes)), sizes)), rows.to_numpy().reshape(len(rows), len(categories)))


def predict_toxicity(docs: DataFrame, chain: list[Link], categories: list[str], keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of every row, and ``p_<category>``, the probability of each category for its whole text.

    A null text is an empty one, repeated rows are rated alike, and an empty table stays empty. Kept columns
    that are named like a result are replaced.
    """
    results = [f"p_{c}" for c in categories]
    keep = [c for c in keep if c not in results]
    sent = docs.sparkSession.sparkContext.broadcast(chain)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for t in batch.column(0):
                words, row = features(t.as_py()), []
                for link in sent.value:
                    row.append(link.probability(words, row))
                found.append(row)
            columns = np.array(found, dtype=float).reshape(len(found), len(results)).T
            yield pa.RecordBatch.from_arrays([batch.column(1), *map(pa.array, columns)], ["row", *results])

    # the caller's columns travel in one, so their names can't clash with those used here
    rows = docs.select(F.col(text).alias("text"), F.struct(*keep).alias("row"))
    schema = StructType([rows.schema["row"], *(StructField(r, DoubleType()) for r in results)])
    return rows.mapInArrow(predict, schema).select(*(F.col("row").getField(c).alias(c) for c in keep), *results)
