"""Language of whole texts and of the passages in them.

Each word scores the languages by the log-likelihood of its letter triples. The
script of a word leaves only the languages that are written in it. Viterbi then
labels the words of a text with the sequence of languages that scores best, where
each switch costs a penalty, so mixed texts fall into spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallykit.llm.common import small_table

#: First code point of blocks of letters, and their script; a block ends where the next begins.
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, "other"), (0x0B80, "tamil"),
    (0x0C00, "other"), (0x0E00, "thai"), (0x0E80, "other"), (0x10A0, "georgian"), (0x1100, "hangul"),
    (0x1200, "ethiopic"), (0x13A0, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"),
    (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"), (0xD800, "other"),
]
SCRIPT_STARTS = np.array([first for first, _ in SCRIPTS])
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})
SCRIPT_OF_BLOCK = np.array([SCRIPT_NAMES.index(name) for _, name in SCRIPTS])
BUCKETS = 1 << 17
#: Letters scored at once.
CHUNK = 1 << 20

_LETTER = None


def is_letter(codes: np.ndarray) -> np.ndarray:
    global _LETTER
    if _LETTER is None:
        _LETTER = np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)
    return _LETTER[codes]


@dataclass
class Words:
    """The words of a text: first and last (exclusive) code point, script, and the buckets of all letter triples in order."""

    start: np.ndarray
    end: np.ndarray
    script: np.ndarray
    triples: np.ndarray


def read_words(text: str) -> Words:
    """Runs of letters of a text. A text is lowered first; ``start`` and ``end`` count code points of the given text."""
    lowered = text.lower()
    if len(lowered) != len(text):  # a few letters grow when lowered
        lowered = "".join(c if len(low := c.lower()) > 1 else low for c in text)
    codes = np.frombuffer(lowered.encode("utf-32-le", "surrogatepass"), "<u4")
    letter = is_letter(codes)
    edges = np.flatnonzero(np.diff(letter.astype(np.int8), prepend=0, append=0))
    start, end = edges[::2], edges[1::2]
    around = np.where(letter, codes, 0).astype(np.uint32)
    around = np.concatenate(([0], around, [0])).astype(np.uint32)
    mixed = (around[:-2] * np.uint32(0x9E3779B1)) ^ (around[1:-1] * np.uint32(0x85EBCA77)) ^ (around[2:] * np.uint32(0xC2B2AE3D))
    mixed ^= mixed >> np.uint32(15)
    script = SCRIPT_OF_BLOCK[np.searchsorted(SCRIPT_STARTS, codes[start], side="right") - 1]
    return Words(start, end, script, mixed[letter] & np.uint32(BUCKETS - 1))


@dataclass
class Model:
    languages: list[str]
    score: np.ndarray  # bucket, language
    written_in: np.ndarray  # script, language


def fit(texts: list[str], langs: list[str]) -> Model:
    """Letter statistics of labelled texts; a language counts for a script that has a hundredth of its words."""
    languages = sorted(set(langs))
    counts, scripts = np.zeros((len(languages), BUCKETS)), np.zeros((len(SCRIPT_NAMES), len(languages)))
    for text, lang in zip(texts, langs, strict=True):
        words, i = read_words(text), languages.index(lang)
        counts[i] += np.bincount(words.triples, minlength=BUCKETS)
        scripts[:, i] += np.bincount(words.script, minlength=len(SCRIPT_NAMES))
    seen = max(1, np.count_nonzero(counts.sum(axis=0)))
    score = np.log((counts + 0.1) / (counts.sum(axis=1, keepdims=True) + 0.1 * seen))
    return Model(languages, np.ascontiguousarray(score.T, dtype=np.float32), scripts >= 0.01 * np.maximum(1, scripts.sum(axis=0)))


def score_words(words: Words, model: Model) -> np.ndarray:
    """Log-likelihood of each word under each language; what isn't written in its script is out of question."""
    length = words.end - words.start
    at = np.cumsum(length) - length
    out = np.empty((len(length), len(model.languages)), dtype=np.float32)
    first = 0
    while first < len(length):  # in chunks, for long texts
        last = max(first + 1, int(np.searchsorted(at, at[first] + CHUNK)))
        stop = at[last] if last < len(at) else len(words.triples)
        out[first:last] = np.add.reduceat(model.score[words.triples[at[first] : stop]], at[first:last] - at[first], axis=0)
        first = last
    allowed = model.written_in[words.script]
    out[~allowed & allowed.any(axis=1, keepdims=True)] -= 1e4
    return out


def viterbi(scores: np.ndarray, sizes: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of each word; ``sizes`` says how many words each text has, all above 0.

    Every step handles the next word of all texts that have one.
    """
    order = np.argsort(-sizes, kind="stable")
    first, sizes = (np.cumsum(sizes) - sizes)[order], sizes[order]
    open_at = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")  # texts with more than t words
    best = scores[first].copy()
    came = np.zeros(scores.shape, dtype=np.int16)
    own = np.arange(scores.shape[1], dtype=np.int16)
    for t in range(1, sizes[0]):
        n = open_at[t]
        stay, word = best[:n], first[:n] + t
        top = stay.argmax(axis=1)
        switch = (stay[np.arange(n), top] - penalty)[:, None]
        came[word] = np.where(stay >= switch, own, top[:, None])
        best[:n] = np.maximum(stay, switch) + scores[word]
    state, label = best.argmax(axis=1), np.zeros(len(scores), dtype=np.int16)
    for t in range(sizes[0] - 1, -1, -1):
        n = open_at[t]
        word = first[:n] + t
        label[word] = state[:n]
        state[:n] = came[word, state[:n]]
    return label


def label_texts(texts: list[str | None], model: Model, penalty: float) -> list[tuple[str, float, list[dict]]]:
    """Language, share of letters in it, and spans of each text."""
    found: list = [("und", 0.0, [])] * len(texts)
    read = [(i, w) for i, t in enumerate(texts) if t and len((w := read_words(t)).start)]
    if not read or not model.languages:
        return found
    sizes = np.array([len(w.start) for _, w in read])
    labels = np.split(viterbi(np.concatenate([score_words(w, model) for _, w in read]), sizes, penalty), np.cumsum(sizes)[:-1])
    for (i, w), label in zip(read, labels, strict=True):
        letters = np.bincount(label, weights=w.end - w.start, minlength=len(model.languages))
        cut = np.flatnonzero(np.diff(label)) + 1
        begin, stop = np.concatenate(([0], cut)), np.concatenate((cut, [len(label)])) - 1
        spans = [{"start": int(a), "end": int(b), "lang": model.languages[k]}
                 for a, b, k in zip(w.start[begin], w.end[stop], label[begin], strict=True)]
        found[i] = (model.languages[int(letters.argmax())], float(letters.max() / letters.sum()), spans)
    return found


def fit_languages(labelled: DataFrame, sample: int = 8_000, key: str = "doc_id", text: str = "text", lang: str = "lang") -> Model:
    """Fit on about ``sample`` of the texts that have a language.

    Half of them are shared equally among the languages, so that rare ones are known too, and half by
    their numbers of texts. Texts are chosen by a hash of key and text.
    """
    known = labelled.select(key, text, lang).dropna(subset=[text, lang])
    counts = {r[lang]: r["count"] for r in known.groupBy(lang).count().collect()}
    if not counts:
        return fit([], [])
    # one row for each language
    shares = small_table(labelled.sparkSession, [{"_lang": name, "_share": sample / 2 / sum(counts.values()) + sample / 2 / len(counts) / n}
                                                 for name, n in counts.items()], "_lang string, _share double")
    chosen = F.pmod(F.xxhash64(key, text), F.lit(1_000_000)) < F.col("_share") * 1_000_000
    rows = known.join(F.broadcast(shares), F.col(lang) == F.col("_lang")).where(chosen).select(text, lang).toPandas()
    return fit(rows[text].tolist(), rows[lang].tolist())


def detect_languages(docs: DataFrame, model: Model, penalty: float = 12.0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row its ``key``, ``lang_pred``, ``score`` and ``spans`` (start, end, lang).

    The language of a text is the one with most letters, ``score`` its share of them. A text
    that is null or has no letter is ``und`` with score 0 and without spans.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 4_000):
                part = batch.slice(start, 4_000)
                found = label_texts(part.column(1).to_pylist(), sent.value, penalty)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.string(), pa.float64(), span)))],
                    ["key", "lang_pred", "score", "spans"])

    kind = docs.schema[key].dataType.simpleString()
    ddl = f"key {kind}, lang_pred string, score double, spans array<struct<start:int,end:int,lang:string>>"
    return docs.select(key, text).mapInArrow(detect, ddl).withColumnRenamed("key", key)
