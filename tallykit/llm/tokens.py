"""Token ids of texts, from the JSON file of a ``tokenizers`` BPE tokenizer.

The ids are those of the ``tokenizers`` library. It spends most of its time on
alignments that nobody reads here, so the merges of the file run in tiktoken,
several times as fast. Words that need more than merges (digits, signs, mixed
forms) still go through the tokenizer itself.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: The words of a byte-level tokenizer, with the space before them.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes that stand for themselves in a vocabulary; the others follow from U+0100 on.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
#: Anything but ASCII and the Latin-1 letters.
UNUSUAL = re.compile(r"[^\t-\r -~À-ÖØ-öø-ÿ]")
#: What a tokenizer with word ends cuts off from the letters around it: endings, single digits and runs of signs.
#: All begin with one class of characters, so the search skips letters several times as fast as it tries each form.
CUT_OFF = re.compile(r"[!-@\[-`{-~](?:(?<=')(?:s|t|re|ve|m|ll|d)|(?<=[0-9])|[!-/:-@\[-`{-~]*)")
BYTE_OF = ({chr(b): b for b in PRINTABLE}
           | {chr(0x100 + i): b for i, b in enumerate(sorted({*range(256)} - {*PRINTABLE}))})


def merger(definition: dict, words: str):
    """The merges of a tokenizer file; a word end is written as a space."""
    import tiktoken

    special = {t["content"] for t in definition["added_tokens"]}
    end = definition["model"]["end_of_word_suffix"] or "\0\0"
    ranks = {}
    for token, rank in definition["model"]["vocab"].items():
        if token not in special:
            core = token.removesuffix(end)
            ranks[bytes(map(BYTE_OF.__getitem__, core)) + b" " * (core != token)] = rank
    return tiktoken.Encoding("merges", pat_str=words, mergeable_ranks=ranks, special_tokens={})


class WordIds(dict):
    """Ids of words as little-endian 32-bit integers, filled on demand.

    The first ``most`` words are kept, the common ones among them.
    """

    def __init__(self, definition: str, most: int = 200_000):
        from tokenizers import Tokenizer

        super().__init__()
        self.most, self.merges = most, merger(json.loads(definition), "[^ ]+ ")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True

    def __missing__(self, word: str) -> bytes:
        if word[-1:] in (",", ".") and word[:-1].lower().isalpha():
            ids = self[word[:-1]] + self[word[-1]]
        elif word.isalpha() and unicodedata.is_normalized("NFC", word):
            # letters are lowered one by one, without regard to their place in the word
            lowered = "".join(map(str.lower, word))
            if not lowered.isalpha():
                ids = self.whole(word)
            else:
                ids = array("I", self.merges.encode_ordinary(lowered + " ")).tobytes()
        else:
            ids = self.whole(word)
        if len(self) < self.most:
            self[word] = ids
        return ids

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


def encoder(definition: str) -> Callable[[str], bytes]:
    """A function from a text to its ids as little-endian 32-bit integers.

    Takes the JSON of a byte-level tokenizer, or of one with word ends that drops white space.
    Names of special tokens in a text are ordinary text.
    """
    if not json.loads(definition)["model"]["end_of_word_suffix"]:
        merges = merger(json.loads(definition), BYTE_LEVEL_WORDS)
        return lambda text: array("I", merges.encode_ordinary(text)).tobytes()
    words = WordIds(definition)

    def encode(text: str) -> bytes:
        if UNUSUAL.search(text):
            return b"".join(map(words.__getitem__, text.split(" ")))
        spaced = CUT_OFF.sub(r" \g<0> ", text.lower())
        for other in "\n\t\r\v\f":
            spaced = spaced.replace(other, " ")
        return array("I", words.merges.encode_ordinary(spaced + " ")).tobytes()
    return encode


_ENCODERS: dict[int, Callable[[str], bytes]] = {}


def encode_documents(docs: DataFrame, tokenizer_file: str, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's ``ids`` (binary, little-endian 32-bit), ``end_id`` last, beside its ``key``.

    A null text is an empty one. The driver reads the tokenizer file and sends it along.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    sent, end = docs.sparkSession.sparkContext.broadcast(definition), array("I", [end_id]).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = hash(sent.value)
        if name not in _ENCODERS:  # workers serve many tasks and keep what they know
            _ENCODERS[name] = encoder(sent.value)
        ids = _ENCODERS[name]
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                found = pa.array([ids(t or "") + end for t in part.column(1).to_pylist()], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(0), found], ["key", "ids"])

    key_type = docs.schema[key].dataType.simpleString()
    found = docs.select(key, text).mapInArrow(encode, f"key {key_type}, ids binary")
    return found.withColumnRenamed("key", key)
