"""Ids of texts against the tokenizers library."""

from __future__ import annotations

import os
from array import array
from timeit import repeat

import pytest

from tallykit.llm.tokens import CUT_OFF, UNUSUAL, encoder

TEXTS = ["", "a   b", " x", "  y  ", "a \n b", "a \t \n c", "don't stop, it's", "<|endoftext|> a", "é Σας ΟΔΟΣ, İ.", "5, x7. ...,",
         "Café\r\nÜber_all 12.5", "日本語, テ", "''s it'll'd 'x_y' a_'re 3's", "éa ǅ ẞ", "K ª º ʰa"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_those_of_the_library(name):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        definition = f.read()
    library = Tokenizer.from_str(definition)
    library.encode_special_tokens = True
    encode = encoder(definition)
    for text in TEXTS:
        assert array("I", encode(text)).tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_letters_are_skipped_while_signs_are_cut_off():
    letters = "some words without any signs " * 20_000
    cut, plain = (min(repeat(lambda: pattern.search(letters), number=1, repeat=7)) for pattern in (CUT_OFF, UNUSUAL))
    assert cut < 5 * plain
