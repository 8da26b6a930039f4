"""Piecewise encoding against the tokenizer itself."""

from __future__ import annotations

import os
import sys

import numpy as np
from tokenizers import Tokenizer

from venuescope.llm.tokens import _USUAL, Encoder


def test_every_usual_character_splits_as_in_the_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, encoder = Tokenizer.from_file(path), Encoder(path, {})
    characters = [c for c in map(chr, range(0xD800)) if _USUAL.fullmatch(c)]
    assert len(characters) > 20_000
    texts = [f"a{c}b {c}1{c} {c}{c}.{c} \n{c} x{c}" for c in characters]
    want = tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [t for t, w in zip(texts, want) if np.frombuffer(encoder.encode(t), "<u4").tolist() != w.ids] == []


def test_names_of_special_tokens_and_rare_characters():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rare = "".join(map(chr, range(0x2150, 0x2190))) + "\x1c\x85  \U0001F600\U0001F600 x" + chr(sys.maxunicode)
    for plain in (False, True):
        tokenizer, encoder = Tokenizer.from_file(path), Encoder(path, {}, plain_names=plain)
        tokenizer.encode_special_tokens = plain
        for text in ("", "one <|endoftext|> two", "it's ² words " + rare + " and more words", rare):
            assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
