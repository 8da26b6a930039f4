"""Token ids of whole texts, encoded piece by piece.

A byte-level tokenizer first splits a text by a pattern and then encodes every
piece by itself. Most pieces occur again and again, so their ids are remembered.
"""

from __future__ import annotations

import json
import re
import struct

from tokenizers import Tokenizer
from tokenizers.normalizers import ByteLevel

#: The pattern by which byte-level tokenizers split texts, as it reads for the characters of ``_USUAL``.
_PIECES = re.compile(r"'(?:s|t|re|ve|m|ll|d)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
#: Latin, Cyrillic, kana and Han letters, digits, white space, punctuation and signs: all libraries class them alike.
_USUAL = re.compile("[\t-\r -~ -±´-¸º»¿-ȠЀ-ҁ‐-‧‰-⁒"
                    "₠-€←-⇿ぁ-ゔァ-ヺ一-龥]*+")
#: Texts with other characters are cut only between two plain letters, before the space that parts them.
_BETWEEN_WORDS = re.compile("(?<=[A-Za-zÀ-ÖØ-öø-Ƞ])(?= [A-Za-zÀ-ÖØ-öø-Ƞ])")
#: How many pieces are remembered, and the longest of them in characters.
REMEMBERED, LONGEST_REMEMBERED = 1_000_000, 40


class Encoder:
    """The ids that a tokenizer file gives to texts, as little-endian unsigned 32-bit numbers.

    ``memory`` is a dictionary in which ids are remembered. A task passes the value of a
    broadcast empty dictionary: every Python worker has its own, which lasts from task to task.
    Names of special tokens stand for those tokens, or for themselves if ``plain_names``.
    """

    def __init__(self, path: str, memory: dict[str, bytes], plain_names: bool = False) -> None:
        self.tokenizer, self.memory = Tokenizer.from_file(path), memory
        self.tokenizer.encode_special_tokens = plain_names
        self.model, self.letters = self.tokenizer.model, ByteLevel()
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        splits = stored["pre_tokenizer"] or {}
        self.by_piece = (splits.get("type") == "ByteLevel" and splits.get("use_regex", True) and not splits["add_prefix_space"]
                         and not stored["normalizer"] and not stored["truncation"] and not stored["padding"])
        self.names = [token["content"] for token in stored["added_tokens"] if not (plain_names and token["special"])]

    def encode(self, text: str) -> bytes:
        if not self.by_piece or any(name in text for name in self.names):
            return self._packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        usual = _USUAL.fullmatch(text) is not None
        known = self.memory.get
        return b"".join([known(piece) or self._new(piece, usual)
                         for piece in (_PIECES.findall(text) if usual else _BETWEEN_WORDS.split(text))])

    def _new(self, piece: str, whole_piece: bool) -> bytes:
        """The ids of a piece not met before; ``whole_piece`` says that the tokenizer wouldn't split it further."""
        if whole_piece:
            # Printable ASCII stands for itself in the vocabulary, but for the space, which is U+0120.
            spelt = piece.replace(" ", "\u0120") if piece.isascii() and piece.isprintable() else self.letters.normalize_str(piece)
            ids = self._packed([token.id for token in self.model.tokenize(spelt)])
        else:
            ids = self._packed(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        if len(piece) <= LONGEST_REMEMBERED and len(self.memory) < REMEMBERED:
            self.memory[piece] = ids
        return ids

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)
