"""Token ids of texts under a public byte-level BPE file whose tokens never cross white space.

Words come back again and again, so each worker keeps the ids of the words it
has seen and asks the tokenizer only about new ones.
"""

from __future__ import annotations

import re

import numpy as np
from tokenizers import Tokenizer

# Latin letters in their composed form, which the tokenizer only lower-cases, and ASCII punctuation.
_LETTERS = "[A-Za-zÀ-ÖØ-öø-ÿ]+"
_PLAIN = re.compile(_LETTERS)
_LETTERS_AND_MARKS = re.compile(f"({_LETTERS})([!-/:-@\\[-`{{-~]+)")
KEPT_WORDS = 1_000_000

# Byte-level models spell a byte as its own Latin-1 character where that is printable, else as one from U+0100 on.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_SPELLING = {b: b for b in _PRINTABLE} | {b: 0x100 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class WordIds(dict):
    """Little-endian 32-bit ids of each word (bytes), filled as words are asked for."""

    def __init__(self, model: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(model)
        self.merges = self.tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if _PLAIN.fullmatch(text):
            lower = text.lower()
            if lower != text:
                ids = self[lower.encode()]
            else:
                spelled = text if text.isascii() else word.decode("latin-1").translate(BYTE_SPELLING)
                ids = np.array([t.id for t in self.merges.tokenize(spelled)], "<u4").tobytes()
        elif parts := _LETTERS_AND_MARKS.fullmatch(text):
            ids = self[parts[1].encode()] + self[parts[2].encode()]
        else:
            ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids

    def of(self, text: bytes) -> bytes:
        """The ids of a whole text."""
        if len(self) > KEPT_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, text.split()))


_loaded: dict[str, WordIds] = {}


def word_ids(model: str) -> WordIds:
    """The ids kept by this worker for a tokenizer, given as the text of its file."""
    if model not in _loaded:
        _loaded.clear()
        _loaded[model] = WordIds(model)
    return _loaded[model]
