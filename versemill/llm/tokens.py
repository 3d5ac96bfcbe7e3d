"""Token ids of whole texts, for operators that pack or store them."""

from __future__ import annotations

import os
import re
import struct
from functools import cache

ID_TYPE = "<u4"
ID_BYTES = 4
DEFAULT_VOCABULARY = "word_bpe_49k.json"


def vocabulary_path(path: str | None = None) -> str:
    """``path``, or the word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


# Where punctuation closes a word. A tokenizer for words never joins a letter or digit with it.
_CLOSING = re.compile(rb"[!-/:-@\[-`{-~](?<=[a-z0-9].)[!-/:-@\[-`{-~]*(?!\S)")
# Byte-level vocabularies write a byte as the Latin-1 character of its number or, where that isn't printable, as one from U+0100 on.
_BYTE_LETTERS = {byte: 256 + n for n, byte in enumerate([*range(33), *range(127, 161), 173])}


class WordTokens(dict):
    """Token ids (little-endian, four bytes each) by white-space delimited word.

    For vocabularies that drop white space and case: the ids of a text are then those of
    its words in a row. Most new words are known ones with a capital or closing punctuation, so
    a text loses both before it is cut into words, and plain words skip the tokenizer's
    splitting. Remembered words are forgotten together once they are ``limit`` many, which
    bounds the memory of a Python worker.
    """

    def __init__(self, path: str, limit: int = 1_000_000):
        super().__init__()
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._model, self._normalizer = self._tokenizer.model, self._tokenizer.normalizer
        self._limit = limit

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= self._limit:
            self.clear()
        self[word] = found = self._new(word.decode())
        return found

    def _new(self, word: str) -> bytes:
        plain = word.lower() if word.isascii() else self._normalizer.normalize_str(word)
        if plain.isalpha():
            if not plain.isascii():
                plain = plain.encode().decode("latin-1").translate(_BYTE_LETTERS)
            ids = [token.id for token in self._model.tokenize(plain)]
        else:
            ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: bytes) -> bytes:
        # Case counts in a special token, and before a combining accent (U+0300 to U+033F), which joins some small letters only.
        if b"<|" not in text and b"\xcc" not in text:
            text = _CLOSING.sub(rb" \g<0>", text.lower())
        return b"".join(map(self.__getitem__, text.split()))


@cache
def word_tokens(path: str) -> WordTokens:
    """One per Python worker and vocabulary."""
    return WordTokens(path)
