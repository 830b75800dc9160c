"""Token ids of whole texts, by way of their distinct words."""

from __future__ import annotations

import functools
import os

from tokenizers import Tokenizer

#: Words remembered by one Python worker.
REMEMBERED = 1_000_000
# Byte-level vocabularies write bytes as visible characters: these move past 255.
_VISIBLE = {byte: chr(256 + i) for i, byte in enumerate([*range(33), *range(127, 161), 173])}


class WordTokenizer(dict):
    """Ids of a byte-level tokenizer that lower-cases, drops white space and splits
    letters from all else. A text's ids are then its words' ids in a row, so each
    distinct word is encoded once and remembered: as a dict, from word to ids.
    """

    def __init__(self, path: str):
        super().__init__({"": b""})
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.packed = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]

    def __missing__(self, word: str) -> bytes:
        packed = self.packed
        # Latin letters need no normalizing but lower case, and are one pre-token.
        if word.isalpha() and max(word) < "ɐ" and "İ" not in word:
            plain = word.lower()
            if not plain.isascii():
                plain = plain.encode().decode("latin-1").translate(_VISIBLE)
            ids = b"".join([packed[token.id] for token in self.model.tokenize(plain)])
        elif word[-1] in ",." and word[:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1]]
        else:
            ids = b"".join([packed[i] for i in self.tokenizer.encode(word, add_special_tokens=False).ids])
        self[word] = ids
        return ids

    def ids(self, text: str) -> bytes:
        """Little-endian unsigned 32-bit ids."""
        if len(self) > REMEMBERED:
            self.clear()
            self[""] = b""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@functools.cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One for each path and Python worker, so that tasks share what it remembers."""
    return WordTokenizer(path)
