"""Exact token ids from a ``tokenizers`` vocabulary file, encoded word by word.

A vocabulary whose splitter drops white space never joins characters across
it, so a text's ids are the ids of its white-space separated words, one after
the other.  Words repeat far more often than texts, and each worker keeps the
ids of those it has seen.
"""

from __future__ import annotations

import os
import re
import struct
from functools import lru_cache

WORD_VOCABULARY = "word_bpe_49k.json"
# Words kept per worker (about 200 bytes each); the store then starts afresh.
_KEPT_WORDS = 600_000
# Longer words are encoded each time, so one odd text can't fill the store.
LONG_WORD = 200
# Latin letters, then punctuation without apostrophes: the splitter parts such a word there and nowhere else.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


def vocabulary(path: str | None = None) -> str:
    """The vocabulary file's content; by default ``word_bpe_49k.json`` in ``TOKENIZER_DIR``.

    It is read where the job is planned and travels with the tasks, so
    executors need no copy of the file.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)
    with open(path, encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=2)
def encoder(vocab: str) -> "WordEncoder":
    """This worker's encoder for a vocabulary."""
    return WordEncoder(vocab)


class WordEncoder(dict):
    """Maps a word to its ids, as little-endian unsigned 32-bit numbers."""

    def __init__(self, vocab: str):
        from tokenizers import Tokenizer

        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(vocab)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # The model itself reads letters as the byte-level splitter spells them.
        spell = self._tokenizer.pre_tokenizer.pre_tokenize_str
        self.spelling = {ord(c): spell(c)[0][0] for c in map(chr, range(0xDF, 0x100)) if c != "÷"}

    def encode(self, text: str) -> tuple[list[str], list[bytes]]:
        """The text's words and each one's ids."""
        if len(self) > _KEPT_WORDS:
            self.clear()
        words = text.replace("\n", " ").split(" ")
        return words, list(map(self.__getitem__, words))

    def __missing__(self, word: str) -> bytes:
        plain = len(word) <= LONG_WORD and PLAIN.fullmatch(word)
        if not plain:
            ids = self._packed(self._tokenizer.encode(word, add_special_tokens=False).ids)
        elif plain[2] or not word.islower():
            ids = self[plain[1].lower()] + (self[plain[2]] if plain[2] else b"")
        else:
            ids = self._packed([t.id for t in self.letter_tokens(word)])
        if len(word) <= LONG_WORD:
            self[word] = ids
        return ids

    def letter_tokens(self, word: str) -> list:
        """The tokens of a word of small Latin letters."""
        return self._tokenizer.model.tokenize(word if word.isascii() else word.translate(self.spelling))

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)
