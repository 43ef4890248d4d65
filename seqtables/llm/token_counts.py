"""Exact token counts at every prefix of a text, for budgets and truncation.

``count_prefixes`` fills a table by dynamic programming, so that no text is
encoded anew for each of its prefixes.  From word to word, the count up to a
word is the count up to the word before plus the word's own tokens.  Inside a
short word of plain letters, the beginnings are words themselves; new words are
counted in alphabetical order, so that each beginning is encoded once, and every
worker keeps the counts of the words it has seen.  Inside other words, such as a
Chinese text without spaces, the last token of every prefix is the one that ends
there and stays apart from the last token of the text before it when the two are
encoded together; the count is one more than the count before it.

Column expressions over the table answer how many tokens a text has, whether
it fits a budget and where to cut it, without encoding it again.
"""

from __future__ import annotations

import json
import struct
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqtables.llm import tokens
from seqtables.plans.tables import read_table

CONTEXT_TOKENS = 2048
# Longer words have few beginnings in common.
LONG_WORD = 32
# Words whose counts a worker remembers (about 200 bytes each) before it starts afresh.
_KEPT_WORDS = 900_000
# Entries per Arrow batch handed back (8 bytes each), which bounds a worker's memory.
_ENTRIES = 2_000_000
# Pairs of tokens that a worker remembers before it starts afresh.
_KEPT_PAIRS = 500_000


@lru_cache(maxsize=2)
def prefix_counter(vocab: str) -> "PrefixCounter":
    """This worker's counter for a vocabulary."""
    return PrefixCounter(vocab)


class PrefixCounter:
    """Token counts at every character of a word, in time linear in its length."""

    def __init__(self, vocab: str):
        from tokenizers import Tokenizer

        content = json.loads(vocab)
        self._suffix = content["model"]["end_of_word_suffix"] or ""
        self._tokens = content["model"]["vocab"].keys()
        self._longest = max(map(len, self._tokens))
        closing = Tokenizer.from_str(vocab)
        content["model"]["end_of_word_suffix"] = None
        self._models = {True: closing.model, False: Tokenizer.from_str(json.dumps(content)).model}
        self._normalize = closing.normalizer.normalize_str
        self._split = closing.pre_tokenizer.pre_tokenize_str
        self._special = regex.compile("|".join(regex.escape(t["content"]) for t in content["added_tokens"]) or "(?!)")
        self._apart: dict[tuple[str, str, bool], bool] = {}

    def count(self, word: str) -> list[int]:
        """Tokens of the word's first 1, 2, ..., ``len(word)`` characters.

        Where a letter is written apart from its accents, prefixes that end
        between them count the whole letter.
        """
        counts, start = [0], 0
        for special in self._special.finditer(word):
            before = counts[-1]
            if special.start() > start:
                before += self._count_word(word[start : special.start()])[-1]
            until = self._count_word(word[start : special.end()])
            counts += [counts[-1] + n for n in until[:-1]] + [before + 1]
            start = special.end()
        return counts[1:] + [counts[-1] + n for n in self._count_word(word[start:])]

    def _count_word(self, word: str) -> list[int]:
        """Counts for a word without special tokens."""
        whole = list(word) if unicodedata.is_normalized("NFC", word) else regex.findall(r"\X", word)
        read = [c.lower() if c.isascii() else self._normalize(c) for c in whole]
        text = "".join(read)
        counts, before, at = [0], 0, 0
        for spelt, (start, end) in self._split(text):
            counts += [before] * (start - at)
            piece = text[start:end]
            if piece[0] == "'" and piece[1:].isalpha():
                # A contraction such as 're is split off only when complete; its parts are tokens of their own.
                own = [*range(1, len(piece)), len(self._models[True].tokenize(spelt))]
            else:
                each = self._count_piece(spelt)
                own = each if piece.isascii() else [
                    each[n - 1] for n in np.cumsum([len(c.encode()) for c in piece]).tolist()]
            counts += [before + n for n in own]
            before, at = counts[-1], end
        counts += [before] * (len(text) - at)
        found, at = [], 0
        for group, normal in zip(whole, read):
            at += len(normal)
            found += [counts[at]] * len(group)
        return found

    def _count_piece(self, spelt: str) -> list[int]:
        """Counts at every byte of a piece that the splitter leaves whole."""
        last, opened, closed = [""], [0], []
        for end in range(1, len(spelt) + 1):
            starts = range(max(0, end - self._longest), end)
            closed.append(opened[self._last_token(spelt, starts, end, last, True)] + 1)
            start = self._last_token(spelt, starts, end, last, False)
            last.append(spelt[start:end])
            opened.append(opened[start] + 1)
        return closed

    def _last_token(self, spelt: str, starts: range, end: int, last: list[str], closing: bool) -> int:
        """Where the last token of ``spelt[:end]`` starts; ``closing`` if the piece ends there."""
        suffix = self._suffix if closing else ""
        for start in starts:
            token = spelt[start:end]
            if token + suffix in self._tokens and self._stay_apart(last[start], token, closing):
                return start
        raise ValueError(f"the vocabulary cannot spell {spelt[:end]!r}")

    def _stay_apart(self, left: str, right: str, closing: bool) -> bool:
        """Whether the text of two tokens is encoded as just these two (of one, if ``left`` is empty)."""
        key = (left, right, closing)
        known = self._apart.get(key)
        if known is None:
            if len(self._apart) > _KEPT_PAIRS:
                self._apart.clear()
            suffix = self._suffix if closing else ""
            found = [t.value for t in self._models[closing].tokenize(left + right)]
            known = self._apart[key] = found == ([left] if left else []) + [right + suffix]
        return known


@lru_cache(maxsize=2)
def word_counter(vocab: str, long_word: int) -> "WordCounter":
    """This worker's counts of the words it has seen."""
    return WordCounter(vocab, long_word)


class WordCounter(dict):
    """Maps a word to its token counts at 0, 1, ..., ``len(word)`` characters, as little-endian 32-bit numbers."""

    def __init__(self, vocab: str, long_word: int):
        from tokenizers import models

        super().__init__()
        self._last = "", self._packed([0])
        self._vocab = vocab
        self._long_word = long_word
        self._encoder = tokens.encoder(vocab)
        # Without the model's own store, which words that are new each time only slow down.
        options = {k: v for k, v in json.loads(vocab)["model"].items() if k != "type" and v is not None}
        options["merges"] = [tuple(m.split(" ") if isinstance(m, str) else m) for m in options["merges"]]
        self._tokenize = models.BPE(**options, cache_capacity=0).tokenize

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of each text's first 0, 1, ..., ``len(text)`` characters, one text after the other.

        Returned after the places where each text's counts start, the last of
        which is their end.  A word is looked up once for all texts.
        """
        if len(self) > _KEPT_WORDS:
            self.clear()
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        # In order, so that a new word shares its beginning with the one before.
        new = [word for word in distinct if word not in self and len(word) <= tokens.LONG_WORD]
        for word in sorted(new, key=str.lower):
            self[word]
        known = pa.array(map(self.__getitem__, distinct), pa.large_binary())
        found = known.take(words.indices)
        starts = np.frombuffer(found.buffers()[1], np.int64, len(found) + 1) // 4
        counts = np.frombuffer(found.buffers()[2], "<i4", starts[-1])

        first = split.offsets.to_numpy()
        before = np.append(0, np.cumsum(counts[starts[1:] - 1]))
        within = before[:-1] - np.repeat(before[first[:-1]], np.diff(first))
        return starts[first], counts + np.repeat(within.astype(np.int32), np.diff(starts))

    def __missing__(self, word: str) -> bytes:
        plain = len(word) <= self._long_word and tokens.PLAIN.fullmatch(word)
        if not plain:
            counts = self._packed(self._count_any(word))
        elif plain[2]:
            counts = self[plain[1].lower()]
            letters = int.from_bytes(counts[-4:], "little")
            counts += self._packed([letters + n for n in memoryview(self[plain[2]]).cast("i")[1:]])
        elif word.islower():
            counts = self._count_letters(word)
        else:
            counts = self[word.lower()]
        if len(word) <= tokens.LONG_WORD:
            self[word] = counts
        return counts

    def _count_letters(self, word: str) -> bytes:
        """Counts for a word of small Latin letters; those it shares with the last such word are taken over."""
        last, counts = self._last
        end = len(last)
        while not word.startswith(last[:end]):
            end -= 1
        counts, spelt = counts[: 4 * (end + 1)], word[:end].translate(self._encoder.spelling)
        for letter in word[end:]:
            spelt += self._encoder.spelling.get(ord(letter), letter)
            counts += len(self._tokenize(spelt)).to_bytes(4, "little")
        self._last = word, counts
        return counts

    @staticmethod
    def _packed(counts: list[int]) -> bytes:
        return struct.pack(f"<{len(counts)}i", *counts)

    def _count_any(self, word: str) -> list[int]:
        if not word:
            return [0]
        if len(word) <= self._long_word and not unicodedata.is_normalized("NFC", word):
            return [len(self._encoder[word[:end]]) // 4 if end else 0 for end in range(len(word) + 1)]
        return [0, *prefix_counter(self._vocab).count(word)[:-1], len(self._encoder[word]) // 4]


def count_prefixes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   vocab: str | None = None, long_word: int = LONG_WORD) -> DataFrame:
    """Per row: its id, ``ends`` and ``counts``.

    ``counts[i]`` is the number of tokens of the text's first ``ends[i]``
    characters, with an entry for every prefix of the text, from the empty one
    to the whole.  ``counts`` may fall inside a word, where a letter completes
    a longer token.  Plain words of up to ``long_word`` characters have the
    counts of their beginnings looked up, others take time linear in their
    length.  A null text counts as empty; repeated
    rows are counted each; other columns are ignored.
    """
    vocab = vocab or tokens.vocabulary()
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = word_counter(vocab, long_word).count
        for batch in filter(len, batches):
            held = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(), dtype=np.int64)
            cuts = np.flatnonzero(np.diff(held // _ENTRIES)) + 1
            for start, end in pairwise([0, *cuts.tolist(), batch.num_rows]):
                ids, texts = (c.slice(start, end - start) for c in batch.columns)
                starts, counts = count(texts)
                ends = np.arange(len(counts)) - np.repeat(starts[:-1], np.diff(starts))
                lists = [pa.ListArray.from_arrays(starts.astype(np.int32), x.astype(np.int32)) for x in (ends, counts)]
                yield pa.RecordBatch.from_arrays([ids, *lists], ["id", "ends", "counts"])

    counted = source.mapInArrow(run, f"id {id_type}, ends array<int>, counts array<int>")
    return counted.withColumnRenamed("id", id_col)


def total_tokens(counts: Column) -> Column:
    """Tokens of the whole text."""
    return F.element_at(counts, -1).cast("long")


def characters_within(ends: Column, counts: Column, budget: int) -> Column:
    """Characters of the longest counted prefix of at most ``budget`` tokens; 0 if there is none."""
    fitting = F.array_max(F.zip_with(ends, counts, lambda end, n: F.when(n <= budget, end)))
    return F.when(total_tokens(counts) <= budget, F.element_at(ends, -1)).otherwise(F.coalesce(fitting, F.lit(0)))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and where to cut those above the context length."""
    docs = read_table(spark, tables_dir, "documents")
    counted = count_prefixes(docs.withColumn("key", F.struct("doc_id", F.octet_length("text").alias("n_bytes"))), "key")
    return counted.select(
        "key.doc_id",
        F.coalesce("key.n_bytes", F.lit(0)).cast("long").alias("n_bytes"),
        total_tokens(F.col("counts")).alias("n_tokens"),
        (total_tokens(F.col("counts")) > CONTEXT_TOKENS).alias("over_limit"),
        characters_within(F.col("ends"), F.col("counts"), CONTEXT_TOKENS).alias("fitting_chars"),
    )
