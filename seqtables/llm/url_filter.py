"""Host and path rules for URLs, looked up in a cascade of Bloom filters.

A rule names a host, with all its subdomains, and the start of a path.  A URL
can only fit rules made of one of its host's suffixes and one of its path's
beginnings, so the candidate keys of all URLs are the complete universe of
keys that will ever be asked for.  Level 1 of the cascade holds the listed
keys, level 2 the universe's keys that level 1 wrongly accepts, level 3 the
listed keys that level 2 accepts, and so on until a level accepts none
wrongly.  Over that universe membership is exact, and a scan of the URLs needs
the filters only: no join.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqtables.plans.tables import read_table


class UrlRule(NamedTuple):
    host: str
    path: str
    verdict: str


RULES = (
    UrlRule("net", "/", "block"),
    UrlRule("example.net", "/en/", "allow"),
    UrlRule("example.com", "/de/", "block"),
    UrlRule("org", "/fr/", "allow"),
)
# Words that mark a host for blocking when they stand alone or between dashes in one of its labels.
BLOCKED_WORDS = ("spam", "casino", "pills", "viagra", "porn", "xxx", "malware", "phishing")
# Chance of a filter to accept a key that it doesn't hold.
_FALSE_ACCEPTS = 0.01
# Largest filter that travels with every task: 16 MB, about 14 million keys.
MOST_BITS = 1 << 27
# Smallest first filter for URLs: a short list then accepts hardly any key wrongly, however many pages there are.
FIRST_BITS = 1 << 20


class BloomFilter:
    """A set of 64-bit key hashes that accepts every member and few others."""

    def __init__(self, hashes: np.ndarray, level: int, least_bits: int = 64):
        bits = max(least_bits, math.ceil(len(hashes) * -math.log(_FALSE_ACCEPTS) / math.log(2) ** 2))
        if bits > MOST_BITS:
            raise ValueError(f"{len(hashes)} keys need a filter of {bits} bits; join such a list instead")
        self._level, self._size = level, bits
        self._probes = max(1, round(math.log(2) * bits / max(1, len(hashes))))
        self._bits = np.zeros(bits, bool)
        self._bits[self._places(hashes)] = True
        self._bits = np.packbits(self._bits)

    def _places(self, hashes: np.ndarray) -> np.ndarray:
        """Bits of each key, one row per probe; every level mixes the hashes anew."""
        h = (hashes.astype(np.uint64) + np.uint64(self._level)) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(31)
        step = (h * np.uint64(0xBF58476D1CE4E5B9)) | np.uint64(1)
        with np.errstate(over="ignore"):
            probes = h + np.arange(min(self._probes, 16), dtype=np.uint64)[:, None] * step
        return (probes >> np.uint64(11)) % np.uint64(self._size)

    def accepts(self, hashes: np.ndarray) -> np.ndarray:
        at = self._places(hashes)
        return (self._bits[at >> np.uint64(3)] >> (np.uint64(7) - (at & np.uint64(7))).astype(np.uint8) & 1).all(0)


class Cascade:
    """Exact membership of a listed set among the keys of a universe."""

    def __init__(self) -> None:
        self.levels: list[BloomFilter] = []

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """A key accepted by an odd number of levels in a row is listed."""
        depth = np.zeros(len(hashes), np.int64)
        left = np.arange(len(hashes))
        for level in self.levels:
            left = left[level.accepts(hashes[left])]
            depth[left] += 1
        return depth % 2 == 1


def key_hash(*parts: Column) -> Column:
    return F.xxhash64(*parts)


def build_cascade(listed: np.ndarray, universe: DataFrame, first_bits: int = 64) -> Cascade:
    """A cascade for the ``listed`` key hashes over ``universe(key)``, a column of key hashes.

    Each even level gathers only the universe's keys that all levels so far
    accept wrongly: about one in a hundred of the last such set's size at
    first, then of the listed keys'.  A first filter of at least ``first_bits``
    leaves fewer to gather.
    """
    listed = np.unique(listed.astype(np.int64))
    cascade, inside, outside = Cascade(), listed, None
    while True:
        cascade.levels.append(BloomFilter(inside, len(cascade.levels), 64 if cascade.levels else first_bits))
        if outside is None:
            wrong = _accepted(universe, cascade.levels[0])
            outside = np.setdiff1d(wrong, listed)
        else:
            outside = outside[cascade.levels[-1].accepts(outside)]
        if not len(outside):
            return cascade
        inside, outside = outside, inside


def _accepted(universe: DataFrame, level: BloomFilter) -> np.ndarray:
    """The distinct keys of the universe that a filter accepts."""

    @F.pandas_udf("boolean")
    def accepts(key: pd.Series) -> pd.Series:
        return pd.Series(level.accepts(key.to_numpy(np.int64)))

    return universe.where(accepts("key")).distinct().toPandas()["key"].to_numpy(np.int64)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    found = F.coalesce(url.contains("://"), F.lit(False))
    rest = F.substring(url, F.locate("://", url) + 3, F.length(url))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, "(?s)^[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.when(found, lower).otherwise(""), F.when(found, path).otherwise("")


def candidate_keys(host: Column, path: Column, path_lengths: Iterable[int]) -> Column:
    """Every rule that could fit: an array of ``length, host, path, key``, longest first.

    ``path_lengths`` are the lengths of the listed rules' paths; no other
    beginning of a path can be listed.
    """
    labels = F.split(host, r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )

    def keys(suffix: Column) -> Column:
        starts = F.array(*[F.substring(path, 1, n) for n in sorted(set(path_lengths))])
        return F.transform(starts, lambda start: F.struct(
            (F.length(suffix) + F.length(start)).alias("length"), suffix.alias("host"), start.alias("path"),
            key_hash(suffix, start).alias("key"),
        ))

    return F.reverse(F.array_sort(F.array_distinct(F.flatten(F.transform(suffixes, keys)))))


def host_words(host: Column) -> Column:
    """The words of a host, split at dots and dashes, as ``key`` hashes."""
    return F.transform(F.array_distinct(F.split(host, "[.-]")), lambda w: key_hash(F.lit("word"), w))


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES, blocked_words: tuple[str, ...] = BLOCKED_WORDS,
               url_col: str = "url") -> DataFrame:
    """``pages`` plus a struct ``judged`` of ``host, path, rule, verdict``.

    The longest listed rule that fits decides.  Where none fits, ``rule`` is
    null and a host with a blocked word is blocked; all others, null and
    malformed URLs among them, are allowed.
    """
    spark = pages.sparkSession
    host, path = url_parts(F.col(url_col))
    parts = pages.withColumns({"_url_host": host, "_url_path": path})
    keyed = parts.withColumns({
        "_url_keys": candidate_keys(F.col("_url_host"), F.col("_url_path"), [len(r.path) for r in rules]),
        "_url_words": host_words(F.col("_url_host")),
    })
    lists = spark.range(1).select(F.array(
        *[key_hash(F.lit(r.host), F.lit(r.path)) for r in rules],
        *[key_hash(F.lit("word"), F.lit(w)) for w in blocked_words],
    ).alias("keys")).first()
    universe = keyed.select(F.explode(F.concat(F.transform("_url_keys", lambda k: k["key"]), "_url_words")).alias("key"))
    cascade = build_cascade(np.array(lists["keys"], np.int64), universe, FIRST_BITS)

    @F.pandas_udf("array<boolean>")
    def listed(keys: pd.Series) -> pd.Series:
        sizes = keys.map(len).to_numpy()
        found = cascade.contains(np.concatenate([np.zeros(0, np.int64), *keys]).astype(np.int64))
        return pd.Series([part.tolist() for part in np.split(found, np.cumsum(sizes)[:-1])])

    verdicts = F.create_map(*[F.lit(x) for r in rules for x in (r.host + r.path, r.verdict)])
    fits = F.filter("_url_keys", lambda k, i: F.get(F.col("_url_listed"), i))
    rule = F.concat(F.get(fits, F.lit(0))["host"], F.get(fits, F.lit(0))["path"])
    marked = F.exists(F.slice("_url_listed", F.size("_url_keys") + 1, F.size("_url_words")), lambda x: x)
    return (
        keyed.withColumn("_url_listed", listed(F.concat(F.transform("_url_keys", lambda k: k["key"]), "_url_words")))
        .withColumn("_url_rule", rule)
        .select(*[F.col(c) for c in pages.columns], F.struct(
            F.col("_url_host").alias("host"), F.col("_url_path").alias("path"), F.col("_url_rule").alias("rule"),
            F.coalesce(verdicts[F.col("_url_rule")], F.when(marked, "block").otherwise("allow")).alias("verdict"),
        ).alias("judged"))
    )


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: host, path, the rule that decides and the verdict."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "judged.*")
