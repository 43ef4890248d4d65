"""Exact duplicates in a corpus that arrives in batches.

Texts are equal if nothing but ASCII white space tells them apart.  Each batch
is reduced to its distinct texts first, so a text copied a million times is one
row from then on.  What a batch adds becomes an immutable snapshot with binary
fuse filters, about nine bits for each of its digests.  Later batches ask these
filters instead of the snapshot's own digests; only the few they accept are
joined with the exact ones, and their texts are compared byte by byte.

Filters are rows of a table, one for each bucket of some ten thousand digests,
so neither building nor asking one needs more than that in a task.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqtables.plans.tables import read_table
from seqtables.session import materialize

SPACE = r"[\x20\x09-\x0D]+"
# Digests of a filter on average, and of a new batch that one task looks up in it.
BUCKET_KEYS = 1 << 15
BATCHES = 2
# Groups that hold more than this fraction of all rows are joined by broadcast: there can't be more than its inverse.
HOT_SHARE = 0.001
_FIT_SEEDS = 100
# Bits of the bitmaps that Spark aggregates.
BITMAP_BITS = 32_768


class FuseFilter(NamedTuple):
    """A fixed set of 64-bit keys: accepts every member, and one in 256 other keys.

    A key owns a cell in each of three neighbouring segments; for members these
    cells' exclusive or is the key's fingerprint.
    """

    seed: int
    segment_bits: int
    cells: np.ndarray

    def _look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Three cells and the fingerprint of each key."""
        h = (keys + np.uint64(self.seed)) * np.uint64(0x9E3779B97F4A7C15)
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        h ^= h >> np.uint64(32)
        size, low = 1 << self.segment_bits, np.uint64((1 << self.segment_bits) - 1)
        first = ((h >> np.uint64(32)) * np.uint64(len(self.cells) - 2 * size)) >> np.uint64(32)
        second = (first + np.uint64(size)) ^ (h & low)
        third = (first + np.uint64(2 * size)) ^ ((h >> np.uint64(self.segment_bits)) & low)
        marks = (h * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(56)
        return np.stack([first, second, third]).astype(np.int64), marks.astype(np.uint8)

    def accepts(self, keys: np.ndarray) -> np.ndarray:
        cells, marks = self._look_up(keys)
        return np.bitwise_xor.reduce(self.cells[cells]) == marks

    def _filled(self, keys: np.ndarray) -> bool:
        """Fill the cells for distinct ``keys``; false if this seed leaves some without a cell of their own.

        Keys that have a cell to themselves are set aside, which frees cells
        for others, wave by wave.  In reverse order each then sets its cell,
        and no later one changes the other two.
        """
        cells, marks = self._look_up(keys)
        held = np.bincount(cells.ravel(), minlength=len(self.cells))
        holder = np.zeros(len(self.cells), np.int64)
        np.bitwise_xor.at(holder, cells, np.arange(len(keys)))
        waves, free = [], np.flatnonzero(held == 1)
        while len(free):
            own, at = np.unique(holder[free], return_index=True)
            waves.append((own, free[at]))
            touched = cells[:, own]
            np.subtract.at(held, touched, 1)
            np.bitwise_xor.at(holder, touched, own)
            touched = np.unique(touched)
            free = touched[held[touched] == 1]
        for own, at in reversed(waves):
            self.cells[at] = marks[own] ^ np.bitwise_xor.reduce(self.cells[cells[:, own]])
        return sum(len(own) for own, _ in waves) == len(keys)


def build_filter(keys: np.ndarray) -> FuseFilter:
    """The filter of a set of 64-bit keys, with the usual sizes for three cells a key."""
    keys = np.unique(keys)
    n = max(2, len(keys))
    bits = min(18, int(math.log(n) / math.log(3.33) + 2.25))
    room = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
    length = (max(1, math.ceil(room / (1 << bits)) - 2) + 2) << bits
    for seed in range(_FIT_SEEDS):
        made = FuseFilter(seed, bits, np.zeros(length, np.uint8))
        if made._filled(keys):
            return made
    raise RuntimeError(f"no seed below {_FIT_SEEDS} fits {len(keys)} keys")


class Snapshot(NamedTuple):
    """Distinct texts of earlier batches: ``groups(digest, best, members)`` and the filters of their digests."""

    groups: DataFrame
    filters: DataFrame
    buckets: int


def _bucketed(groups: DataFrame, buckets: int) -> DataFrame:
    """``digest, key, bucket``; buckets follow from the key alone."""
    key = F.xxhash64("digest")
    return groups.select("digest", key.alias("key"), F.pmod(F.shiftright(key, 7), F.lit(buckets)).alias("bucket"))


def take_snapshot(groups: DataFrame) -> Snapshot:
    """Store distinct texts with one filter per bucket of digests."""
    groups = materialize(groups)
    buckets = max(1, math.ceil(groups.count() / BUCKET_KEYS))

    def build(table: pa.Table) -> pa.Table:
        made = build_filter(table["key"].to_numpy().astype(np.uint64))
        return pa.table({"bucket": table["bucket"][:1], "seed": [made.seed], "segment_bits": [made.segment_bits],
                         "cells": pa.array([made.cells.tobytes()], pa.binary())})

    filters = _bucketed(groups, buckets).select("bucket", "key").groupBy("bucket").applyInArrow(
        build, "bucket long, seed long, segment_bits long, cells binary")
    return Snapshot(groups, materialize(filters), buckets)


def screen(groups: DataFrame, snapshot: Snapshot) -> DataFrame:
    """The digests of ``groups`` that the snapshot's filters accept: all that it holds and about 0.4 % of the others."""
    asked = groups.count()
    parts = max(1, math.ceil(asked / snapshot.buckets / BUCKET_KEYS))
    left = _bucketed(groups, snapshot.buckets).withColumn("part", F.pmod("key", F.lit(parts)))
    right = snapshot.filters.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))

    def accepted(keys: pa.Table, filters: pa.Table) -> pa.Table:
        if not len(keys) or not len(filters):
            return keys.select(["digest"])[:0]
        made = FuseFilter(filters["seed"][0].as_py(), filters["segment_bits"][0].as_py(),
                          np.frombuffer(filters["cells"][0].as_py(), np.uint8))
        return keys.select(["digest"]).filter(pa.array(made.accepts(keys["key"].to_numpy().astype(np.uint64))))

    by = ("bucket", "part")
    return left.groupBy(*by).cogroup(right.groupBy(*by)).applyInArrow(accepted, "digest string")


def without_space(text: Column) -> Column:
    """A text without its ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, "")


def may_hold(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is among ``wanted(own_id)``, and few others, found without moving a text.

    Each wanted id sets one bit, of sixteen for every id up to a broadcast of
    16 MB; many more ids than that let more of the others pass.
    """
    blocks = 1 << min(12, max(0, math.ceil(math.log2(max(1, wanted.count() * 16 / BITMAP_BITS)))))

    def place(key: Column) -> tuple[Column, Column]:
        at = F.pmod(F.xxhash64(key), F.lit(blocks * BITMAP_BITS))
        return F.floor(at / BITMAP_BITS), at % BITMAP_BITS

    block, bit = place(F.col("own_id"))
    bitmaps = wanted.groupBy(block.alias("block")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    block, bit = place(F.col("doc_id"))
    byte = F.conv(F.hex(F.substring("bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, (bit % 8).cast("int")) == 1
    return docs.join(F.broadcast(bitmaps), (block == F.col("block")) & is_set, "left_semi")


def known_texts(groups: DataFrame, snapshot: Snapshot, texts: DataFrame) -> DataFrame:
    """The rows of ``groups`` whose text the snapshot holds, byte for byte.

    ``texts(doc_id, text)`` has the documents of both.  Different texts of one
    digest would stop the job rather than lose one of them.
    """
    held = snapshot.groups.select("digest", F.col("best.doc_id").alias("old_id"))
    hits = materialize(groups.join(screen(groups, snapshot), "digest", "left_semi").join(held, "digest"))
    wanted = materialize(hits.select("digest", F.explode(F.array("best.doc_id", "old_id")).alias("own_id")).distinct())
    plain = without_space(F.col("text"))
    read = may_hold(texts, wanted).join(wanted, F.col("doc_id").eqNullSafe(F.col("own_id"))).select(
        "digest", plain.alias("plain")).where(F.sha2("plain", 256) == F.col("digest"))
    same = F.when(F.min("plain") == F.max("plain"), True).otherwise(F.raise_error(F.lit("different texts share a digest")))
    return hits.join(read.groupBy("digest").agg(same.alias("same")).where("same"), "digest").select(*groups.columns)


def exact_duplicates(docs: DataFrame, batch: Column, batches: int) -> DataFrame:
    """Per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``batch`` numbers the batch of each document from 0 to ``batches - 1``.
    Of equal texts the longest original stays, then the one of smallest
    ``doc_id`` (null last).  Null texts count as empty, which are all equal.
    Rows that repeat a ``doc_id`` are all returned, each counts in
    ``group_size``, and ``kept`` is the same for copies of one row.  Other
    columns are ignored.
    """
    texts = docs.select("doc_id", "text")
    rows = materialize(docs.select(
        "doc_id", F.sha2(without_space(F.col("text")), 256).alias("digest"),
        F.length(F.coalesce("text", F.lit(""))).alias("chars"), batch.alias("batch")))
    order = F.struct((-F.col("chars")).alias("shortness"), F.col("doc_id").isNull().alias("unnamed"), "doc_id")
    snapshots: list[Snapshot] = []
    found: list[DataFrame] = []
    for k in range(batches):
        groups = materialize(rows.where(F.col("batch") == k).groupBy("digest").agg(
            F.min(order).alias("best"), F.count(F.lit(1)).alias("members")))
        known = [materialize(known_texts(groups, snapshot, texts)) for snapshot in snapshots]
        new = reduce(lambda left, seen: left.join(seen, "digest", "left_anti"), known, groups)
        if k < batches - 1:
            snapshots.append(take_snapshot(new))
            new = snapshots[-1].groups
        found += [new, *known]
    total = materialize(reduce(DataFrame.unionByName, found).groupBy("digest").agg(F.min("best").alias("best"), F.sum("members").alias("members")))
    return _with_groups(rows, total).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), F.col("members").alias("group_size"),
        order.eqNullSafe(F.col("best")).alias("kept"), F.col("digest").alias("text_sha256"))


def _with_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """``rows`` with the columns of their group; the rows of very large groups stay where they are."""
    is_hot = F.col("members") > rows.count() * HOT_SHARE
    hot = F.broadcast(groups.where(is_hot))
    others = rows.join(hot.select("digest"), "digest", "left_anti").join(groups.where(~is_hot), "digest")
    return rows.join(hot, "digest").unionByName(others)


def document_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document that stays for each one, with half of the corpus checked against a snapshot of the other."""
    docs = read_table(spark, tables_dir, "documents")
    return exact_duplicates(docs, F.pmod(F.xxhash64("doc_id"), F.lit(BATCHES)), BATCHES)
