"""Mixing sources of documents to target weights.

Each source is cut into a fixed number of blocks by a hash of the document, so
blocks need no sorting and a hot source is as finely cut as any other; a small
source has about a block for each document.  From the measured block sizes
every source gets a quota of block copies that meets its target.  A splitting
tree then deals the quotas out to output shards: at each node the two halves
receive multivariate hypergeometric shares of what is left, exactly as if all
drawn blocks had been shuffled together and cut into shards.  Each source's
blocks follow a random permutation and shards take disjoint stretches of it; a
shard's documents are shuffled where they lie.

Sources are planned in parts of bounded size.  The tree deals to the parts
first, then, inside each part, to its sources, so the driver holds one row per
part however many sources there are.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqtables.llm.quality_rules import WORD
from seqtables.plans.tables import read_table
from seqtables.session import materialize

BLOCKS = 1024
MOST_COPIES = 3
SHARDS = 64
SEED = 20
# Blocks of a part, planned in one task, and of a whole plan that is broadcast (a few MB).
MOST_ROWS = 65_536
# Block copies that one splitting tree deals out; parts beyond them have further trees.
MOST_DEALT = 500_000_000
# Words of a shard for each further task that its documents are spread over (about 100 MB of text).
PART_WORDS = 15_000_000


def word_count(text: Column) -> Column:
    """Words of a text (runs of anything but ASCII white space); 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_level(total: int, measure: Callable[[float, float], tuple[int, float]]) -> tuple[float, float]:
    """What uncapped sources share, and the sum of their weights.

    ``measure`` returns, for such a level, the caps of the sources whose share
    would lie above them, and the weights of the others.  What a capped source
    leaves over raises the level for the others, until none is above its cap.
    """
    level = (0.0, 1.0)
    while True:
        capped, weight = measure(*level)
        if not weight or (total - capped, weight) == level:
            return level
        level = (total - capped, weight)


def share_targets(sizes: np.ndarray, weights: np.ndarray, most: float = MOST_COPIES) -> np.ndarray:
    """Targets that add up to all sizes, in proportion to ``weights``, none above ``most`` times its source."""
    caps = most * sizes

    def measure(left: float, weight: float) -> tuple[int, float]:
        above = left * weights / weight > caps
        return caps[above].sum(), weights[~above & (sizes > 0)].sum()

    left, weight = share_level(sizes.sum(), measure)
    return np.minimum(caps, left * weights / weight)


def source_targets(measured: DataFrame) -> DataFrame:
    """``own_source, mix_source_size, mix_target`` from ``source, size``: ``share_targets`` for any number of sources.

    The weights are 1, 2, 3, repeating, for the sources in order, null last.
    """
    ordered = materialize(measured.groupBy(F.col("source").alias("own_source")).agg(
        F.sum("size").alias("mix_source_size")).orderBy(F.col("own_source").asc_nulls_last()).withColumn(
        "at", F.monotonically_increasing_id()))
    # The upper bits of ``at`` number the sorted partitions, the lower 33 their rows.
    part = F.shiftright("at", 33).cast("int")
    rows = {r.part: r["count"] for r in ordered.groupBy(part.alias("part")).count().collect()}
    before = np.cumsum([0] + [rows.get(k, 0) for k in range(max(rows, default=0))]).tolist()
    place = F.get(F.lit(before), part) + F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    size, weight = F.col("mix_source_size"), (place % 3 + 1).cast("double")
    cap = MOST_COPIES * size

    def measure(left: float, total: float) -> tuple[int, float]:
        above = F.lit(float(left)) * weight / F.lit(float(total)) > cap
        return tuple(x or 0 for x in ordered.agg(
            F.sum(F.when(above, cap)), F.sum(F.when(~above & (size > 0), weight))).first())

    left, total = share_level(ordered.agg(F.sum(size)).first()[0] or 0, measure)
    return ordered.select("own_source", size, F.least(
        cap.cast("double"), F.lit(float(left)) * weight / F.lit(float(total))).alias("mix_target"))


def block_copies(sizes: np.ndarray, target: float, rng: np.random.Generator) -> np.ndarray:
    """How often to take each block so that the words taken come near ``target``.

    Every block is taken the same whole number of times, and once more for
    blocks in random order that still fit, with the one that then lands
    nearest to the target.  Coarse blocks get several orders to choose from.
    If all orders stay far off, the last block is taken with the probability
    that meets the target on average: sources of one document don't all vanish.
    """
    total = sizes.sum()
    whole = int(target / total + 1e-9) if total else 0
    left, best = target - whole * total, np.zeros(len(sizes), bool)
    for _ in range(min(20, len(sizes) ** 2)):
        if abs(left - sizes[best].sum()) <= 0.001 * target:
            break
        more, room = np.zeros(len(sizes), bool), left
        order = rng.permutation(np.flatnonzero(sizes))
        for block in order:
            if sizes[block] <= room:
                more[block] = True
                room -= sizes[block]
        last = min(order[~more[order]], key=lambda block: sizes[block], default=None)
        if last is not None and sizes[last] - room < room:
            more[last] = True
        if abs(left - sizes[more].sum()) < abs(left - sizes[best].sum()):
            best = more
    if abs(left - sizes[best].sum()) > 0.1 * target and last is not None:
        best = more
        best[last] = rng.random() * sizes[last] < room
    return whole + best.astype(np.int64)


def deal(quotas: np.ndarray, room: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Deal ``quotas`` (blocks per source) out to shards that take ``room`` blocks each: one row per shard."""
    if len(room) == 1:
        return quotas[None, :]
    half = len(room) // 2
    left = rng.multivariate_hypergeometric(quotas, int(room[:half].sum()), method="marginals")
    return np.vstack([deal(left, room[:half], rng), deal(quotas - left, room[half:], rng)])


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Deal ``quotas`` out to shards of equal block counts: one row per shard."""
    return deal(quotas, np.diff(int(quotas.sum()) * np.arange(shards + 1) // shards), rng)


def _by_source(blocks: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray]:
    """The blocks in order of source (null last) and block, and where each source but the first begins."""
    blocks = blocks.sort_values(["source", "block"], na_position="last", ignore_index=True)
    code = blocks["source"].factorize(use_na_sentinel=False)[0]
    return blocks, np.flatnonzero(np.diff(code)) + 1


def plan_blocks(measured: DataFrame, sources: DataFrame, parts: int, shards: int, seed: int) -> DataFrame:
    """Where the copies of every block go: ``own_source, own_block, mix_source_size, mix_target, mix_shards``.

    ``measured`` holds ``source, block, size``, ``sources`` the result of ``source_targets``.
    """
    source_type = measured.schema["source"].dataType.simpleString()
    shape = f"part int, source {source_type}, block int, mix_source_size long, mix_target double"
    blocks = measured.join(sources, F.col("source").eqNullSafe(F.col("own_source"))).select(
        F.pmod(F.xxhash64("source"), F.lit(parts)).cast("int").alias("part"),
        "source", "block", "size", "mix_source_size", "mix_target")

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        rows, starts = _by_source(rows)
        rng = np.random.default_rng([seed, int(rows["part"].iloc[0]), 0])
        sizes = np.split(rows["size"].to_numpy(np.int64), starts)
        targets = rows["mix_target"].to_numpy()[np.append(0, starts)]
        copies = np.concatenate([block_copies(own, target, rng) for own, target in zip(sizes, targets)])
        return rows.drop(columns="size").assign(copies=copies)

    chosen = materialize(blocks.groupBy("part").applyInPandas(choose, f"{shape}, copies long"))
    totals = chosen.groupBy("part").agg(F.sum("copies").alias("copies")).orderBy("part").toPandas()
    tree = np.cumsum(totals["copies"].to_numpy(np.int64)) // MOST_DEALT
    rng = np.random.default_rng(seed)
    dealt = np.hstack([split_quotas(own.to_numpy(np.int64), shards, rng) for _, own in totals["copies"].groupby(tree)])
    room = dict(zip(totals["part"].tolist(), dealt.T))

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows, starts = _by_source(rows)
        part = int(rows["part"].iloc[0])
        rng = np.random.default_rng([seed, part, 1])
        copies = np.split(rows["copies"].to_numpy(np.int64), starts)
        taken = deal(np.array([own.sum() for own in copies]), room[part], rng)
        placed: list[list[int]] = []
        for k, own in enumerate(copies):
            at: list[list[int]] = [[] for _ in own]
            order = rng.permutation(np.repeat(np.arange(len(own)), own))
            for block, shard in zip(order.tolist(), np.repeat(np.arange(shards), taken[:, k]).tolist()):
                at[block].append(shard)
            placed += at
        return rows.drop(columns="copies").assign(shards=placed)

    return materialize(chosen.groupBy("part").applyInPandas(place, f"{shape}, shards array<int>").select(
        F.col("source").alias("own_source"), F.col("block").alias("own_block"),
        "mix_source_size", "mix_target", F.col("shards").alias("mix_shards")))


def draw_documents(docs: DataFrame, size: Column, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """``docs`` plus a struct ``mix`` of ``size, source_size, target, shards``.

    ``shards`` lists the output shards that get a copy of the document.
    ``docs`` needs ``doc_id`` and ``source``; documents of a null source form
    a source of their own, and rows that repeat a ``doc_id`` share its fate.
    Documents of size 0 may be drawn or not.  The same table always gives the
    same draw; an empty table gives an empty one.  A column of ``docs`` that
    is itself called ``mix`` gives way; any other name is left alone.
    """
    drawn, _ = _draw(docs, size, shards, seed)
    return drawn.select(*[F.col(f"carried_{i}").alias(c) for i, c in enumerate(docs.columns) if c != "mix"], "mix")


def _carried(docs: DataFrame) -> list[Column]:
    """The columns of ``docs`` under numbered names, which no working column shares."""
    return [F.col(f"`{c}`").alias(f"carried_{i}") for i, c in enumerate(docs.columns)]


def _draw(docs: DataFrame, size: Column, shards: int, seed: int) -> tuple[DataFrame, int]:
    """The ``_carried`` columns, ``doc_id`` and ``mix`` of every document, and the size of them all."""
    keyed = docs.select(*_carried(docs), "doc_id", "source", size.cast("long").alias("mix_size"),
                        F.xxhash64("doc_id", F.lit(seed)).alias("mix_key"))
    block = F.pmod("mix_key", F.lit(BLOCKS)).cast("int")
    measured = materialize(keyed.groupBy("source", block.alias("block")).agg(F.sum("mix_size").alias("size")))
    sources = materialize(source_targets(measured))
    total = sources.agg(F.sum("mix_source_size")).first()[0]
    if total is None:
        none = F.lit(None).cast("struct<size:bigint,source_size:bigint,target:double,shards:array<int>>")
        return keyed.withColumn("mix", none), 0
    n = measured.count()
    plan = plan_blocks(measured, sources, 1 + n // MOST_ROWS, shards, seed)
    drawn = keyed.join(F.broadcast(plan) if n <= MOST_ROWS else plan,
                       F.col("source").eqNullSafe(F.col("own_source")) & (block == F.col("own_block")))
    mix = F.struct(*[F.col(f"mix_{name}").alias(name) for name in ("size", "source_size", "target", "shards")])
    return drawn.select(*[f"carried_{i}" for i in range(len(docs.columns))], "doc_id", mix.alias("mix")), total


def mix_documents(docs: DataFrame, size: Column | None = None, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it was drawn, in shuffled order.

    ``size`` defaults to the words of ``text``.  A partition holds documents
    of one shard or of several small ones; a shard too large for a task is
    spread over several by a hash, which leaves each a fair sample of it.
    """
    drawn, total = _draw(docs, word_count(F.col("text")) if size is None else size, shards, seed)
    copies = drawn.select("*", F.posexplode("mix.shards").alias("mix_copy", "mix_shard"))
    tasks = 1 + total // (shards * PART_WORDS)
    spread = F.pmod(F.xxhash64("doc_id", "mix_copy"), F.lit(tasks))
    order = F.xxhash64("doc_id", "mix_copy", F.lit(seed + 1))
    return copies.repartition("mix_shard", spread).sortWithinPartitions("mix_shard", order).select(
        *[F.col(f"carried_{i}").alias(c) for i, c in enumerate(docs.columns)])


def document_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words that the mix takes of it."""
    docs = read_table(spark, tables_dir, "documents")
    drawn = draw_documents(docs.select("doc_id", "source", "text"), word_count(F.col("text")))
    return drawn.select(
        "doc_id", "mix.size", "mix.source_size", "mix.target",
        (F.col("mix.size") * F.size("mix.shards")).alias("taken"),
    )
