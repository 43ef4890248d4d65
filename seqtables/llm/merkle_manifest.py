"""A Merkle manifest of a dataset: one digest that vouches for every row.

Rows are leaves of one tree per source, in the order of their ids; the roots of
these trees, in the order of the sources, are the leaves of one more.  A node is
the digest of up to three neighbours.  Each row's proof lists the neighbours on
its way up, so that it can be checked alone against the dataset's root.

Trees are built in superblocks, subtrees of a fixed height that a task holds
with ease.  On the way up each superblock gives its top node to the superblocks
above it, until one node is left.  On the way down, a superblock's nodes and the
proofs of its top node meet in one task, which finishes the subtree, joins the
proofs and folds each row's digest back to the root.  Trees smaller than a
superblock share one with their neighbours.

A proof is a text: levels from the leaf up, parted by commas, each with the
digests of the run in order and a ``*`` where the node itself belongs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqtables.session import materialize

FANOUT = 3
# Levels of a superblock, which reduces 6561 nodes to one.
HEIGHT = 8

# ``position`` and ``size`` place a node in its tree; ``first`` places the tree among all leaves.  The block columns
# name the superblock that a node is the top of.
_NODE = "tree long, position long, size long, first long, digest string, top_of_tree long, top_of_block long"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and the value, or ``-`` if null."""
    text = lambda v: F.concat(F.octet_length(v.cast("string")), F.lit(":"), v.cast("string"))
    return F.sha2(F.concat(*[F.coalesce(text(v), F.lit("-")) for v in values]), 256)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def fold(leaf: str, proof: str) -> str:
    """The root that a leaf's digest and its proof lead to."""
    for level in proof.split(",") if proof else ():
        leaf = _digest(level.replace("*", leaf))
    return leaf


def _superblock(nodes: DataFrame, height: int) -> DataFrame:
    """``nodes`` plus ``of_tree, of_block``: a part of a large tree, or all small trees (-1) that start near each other."""
    block = FANOUT**height
    large = F.col("size") > block
    return nodes.withColumns({
        "of_tree": F.when(large, F.col("tree")).otherwise(F.lit(-1)),
        "of_block": F.floor(F.when(large, F.col("position")).otherwise(F.col("first")) / block).cast("long"),
    })


def _subtrees(nodes: pd.DataFrame, height: int) -> Iterator[tuple[pd.DataFrame, list[list[str]]]]:
    """The nodes of each tree in a superblock, in order, with all levels of digests from them to the top."""
    for _, own in nodes.sort_values(["tree", "position"]).groupby("tree", sort=False):
        whole = own["size"].iat[0] <= FANOUT**height
        levels = [own["digest"].tolist()]
        # The last superblock of a large tree may be down to one node early; the others go on, and so does it.
        while len(levels[-1]) > 1 or not whole and len(levels) <= height:
            below = levels[-1]
            levels.append([_digest("".join(below[i : i + FANOUT])) for i in range(0, len(below), FANOUT)])
        yield own, levels


def _tops(nodes: DataFrame, height: int) -> DataFrame:
    """The top node of every superblock: the next layer of each tree."""
    size = FANOUT**height

    def reduce(key: tuple[int, int], block: pd.DataFrame) -> pd.DataFrame:
        rows = [(own["tree"].iat[0], own["position"].iat[0] // size, -(-own["size"].iat[0] // size), own["first"].iat[0],
                 levels[-1][0], *key) for own, levels in _subtrees(block, height)]
        return pd.DataFrame(rows, columns=[field.split()[0] for field in _NODE.split(", ")])

    shown = _superblock(nodes, height).select("of_tree", "of_block", "tree", "position", "size", "first", "digest")
    return shown.groupBy("of_tree", "of_block").applyInPandas(reduce, _NODE)


def _layers(nodes: DataFrame, height: int) -> list[DataFrame]:
    """``nodes`` and the layers above them, up to one node for each tree."""
    layers, size = [nodes], nodes.agg(F.max("size")).first()[0] or 0
    while size > 1 or len(layers) == 1:
        layers.append(materialize(_tops(layers[-1], height)))
        size = -(-size // FANOUT**height)
    return layers


def _local_proofs(levels: list[list[str]]) -> list[str]:
    """For each digest of the lowest level, its proof up to the top of ``levels``."""
    proofs = [""]
    for level in reversed(levels[:-1]):
        above, proofs = proofs, []
        for i, own in enumerate(level):
            run = level[i - i % FANOUT : i - i % FANOUT + FANOUT]
            run[i % FANOUT] = "*"
            proofs.append(",".join(filter(None, ("".join(run), above[i // FANOUT]))))
    return proofs


def _descend(nodes: DataFrame, outer: DataFrame, height: int, schema: str, extra: tuple[str, ...]) -> DataFrame:
    """Hand the proofs of superblocks' top nodes, ``outer``, on to the ``nodes`` below them.

    ``outer`` holds ``tree, proof, subroot, root`` and the superblock.  The result has the columns of ``schema``:
    those of ``nodes`` with the proof joined, and ``folded``, what ``found`` leads to with it.
    """
    names = [field.split()[0] for field in schema.split(", ")]

    def join(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        if not len(block):
            return pd.DataFrame(columns=names)
        known = above.set_index("tree")
        parts = []
        for own, levels in _subtrees(block, height):
            top = known.loc[own["tree"].iat[0]]
            own = own.assign(subroot=top["subroot"], root=top["root"], proof=[
                ",".join(filter(None, (proof, top["proof"]))) for proof in _local_proofs(levels)])
            if "found" in own:
                own["folded"] = [fold(leaf, proof) for leaf, proof in zip(own["found"], own["proof"])]
            parts.append(own)
        return pd.concat(parts)[names]

    own = ["tree", "position", "size", "digest", *extra]
    below = _superblock(nodes, height).select("of_tree", "of_block", *own)
    above = outer.select(F.col("top_of_tree").alias("of_tree"), F.col("top_of_block").alias("of_block"),
                         "tree", "proof", "subroot", "root")
    by = ("of_tree", "of_block")
    return below.groupBy(*by).cogroup(above.groupBy(*by)).applyInPandas(join, schema)


def _planted(rows: DataFrame) -> DataFrame:
    """The sorted ``rows`` with the place of each as a leaf: ``tree, position, size, first``.

    Sorted partitions number their own rows; the driver adds up one count per
    partition, and a small table says where each source begins.
    """
    part, low = F.shiftright("at", 33).cast("int"), F.col("at").bitwiseAND(F.lit((1 << 33) - 1))

    def before(counts: DataFrame) -> Column:
        """For the number of a partition, the sum of all counts before it."""
        known = {r.part: r["count"] for r in counts.groupBy("part").count().collect()}
        sums = [0]
        for k in range(max(known, default=0) + 1):
            sums.append(sums[-1] + known.get(k, 0))
        return F.get(F.lit(sums).cast("array<bigint>"), F.col("part"))

    rows = rows.withColumns({"part": part, "low": low})
    placed = rows.withColumn("place", before(rows) + F.col("low"))
    runs = materialize(placed.groupBy("part", "source").agg(F.min("place").alias("start"), F.count(F.lit(1)).alias("n")))
    sources = materialize(runs.groupBy("source").agg(
        F.min("part").alias("part"), F.min("start").alias("first"), F.sum("n").alias("size")))
    order = F.row_number().over(Window.partitionBy("part").orderBy("first")) - 1
    trees = sources.withColumn("tree", before(sources) + order).select(
        F.col("source").alias("of"), "tree", "size", "first")
    known = runs.join(trees, F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("part").alias("in_part"), "of", "tree", "size", "first")
    return placed.join(known, (F.col("part") == F.col("in_part")) & F.col("source").eqNullSafe(F.col("of"))).select(
        "id", "tree", (F.col("place") - F.col("first")).alias("position"), "size", "first", "digest", "found")


def verify_rows(docs: DataFrame, leaf: Column, found: Column, height: int = HEIGHT) -> DataFrame:
    """Build the manifest of ``docs`` and check each row against it.

    ``leaf`` is the digest of a row as published, ``found`` that of the same
    row in the copy under check; see ``row_digest``.  A task holds
    superblocks of ``height`` levels.  Returns per row
    ``doc_id, leaf, subroot, root, proof, folded_root, verified``, where
    ``folded_root`` is what ``found`` leads to with the row's proof.

    Rows without a source form the first tree, and rows without an id come
    first in theirs.  Rows that repeat an id are leaves each, in the order of
    their digests.  An empty table has no root and gives an empty result.
    """
    rows = materialize(docs.select("doc_id", "source", leaf.alias("digest"), found.alias("found")))
    ordered = rows.orderBy(F.col("source").asc_nulls_first(), F.col("doc_id").asc_nulls_first(), "digest", "found")
    leaves = materialize(_planted(materialize(ordered.select(
        F.col("doc_id").cast("string").alias("id"), "source", "digest", "found", F.monotonically_increasing_id().alias("at")))))

    layers = _layers(leaves, height)
    subroots = layers[-1]
    over_sources = _layers(subroots.select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("position"), F.lit(subroots.count()).cast("long").alias("size"),
        F.lit(0).cast("long").alias("first"), "digest", "top_of_tree", "top_of_block"), height)

    passed_on = "tree long, position long, digest string, top_of_tree long, top_of_block long, proof string, subroot string, root string"
    outer = over_sources[-1].withColumns({"proof": F.lit(""), "subroot": F.lit(""), "root": F.col("digest")})
    for layer in reversed(over_sources[:-1]):
        outer = materialize(_descend(layer, outer, height, passed_on, ("top_of_tree", "top_of_block")))
    outer = outer.withColumns({"tree": F.col("position"), "subroot": F.col("digest")})
    for layer in reversed(layers[1:-1]):
        outer = materialize(_descend(layer, outer, height, passed_on, ("top_of_tree", "top_of_block")))
    checked = _descend(leaves, outer, height, "id string, digest string, subroot string, root string, proof string, folded string", ("id", "found"))
    return checked.select(
        F.col("id").cast(docs.schema["doc_id"].dataType).alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root", "proof",
        F.col("folded").alias("folded_root"), (F.col("folded") == F.col("root")).alias("verified"))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof, in order."""
    return F.sha2(F.regexp_replace(proof, "[*,]", ""), 256)
